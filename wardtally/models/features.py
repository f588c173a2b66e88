"""Feature engineering for the predictors: a ``traits`` array of tokens such as ``triage=2``.

Many arrivals share the same features, so the archive is aggregated in a single pass to one weighted
example per feature array, and the solvers iterate over those. Dirty and missing values are treated
as ordinary categories. The admission flag and wait time are never used as features.
"""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
)

from wardtally.functions import arrival
from wardtally.functions.entries import field_text
from wardtally.functions.text import strip
from wardtally.functions.times import hour_of_day, weekday
from wardtally.session import materialize

# Use enough buckets to keep hash collisions rare, up to a cap that bounds solver memory.
_HASH_BUCKETS_PER_FEATURE = 64
_MAX_HASH_BUCKETS = 2**20


def categorical_features(*names: str) -> Column:
    """Build an array of ``name=value`` tokens for the named features.

    Supported names are ``triage``, ``mode``, ``age``, ``department``, ``hour`` and ``weekday``.
    """
    extractors = {
        "triage": lambda: strip(field_text(col("extra"), "Triage Level")),
        "mode": lambda: lower(strip(field_text(col("extra"), "Arrival Mode"))),
        "age": lambda: floor(arrival.plausible_age() / 5) * 5,
        "department": arrival.department,
        "hour": lambda: hour_of_day("stored_at"),
        "weekday": lambda: weekday("stored_at"),
    }
    return array(*(concat_ws("=", lit(name), extractors[name]()) for name in names))


def tokenize_note() -> Column:
    """Return the sorted, distinct, lowercase words of the full note."""
    note = lower(coalesce(field_text(col("extra"), "Note"), lit("")))
    return sort_array(array_distinct(regexp_extract_all(note, lit(r"(\p{L}+)"))))


def fit_and_save(
    examples: DataFrame, priors: DataFrame, estimator: Estimator, path: str
) -> PipelineModel:
    """Fit ``estimator`` to ``traits``, ``label`` and ``weight``, and save it at a new ``path``.

    Each ``label`` in ``priors`` is added as a pseudo-example with a dedicated feature, so fitting
    succeeds even with little or no data. The regularization penalty also has the weight of one
    example, so it weakens as the archive grows. All features are hashed, with no frequency cutoff.
    """
    priors = priors.withColumns({"traits": array(lit("=prior")), "weight": lit(1)})
    examples = materialize(examples.unionByName(priors).hint("rebalance"))
    total_weight = examples.agg(F.sum("weight")).first()[0]
    tokens = examples.select(explode("traits").alias("trait"))
    cardinality = tokens.agg(approx_count_distinct("trait")).first()[0]
    num_buckets = min(
        2 ** (cardinality * _HASH_BUCKETS_PER_FEATURE).bit_length(), _MAX_HASH_BUCKETS
    )
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_buckets
    )
    estimator.setParams(weightCol="weight", regParam=1 / total_weight)
    model = Pipeline(stages=[hashing_tf, estimator]).fit(examples)
    model.save(path)
    return model
