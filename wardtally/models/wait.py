"""Wait time prediction for arriving patients.

A linear regression on the log of the wait approximates the median, so long waits do not skew it.
A per-site correction factor is then applied. The number of sites grows with the archive, so these
factors are stored in a separate table rather than as model coefficients.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    zeroifnull,
)

from wardtally.functions import arrival
from wardtally.models.features import fit_and_save, categorical_features
from wardtally.operators.joins import lookup

# Number of zero-residual pseudo-observations used to shrink each site's factor toward 1.
_SITE_PRIOR = 10


def train(archive: DataFrame, path: str) -> None:
    """Train on the rows with a wait of at most one day, and save the model."""
    labelled = _build_features(archive).filter(col("wait_time").isNotNull())
    examples = labelled.groupBy("traits").agg(
        avg(log1p("wait_time")).alias("label"), count("*").alias("weight")
    )
    priors = archive.sparkSession.sql(
        "SELECT explode(array(ln(10D), ln(100D))) AS label"
    )
    regression = LinearRegression(solver="l-bfgs", maxIter=40, tol=1e-5)
    model = fit_and_save(examples, priors, regression, f"{path}/regression")
    residual = log1p("wait_time") - col("prediction")
    site_factors = (
        model.transform(labelled)
        .groupBy("site")
        .agg(
            (F.sum(residual) / (count("*") + _SITE_PRIOR)).alias("log_factor"),
            count("*").alias("waits"),
        )
    )
    site_factors.write.parquet(f"{path}/sites")


def score(archive: DataFrame, path: str) -> DataFrame:
    """Return each row's ``predicted_wait`` in minutes from the saved model and its actual wait."""
    site_factors = archive.sparkSession.read.parquet(f"{path}/sites")
    predictions = PipelineModel.load(f"{path}/regression").transform(
        _build_features(archive)
    )
    scored = lookup(
        predictions,
        site_factors,
        ["site"],
        matches="waits",
        spread_by="archive_id",
        how="left",
    )
    minutes = expm1(col("prediction") + zeroifnull("log_factor"))
    clamped_minutes = least(greatest(minutes, lit(0)), lit(arrival.MAX_WAIT_MINUTES))
    return scored.select(
        "archive_id", "wait_time", clamped_minutes.alias("predicted_wait")
    )


def _build_features(archive: DataFrame) -> DataFrame:
    return archive.select(
        "archive_id",
        arrival.site().alias("site"),
        arrival.plausible_wait().alias("wait_time"),
        categorical_features("triage", "department", "hour", "weekday").alias("traits"),
    )
