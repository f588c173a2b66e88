"""Toxicity scoring on deobfuscated text (see ``deobfuscation``).

The model is a logistic regression over the words and word stems of the deobfuscated text. Features
are binary, so a toxic term is not diluted by the length of the document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    try_divide,
    xxhash64,
    zeroifnull,
)

from wardtally.llm.arrays import (
    distinct,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from wardtally.llm.characters import (
    CharacterModel,
    code_points,
    letter_table,
    train_character_model,
)
from wardtally.llm.deobfuscation import deobfuscate_text
from wardtally.llm.frames import ScratchStore, broadcast_if_small, scratch_space

_STEM_LENGTHS = range(3, 8)
# Minimum G statistic for a feature to be selected (a p-value of about 0.0001).
_SIGNIFICANCE_THRESHOLD = 15.0
# Minimum effect size, since even a very weak association is significant in a large sample.
_ODDS_FACTOR = 3.0
# L2 penalty weight, expressed as a number of training examples.
_REGULARIZATION = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """The character model for deobfuscation, plus the sorted feature hashes and their weights."""

    characters: CharacterModel
    features: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, *, max_examples: int = 1_000_000
) -> ToxicityModel:
    """Train the character model on all texts and the toxicity classifier on the labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` columns. At most ``max_examples`` labelled ids are
    sampled by hash. Null labels are ignored, and an id is toxic if any of its rows is. If either
    class is missing or no feature is selected, the model predicts the smoothed toxic base rate.
    """
    character_model = train_character_model(documents)
    with scratch_space(documents.sparkSession) as scratch:
        sampled_labels = scratch.store(
            labels.select("doc_id", "toxic")
            .dropna()
            .groupBy("doc_id")
            .agg(F.max(col("toxic").cast("int") == 1).cast("double").alias("label"))
            .orderBy(xxhash64("doc_id"))
            .limit(max_examples)
        )
        labelled = documents.select("doc_id", "text").join(
            broadcast_if_small(sampled_labels, 32), "doc_id"
        )
        features = arrow_udf(_extract_features, "array<int>")("restored")
        examples = scratch.store(
            deobfuscate_text(labelled, character_model).select(
                "label", features.alias("features")
            )
        )
        return ToxicityModel(character_model, *_fit_classifier(examples, scratch))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the deobfuscated text as ``restored`` and its toxicity probability as ``score``.

    Each text is scored independently, so identical texts get identical scores. A null or blank
    text scores the same as one with no selected features.
    """
    model_params = model.features, model.weights, model.intercept
    broadcast_params = documents.sparkSession.sparkContext.broadcast(model_params)

    @arrow_udf("double")
    def score(restored: pa.Array) -> pa.Array:
        vocabulary, weights, intercept = broadcast_params.value
        rows, indices = _lookup_features(_extract_features(restored), vocabulary)
        log_odds = intercept + np.bincount(rows, weights[indices], len(restored))
        return pa.array((1 + np.tanh(log_odds / 2)) / 2)

    return deobfuscate_text(documents, model.characters).withColumn(
        "score", score("restored")
    )


def _extract_features(texts: pa.Array) -> pa.Array:
    """Return the distinct 31-bit hashes of each text's words (runs of letters) and their stems."""
    points, offsets = code_points(texts)
    is_letter = letter_table()[points]
    starts, stops = np.flatnonzero(np.diff(is_letter, prepend=False)).reshape(-1, 2).T
    lengths = stops - starts
    indexed_letters = (
        concat_ranges(np.zeros_like(lengths), lengths) << 32 | points[is_letter]
    )
    prefix_sums = lengths_to_offsets(
        splitmix64(indexed_letters.view(np.uint64)).view(np.int64)
    )
    word_offsets = lengths_to_offsets(lengths)[:-1]
    rows = offsets.searchsorted(starts, "right") - 1

    def hash_prefixes(words: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        start = word_offsets[words]
        return rows[words] << 32 | (
            prefix_sums[start + length] - prefix_sums[start]
        ) & (2**31 - 1)

    stems = [
        hash_prefixes(np.flatnonzero(lengths > length), length)
        for length in _STEM_LENGTHS
    ]
    pairs = distinct(
        np.concatenate([hash_prefixes(np.arange(len(lengths)), lengths), *stems])
    )
    return list_array(
        pairs.astype(np.int32), pairs.searchsorted(np.arange(len(texts) + 1) << 32)
    )


def _lookup_features(
    features: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and vocabulary index of each feature found in the sorted ``vocabulary``."""
    rows = features.value_parent_indices().to_numpy()
    hashes = features.flatten().to_numpy()
    indices = vocabulary.searchsorted(hashes)
    is_known = np.append(vocabulary, -1)[indices] == hashes
    return rows[is_known], indices[is_known]


def _fit_classifier(
    examples: DataFrame, scratch: ScratchStore
) -> tuple[np.ndarray, np.ndarray, float]:
    """Select features and fit the model, returning the sorted features, weights and intercept."""
    toxic_count, total_count = examples.agg(
        count_if(col("label") == 1), count("*")
    ).first()
    clean_count = col("total") - col("toxic")
    selected_features = (
        examples.select("label", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("label").alias("toxic"), count("*").alias("total"))
        .filter(
            col("toxic") * (total_count - toxic_count)
            >= _ODDS_FACTOR * clean_count * toxic_count
        )
        .filter(_g_statistic(toxic_count, total_count) >= _SIGNIFICANCE_THRESHOLD)
        .select("feature")
    )
    vocabulary = np.sort(selected_features.toArrow()["feature"].to_numpy())
    if not len(vocabulary):
        return (
            vocabulary,
            np.zeros(0),
            float(np.log((toxic_count + 1) / (total_count - toxic_count + 2))),
        )

    @arrow_udf("array<string>")
    def to_selected_tokens(features: pa.Array) -> pa.Array:
        rows, indices = _lookup_features(features, vocabulary)
        offsets = rows.searchsorted(np.arange(len(features) + 1))
        return list_array(pa.array(vocabulary[indices]).cast(pa.string()), offsets)

    tokenized = scratch.store(
        examples.select("label", to_selected_tokens("features").alias("names"))
    )
    vectorizer = CountVectorizer(
        inputCol="names", outputCol="features", vocabSize=len(vocabulary)
    )
    regression = LogisticRegression(
        regParam=_REGULARIZATION / total_count, standardization=False, maxIter=40
    )
    vectorizer_model, classifier = (
        Pipeline(stages=[vectorizer, regression]).fit(tokenized).stages
    )
    order = np.argsort(np.array(vectorizer_model.vocabulary, np.int32))
    return vocabulary, classifier.coefficients.toArray()[order], classifier.intercept


def _g_statistic(toxic_count: int, total_count: int) -> Column:
    """Return the G-test statistic for the association between a feature and the label."""

    def log_likelihood(positives: Column, total: Column) -> Column:
        terms = [n * log(try_divide(n, total)) for n in (positives, total - positives)]
        return zeroifnull(terms[0]) + zeroifnull(terms[1])

    ll_present = log_likelihood(col("toxic"), col("total"))
    ll_absent = log_likelihood(toxic_count - col("toxic"), total_count - col("total"))
    return 2 * (
        ll_present + ll_absent - log_likelihood(lit(toxic_count), lit(total_count))
    )
