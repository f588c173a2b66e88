"""Classify document quality by perplexity under a language model trained on trusted text.

Garbled text has unusually high perplexity and repetitive text unusually low. The normal range
varies by language, so thresholds come from per-language quantiles. These are bounded by the
language's trusted texts, so no amount of low-quality text can make itself the norm.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    octet_length,
    percentile,
    sqrt,
    struct,
    when,
)

from wardtally.llm.frames import (
    WORD_PATTERN,
    join_lookup,
    broadcast_if_small,
    scratch_space,
    store,
    text_digest,
    unique_column_name,
)
from wardtally.llm.kneser_ney import (
    LanguageModel,
    compute_held_out_perplexities,
    language_key,
    compute_perplexities,
    compute_pooled_perplexities,
)

# Quantiles come from a log-perplexity histogram of all texts, with bins 0.001 nats wide.
_BINS_PER_NAT = 1000
# Text length at which the margin factor is squared.
_SHORT_TEXT_BYTES = 25


def filter_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents whose only ``quality`` label is 1. Null labels are ignored."""
    trusted_ids = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .filter("quality = 1")
    )
    return documents.join(
        broadcast_if_small(store(trusted_ids.select("doc_id")), 32), "doc_id", "semi"
    )


def classify_quality(
    documents: DataFrame,
    model: LanguageModel,
    *,
    quantiles: tuple[float, float] = (0.25, 0.75),
    margin: float = 1.5,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Add ``perplexity``, the thresholds ``min_perplexity`` and ``max_perplexity``, and ``kept``.

    The thresholds are two ``quantiles`` of all texts with the same ``lang``, widened by a factor of
    ``margin`` so that nothing is dropped from a clean corpus. Short texts get a wider margin because
    their perplexity is noisier. A margin of 1 drops a fixed fraction of each language. Duplicate
    texts count once. Each task scores about ``block_bytes`` of text at a time.

    A quantile outside the range expected for clean text is replaced by the same quantile of all the
    language's trusted texts. This bound is skipped only if there are too few to hold any out.

    A null language is treated as a separate language. A language with no trusted text is scored by
    a pooled model of all trusted text, against the widest thresholds of the other languages. If most
    of its texts exceed those, it is considered out of distribution and uses its own upper quantile.

    Null or blank texts have no perplexity and are not kept. If there is no trusted text at all, all
    other texts are kept. Duplicate texts within a language get the same result regardless of id.
    Thresholds are inclusive.
    """
    with scratch_space(documents.sparkSession) as scratch:
        raw_scores = scratch.store(compute_perplexities(documents, model, block_bytes))
        scores = raw_scores.dropna()
        held_out = scratch.store(
            compute_held_out_perplexities(model, block_bytes).dropna()
        )
        thresholds = scratch.store(_perplexity_thresholds(scores, held_out, quantiles))
        score_counts = raw_scores.groupBy("language").agg(
            count("perplexity").alias("scored")
        )
        unscored_languages = scratch.store(
            score_counts.filter("scored = 0").select("language")
        )
        if not unscored_languages.isEmpty():
            texts = documents.select(
                "doc_id", "lang", "text", language_key().alias("language")
            )
            unscored_texts = texts.join(
                broadcast_if_small(unscored_languages, 32), "language", "semi"
            )
            pooled = scratch.store(
                compute_pooled_perplexities(unscored_texts, model, block_bytes).dropna()
            )
            fallback = _fallback_thresholds(
                pooled, thresholds, held_out, quantiles, margin
            )
            scores, thresholds = scores.unionByName(pooled), scratch.store(
                thresholds.unionByName(fallback)
            )
        score_lookup = store(
            scores.join(broadcast_if_small(thresholds, 64), "language")
        )
    lookup_col = unique_column_name(documents, "verdict")
    size_col = unique_column_name(documents, "bytes")
    join_keys = {"language": language_key(), "digest": text_digest()}
    score = col(lookup_col)
    adjusted_margin = F.pow(
        lit(margin), 1 + sqrt(_SHORT_TEXT_BYTES / (col(size_col) + 1))
    )
    metrics = {
        "perplexity": score["perplexity"],
        "min_perplexity": score["low"] / adjusted_margin,
        "max_perplexity": score["high"] * adjusted_margin,
    }
    is_in_range = metrics["perplexity"].between(
        metrics["min_perplexity"], metrics["max_perplexity"]
    )
    has_words = coalesce(col("text").rlike(WORD_PATTERN), lit(False))
    # Compute these before the join so the text column is shuffled only if it is used downstream.
    with_text_stats = documents.withColumns(
        {"kept": has_words, size_col: octet_length("text")}
    )
    return (
        join_lookup(with_text_stats, score_lookup, lookup_col, **join_keys)
        .withColumns(metrics | {"kept": coalesce(is_in_range, "kept")})
        .drop(lookup_col, size_col)
    )


def _perplexity_thresholds(
    scores: DataFrame, held_out: DataFrame, quantiles: tuple[float, float]
) -> DataFrame:
    """Compute each language's perplexity quantiles, bounded by those of its trusted texts.

    A model has lower perplexity on its training data. Clean documents mix seen and unseen text, so
    their quantiles fall between the in-sample and held-out quantiles of the trusted texts. A
    quantile outside that range is attributed to low-quality text and replaced by the looser bound.
    """
    trusted_quantiles = (
        held_out.withColumnRenamed("perplexity", "unseen")
        .join(scores, ["language", "digest"], "left")
        .groupBy("language")
        .agg(
            _quantile_bounds(coalesce("perplexity", "unseen"), quantiles).alias("seen"),
            _quantile_bounds(col("unseen"), quantiles).alias("unseen"),
        )
    )

    def select_threshold(side: str) -> Column:
        observed, *bounds = (col(name)[side] for name in ("found", "seen", "unseen"))
        lower = least(*bounds)
        upper = greatest(*bounds)
        outer_bound = lower if side == "low" else upper
        return (
            when(~observed.between(lower, upper), outer_bound)
            .otherwise(observed)
            .alias(side)
        )

    return (
        scores.groupBy("language")
        .agg(_quantile_bounds(col("perplexity"), quantiles).alias("found"))
        .join(trusted_quantiles, "language", "left")
        .select("language", select_threshold("low"), select_threshold("high"))
    )


def _fallback_thresholds(
    scores: DataFrame,
    known_thresholds: DataFrame,
    held_out: DataFrame,
    quantiles: tuple[float, float],
    margin: float,
) -> DataFrame:
    """Compute thresholds for languages with no trusted text, wide enough for a mix of all others."""
    trusted_quantiles = held_out.groupBy("language").agg(
        _quantile_bounds(col("perplexity"), quantiles).alias("span")
    )
    widest_thresholds = known_thresholds.unionByName(
        trusted_quantiles.select("language", "span.*")
    ).agg(F.min("low").alias("low"), F.max("high").alias("high"))
    observed_quantiles = scores.groupBy("language").agg(
        _quantile_bounds(col("perplexity"), quantiles).alias("found"),
        _quantile_bounds(col("perplexity"), (0.5, 0.5))["low"].alias("median"),
    )
    is_in_distribution = col("median") <= col("high") * margin
    return observed_quantiles.crossJoin(widest_thresholds).select(
        "language",
        coalesce("low", "found.low").alias("low"),
        when(is_in_distribution, col("high"))
        .otherwise(col("found.high"))
        .alias("high"),
    )


def _quantile_bounds(perplexity: Column, quantiles: tuple[float, float]) -> Column:
    """Return the ``low`` and ``high`` quantiles. Spark's exact percentile keeps one count per bin."""
    bins = percentile(
        floor(log(perplexity) * _BINS_PER_NAT), list(map(float, quantiles))
    )
    return struct(
        exp(bins[0] / _BINS_PER_NAT).alias("low"),
        exp((bins[1] + 1) / _BINS_PER_NAT).alias("high"),
    )
