"""Anomaly detection on each record's combination of age, wait, department and status.

The model is a frequency table by department, age band, wait band and status. A value's anomaly
score (``surprise``) is ``log2(mode count / value count)`` among records with the same context, so a
typical record scores near 0. Sparse contexts are smoothed with the archive-wide distribution, and a
rare department adds its own score. Missing values score 0, while impossible values score higher
than any that are merely rare.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    isnan,
    lit,
    log2,
    struct,
    when,
    zeroifnull,
)

from wardtally.functions import arrival
from wardtally.functions.numbers import number
from wardtally.operators.joins import lookup
from wardtally.operators.ordered import add_prefix_sums
from wardtally.session import materialize

_UNKNOWN, _IMPOSSIBLE = "unknown", "impossible"
_PROFILE_COLUMNS = ["department", "age_band", "wait_band", "status"]
# Maps each reason to the column it scores and the context columns it is conditioned on.
_CHECKS = {
    "age": ("age_band", ["department"]),
    "wait": ("wait_band", ["department", "status"]),
    "status": ("status", ["department", "age_band"]),
}
# Smaller contexts are padded to this size with pseudo-counts from the archive-wide distribution.
_MIN_RECORDS = 200
# A department adds to the score only if its share of the records is below this threshold.
_RARE_SHARE = 0.01
# Equivalent to the score of a value that occurs once in a trillion records.
_IMPOSSIBLE_VALUE_SCORE = 40.0


def rank_anomalies(archive: DataFrame, threshold: float = 7) -> DataFrame:
    """Return every row with its total ``surprise`` score and ``odd_rank`` (1 is most anomalous).

    Tied scores share a rank. Rows scoring at least ``threshold`` are ``flagged``, and ``reason``
    names the largest contributor. A row with an impossible age or wait is always flagged.
    """
    age = number(col("patient_age"))
    wait = number(col("patient_waittime"))
    records = archive.select(
        "archive_id",
        "patient_id",
        age.alias("age"),
        wait.alias("wait_time"),
        arrival.department().alias("department"),
        arrival.admission_status().alias("status"),
        _bucketize(age, floor(arrival.plausible_age() / 10)).alias("age_band"),
        _bucketize(wait, floor(log2(arrival.plausible_wait() + 1))).alias("wait_band"),
    )
    model = _rank_profiles(_score_profiles(records.groupBy(*_PROFILE_COLUMNS).count()))
    is_flagged = col("surprise") >= min(threshold, _IMPOSSIBLE_VALUE_SCORE)
    return lookup(
        records, model, _PROFILE_COLUMNS, matches="count", spread_by="archive_id"
    ).select(
        "archive_id",
        "patient_id",
        "age",
        "wait_time",
        "department",
        "status",
        "surprise",
        "odd_rank",
        is_flagged.alias("flagged"),
        when(is_flagged, col("reason")).alias("reason"),
    )


def _bucketize(value: Column, plausible_band: Column) -> Column:
    band = coalesce(plausible_band.cast("string"), lit(_IMPOSSIBLE))
    return when(value.isNull() | isnan(value), _UNKNOWN).otherwise(band)


def _score_profiles(profiles: DataFrame) -> DataFrame:
    scored = profiles = materialize(profiles)
    total = profiles.agg(F.sum("count")).first()[0] or 1
    for reason, (value_col, context_cols) in _CHECKS.items():
        # Safe to broadcast: each column has at most about twenty bands.
        global_shares = profiles.groupBy(value_col).agg(
            (F.sum("count") / total).alias("share")
        )
        observed_count = F.sum("count").over(
            Window.partitionBy(*context_cols, value_col)
        )
        shortfall = _MIN_RECORDS - F.sum("count").over(
            Window.partitionBy(*context_cols)
        )
        pseudo_count = greatest(shortfall, lit(0)) * col("share")
        is_valid = ~col(value_col).isin(_UNKNOWN, _IMPOSSIBLE)
        log_ratio = log2(
            F.max("seen").over(Window.partitionBy(*context_cols)) / col("seen")
        )
        score = when(col(value_col) == _IMPOSSIBLE, _IMPOSSIBLE_VALUE_SCORE).otherwise(
            log_ratio
        )
        scored = (
            scored.join(broadcast(global_shares), value_col)
            .withColumn("seen", when(is_valid, observed_count + pseudo_count))
            .withColumn(f"by_{reason}", zeroifnull(score))
            .drop("share")
        )
    share = F.sum("count").over(Window.partitionBy("department")) / total
    rarity = when(col("department") != "Unknown", log2(_RARE_SHARE / share))
    scored = scored.withColumn("by_department", greatest(rarity, lit(0)))
    scores = {reason: col(f"by_{reason}") for reason in (*_CHECKS, "department")}
    contributions = (
        struct(x.alias("part"), lit(name).alias("why")) for name, x in scores.items()
    )
    return scored.select(
        *_PROFILE_COLUMNS,
        "count",
        sum(scores.values()).alias("surprise"),
        greatest(*contributions)["why"].alias("reason"),
    )


def _rank_profiles(profiles: DataFrame) -> DataFrame:
    profiles = materialize(profiles)
    scores = profiles.groupBy("surprise").agg(F.sum("count").alias("records"))
    keyed_scores = scores.withColumns({"line": lit(0), "place": -col("surprise")})
    ranks = add_prefix_sums(keyed_scores, ["line"], ["place"], col("records"))
    anomaly_rank = (col("sum_before") + 1).alias("odd_rank")
    return profiles.join(ranks.select("surprise", anomaly_rank), "surprise")
