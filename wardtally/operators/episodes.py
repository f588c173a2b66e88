"""Sessionize arrivals into episodes of care, each covering a fixed time from its first arrival.

Each episode start depends on the previous one, so a patient's arrivals must be scanned in order.
For nearly all patients that is a short list.

A placeholder id can be a hot key with too many arrivals for that. Time is then split into
*periods* of one episode length, and an arrival's *phase* is its offset within its period. For a
hot key, the next episode starts just after the previous one ends: in the next period, at a slightly
later phase. Arrivals are therefore range-partitioned by phase into *bands*, and consecutive starts
tend to stay in one band. A band can only be entered at its first arrival of a period. Each band
independently computes the *run* of episode starts that would follow each such entry point, and
only those runs are scanned sequentially.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    get,
    inline,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    try_element_at,
    unix_micros,
    when,
    xxhash64,
)

from wardtally.functions import arrival
from wardtally.functions.numbers import floor_divide
from wardtally.functions.times import HOUR, to_micros
from wardtally.operators.joins import lookup
from wardtally.operators.ordered import split_hot_keys
from wardtally.session import materialize

EPISODE_LENGTH = 72 * HOUR


def patient_episodes(
    archive: DataFrame, duration: timedelta = EPISODE_LENGTH
) -> DataFrame:
    """Return one row per episode, numbered per patient. Later arrivals never extend an episode."""
    duration_us = to_micros(duration)
    arrival_us = unix_micros("stored_at")
    visits = archive.filter(arrival.has_patient()).select(
        "archive_id",
        "patient_id",
        arrival_us.alias("at"),
        floor_divide(arrival_us, duration_us).alias("period"),
        pmod(arrival_us, lit(duration_us)).alias("phase"),
        arrival.is_admitted().alias("admitted"),
    )
    banded = split_hot_keys(visits, ["patient_id"], ["phase"])
    if banded is None:
        return _summarize_episodes(_sessionize_small_groups(visits, duration_us))
    regular_visits = _sessionize_small_groups(
        banded.filter(~col("is_busy")), duration_us
    )
    hot_visits = _sessionize_from_runs(
        visits,
        _episode_starts_by_band(banded.filter("is_busy"), duration_us),
        duration_us,
    )
    return _summarize_episodes(regular_visits).unionByName(
        _summarize_episodes(hot_visits)
    )


def _sessionize_small_groups(visits: DataFrame, duration_us: int) -> DataFrame:
    """Assign ``episode_no`` for patients whose visits fit in a single slice."""
    episode_no = size(F.filter("openings", lambda start: start <= col("at")))
    return (
        visits.repartition("patient_id")
        # Ids share a common prefix, so leading with their hash makes the sort much cheaper.
        .groupBy(xxhash64("patient_id"), "patient_id")
        .agg(sort_array(collect_list(struct("at", "admitted"))).alias("visits"))
        .withColumn("openings", _chain_runs(col("visits"), "at", duration_us))
        .select("patient_id", "openings", inline("visits"))
        .withColumn("episode_no", episode_no)
    )


def _episode_starts_by_band(banded: DataFrame, duration_us: int) -> DataFrame:
    """Compute the ``run`` of episode starts from the first arrival (``at``) per band and period."""
    times = col("times")

    def extend_run(run: Column, _: Column) -> Column:
        episode_end = element_at(run, -1) + duration_us
        next_start = _first_after(times, episode_end)
        stays_in_band = floor_divide(next_start, duration_us) == floor_divide(
            episode_end, duration_us
        )
        return when(stays_in_band, concat(run, array(next_start))).otherwise(run)

    def build_run(period: Column) -> Column:
        return aggregate(
            "periods", array(_first_after(times, period * duration_us - 1)), extend_run
        )

    return materialize(
        banded.groupBy("patient_id", "slice")
        .agg(
            sort_array(collect_set("at")).alias("times"),
            collect_set("period").alias("periods"),
            count("*").alias("visits"),
        )
        .withColumn("visits", col("visits") / size("periods"))
        .select(
            "patient_id",
            "visits",
            explode(transform("periods", build_run)).alias("run"),
        )
        .withColumn("at", col("run")[0])
    )


def _sessionize_from_runs(
    visits: DataFrame, runs: DataFrame, duration_us: int
) -> DataFrame:
    """Return the visits of the patients in ``runs``, with ``episode_no`` assigned."""
    run_bounds = sort_array(
        collect_list(struct("at", element_at("run", -1).alias("last")))
    )
    selected_runs = (
        runs.groupBy("patient_id")
        .agg(run_bounds.alias("extents"), F.sum("visits").alias("all_visits"))
        .withColumn("at", explode(_chain_runs(col("extents"), "last", duration_us)))
    )
    start = col("opening")
    patient_window = Window.partitionBy("patient_id").orderBy("opening")
    period = floor_divide(start, duration_us)
    episodes = (
        runs.join(selected_runs, ["patient_id", "at"])
        .select("patient_id", "all_visits", explode("run").alias("opening"))
        .withColumn("episode_no", row_number().over(patient_window))
        .withColumn("period", explode(array(period, period + 1)))
    )
    join_keys = ["patient_id", "period"]
    joined = lookup(
        visits, episodes, join_keys, matches="all_visits", spread_by="archive_id"
    )
    return joined.filter(col("at").between(start, start + duration_us))


def _chain_runs(runs: Column, last_start_field: str, duration_us: int) -> Column:
    """Greedily select non-overlapping runs from a sorted array and return their ``at`` values."""

    def append_if_disjoint(acc: Column, run: Column) -> Column:
        is_disjoint = run["at"] > element_at(acc, -1)[last_start_field] + duration_us
        return when(is_disjoint, concat(acc, array(run))).otherwise(acc)

    return aggregate(runs, F.slice(runs, 1, 1), append_if_disjoint)["at"]


def _first_after(times: Column, target: Column) -> Column:
    """Binary search sorted ``times`` for the first value after ``target``, or null if none."""

    def advance(index: Column, bit: Column) -> Column:
        candidate = index + F.pow(2, bit).cast("int")
        return when(try_element_at(times, candidate) <= target, candidate).otherwise(
            index
        )

    bits = sequence(ceil(log2(size(times))), lit(0))
    return get(times, aggregate(bits, lit(0), advance))


def _summarize_episodes(visits: DataFrame) -> DataFrame:
    return visits.groupBy("patient_id", "episode_no").agg(
        timestamp_micros(F.min("at")).alias("opened_at"),
        timestamp_micros(F.max("at")).alias("last_at"),
        count("*").alias("arrivals"),
        bool_or("admitted").alias("any_admitted"),
    )
