"""Time series of hourly or daily counts.

A series has one row per time step (8,760 for a year of hours) regardless of the number of
arrivals, so a window over a series stays small at any data volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    element_at,
    explode,
    lead,
    posexplode,
    sequence,
    when,
)

from wardtally.functions import arrival
from wardtally.functions.times import interval_index
from wardtally.operators.joins import broadcast_if_small
from wardtally.session import materialize


def series_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``step``."""
    return Window.partitionBy(*keys).orderBy("step")


def count_per_step(
    archive: DataFrame, interval: timedelta, keys: Sequence[str] = ()
) -> DataFrame:
    """Count ``arrivals`` per key and ``step`` index of ``stored_at``, omitting empty steps."""
    grouped = archive.groupBy(
        *keys, interval_index("stored_at", interval).alias("step")
    )
    return grouped.agg(count("*").alias("arrivals"))


def fill_missing_steps(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Zero-fill ``arrivals`` for the missing steps between each series' first and last step."""
    fill_end = coalesce(lead("step").over(series_window(*keys)) - 1, "step")
    return (
        counts.withColumn("until", fill_end)
        .select(
            *keys,
            "arrivals",
            posexplode(sequence("step", "until")).alias("since", "step")
        )
        .withColumn("arrivals", when(col("since") == 0, col("arrivals")).otherwise(0))
        .drop("since")
    )


def target_series(
    archive: DataFrame, targets: DataFrame, interval: timedelta
) -> DataFrame:
    """Count ``patients`` per target department for every step in the archive's time range.

    ``arrivals`` is the step's row count across all departments.
    """
    targets = broadcast_if_small(targets)
    referrals = archive.withColumn("department", arrival.stripped_department())
    counts = materialize(
        count_per_step(referrals, interval, ["department"])
        .join(targets, "department", "left")
        .withColumn(
            "department", when(col("list_position").isNotNull(), col("department"))
        )
    )
    totals = fill_missing_steps(
        counts.groupBy("step").agg(F.sum("arrivals").alias("arrivals"))
    )
    step_range = counts.agg(sequence(F.min("step"), F.max("step"))).scalar()
    patient_counts = counts.select(
        "step", "department", col("arrivals").alias("patients")
    )
    return (
        targets.withColumn("span", step_range)
        .select("department", "list_position", explode("span").alias("step"))
        .join(totals, "step")
        .join(patient_counts, ["step", "department"], "left")
        .fillna(0, "patients")
    )


def running_fold(items: Column, initial: Column, merge) -> Column:
    """Return an array of ``initial`` followed by the state after applying ``merge`` to each item."""
    return aggregate(
        items,
        array(initial),
        lambda states, item: concat(states, array(merge(element_at(states, -1), item))),
    )
