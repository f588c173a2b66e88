"""Wait time metrics. A valid wait time is a finite, non-negative number of minutes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    length,
    lit,
    percentile_approx,
    posexplode,
    rint,
    row_number,
    sequence,
    try_divide,
    unix_micros,
    when,
)

from wardtally.functions import arrival
from wardtally.functions.numbers import floor_divide
from wardtally.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    week_start,
    interval_start,
)
from wardtally.operators.joins import broadcast_if_small
from wardtally.operators.kpis import filter_departments
from wardtally.operators.ordered import add_prefix_sums
from wardtally.operators.percentiles import count_where, percentile, rank_values
from wardtally.session import materialize_as_parquet

OTHER_DEPARTMENTS = "Other"


def filter_valid_waits(archive: DataFrame) -> DataFrame:
    """Keep archive rows with a valid ``wait_time``, adding ``department`` and ``stored_date``."""
    return archive.withColumns(
        {
            "wait_time": arrival.valid_wait(),
            "department": arrival.department(),
            "stored_date": arrival.stored_date(),
        }
    ).filter(col("wait_time").isNotNull())


def wait_percentiles(archive: DataFrame) -> DataFrame:
    """Compute exact percentiles of valid waits per day and department, without interpolation."""
    group_keys = ["stored_date", "department"]
    return (
        rank_values(filter_valid_waits(archive), group_keys, "wait_time")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("waits"),
            *(
                percentile("wait_time", percent).alias(f"p{percent}")
                for percent in (50, 90, 99)
            ),
            F.max("wait_time").alias("max_wait"),
            (count_where(col("wait_time") <= 30) / F.sum("count")).alias("within_30"),
        )
    )


def approx_wait_quantiles(
    archive: DataFrame, relative_error: float = 0.002
) -> DataFrame:
    """Estimate percentiles of valid waits per week and department using mergeable sketches.

    Each estimate is one of the group's n waits, with a rank error of at most
    ``relative_error * n``.
    """
    quantiles = percentile_approx(
        "wait_time", [0.5, 0.9, 0.99], round(1 / relative_error)
    )
    return (
        filter_valid_waits(archive)
        .groupBy(week_start("stored_date").alias("week_start"), "department")
        .agg(count("*").alias("waits"), quantiles.alias("found"))
        .withColumns(
            {name: col("found")[i] for i, name in enumerate(["p50", "p90", "p99"])}
        )
        .drop("found")
    )


def longest_waits(archive: DataFrame, targets: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` longest valid waits per day and target department.

    Ties are broken by earliest arrival. Spark applies the limit in each input partition before
    the shuffle.
    """
    waits = filter_valid_waits(archive).withColumn(
        "department", arrival.stripped_department()
    )
    rank_window = Window.partitionBy("stored_date", "department").orderBy(
        desc("wait_time"), "stored_at", "archive_id"
    )
    return (
        filter_departments(waits, targets)
        .withColumn("wait_rank", row_number().over(rank_window))
        .filter(col("wait_rank") <= top_n)
        .select(
            "stored_date",
            "department",
            "wait_rank",
            "archive_id",
            "patient_id",
            "wait_time",
        )
    )


def age_band_outcomes(archive: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute arrival count, admission rate and mean valid wait per department and age band.

    Non-target departments are grouped under ``OTHER_DEPARTMENTS``.
    """
    is_target = col("list_position").isNotNull()
    department = when(is_target, col("department")).otherwise(OTHER_DEPARTMENTS)
    admitted = count_if(arrival.is_admitted())
    discharged = count_if(arrival.is_discharged())
    return (
        archive.withColumn("department", arrival.stripped_department())
        .join(broadcast_if_small(targets), "department", "left")
        .groupBy(department.alias("department"), arrival.age_band().alias("age_band"))
        .agg(
            count("*").alias("arrivals"),
            admitted.alias("admitted"),
            discharged.alias("discharged"),
            try_divide(admitted, admitted + discharged).alias("admission_rate"),
            avg(arrival.valid_wait()).alias("avg_wait"),
        )
    )


def waiting_census(archive: DataFrame, interval: timedelta = 15 * MINUTE) -> DataFrame:
    """Count waiting patients per site at each census time, omitting zero counts.

    A patient is waiting during the half-open range ``[stored_at, stored_at + wait_time)``. Waits
    over one day are treated as errors, so each arrival expands to at most a day of census times.
    """
    start_us = unix_micros("stored_at")
    wait_us = greatest(rint(col("wait_time") * to_micros(MINUTE)).cast("long"), lit(1))
    first = -floor_divide(-start_us, to_micros(interval))
    last = floor_divide(start_us + wait_us - 1, to_micros(interval))
    census_steps = when((col("wait_time") > 0) & (first <= last), sequence(first, last))
    return (
        archive.withColumns(
            {"site": arrival.site(), "wait_time": arrival.plausible_wait()}
        )
        .select("site", "stored_at", explode(census_steps).alias("step"))
        .groupBy("site", interval_start(col("step"), interval).alias("census_at"))
        .agg(count("*").alias("waiting"), F.min("stored_at").alias("earliest_arrival"))
    )


def wait_by_load(archive: DataFrame) -> DataFrame:
    """Compute the mean valid wait per site and load band.

    Load is the site's arrival count in the preceding hour, excluding arrivals with the same
    timestamp. Each band is 0 or a power of two. Load is computed as a prefix sum of deltas:
    arrivals are added at their timestamp and subtracted one hour later.
    """
    wait = arrival.valid_wait()
    arrivals = col("arrivals")
    totals_by_timestamp = materialize_as_parquet(
        archive.groupBy(
            arrival.site().alias("site"), unix_micros("stored_at").alias("at")
        ).agg(
            count("*").alias("arrivals"),
            count(wait).alias("waits"),
            F.sum(wait).alias("waited"),
        )
    )
    load_deltas = totals_by_timestamp.select(
        "*", posexplode(array(arrivals, -arrivals)).alias("hours_later", "change")
    ).withColumn("at", col("at") + col("hours_later") * to_micros(HOUR))
    load = col("sum_before")
    load_band = (
        when(load == 0, 0).otherwise(F.pow(2, length(F.bin(load)) - 1)).cast("long")
    )
    return (
        add_prefix_sums(load_deltas, ["site"], ["at", "hours_later"], col("change"))
        .filter(col("hours_later") == 0)
        .groupBy("site", load_band.alias("load_band"))
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.sum("waits").alias("waits"),
            try_divide(F.sum("waited"), F.sum("waits")).alias("avg_wait"),
        )
    )
