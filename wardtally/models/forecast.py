"""A seasonal forecast of hourly arrivals, in total and per target department."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    median,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wardtally.functions import arrival
from wardtally.functions.numbers import floor_divide
from wardtally.functions.times import (
    EPOCH,
    HOUR,
    WEEK,
    to_utc,
    timestamp_literal,
    interval_start,
)
from wardtally.operators.joins import broadcast_if_small
from wardtally.operators.series import count_per_step, fill_missing_steps
from wardtally.session import materialize


def forecast_hourly_arrivals(
    archive: DataFrame, targets: DataFrame, start: datetime, horizon: timedelta = WEEK
) -> DataFrame:
    """Return the ``forecast`` and the ``actual`` count so far for each hour from ``start``.

    The daily level is the median total for that weekday, which is robust to surges and outages. It
    is allocated to each series and hour of day by historical share. Only rows stored before
    ``start`` are used for training. The total series is named ``All`` and has position 0.
    """
    first_hour, remainder = divmod(to_utc(start) - EPOCH, HOUR)
    if remainder or horizon < HOUR:
        raise ValueError("a forecast starts on the hour and covers at least one")
    observed = archive.filter(col("stored_at") < timestamp_literal(start + horizon))
    counts = materialize(_count_hourly_series(observed, targets))
    counts = counts.withColumn("ahead", col("step") - first_hour)
    hours_ahead = col("ahead")
    series_keys = ["position", "department"]
    day = floor_divide(hours_ahead, 24)
    hour = pmod(hours_ahead, lit(24)).alias("hour")

    history = counts.filter(hours_ahead < 0)
    daily_totals = fill_missing_steps(
        history.filter("is_total")
        .groupBy(day.alias("step"))
        .agg(F.sum("arrivals").alias("arrivals"))
    )
    weekday_levels = daily_totals.groupBy(pmod("step", lit(7)).alias("weekday")).agg(
        median("arrivals").alias("level")
    )
    overall_stats = daily_totals.agg(
        struct(median("arrivals").alias("level"), F.sum("arrivals").alias("total"))
    )
    hourly_totals = history.groupBy(*series_keys, hour).agg(
        F.sum("arrivals").alias("in_hour")
    )

    total_series = archive.sparkSession.sql("SELECT 0 AS position, 'All' AS department")
    level = coalesce("level", "overall.level")
    return (
        total_series.union(targets.select("list_position", "department"))
        .withColumn("overall", overall_stats.scalar())
        .withColumn("ahead", explode(sequence(lit(0), lit(horizon // HOUR - 1))))
        .select("*", hour, pmod(day, lit(7)).alias("weekday"))
        .join(weekday_levels, "weekday", "left")
        .join(hourly_totals, [*series_keys, "hour"], "left")
        .join(counts, [*series_keys, "ahead"], "left")
        .select(
            "position",
            interval_start(hours_ahead + first_hour, HOUR).alias("hour_start"),
            "department",
            zeroifnull("arrivals").alias("actual"),
            zeroifnull(try_divide(level * col("in_hour"), "overall.total")).alias(
                "forecast"
            ),
        )
    )


def _count_hourly_series(archive: DataFrame, targets: DataFrame) -> DataFrame:
    """Count hourly arrivals, including each row in ``All`` and in its target department, if any."""
    schema = "struct<position: int, department: string, is_total: boolean>"
    total = struct(lit(0), lit("All"), lit(True)).cast(schema)
    target = struct("list_position", "department", lit(False)).cast(schema)
    is_target = col("list_position").isNotNull()
    series = when(is_target, array(total, target)).otherwise(array(total))
    referrals = archive.withColumn("department", arrival.stripped_department())
    return (
        count_per_step(referrals, HOUR, ["department"])
        .join(broadcast_if_small(targets), "department", "left")
        .select("step", "arrivals", inline(series))
        .groupBy("position", "department", "is_total", "step")
        .agg(F.sum("arrivals").alias("arrivals"))
    )
