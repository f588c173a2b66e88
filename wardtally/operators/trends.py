"""Arrival trends over time. Records are not deduplicated, and all times are UTC."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lag,
    lit,
    max_by,
    median,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from wardtally.functions import arrival
from wardtally.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    hour_of_day,
    hour_start,
    to_micros,
    interval_index,
    interval_start,
    utc_date,
    weekday,
)
from wardtally.operators.joins import lookup
from wardtally.operators.series import (
    series_window,
    count_per_step,
    fill_missing_steps,
    running_fold,
    target_series,
)

_SMOOTHING_BLOCK_SIZE = 48


def hourly_arrivals(arrivals: DataFrame) -> DataFrame:
    """Count arrivals per hour in a batch or streaming DataFrame, omitting empty hours."""
    by_hour = arrivals.groupBy(hour_start("stored_at").alias("hour_start"))
    return by_hour.agg(F.count("*").alias("arrivals"))


def arrival_trend(archive: DataFrame) -> DataFrame:
    """Return zero-filled hourly arrival counts with the hour-over-hour change."""
    change = (col("arrivals") - lag("arrivals").over(series_window())).alias("change")
    return _dense_hourly_counts(archive).select(
        _hour_start().alias("hour_start"), "arrivals", change
    )


def weekday_hour_profile(archive: DataFrame) -> DataFrame:
    """Compute mean, median and maximum arrivals per hour of the week, including empty hours."""
    return (
        _dense_hourly_counts(archive)
        .groupBy(
            weekday(_hour_start()).alias("weekday"),
            hour_of_day(_hour_start()).alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("hours_seen"),
            F.sum("arrivals").alias("arrivals"),
            avg("arrivals").alias("mean_arrivals"),
            median("arrivals").alias("median_arrivals"),
            F.max("arrivals").alias("max_arrivals"),
        )
    )


def is_surge(
    arrivals: Column, baseline: Column, min_arrivals: int = 5, factor: float = 2
) -> Column:
    """Check whether a count is at least ``min_arrivals`` and exceeds ``factor * baseline``."""
    return (arrivals >= min_arrivals) & (arrivals > factor * baseline)


def arrival_surges(
    archive: DataFrame, min_arrivals: int = 5, factor: float = 2
) -> DataFrame:
    """Find runs of surge hours, relative to the same hour's median over the previous seven days.

    The first week has no baseline, so it is never flagged.
    """
    prior_week = [
        lag("arrivals", 24 * days).over(series_window()) for days in range(1, 8)
    ]
    baseline = when(prior_week[-1].isNotNull(), sort_array(array(*prior_week))[3])
    return (
        _dense_hourly_counts(archive)
        .withColumn("usual", baseline)
        .filter(is_surge(col("arrivals"), col("usual"), min_arrivals, factor))
        .withColumn("run", col("step") - row_number().over(series_window()))
        .groupBy("run")
        .agg(
            interval_start(F.min("step"), HOUR).alias("surge_start"),
            interval_start(F.max("step") + 1, HOUR).alias("surge_end"),
            F.sum("arrivals").alias("arrivals"),
            F.sum("usual").alias("usual_arrivals"),
            F.max("arrivals").alias("peak_arrivals"),
        )
        .drop("run")
    )


def hourly_department_workload(archive: DataFrame, targets: DataFrame) -> DataFrame:
    """Return hourly patients per target, with the day's running total and share of all arrivals."""
    hourly_counts = target_series(archive, targets, HOUR).withColumn(
        "day", utc_date(_hour_start())
    )
    return hourly_counts.select(
        _hour_start().alias("hour_start"),
        "department",
        col("list_position").alias("position"),
        "patients",
        F.sum("patients")
        .over(series_window("department", "day"))
        .alias("patients_today"),
        try_divide("patients", "arrivals").alias("share"),
    )


def department_daily_trend(archive: DataFrame, targets: DataFrame) -> DataFrame:
    """Return daily patients per target, with a 7-day moving average and week-over-week change."""
    department_window = series_window("department")
    week_ago = lag("patients", 7).over(department_window)
    return target_series(archive, targets, DAY).select(
        utc_date(interval_start(col("step"), DAY)).alias("stored_date"),
        "department",
        "patients",
        avg("patients").over(department_window.rowsBetween(-6, 0)).alias("avg_7d"),
        (col("patients") - week_ago).alias("week_change"),
        try_divide(col("patients") - week_ago, week_ago).alias("week_growth"),
        F.sum("patients").over(department_window).alias("cumulative"),
    )


def daily_peak_hour(archive: DataFrame) -> DataFrame:
    """Find each day's earliest arrival time at which the trailing one-hour count peaks.

    Both window bounds are inclusive. Per-minute counts give lower and upper bounds on the load,
    which narrows the search to a few candidate minutes per day. Only rows in those minutes, and
    in the minutes one hour earlier, are shuffled and sorted.
    """
    minute = interval_index("stored_at", MINUTE)
    arrival_times = archive.select(
        "archive_id",
        minute.alias("minute"),
        (unix_micros("stored_at") - minute * to_micros(MINUTE)).alias("offset"),
    )
    candidates = _candidate_peak_minutes(archive)
    boundary_rows = lookup(
        arrival_times, candidates, ["minute"], matches="rows", spread_by="archive_id"
    )
    enters_window = col("minute") == col("step")
    offset_counts = boundary_rows.groupBy(
        "stored_date", "day_arrivals", "step", "load_before", "offset"
    ).agg(
        count_if(enters_window).alias("entering"),
        count_if(~enters_window).alias("leaving"),
    )
    running_window = Window.partitionBy("step").orderBy("offset")
    # The lower bound is inclusive, so add back the rows that are exactly one hour old.
    net_change = F.sum(col("entering") - col("leaving")).over(running_window) + col(
        "leaving"
    )
    time_micros = col("step") * to_micros(MINUTE) + col("offset")
    return (
        offset_counts.withColumn("load", col("load_before") + net_change)
        .filter(col("entering") > 0)
        .groupBy("stored_date")
        .agg(
            timestamp_micros(max_by(time_micros, struct("load", -time_micros))).alias(
                "peak_at"
            ),
            F.max("load").alias("peak_arrivals"),
            F.max("day_arrivals").alias("day_arrivals"),
        )
    )


def _candidate_peak_minutes(archive: DataFrame) -> DataFrame:
    """Return two rows per candidate daily peak ``step``: its minute and the one an hour earlier."""
    step = col("step")
    step_date, overlap_date = (
        utc_date(interval_start(start, MINUTE)) for start in (step, step + 60)
    )
    # Replicate each day's last hour into the next day so that days can be processed independently.
    minute_counts = count_per_step(archive, MINUTE).withColumn(
        "stored_date", explode(array_distinct(array(step_date, overlap_date)))
    )

    def sum_arrivals_between(start_offset: int, end_offset: int) -> Column:
        frame = series_window("stored_date").rangeBetween(start_offset, end_offset)
        return zeroifnull(F.sum("arrivals").over(frame))

    day_window = Window.partitionBy("stored_date")
    upper_bound = col("load_before") + col("arrivals")
    lower_bound = upper_bound - col("hour_ago")
    boundary_minutes = array(
        struct(step.alias("minute"), col("arrivals").alias("rows")),
        struct((step - 60).alias("minute"), col("hour_ago").alias("rows")),
    )
    return (
        minute_counts.withColumn("load_before", sum_arrivals_between(-60, -1))
        .withColumn("hour_ago", sum_arrivals_between(-60, -60))
        .filter(col("stored_date") == step_date)
        .withColumn("day_arrivals", F.sum("arrivals").over(day_window))
        .withColumn("can_peak", upper_bound >= F.max(lower_bound).over(day_window))
        .filter("can_peak")
        .select(
            "stored_date",
            "day_arrivals",
            "step",
            "load_before",
            inline(boundary_minutes),
        )
    )


def smoothed_arrival_rate(archive: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Apply exponential smoothing to each site's hourly arrivals over its full history.

    ``alpha`` is the weight of the latest hour, and ``expected`` is the previous hour's smoothed
    value. The recurrence runs over a site's hourly counts rather than its raw rows, in two passes:
    one to find the level at the start of each block of hours, and one within each block.
    """

    def smooth(level: Column, count: Column) -> Column:
        return coalesce(alpha * count + (1 - alpha) * level, count)

    hours = col("hours")
    block_starts = sequence(lit(1), size(hours), lit(_SMOOTHING_BLOCK_SIZE))
    initial_levels = running_fold(
        col("blocks"),
        lit(None).cast("double"),
        lambda level, block: aggregate(block["arrivals"], level, smooth),
    )
    counts = count_per_step(archive.withColumn("site", arrival.site()), HOUR, ["site"])
    blocks = (
        fill_missing_steps(counts, ["site"])
        .groupBy("site")
        .agg(sort_array(collect_list(struct("step", "arrivals"))).alias("hours"))
        .withColumn(
            "blocks",
            transform(
                block_starts, lambda start: F.slice(hours, start, _SMOOTHING_BLOCK_SIZE)
            ),
        )
        .select(
            "site", inline(arrays_zip("blocks", initial_levels)).alias("hours", "level")
        )
        .withColumn("levels", running_fold(hours["arrivals"], col("level"), smooth))
    )
    return (
        blocks.select(
            "site", inline(arrays_zip("hours", "levels")).alias("hour", "expected")
        )
        .filter(col("hour").isNotNull())
        .select(
            "site",
            interval_start(col("hour.step"), HOUR).alias("hour_start"),
            "hour.arrivals",
            smooth(col("expected"), col("hour.arrivals")).alias("smoothed"),
            "expected",
        )
    )


def _dense_hourly_counts(archive: DataFrame) -> DataFrame:
    return fill_missing_steps(count_per_step(archive, HOUR))


def _hour_start() -> Column:
    return interval_start(col("step"), HOUR)
