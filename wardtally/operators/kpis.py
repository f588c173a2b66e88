"""The last-hour KPI report and its component aggregations, using ``CleaningRules.WINDOW``."""

import re
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    window,
)

from wardtally.functions import arrival
from wardtally.functions.numbers import mean_or_zero
from wardtally.functions.times import (
    HOUR,
    MINUTE,
    to_utc_date,
    timestamp_literal,
    to_micros,
    interval_index,
    interval_start,
)
from wardtally.operators.cleaning import CleaningRules, clean
from wardtally.operators.joins import broadcast_if_small
from wardtally.operators.ordered import add_row_number
from wardtally.schemas import TARGET_DEPARTMENTS

_SUM_COLUMNS = ("total_arrivals", "admitted", "discharged", "total_wait", "total_age")


def filter_trailing_window(
    archive: DataFrame, as_of: datetime, duration: timedelta = HOUR
) -> DataFrame:
    """Return rows stored at or after ``as_of - duration``. There is no upper bound."""
    start = as_of - duration
    if "stored_date" in archive.columns:
        archive = archive.filter(col("stored_date") >= to_utc_date(start))
    return archive.filter(col("stored_at") >= timestamp_literal(start))


def filter_departments(arrivals: DataFrame, targets: DataFrame) -> DataFrame:
    """Return arrivals whose ``department`` exactly matches a target department."""
    return arrivals.join(broadcast_if_small(targets), "department", "left_semi")


def status_sums() -> list[Column]:
    """Return aggregates counting admitted and discharged arrivals, ignoring other flag values."""
    flag = col("admission_flag")
    return [
        count_if(flag == "true").alias("admitted"),
        count_if(flag == "false").alias("discharged"),
    ]


def measure_sums() -> list[Column]:
    """Return aggregates summing age and wait time. Unlike means, sums can be merged later."""
    return [
        coalesce(F.sum("age"), lit(0.0)).alias("total_age"),
        coalesce(F.sum("wait_time"), lit(0.0)).alias("total_wait"),
    ]


def means_from_sums(count_col: str = "total_arrivals") -> list[Column]:
    """Derive ``avg_wait`` and ``avg_age`` over all arrivals from the sums; 0 if there are none."""
    return [
        mean_or_zero(col("total_wait"), col(count_col)).alias("avg_wait"),
        mean_or_zero(col("total_age"), col(count_col)).alias("avg_age"),
    ]


def arrival_count(arrivals: DataFrame) -> DataFrame:
    """Count arrival events, not distinct patients. On a stream this is a running count."""
    return arrivals.agg(count("*").alias("total_arrivals"))


def status_counts(cleaned: DataFrame) -> DataFrame:
    """Count admitted and discharged arrivals in a batch or streaming DataFrame."""
    return cleaned.agg(*status_sums())


def measure_totals(cleaned: DataFrame) -> DataFrame:
    """Sum age and wait time over a batch or streaming DataFrame."""
    return cleaned.agg(*measure_sums())


def measure_means(cleaned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute mean wait time and age, including zeros imputed during cleaning."""
    sums = cleaned.groupBy(*by).agg(count("*").alias("total_arrivals"), *measure_sums())
    return sums.select(*by, *means_from_sums())


def department_counts(cleaned: DataFrame) -> DataFrame:
    """Count arrivals per department as ``patients``, in a batch or streaming DataFrame."""
    return cleaned.groupBy("department").agg(count("*").alias("patients"))


def fill_departments(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row per target with its ``position`` and ``counts``, zero-filled if missing."""
    departments = targets.select(col("list_position").alias("position"), "department")
    filled = departments.join(counts, "department", "left").fillna(0)
    return filled.select("position", *counts.columns)


def referral_totals(
    archive: DataFrame, targets: DataFrame, as_of: datetime, duration: timedelta = HOUR
) -> DataFrame:
    """Count referrals per target under both the report's rules and the all-time counter rules."""
    in_window = col("stored_at") >= timestamp_literal(as_of - duration)
    raw_counts = archive.groupBy("department_referral").agg(
        count_if(in_window).alias("recent"), count("*").alias("overall")
    )

    def build_counts(department: Column, last_hour: Column, all_time: Column) -> Column:
        return struct(
            department.alias("department"),
            last_hour.alias("recent"),
            all_time.alias("overall"),
        )

    counts_by_rule = array(
        build_counts(arrival.trimmed_department(), col("recent"), lit(0)),
        build_counts(arrival.department(), lit(0), col("overall")),
    )
    counts = (
        raw_counts.select(inline(counts_by_rule))
        .groupBy("department")
        .agg(
            F.sum("recent").alias("last_hour_patients"),
            F.sum("overall").alias("all_time_patients"),
        )
    )
    return fill_departments(counts, targets)


def referral_queue(
    archive: DataFrame, targets: DataFrame, as_of: datetime, duration: timedelta = HOUR
) -> DataFrame:
    """Return the referrals counted in the report, numbered per department in arrival order."""
    recent = clean(
        filter_trailing_window(archive, as_of, duration), CleaningRules.WINDOW
    )
    referrals = filter_departments(recent, targets)
    return add_row_number(
        referrals, ["department"], ["stored_at", "archive_id"], "queue_no"
    ).select(
        "archive_id", "department", "queue_no", "patient_id", "wait_time", "stored_at"
    )


def target_columns(targets: Sequence[str]) -> list[str]:
    """Return the snake_case report column name for each target department."""
    columns = [re.sub(r"\W+", "_", target.lower()).strip("_") for target in targets]
    reserved = {"", "window_end", "avg_wait", "avg_age", *_SUM_COLUMNS}
    if len(set(columns) - reserved) < len(columns):
        raise ValueError(
            f"these targets do not give distinct report columns: {list(targets)}"
        )
    return columns


def window_report(
    archive: DataFrame,
    as_of: datetime,
    duration: timedelta = HOUR,
    targets: Sequence[str] = TARGET_DEPARTMENTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Report arrivals, admissions, discharges, means and target referrals for the trailing window.

    Returns one row, or one per group if ``by`` is given. An empty window yields no rows.
    """
    recent = clean(
        filter_trailing_window(archive, as_of, duration), CleaningRules.WINDOW
    )
    sums = (
        recent.groupBy(*by)
        .agg(*_report_sums(targets))
        .filter(col("total_arrivals") > 0)
    )
    return report_from_sums(sums, by, targets)


def sliding_sums(
    arrivals: DataFrame,
    duration: timedelta = HOUR,
    every: timedelta = MINUTE,
    targets: Sequence[str] = TARGET_DEPARTMENTS,
) -> DataFrame:
    """Compute the report's counts and sums per non-empty sliding window, keyed by ``window_end``.

    Arrivals are pre-aggregated per slide interval, so only partial sums are replicated across
    overlapping windows. Nothing is subtracted, so a NaN affects only the windows that contain it.
    """
    if every <= timedelta(0) or duration < every or duration % every:
        raise ValueError(
            "the window length must be a whole, positive number of periods"
        )
    slide_interval, window_interval = (
        f"{to_micros(delta)} microseconds" for delta in (every, duration)
    )
    partial_sums = (
        clean(arrivals, CleaningRules.WINDOW)
        .groupBy(window("stored_at", slide_interval))
        .agg(*_report_sums(targets))
    )
    metrics = partial_sums.drop("window").columns
    sums = [F.sum(metric).alias(metric) for metric in metrics]
    if arrivals.isStreaming:
        # This is slower, but the watermark can only finalize Spark's built-in time windows.
        windows = partial_sums.groupBy(
            window("window", window_interval, slide_interval)
        ).agg(*sums)
        return windows.select(col("window.end").alias("window_end"), *metrics)
    first_index = interval_index("window.end", every)
    return (
        partial_sums.withColumn(
            "step", explode(sequence(first_index, first_index + duration // every - 1))
        )
        .groupBy(interval_start(col("step"), every).alias("window_end"))
        .agg(*sums)
    )


def sliding_report(
    arrivals: DataFrame,
    duration: timedelta = HOUR,
    every: timedelta = MINUTE,
    targets: Sequence[str] = TARGET_DEPARTMENTS,
) -> DataFrame:
    """Build the report for each sliding window of a batch DataFrame or watermarked stream.

    A window includes its start and excludes ``window_end``.
    """
    return report_from_sums(
        sliding_sums(arrivals, duration, every, targets), ["window_end"], targets
    )


def report_from_sums(
    sums: DataFrame, by: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Select the report columns, converting the wait time and age sums to means."""
    return sums.select(
        *by,
        "total_arrivals",
        "admitted",
        "discharged",
        *means_from_sums(),
        *target_columns(targets),
    )


def _report_sums(targets: Sequence[str]) -> list[Column]:
    referral_counts = [
        count_if(col("department") == target).alias(column)
        for target, column in zip(targets, target_columns(targets))
    ]
    return [
        count("*").alias("total_arrivals"),
        *status_sums(),
        *measure_sums(),
        *referral_counts,
    ]
