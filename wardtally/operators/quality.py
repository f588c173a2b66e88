"""Data quality checks on the archive: dirty fields, misspelt departments, ingest lag and outages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    lower,
    min_by,
    row_number,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from wardtally.functions import arrival
from wardtally.functions.numbers import finite_number
from wardtally.functions.text import strip
from wardtally.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    parse_clock_text,
    interval_index,
)
from wardtally.operators.cleaning import CleaningRules, clean
from wardtally.operators.joins import broadcast_if_small, lookup
from wardtally.operators.kpis import filter_departments
from wardtally.operators.percentiles import count_where, percentile, rank_values
from wardtally.operators.series import series_window
from wardtally.schemas import ARRIVAL_COLUMNS


def compare_cleaning_rules(archive: DataFrame) -> DataFrame:
    """Count the rows per day on which the window and running cleaning rules disagree."""
    flag = col("admission_flag")
    cleaned_fields = struct(
        "age",
        "wait_time",
        "department",
        when(flag.isin("true", "false"), flag).alias("status"),
    )
    for rules in CleaningRules:
        archive = clean(archive, rules).withColumn(rules.value, cleaned_fields)

    def differs(field: str) -> Column:
        return ~col("window")[field].eqNullSafe(col("running")[field])

    return archive.groupBy(arrival.stored_date().alias("stored_date")).agg(
        count("*").alias("arrivals"),
        count_if(differs("age") | differs("wait_time")).alias("measure_diffs"),
        count_if(differs("status")).alias("status_diffs"),
        count_if(differs("department")).alias("department_diffs"),
        avg("window.wait_time").alias("window_avg_wait"),
        avg("running.wait_time").alias("running_avg_wait"),
        avg("window.age").alias("window_avg_age"),
        avg("running.age").alias("running_avg_age"),
    )


def field_quality_daily(archive: DataFrame) -> DataFrame:
    """Count null, blank, valid, invalid and padded values per day and arrival field.

    Values are grouped first, so each distinct value is validated only once per day.
    """
    field = col("field_name")
    raw = col("raw")
    text = col("text")
    is_valid = (
        when(field.isin("patient_age", "patient_waittime"), finite_number(text) >= 0)
        .when(field == "patient_admission_flag", lower(text).isin("true", "false"))
        .when(field == "patient_admin_date", parse_clock_text(text).isNotNull())
        .otherwise(True)
    )
    category = (
        when(raw.isNull(), "null").when(text == "", "blank").when(is_valid, "valid")
    )
    categories = ("null", "blank", "valid", "invalid")
    return (
        archive.withColumn("stored_date", arrival.stored_date())
        .unpivot("stored_date", list(ARRIVAL_COLUMNS), "field_name", "raw")
        .groupBy("stored_date", field, raw)
        .count()
        .withColumn("text", strip(raw))
        .withColumn("kind", category.otherwise("invalid"))
        .groupBy("stored_date", field)
        .agg(
            *(
                count_where(col("kind") == name).alias(f"{name}_values")
                for name in categories
            ),
            count_where((text != "") & (text != raw)).alias("padded_values"),
            count(raw).alias("distinct_values"),
        )
    )


def find_department_misspellings(
    archive: DataFrame, targets: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Find spellings that match no target exactly but are within ``max_edits`` of one.

    The edit distance is case-insensitive. Only distinct spellings are compared, and only against
    targets of similar length.
    """
    spellings = (
        archive.groupBy(arrival.stripped_department().alias("spelling"))
        .agg(count("*").alias("arrivals"), F.max("stored_at").alias("last_seen"))
        .withColumn("length", F.length(lower("spelling")))
    )
    length = F.length(lower("department"))
    candidate_lengths = sequence(
        greatest(length - max_edits, lit(1)), length + max_edits
    )
    distance = levenshtein(lower("spelling"), lower("department"))
    nearest_target = min_by(
        "department", struct("distance", "list_position", "department")
    )
    targets_by_length = broadcast_if_small(
        targets.withColumn("length", explode(candidate_lengths))
    )
    return (
        spellings.join(targets_by_length, "length")
        .withColumn("distance", distance)
        .filter(col("distance") <= max_edits)
        .groupBy("spelling", "arrivals", "last_seen")
        .agg(
            nearest_target.alias("target_department"),
            F.min("distance").alias("distance"),
            bool_or(col("spelling") == col("department")).alias("is_target"),
        )
        .filter(~col("is_target"))
        .select("spelling", "target_department", "distance", "arrivals", "last_seen")
    )


def ingest_lag_daily(archive: DataFrame, late_threshold: timedelta = HOUR) -> DataFrame:
    """Compute daily ingest lag statistics, in seconds, for rows with a sender timestamp."""
    lag_seconds = (unix_micros("stored_at") - unix_micros(arrival.sent_at())) / 1e6
    lags = archive.select(
        arrival.stored_date().alias("stored_date"), lag_seconds.alias("lag")
    )
    lag = col("lag")
    return (
        rank_values(lags, ["stored_date"], "lag")
        .groupBy("stored_date")
        .agg(
            F.sum("count").alias("arrivals"),
            count_where(lag.isNotNull()).alias("dated"),
            count_where(lag < 0).alias("ahead"),
            count_where(lag > late_threshold.total_seconds()).alias("late"),
            percentile("lag", 50).alias("median_lag"),
            percentile("lag", 95).alias("p95_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def feed_gaps(archive: DataFrame, gap_threshold: timedelta = 10 * MINUTE) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` and count arrivals within that duration after each.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    timestamps are compared. The backlog falls in the bucket that ends the gap and the next one.
    """
    step = interval_index("stored_at", gap_threshold).alias("step")
    arrival_times = archive.select("archive_id", "stored_at", step)
    buckets = arrival_times.groupBy("step").agg(
        F.min("stored_at").alias("gap_end"),
        F.max("stored_at").alias("last"),
        count("*").alias("rows"),
    )
    gap_micros = unix_micros("gap_end") - unix_micros("gap_start")
    gaps = (
        buckets.withColumn("gap_start", F.lag("last").over(series_window()))
        .withColumn("rows", F.sum("rows").over(series_window().rowsBetween(0, 1)))
        .filter(gap_micros > to_micros(gap_threshold))
        .withColumn("step", explode(array("step", col("step") + 1)))
    )
    micros_since_gap = unix_micros("stored_at") - unix_micros("gap_end")
    return (
        lookup(arrival_times, gaps, ["step"], matches="rows", spread_by="archive_id")
        .groupBy("gap_start", "gap_end", (gap_micros / 1e6).alias("gap_seconds"))
        .agg(
            count_if(micros_since_gap < to_micros(gap_threshold)).alias(
                "arrivals_after"
            )
        )
    )


def audit_sample(
    archive: DataFrame, targets: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows per day and target department, with sampling weights.

    Rows are selected by a seeded hash of their id, so the sample is independent of row order.
    Spark applies the limit in each input partition before the shuffle.
    """
    group_keys = ["stored_date", "department"]
    referrals = filter_departments(
        archive.withColumns(
            {
                "stored_date": arrival.stored_date(),
                "department": arrival.stripped_department(),
            }
        ),
        targets,
    )
    sample_hash = xxhash64(lit(seed), "archive_id")
    sample_window = Window.partitionBy(*group_keys).orderBy(sample_hash, "archive_id")
    group_sizes = referrals.groupBy(*group_keys).agg(count("*").alias("group_size"))
    return (
        referrals.select(
            *group_keys, row_number().over(sample_window).alias("pick_no"), "archive_id"
        )
        .filter(col("pick_no") <= sample_size)
        .join(group_sizes, group_keys)
        .withColumn("weight", col("group_size") / least("group_size", lit(sample_size)))
    )
