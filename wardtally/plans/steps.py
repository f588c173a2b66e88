"""Queries that run each loader, consumer, report and dashboard step in isolation.

Each returns one step's output for a full table, to help trace an unexpected metric to its cause.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    count,
    get,
    inline,
    octet_length,
    posexplode,
    posexplode_outer,
)

from wardtally.functions import arrival
from wardtally.functions.entries import get_last_by_name
from wardtally.jobs.loader import publish_exports
from wardtally.operators import (
    cleaning,
    dashboard,
    exports,
    kpis,
    messages,
    readings,
    running,
)
from wardtally.operators.cleaning import CleaningRules
from wardtally.plans.moments import AS_OF
from wardtally.schemas import ARRIVAL_COLUMNS
from wardtally.session import new_scratch_path
from wardtally.sources import metrics
from wardtally.sources.dataset import Dataset
from wardtally.sources.topics import JsonLinesTopic
from wardtally.streaming.totals import MetricsPublisher, RunningAggregate


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CSV cell as raw text, with the column name from its file's header."""
    records = exports.explode_chunks(_load_chunks(spark, data_dir))
    return records.select("*", posexplode("cells").alias("index", "cell")).select(
        "file_id",
        "record_no",
        (col("index") + 1).alias("cell_no"),
        get("header", "index").alias("name"),
        "cell",
    )


def clean_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's trimmed column names and the cell position each maps to."""
    headers = exports.clean_headers(
        _load_chunks(spark, data_dir).filter("records_before = 0")
    )
    names = headers.select(
        "file_id", posexplode_outer("header").alias("index", "name")
    ).dropna()
    return names.select("file_id", (col("index") + 1).alias("cell_no"), "name")


def clean_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CSV field after trimming whitespace and padding short records."""
    fields = inline(arrays_zip("names", "cells")).alias("field_name", "field_text")
    return _load_clean_records(spark, data_dir).select("file_id", "record_no", fields)


def restamp_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV record's date before and after the loader replaces it with the load time."""
    date = get_last_by_name(col("cells"), col("names"), exports.DATE_FIELD)
    records = _load_clean_records(spark, data_dir).withColumn("exported", date)
    restamped = exports.restamp_column(records, exports.DATE_FIELD, col("loaded_at"))
    return restamped.select("file_id", "record_no", "exported", date.alias("restamped"))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each cleaned CSV record as JSON, preserving its exported date."""
    encoded = messages.encode_messages(_load_clean_records(spark, data_dir))
    return encoded.select("file_id", "record_no", "field_count", "payload")


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV exports as JSON Lines, and return the lines written."""
    topic = JsonLinesTopic(new_scratch_path(spark, "topic"))
    publish_exports(Dataset(spark, data_dir).exports(), topic)
    return spark.read.text(topic.folder).toDF("payload")


def scan_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic as a stream, and return message and byte counts per partition."""

    def aggregate_by_partition(stream: DataFrame) -> DataFrame:
        return stream.groupBy("log_partition").agg(
            count("*").alias("messages"),
            F.sum(octet_length("payload")).alias("payload_bytes"),
        )

    job = RunningAggregate(
        spark, new_scratch_path(spark, "scan"), aggregate_by_partition
    )
    return job.catch_up(Dataset(spark, data_dir).message_stream())


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into an ``is_arrival`` flag, six raw fields and an extra field count."""
    decoded = messages.decode_messages(Dataset(spark, data_dir).messages())
    extra_field_count = array_size("extra").alias("extra_fields")
    return decoded.select(
        "message_id", "is_arrival", *ARRIVAL_COLUMNS, extra_field_count
    )


def stamp_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arrival's ingest time and any producer-supplied value it overrides."""
    arrivals = messages.decode_arrivals(
        Dataset(spark, data_dir).messages(), {"stored_at": "claimed"}
    )
    return arrivals.select("message_id", "claimed", "stored_at")


def scan_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six raw fields and the ingest time of every archive row."""
    return (
        Dataset(spark, data_dir)
        .archive()
        .select("archive_id", *ARRIVAL_COLUMNS, "stored_at")
    )


def trailing_window(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the raw archive rows in the last-hour report window."""
    return kpis.filter_trailing_window(scan_archive(spark, data_dir), as_of)


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive row's age and wait, both raw and coerced using the window rules."""
    coerced = cleaning.coerce_measures(Dataset(spark, data_dir).archive())
    return coerced.select(
        "archive_id", "patient_age", "patient_waittime", "age", "wait_time"
    )


def coerce_measure_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each archive row's age and wait using the running rules."""
    coerced = cleaning.coerce_measure_pair(Dataset(spark, data_dir).archive())
    return coerced.select("archive_id", "age", "wait_time", "measures_valid")


def normalize_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each distinct admission flag value in the archive using both rule sets."""
    flags = _count_by_value(spark, data_dir, "patient_admission_flag")
    for rules in CleaningRules:
        flags = cleaning.normalize_flag(flags, rules)
        flags = flags.withColumnRenamed("admission_flag", f"{rules.value}_flag")
    return flags


def normalize_department_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each distinct department value in the archive using the window rules."""
    return cleaning.normalize_department_window(
        _count_by_value(spark, data_dir, "department_referral")
    )


def normalize_department_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each distinct department value in the archive using the running rules."""
    return cleaning.normalize_department_running(
        _count_by_value(spark, data_dir, "department_referral")
    )


def filter_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the archive to target department referrals using the window rules."""
    targets = Dataset(spark, data_dir).targets()
    referrals = kpis.filter_departments(_load_clean_archive(spark, data_dir), targets)
    return referrals.select("archive_id", "department", "stored_at")


def arrival_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals in the full archive."""
    return kpis.arrival_count(Dataset(spark, data_dir).archive())


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions and discharges in the full archive using the window rules."""
    return kpis.status_counts(_load_clean_archive(spark, data_dir))


def measure_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean wait and mean age using the window rules, which include imputed zeros."""
    arrivals = _load_clean_archive(spark, data_dir).withColumn(
        "stored_date", arrival.stored_date()
    )
    return kpis.measure_means(arrivals, ["stored_date"])


def department_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referrals per target department in the full archive using the window rules."""
    return kpis.department_counts(filter_departments(spark, data_dir))


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running arrival count once the stream has caught up."""
    return _run_streaming_aggregate(spark, data_dir, kpis.arrival_count)


def running_department_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts for all departments, target or not, once the stream has caught up."""
    return _run_streaming_aggregate(spark, data_dir, kpis.department_counts)


def running_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running sums of age and wait once the stream has caught up."""
    return _run_streaming_aggregate(spark, data_dir, kpis.measure_totals)


def running_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running admission and discharge counts once the stream has caught up."""
    return _run_streaming_aggregate(spark, data_dir, kpis.status_counts)


def publish_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-department counter updates from the stream, and return the latest version."""
    job = MetricsPublisher(spark, new_scratch_path(spark, "metrics"))
    return job.catch_up(Dataset(spark, data_dir).message_stream())


def scan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's counters, and read their five totals back as a dashboard does."""
    path = new_scratch_path(spark, "metrics")
    counters = running.running_metrics(Dataset(spark, data_dir).archive())
    metrics.metrics_table(spark, path).replace(counters)
    return running.metric_totals(metrics.scan_metrics(spark, path))


def coerce_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each reading's three counts to integers."""
    counts = (
        Dataset(spark, data_dir)
        .readings()
        .select("reading_id", *readings.COUNT_COLUMNS)
    )
    return readings.coerce_counts(counts, readings.COUNT_COLUMNS)


def coerce_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each reading's two sums to finite numbers."""
    totals = (
        Dataset(spark, data_dir)
        .readings()
        .select("reading_id", *readings.TOTAL_COLUMNS)
    )
    return readings.coerce_totals(totals, readings.TOTAL_COLUMNS)


def running_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded all-time mean wait and mean age for each reading."""
    totals = readings.parse_readings(Dataset(spark, data_dir).readings())
    return dashboard.add_running_means(totals).select(
        "reading_id", "avg_wait", "avg_age"
    )


def format_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each reading's means to two decimals, as numbers and as text with report units."""
    formatted = dashboard.format_kpis(
        running_means(spark, data_dir), "minutes", "years"
    )
    return formatted.drop("avg_wait", "avg_age")


def summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's five summary rows for the full archive using the running rules."""
    counters = running.running_metrics(Dataset(spark, data_dir).archive())
    return dashboard.summary_table(running.metric_totals(counters))


def _load_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.split_exports(Dataset(spark, data_dir).exports())


def _load_clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    chunks = exports.clean_headers(_load_chunks(spark, data_dir))
    return exports.clean_values(exports.explode_chunks(chunks))


def _load_clean_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean(Dataset(spark, data_dir).archive(), CleaningRules.WINDOW)


def _count_by_value(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return (
        Dataset(spark, data_dir)
        .archive()
        .groupBy(column)
        .agg(count("*").alias("arrivals"))
    )


def _run_streaming_aggregate(
    spark: SparkSession, data_dir: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def aggregate_messages(stream: DataFrame) -> DataFrame:
        return aggregate(
            cleaning.clean(messages.decode_arrivals(stream), CleaningRules.RUNNING)
        )

    job = RunningAggregate(
        spark, new_scratch_path(spark, "running"), aggregate_messages
    )
    return job.catch_up(Dataset(spark, data_dir).message_stream())
