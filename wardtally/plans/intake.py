"""Arrival ingestion: the loader, the consumer and the two end-to-end pipelines."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    lit,
    sort_array,
    transform,
    unix_micros,
)

from wardtally import schemas
from wardtally.functions.times import EPOCH
from wardtally.jobs.loader import publish_exports
from wardtally.jobs.maintenance import quarantine_rejects
from wardtally.operators import cleaning
from wardtally.operators.exports import published_records
from wardtally.operators.messages import decode_arrivals
from wardtally.session import new_scratch_path
from wardtally.sources.dataset import Dataset
from wardtally.sources.topics import ParquetTopic
from wardtally.streaming.consumer import Archiver, Consumer
from wardtally.streaming.intake import exports_to_dashboard, exports_to_report
from wardtally.streaming.live import LiveService, cache_table, document_table


def publish_csv_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each CSV record as a cleaned JSON message, and return the messages in the sink."""
    topic = ParquetTopic(new_scratch_path(spark, "topic"))
    publish_exports(Dataset(spark, data_dir).exports(), topic)
    return published_records(
        spark.read.schema(schemas.MESSAGES_SCHEMA).parquet(topic.folder)
    )


def consume_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and count the message stream, and return the counters with the archive's counts."""
    consumer = Consumer(spark, new_scratch_path(spark, "consumer"))
    consumer.start(Dataset(spark, data_dir).message_stream()).awaitTermination()
    return consumer.audited_result()


def append_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the message stream into the archive, and return its rows with extra fields as text."""
    archiver = Archiver(spark, new_scratch_path(spark, "archiver"))
    key_value_pairs = transform(
        sort_array("extra"),
        lambda field: concat_ws("", field["field_name"], lit("="), field["field_text"]),
    )
    return archiver.catch_up(Dataset(spark, data_dir).message_stream()).select(
        col("archive_id").alias("message_id"),
        *schemas.ARRIVAL_COLUMNS,
        array_join(key_value_pairs, "|").alias("extra_text"),
        "stored_at",
        "stored_date",
    )


def files_to_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and archive all CSV exports, then report on the hour ending at the latest load."""
    dataset = Dataset(spark, data_dir)
    latest_load_us = dataset.exports().agg(unix_micros(F.max("loaded_at"))).first()[0]
    as_of = EPOCH + timedelta(microseconds=latest_load_us or 0)
    return exports_to_report(
        dataset.export_stream(), new_scratch_path(spark, "intake"), as_of
    )


def files_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, archive and count the CSV exports, then return the summary and department counts."""
    exports = Dataset(spark, data_dir).export_stream()
    return exports_to_dashboard(exports, new_scratch_path(spark, "intake"))


def broker_to_live_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live service until the topic is drained; return the cache and the document count."""
    scratch_dir = new_scratch_path(spark, "live")
    documents = document_table(spark, f"{scratch_dir}/documents")
    cache = cache_table(spark, f"{scratch_dir}/cache")
    service = LiveService(spark, scratch_dir, documents, cache)
    query = service.start(
        Dataset(spark, data_dir).message_stream(), timedelta(milliseconds=100)
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    document_count = documents.read().agg(lit("documents"), count("*").cast("double"))
    return cache.read().union(document_count)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that are not exactly one JSON object, with the rejection reason."""
    return quarantine_rejects(
        Dataset(spark, data_dir).messages(), new_scratch_path(spark, "quarantine")
    )


def invalid_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arrivals in the topic whose age or wait fails validation for the running counters."""
    return cleaning.find_invalid_measures(
        decode_arrivals(Dataset(spark, data_dir).messages())
    )


def clean_arrivals_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's arrivals as a typed table, cleaned using the running rules."""
    arrivals = decode_arrivals(Dataset(spark, data_dir).messages())
    return cleaning.clean(arrivals, cleaning.CleaningRules.RUNNING).select(
        "message_id",
        "patient_id",
        "age",
        "wait_time",
        "measures_valid",
        "admission_flag",
        "department",
        "stored_at",
    )
