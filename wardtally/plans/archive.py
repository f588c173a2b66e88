"""Queries that load, repair, backfill and replay the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardtally.jobs import loader, maintenance
from wardtally.schemas import ARRIVAL_COLUMNS
from wardtally.session import new_scratch_path
from wardtally.sources.dataset import Dataset
from wardtally.sources.topics import JsonLinesTopic


def partition_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported archive into a table partitioned by day, and return its manifest."""
    # Infer the schema from the files so the job can validate it against the declared schema.
    export = spark.read.parquet(Dataset(spark, data_dir).path("arrival_archive"))
    return maintenance.partition_archive(export, new_scratch_path(spark, "archive"))


def clean_archive_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move values stored under whitespace-padded field names to the correct columns."""
    archive = Dataset(spark, data_dir).archive()
    return maintenance.repair_headers(archive, new_scratch_path(spark, "archive"))


def dedupe_archive_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retries and replays, and return each retained row with its duplicate count."""
    scratch_dir = new_scratch_path(spark, "dedupe")
    archive = Dataset(spark, data_dir).archive()
    return maintenance.deduplicate_archive(
        archive, f"{scratch_dir}/archive", f"{scratch_dir}/removed"
    )


def merge_topic_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the archive with the topic records it is missing."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "merge")
    merged = maintenance.merge_topic(
        dataset.messages(),
        f"{scratch_dir}/archive",
        f"{scratch_dir}/quarantine",
        dataset.archive(),
    )
    source_id = col("archive_id").alias("source_id")
    return merged.select("origin", source_id, *ARRIVAL_COLUMNS, "stored_at")


def republish_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the archive as JSON Lines to replay history to a new consumer."""
    topic = JsonLinesTopic(new_scratch_path(spark, "topic"))
    return loader.republish_archive(Dataset(spark, data_dir).archive(), topic)
