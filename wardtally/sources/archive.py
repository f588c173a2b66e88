"""The permanent archive of raw arrivals and the quarantine table for invalid messages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardtally import schemas
from wardtally.functions import arrival
from wardtally.sources.tables import StoredTable, is_table


def archive_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the archive table, partitioned by the UTC date of ``stored_at``.

    ``origin`` identifies the source of ``archive_id``: ``archive`` for an ID from an exported
    archive, or ``topic`` for a message ID.
    """
    schema = f"{schemas.ARCHIVE_SCHEMA}, origin string, stored_date date"
    return StoredTable(spark, path, schema, day="stored_date")


def quarantine_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of messages that failed decoding, with their rejection reasons."""
    schema = """
        message_id bigint, log_partition bigint, log_offset bigint, received_at timestamp,
        reason string, payload string
    """
    return StoredTable(spark, path, schema, keys=schemas.POSITION_COLUMNS)


def scan_archive(
    spark: SparkSession, path: str, first_day: date = date.min
) -> DataFrame:
    """Read an archive table, or a plain Parquet export of one, with the declared schema.

    ``first_day`` prunes earlier partitions of an archive table; an export is read in full.
    """
    if is_table(spark, path):
        return archive_table(spark, path).read(first_day)
    return spark.read.schema(schemas.ARCHIVE_SCHEMA).parquet(path)


def rows_from_export(archive: DataFrame) -> DataFrame:
    """Add the archive table's ``origin`` and ``stored_date`` columns to exported rows."""
    origin = col("origin") if "origin" in archive.columns else lit("archive")
    return archive.withColumns({"origin": origin, "stored_date": arrival.stored_date()})


def rows_from_topic(arrivals: DataFrame) -> DataFrame:
    """Add the archive table's columns to decoded messages that have an ingest timestamp."""
    return rows_from_export(
        arrivals.withColumns({"archive_id": col("message_id"), "origin": lit("topic")})
    )
