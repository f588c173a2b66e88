"""Jobs that publish messages to a topic from CSV exports or from the archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from wardtally.functions import arrival
from wardtally.operators.long_exports import exports_to_messages
from wardtally.operators.messages import extract_archive_fields, encode_messages
from wardtally.sources.csv_files import CSV_GLOB, LONG_FILE_BYTES, CsvFolder
from wardtally.sources.topics import Topic, publish_messages


def load_csv_folder(
    spark: SparkSession,
    folder: str,
    topic: Topic,
    clock: Column | None = None,
    long_file_bytes: int = LONG_FILE_BYTES,
    pattern: str = CSV_GLOB,
) -> list[str]:
    """Publish one JSON message per record for every file in a ``CsvFolder``.

    Returns the names of the skipped folder entries, which are also logged.
    """
    csv_folder = CsvFolder(spark, folder, clock, long_file_bytes, pattern)
    skipped_names = csv_folder.left_out()
    publish_exports(csv_folder.read(), topic)
    return skipped_names


def publish_exports(exports: DataFrame, topic: Topic) -> None:
    """Publish one JSON message per record for every export in ``exports``."""
    publish_messages(exports_to_messages(exports), topic)


def republish_archive(archive: DataFrame, topic: Topic) -> DataFrame:
    """Replay the archive to a topic with all values unchanged, and return the published rows."""
    encoded = encode_messages(extract_archive_fields(archive))
    messages = encoded.select(
        col("archive_id").alias("message_id"),
        unix_date(arrival.stored_date()).cast("long").alias("log_partition"),
        col("archive_id").alias("log_offset"),
        col("stored_at").alias("received_at"),
        "payload",
    )
    publish_messages(messages, topic)
    return encoded.select("archive_id", "stored_at", "field_count", "payload")
