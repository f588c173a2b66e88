"""Jobs that load, repair and backfill the archive without modifying their inputs."""

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from wardtally import schemas
from wardtally.operators import repairs
from wardtally.operators.messages import (
    decode_fields,
    decode_messages,
    get_rejected_messages,
    stamp_ingest_time,
)
from wardtally.session import materialize_as_parquet
from wardtally.sources.archive import (
    archive_table,
    quarantine_table,
    rows_from_export,
    rows_from_topic,
)
from wardtally.sources.tables import publish


def partition_archive(export: DataFrame, path: str) -> DataFrame:
    """Load an export into the archive table at ``path`` and return the table's manifest.

    Atomically overwrites the daily partitions present in the export and leaves the rest intact.
    Raises ``ValueError`` before writing anything if the export does not match the archive schema.
    """
    table = archive_table(export.sparkSession, path)
    table.replace_days(
        rows_from_export(schemas.require_schema(export, schemas.ARCHIVE_SCHEMA))
    )
    return repairs.build_daily_manifest(table.read())


def repair_headers(archive: DataFrame, path: str) -> DataFrame:
    """Write the archive with whitespace-padded field names repaired, and return the new rows.

    The output files also store a ``renamed`` count, which archive readers ignore.
    """
    table = archive_table(archive.sparkSession, path)
    table = dataclasses.replace(table, schema=f"{table.schema}, renamed int")
    table.replace(rows_from_export(repairs.repair_field_names(archive)))
    extra_field_count = size("extra.field_name").alias("extra_fields")
    return table.read().select(
        "archive_id", *schemas.ARRIVAL_COLUMNS, "renamed", extra_field_count
    )


def deduplicate_archive(
    archive: DataFrame, path: str, duplicates_path: str
) -> DataFrame:
    """Write the deduplicated archive and a mapping from each removed id to its retained id."""
    rows = rows_from_export(archive)
    duplicates = publish(repairs.find_duplicate_rows(rows), duplicates_path)
    table = archive_table(archive.sparkSession, path)
    dataclasses.replace(table, rebalances=False).replace(
        repairs.remove_rows(rows, duplicates)
    )
    return repairs.count_duplicates(table.read(), duplicates)


def quarantine_rejects(messages: DataFrame, path: str) -> DataFrame:
    """Upsert undecodable messages into the quarantine table, and return the table."""
    table = quarantine_table(messages.sparkSession, path)
    table.upsert(get_rejected_messages(decode_fields(messages, {})))
    return table.read()


def merge_topic(
    messages: DataFrame,
    path: str,
    quarantine_path: str,
    start_from: DataFrame | None = None,
) -> DataFrame:
    """Append topic records missing from the archive table at ``path``, and return the table.

    ``start_from`` is an optional export used to seed the table once, before the merge. Each step
    is atomic, so rerunning an interrupted job produces the same table.
    """
    spark = messages.sparkSession
    table = archive_table(spark, path)
    if start_from is not None:
        table.append(rows_from_export(start_from), label="initial-copy")
    decoded = materialize_as_parquet(decode_messages(messages))
    quarantine_table(spark, quarantine_path).upsert(get_rejected_messages(decoded))
    arrivals = stamp_ingest_time(decoded.filter("is_arrival"), col("received_at"))
    table.append(rows_from_topic(repairs.find_missing_arrivals(arrivals, table.read())))
    return table.read()
