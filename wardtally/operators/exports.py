"""Loader transformations from CSV exports to messages, for batch and streaming DataFrames.

Each file is split into *chunks* of records, each with the file's ``header``, so that one large
file can be processed in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    from_json,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from wardtally.functions import csv_text, json_text
from wardtally.functions.entries import is_overridden
from wardtally.functions.text import strip_each
from wardtally.functions.times import clock_text
from wardtally.operators.messages import encode_messages
from wardtally.schemas import ARRIVAL_FIELDS

RECORDS_PER_CHUNK = 500
DATE_FIELD = "Patient Admin Date"
# Padding value for records with fewer cells than the header.
MISSING_CELL = "None"


def split_exports(exports: DataFrame) -> DataFrame:
    """Split each ``file_text`` into chunks with ``header``, ``records_before`` and ``records``.

    A file without records yields one empty chunk. Chunks are rebalanced across partitions.
    """
    lines = col("lines")
    header = coalesce(csv_text.cells(get(lines, 0)), array())
    offsets = sequence(
        lit(0), greatest(size(lines) - 2, lit(0)), lit(RECORDS_PER_CHUNK)
    )

    def build_chunk(offset: Column) -> Column:
        return struct(
            header.alias("header"),
            offset.cast("long").alias("records_before"),
            F.slice(lines, offset + 2, RECORDS_PER_CHUNK).alias("records"),
        )

    return (
        exports.withColumn("lines", csv_text.split_records(col("file_text")))
        .select(
            *exports.drop("file_text").columns, inline(transform(offsets, build_chunk))
        )
        .hint("rebalance", "file_id", "records_before")
    )


def clean_headers(chunks: DataFrame) -> DataFrame:
    """Strip the names in ``header`` and null out duplicates, keeping the last occurrence.

    Adds ``names``, which lists the remaining non-null names.
    """
    header = col("header")
    deduplicated = transform(
        header, lambda name, index: when(~is_overridden(header, index), name)
    )
    return (
        chunks.withColumn("header", strip_each(header))
        .withColumn("header", deduplicated)
        .withColumn("names", array_compact(header))
    )


def explode_chunks(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with its 1-based ``record_no`` in the file and raw ``cells``."""
    return (
        chunks.select("*", posexplode("records").alias("index", "record"))
        .withColumn("record_no", col("records_before") + col("index") + 1)
        .withColumn("cells", csv_text.cells(col("record")))
        .drop("records", "records_before", "index", "record")
    )


def clean_values(records: DataFrame) -> DataFrame:
    """Normalize ``cells`` to one stripped value per entry in ``names``.

    Empty cells stay empty, missing cells become the string ``None`` and extra cells are dropped.
    """
    header = col("header")
    cells = col("cells")
    header_size = size("header")
    padding = array_repeat(lit(MISSING_CELL), header_size - size(cells))
    named_cells = F.filter(cells, lambda _, index: header[index].isNotNull())
    return (
        records.withColumn(
            "cells", F.slice(concat(strip_each(cells), padding), 1, header_size)
        )
        .withColumn(
            "cells", when(size("names") == header_size, cells).otherwise(named_cells)
        )
        .drop("header")
    )


def restamp_column(records: DataFrame, field_name: str, timestamp: Column) -> DataFrame:
    """Overwrite the ``field_name`` cell, where present, with ``timestamp`` as a UTC string."""
    cells = col("cells")
    position = array_position("names", field_name).cast("int")
    before = F.slice(cells, 1, position - 1)
    after = F.slice(cells, position + 1, size(cells))
    updated_cells = concat(before, array(clock_text(timestamp)), after)
    return records.withColumn(
        "cells", when(position > 0, updated_cells).otherwise(cells)
    )


def chunks_to_messages(chunks: DataFrame) -> DataFrame:
    """Build one cleaned message per record, overwriting its date field with the load time.

    The file id becomes ``log_partition``, the record number ``log_offset`` and the load time
    ``received_at``.
    """
    records = clean_values(explode_chunks(clean_headers(chunks)))
    return encode_messages(
        restamp_column(records, DATE_FIELD, col("loaded_at"))
    ).select(
        xxhash64("file_id", "record_no").alias("message_id"),
        col("file_id").alias("log_partition"),
        col("record_no").alias("log_offset"),
        col("loaded_at").alias("received_at"),
        "payload",
    )


def published_records(messages: DataFrame) -> DataFrame:
    """Parse the arrival fields from loader-produced messages, keyed by file and record number."""
    fields = col("fields")
    return messages.withColumn(
        "fields", from_json("payload", json_text.ALL_FIELDS_SCHEMA)
    ).select(
        col("log_partition").alias("file_id"),
        col("log_offset").alias("record_no"),
        *(fields[name].alias(column) for name, column in ARRIVAL_FIELDS.items()),
        size(fields).alias("field_count"),
        "payload",
    )
