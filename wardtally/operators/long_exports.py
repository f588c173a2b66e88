"""Split CSV files that are too large for one task into chunks of complete records.

Spark can split such a file on newlines, but a newline may fall inside a quoted cell, which depends
on all preceding text. Lines are therefore grouped into *splits* (the ``piece`` column), and each
split computes its final quote state for both possible initial states. These small summaries are
propagated in file order. If a split starts inside a quoted cell, the remainder of that record is
reassigned to the split where the record started.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    greatest,
    inline,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)

from wardtally.functions import csv_text
from wardtally.functions.numbers import floor_divide
from wardtally.operators.exports import chunks_to_messages, split_exports
from wardtally.operators.joins import lookup
from wardtally.operators.ordered import add_previous_non_null, add_prefix_sums
from wardtally.session import materialize, materialize_as_parquet

LINES_PER_SPLIT = 5000

_FILE, _PIECE = ["file_id"], ["piece"]


def may_contain_lines(exports: DataFrame) -> bool:
    """Return whether some rows may be single lines of large files, which need extra passes."""
    return "block" in exports.columns


def exports_to_messages(exports: DataFrame) -> DataFrame:
    """Build one message per CSV record from an exports table or ``CsvFolder`` output."""
    if not may_contain_lines(exports):
        return chunks_to_messages(split_exports(exports))
    chunks = split_exports(exports.filter("block IS NULL").drop("block", "file_name"))
    lines = exports.filter("block IS NOT NULL")
    if not lines.isEmpty():
        chunks = chunks.unionByName(split_long_exports(lines))
    return chunks_to_messages(chunks)


def split_long_exports(
    lines: DataFrame, lines_per_split: int = LINES_PER_SPLIT
) -> DataFrame:
    """Assemble each file's lines into chunks in the same format as ``split_exports``.

    Each row's ``file_text`` is one line. Lines within a ``block`` must still be in read order.
    """
    split_id = struct("block", floor_divide(col("line"), lines_per_split).alias("part"))
    splits = materialize_as_parquet(
        # A retried task reads the same lines in the same order, so these ids are deterministic.
        lines.withColumn("line", monotonically_increasing_id())
        .withColumn("text", concat("file_text", lit("\n")))
        .groupBy("file_id", "loaded_at", split_id.alias("piece"))
        .agg(_concat_ordered("line").alias("text"))
    )
    text, remainder = col("text"), col("rest")
    fragments = array(
        struct(col("begun_in").alias("owner"), remainder.alias("text")),
        struct(
            col("piece").alias("owner"),
            substr(text, length(remainder) + 1).alias("text"),
        ),
    )
    records = (
        splits.join(_resolve_record_boundaries(splits), _FILE + _PIECE)
        .withColumn(
            "rest",
            when(col("in_cell"), csv_text.extract_record_remainder(text)).otherwise(""),
        )
        .select("file_id", "loaded_at", col("piece").alias("source"), inline(fragments))
        .filter(text != "")
        .groupBy("file_id", "loaded_at", col("owner").alias("piece"))
        # Prepend a newline so a record's first character is not mistaken for a byte order mark.
        .agg(
            csv_text.split_records(concat(lit("\n"), _concat_ordered("source"))).alias(
                "records"
            )
        )
    )
    return _with_headers(materialize_as_parquet(records))


def _resolve_record_boundaries(splits: DataFrame) -> DataFrame:
    """Flag splits that start ``in_cell`` and find where that record started (``begun_in``)."""
    text = col("text")
    end_if_unquoted = col("if_outside")
    end_if_quoted = col("if_inside")
    transitions = materialize(
        splits.select(
            "file_id",
            "piece",
            csv_text.ends_in_quoted_cell(text).alias("if_outside"),
            csv_text.ends_in_quoted_cell(concat(lit('"'), text)).alias("if_inside"),
            (csv_text.extract_record_remainder(text) != text).alias("holds_more"),
        )
    )
    # A split with equal end states resets the quote state. Any other preserves or toggles it.
    toggle_count = col("sum_before")
    with_toggles = add_prefix_sums(
        transitions, _FILE, _PIECE, (end_if_unquoted & ~end_if_quoted).cast("long")
    )
    reset_state = when(
        end_if_unquoted == end_if_quoted, end_if_unquoted.cast("long") - toggle_count
    )
    with_resets = add_previous_non_null(
        materialize(with_toggles), _FILE, _PIECE, reset_state, "settled"
    )
    quote_states = with_resets.withColumn(
        "in_cell", (toggle_count + zeroifnull("settled")) % 2 == 1
    )
    start_split = when(~col("in_cell") | col("holds_more"), col("piece"))
    boundaries = add_previous_non_null(
        materialize(quote_states), _FILE, _PIECE, start_split, "begun_in"
    )
    return boundaries.select("file_id", "piece", "in_cell", "begun_in")


def _with_headers(splits: DataFrame) -> DataFrame:
    """Compute each split's record offset and attach its file's first record as ``header``."""
    records = col("records")
    offset = col("sum_before")
    splits = splits.filter(size(records) > 0)
    sizes = materialize(
        splits.select(
            "file_id", "piece", size(records).alias("size"), records[0].alias("first")
        )
    )
    headers = sizes.groupBy("file_id").agg(
        csv_text.cells(min_by("first", "piece")).alias("header"),
        count("*").alias("pieces"),
    )
    with_offsets = add_prefix_sums(sizes, _FILE, _PIECE, col("size"))
    split_metadata = lookup(
        with_offsets, headers, _FILE, matches="pieces", spread_by="piece"
    )
    data_records = when(offset == 0, F.slice(records, 2, col("size"))).otherwise(
        records
    )
    return splits.join(split_metadata, _FILE + _PIECE).select(
        "file_id",
        "loaded_at",
        "header",
        greatest(offset - 1, lit(0)).alias("records_before"),
        data_records.alias("records"),
    )


def _concat_ordered(order: str) -> Column:
    return array_join(sort_array(collect_list(struct(order, "text")))["text"], "")
