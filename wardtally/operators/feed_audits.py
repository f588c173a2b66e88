"""Data quality audits of the CSV exports and the topic, and topic-to-archive reconciliation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_max,
    bit_or,
    broadcast,
    btrim,
    call_function,
    col,
    concat,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    map_entries,
    max_by,
    min_by,
    nullif,
    pmod,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from wardtally.functions import arrival, csv_text, json_text
from wardtally.functions.entries import in_effect
from wardtally.functions.text import fingerprint, strip
from wardtally.functions.times import timestamp_literal, utc_date
from wardtally.operators.exports import split_exports
from wardtally.operators.joins import lookup
from wardtally.operators.messages import decode_arrivals, parse_payloads
from wardtally.operators.ordered import add_previous_non_null, add_row_number
from wardtally.schemas import ARRIVAL_FIELDS, FIELD_LIST_TYPE
from wardtally.session import materialize


def csv_file_audit(exports: DataFrame) -> DataFrame:
    """Report each file's header problems, ragged records and any earlier file it duplicates."""
    text = col("file_text")
    chunks = split_exports(
        exports.drop("file_name").withColumns(
            {
                "digest": fingerprint(text),
                "has_bom": text.startswith(csv_text.BYTE_ORDER_MARK),
            }
        )
    )
    cell_counts = transform("records", lambda record: size(csv_text.cells(record)))
    header_size = size("header")
    file_stats = materialize(
        chunks.withColumn("widths", cell_counts)
        .groupBy("file_id", "loaded_at", "digest", "has_bom", "header")
        .agg(
            F.sum(size("widths")).alias("records"),
            F.sum(size(F.filter("widths", lambda n: n < header_size))).alias(
                "short_records"
            ),
            F.sum(size(F.filter("widths", lambda n: n > header_size))).alias(
                "long_records"
            ),
        )
    )
    earliest_file_id = min_by("file_id", struct("loaded_at", "file_id"))
    duplicates = (
        file_stats.groupBy("digest")
        .agg(earliest_file_id.alias("original"), count("*").alias("deliveries"))
        .filter(col("deliveries") > 1)
    )
    distinct_names = array_distinct(transform("header", strip))
    missing_fields = array_except(lit(sorted(ARRIVAL_FIELDS)), distinct_names)
    return lookup(
        file_stats,
        duplicates,
        ["digest"],
        matches="deliveries",
        spread_by="file_id",
        how="left",
    ).select(
        "file_id",
        "has_bom",
        header_size.alias("header_cells"),
        (header_size - size(distinct_names)).alias("colliding_names"),
        array_join(missing_fields, "|").alias("missing_fields"),
        "records",
        "short_records",
        "long_records",
        nullif("original", "file_id").alias("copy_of"),
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report the top-level fields and JSON types in each day's arrivals, flagging new fields."""
    tagged = messages.select(
        utc_date("received_at").alias("received_date"),
        json_text.tag_strings(col("payload")).alias("payload"),
    )
    # Append a null sentinel entry to each arrival to count daily arrivals in the same pass.
    fields = inline(array_append(in_effect(col("fields")), lit(None)))
    field_counts = materialize(
        parse_payloads(tagged, json_text.ALL_FIELDS_SCHEMA)
        .filter("is_arrival")
        .withColumn("fields", map_entries("content").cast(FIELD_LIST_TYPE))
        .select("received_date", fields)
        .groupBy(
            "received_date",
            json_text.untag(col("field_name")).alias("field_name"),
            json_text.tagged_type(col("field_text")).alias("json_type"),
        )
        .agg(count("*").alias("messages"))
    )
    name = col("field_name")
    daily_totals = field_counts.filter(name.isNull()).select(
        "received_date", col("messages").alias("arrivals")
    )
    first_seen = F.min("received_date").over(Window.partitionBy(name))
    return (
        field_counts.filter(name.isNotNull())
        # Safe to broadcast: one row per calendar day, regardless of message volume.
        .join(broadcast(daily_totals), "received_date")
        .withColumn("share", col("messages") / col("arrivals"))
        .withColumn("is_known", name.isin(*ARRIVAL_FIELDS))
        .withColumn("is_new", col("received_date") == first_seen)
        .drop("arrivals")
    )


def topic_offset_audit(messages: DataFrame) -> DataFrame:
    """Report each partition's offset gaps and the next offset to consume.

    Offsets are packed into 64-bit bitmap words before the shuffle. A gap is a run of zeros inside
    a word, or the missing range between one word's last offset and the next word's first.
    """
    offset = col("log_offset")
    bitmask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(offset, lit(64)).cast("int")
    )
    bitmaps = materialize(
        messages.groupBy("log_partition", shiftright(offset, 6).alias("word")).agg(
            bit_or(bitmask).alias("present"),
            count("*").alias("messages"),
            F.min(offset).alias("first"),
            F.max(offset).alias("last"),
            max_by("received_at", offset).alias("received_at"),
        )
    )
    inner_gaps = transform(split(btrim(F.bin("present"), lit("0")), "1+"), F.length)
    leading_gap = col("first") - col("previous") - 1
    gaps = F.filter(concat(array(leading_gap), inner_gaps), lambda length: length > 0)
    missing_count = aggregate(
        "holes", lit(0).cast("long"), lambda total, length: total + length
    )
    return (
        add_previous_non_null(
            bitmaps, ["log_partition"], ["word"], col("last"), "previous"
        )
        .withColumn("holes", gaps)
        .groupBy("log_partition")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_offset"),
            (F.max("last") + 1).alias("next_offset"),
            F.sum(size("holes")).alias("holes"),
            F.sum(missing_count).alias("missing_offsets"),
            zeroifnull(F.max(array_max("holes"))).alias("longest_hole"),
            max_by("received_at", "last").alias("last_received_at"),
        )
    )


def find_unmatched_records(
    archive: DataFrame, messages: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return messages without an archive row, and vice versa, within ``[start, end)``.

    Records with the same six fields are matched in time order, so the unmatched ones are the
    latest on the side that has more. Only deduplication keys that appear on both sides with
    different counts need to be ranked.
    """

    def in_period(time_col: str) -> Column:
        return (col(time_col) >= timestamp_literal(start)) & (
            col(time_col) < timestamp_literal(end)
        )

    def project_side(df: DataFrame, side: str, id_col: str) -> DataFrame:
        return df.select(
            lit(side).alias("side"),
            col(id_col).alias("source_id"),
            arrival.dedup_key().alias("identity"),
            col("stored_at").alias("seen_at"),
        )

    records = materialize(
        project_side(
            archive.filter(in_period("stored_at")), "archive", "archive_id"
        ).unionByName(
            project_side(
                decode_arrivals(messages.filter(in_period("received_at"))),
                "topic",
                "message_id",
            )
        )
    )
    topic_count = count_if(col("side") == "topic")
    archive_count = count_if(col("side") == "archive")
    key_counts = records.groupBy("identity").agg(
        when(topic_count > archive_count, "topic")
        .when(topic_count < archive_count, "archive")
        .alias("side"),
        greatest(topic_count, archive_count).alias("records"),
        least(topic_count, archive_count).alias("paired"),
    )
    candidates = lookup(
        records,
        key_counts.filter(col("side").isNotNull()),
        ["identity", "side"],
        matches="records",
        spread_by="source_id",
    )
    matched_count = col("paired")
    order = ["seen_at", "source_id"]
    ranked = add_row_number(
        candidates.filter(matched_count > 0), ["identity"], order, "place"
    )
    unmatched = ranked.filter(col("place") > matched_count).drop("place")
    return (
        candidates.filter(matched_count == 0)
        .unionByName(unmatched)
        .select("side", "source_id", "identity.patient_id", "seen_at")
    )
