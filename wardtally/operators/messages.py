"""Serialize arrivals to and from JSON messages, for batch and streaming DataFrames.

A message is an arrival if its payload is exactly one valid JSON object. Keys must match exactly,
duplicate keys keep their last value, and numbers, booleans and nested values are read as JSON text.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    current_timestamp,
    explode,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    size,
    to_json,
    when,
)
from pyspark.sql.types import DataType

from wardtally.functions import json_text
from wardtally.functions.entries import (
    are_valid_names,
    make_entry,
    zip_entries,
    in_effect,
    get_last_by_name,
    deduplicate_by_name,
)
from wardtally.schemas import ARRIVAL_FIELDS


def parse_payloads(messages: DataFrame, shape: DataType) -> DataFrame:
    """Parse payloads into ``content`` with schema ``shape``, setting ``is_arrival`` on success."""
    # Use a generator to parse the payload once; a plain column would be re-parsed by each filter.
    content = explode(array(json_text.parse_object(col("payload"), shape)))
    parsed = messages.withColumn("content", content)
    return parsed.withColumn("is_arrival", col("content").isNotNull())


def decode_fields(
    messages: DataFrame, fields: Mapping[str, str] = ARRIVAL_FIELDS
) -> DataFrame:
    """Add ``is_arrival`` and extract ``fields``, a mapping of JSON field name to column name."""
    parsed = parse_payloads(messages, json_text.schema_for_fields(fields))
    columns = {column: col("content")[name] for name, column in fields.items()}
    return parsed.withColumns(columns).drop("content")


def decode_arrivals(
    messages: DataFrame, fields: Mapping[str, str] = ARRIVAL_FIELDS
) -> DataFrame:
    """Return arrival messages with ``fields`` decoded and ``stored_at`` set to ``received_at``."""
    arrivals = decode_fields(messages, fields).filter("is_arrival").drop("is_arrival")
    return stamp_ingest_time(arrivals, col("received_at"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``is_arrival``, the six arrival columns and ``extra``, which holds all other fields.

    ``payload`` is set to null for arrivals and preserved for other messages. A producer-supplied
    ``stored_at`` is dropped because that name is reserved for the archive.
    """
    names = col("names")
    values = col("texts")
    is_standard = col("is_usual")
    known = list(ARRIVAL_FIELDS)
    reserved = [*known, "stored_at"]
    trailing = [
        F.slice(items, len(known) + 1, size(names)) for items in (names, values)
    ]
    # Fast path: most producers put the six fields first with no duplicates, so read by position.
    has_standard_layout = (
        F.slice(names, 1, len(known)) == lit(known)
    ) & are_valid_names(trailing[0], reserved)
    columns = {
        column: when(is_standard, values[index]).otherwise(
            get_last_by_name(values, names, name)
        )
        for index, (name, column) in enumerate(ARRIVAL_FIELDS.items())
    }
    deduplicated_extra = deduplicate_by_name(
        zip_entries(names, values), names, reserved
    )
    extra = when(is_standard, zip_entries(*trailing)).otherwise(deduplicated_extra)
    return (
        parse_payloads(messages, json_text.ALL_FIELDS_SCHEMA)
        .withColumn("payload", when(~col("is_arrival"), col("payload")))
        .withColumns({"names": map_keys("content"), "texts": map_values("content")})
        .withColumn("is_usual", has_standard_layout)
        .withColumns({**columns, "extra": extra})
        .drop("content", "names", "texts", "is_usual")
    )


def stamp_ingest_time(
    arrivals: DataFrame, timestamp: Column | None = None
) -> DataFrame:
    """Set ``stored_at`` to ``timestamp``, defaulting to the start time of the query or batch."""
    return arrivals.withColumn(
        "stored_at", current_timestamp() if timestamp is None else timestamp
    )


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return non-arrival messages with a reason: ``empty``, ``not_object`` or ``malformed``."""
    payload = col("payload")
    reason = (
        when(payload.isNull() | (btrim(payload, lit(" \t\r\n")) == ""), "empty")
        .when(json_text.is_json(payload), "not_object")
        .otherwise("malformed")
    )
    return decoded.filter(~col("is_arrival")).select(
        "message_id",
        "log_partition",
        "log_offset",
        "received_at",
        reason.alias("reason"),
        payload,
    )


def extract_archive_fields(archive: DataFrame) -> DataFrame:
    """Add ``names`` and ``cells``: the six arrival fields, then ``extra``, deduplicated by name."""
    known_fields = array(
        *(make_entry(lit(name), col(column)) for name, column in ARRIVAL_FIELDS.items())
    )
    fields = col("fields")
    return (
        archive.withColumn("fields", concat(known_fields, coalesce("extra", array())))
        .withColumn("fields", in_effect(fields))
        .withColumns({"names": fields["field_name"], "cells": fields["field_text"]})
        .drop("fields")
    )


def encode_messages(records: DataFrame) -> DataFrame:
    """Serialize distinct ``names`` and their ``cells`` to a JSON ``payload``; add ``field_count``."""
    payload = to_json(map_from_arrays("names", "cells"))
    encoded = records.withColumns({"field_count": size("names"), "payload": payload})
    return encoded.drop("names", "cells")
