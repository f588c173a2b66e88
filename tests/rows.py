"""Helpers for building test input rows. All patient data is synthetic."""

import json
import uuid
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardtally.schemas import ARRIVAL_COLUMNS, ARRIVAL_FIELDS, TARGET_DEPARTMENTS

COUNTERS = (
    "total_patients",
    "admitted_count",
    "discharged_count",
    "total_age",
    "total_wait",
)

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_SCHEMAS = {
    "arrival_archive": {
        "archive_id": _ID,
        **dict.fromkeys(ARRIVAL_COLUMNS, _TEXT),
        "extra": pa.list_(pa.struct({"field_name": _TEXT, "field_text": _TEXT})),
        "stored_at": _TIME,
    },
    "arrival_messages": {
        **dict.fromkeys(["message_id", "log_partition", "log_offset"], _ID),
        "received_at": _TIME,
        "payload": _TEXT,
    },
    "arrival_files": {
        "file_id": _ID,
        "file_name": _TEXT,
        "loaded_at": _TIME,
        "file_text": _TEXT,
    },
    "counter_readings": {
        "reading_id": _ID,
        "store_id": _ID,
        "read_at": _TIME,
        **dict.fromkeys(COUNTERS, _TEXT),
        "department_counts": pa.list_(
            pa.struct({"department": _TEXT, "patients": _TEXT})
        ),
    },
    "target_departments": {"department": _TEXT, "list_position": pa.int32()},
}
TARGETS = [
    {"department": name, "list_position": position}
    for position, name in enumerate(TARGET_DEPARTMENTS, 1)
]


def utc(text: str) -> datetime:
    """Parse an ISO 8601 timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_archive_row(
    row_id,
    timestamp,
    patient="p",
    age="40",
    wait="10",
    flag="True",
    department="None",
    **overrides,
) -> dict:
    """Build an archive row. Use ``overrides`` to set any column by name."""
    fields = dict(zip(ARRIVAL_COLUMNS, [patient, None, age, wait, flag, department]))
    return {
        "archive_id": row_id,
        **fields,
        "extra": [],
        "stored_at": timestamp,
        **overrides,
    }


def make_message(message_id, received_at, payload, partition=0) -> dict:
    """Build a message row whose offset equals its ID."""
    return {
        "message_id": message_id,
        "log_partition": partition,
        "log_offset": message_id,
        "received_at": received_at,
        "payload": payload,
    }


def fields_of(row: dict) -> dict:
    """Return an archive row's values by source field name, keeping the last of duplicate names."""
    extra_fields = [
        entry for entry in row["extra"] or [] if entry and entry[0] is not None
    ]
    return {name: row[column] for name, column in ARRIVAL_FIELDS.items()} | dict(
        extra_fields
    )


def to_message(row: dict) -> dict:
    """Reconstruct the source message for an archive row."""
    return make_message(row["archive_id"], row["stored_at"], json.dumps(fields_of(row)))


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the given input table's schema."""
    return spark.createDataFrame(_as_arrow(table_name, rows))


def append_rows(folder: Path, table_name: str, rows: list[dict]) -> str:
    """Append rows to a table in ``folder`` as a new Parquet file and return the table path."""
    path = folder / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(_as_arrow(table_name, rows), path / f"{uuid.uuid4().hex}.parquet")
    return str(path)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write ``tables`` and the default targets, two files each, and return the dataset path."""
    defaults = dict.fromkeys(_SCHEMAS, []) | {"target_departments": TARGETS}
    for table_name, rows in (defaults | tables).items():
        append_rows(folder, table_name, rows[::2])
        append_rows(folder, table_name, rows[1::2])
    return str(folder)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted by all columns."""
    return [tuple(row.values()) for row in collect_dicts(df.orderBy(*df.columns))]


def _as_arrow(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(_SCHEMAS[table_name]))
