"""Helpers for comparing a query's result with its reference SQL run in DuckDB."""

import json
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardtally.plans.sql import build_expected_sql

TABLES = (
    "arrival_archive",
    "arrival_messages",
    "arrival_files",
    "counter_readings",
    "target_departments",
)
# These queries output JSON, where key order, whitespace and escaping may differ.
_JSON_OUTPUT_QUERIES = {
    "publish_csv_arrivals",
    "republish_archive",
    "encode_messages",
    "publish_messages",
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a dataset directory."""
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``result_df`` matches the output of the query's reference SQL on the dataset."""
    actual = result_df.toArrow()
    expected = run_sql(build_expected_sql(query_name), data_dir)
    if query_name in _JSON_OUTPUT_QUERIES:
        actual = _with_canonical_json(actual)
        expected = _with_canonical_json(expected)
    assert_same_table(actual, expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-9,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        first_mismatch = int(np.argmin(matches))
        assert matches.all(), (
            f"{name} differs in {np.sum(~matches)} rows, first in\n"
            f"{actual.slice(first_mismatch, 1).to_pylist()}\n{expected.slice(first_mismatch, 1).to_pylist()}"
        )


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive UTC and sort the rows deterministically."""
    fields = [
        pa.field(name, pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype)
        for name, dtype in zip(table.schema.names, table.schema.types)
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    return table.cast(pa.schema(fields)).sort_by(sort_keys)


def _with_canonical_json(table: pa.Table) -> pa.Table:
    payloads = [
        json.dumps(json.loads(text), sort_keys=True)
        for text in table["payload"].to_pylist()
    ]
    column_index = table.column_names.index("payload")
    return table.set_column(column_index, "payload", pa.array(payloads, pa.string()))
