"""Test that writes to stored tables are atomic and idempotent per commit label."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from tests.rows import collect_sorted_tuples
from wardtally.session import run_concurrently
from wardtally.sources.tables import (
    StoredTable,
    list_expired_paths,
    publish,
    read_published,
)

SCHEMA = "name string, amount bigint, day date"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return lambda **options: StoredTable(
        spark, str(tmp_path / "a table, too"), SCHEMA, **options
    )


def test_unwritten_table_is_empty(table):
    assert not table().exists()
    assert table().read().columns == ["name", "amount", "day"]
    assert table().read().isEmpty()


def test_append_is_idempotent_per_label(table, rows):
    for label in ("first", "second", "first"):
        table().append(rows((label, 1, MONDAY)), label)
    assert collect_sorted_tuples(table().read()) == [
        ("first", 1, MONDAY),
        ("second", 1, MONDAY),
    ]


def test_concurrent_appends_with_same_label_apply_once(spark, table, rows):
    append_batch = partial(table().append, rows(("a", 1, MONDAY)), "first")
    run_concurrently(spark, append_batch, append_batch)
    assert collect_sorted_tuples(table().read()) == [("a", 1, MONDAY)]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(table, rows):
    table().replace(rows(("old", 1, MONDAY)))
    failing_df = rows(("new", 2, MONDAY)).withColumn(
        "name", raise_error("lost").cast("string")
    )
    with pytest.raises(PySparkException, match="lost"):
        table().replace(failing_df, "new")
    assert collect_sorted_tuples(table().read()) == [("old", 1, MONDAY)]
    table().replace(rows(("new", 2, MONDAY)), "new")
    assert collect_sorted_tuples(table().read()) == [("new", 2, MONDAY)]


def test_reader_keeps_snapshot_when_new_version_is_published(spark, rows, tmp_path):
    snapshot_df = publish(rows(("old", 1, MONDAY)), str(tmp_path))
    publish(rows(("new", 2, MONDAY)), str(tmp_path))
    assert collect_sorted_tuples(snapshot_df) == [("old", 1, MONDAY)]
    assert collect_sorted_tuples(read_published(spark, str(tmp_path))) == [
        ("new", 2, MONDAY)
    ]


@pytest.mark.parametrize("compact_after", [None, 2])
def test_upsert_updates_inserts_and_deletes_rows(table, rows, compact_after):
    keyed_table = table(keys=("name",), compact_after=compact_after)
    keyed_table.upsert(rows(("a", 1, MONDAY), ("b", 1, MONDAY)), "one")
    changes_df = rows(("a", 2, MONDAY), ("b", 0, MONDAY), ("c", 3, MONDAY))
    keyed_table.upsert(changes_df, "two", keep=col("amount") > 0)
    keyed_table.upsert(rows(("a", 1, MONDAY), ("b", 1, MONDAY)), "one")
    assert collect_sorted_tuples(keyed_table.read()) == [
        ("a", 2, MONDAY),
        ("c", 3, MONDAY),
    ]


def test_replace_days_preserves_other_partitions(table, rows):
    daily_table = table(day="day")
    daily_table.append(rows(("old", 1, MONDAY), ("old", 2, TUESDAY)))
    daily_table.replace_days(rows(("new", 3, TUESDAY)))
    daily_table.append(rows(("more", 4, TUESDAY)))
    assert collect_sorted_tuples(daily_table.read()) == [
        ("more", 4, TUESDAY),
        ("new", 3, TUESDAY),
        ("old", 1, MONDAY),
    ]
    assert collect_sorted_tuples(daily_table.read(last_day=MONDAY)) == [
        ("old", 1, MONDAY)
    ]


def test_compaction_expires_old_paths_but_retains_replayable_labels(spark, table, rows):
    daily_table = table(day="day")
    for label in ("history", "batch-1", "batch-2"):
        daily_table.append(rows((label, 1, MONDAY)), label)
    assert list_expired_paths(spark, daily_table.path) == []
    original_rows = collect_sorted_tuples(daily_table.read())
    daily_table.compact()
    assert collect_sorted_tuples(daily_table.read()) == original_rows
    (compacted_file,) = daily_table.read().inputFiles()
    expired_paths = [Path(path) for path in list_expired_paths(spark, daily_table.path)]
    assert [path.is_dir() for path in expired_paths] == [True, True, True, False]
    assert expired_paths[-1].is_file() and expired_paths[-1].suffix == ".batch-1"
    assert not any(path.name in compacted_file for path in expired_paths)


def test_compact_days_does_not_rewrite_other_partitions(spark, table, rows):
    daily_table = table(day="day")
    for batch_days in ([MONDAY], [MONDAY, TUESDAY], [TUESDAY]):
        daily_table.append(rows(*(("a", len(batch_days), day) for day in batch_days)))
    original_rows = collect_sorted_tuples(daily_table.read())
    tuesday_files = set(daily_table.read(TUESDAY).inputFiles())
    daily_table.compact_days(MONDAY, MONDAY)
    assert collect_sorted_tuples(daily_table.read()) == original_rows
    assert len(set(daily_table.read().inputFiles()) ^ tuesday_files) == 1
    daily_table.compact_days(TUESDAY, TUESDAY)
    daily_table.append(rows(("late", 1, MONDAY)))
    assert collect_sorted_tuples(daily_table.read()) == [
        *original_rows,
        ("late", 1, MONDAY),
    ]
    assert (
        sum(Path(path).is_dir() for path in list_expired_paths(spark, daily_table.path))
        == 3
    )


def test_compacting_recent_partitions_preserves_tombstones(table, rows):
    keyed_table = table(keys=("name",), day="day")
    keyed_table.upsert(rows(("a", 1, MONDAY), ("b", 1, MONDAY)))
    keyed_table.upsert(
        rows(("a", 0, TUESDAY), ("b", 2, TUESDAY)), keep=col("amount") > 0
    )
    keyed_table.upsert(rows(("b", 3, TUESDAY)))
    keyed_table.compact_days(TUESDAY)
    assert collect_sorted_tuples(keyed_table.read()) == [("b", 3, TUESDAY)]
    assert len(keyed_table.read(TUESDAY).inputFiles()) == 1


def test_append_rejects_schema_mismatch(table, rows):
    with pytest.raises(ValueError, match="amount should be bigint but is missing"):
        table().append(rows(("a", 1, MONDAY)).drop("amount"))
