"""Test streaming reads of a dataset's message topic. All messages are synthetic."""

import os
from pathlib import Path

from tests.rows import append_rows, make_message, collect_sorted_tuples, utc
from wardtally.operators.kpis import arrival_count
from wardtally.sources.dataset import Dataset
from wardtally.streaming.totals import RunningAggregate

NOON = utc("2024-02-01 12:00")


def test_late_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    job = RunningAggregate(spark, str(tmp_path / "job"), arrival_count)
    table_dir = Path(
        append_rows(tmp_path, "arrival_messages", [make_message(1, NOON, "{}")])
    )
    assert collect_sorted_tuples(job.catch_up(dataset.message_stream())) == [(1,)]
    existing_files = set(table_dir.iterdir())
    append_rows(tmp_path, "arrival_messages", [make_message(2, NOON, "{}")])
    (late_file,) = set(table_dir.iterdir()) - existing_files
    os.utime(late_file, (NOON.timestamp(), NOON.timestamp()))
    assert collect_sorted_tuples(job.catch_up(dataset.message_stream())) == [(2,)]
