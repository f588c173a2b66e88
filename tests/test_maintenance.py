"""Test that archive maintenance jobs are idempotent and preserve every column of every row."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tests.failures import INJECTED_FAILURE_MESSAGE, failing_commits
from tests.rows import (
    make_archive_row,
    append_rows,
    create_df,
    collect_dicts,
    to_message,
    collect_sorted_tuples,
    utc,
)
from wardtally.jobs import maintenance
from wardtally.jobs.dashboard import restore_consumer_counters
from wardtally.jobs.reports import write_window_report
from wardtally.operators import repairs
from wardtally.schemas import ARRIVAL_FIELDS
from wardtally.sources.archive import quarantine_table, rows_from_export, scan_archive
from wardtally.sources.dataset import Dataset
from wardtally.sources.metrics import scan_metrics
from wardtally.sources.tables import read_published
from wardtally.streaming.consumer import Consumer


@pytest.fixture
def odd(spark, datasets):
    return Dataset(spark, datasets["odd"])


def test_partition_archive_preserves_all_rows(spark, odd, tmp_path):
    for _ in range(2):
        maintenance.partition_archive(odd.archive(), str(tmp_path))
    loaded_df = scan_archive(spark, str(tmp_path))
    assert collect_sorted_tuples(
        loaded_df.drop("origin", "stored_date")
    ) == collect_sorted_tuples(odd.archive())


def test_reload_overwrites_only_affected_date_partitions(spark, tmp_path):
    def load_days(*days):
        rows = [
            make_archive_row(archive_id, utc(f"2024-01-0{day}"))
            for archive_id, day in enumerate(days)
        ]
        export_df = create_df(spark, "arrival_archive", rows)
        return [
            row[1]
            for row in collect_sorted_tuples(
                maintenance.partition_archive(export_df, str(tmp_path))
            )
        ]

    assert load_days(1, 1, 2, 2, 2) == [2, 3]
    assert load_days(2, 3) == [2, 1, 1]


def test_schema_mismatch_is_rejected_before_writing(odd, tmp_path):
    with pytest.raises(ValueError, match="patient_age should be string but is int"):
        export_df = odd.archive().withColumn("patient_age", lit(40))
        maintenance.partition_archive(export_df, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_header_repair_is_idempotent(spark, odd, tmp_path):
    maintenance.repair_headers(odd.archive(), str(tmp_path))
    repaired_df = scan_archive(spark, str(tmp_path))
    extra_names = {
        entry["field_name"]
        for row in collect_dicts(repaired_df)
        for entry in row["extra"]
    }
    assert "Note" in extra_names and not extra_names & {"Note ", *ARRIVAL_FIELDS}
    repaired_twice_df = repairs.repair_field_names(repaired_df)
    assert collect_sorted_tuples(repaired_twice_df) == collect_sorted_tuples(
        repaired_df.withColumn("renamed", lit(0))
    )


def test_deduplication_accounts_for_every_archive_row(spark, odd, tmp_path):
    deduped_path = str(tmp_path / "kept")
    duplicates_path = str(tmp_path / "removed")
    maintenance.deduplicate_archive(odd.archive(), deduped_path, duplicates_path)
    deduped_df = scan_archive(spark, deduped_path).drop("origin", "stored_date")
    duplicate_to_kept_id = dict(
        collect_sorted_tuples(
            read_published(spark, duplicates_path).select("archive_id", "kept_id")
        )
    )
    rows_by_id = {row[0]: row for row in collect_sorted_tuples(odd.archive())}
    assert collect_sorted_tuples(deduped_df) == [
        row
        for archive_id, row in rows_by_id.items()
        if archive_id not in duplicate_to_kept_id
    ]
    assert (
        duplicate_to_kept_id
        and not duplicate_to_kept_id.keys() & duplicate_to_kept_id.values()
    )
    assert all(
        rows_by_id[duplicate_id][1:-1] == rows_by_id[kept_id][1:-1]
        for duplicate_id, kept_id in duplicate_to_kept_id.items()
    )
    assert repairs.find_duplicate_rows(scan_archive(spark, deduped_path)).isEmpty()


def test_deduplication_keeps_message_whose_id_collides_with_a_duplicate(
    spark, tmp_path
):
    stored_at = utc("2024-01-01")
    merged_path = str(tmp_path / "merged")
    duplicates = [
        make_archive_row(
            archive_id, stored_at, patient_admin_date="2024-01-01 00:00:00"
        )
        for archive_id in (1, 2)
    ]
    archive_df = maintenance.merge_topic(
        create_df(
            spark,
            "arrival_messages",
            [to_message(make_archive_row(2, stored_at, "another"))],
        ),
        merged_path,
        f"{merged_path}-quarantine",
        start_from=create_df(spark, "arrival_archive", duplicates),
    )
    deduped_df = maintenance.deduplicate_archive(
        archive_df, f"{merged_path}-kept", f"{merged_path}-removed"
    )
    assert collect_sorted_tuples(deduped_df) == [
        (1, "p", stored_at, 2, stored_at),
        (2, "another", stored_at, 1, stored_at),
    ]


def test_merge_is_idempotent_and_recovers_from_failure(spark, odd, tmp_path):
    def run_merge(name):
        paths = f"{tmp_path}/{name}", f"{tmp_path}/{name}-quarantine"
        merged_df = maintenance.merge_topic(
            odd.messages(), *paths, start_from=odd.archive()
        )
        return collect_sorted_tuples(merged_df), collect_sorted_tuples(
            quarantine_table(spark, paths[1]).read()
        )

    with failing_commits() as failing_paths, pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        failing_paths.add(f"{tmp_path}/interrupted-quarantine")
        run_merge("interrupted")
    assert (
        run_merge("interrupted") == run_merge("interrupted") == run_merge("undisturbed")
    )


def test_counters_rebuilt_from_archive_match_consumer_counters(spark, odd, tmp_path):
    consumer = Consumer(spark, str(tmp_path / "consumer"))
    expected = collect_sorted_tuples(consumer.catch_up(odd.message_stream()))
    restore_consumer_counters(
        consumer.archive, f"{tmp_path}/named", f"{tmp_path}/metrics"
    )
    rebuilt = collect_sorted_tuples(scan_metrics(spark, str(tmp_path / "metrics")))
    assert rebuilt == [pytest.approx(row) for row in expected]


def create_failed_consumer(spark, folder, failing_table):
    """Consume three arrivals, failing one table's commit, and return the consumer and stream."""
    append_rows(
        folder,
        "arrival_messages",
        [to_message(make_archive_row(n, utc("2024-02-01"))) for n in range(3)],
    )
    consumer = Consumer(spark, str(folder))
    stream = Dataset(spark, str(folder)).message_stream()
    with failing_commits() as failing_paths, pytest.raises(
        StreamingQueryException, match=INJECTED_FAILURE_MESSAGE
    ):
        failing_paths.add(f"{folder}/{failing_table}")
        consumer.catch_up(stream)
    return consumer, stream


def test_report_is_empty_after_failed_first_batch(spark, tmp_path):
    consumer, _ = create_failed_consumer(spark, tmp_path, "archive")
    assert scan_archive(spark, consumer.archive.path).isEmpty()
    write_window_report(
        spark, consumer.archive.path, f"{tmp_path}/reports", utc("2024-02-01")
    )
    (report_path,) = (tmp_path / "reports").rglob("*.txt")
    assert "no records" in report_path.read_text()


def test_batch_is_not_double_counted_after_counter_rebuild(spark, tmp_path):
    consumer, stream = create_failed_consumer(spark, tmp_path, "metrics")
    for _ in range(2):
        restore_consumer_counters(
            consumer.archive, f"{tmp_path}/named", consumer.metrics.path
        )
    append_rows(
        tmp_path,
        "arrival_messages",
        [to_message(make_archive_row(3, utc("2024-02-01")))],
    )
    consumer.catch_up(stream)
    assert collect_sorted_tuples(
        consumer.audited_result().select("patients", "archived")
    ) == [(4, 4)]


def test_remove_rows_uses_single_shuffle(odd):
    archive_df = rows_from_export(odd.archive())
    remaining_df = repairs.remove_rows(
        archive_df, archive_df.filter("archive_id % 2 = 0")
    )
    assert (
        remaining_df._jdf.queryExecution().executedPlan().toString().count("- Exchange")
        == 1
    )
    assert collect_sorted_tuples(remaining_df) == collect_sorted_tuples(
        archive_df.filter("archive_id % 2 != 0")
    )
