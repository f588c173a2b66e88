"""Test the ingestion job and consumer for passes per batch and handling of edge-case batches.

All files and messages are synthetic, and some are deliberately malformed.
"""

from unittest import mock

from tests.rows import (
    make_archive_row,
    append_rows,
    make_message,
    to_message,
    collect_sorted_tuples,
    utc,
)
from wardtally.plans.intake import append_archive
from wardtally.sources.csv_files import CsvFolder
from wardtally.sources.dataset import Dataset
from wardtally.streaming.consumer import Archiver, Consumer
from wardtally.streaming.intake import IngestionJob

NOON = utc("2024-02-01 12:00")
BAD_AGE = to_message(make_archive_row(1, NOON, age="forty"))
EDGE_CASE_MESSAGES = [
    BAD_AGE,
    BAD_AGE,
    to_message(make_archive_row(2, NOON, patient=None, department=None)),
    make_message(3, NOON, "{}"),
    make_message(4, NOON, None),
    make_message(5, NOON, ""),
]


def make_export_row(file_id, text):
    return {
        "file_id": file_id,
        "file_name": f"{file_id}.csv",
        "loaded_at": NOON,
        "file_text": text,
    }


def count_spark_jobs_for_batch(job, messages_df):
    """Return the number of Spark jobs a streaming job runs to write the messages as one batch."""
    sc = job.spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job.folder)
    try:
        job.take(job.plan(messages_df), "only")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job.folder))


def test_files_are_cached_only_when_multiple_passes_are_needed(spark, tmp_path):
    text, cached_flags = "Patient Age\n40\n", []
    append_rows(tmp_path, "arrival_files", [make_export_row(1, text)])
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop/1.csv").write_text(text)
    streams = {
        "table": Dataset(spark, str(tmp_path)).export_stream(),
        "folder": CsvFolder(spark, f"{tmp_path}/drop").watch(),
    }
    with mock.patch.object(
        IngestionJob,
        "store",
        lambda _, batch, label: cached_flags.append(batch.is_cached),
    ):
        for name, stream in streams.items():
            IngestionJob(Consumer(spark, f"{tmp_path}/{name}")).catch_up(stream)
    assert cached_flags == [False, True]


def test_ingestion_skips_empty_batch_and_counts_duplicate_file_twice(spark, tmp_path):
    ingestion_job = IngestionJob(Consumer(spark, f"{tmp_path}/job"))

    def ingest_and_get_counters(*exports):
        append_rows(tmp_path, "arrival_files", list(exports))
        return collect_sorted_tuples(
            ingestion_job.catch_up(Dataset(spark, str(tmp_path)).export_stream())
        )

    assert ingest_and_get_counters() == []
    assert [path.name for path in (tmp_path / "job").iterdir()] == ["checkpoint"]
    assert (
        ingest_and_get_counters(
            make_export_row(1, None),
            make_export_row(2, ""),
            make_export_row(3, "Patient Age\n"),
        )
        == []
    )
    assert not ingestion_job.consumer.archive.exists()
    ragged_export = make_export_row(
        4, "Patient Age,Department Referral\n40,Cardiology,surplus\nforty\n"
    )
    assert ingest_and_get_counters(ragged_export, ragged_export) == [
        ("Cardiology", 2, 0, 0, 80.0, 0.0, 0),
        ("None", 2, 0, 0, 0.0, 0.0, 2),
    ]
    assert (
        ingestion_job.topic.read().count()
        == ingestion_job.consumer.archive.read().count()
        == 4
    )


def test_consumer_runs_no_extra_job_to_count_batch(spark, tmp_path):
    append_rows(tmp_path, "arrival_messages", EDGE_CASE_MESSAGES)
    consumer = Consumer(spark, f"{tmp_path}/job")
    # One job each for the first row, quarantine and warnings; two each for archive and counters.
    assert (
        count_spark_jobs_for_batch(consumer, Dataset(spark, str(tmp_path)).messages())
        == 7
    )


def test_consumer_skips_empty_batch_and_keeps_null_and_duplicate_messages(
    spark, tmp_path
):
    consumer = Consumer(spark, f"{tmp_path}/job")

    def consume_and_audit(messages):
        append_rows(tmp_path, "arrival_messages", messages)
        consumer.catch_up(Dataset(spark, str(tmp_path)).message_stream())
        return collect_sorted_tuples(consumer.audited_result())

    assert consume_and_audit([]) == []
    assert [path.name for path in (tmp_path / "job").iterdir()] == ["checkpoint"]
    assert consume_and_audit(EDGE_CASE_MESSAGES) == [
        ("None", 2, 2, 0, 0.0, 0.0, 2, 2),
        ("Unknown", 2, 1, 0, 40.0, 10.0, 0, 2),
    ]
    assert (
        collect_sorted_tuples(consumer.warnings.read())
        == [(1, "p", "forty", "10", True, False)] * 2
    )
    rejected_df = consumer.quarantine.read().select("message_id", "reason")
    assert collect_sorted_tuples(rejected_df) == [(4, "empty"), (5, "empty")]


def test_archiver_runs_no_extra_job_to_count_batch(spark, tmp_path):
    append_rows(tmp_path, "arrival_messages", EDGE_CASE_MESSAGES)
    archiver = Archiver(spark, f"{tmp_path}/job")
    # One job each for the first row and the quarantine; two for the archive.
    assert (
        count_spark_jobs_for_batch(archiver, Dataset(spark, str(tmp_path)).messages())
        == 4
    )


def test_archive_is_written_after_quarantine_write_populates_cache(spark, tmp_path):
    append_rows(tmp_path, "arrival_messages", EDGE_CASE_MESSAGES)
    archiver = Archiver(spark, f"{tmp_path}/job")
    quarantine_committed = []
    archiver.store_arrivals = lambda _, label: quarantine_committed.append(
        label in archiver.quarantine.labels()
    )
    archiver.catch_up(Dataset(spark, str(tmp_path)).message_stream())
    assert quarantine_committed == [True]


def test_archive_keeps_duplicate_messages_and_null_fields(spark, tmp_path):
    append_rows(tmp_path, "arrival_messages", EDGE_CASE_MESSAGES)
    archive_df = append_archive(spark, str(tmp_path)).select(
        "message_id", "patient_id", "patient_age"
    )
    assert collect_sorted_tuples(archive_df) == [
        *[(1, "p", "forty")] * 2,
        (2, None, "40"),
        (3, None, None),
    ]
