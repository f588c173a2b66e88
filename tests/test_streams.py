"""Test the side outputs of streaming jobs and how new messages update their results."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from tests.rows import (
    make_archive_row,
    append_rows,
    create_df,
    make_message,
    collect_dicts,
    to_message,
    collect_sorted_tuples,
    utc,
)
from wardtally.sources.csv_files import CsvFolder
from wardtally.sources.metrics import scan_metrics
from wardtally.sources.tables import read_published
from wardtally.sources.topics import ParquetTopic
from wardtally.streaming.alerts import WaitAlerts
from wardtally.streaming.consumer import Consumer
from wardtally.streaming.intake import watch_drop_folder
from wardtally.streaming.live import (
    ConnectorStore,
    LiveService,
    cache_table,
    document_table,
)
from wardtally.streaming.patients import PatientUpsert, ReturnAlerts
from wardtally.streaming.resends import ResendDeduplicator
from wardtally.streaming.windows import HourlyArrivalsBySendTime

NOON = utc("2024-02-01 12:00")


def after(**offset):
    return NOON + timedelta(**offset)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that publishes messages, runs a job on them and collects its result."""

    def publish_and_run(job, *messages):
        topic = ParquetTopic(append_rows(tmp_path, "arrival_messages", list(messages)))
        return collect_sorted_tuples(job.catch_up(topic.stream(spark)))

    return publish_and_run


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_consumer_quarantines_malformed_messages_and_flags_invalid_measures(
    spark, feed, folder
):
    consumer = Consumer(spark, folder)
    invalid_age_message = to_message(make_archive_row(2, NOON, age="forty"))
    # The first payload is deliberately truncated.
    counters = feed(
        consumer,
        make_message(1, NOON, '{"Patient'),
        invalid_age_message,
        to_message(make_archive_row(3, NOON)),
    )
    assert counters == [("None", 2, 2, 0, 40.0, 10.0, 1)]
    assert collect_sorted_tuples(consumer.quarantine.read()) == [
        (1, 0, 1, NOON, "malformed", '{"Patient')
    ]
    assert collect_sorted_tuples(consumer.warnings.read()) == [
        (2, "p", "forty", "10", True, False)
    ]
    assert all(
        "stored_date=2024-02-01" in path
        for path in consumer.archive.read().inputFiles()
    )


def test_live_service_timestamps_documents_with_processing_time(spark, feed, folder):
    started_at = datetime.now(timezone.utc).replace(microsecond=0)
    documents = ConnectorStore("parquet", {"path": f"{folder}/documents"})
    cache = cache_table(spark, f"{folder}/cache")
    arrival = make_archive_row(
        1, NOON, extra=[("Site", "S1"), ("stored_at", "long ago")]
    )
    feed(LiveService(spark, folder, documents, cache), to_message(arrival))
    (document,) = collect_dicts(spark.read.parquet(f"{folder}/documents"))
    assert (document["_id"], document["extra"]) == ("0:1", [("Site", "S1")])
    assert started_at <= document["stored_at"] <= datetime.now(timezone.utc)
    assert dict(collect_sorted_tuples(cache.read()))["department_counts:None"] == 1


def test_patient_upsert_uses_rocksdb_and_preserves_session_config(spark, feed, folder):
    original_conf = spark.conf.getAll
    feed(PatientUpsert(spark, folder), to_message(make_archive_row(1, NOON)))
    assert (
        "RocksDBStateStoreProvider" in Path(folder, "checkpoint/offsets/0").read_text()
    )
    assert spark.conf.getAll == original_conf


def test_wait_alert_is_retracted_when_mean_drops(spark, feed, folder):
    job = WaitAlerts(spark, folder)
    assert feed(job, to_message(make_archive_row(1, NOON, wait="100"))) == [
        ("Unknown", NOON, 1, 100.0, 100.0)
    ]
    assert (
        feed(job, to_message(make_archive_row(2, after(minutes=59), wait="20"))) == []
    )


def test_wait_alerts_ignore_messages_beyond_allowed_lateness(spark, feed, folder):
    job = WaitAlerts(spark, folder, lateness=timedelta(hours=1))
    alerts = feed(
        job,
        to_message(make_archive_row(1, NOON, wait="100")),
        to_message(make_archive_row(2, after(hours=5))),
    )
    assert feed(job, to_message(make_archive_row(3, NOON, wait="0"))) == alerts != []


def test_late_resend_merges_two_bursts(spark, feed, folder):
    job = ResendDeduplicator(spark, folder)
    assert (
        len(
            feed(
                job,
                make_message(1, NOON, "{}"),
                make_message(2, after(minutes=20), "{}"),
            )
        )
        == 2
    )
    assert feed(job, make_message(3, after(minutes=10), "{}")) == [(1, NOON, 2, "{}")]


def test_late_discharge_triggers_alert_for_already_processed_arrival(
    spark, feed, folder
):
    job = ReturnAlerts(spark, folder, create_df(spark, "arrival_archive", []))
    assert feed(job, to_message(make_archive_row(1, after(hours=72)))) == []
    assert feed(job, to_message(make_archive_row(2, NOON, flag="False"))) == [
        (1, "p", after(hours=72), NOON)
    ]


def test_preserves_messages_with_colliding_ids(spark, tmp_path):
    payloads = [
        "no JSON",
        "none either",
        *(to_message(make_archive_row(0, NOON, x))["payload"] for x in "pq"),
    ]
    colliding_messages = [
        make_message(7, NOON, payload, partition)
        for partition, payload in enumerate(payloads)
    ]
    stream_df = ParquetTopic(
        append_rows(tmp_path, "arrival_messages", colliding_messages)
    ).stream(spark)
    documents = document_table(spark, f"{tmp_path}/documents")
    cache = cache_table(spark, f"{tmp_path}/cache")
    live_service = LiveService(spark, f"{tmp_path}/live", documents, cache)
    history = [
        make_archive_row(0, after(hours=-5), patient_id, flag="False")
        for patient_id in "pq"
    ]
    return_alerts = ReturnAlerts(
        spark, f"{tmp_path}/returns", create_df(spark, "arrival_archive", history)
    )
    jobs = live_service, return_alerts, ResendDeduplicator(spark, f"{tmp_path}/resends")
    for new_messages in ([], [make_message(8, NOON, payloads[2])]):
        append_rows(tmp_path, "arrival_messages", new_messages)
        for job in jobs:
            job.catch_up(stream_df)
    output_dfs = (
        live_service.quarantine.read(),
        documents.read(),
        jobs[1].result(),
        jobs[2].result(),
    )
    assert [df.count() for df in output_dfs] == [2, 3, 3, 2]


def test_quarantines_late_future_and_undated_arrivals_with_reason(spark, feed, folder):
    send_times = ["11:00:00", "10:59:59", "12:00:01", "noon"]
    payloads = [
        json.dumps({"Patient Admin Date": f"2024-02-01 {send_time}"})
        for send_time in send_times
    ]
    job = HourlyArrivalsBySendTime(spark, folder)
    feed(
        job,
        *(
            make_message(message_id, NOON, payload)
            for message_id, payload in enumerate(payloads)
        ),
    )
    reasons = collect_sorted_tuples(job.set_aside.read().select("message_id", "reason"))
    assert reasons == [(1, "late"), (2, "ahead"), (3, "undated")]


@pytest.mark.parametrize("longest", [10_000, 5])
def test_new_files_in_watched_folder_update_metrics_and_panels(
    spark, tmp_path, folder, longest
):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    csv_source = CsvFolder(spark, str(drop_dir), longest=longest)
    query = watch_drop_folder(csv_source, folder, timedelta(milliseconds=200))
    try:
        for count in (1, 2):
            staging_file = tmp_path / "upload"
            staging_file.write_text("Department Referral\nCardiology\n")
            staging_file.rename(drop_dir / f"{count}.csv")
            query.processAllAvailable()
            counters_df = scan_metrics(spark, f"{folder}/metrics").select(
                "department", "patients"
            )
            assert collect_sorted_tuples(counters_df) == [("Cardiology", count)]
            panels = collect_sorted_tuples(read_published(spark, f"{folder}/panels"))
            assert ("departments", 2, "Cardiology", count, None) in panels
    finally:
        query.stop()
