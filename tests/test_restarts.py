"""Test that streaming results are independent of input order, batch boundaries and failures.

The edge-case dataset is appended in three batches, each spanning the full time range, and the job
is restarted for each. A failure is injected during the second batch, while writing the table named
in the test case. The final result must still match the reference SQL over the full dataset.
"""

import re
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from tests.comparison import assert_matches_sql
from tests.failures import INJECTED_FAILURE_MESSAGE, failing_commits
from tests.odd_data import generate_edge_case_tables
from tests.rows import make_archive_row, append_rows, create_df, to_message
from wardtally.functions.times import DAY
from wardtally.plans.moments import CUTOVER, TOPIC_START
from wardtally.sources.dataset import Dataset
from wardtally.streaming import alerts, intake, live, patients, resends, totals, windows
from wardtally.streaming.consumer import Consumer
from wardtally.streaming.job import StreamJob

TABLES = generate_edge_case_tables()
LAST_LOAD = max(export["loaded_at"] for export in TABLES["arrival_files"])
CASES = [
    "consume_arrivals-archive",
    "consume_arrivals-metrics",
    "consume_arrivals-quarantine",
    "broker_to_live_stores-cache",
    "publish_metrics-metrics",
    "stream_running_totals-metrics",
    "upsert_hourly_kpis-kpis",
    "stream_sliding_report-reports",
    "stream_hourly_arrivals-hours",
    "stream_hourly_arrivals-seen",
    "stream_send_time_hours-hours",
    "stream_drop_resends-kept",
    "stream_patient_upsert-patients",
    "stream_return_alerts-alerts",
    "stream_surge_alerts-alerts",
    "stream_wait_alerts-alerts",
    "files_to_window_report-archive",
    "files_to_dashboard-metrics",
    "files_to_dashboard-topic",
]


def run_once(query_name, spark, job_dir, stream_df, archive_df):
    """Run a query's streaming job on all available input and return rows in the query's schema."""
    match query_name:
        case "files_to_window_report":
            return intake.exports_to_report(stream_df, job_dir, LAST_LOAD)
        case "files_to_dashboard":
            return intake.exports_to_dashboard(stream_df, job_dir)
        case "consume_arrivals":
            consumer = Consumer(spark, job_dir)
            consumer.catch_up(stream_df)
            return consumer.audited_result()
        case "broker_to_live_stores":
            documents = live.document_table(spark, f"{job_dir}/documents")
            cache = live.cache_table(spark, f"{job_dir}/cache")
            live.LiveService(spark, job_dir, documents, cache).catch_up(stream_df)
            return cache.read().union(
                documents.read().selectExpr("'documents'", "count(*)")
            )
    job_cls, *job_args = {
        "publish_metrics": [totals.MetricsPublisher],
        "stream_running_totals": [totals.RunningTotals, archive_df, CUTOVER],
        "upsert_hourly_kpis": [totals.HourlyKpis, archive_df, CUTOVER],
        "stream_sliding_report": [windows.SlidingReport],
        "stream_hourly_arrivals": [windows.HourlyArrivals],
        "stream_send_time_hours": [windows.HourlyArrivalsBySendTime],
        "stream_drop_resends": [resends.ResendDeduplicator],
        "stream_patient_upsert": [patients.PatientUpsert],
        "stream_return_alerts": [patients.ReturnAlerts, archive_df],
        "stream_surge_alerts": [alerts.SurgeAlerts, archive_df, TOPIC_START],
        "stream_wait_alerts": [alerts.WaitAlerts],
    }[query_name]
    return job_cls(spark, job_dir, *job_args).catch_up(stream_df).drop("payload")


@pytest.fixture(scope="module")
def outcomes(spark, datasets, run_cases, tmp_path_factory):
    root = tmp_path_factory.mktemp("restarts")
    archive_df = Dataset(spark, datasets["odd"]).archive()

    def check_failure_recovery(case):
        query_name, failing_table = case.split("-")
        source_table = (
            "arrival_files" if query_name.startswith("files_") else "arrival_messages"
        )
        input_dataset = Dataset(spark, str(root / case))
        job_dir = str(root / case / "job")

        def resume_job():
            stream_df = (
                input_dataset.export_stream()
                if source_table == "arrival_files"
                else input_dataset.message_stream()
            )
            return run_once(query_name, spark, job_dir, stream_df, archive_df)

        append_rows(root / case, source_table, TABLES[source_table][0::3])
        resume_job()
        append_rows(root / case, source_table, TABLES[source_table][1::3])
        failing_paths.add(f"{job_dir}/{failing_table}")
        with pytest.raises(StreamingQueryException, match=INJECTED_FAILURE_MESSAGE):
            resume_job()
        append_rows(root / case, source_table, TABLES[source_table][2::3])
        assert_matches_sql(resume_job(), query_name, datasets["odd"])

    with failing_commits() as failing_paths:
        return run_cases(check_failure_recovery)


def test_return_alerts_match_sql_with_small_batches(spark, datasets, tmp_path):
    job = patients.ReturnAlerts(
        spark, f"{tmp_path}/job", Dataset(spark, datasets["odd"]).archive()
    )
    sorted_messages = sorted(
        TABLES["arrival_messages"], key=lambda message: message["received_at"]
    )
    for start in (200, 600, 0, 400):
        append_rows(tmp_path, "arrival_messages", sorted_messages[start : start + 200])
    per_file_stream_df = Dataset(spark, str(tmp_path), batch_bytes=1).message_stream()
    assert_matches_sql(
        job.catch_up(per_file_stream_df), "stream_return_alerts", datasets["odd"]
    )


@pytest.mark.parametrize("name", ["return_alerts", "drop_resends", "hourly_arrivals"])
def test_compaction_bounds_commit_dirs_per_read(spark, datasets, tmp_path, name):
    sorted_messages = sorted(
        TABLES["arrival_messages"], key=lambda message: message["received_at"]
    )
    for start in (0, 100, 300, 200, 500, 600, 400, 700):
        append_rows(tmp_path, "arrival_messages", sorted_messages[start : start + 100])
    per_file_stream_df = Dataset(spark, str(tmp_path), batch_bytes=1).message_stream()
    archive_df = Dataset(spark, datasets["odd"]).archive()
    commit_counts = []
    read_parquet = DataFrameReader.parquet

    def count_commits_and_read(reader, *paths):
        commit_counts.append(
            len({re.search(r"commit=[^/]*", path)[0] for path in paths})
        )
        return read_parquet(reader, *paths)

    with mock.patch.object(StreamJob, "compact_after", 2):
        with mock.patch.object(DataFrameReader, "parquet", count_commits_and_read):
            result_df = run_once(
                f"stream_{name}",
                spark,
                f"{tmp_path}/job",
                per_file_stream_df,
                archive_df,
            )
    # Exclude the last read, which loads the full result.
    assert max(commit_counts[:-1]) <= 4
    assert_matches_sql(result_df, f"stream_{name}", datasets["odd"])


def test_hourly_kpis_count_batches_in_same_hour_exactly_once(spark, tmp_path):
    arrival_time = CUTOVER + DAY
    archive_df = create_df(spark, "arrival_archive", [])

    def run_and_count_patients(**batch_options):
        job = totals.HourlyKpis(spark, f"{tmp_path}/job", archive_df, CUTOVER)
        return (
            job.catch_up(
                Dataset(spark, str(tmp_path), **batch_options).message_stream()
            )
            .first()
            .patients
        )

    for message_ids in ([1, 2], [3, 4]):
        append_rows(
            tmp_path,
            "arrival_messages",
            [to_message(make_archive_row(n, arrival_time)) for n in message_ids],
        )
        assert run_and_count_patients() == message_ids[-1]
    assert run_and_count_patients(batch_bytes=1) == 4
