"""Test reports and dashboards against hand-calculated results for nine synthetic arrivals."""

from datetime import timedelta

import pytest

from tests.rows import (
    make_archive_row,
    append_rows,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
    utc,
)
from wardtally import schemas
from wardtally.jobs.dashboard import refresh_consumer_dashboard
from wardtally.jobs.maintenance import partition_archive
from wardtally.jobs.reports import write_sliding_report, write_window_report
from wardtally.operators import dashboard, kpis, running
from wardtally.sources.archive import scan_archive

NOON = utc("2024-01-01 12:00")
ROWS = [
    make_archive_row(index, utc(f"2024-01-01 {time}"), f"p{index}", *fields)
    for index, (time, *fields) in enumerate(
        [
            ("10:59:59.999", "89", "100", "True", "Psychiatry"),
            ("11:00", "40", "30", "True", "Cardiology"),
            ("11:10", "20", "10", " FALSE ", " Cardiology "),
            ("11:20", "", "20", "false", ""),
            ("11:30", "abc", "50", "true", "Neurology"),
            ("11:40", "60", "n/a", "yes", "cardiology"),
            ("11:50", None, None, None, None),
            ("11:55", "30.5", "15", "False", "None"),
            ("12:00:05", "9.5", "-5", "TRUE", "Orthopedics"),
        ]
    )
]


@pytest.fixture
def archive(spark):
    return create_df(spark, "arrival_archive", ROWS)


@pytest.fixture
def archive_path(tmp_path):
    return append_rows(tmp_path, "arrival_archive", ROWS)


def test_report_window_has_inclusive_start_and_no_upper_bound(
    spark, archive_path, tmp_path
):
    report_df = write_window_report(spark, archive_path, str(tmp_path / "out"), NOON)
    assert collect_sorted_tuples(report_df) == [(8, 3, 3, 15.0, 20.0, 1, 2, 1, 0)]
    (report_file,) = (tmp_path / "out").glob("*.txt")
    lines = [" ".join(line.split()) for line in report_file.read_text().splitlines()]
    assert lines[4:7] == [
        "Mean wait 15.00 minutes",
        "Mean age 20.00 years",
        "Referred to Orthopedics 1",
    ]


def test_empty_window_writes_notice_and_returns_no_rows(spark, archive_path, tmp_path):
    as_of = NOON + timedelta(hours=2)
    assert write_window_report(
        spark, archive_path, str(tmp_path / "out"), as_of
    ).isEmpty()
    (report_file,) = (tmp_path / "out").glob("*.txt")
    assert "no records" in report_file.read_text()


def test_window_length_and_targets_are_configurable(archive):
    (report,) = collect_dicts(
        kpis.window_report(archive, NOON, timedelta(days=1), ["None", "Ear, Nose"])
    )
    assert (report["total_arrivals"], report["none"], report["ear_nose"]) == (9, 1, 0)


def test_rejects_targets_with_colliding_column_names(archive):
    with pytest.raises(ValueError, match="distinct"):
        kpis.window_report(archive, NOON, targets=["Cardiology", "cardiology"])


def test_report_uses_single_scan_with_pruning_and_pushdown(
    spark, archive, tmp_path, capsys
):
    partition_archive(archive, str(tmp_path))
    kpis.window_report(scan_archive(spark, str(tmp_path)), NOON).explain("formatted")
    plan_lines = capsys.readouterr().out.splitlines()

    def get_plan_line(prefix):
        (line,) = [line for line in plan_lines if line.startswith(prefix)]
        return line

    assert ">= 2024-01-01" in get_plan_line("PartitionFilters")
    assert "GreaterThanOrEqual(stored_at" in get_plan_line("PushedFilters")
    assert "extra" not in get_plan_line("ReadSchema")


def test_sliding_report_rerun_keeps_one_row_per_minute(archive, tmp_path):
    write_sliding_report(archive, str(tmp_path))
    reports = collect_dicts(write_sliding_report(archive, str(tmp_path)))
    assert len({report["window_end"] for report in reports}) == len(reports) == 121
    assert sum(report["total_arrivals"] for report in reports) == 60 * len(ROWS)


def test_window_length_must_be_multiple_of_slide_interval(archive):
    with pytest.raises(ValueError, match="periods"):
        kpis.sliding_report(archive, every=timedelta(minutes=7))


def test_watermarked_stream_emits_closed_windows(
    spark, archive, archive_path, tmp_path
):
    stream_df = spark.readStream.schema(schemas.ARCHIVE_SCHEMA).parquet(archive_path)
    reports_df = kpis.sliding_report(stream_df.withWatermark("stored_at", "0 seconds"))
    writer = reports_df.writeStream.trigger(availableNow=True)
    output_path = str(tmp_path / "reports")
    writer.start(
        output_path, checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    closed_windows = [
        row
        for row in collect_sorted_tuples(kpis.sliding_report(archive))
        if row[0] <= NOON
    ]
    assert collect_sorted_tuples(spark.read.parquet(output_path)) == closed_windows


def test_running_metrics_exclude_age_and_wait_if_either_is_invalid(archive):
    totals_df = running.metric_totals(running.running_metrics(archive))
    assert collect_sorted_tuples(totals_df) == [(9, 4, 3, 189.0, 170.0)]
    assert collect_sorted_tuples(dashboard.status_breakdown(totals_df)) == [
        ("Admitted", 4, 4 / 7),
        ("Not Admitted / Discharged", 3, 3 / 7),
    ]


def test_dashboard_refresh_replaces_panels(archive, tmp_path):
    def refresh_and_collect(arrivals_df, panel, column):
        panels_df = refresh_consumer_dashboard(
            running.running_metrics(arrivals_df), str(tmp_path)
        )
        values_df = panels_df.filter(panels_df.panel == panel).select(
            "position", column
        )
        return [value for _, value in collect_sorted_tuples(values_df)]

    assert refresh_and_collect(archive.limit(0), "departments", "amount") == [
        0,
        0,
        0,
        0,
    ]
    assert refresh_and_collect(archive, "tiles", "shown") == [
        "9",
        "3",
        "18.89 min",
        "21.00 yrs",
    ]
