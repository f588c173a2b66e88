"""Test CLI commands chained into typical operational workflows. All records are synthetic."""

from datetime import timedelta

import pytest

from tests.rows import make_archive_row, append_rows, make_message, utc
from wardtally import cli
from wardtally.sources.archive import scan_archive
from wardtally.sources.tables import read_published
from wardtally.streaming.live import cache_table

CSV_EXPORT = (
    "Patient Id,Patient Age,Patient Waittime,Patient Admission Flag,Department Referral\n"
    "p1,30,100,True,Cardiology\n"
    "p2,41,25,False,None\n"
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns normalized stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "export.csv").write_text(CSV_EXPORT)

    def run_command(command):
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return " ".join(capsys.readouterr().out.replace("|", " ").split())

    return run_command


def test_csv_to_report_and_dashboard(spark, run, tmp_path):
    run("load @drop @topic --at 2024-02-01T12:00")
    assert "Cardiology 1 1 0 30.0 100.0 0" in run("consume @topic @job")
    report = run(
        "report @job/archive @reports --as-of 2024-02-01T14:00 --length 2h --targets None"
    )
    assert "Mean wait 62.50 minutes Mean age 35.50 years Referred to None 1" in report
    assert "no records" in run("report @job/archive @reports")
    assert "62.50 min" in run("dashboard @panels --metrics @job/metrics")
    assert "35.50 yrs" in run("show @panels")
    assert "2 62.5 100.0" in run("stream @topic @alerts wait-alerts")
    run("sliding-report @job/archive @sliding --period 15m")
    assert read_published(spark, f"{tmp_path}/sliding").count() == 4


def test_live_service_writes_to_connector_and_table_sinks(spark, run, tmp_path):
    run("load @drop jsonl:@topic")
    run(
        "live jsonl:@topic @job --documents connector:json?path=@documents --cache @cache"
    )
    assert spark.read.json(f"{tmp_path}/documents").count() == 2
    assert ("total_wait", 125.0) in cache_table(
        spark, f"{tmp_path}/cache"
    ).read().collect()


def test_end_to_end_commands_ingest_each_file_once(run):
    assert "Arrivals 2 Admitted 1" in run("files-to-report @drop @one")
    for _ in range(2):
        assert "Total Arrivals 2.0" in run("files-to-dashboard @drop @two")


def test_archive_maintenance(spark, run, tmp_path):
    timestamp = utc("2024-02-01 12:00")
    duplicate_rows = [
        make_archive_row(
            archive_id, timestamp, patient_admin_date="2024-02-01 11:59:00"
        )
        for archive_id in (1, 2)
    ]
    append_rows(tmp_path, "arrival_archive", duplicate_rows)
    append_rows(
        tmp_path,
        "arrival_messages",
        [make_message(1, timestamp, '{"Patient Age ": "7"}')],
    )
    run("partition-archive @arrival_archive.parquet @table")
    run("merge-topic @arrival_messages.parquet @table --quarantine @quarantine")
    run("compact-archive @table")
    assert run("expired @table").count("commit=") == 2
    run("repair-headers @table @repaired")
    run("remove-replays @repaired @clean")
    cleaned_df = scan_archive(spark, f"{tmp_path}/clean/archive")
    assert sorted(row.patient_age for row in cleaned_df.collect()) == ["40", "7"]
    assert "total_age 47.0" in run("rebuild-counters @clean/archive @counters")
    run("republish @clean/archive @topic")
    backfill_args = "--archive @table --cutover 2024-02-01"
    assert "2 1 0 47.0" in run(f"stream @topic @totals running-totals {backfill_args}")


def test_query_accepts_parameters_and_writes_output(spark, run, datasets, tmp_path):
    run(
        f"query trailing_window {datasets['odd']} --set as_of=2000-01-01 --output @rows"
    )
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 900


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("load @absent @topic", "no CSV input"),
        ("show @drop", "nothing has been published"),
        ("report @absent @reports", "PATH_NOT_FOUND"),
        ("report @drop @reports --length soon", "expected a length"),
        ("stream @topic @job surge-alerts", "needs --archive"),
        ("query feed_gaps @drop --set seed=1", "no parameter seed"),
    ],
)
def test_invalid_input_exits_with_error_message(run, capsys, line, complaint):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code != 0 and complaint in capsys.readouterr().err


def test_parses_durations_and_timestamps():
    assert cli.duration("90m") == timedelta(minutes=90)
    assert (
        cli.moment("2024-01-01T02:00+02:00")
        == cli.moment("2024-01-01")
        == utc("2024-01-01")
    )
