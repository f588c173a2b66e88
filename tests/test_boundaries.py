"""Test boundary conditions of six analyses on synthetic rows against hand-computed results."""

from datetime import timedelta

import pytest

from tests.rows import (
    COUNTERS,
    make_archive_row,
    to_message,
    collect_sorted_tuples,
    utc,
    write_dataset,
)
from wardtally.plans import catalog

TICK = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: collect_sorted_tuples(
        catalog()[query_name](spark, write_dataset(tmp_path, **tables))
    )


def test_rollup_starts_weeks_on_monday_and_counts_distinct_patients_per_group(run):
    monday = utc("2024-01-08")
    rows = [
        make_archive_row(1, monday - TICK, "p", "20", "10", "True", "A"),
        make_archive_row(2, monday, "p", "40", "bad", "False", " A"),
        make_archive_row(3, monday, "", "70", "50", "yes", ""),
    ]
    assert run("kpi_rollup", arrival_archive=rows) == [
        ("day", "2024-01-07", "", 1, 1, 1, 0, 10, 20),
        ("day", "2024-01-08", "", 2, 1, 0, 1, 25, 35),
        ("day_department", "2024-01-07", "A", 1, 1, 1, 0, 10, 20),
        ("day_department", "2024-01-08", "A", 1, 1, 0, 1, 0, 0),
        ("day_department", "2024-01-08", "Unknown", 1, 0, 0, 0, 50, 70),
        ("department", "all", "A", 2, 1, 1, 1, 5, 10),
        ("department", "all", "Unknown", 1, 0, 0, 0, 50, 70),
        ("total", "all", "", 3, 1, 1, 1, 20, 30),
        ("week", "2024-01-01", "", 1, 1, 1, 0, 10, 20),
        ("week", "2024-01-08", "", 2, 1, 0, 1, 25, 35),
    ]


def test_surge_requires_five_arrivals_and_more_than_twice_baseline(run):
    start = utc("2024-01-01 20:00")
    baseline_counts = [3, 0, 0, 3, 0]
    last_day_counts = [6, 4, 5, 7, 9]
    timestamps = [
        start + timedelta(days=day, hours=hour)
        for day in range(8)
        for hour, count in enumerate(baseline_counts if day < 7 else last_day_counts)
        for _ in range(count)
    ]
    surges = run(
        "arrival_surges",
        arrival_archive=[make_archive_row(n, ts) for n, ts in enumerate(timestamps)],
    )
    assert surges == [(utc("2024-01-08 22:00"), utc("2024-01-09 01:00"), 21, 3, 9)]


def test_gap_threshold_and_burst_window_end_are_exclusive(run):
    start = utc("2024-01-01 23:55")
    ten_minutes = timedelta(minutes=10)
    end = start + ten_minutes + TICK
    timestamps = [
        start - ten_minutes,
        start,
        end,
        end,
        end + ten_minutes - TICK,
        end + ten_minutes,
    ]
    gaps = run(
        "feed_gaps",
        arrival_archive=[make_archive_row(n, ts) for n, ts in enumerate(timestamps)],
    )
    assert gaps == [(start, end, 600.000001, 3)]


def test_wait_interval_includes_start_and_excludes_end(run):
    noon = utc("2024-01-01 12:00")
    waits = [
        (noon, "15"),
        (noon + TICK, "15"),
        (noon, "0"),
        (noon, "1441"),
        (noon, "15.5"),
    ]
    rows = [make_archive_row(n, ts, wait=wait) for n, (ts, wait) in enumerate(waits)]
    assert run("waiting_census", arrival_archive=rows) == [
        ("Unknown", noon, 2, noon),
        ("Unknown", utc("2024-01-01 12:15"), 2, noon),
    ]


def test_counter_decrease_is_reset_and_invalid_reading_is_skipped(run):
    raw_readings = [
        ("09:50", "10", "5", "5"),
        ("09:59:59", "12.9", "4", "6"),
        ("10:00", "junk", "0", "0"),
        ("10:00", "3", None, "2"),
        ("10:00", "3", "1", "2"),
    ]
    readings = [
        {"reading_id": n, "store_id": 1, "read_at": utc(f"2024-01-30 {time}")}
        | dict(zip(COUNTERS, counts))
        for n, (time, *counts) in enumerate(raw_readings)
    ]
    assert run("counter_increments", counter_readings=readings) == [
        (1, utc("2024-01-30 09:00"), 1, 0, 2, -1, 1),
        (1, utc("2024-01-30 10:00"), 2, 1, 3, 1, 2),
    ]


def test_reconciliation_matches_duplicates_in_order_within_period(run):
    start, end = utc("2024-01-29"), utc("2024-01-31")
    archive_rows = [
        make_archive_row(1, start),
        make_archive_row(2, start - TICK),
        make_archive_row(3, end - TICK, "q", age=""),
    ]
    topic_rows = [
        make_archive_row(12, start),
        make_archive_row(11, start + TICK),
        make_archive_row(13, end, "q", age=""),
    ]
    messages = [
        to_message(row)
        for row in [*topic_rows, make_archive_row(14, start, "q", age=None)]
    ]
    assert run(
        "reconcile_topic_archive",
        arrival_archive=archive_rows,
        arrival_messages=messages,
    ) == [
        ("archive", 3, "q", end - TICK),
        ("topic", 11, "p", start + TICK),
        ("topic", 14, "q", start),
    ]
