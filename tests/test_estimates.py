"""Check approximate, sampled and iterative results against brute force on synthetic data."""

import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from tests.rows import (
    TARGETS,
    make_archive_row,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
    utc,
)
from wardtally.operators import clipping, patients, quality, waits

MONDAY = utc("2024-01-01")


def test_distinct_patients_are_estimated_within_five_percent(spark):
    rng = random.Random(0)
    days = [0, 1, 2, 6, 7, 8, 9, 20]
    visits = [(rng.choice(days), f"p{rng.randrange(30_000)}") for _ in range(60_000)]
    visits += [(-3, None), (-3, ""), (40, "p1"), (40, "p1"), (40, " p1")]
    rows = [
        make_archive_row(n, MONDAY + timedelta(day), patient_id)
        for n, (day, patient_id) in enumerate(visits)
    ]
    estimates = collect_sorted_tuples(
        patients.approx_distinct_patients(create_df(spark, "arrival_archive", rows))
    )
    assert [(row[0] - MONDAY.date()).days for row in estimates] == [-3, *days, 40]
    for stored_date, arrivals, *approx_counts in estimates:
        current_day = (stored_date - MONDAY.date()).days
        exact_counts = [
            len(
                {
                    patient_id
                    for day, patient_id in visits
                    if patient_id and 0 <= current_day - day < window_days
                }
            )
            for window_days in (1, 7, 1000)
        ]
        assert arrivals == sum(day == current_day for day, _ in visits)
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_finds_all_heavy_hitters_among_many_rare_ids(spark):
    ids = ["shared"] * 16_000 + ["just heavy"] * 100 + ["just light"] * 99
    ids += [f"p{n}" for n in range(50_000 - len(ids))] + [None, ""] * 500
    random.Random(0).shuffle(ids)
    rows = [
        make_archive_row(archive_id, MONDAY, patient_id)
        for archive_id, patient_id in enumerate(ids)
    ]
    assert collect_sorted_tuples(
        patients.find_heavy_hitter_ids(create_df(spark, "arrival_archive", rows))
    ) == [
        ("just heavy", 100, 50_000),
        ("shared", 16_000, 50_000),
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(0)
    group_sizes = {"Cardiology": 20_000, "Neurology": 7, "Unknown": 1}
    valid_waits = {
        name: sorted(rng.expovariate(0.03) for _ in range(n))
        for name, n in group_sizes.items()
    }
    raw_waits = [
        (name, repr(wait)) for name in valid_waits for wait in valid_waits[name]
    ]
    raw_waits += [
        ("Neurology", "NaN"),
        ("Neurology", "-1"),
        (" ", "inf"),
        ("Psychiatry", None),
    ]
    rng.shuffle(raw_waits)
    rows = [
        make_archive_row(n, MONDAY + timedelta(n % 7), wait=wait, department=name)
        for n, (name, wait) in enumerate(raw_waits)
    ]
    actual = collect_sorted_tuples(
        waits.approx_wait_quantiles(create_df(spark, "arrival_archive", rows))
    )
    assert [row[:3] for row in actual] == [
        (MONDAY.date(), *group) for group in group_sizes.items()
    ]
    for _, name, count, *quantiles in actual:
        for probability, wait in zip((0.5, 0.9, 0.99), quantiles):
            rank = bisect_right(valid_waits[name], wait)
            assert rank > bisect_left(valid_waits[name], wait)
            assert abs(rank - probability * count) <= 0.01 * count + 1


def test_sigma_clipping_matches_reference_implementation(spark):
    rng = random.Random(0)
    groups = {
        "absurd": [5.0, 6.0] * 10 + [1e300],
        "dense": [rng.gauss(1000, 0.5) for _ in range(3000)],
        "equal": [0.1] * 30,
        "long tail": [rng.lognormvariate(3, 1) for _ in range(500)],
        "on the limit": [0.0] * 9 + [10.0],
        "one at a time": [1.0] * 20 + [4.0**power for power in range(1, 80)],
    }
    rows = [
        make_archive_row(0, MONDAY, wait=repr(wait), department=name)
        for name, values in groups.items()
        for wait in values
    ]

    def sigma_clip(values):
        inliers, iterations = values, 0
        while True:
            mean, threshold = statistics.mean(inliers), 3 * statistics.pstdev(inliers)
            remaining = [wait for wait in inliers if abs(wait - mean) <= threshold]
            if remaining == inliers:
                return (
                    len(values),
                    len(inliers),
                    iterations,
                    statistics.mean(values),
                    mean,
                    max(inliers),
                )
            inliers, iterations = remaining, iterations + 1

    actual = collect_sorted_tuples(
        clipping.clipped_wait_means(create_df(spark, "arrival_archive", rows))
    )
    expected = {
        name: pytest.approx(sigma_clip(values), rel=1e-9)
        for name, values in groups.items()
    }
    assert {row[0]: row[1:] for row in actual} == expected


def test_audit_sample_is_uniform_and_independent_of_row_order(spark):
    rows = [
        make_archive_row(n, MONDAY + timedelta(n // 10), department="\tNeurology")
        for n in range(4000)
    ]
    rows += [
        make_archive_row(-1, MONDAY, department="Psychiatry"),
        make_archive_row(-2, MONDAY, department=None),
    ]
    targets_df = create_df(spark, "target_departments", TARGETS)

    def draw_sample(rows, seed):
        return quality.audit_sample(
            create_df(spark, "arrival_archive", rows), targets_df, seed=seed
        )

    assert (
        collect_sorted_tuples(draw_sample(rows, 1))
        == collect_sorted_tuples(draw_sample(rows[::-1], 1))
        != collect_sorted_tuples(draw_sample(rows, 2))
    )
    psychiatry_row, *neurology_rows = sorted(
        collect_dicts(draw_sample(rows, 1)), key=lambda row: row["archive_id"]
    )
    assert tuple(psychiatry_row.values()) == (
        MONDAY.date(),
        "Psychiatry",
        1,
        -1,
        1,
        1.0,
    )
    assert len({row["archive_id"] for row in neurology_rows}) == 2000
    assert {
        (row["pick_no"], row["group_size"], row["weight"]) for row in neurology_rows
    } == {(pick_no, 10, 2.0) for pick_no in range(1, 6)}
    assert all(
        (row["stored_date"] - MONDAY.date()).days == row["archive_id"] // 10
        for row in neurology_rows
    )
    # Each of the ten daily row positions should be sampled on 200 of the 400 days (stddev 10).
    position_counts = Counter(row["archive_id"] % 10 for row in neurology_rows)
    assert all(160 <= position_counts[position] <= 240 for position in range(10))
