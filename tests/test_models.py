"""Test model accuracy on held-out rows and model behaviour on edge-case and empty tables."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.rows import (
    TARGETS,
    make_archive_row,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
    utc,
    write_dataset,
)
from wardtally.models import admission, forecast, odd_records, site_groups, wait
from wardtally.plans import catalog
from wardtally.plans.moments import FORECAST_START, TRAINING_END
from wardtally.schemas import TARGET_DEPARTMENTS

# Each model's prediction column and its valid range.
PREDICTION_RANGES = {
    "predict_admission": ("probability", 0, 1),
    "predict_wait": ("predicted_wait", 0, 1440),
    "suggest_missing_referral": ("confidence", 0, 1),
    "forecast_hourly_arrivals": ("forecast", 0, 10_000),
    "cluster_site_profiles": ("distance", 0, 2),
    "flag_odd_records": ("surprise", 0, 160),
}
CASES = [
    f"{name}-{dataset}" for name in PREDICTION_RANGES for dataset in ("odd", "empty")
]


def run(spark, name, folder):
    return catalog()[name](spark, folder).toArrow().to_pandas()


def read_archive(folder):
    return pq.read_table(Path(folder, "arrival_archive.parquet"))


@pytest.fixture(scope="module")
def outcomes(spark, datasets, run_cases):
    return run_cases(
        lambda case: run(spark, case.split("-")[0], datasets[case.split("-")[1]])
    )


@pytest.fixture(scope="module")
def history(datasets):
    return read_archive(datasets["medium"]).to_pandas()


@pytest.fixture(scope="module")
def tampered(datasets, tmp_path_factory):
    """Copy the medium dataset with fake admission flags and waits in all held-out rows."""
    fake_labels = {"patient_admission_flag": "True", "patient_waittime": "999"}
    rows = [
        row | fake_labels if row["stored_at"] >= TRAINING_END else row
        for row in read_archive(datasets["medium"]).to_pylist()
    ]
    return write_dataset(tmp_path_factory.mktemp("tampered"), arrival_archive=rows)


@pytest.mark.parametrize("case", CASES)
def test_every_row_has_prediction_in_range(outcomes, datasets, case):
    name, dataset = case.split("-")
    result, (column, low, high) = outcomes[case].result(), PREDICTION_RANGES[name]
    assert result[column].between(low, high).all()
    if "archive_id" in result:
        archive = read_archive(datasets[dataset]).to_pandas()
        assert result.archive_id.is_unique
        assert set(archive.archive_id[archive.stored_at >= TRAINING_END]) <= set(
            result.archive_id
        )


def test_admission_model_beats_base_rate_without_label_leakage(
    spark, datasets, history, tampered
):
    scored = run(spark, "predict_admission", datasets["medium"]).sort_values(
        "archive_id"
    )
    flags = (
        history.patient_admission_flag[history.stored_at < TRAINING_END]
        .str.strip()
        .str.lower()
    )
    base_rate = (flags == "true").sum() / flags.isin(["true", "false"]).sum()
    labelled = scored.dropna()

    def log_loss(probability):
        return -np.log(np.where(labelled.admitted, probability, 1 - probability)).mean()

    assert log_loss(labelled.probability) <= 0.85 * log_loss(base_rate)
    scored_tampered = run(spark, "predict_admission", tampered).sort_values(
        "archive_id"
    )
    assert np.allclose(scored_tampered.probability, scored.probability)


def test_wait_model_beats_median_baseline_without_label_leakage(
    spark, datasets, history, tampered
):
    scored = run(spark, "predict_wait", datasets["medium"]).sort_values("archive_id")
    waits = pd.to_numeric(
        history.patient_waittime[history.stored_at < TRAINING_END], "coerce"
    )
    baseline_mae = (
        (scored.wait_time - waits[waits.between(0, 1440)].median()).abs().mean()
    )
    assert (
        scored.wait_time - scored.predicted_wait
    ).abs().mean() <= 0.85 * baseline_mae
    scored_tampered = run(spark, "predict_wait", tampered).sort_values("archive_id")
    assert np.allclose(scored_tampered.predicted_wait, scored.predicted_wait)


def test_referral_model_beats_majority_class_baseline(spark, datasets, history):
    scored = run(spark, "suggest_missing_referral", datasets["medium"])
    is_blank = history.department_referral.fillna("").str.strip() == ""
    assert len(scored) == (is_blank | (history.stored_at >= TRAINING_END)).sum()
    assert set(scored.suggested) == {*TARGET_DEPARTMENTS, "Other"}
    labelled = scored.dropna()
    baseline_accuracy = labelled.label.value_counts(normalize=True).max()
    assert (labelled.suggested == labelled.label).mean() >= baseline_accuracy + 0.02


def test_forecast_beats_constant_baseline(spark, datasets, history):
    forecasts = run(spark, "forecast_hourly_arrivals", datasets["medium"])
    assert forecasts.groupby("position").size().to_dict() == dict.fromkeys(
        range(5), 168
    )
    train_times = history.stored_at[history.stored_at < FORECAST_START]
    baseline = len(train_times) / (
        (FORECAST_START - train_times.min().floor("h")) / timedelta(hours=1)
    )
    total = forecasts[forecasts.department == "All"].set_index("hour_start")
    hourly_counts = (
        history.stored_at.dt.floor("h")
        .value_counts()
        .reindex(total.index, fill_value=0)
    )
    assert list(total.actual) == list(hourly_counts)
    assert (total.actual - total.forecast).abs().mean() <= 0.8 * (
        hourly_counts - baseline
    ).abs().mean()


def test_forecast_repeats_seasonal_pattern_and_ignores_future_actuals(spark):
    start = utc("2024-01-15")
    timestamps = [
        start + timedelta(days=day, hours=9) for day in [*range(-14, 0)] * 2 + [0] * 50
    ]
    rows = [
        make_archive_row(archive_id, stored_at, department="Neurology")
        for archive_id, stored_at in enumerate(timestamps)
    ]
    archive_df = create_df(spark, "arrival_archive", rows)
    targets_df = create_df(spark, "target_departments", TARGETS)
    forecast_df = forecast.forecast_hourly_arrivals(
        archive_df, targets_df, start, timedelta(days=1)
    )
    assert collect_sorted_tuples(forecast_df.where("forecast > 0 OR actual > 0")) == [
        (0, timestamps[-1], "All", 50, 2.0),
        (3, timestamps[-1], "Neurology", 50, 2.0),
    ]


def cluster_sites_by_hours(spark, hours_by_site):
    rows = [
        make_archive_row(
            0, utc("2024-01-01") + timedelta(hours=hour), extra=[("Site", site)]
        )
        for site, hours in hours_by_site.items()
        for hour in hours
    ]
    clusters_df = site_groups.cluster_site_profiles(
        create_df(spark, "arrival_archive", rows)
    )
    return {row["site"]: row for row in collect_dicts(clusters_df)}


def test_sites_with_similar_hourly_profiles_share_a_cluster(spark):
    hours = {
        "a": [8, 9],
        "b": [8, 8, 8, 9],
        "c": [14],
        "d": [14, 14],
        "e": [22, 23],
        "": [23, 22],
    }
    sites = cluster_sites_by_hours(spark, hours)
    members = [
        {name for name, site in sites.items() if site["cluster_no"] == n}
        for n in range(3)
    ]
    assert sorted(map(sorted, members)) == [["Unknown", "e"], ["a", "b"], ["c", "d"]]
    assert sites["a"]["distance"] == pytest.approx(np.hypot(0.125, 0.125))
    assert (sites["Unknown"]["peak_hour"], sites["b"]["arrivals"]) == (22, 4)


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    sites = cluster_sites_by_hours(spark, {"a": [8], "b": [8, 8], "c": [9]})
    assert {site["cluster_no"] for site in sites.values()} == {0, 1}


def test_every_site_is_assigned_to_nearest_centroid(spark, datasets, history):
    sites = run(spark, "cluster_site_profiles", datasets["medium"]).set_index("site")

    def get_site(extra):
        fields = (
            {}
            if extra is None
            else {e["field_name"]: e["field_text"] for e in extra if e}
        )
        return fields.get("Site") or "Unknown"

    profiles = pd.crosstab(
        history.extra.map(get_site), history.stored_at.dt.hour, normalize="index"
    )
    profiles = profiles.loc[sites.index]
    centroids = profiles.groupby(sites.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert len(centroids) == 3 and np.allclose(sites.distance, distances.min(axis=1))
    assert (sites.distance**2).sum() <= 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_anomalous_records_rank_first(spark):
    stored_at = utc("2024-01-01")
    rows = [
        make_archive_row(n, stored_at, age=str(n % 10), department="Pediatrics")
        for n in range(500)
    ]
    rows += [
        make_archive_row(n, stored_at, age="85", department="Geriatrics")
        for n in range(500, 1000)
    ]
    rows += [
        make_archive_row(-1, stored_at, age="85", department="Pediatrics"),
        make_archive_row(-2, stored_at, age="85", wait="-30", department="Geriatrics"),
        make_archive_row(-3, stored_at, None, None, None, None, None),
    ]
    ranked_df = odd_records.rank_anomalies(create_df(spark, "arrival_archive", rows))
    flagged_df = ranked_df.where("flagged").select("odd_rank", "archive_id", "reason")
    assert collect_sorted_tuples(flagged_df) == [(1, -2, "wait"), (2, -1, "age")]


def test_injected_errors_rank_first_and_all_out_of_range_values_are_flagged(
    spark, datasets
):
    # Deliberately corrupted records with misspelt or unseen departments.
    stored_at = utc("2024-01-01")
    injected_rows = [
        make_archive_row(-1, stored_at, age="999", wait="-500", department="Cardiolgy"),
        make_archive_row(
            -2, stored_at, age="-4", wait="1e9", department="Made-up ward"
        ),
        make_archive_row(
            -3, stored_at, age="inf", wait="99999", department="Nuerology"
        ),
    ]
    archive_df = create_df(
        spark,
        "arrival_archive",
        read_archive(datasets["medium"]).to_pylist() + injected_rows,
    )
    ranked = odd_records.rank_anomalies(archive_df).toArrow().to_pandas()
    measures = ranked[["age", "wait_time"]]
    error_counts = ((measures < 0) | (measures > [120, 1440])).sum(axis=1)
    assert (
        ranked.flagged[error_counts > 0].all()
        and ranked.flagged[error_counts == 0].mean() < 0.03
    )
    assert (
        ranked.odd_rank[error_counts > 0].max()
        < ranked.odd_rank[error_counts == 0].min()
    )
    assert (
        ranked.odd_rank[ranked.archive_id < 0].max()
        < ranked.odd_rank[error_counts < 2].min()
    )


def test_rare_category_of_high_cardinality_feature_affects_predictions(spark, tmp_path):
    stored_at = utc("2024-01-01")
    rows = [
        make_archive_row(
            n,
            stored_at,
            age=str(n % 7 * 10),
            flag=str(n % 2 == 0),
            department=f"Ward {n // 4}",
        )
        for n in range(4400)
    ]
    rare_rows = [
        make_archive_row(-1 - n, stored_at, wait="600", department="Rare")
        for n in range(3)
    ]
    train_df = create_df(spark, "arrival_archive", rows + rare_rows)
    test_df = create_df(
        spark,
        "arrival_archive",
        [rare_rows[0], make_archive_row(0, stored_at, department="Never seen")],
    )
    for model, min_increase in ((admission, 0.2), (wait, 100)):
        model.train(train_df, str(tmp_path / model.__name__))
        rare_result, unseen_result = collect_sorted_tuples(
            model.score(test_df, str(tmp_path / model.__name__))
        )
        assert rare_result[-1] > unseen_result[-1] + min_increase
