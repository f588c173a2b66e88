"""Test the large-data code paths, with hot keys split into slices and broadcast joins disabled."""

import random
import time
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, spark_partition_id, when

from tests.comparison import assert_matches_sql
from tests.rows import make_archive_row, create_df, collect_sorted_tuples, utc
from wardtally.operators.episodes import patient_episodes
from wardtally.operators.joins import lookup
from wardtally.operators.ordered import (
    add_previous_non_null,
    add_row_number,
    split_hot_keys,
    add_prefix_sums,
)
from wardtally.plans import catalog
from wardtally.session import BROADCAST_BYTES_CONF, SLICE_ROWS_CONF

SETTINGS = {
    SLICE_ROWS_CONF: "20",
    BROADCAST_BYTES_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
QUERIES = [
    "age_band_outcomes",
    "clipped_wait_means",
    "counter_increments",
    "counter_last_hour",
    "csv_file_audit",
    "daily_peak_hour",
    "dedupe_archive_replays",
    "department_spelling_audit",
    "feed_gaps",
    "hourly_department_workload",
    "ingest_lag_daily",
    "last_hour_referrals",
    "patient_episodes",
    "reconcile_topic_archive",
    "return_visits",
    "stream_return_alerts",
    "topic_offset_audit",
    "wait_by_load",
    "wait_percentiles",
]


@pytest.fixture(scope="module", autouse=True)
def tiny_limits(spark):
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in SETTINGS:
        spark.conf.unset(name)


@pytest.fixture(scope="module")
def outcomes(spark, datasets, run_cases):
    edge_case_dir = datasets["odd"]
    return run_cases(
        lambda name: assert_matches_sql(
            catalog()[name](spark, edge_case_dir), name, edge_case_dir
        )
    )


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows where every third row has hot key 0 and all other keys are unique."""
    id_col = col("id")
    return spark.range(3000).withColumn(
        "key", when(id_col % 3 == 0, 0).otherwise(id_col)
    )


@pytest.mark.parametrize("case", QUERIES)
def test_query_matches_sql_when_sliced_and_salted(outcomes, case):
    outcomes[case].result()


def test_hot_key_slice_size_is_bounded(skewed):
    slice_sizes_df = (
        split_hot_keys(skewed, ["key"], ["id"]).groupBy("key", "slice").count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] <= 60


def test_row_numbers_are_consecutive_across_slices(skewed):
    numbered_df = add_row_number(skewed, ["key"], ["id"], "place").select("id", "place")
    assert collect_sorted_tuples(numbered_df) == [
        (n, 1 if n % 3 else n // 3 + 1) for n in range(3000)
    ]


def test_previous_non_null_propagates_across_all_null_slices(skewed):
    sparse_col = when(col("id").isin(3, 2400), col("id"))
    filled_df = add_previous_non_null(
        skewed, ["key"], ["id"], sparse_col, "last"
    ).filter("key = 0")
    expected = [
        (n, None if n <= 3 else 3 if n <= 2400 else 2400) for n in range(0, 3000, 3)
    ]
    assert collect_sorted_tuples(filled_df.select("id", "last")) == expected


def test_key_with_thirty_thousand_slices_is_planned_quickly(spark):
    id_col = col("id")
    df = spark.range(640_000).withColumn("key", id_col % 1)
    assert split_hot_keys(df, ["key"], ["id"]).agg(F.max("slice")).first()[0] >= 30_000
    results = {
        "last <=> nullif(id - 1, -1)": add_previous_non_null(
            df, ["key"], ["id"], id_col, "last"
        ),
        "2 * sum_before = id * (id - 1)": add_prefix_sums(df, ["key"], ["id"], id_col),
    }
    for predicate, result_df in results.items():
        start_time = time.monotonic()
        result_df._jdf.queryExecution().executedPlan()
        assert time.monotonic() - start_time < 5
        assert result_df.agg(count_if(expr(predicate))).first()[0] == 640_000


def test_hot_key_episodes_match_reference_implementation(spark):
    rng, start = random.Random(0), utc("1969-12-31")
    dense = rng.choices(range(100_000), k=3000)
    sparse = rng.choices(range(900_000), k=200)
    offsets = sorted(dense + sparse)
    episodes = []
    for offset in offsets:
        if not episodes or offset > episodes[-1][0] + 3600:
            episodes.append([])
        episodes[-1].append(offset)
    rows = [
        make_archive_row(n, start + timedelta(seconds=offset))
        for n, offset in enumerate(offsets)
    ]
    actual_df = patient_episodes(
        create_df(spark, "arrival_archive", rows), timedelta(hours=1)
    )
    assert collect_sorted_tuples(
        actual_df.select("episode_no", "opened_at", "arrivals")
    ) == [
        (episode_no, start + timedelta(seconds=episode[0]), len(episode))
        for episode_no, episode in enumerate(episodes, 1)
    ]


def test_lookup_distributes_hot_key_across_all_partitions(skewed):
    joined_df = lookup(
        skewed, skewed.groupBy("key").count(), ["key"], matches="count", spread_by="id"
    )
    rows = joined_df.select(
        "key", "count", spark_partition_id().alias("task")
    ).collect()
    assert len(rows) == 3000
    assert all(row["count"] == (1 if row.key else 1000) for row in rows)
    assert len({row.task for row in rows if row.key == 0}) == 8
