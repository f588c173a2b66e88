"""Test that histogram sort produces balanced, ordered shards with contiguous slot numbers."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from tests.llm import corpora
from tests.llm.corpora import create_corpus_df, edge_case_rows, generate_text
from wardtally.llm.sharding import assign_shards, write_shards


def assert_balanced(rows, num_shards, tolerance=0.005):
    rows_by_shard = [
        [row for row in rows if row.shard == shard] for shard in range(num_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    for shard_rows in rows_by_shard:
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    assert all(row.size == len((row.text or "").encode()) + 1 for row in rows)
    target_size = sum(row.size for row in rows) / num_shards
    max_deviation = max(tolerance * target_size, max(row.size for row in rows) / 2)
    for count, cumulative_size in enumerate(
        accumulate(sum(r.size for r in shard_rows) for shard_rows in rows_by_shard), 1
    ):
        assert abs(cumulative_size - count * target_size) <= max_deviation


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_are_balanced_with_heavily_duplicated_text(spark, shards):
    rng = random.Random(shards)
    duplicate_text = generate_text(rng, 30)
    rows = [
        (n, generate_text(rng, rng.randint(1, 60)) if n % 3 else duplicate_text)
        for n in range(3000)
    ]
    assert_balanced(
        assign_shards(create_corpus_df(spark, rows), shards).collect(), shards
    )


def test_small_duplicate_groups_are_colocated_regardless_of_row_order(spark):
    rng = random.Random(2)
    rows = list(enumerate([generate_text(rng, 20) for _ in range(1500)] * 3))
    sharded_rows = assign_shards(create_corpus_df(spark, rows), 4).collect()
    shards_by_text = defaultdict(set)
    for row in sharded_rows:
        shards_by_text[row.text].add(row.shard)
    assert {len(shards) for shards in shards_by_text.values()} == {1}
    assert sorted(
        assign_shards(create_corpus_df(spark, rows[::-1]), 4).collect()
    ) == sorted(sharded_rows)


def test_written_shards_are_sorted_by_custom_key(spark, tmp_path):
    rng = random.Random(3)
    rows = [
        (n, text)
        for n, text in enumerate(
            {generate_text(rng, rng.randint(1, 2)) for _ in range(900)}
        )
    ]
    sharded_df = assign_shards(
        create_corpus_df(spark, [*rows, (-1, None)]), 3, key=col("text"), tolerance=0
    )
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("- Exchange")
        == 1
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot").collect()
    )
    assert [row.text for row in written_rows] == [
        None,
        *sorted(text for _, text in rows),
    ]
    assert_balanced(written_rows, 3, tolerance=0)


def test_heavily_duplicated_row_is_split_across_shards(spark):
    rng = random.Random(4)
    rows = [(n, generate_text(rng, 30)) for n in range(2000)] + [
        (7, generate_text(rng, 30))
    ] * 1000
    assert_balanced(assign_shards(create_corpus_df(spark, rows), 8).collect(), 8)


def test_hot_key_spans_shards_in_key_order(spark):
    rng = random.Random(5)
    rows = [
        (n, generate_text(rng, 20), "en", ("a", "ab", "b", None)[n % 4])
        for n in range(1200)
    ]
    sharded_rows = assign_shards(
        create_corpus_df(spark, rows), 7, key=col("source")
    ).collect()
    assert_balanced(sharded_rows, 7)
    sources = [
        row.source or ""
        for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    ]
    assert sources == sorted(row[3] or "" for row in rows)


def test_edge_case_rows(spark):
    documents_df = corpora.with_conflicting_columns(
        create_corpus_df(spark, edge_case_rows()), "size", "shard", "slot"
    )
    sharded_rows = assign_shards(documents_df, 8).collect()
    assert len(sharded_rows) == len(edge_case_rows())
    assert_balanced(sharded_rows, 8)
    corpora.assert_conflicting_columns_preserved(sharded_rows)


def test_single_row_and_empty_input(spark):
    assert_balanced(assign_shards(create_corpus_df(spark, [(1, "a")]), 8).collect(), 8)
    assert assign_shards(create_corpus_df(spark, []), 8).collect() == []
