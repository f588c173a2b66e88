"""Test the built-in queries on sample datasets using SQL, round trips and held-out labels."""

import hashlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_table
from wardtally.llm import expected, queries


def join_with_input_table(result_df, dataset_dir, table_name):
    input_pdf = pq.read_table(f"{dataset_dir}/{table_name}.parquet").to_pandas()
    return input_pdf.merge(
        result_df.toArrow().to_pandas(), "left", "doc_id", suffixes=("_before", "")
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.near_vectors, expected.NEAR_DUPLICATE_VECTORS_SQL, id="vectors"
        ),
        pytest.param(queries.near_copies, expected.NEAR_DUPLICATES_SQL, id="copies"),
        pytest.param(
            queries.repeated_passages, expected.REPEATED_PASSAGES_SQL, id="passages"
        ),
    ],
)
def test_query_matches_reference_sql(spark, datasets, query, sql):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.register(
                table_name, pq.read_table(f"{datasets['small']}/{table_name}.parquet")
            )
        expected_table = pa.table(connection.sql(sql))
    assert_same_table(query(spark, datasets["small"]).toArrow(), expected_table)


def test_source_mix_matches_corpus_size(spark, datasets):
    mix_pdf = queries.source_mix(spark, datasets["medium"]).toArrow().to_pandas()
    source_stats = mix_pdf.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(mix_pdf["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()


def test_toxicity_on_held_out_documents(spark, datasets):
    dataset_dir = datasets["medium"]
    held_out_pdf = join_with_input_table(
        queries.toxicity_scores(spark, dataset_dir), dataset_dir, "labels"
    ).query("held_out")
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() >= 0.95
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() >= 0.6


def test_quality_predictions_match_labels(spark, datasets):
    dataset_dir = datasets["medium"]
    predictions_df = queries.quality_verdicts(spark, dataset_dir)
    acceptance_rates = (
        join_with_input_table(predictions_df, dataset_dir, "labels")
        .groupby("quality")
        .kept.mean()
    )
    assert acceptance_rates[0] <= 0.05 and acceptance_rates[1] >= 0.99
    assert predictions_df.where("kept").count() >= 0.8 * predictions_df.count()


def test_removes_duplicate_lines(spark, datasets):
    rows = queries.texts_without_repeated_lines(spark, datasets["small"]).collect()
    lines = [line for row in rows for line in row.text.split("\n") if line]
    assert (
        len(lines) == len(set(lines)) == sum(row.lines_kept for row in rows) > len(rows)
    )


def test_tokens_decode_to_original_text(spark, datasets, tokenizer_dir):
    dataset_dir = datasets["small"]
    joined_pdf = join_with_input_table(
        queries.token_round_trip(spark, dataset_dir), dataset_dir, "documents"
    )
    assert list(joined_pdf.decoded_sha256) == [
        hashlib.sha256(x.encode()).hexdigest() for x in joined_pdf.text
    ]


def test_shard_sizes_are_balanced(spark, datasets):
    sharded_pdf = (
        queries.balanced_shards(spark, datasets["medium"]).toArrow().to_pandas()
    )
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(8))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= sharded_pdf["size"].max()
