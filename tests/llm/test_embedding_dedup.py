"""Tests for embedding deduplication against a brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import combinations

import numpy as np

from tests.llm import corpora
from wardtally.llm import embedding_dedup
from wardtally.llm.buckets import map_tiles
from wardtally.llm.embedding_dedup import HashTables, find_near_duplicate_vectors

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows):
    def normalize(vector):
        if (
            vector
            and any(vector)
            and all(x is not None and math.isfinite(x) for x in vector)
        ):
            return np.array(vector) / math.hypot(*vector)
        return None

    unit_vectors = {
        n: normalize(row[1]) for n, row in enumerate(rows) if row[2] is not None
    }
    valid_indices = [n for n, vector in unit_vectors.items() if vector is not None]
    edges = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if (rows[a][2], len(unit_vectors[a])) == (rows[b][2], len(unit_vectors[b]))
        and unit_vectors[a] @ unit_vectors[b] >= 0.98
    ]
    ids = [row[0] for row in rows]
    degrees = Counter(n for edge in edges for n in edge)
    component_ids = corpora.expected_component_ids(ids, edges)
    return Counter(
        (ids[n], degrees[n], root, ids[n] == root)
        for n, root in enumerate(component_ids)
    )


def count_results(rows):
    return Counter(
        (row.vec_id, row.n_links, row.component_id, row.kept) for row in rows
    )


def generate_clustered_rows():
    """Generate a near-threshold cluster with dense subclusters, a chain, pairs and singletons."""
    rng = np.random.default_rng(7)
    centroid = rng.standard_normal(32)
    vectors = [centroid + 0.14 * rng.standard_normal(32) for _ in range(150)]
    vectors += [
        np.r_[math.cos(0.15 * k), math.sin(0.15 * k), np.zeros(30)] for k in range(30)
    ]
    for base_vector in rng.standard_normal((100, 32)):
        vectors += [base_vector, 3 * base_vector + 0.5 * rng.standard_normal(32)]
    vectors += [centroid] * 40
    for subcluster_centroid, stddev in zip(vectors[:4], (1e-6, 0.01, 0.05, 0.08)):
        vectors += [
            subcluster_centroid + stddev * rng.standard_normal(32) for _ in range(40)
        ] * 2
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in zip(ids, vectors)]
    return [*rows, (1000, centroid.tolist(), 2)]


def test_finds_all_near_duplicate_pairs(spark):
    rows = generate_clustered_rows()
    actual = find_near_duplicate_vectors(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    ).collect()
    assert count_results(actual) == brute_force(rows)


def test_edge_cases_and_skewed_bucket_tiling(spark, as_if_large):
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0],
    ]
    rows = [
        (2000 + n, vector, 1) for n, vector in enumerate(edge_cases)
    ] * 2 + generate_clustered_rows()
    rows += [
        (None, [1e300, 2e300], 1),
        (-5, [1e-300, 2e-300], 1),
        (None, [1.0, 2.0, 0.0], 1),
    ]
    rows += [(3000, [1.0, 2.0], None), (3001, [1.0, 2.0], None)]
    embeddings = corpora.with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), "kept"
    )
    actual = find_near_duplicate_vectors(embeddings, block_rows=32).collect()
    assert count_results(actual) == brute_force(rows)
    corpora.assert_conflicting_columns_preserved(actual)


def test_links_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(8)
    cluster = np.eye(16)[0] + 1e-5 * rng.standard_normal((3000, 16))
    outlier = np.r_[math.cos(0.15), math.sin(0.15), np.zeros(14)]
    rows = [(n, vector.tolist(), 1) for n, vector in enumerate([*cluster, outlier])]
    query_node_counts = []

    def map_tiles_spy(tiles, *args):
        query_node_counts.append(tiles.filter("asks").select("node").distinct().count())
        return map_tiles(tiles, *args)

    monkeypatch.setattr(embedding_dedup, "map_tiles", map_tiles_spy)
    actual = find_near_duplicate_vectors(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    ).collect()
    assert {(row.n_links, row.component_id) for row in actual} == {(3000, 0)}
    assert query_node_counts == [1]


def test_key_length_and_table_count_grow_with_vector_count():
    small, large = (HashTables.sized_for(count, 0.98, 1e-4) for count in (10**3, 10**9))
    assert small.projections < large.projections and small.tables < large.tables < 200


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(
            spark.createDataFrame([], EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )
