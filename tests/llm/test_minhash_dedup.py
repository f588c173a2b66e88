"""Tests for MinHash clusters against brute force, and for the index's recall guarantee."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from tests.llm import corpora
from tests.llm.corpora import (
    create_corpus_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from wardtally.llm.components import connected_components
from wardtally.llm.frames import scratch_space
from wardtally.llm.minhash_dedup import (
    MinHashConfig,
    find_near_duplicates,
    index_entries,
    drop_near_duplicates,
)


def brute_force(rows, threshold_percent):
    shingle_sets = []
    for row in rows:
        words = [word.encode().lower() for word in split_words(row[1])]
        shingle_sets.append(
            {
                tuple(words[pos : pos + 5])
                for pos in range(max(len(words) - 4, bool(words)))
            }
        )
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    ids = [row[0] for row in rows]
    component_ids = corpora.expected_component_ids(ids, edges)
    return Counter(
        (doc_id, len(s), root, doc_id == root)
        for doc_id, s, root in zip(ids, shingle_sets, component_ids)
    )


def count_results(rows):
    return Counter(
        (row.doc_id, row.n_shingles, row.component_id, row.kept) for row in rows
    )


def generate_near_duplicate_documents():
    """Generate a near-threshold cluster, a chain of successive edits, pairs and short texts."""
    rng = random.Random(8)

    def replace_random_words(text, count):
        words = text.split()
        for pos in rng.sample(range(len(words)), count):
            words[pos] = generate_text(rng, 1).upper()
        return " ".join(words)

    base_text = generate_text(rng, 130)
    texts = [replace_random_words(base_text, rng.randint(0, 4)) for _ in range(160)] + [
        generate_text(rng, 130)
    ]
    for _ in range(25):
        texts.append(replace_random_words(texts[-1], 1))
    for _ in range(60):
        texts += [
            text := generate_text(rng, 100),
            replace_random_words(text, rng.randint(1, 3)),
        ]
    texts += ["One two", "one\tTWO ", "one two three", "É b", "é b"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_finds_all_near_duplicate_clusters(spark):
    actual = find_near_duplicates(
        create_corpus_df(spark, generate_near_duplicate_documents()),
        MinHashConfig(threshold=0.85),
    ).collect()
    assert count_results(actual) == brute_force(generate_near_duplicate_documents(), 85)


def test_edge_cases_and_skewed_bucket_tiling(spark, as_if_large):
    rows = generate_near_duplicate_documents() + edge_case_rows()
    documents = corpora.with_conflicting_columns(
        create_corpus_df(spark, rows), "kept", "component_id"
    )
    actual = find_near_duplicates(documents, block_rows=16).collect()
    assert count_results(actual) == brute_force(rows, 80)
    corpora.assert_conflicting_columns_preserved(actual)


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    def make_numbered_words(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    expected_rows = [
        (1, make_numbered_words("a", 14)),
        (3, make_numbered_words("b", 14)),
        (4, make_numbered_words("b", 11)),
        (5, "c"),
    ]
    expected_rows += [(None, "d"), (6, ""), (7, ""), (8, None)]
    duplicate_rows = [
        (2, make_numbered_words("a", 12)),
        (5, "c"),
        (None, "c"),
        (None, "d"),
        (9, "C"),
    ]
    documents = corpora.with_conflicting_columns(
        create_corpus_df(spark, expected_rows + duplicate_rows)
    )
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(expected_rows)


def test_all_signatures_within_radius_share_a_bucket(spark):
    config = MinHashConfig()
    rng = np.random.default_rng(9)
    base_signature = rng.integers(2**16, size=config.hashes).astype("<u2")
    random_positions = [
        rng.permutation(config.hashes)[: config.radius] for _ in range(300)
    ]
    evenly_spaced = np.arange(config.radius) * config.hashes // config.radius
    rows = []
    for node, positions in enumerate(
        [[], np.arange(config.hashes), evenly_spaced, *random_positions]
    ):
        signature = base_signature.copy()
        signature[positions] ^= 1
        rows.append((node, signature.tobytes()))
    buckets = defaultdict(set)
    signatures_df = spark.createDataFrame(rows, "node long, signature binary")
    for node, bucket in index_entries(signatures_df, config).collect():
        buckets[node].add(bucket)
    assert [node for node in buckets if not buckets[node] & buckets[0]] == [1]


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(10).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((900, n) for n in range(500, 800)), (7000, 7000)]
    with scratch_space(spark) as scratch:
        components_df = connected_components(
            spark.createDataFrame(edges, "node long, other long"), scratch
        )
        roots = dict(components_df.collect())
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 800), 900], 500
    )


def test_empty_input(spark):
    assert find_near_duplicates(create_corpus_df(spark, [])).collect() == []
