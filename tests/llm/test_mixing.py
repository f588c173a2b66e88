"""Tests that source mixing meets its targets and follows Pareto order sampling."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    create_corpus_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from wardtally.llm.mixing import plan_mix, explode_copies, round_robin_weights


def expected_targets(rows):
    """Return source sizes and weighted targets, redistributing any excess over a source's cap."""
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining_size = sum(sizes.values()) - sum(capped_targets.values())
        remaining_weight = sum(
            weights[source] for source in sizes if source not in capped_targets
        )
        targets = {
            source: remaining_size * weights[source] / remaining_weight
            for source in sizes
        } | capped_targets
        newly_capped = {
            source: 3 * size
            for source, size in sizes.items()
            if targets[source] > 3 * size
        }
        if not newly_capped:
            return sizes, targets
        capped_targets |= newly_capped


def generate_skewed_sources():
    rng = random.Random(1)
    counts = {"big": 400, "Small": 3, "mid": 60, "zed": 90, None: 20}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (n, generate_text(rng, rng.randint(1, 300)), "en", source)
        for n, source in enumerate(sources)
    ]


def assert_meets_targets(plan_rows, input_rows):
    sizes, targets = expected_targets(input_rows)
    assert len(plan_rows) == len(input_rows)
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        assert (row.size, row.source_size) == (
            len(split_words(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert abs(row.copies - row.expected_copies) < 1 and 0 <= row.copies <= 3
        rows_by_source[row.source].append(row)
    for source, source_rows in rows_by_source.items():
        assert sum(
            row.expected_copies * row.size for row in source_rows
        ) == pytest.approx(targets[source])
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def plan(documents, **options):
    return plan_mix(documents, round_robin_weights(documents, (5, 2, 1)), **options)


def test_meets_targets_within_half_a_document_regardless_of_row_order(spark):
    rows = generate_skewed_sources()
    plan_df = plan(create_corpus_df(spark, rows))
    corpora.assert_no_python_udfs(plan_df)
    assert_meets_targets(plan_df.collect(), rows)
    reordered_mix = explode_copies(
        plan(create_corpus_df(spark, rows[::-1]).repartition(5))
    ).collect()
    copies_by_id = {row.doc_id: row.copies for row in plan_df.collect() if row.copies}
    assert Counter(row.doc_id for row in reordered_mix) == copies_by_id


def test_edge_cases_without_broadcast(spark, as_if_large):
    rows = generate_skewed_sources() + edge_case_rows()
    plan_rows = plan(
        corpora.with_conflicting_columns(
            create_corpus_df(spark, rows), "size", "copies"
        )
    ).collect()
    assert_meets_targets(plan_rows, rows)
    corpora.assert_conflicting_columns_preserved(plan_rows)


def test_document_sample_has_fixed_size_and_unequal_inclusion_probabilities(spark):
    rows = [(n, "w " * (1, 4)[n % 2]) for n in range(3400)]
    options = {"share": 0.5, "length_bias": 1.0, "sample_unit": "documents"}
    plan_rows = plan(create_corpus_df(spark, rows), **options).collect()
    assert sum(row.copies for row in plan_rows) == 1250
    short_doc_count = sum(row.copies for row in plan_rows if row.size == 1)
    assert short_doc_count == pytest.approx(250, abs=40)


def test_source_without_weight_is_not_sampled(spark):
    documents = create_corpus_df(spark, [(1, "a b", "en", "x"), (2, "c d", "en", "y")])
    weights = spark.createDataFrame([("x", 1.0)], "source string, weight double")
    plan_rows = plan_mix(documents, weights).collect()
    assert {row.doc_id: (row.target, row.copies) for row in plan_rows} == {
        1: (4, 2),
        2: (0, 0),
    }


def test_empty_input(spark):
    assert plan(create_corpus_df(spark, [])).collect() == []
