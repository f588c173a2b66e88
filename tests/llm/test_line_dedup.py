"""Tests for near-duplicate line removal against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, levenshtein

from tests.llm import corpora
from tests.llm.corpora import create_corpus_df, edge_case_rows, generate_text
from wardtally.llm.edit_distance import within_edit_distance
from wardtally.llm.line_dedup import deduplicate_lines


def is_within_edit_distance(left, right, max_edits):
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    pos = next(
        pos
        for pos in range(len(left) + 1)
        if left[pos : pos + 1] != right[pos : pos + 1]
    )
    offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(left[pos + a :], right[pos + b :], max_edits - 1)
        for a, b in offsets
    )


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "k", "é", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def brute_force(rows, max_edits):
    seen, results = set(), {}
    documents = dict.fromkeys(row[:2] for row in rows)
    for doc_id, text in sorted(
        documents, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        kept_lines = []
        for line in (text or "").split("\n"):
            stripped = line.strip(" \t\r\x0b\x0c")
            matches = (
                is_within_edit_distance(
                    stripped, x, max_edits * min(max(len(x), len(stripped)), 20) // 20
                )
                for x in seen
            )
            if not stripped or not any(matches):
                kept_lines.append(line)
            seen.add(stripped)
        num_removed = (text or "").count("\n") + 1 - len(kept_lines)
        results[doc_id, text] = (doc_id, text and "\n".join(kept_lines), num_removed)
    return Counter(results[row[:2]] for row in rows)


def generate_near_duplicate_lines():
    """Generate edited copies of lines of varying length, plus many lines from one template."""
    rng = random.Random(11)
    originals = [
        generate_text(rng, num_words)
        for num_words in (1, 2, 3, 3, 4, 4, 4, 5, 8, 15, 40, 90)
    ]

    def generate_line():
        if rng.random() < 0.3:
            return f"Posted in the general forum, please read the rules: {rng.randrange(30_000)}"
        return rng.choice(["", "  "]) + apply_random_edits(
            rng, rng.choice([*originals, ""]), rng.randint(0, 5)
        )

    texts = [
        rng.choice(["\n", "\r\n"]).join(generate_line() for _ in range(6))
        for _ in range(100)
    ]
    return list(zip(rng.sample(range(100), 100), texts))


@pytest.mark.parametrize("edits", [0, 1, 2, 5])
def test_bit_parallel_distance_matches_levenshtein(spark, edits):
    rng = random.Random(edits)
    texts = [
        "".join(rng.choices("aak", k=rng.choice([0, 1, 2, 5, 9, 90])))
        for _ in range(1500)
    ]
    rows = [(text, apply_random_edits(rng, text, rng.randint(0, 9))) for text in texts]
    pairs_df = spark.createDataFrame(rows, ["a", "b"])
    matches = within_edit_distance(col("a"), col("b"), edits) == (
        levenshtein("a", "b") <= edits
    )
    assert pairs_df.filter(~matches.eqNullSafe(True)).collect() == []


@pytest.mark.parametrize("edits", [1, 3])
def test_removes_all_near_duplicate_lines(spark, edits):
    deduped_df = deduplicate_lines(
        create_corpus_df(spark, generate_near_duplicate_lines()), edits=edits
    )
    corpora.assert_no_python_udfs(deduped_df)
    actual = deduped_df.select("doc_id", "text", "lines_removed").collect()
    assert Counter(actual) == brute_force(generate_near_duplicate_lines(), edits)


def test_edge_cases_and_skewed_bucket_tiling(spark, as_if_large):
    rows = [
        *generate_near_duplicate_lines(),
        *edge_case_rows(),
        (9999, "b" + "a" * 20_000),
    ]
    documents = corpora.with_conflicting_columns(
        create_corpus_df(spark, rows), "lines_kept", "lines_removed"
    )
    actual = deduplicate_lines(documents, block_rows=8).collect()
    assert Counter((x.doc_id, x.text, x.lines_removed) for x in actual) == brute_force(
        rows, 2
    )
    corpora.assert_conflicting_columns_preserved(actual)


def test_short_lines_have_lower_edit_threshold(spark):
    duplicate_pairs = [
        ("Are is anwh reenen.", "Are, is anwh reenen."),
        ("kermi ontu seldra.", "kermi, ontu seldra!."),
        ("vonik, ulpe goranti!", "vonik ulpe goranti"),
        ("tilo baker", "tilo bakér"),
        ("dravo nik", "dravo, nik"),
        ("gorul, sel", "gorul sel"),
    ]
    distinct_pairs = [
        ("pemi ulon", "pemi ulan"),
        ("antilo selba mikeru", "untilo selba mikera"),
    ]
    rows = [
        (n, "\n".join(pair)) for n, pair in enumerate(duplicate_pairs + distinct_pairs)
    ]
    actual = (
        deduplicate_lines(create_corpus_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.text for row in actual] == [
        *(first for first, _ in duplicate_pairs),
        *map("\n".join, distinct_pairs),
    ]


def test_empty_input(spark):
    assert deduplicate_lines(create_corpus_df(spark, [])).collect() == []
