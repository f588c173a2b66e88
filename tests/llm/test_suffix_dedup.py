"""Test the suffix array against a naive sort, and passage deduplication against brute force."""

import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import create_corpus_df, edge_case_rows, generate_text
from wardtally.llm.suffix_array import COVER, PERIOD, SuffixSorter
from wardtally.llm.suffix_dedup import remove_repeated_passages

REPEATED_BYTES_STRATEGY = st.tuples(
    st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abaab"]), st.integers(1, 70)
)


def assert_matches_brute_force(result_rows, min_length):
    ranked_texts = [
        (math.inf if x.doc_id is None else x.doc_id, (x.text or "").encode())
        for x in result_rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(ranked_texts):
        for offset in range(len(data) - min_length + 1):
            min_rank_by_window.setdefault(data[offset : offset + min_length], rank)
    for row, (rank, data) in zip(result_rows, ranked_texts):
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - min_length + 1):
            if min_rank_by_window[data[offset : offset + min_length]] < rank:
                duplicate_mask[offset : offset + min_length] = b"x" * min_length
        assert row.removed == [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], row.doc_id
        assert row.remaining == bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def generate_overlapping_texts():
    """Generate rows with variable-length overlaps, a frequent passage and exact duplicates."""
    rng = random.Random(12)
    source_text = generate_text(rng, 1500)
    common_passage = generate_text(rng, 14)

    def sample_fragment():
        start = rng.randrange(len(source_text))
        return rng.choice(
            [
                source_text[start : start + rng.randint(30, 120)],
                generate_text(rng, 9),
                "ab " * 25,
            ]
        )

    texts = [
        sample_fragment()
        + common_passage * (n % 3 == 0)
        + sample_fragment()
        + sample_fragment()
        for n in range(300)
    ]
    texts += [texts[0]] * 20 + [
        generate_text(rng, 20) * 3,
        source_text[:49],
        source_text[:49],
        source_text[:25],
        source_text[25:75],
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_difference_cover_is_complete():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, database=None)
@given(
    st.lists(REPEATED_BYTES_STRATEGY, max_size=8),
    st.sampled_from([7, 1000]),
    st.integers(1, 3),
)
def test_concatenated_buckets_form_suffix_array(runs, bucket_size, step):
    text = b"".join(pattern * repeats for pattern, repeats in runs)
    positions = np.arange(0, len(text), step)
    suffix_array = [
        offset
        for bucket in SuffixSorter(text).buckets(positions, bucket_size)
        for offset in bucket
    ]
    assert suffix_array == sorted(positions, key=lambda offset: text[offset:])


@pytest.mark.parametrize("length", [8, 50])
def test_removes_all_repeated_passages(spark, length):
    result_df = remove_repeated_passages(
        create_corpus_df(spark, generate_overlapping_texts()), min_length=length
    )
    assert_matches_brute_force(result_df.collect(), length)


def test_edge_case_rows_and_skewed_anchors(spark, as_if_large):
    rows = generate_overlapping_texts() + edge_case_rows()
    documents_df = corpora.with_conflicting_columns(
        create_corpus_df(spark, rows), "removed", "remaining"
    )
    result_rows = remove_repeated_passages(documents_df, task_passages=100).collect()
    assert len(result_rows) == len(rows)
    assert_matches_brute_force(result_rows, 50)
    corpora.assert_conflicting_columns_preserved(result_rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    result_rows = remove_repeated_passages(create_corpus_df(spark, rows)).collect()
    assert [row.removed for row in result_rows] == [[]] * len(rows)
