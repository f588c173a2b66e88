"""Tests that BPE merge replay matches tiktoken's token ids and that decoding round-trips."""

import random

import pytest
import tiktoken

from tests.llm import corpora
from tests.llm.corpora import create_corpus_df, edge_case_rows, generate_text
from wardtally.llm import bpe

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def assert_encodes_like_tiktoken(spark, vocabulary, rows):
    ranks = {
        token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist()) if token
    }
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    documents = corpora.with_conflicting_columns(
        create_corpus_df(spark, rows), "token_ids", "decoded"
    )
    actual = bpe.decode(
        bpe.encode(documents, vocabulary, replay_bytes=10_000), vocabulary
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.token_ids == reference_encoder.encode_ordinary(
            row.text or ""
        ), ascii(row.text[:80])
        assert row.decoded == (row.text or "").encode()
    corpora.assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_public_vocabularies_match_tiktoken(spark, tokenizer_dir, name):
    rng = random.Random(5)
    pieces = [
        *" \t\n\r\x0b\x1c\x85 　'.=-0aeé中😀²",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
    ]
    texts = [generate_text(rng, 200) for _ in range(30)]
    texts += [
        "".join(p * rng.randint(1, 7) for p in rng.choices(pieces, k=30))
        for _ in range(600)
    ]
    vocabulary = bpe.read_vocabulary(f"{tokenizer_dir}/{name}.tiktoken")
    assert_encodes_like_tiktoken(
        spark, vocabulary, [*enumerate(texts), *edge_case_rows()]
    )


def test_overlapping_pairs_and_token_unreachable_by_merges(spark):
    extra_tokens = [b"aa", b"ab", b"aaaa", b"abab", b"aab", b"bbb"]
    vocabulary = bpe.Vocabulary.from_ranks(
        BYTE_RANKS | {x: 300 + n for n, x in enumerate(extra_tokens)}
    )
    rng = random.Random(6)
    texts = [
        "bbb",
        *("".join(rng.choices("aab", k=rng.randint(1, 30))) for _ in range(500)),
    ]
    assert_encodes_like_tiktoken(spark, vocabulary, list(enumerate(texts)))


def test_verify_detects_lossy_split_pattern(spark):
    documents = create_corpus_df(spark, [(1, "ab"), (2, "a b"), (3, None)])
    encoded_df = bpe.encode(
        documents, bpe.Vocabulary.from_ranks(BYTE_RANKS), pattern=r"\w+", verify=True
    )
    assert [row.round_trips for row in encoded_df.collect()] == [True, False, True]


def test_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary.from_ranks({b"a": 0})
    with pytest.raises(ValueError, match="ranks before"):
        bpe.Vocabulary.from_ranks(BYTE_RANKS | {b"abc": 256, b"ab": 257})


def test_unknown_and_null_ids_decode_to_null(spark):
    rows = [([104, 105],), ([],), (None,), ([104, None],), ([-1],), ([256],)]
    tokens_df = spark.createDataFrame(rows, "token_ids array<int>").coalesce(1)
    decoded = bpe.decode(tokens_df, bpe.Vocabulary.from_ranks(BYTE_RANKS)).collect()
    assert [row.decoded for row in decoded] == [b"hi", b"", None, None, None, None]


def test_empty_input_and_null_text(spark):
    vocabulary = bpe.Vocabulary.from_ranks(BYTE_RANKS)
    assert bpe.encode(create_corpus_df(spark, []), vocabulary).collect() == []
    assert (
        bpe.encode(create_corpus_df(spark, [(1, None)]), vocabulary).first().token_ids
        == []
    )
