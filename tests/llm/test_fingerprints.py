"""Tests for fingerprints against a byte-by-byte reference, and for their similarity under edits."""

import random
import string
import zlib

from pyspark.sql.functions import col, lit

from tests.llm import corpora
from tests.llm.corpora import create_corpus_df, edge_case_rows, generate_text
from wardtally.llm.fingerprints import add_fingerprint, likeness

BASE64_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def split_chunks(data, block_size):
    chunks, window = [b""], 0
    for byte in data:
        window = (window << 8 | byte) % 256**7
        chunks[-1] += bytes([byte])
        if (window + 1) * 0x9E3779B97F4A7C15 % 2**64 < 2**64 // block_size:
            chunks.append(b"")
    return chunks


def expected_signature(data, block_size, crc_threshold=2**32):
    merged, chunks = [b""], []
    for chunk in split_chunks(data, block_size):
        merged[-1] += chunk
        if zlib.crc32(chunk) < crc_threshold:
            merged.append(b"")
    for chunk in filter(None, merged):
        chunks.append(chunk)
        repeat_lengths = (
            n for n in range(1, len(chunks)) if chunks[-n:] == chunks[-2 * n : -n]
        )
        chunks = chunks[: len(chunks) - next(repeat_lengths, 0)]
    return "".join(BASE64_ALPHABET[zlib.crc32(chunk) % 64] for chunk in chunks)


def expected_fingerprint(text):
    data, block_sizes = (text or "").encode(), [3, 6]
    while block_sizes[0] * 64 < len(data) or any(
        len(expected_signature(data, x)) > 128 for x in block_sizes
    ):
        block_sizes = [2 * block_size for block_size in block_sizes]
    block_size, signatures = block_sizes[0], [
        expected_signature(data, block_size) for block_size in block_sizes
    ]
    while block_size > 3 and len(signatures[0]) < 32:
        block_size //= 2
        candidates = (
            expected_signature(data, block_size, 2**32 >> bits) for bits in range(34)
        )
        signatures.insert(0, next(x for x in candidates if len(x) <= 128))
    return ":".join([str(block_size), *signatures])


def score_pairs(spark, pairs):
    fingerprints_df = add_fingerprint(
        add_fingerprint(spark.createDataFrame(pairs, ["text", "b"])), "b", "b"
    )
    score = likeness(col("fingerprint"), col("b"))
    return fingerprints_df.select("fingerprint", score.alias("likeness")).collect()


def test_fingerprints_match_reference_rolling_hash(spark):
    documents = corpora.with_conflicting_columns(
        create_corpus_df(spark, edge_case_rows()), "fingerprint"
    )
    rows = add_fingerprint(documents).collect()
    assert [row.fingerprint for row in rows] == [
        expected_fingerprint(x[1]) for x in edge_case_rows()
    ]
    assert rows[0].fingerprint == "3::"
    corpora.assert_conflicting_columns_preserved(rows)


def test_similarity_decreases_with_larger_edits(spark):
    rng = random.Random(4)
    text = generate_text(rng, 800)
    unrelated_text = generate_text(rng, 800)
    midpoint = len(text) // 2
    variants = {
        "same": text,
        "insertion": text[:100] + " new words " + text[100:],
        "last byte": text[:-1] + "#",
        "half": text[:midpoint] + unrelated_text[:midpoint],
        "twice as long": text + unrelated_text,
        "half as long": text[:midpoint],
        "unrelated": unrelated_text,
        "tiny": text[:50],
    }
    pairs_df = spark.createDataFrame(
        [(*x, text) for x in variants.items()], ["name", "b", "text"]
    )
    fingerprints_df = add_fingerprint(add_fingerprint(pairs_df), "b", "second")
    scores = dict(
        fingerprints_df.select(
            "name", likeness(col("fingerprint"), col("second"))
        ).collect()
    )
    assert scores["same"] == 1 and scores["tiny"] == 0 and scores["unrelated"] < 0.2
    assert all(0.9 < scores[name] < 1 for name in ("insertion", "last byte"))
    assert all(
        0.3 < scores[name] < 0.7 for name in ("half", "twice as long", "half as long")
    )


def test_repeated_word_yields_chunk_boundaries_and_short_fingerprint(spark):
    texts = [f"{word} " * 3000 for word in ("For", "Der", "Ereror", "Ndrean")]
    for row in score_pairs(spark, [(text, text[:-1] + "#") for text in texts]):
        assert 0.5 <= row.likeness < 1 and len(row.fingerprint) < 128
    assert all(
        row.likeness < 0.5 for row in score_pairs(spark, list(zip(texts, texts[1:])))
    )


def test_large_text_with_small_vocabulary_yields_enough_chunks(spark):
    rng = random.Random(6)
    text = " ".join(rng.choices(generate_text(rng, 400).split(), k=450_000))
    (row,) = score_pairs(spark, [(text, text[:-1] + "#")])
    assert 32 <= len(row.fingerprint.split(":")[1]) <= 128
    assert 0.95 < row.likeness < 1


def test_fingerprint_stays_comparable_after_block_size_is_halved(spark):
    text = generate_text(random.Random(7), 2000)
    repetitive_text = (text[:1500] + " ba" * len(text))[: len(text)]
    forward, reverse = score_pairs(
        spark, [(repetitive_text, text), (text, repetitive_text)]
    )
    assert forward.fingerprint.count(":") > 3
    assert forward.likeness == reverse.likeness > 0.05


def test_similarity_of_empty_and_null_fingerprints(spark):
    empty = lit("3::")
    null = lit(None).cast("string")
    assert spark.range(1).select(
        likeness(empty, empty), likeness(empty, null)
    ).first() == (1, None)


def test_empty_input(spark):
    assert add_fingerprint(create_corpus_df(spark, [])).collect() == []
