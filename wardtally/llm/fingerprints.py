"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash of the last seven bytes determines chunk boundaries, so an edit only affects nearby
boundaries. Each chunk contributes one signature character, and consecutive repeats of a chunk
sequence are collapsed. The fingerprint format is ``block:fine:coarse``: the mean chunk size, then
the signatures at that size and at twice that size. If the block size had to be halved to produce
enough chunks, the signatures for the larger sizes are included too, so that texts of similar length
remain comparable.
"""

import zlib
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    get,
    greatest,
    length,
    levenshtein,
    lit,
    log2,
    split,
    when,
)

from wardtally.llm.arrays import sliding_uint64
from wardtally.llm.workers import prepare_workers

# The Base64 alphabet: one character per six bits of a chunk's hash.
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_WINDOW = 7
_MIN_BLOCK_SIZE = 3
# The block size targets at most this many chunks on average, with a hard limit of twice as many.
_MAX_CHUNKS = 64


def add_fingerprint(
    documents: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add ``output_col`` with the fingerprint of the full text in ``text_col``.

    Identical texts have identical fingerprints, as may texts that differ only in the number of
    consecutive repeats. Null text is treated as empty and has the fingerprint ``3::``.
    """
    prepare_workers(documents.sparkSession)

    @arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(data or b"") for data in texts.to_pylist()], pa.string()
        )

    return documents.withColumn(
        output_col, fingerprint_udf(col(text_col).cast("binary"))
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the normalised Levenshtein similarity of two fingerprints, from 0 to 1.

    Signatures are compared at the smallest common block size. If there is none, the texts differ
    greatly in length and the similarity is 0. The result is null if either fingerprint is null.
    """
    left_fields = split(left, ":")
    right_fields = split(right, ":")
    left_block_size = left_fields[0].cast("long")
    right_block_size = right_fields[0].cast("long")
    block_size = greatest(left_block_size, right_block_size)

    def get_signature(fields: Column, min_block_size: Column) -> Column:
        return get(fields, 1 + F.round(log2(block_size / min_block_size)).cast("int"))

    left_sig = get_signature(left_fields, left_block_size)
    right_sig = get_signature(right_fields, right_block_size)
    similarity = 1 - levenshtein(left_sig, right_sig) / greatest(
        length(left_sig), length(right_sig), lit(1)
    )
    return when(left.isNotNull() & right.isNotNull(), coalesce(similarity, lit(0.0)))


def _fingerprint(data: bytes) -> str:
    # Read each window as a base-256 integer, which rolls by shifting one byte in and one out.
    windows = sliding_uint64(bytes(_WINDOW - 1) + data)[: len(data)] >> 8 * (
        8 - _WINDOW
    )
    rolling_hashes = (windows + 1) * np.uint64(0x9E3779B97F4A7C15)

    def find_triggers(block_size: int) -> np.ndarray:
        return np.flatnonzero(rolling_hashes < 2**64 // block_size)

    @cache
    def get_signature(block_size: int) -> str | None:
        return _signature(data, find_triggers(block_size))

    def within_chunk_limit(block_size: int) -> bool:
        return (
            get_signature(block_size) is not None
            and get_signature(2 * block_size) is not None
        )

    block_size = _MIN_BLOCK_SIZE
    while block_size * _MAX_CHUNKS < len(data) or not within_chunk_limit(block_size):
        block_size *= 2
    signatures = [get_signature(block_size), get_signature(2 * block_size)]
    # A text with few distinct windows has fewer boundaries than its length suggests.
    while block_size > _MIN_BLOCK_SIZE and len(signatures[0]) < _MAX_CHUNKS // 2:
        block_size //= 2
        signatures.insert(
            0,
            get_signature(block_size)
            or _merged_signature(data, find_triggers(block_size)),
        )
    return ":".join([str(block_size), *signatures])


def _signature(data: bytes, triggers: np.ndarray) -> str | None:
    """Return one character per chunk with repeats collapsed, or None if over the chunk limit."""
    hashes: list[int] = []
    for start, stop in pairwise(chain([0], triggers + 1, [len(data)])):
        if start < stop:
            _append_unless_repeated(hashes, zlib.crc32(data[start:stop]))
            if len(hashes) > 2 * _MAX_CHUNKS:
                return None
    return "".join([_ALPHABET[chunk_hash % len(_ALPHABET)] for chunk_hash in hashes])


def _merged_signature(data: bytes, triggers: np.ndarray) -> str:
    """Build a signature within the chunk limit by merging high-hash chunks into the next chunk.

    Used when a frequently occurring window triggers too many boundaries.
    """
    bounds = pairwise(chain([0], triggers + 1))
    hashes = np.fromiter((zlib.crc32(data[a:b]) for a, b in bounds), np.int64)
    cutoff = 2**31
    while (signature := _signature(data, triggers[hashes < cutoff])) is None:
        cutoff //= 2
    return signature


def _append_unless_repeated(hashes: list[int], chunk_hash: int) -> None:
    """Append a chunk hash. If the list then ends with the same sequence twice, drop one copy."""
    already_seen = chunk_hash in hashes
    hashes.append(chunk_hash)
    if already_seen:
        for period in range(1, len(hashes) // 2 + 1):
            if (
                hashes[-period - 1] == chunk_hash
                and hashes[-period:] == hashes[-2 * period : -period]
            ):
                del hashes[-period:]
                return
