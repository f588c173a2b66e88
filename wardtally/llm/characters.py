"""Code point encoding of text and a character n-gram language model trained on clean words."""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8

from wardtally.llm.arrays import lengths_to_offsets
from wardtally.llm.workers import prepare_workers

# Symbol for any non-letter character. Each word starts with a context of three boundary symbols.
BOUNDARY = 0
_CONTEXT_SYMBOLS = 3
_SYMBOL_BITS = 21
# Index width of the n-gram hash table, which bounds the model size regardless of corpus size.
_SLOT_BITS = 22
# Smoothing weight (pseudo-count) given to the lower-order estimate.
_PRIOR = 4.0


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of non-null texts, each space-terminated."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), " ")[
        0
    ].as_py()
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    return (
        np.frombuffer(f"{joined} ".encode("utf-32-le"), np.uint32)[: offsets[-1]],
        offsets,
    )


@cache
def letter_table() -> np.ndarray:
    """Return a boolean lookup table of the code points that are letters or combining marks."""
    categories = (
        unicodedata.category(chr(point))[0] for point in range(sys.maxunicode + 1)
    )
    return np.fromiter((category in "LM" for category in categories), bool)


def advance_contexts(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Shift one symbol into each bit-packed context, resetting the context at word boundaries."""
    shifted = (contexts << _SYMBOL_BITS | symbols) & (
        2 ** (_SYMBOL_BITS * _CONTEXT_SYMBOLS) - 1
    )
    return np.where(symbols == BOUNDARY, 0, shifted)


@dataclass(frozen=True)
class CharacterModel:
    """Language model backed by hashed counts of character n-grams (n <= 4) and their contexts."""

    counts: np.ndarray

    def surprise(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's negative log probability, or 0 for a boundary outside a word."""
        probs = np.float32(1 / 256)
        for context_slots, ngram_slots in _hash_slots(contexts, symbols):
            context_counts = self.counts[context_slots]
            ngram_counts = np.minimum(self.counts[ngram_slots], context_counts)
            probs = (ngram_counts + _PRIOR * probs) / (context_counts + _PRIOR)
        surprisals = -np.log(np.maximum(probs, 1e-30))
        return np.where((contexts == 0) & (symbols == BOUNDARY), 0, surprisals)


def train_character_model(documents: DataFrame) -> CharacterModel:
    """Train the model on clean words: letters only, with no letter three times in a row."""
    prepare_workers(documents.sparkSession)
    slot_counts = (
        documents.select(make_valid_utf8("text").alias("text"))
        .mapInArrow(_count_slots, "slot long, count double")
        .groupBy("slot")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(2**_SLOT_BITS, np.float32)
    counts[slot_counts["slot"].to_numpy()] = slot_counts["count"].to_numpy()
    return CharacterModel(counts)


def _hash_slots(
    contexts: np.ndarray, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the context and n-gram hash slots for each context length, shortest first."""
    for length in range(_CONTEXT_SYMBOLS + 1):
        context = (contexts & (2 ** (_SYMBOL_BITS * length) - 1)).view(np.uint64)
        context = (context + np.uint64(length + 1 << 60)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        ngram = (context ^ (context >> 32) ^ symbols.view(np.uint64)) * np.uint64(
            0xBF58476D1CE4E5B9
        )
        yield tuple(
            (hashes >> 64 - _SLOT_BITS).view(np.int64) for hashes in (context, ngram)
        )


def _count_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2**_SLOT_BITS)
    for batch in batches:
        tokens = (
            pc.utf8_split_whitespace(pc.utf8_lower(batch["text"]))
            .flatten()
            .value_counts()
        )
        points, offsets = code_points(
            pc.utf8_trim(tokens.field("values"), ".,;:!?\"'()")
        )
        if not len(points):
            continue
        is_letter = letter_table()[points]
        is_noise = ~is_letter | (
            (points == np.roll(points, 1)) & (points == np.roll(points, 2))
        )
        # The trailing space counts as noise, so a clean word has exactly one noise character.
        is_clean = (
            np.add.reduceat(is_noise, offsets[:-1], dtype=int) == 1
        ) & is_letter[offsets[:-1]]
        weights = np.repeat(
            tokens.field("counts").to_numpy() * is_clean * 1.0, np.diff(offsets)
        )
        symbols = np.where(is_letter, points, BOUNDARY).astype(np.int64)
        contexts = np.zeros_like(symbols)
        for lag in range(_CONTEXT_SYMBOLS, 0, -1):
            contexts = advance_contexts(contexts, np.roll(symbols, lag))
        for slot_pair in _hash_slots(contexts, symbols):
            for slots in slot_pair:
                np.add.at(counts, slots, weights)
    used_slots = np.flatnonzero(counts)
    yield pa.record_batch({"slot": used_slots, "count": counts[used_slots]})
