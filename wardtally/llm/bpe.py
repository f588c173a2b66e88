"""Byte-level BPE encoding and decoding, with merges applied in bulk across a corpus.

Each task splits several megabytes of documents into words and stores the distinct words
contiguously as linked lists of tokens. An inverted index maps each mergeable token pair to its
positions. Merges are applied in rank order, each at all of its positions at once, and only the
adjacent pairs are reindexed. No shuffle is required.
"""

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from wardtally.llm.arrays import list_array, lengths_to_offsets, is_run_start
from wardtally.llm.frames import unique_column_name
from wardtally.llm.workers import prepare_workers

# Pre-tokenization pattern used to train the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_TOKEN = -1


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and their merge rules, indexed by rank. Unused ranks have a null token."""

    tokens: pa.Array
    byte_ids: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build a vocabulary, recovering each token's merge rule by encoding its bytes.

        Raises ``ValueError`` unless every byte is a token and each merge ranks after the merges
        that produce its parts. Any vocabulary produced by BPE training meets both conditions.
        """
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        tokens = [None] * (max(ranks.values()) + 1)
        left_ids, right_ids = np.full((2, len(tokens)), _NO_TOKEN, np.int32)
        for token, rank in ranks.items():
            tokens[rank] = token
            if len(parts := _split_before_last_merge(token, ranks)) == 2:
                left_ids[rank], right_ids[rank] = ranks[parts[0]], ranks[parts[1]]
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(pa.array(tokens, pa.binary()), byte_ids, left_ids, right_ids)


@lru_cache(maxsize=4)
def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return Vocabulary.from_ranks(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    pattern: str = SPLIT_PATTERN,
    verify: bool = False,
    replay_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Tokenize the full text into ``token_ids``, encoding each match of ``pattern`` separately.

    Null or empty text yields no tokens, and there are no special tokens. With ``verify``, the same
    task decodes the ids, and ``round_trips`` records whether the result matches the text. Each task
    applies the merges once per ``replay_bytes`` of text; larger values trade memory for speed.
    """
    prepare_workers(documents.sparkSession)
    vocab_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)
    field_names = ["token_ids", "round_trips"]

    @arrow_udf("token_ids array<int>, round_trips boolean")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for group in _group_batches(batches, replay_bytes):
            for texts, ids in zip(
                group, _encode_batches(group, pattern, vocab_bc.value)
            ):
                matches = pa.nulls(len(texts), pa.bool_())
                if verify:
                    matches = pc.equal(
                        _decode(ids, vocab_bc.value.tokens), texts.cast(pa.binary())
                    )
                yield pa.StructArray.from_arrays([ids, matches], field_names)
            pa.default_memory_pool().release_unused()

    temp_col = unique_column_name(documents, "encoded")
    text = make_valid_utf8(coalesce("text", lit("")))
    output_cols = {field: col(temp_col)[field] for field in field_names[: 1 + verify]}
    return (
        documents.withColumn(temp_col, encode_udf(text))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is null if the array is null or contains a null or unknown id.
    """
    prepare_workers(encoded.sparkSession)
    tokens_bc = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, tokens_bc.value)

    return encoded.withColumn(
        "decoded", decode_udf(col("token_ids").cast("array<int>"))
    )


def _decode(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    offsets = pa.array(
        lengths_to_offsets(id_lists.value_lengths().fill_null(0)), pa.int32()
    )
    pieces = tokens.take(pc.if_else(in_range, ids, None))
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, pieces, mask=id_lists.is_null()), b""
    )


def _split_before_last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Merge a token's bytes until at most two parts remain or no merge applies."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = (left + right for left, right in zip(parts, parts[1:]))
        merges = [(ranks[pair], i) for i, pair in enumerate(pairs) if pair in ranks]
        if not merges:
            break
        rank, i = min(merges)
        if rank > ranks[token]:
            raise ValueError(f"the token {token!r} ranks before one of its parts")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _group_batches(
    batches: Iterator[pa.Array], target_bytes: int
) -> Iterator[list[pa.Array]]:
    """Group batches into lists of roughly ``target_bytes`` each."""
    group = []
    for batch in batches:
        group.append(batch)
        if sum(texts.nbytes for texts in group) >= target_bytes:
            yield group
            group = []
    if group:
        yield group


def _encode_batches(
    batches: list[pa.Array], pattern: str, vocabulary: Vocabulary
) -> Iterator[pa.ListArray]:
    """Convert batches of texts to batches of token id lists, encoding each distinct word once."""
    split = regex.compile(pattern).findall
    lists = [
        pa.array(map(split, texts.to_pylist()), pa.list_(pa.binary()))
        for texts in batches
    ]
    offsets = [words.offsets.to_numpy() for words in lists]
    dict_array = pa.concat_arrays(
        [words.flatten() for words in lists]
    ).dictionary_encode()
    del lists
    pa.default_memory_pool().release_unused()
    ids_by_word = _MergeReplay(dict_array.dictionary, vocabulary).run()
    start = 0
    for word_offsets in offsets:
        token_ids = ids_by_word.take(
            dict_array.indices[start : start + word_offsets[-1]]
        )
        start += word_offsets[-1]
        yield pa.ListArray.from_arrays(
            token_ids.offsets.take(word_offsets), token_ids.flatten()
        )


class _MergeReplay:
    """Linked lists of tokens for distinct words, with an index from merge rank to positions.

    A pair's position is that of its left token. An empty separator slot bounds each word on both
    sides.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        merge_ranks = np.flatnonzero(vocabulary.lefts != _NO_TOKEN)
        pair_keys = _pair_keys(
            vocabulary.lefts[merge_ranks], vocabulary.rights[merge_ranks]
        )
        self.pairs = np.append(np.sort(pair_keys), np.iinfo(np.int64).max)
        self.pair_ranks = merge_ranks[np.argsort(pair_keys)]

        lengths = pc.binary_length(words).to_numpy()
        self.gaps = lengths_to_offsets(lengths + 1)
        data = (
            b"\0%b\0"
            % pc.binary_join(list_array(words, [0, len(words)]), b"\0")[0].as_py()
        )
        data = data[: self.gaps[-1] + 1]
        self.tokens = vocabulary.byte_ids[np.frombuffer(data, np.uint8)]
        self.tokens[self.gaps] = _NO_TOKEN
        # Skip merging for words that are already a single vocabulary token.
        word_token_ids = (
            pc.index_in(words, vocabulary.tokens).fill_null(_NO_TOKEN).to_numpy()
        )
        is_single_token = word_token_ids != _NO_TOKEN
        self.tokens[1:][np.repeat(is_single_token, lengths + 1)] = _NO_TOKEN
        self.tokens[self.gaps[:-1][is_single_token] + 1] = word_token_ids[
            is_single_token
        ]

        self.after = np.arange(1, len(data) + 1, dtype=np.int32)
        self.before = self.after - 2
        self.places: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        for start in range(0, len(data) - 1, 2**18):
            self._index(
                np.arange(start, min(start + 2**18, len(data) - 1), dtype=np.int32)
            )

    def run(self) -> pa.ListArray:
        """Apply all merges and return each word's token ids."""
        while self.due:
            rank = heapq.heappop(self.due)
            self._merge(rank, np.concatenate(self.places.pop(rank)))
        remaining = np.flatnonzero(self.tokens != _NO_TOKEN)
        return list_array(self.tokens[remaining], np.searchsorted(remaining, self.gaps))

    def _merge(self, rank: int, pos: np.ndarray) -> None:
        left_id = self.vocabulary.lefts[rank]
        right_id = self.vocabulary.rights[rank]
        # Drop stale index entries, where an earlier merge consumed one of the pair's tokens.
        pos = pos[
            (self.tokens[pos] == left_id) & (self.tokens[self.after[pos]] == right_id)
        ]
        if not len(pos):
            return
        if left_id == right_id:
            pos = self._without_overlaps(np.sort(pos))
        right_pos = self.after[pos]
        next_pos = self.after[right_pos]
        self.tokens[pos] = rank
        self.tokens[right_pos] = _NO_TOKEN
        self.after[pos] = next_pos
        self.before[next_pos] = pos
        prev_pos = self.before[pos]
        self._index(np.concatenate([pos, prev_pos[self.tokens[prev_pos] != rank]]))

    def _without_overlaps(self, pos: np.ndarray) -> np.ndarray:
        """Keep every other position in each run of identical tokens, starting from the left."""
        indices = np.arange(len(pos))
        starts_run = np.append(True, self.after[pos[:-1]] != pos[1:])
        return pos[(indices - np.maximum.accumulate(indices * starts_run)) % 2 == 0]

    def _index(self, pos: np.ndarray) -> None:
        """Index each position by its token pair's merge rank, skipping unmergeable pairs."""
        keys = _pair_keys(self.tokens[pos], self.tokens[self.after[pos]])
        pair_indices = self.pairs.searchsorted(keys)
        is_mergeable = self.pairs[pair_indices] == keys
        if not is_mergeable.any():
            return
        entries = np.sort(
            self.pair_ranks[pair_indices[is_mergeable]] << 32 | pos[is_mergeable]
        )
        ranks = entries >> 32
        pos = entries.astype(np.int32)
        starts = np.flatnonzero(is_run_start(ranks)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self.places:
                self.places[rank] = []
                heapq.heappush(self.due, rank)
            self.places[rank].append(pos[start:stop])


def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    """Pack each token pair into an int64 key, which is negative if either token is missing."""
    return left_ids.astype(np.int64) << 32 | right_ids
