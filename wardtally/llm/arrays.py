"""Small NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

_DEDUP_CACHE_ROWS = 200_000


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by where they end."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of many ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it. The first row does."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    ordered = np.sort(values)
    return ordered[is_run_start(ordered)]


def isin_sorted(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Whether each value is one of the sorted others."""
    if not len(ascending):
        return np.zeros(len(values), bool)
    return ascending.take(ascending.searchsorted(values), mode="clip") == values


def batch_slices(lengths: Sequence[int] | np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose lengths add up to at most ``limit``, or that hold one item."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sliding_uint64(data: bytes, beyond: int = 0) -> np.ndarray:
    """The eight bytes from each position on, as numbers that sort as the bytes do.

    Zeros follow the end, and ``beyond`` positions after it are included.
    """
    padded = data + bytes(beyond + 8)
    return np.ndarray(len(data) + beyond, ">u8", padded, strides=(1,)).astype(np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each unsigned 64-bit value: the last step of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """The values cut into one list per pair of neighbouring offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def deduplicate_best_effort(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """The rows whose keys the task does not remember. Its memory is bounded, so a few repeat."""
    seen: set[tuple] = set()
    for batch in batches:
        if len(seen) > _DEDUP_CACHE_ROWS:
            seen.clear()
        values = zip(*(batch[key].to_pylist() for key in keys))
        if new := {value: row for row, value in enumerate(values) if value not in seen}:
            seen.update(new)
            yield batch.take(list(new.values()))


def find_component_roots(
    size: int, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node that these links connect it with."""
    label = np.arange(size)
    while (apart := label[first] != label[second]).any():
        first = label[first[apart]]
        second = label[second[apart]]
        np.minimum.at(label, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(further := label[label], label):
            label = further
    return label
