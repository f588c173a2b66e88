"""Split texts into passages so that identical byte windows are shuffled to the same task.

A window's *anchor* is the minimum hash over its substrings of about half its length (a minimizer;
Roberts et al., 2004). Identical windows have the same anchor, and adjacent windows usually do too.
A *passage* is a run of consecutive windows with the same anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from wardtally.llm.arrays import (
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    splitmix64,
    is_run_start,
    sliding_uint64,
)

# Small enough for a batch's hashes to fit in the CPU cache.
_BATCH_BYTES = 2**17


@dataclass(frozen=True)
class Passages:
    """Passages for a batch of rows whose texts are concatenated in ``data``."""

    data: bytes
    rows: np.ndarray
    anchors: np.ndarray
    starts_in_data: np.ndarray
    starts_in_text: np.ndarray
    windows: np.ndarray

    def __getitem__(self, selection: np.ndarray) -> "Passages":
        columns = (
            self.rows,
            self.anchors,
            self.starts_in_data,
            self.starts_in_text,
            self.windows,
        )
        return Passages(self.data, *(column[selection] for column in columns))

    def single_windows(self) -> "Passages":
        """Explode the passages into one passage per window."""
        return Passages(
            self.data,
            np.repeat(self.rows, self.windows),
            np.repeat(self.anchors, self.windows),
            concat_ranges(self.starts_in_data, self.windows),
            concat_ranges(self.starts_in_text, self.windows),
            np.ones(self.windows.sum(), np.int64),
        )

    def joined(self) -> "Passages":
        """Merge adjacent windows of the same text. Expects single-window passages."""
        is_start = is_run_start(
            self.rows, self.starts_in_data - np.arange(len(self.rows))
        )
        return replace(
            self[is_start],
            windows=np.diff(np.flatnonzero(is_start), append=len(is_start)),
        )

    def contents(self, window: int) -> list[bytes]:
        """Return the bytes of each passage."""
        stops = self.starts_in_data + self.windows + window - 1
        return [
            self.data[a:b] for a, b in zip(self.starts_in_data.tolist(), stops.tolist())
        ]


def mean_windows_per_passage(window: int) -> int:
    """Estimate the average number of windows per passage."""
    return (window - _anchor_bytes(window)) // 2 + 1


def split_passages(texts: pa.Array, window: int) -> Iterator[Passages]:
    """Split binary texts into passages that cover every window exactly once."""
    texts = texts.to_pylist()
    lengths = np.array([len(text) for text in texts], np.int64)
    for batch_slice in batch_slices(lengths, _BATCH_BYTES):
        data = b"".join(texts[batch_slice])
        offsets = lengths_to_offsets(lengths[batch_slice])
        anchors = _anchors(data, window)
        ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        is_boundary = np.append(is_run_start(anchors), True)
        is_boundary[offsets] = is_boundary[ends] = True
        bounds = np.flatnonzero(is_boundary)
        starts = bounds[:-1]
        rows = offsets.searchsorted(starts, "right") - 1
        columns = (
            splitmix64(anchors[starts]),
            starts,
            starts - offsets[rows],
            np.diff(bounds),
        )
        yield Passages(data, rows + batch_slice.start, *columns)[starts < ends[rows]]


def _anchor_bytes(window: int) -> int:
    return max(8, window // 16 * 8)


def _anchors(data: bytes, window: int) -> np.ndarray:
    """Compute the anchor of the window starting at each position."""
    num_candidates = window - _anchor_bytes(window) + 1
    words = sliding_uint64(data, beyond=window)
    hashes = np.zeros(len(data) + num_candidates - 1, np.uint64)
    for offset in range(0, _anchor_bytes(window), 8):
        hashes ^= hashes >> 32
        hashes += words[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes
