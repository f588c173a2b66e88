"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), within a single task.

Suffixes at a sample of positions are ranked first. For any two positions, some shift smaller than
one period maps both into the sample. Two suffixes that tie on their first period can therefore be
compared by two ranks, however long their common prefix, so each bucket can be sorted independently.
"""

from collections.abc import Callable, Iterator

import numpy as np

from wardtally.llm.arrays import distinct, is_run_start, sliding_uint64

PERIOD = 16
# Every remainder modulo the period is the difference of two of these values.
COVER = (0, 1, 2, 5, 8)

_IS_COVERED = np.isin(np.arange(PERIOD), COVER)
_IS_COVERED_AFTER_SHIFT = np.array(
    [np.roll(_IS_COVERED, -remainder) for remainder in range(PERIOD)]
)
# Smallest shift that maps two positions into the sample, indexed by their remainders.
_SHIFTS = (_IS_COVERED_AFTER_SHIFT[:, None] & _IS_COVERED_AFTER_SHIFT).argmax(axis=2)


class SuffixSorter:
    """Sorts a text's suffixes using the precomputed ranks of its difference cover sample."""

    def __init__(self, text: bytes) -> None:
        self._words = sliding_uint64(text, beyond=PERIOD)
        # Ranks past the end of the text make the shorter of two suffixes sort first.
        self._ranks = -1 - np.arange(len(self._words), dtype=np.int32)
        self._rank_sample(np.flatnonzero(np.resize(_IS_COVERED, len(text))))

    def buckets(self, positions: np.ndarray, size: int = 2**16) -> Iterator[np.ndarray]:
        """Yield the suffix array of distinct positions in consecutive buckets of about ``size``.

        Suffixes that share their first eight bytes are in the same bucket.
        """
        prefixes = self._words[positions]
        stride = max(1, size // 64)
        splitters = distinct(np.sort(prefixes[::stride])[:: size // stride])
        bucket_ids = splitters.searchsorted(prefixes, "right")
        for bucket_id in range(len(splitters) + 1):
            order, is_start = self._by_first_period(positions[bucket_ids == bucket_id])
            if len(order):
                for _ in _break_ties(order, is_start, self._side_of_pivot):
                    pass
                yield order

    def differs_from_last(self, order: np.ndarray, length: int) -> np.ndarray:
        """Flag suffixes that differ from the previous one in the first ``length`` (>= 8) bytes."""
        offsets = [*range(0, length - 8, 8), length - 8]
        return is_run_start(*(self._words[order + offset] for offset in offsets))

    def _by_first_period(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions sorted by 16-byte prefix and a mask of equal-prefix run starts."""
        order = positions[np.argsort(self._words[positions])]
        is_tied = _is_tied(is_run_start(self._words[order]))
        tied = order[is_tied]
        order[is_tied] = tied[np.lexsort((self._words[tied + 8], self._words[tied]))]
        return order, self.differs_from_last(order, PERIOD)

    def _rank_sample(self, sample: np.ndarray) -> None:
        """Rank the sample by prefix doubling. Shifts are whole periods, so they stay in the sample."""
        order, is_start = self._by_first_period(sample)
        self._ranks[order] = np.maximum.accumulate(np.arange(len(order)) * is_start)
        prefix_length = PERIOD
        for indices, is_new_start in _break_ties(
            order, is_start, lambda tied, _: self._ranks[tied + prefix_length]
        ):
            self._ranks[order[indices]] = np.maximum.accumulate(indices * is_new_start)
            prefix_length *= 2

    def _side_of_pivot(self, tied: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Compare each tied suffix to its run's middle suffix (-1, 0 or 1), as one quicksort step."""
        starts = np.flatnonzero(is_start)
        sizes = np.diff(starts, append=len(tied))
        pivots = np.repeat(tied[starts + sizes // 2], sizes)
        shifts = _SHIFTS[tied % PERIOD, pivots % PERIOD]
        return np.sign(
            self._ranks[tied + shifts].astype(np.int64) - self._ranks[pivots + shifts]
        )


def _is_tied(is_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that belong to a run longer than one."""
    return ~(is_start & np.roll(is_start, -1))


def _break_ties(
    order: np.ndarray,
    is_start: np.ndarray,
    key_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly sort the tied runs of ``order`` in place by a 32-bit key until no ties remain.

    After each pass, yields the indices it sorted and a mask of those that now start a run.
    """
    indices = np.arange(len(order))
    while (is_tied := _is_tied(is_start)).any():
        indices = indices[is_tied]
        is_start = is_start[is_tied]
        keys = (np.cumsum(is_start) << 32) + key_fn(order[indices], is_start)
        key_order = np.argsort(keys)
        order[indices] = order[indices[key_order]]
        is_start = is_run_start(keys[key_order])
        yield indices, is_start
