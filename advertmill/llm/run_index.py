"""A run-length compressed Burrows-Wheeler transform (BWT) with suffix-array samples at run boundaries.

Implements the r-index of Gagie, Navarro and Prezza (2018), with streaming matching statistics following
Boucher et al. (2021). A highly repetitive text has few runs, and the index stores only a few integers per run. The
text is treated as cyclic and must not be a repetition of a shorter string.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from advertmill.llm.arrays import find_run_starts

# The text is split into lanes of this length, which are processed together with vectorized operations.
LANE = 128
_WORD_LIMITS = np.uint64([1 << 8 * n for n in range(8)])


@dataclass(frozen=True)
class RunIndex:
    """An r-index storing each run's first row, that row's LF mapping, and the match pointer and length there."""

    first_rows: np.ndarray
    mapped_rows: np.ndarray
    pointers: np.ndarray
    lengths: np.ndarray
    lane_ends: tuple[np.ndarray, np.ndarray, np.ndarray]

    @classmethod
    def of(cls, text: np.ndarray, max_exact_length: int) -> Self:
        """Index a byte array whose length is a multiple of `LANE`. Match lengths are exact up to `max_exact_length`."""
        words = _to_uint64_words(text)
        suffixes = _build_suffix_array(words)
        bwt = text[suffixes - 1]
        first_rows = find_run_starts(bwt)
        run_lengths = np.diff(first_rows, append=len(text))
        first_samples = suffixes[first_rows]
        last_samples = suffixes[first_rows + run_lengths - 1]

        # LF mapping: runs map to consecutive ranges of the first column, in symbol order.
        symbol_order = np.argsort(bwt[first_rows], kind="stable")
        mapped_rows = np.empty_like(first_rows)
        pointers = np.empty_like(first_rows)
        mapped_rows[symbol_order] = (
            np.cumsum(run_lengths[symbol_order]) - run_lengths[symbol_order]
        )
        pointers[symbol_order] = np.roll(last_samples[symbol_order], 1) - 1
        lengths = _common_prefix_lengths(
            words, first_samples - 1, pointers, max_exact_length
        )

        rows = np.flatnonzero(suffixes % LANE == 0)
        rows = np.roll(rows[np.argsort(suffixes[rows])], -1)
        lane_ends = (
            rows,
            suffixes[rows - 1],
            _common_prefix_lengths(
                words, suffixes[rows], suffixes[rows - 1], max_exact_length
            ),
        )
        return cls(first_rows, mapped_rows, pointers, lengths, lane_ends)

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each position's longest match among lexicographically smaller suffixes.

        The text is traversed backward. Within a run, the previous row has the same symbol, so the match extends by
        one. At the start of a run, the match resets to the sample at the end of the preceding run in symbol order.
        """
        rows, pointers, lengths = self.lane_ends
        matches = np.empty((2, LANE, len(rows)), np.int32)
        for step in reversed(range(LANE)):
            runs = np.searchsorted(self.first_rows, rows, "right") - 1
            run_offsets = rows - self.first_rows[runs]
            rows = self.mapped_rows[runs] + run_offsets
            matches[0, step] = pointers = np.where(
                run_offsets, pointers - 1, self.pointers[runs]
            )
            matches[1, step] = lengths = np.where(
                run_offsets, lengths + 1, self.lengths[runs]
            )
        return matches[0].T.ravel() % matches[0].size, matches[1].T.ravel()


def _to_uint64_words(text: np.ndarray) -> np.ndarray:
    """Pack the eight bytes starting at each position into a uint64 that preserves their lexicographic order."""
    return np.ndarray(
        len(text), ">u8", np.concatenate([text, text[:7]]), strides=1
    ).astype(np.uint64)


def _build_suffix_array(words: np.ndarray) -> np.ndarray:
    """Build the suffix array. Each pass sorts the remaining ties by as many prefix ranks as fit in one sort key."""
    size = len(words)
    n_prefixes = 63 // size.bit_length()
    suffixes = np.argsort(words)
    ranks = np.empty(size, np.int32)
    rows = np.arange(size)
    tied_suffixes = suffixes
    keys = words[suffixes]
    prefix_length = 8
    while len(rows) and prefix_length < size:
        group_starts = find_run_starts(keys)
        group_sizes = np.diff(group_starts, append=len(keys))
        ranks[tied_suffixes] = group_ranks = np.repeat(rows[group_starts], group_sizes)
        is_tied = np.repeat(group_sizes > 1, group_sizes)
        rows = rows[is_tied]
        tied_suffixes = tied_suffixes[is_tied]
        keys = group_ranks[is_tied]
        for prefix_index in range(1, n_prefixes):
            keys *= size
            keys += ranks.take(
                tied_suffixes + prefix_index * prefix_length, mode="wrap"
            )
        order = np.argsort(keys, kind="stable")
        suffixes[rows] = tied_suffixes = tied_suffixes[order]
        keys = keys[order]
        prefix_length = n_prefixes * prefix_length
    return suffixes


def _common_prefix_lengths(
    words: np.ndarray, left: np.ndarray, right: np.ndarray, max_exact_length: int
) -> np.ndarray:
    """Return the longest common prefix length in bytes for each pair of positions, exact up to `max_exact_length`."""
    lengths, active_pairs = np.zeros(len(left), np.int64), np.arange(len(left))
    for offset in range(0, max_exact_length, 8):
        left_words, right_words = (
            words.take(starts[active_pairs] + offset, mode="wrap")
            for starts in (left, right)
        )
        lengths[active_pairs] += 8 - np.searchsorted(
            _WORD_LIMITS, left_words ^ right_words, "right"
        )
        active_pairs = active_pairs[left_words == right_words]
    return lengths
