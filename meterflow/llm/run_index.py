"""A run-length index of short byte strings: a run-length encoded Burrows-Wheeler transform (BWT) with sampled run ends.

Based on the r-index of Gagie, Navarro and Prezza (2018). It stores a few integers per run, and more repetitive
input produces fewer runs. Each task builds the index for its own shard of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from meterflow.llm.arrays import counts_to_offsets, sliding_uint64, run_starts

# Two ranks and a position are packed into one 64-bit sort key, which caps the index size (bytes plus terminators).
_POSITION_BITS = 21
MAX_SYMBOLS = 1 << _POSITION_BITS


@dataclass(frozen=True)
class RunIndex:
    """An index over strings, each followed by a unique terminator. Rows are the suffixes in sorted order."""

    terminators: np.ndarray
    copies: np.ndarray
    # Per BWT run: its first row, last row and last-to-first (LF) mapping offset.
    heads: np.ndarray
    tails: np.ndarray
    shifts: np.ndarray
    # Per run, from the sampled run ends: the longest common prefix (LCP) length of its first suffix with the last of
    # the symbol's previous run, and of its last suffix with the first of the next. Both include the symbol itself.
    above: np.ndarray
    below: np.ndarray

    @classmethod
    def build(
        cls, data: np.ndarray, offsets: np.ndarray, copies: np.ndarray
    ) -> RunIndex:
        """Index the strings delimited by ``offsets``. The suffix array is sampled only at run boundaries.

        Duplicates of a string would only lengthen its runs, so they are counted in ``copies`` rather than sorted.
        """
        symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
        if len(symbols) > MAX_SYMBOLS:
            raise ValueError(f"An index holds at most {MAX_SYMBOLS} symbols.")
        terminators = offsets[1:] + np.arange(len(offsets) - 1)
        preceding = _build_suffix_array(symbols) - 1
        preceding[preceding < 0] = terminators[-1]
        bwt = symbols[preceding]
        # Terminators are unique, so each forms its own run.
        heads = run_starts(bwt, preceding * (bwt == 0))
        tails = np.append(heads[1:], len(symbols)) - 1
        by_symbol = np.argsort(bwt[heads], kind="stable")
        shifts, above, below = np.zeros((3, len(heads)), np.int64)
        shifts[by_symbol] = (
            counts_to_offsets((tails - heads + 1)[by_symbol])[:-1] - heads[by_symbol]
        )
        samples = preceding[tails[by_symbol[:-1]]], preceding[heads[by_symbol[1:]]]
        suffix_lengths = _distances_to_terminator(terminators)
        lcp = _common_prefix_lengths(
            np.insert(data, offsets[1:], 0),
            *samples,
            np.minimum(*(suffix_lengths[pos] for pos in samples)),
        )
        below[by_symbol[:-1]] = above[by_symbol[1:]] = lcp
        return cls(terminators, copies, heads, tails, shifts, above, below)

    def matching_statistics(self) -> np.ndarray:
        """Return, for each byte position, the length of the longest substring starting there that occurs elsewhere.

        All strings are traversed backwards through the BWT in lockstep. A suffix's longest match is its neighbour in
        the row above or below. Within a run, the neighbour is preceded by the same byte, so the match grows by one.
        At a run boundary, the new neighbour is the sampled end of the symbol's next run. A string with multiple
        copies matches itself in full.
        """
        suffix_lengths = _distances_to_terminator(self.terminators)
        lengths = np.diff(self.terminators, prepend=-1) - 1
        rows = np.argsort(-lengths)
        ends = self.terminators[rows]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        find_runs = _build_rank_function(self.heads, len(suffix_lengths))
        lcp_above = lcp_below = np.zeros(len(rows), np.int64)
        match_lengths = np.zeros(len(suffix_lengths), np.int32)
        for step, n_active in enumerate(active_counts.tolist(), 1):
            rows = rows[:n_active]
            runs = find_runs(rows)
            lcp_above = np.where(
                rows == self.heads[runs], self.above[runs], lcp_above[:n_active] + 1
            )
            lcp_below = np.where(
                rows == self.tails[runs], self.below[runs], lcp_below[:n_active] + 1
            )
            match_lengths[ends[:n_active] - step] = np.maximum(lcp_above, lcp_below)
            rows = rows + self.shifts[runs]
        return np.delete(
            np.where(
                np.repeat(self.copies > 1, lengths + 1), suffix_lengths, match_lengths
            ),
            self.terminators,
        )


def _distances_to_terminator(terminators: np.ndarray) -> np.ndarray:
    """Return the distance from each position to the end of its string."""
    return np.repeat(terminators, np.diff(terminators, prepend=-1)) - np.arange(
        terminators[-1] + 1
    )


def _build_rank_function(
    heads: np.ndarray, size: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps rows to run indices using rank queries on a bit vector of run heads."""
    is_head = np.zeros(64 * (size // 64 + 1), bool)
    is_head[heads] = True
    words = np.packbits(is_head, bitorder="little").view("<u8")
    base_ranks = counts_to_offsets(np.bitwise_count(words)) - 1
    return lambda rows: base_ranks[rows >> 6] + np.bitwise_count(
        words[rows >> 6] << (~rows & 63).view(np.uint64)
    )


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of positions, capped at ``limit``, comparing eight bytes at a time."""
    words = sliding_uint64(text)
    lcp = np.zeros_like(limit)
    active = np.flatnonzero(limit)
    while len(active):
        diff_bits = (
            words[left[active] + lcp[active]] ^ words[right[active] + lcp[active]]
        )
        lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        active = active[(diff_bits == 0) & (lcp[active] < limit[active])]
    return np.minimum(lcp, limit)


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. Terminators sort first, by position."""
    size = len(symbols)
    # The first round sorts by four symbols. Symbols after a terminator are zeroed so that position breaks the tie.
    padded = np.append(symbols, [0, 0, 0])
    prefixes = np.zeros(size, np.int64)
    is_unterminated = np.ones(size, bool)
    for offset in range(4):
        is_unterminated &= padded[offset : offset + size] != 0
        prefixes = prefixes << 9 | padded[offset : offset + size] * is_unterminated
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int32)
    rows = np.arange(size)
    keys = prefixes << _POSITION_BITS | suffixes
    prefix_length = 4
    while len(rows):
        keys.sort()
        suffixes[rows] = tied = keys & (MAX_SYMBOLS - 1)
        is_group_start = np.ones(len(rows) + 1, bool)
        is_group_start[1:-1] = keys[1:] ^ keys[:-1] >= MAX_SYMBOLS
        if prefix_length == 4:
            is_group_start[:-1] |= ~is_unterminated[tied]
        new_ranks = np.maximum.accumulate(rows * is_group_start[:-1])
        ranks[tied] = new_ranks
        unresolved = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows, tied = rows[unresolved], tied[unresolved]
        keys = (
            new_ranks[unresolved] << _POSITION_BITS | ranks[tied + prefix_length]
        ) << _POSITION_BITS | tied
        prefix_length *= 2
    return suffixes
