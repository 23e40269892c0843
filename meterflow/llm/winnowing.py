"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Computes a rolling hash for every k-gram and selects the minimum in each window of consecutive k-grams, taking the
rightmost on a tie. Selection depends only on the window's content, so two texts that share a passage of
``gram_size + window_size - 1`` symbols select a common hash at the same offset within it. Shared passages shorter than
``gram_size`` are never matched.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_divide,
)

from meterflow.llm.arrays import GOLDEN_RATIO_64, counts_to_offsets, run_starts
from meterflow.llm.corpus import stage
from meterflow.operators.joins import join_dimension

DEFAULT_GRAM_SIZE = 25
DEFAULT_WINDOW_SIZE = 40

_WINDOWS_PER_BLOCK = 1 << 15
_POSITION_MASK = np.uint64((1 << 16) - 1)


class SelectedGrams(NamedTuple):
    """The selected k-grams of a text, in order: each one's hash, position and the first window that selected it."""

    hashes: np.ndarray
    positions: np.ndarray
    first_windows: np.ndarray


class Winnower:
    """Winnows symbol sequences, processing long ones in blocks. Hashes are compared by their top 48 bits."""

    def __init__(self, gram_size: int, window_size: int) -> None:
        if gram_size < 1 or not 1 <= window_size <= _WINDOWS_PER_BLOCK:
            raise ValueError(
                f"Need a positive gram and a window of 1 to {_WINDOWS_PER_BLOCK}."
            )
        self.gram, self.window = gram_size, window_size
        size = _WINDOWS_PER_BLOCK + window_size + gram_size
        self._powers = np.cumprod(np.full(size, GOLDEN_RATIO_64))
        self._inverse_powers = np.cumprod(
            np.full(size, pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64)
        )
        self._falling_places = np.arange(_POSITION_MASK + 1, dtype=np.uint64)[
            ::-1
        ].copy()

    def pick(self, symbols: np.ndarray) -> SelectedGrams:
        """Winnow one text. The k-gram and window sizes shrink to fit a short text; an empty text selects nothing."""
        if not len(symbols):
            return SelectedGrams(*np.empty((3, 0), np.int64))
        gram_size = min(self.gram, len(symbols))
        window_size = min(self.window, len(symbols) - gram_size + 1)
        overlap = window_size + gram_size - 2
        blocks = [
            self._pick_block(
                symbols[start : start + _WINDOWS_PER_BLOCK + overlap],
                start,
                gram_size,
                window_size,
            )
            for start in range(0, len(symbols) - overlap, _WINDOWS_PER_BLOCK)
        ]
        if len(blocks) == 1:
            return blocks[0]
        combined = SelectedGrams(*map(np.concatenate, zip(*blocks)))
        return SelectedGrams(
            *(column[run_starts(combined.positions)] for column in combined)
        )

    def hashes(self, symbols: np.ndarray, gram_size: int) -> np.ndarray:
        """Compute the polynomial rolling hash modulo 2**64 of every k-gram in a block, using prefix sum differences."""
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._inverse_powers[: len(symbols)], out=prefix_sums[1:])
        return (prefix_sums[gram_size:] - prefix_sums[:-gram_size]) * self._powers[
            gram_size : len(prefix_sums)
        ]

    def _pick_block(
        self, symbols: np.ndarray, start: int, gram_size: int, window_size: int
    ) -> SelectedGrams:
        hashes = self.hashes(symbols, gram_size)
        # The low bits decrease with position, so a plain minimum breaks ties in favour of the rightmost k-gram.
        window_mins = (hashes & ~_POSITION_MASK) | self._falling_places[: len(hashes)]
        covered = 1
        while covered < window_size:
            step = min(covered, window_size - covered)
            window_mins = np.minimum(window_mins[:-step], window_mins[step:])
            covered += step
        first_windows = run_starts(window_mins)
        positions = (~window_mins[first_windows] & _POSITION_MASK).view(np.int64)
        return SelectedGrams(
            hashes[positions].view(np.int64), positions + start, first_windows + start
        )


def fingerprint(
    text: Column,
    gram_size: int = DEFAULT_GRAM_SIZE,
    window_size: int = DEFAULT_WINDOW_SIZE,
) -> Column:
    """Return a text's fingerprint: a struct of the selected ``hashes`` and their zero-based ``positions`` in code points.

    A null or empty text yields no hashes, and a text shorter than ``gram_size + window_size`` yields one.
    """

    @arrow_udf("hashes array<long>, positions array<int>")
    def winnow(texts: pa.Array) -> pa.Array:
        winnower = Winnower(gram_size, window_size)
        hashes = [np.empty(0, np.int64)]
        positions = [np.empty(0, np.int32)]
        for value in texts:
            selected = winnower.pick(
                np.frombuffer((value.as_py() or "").encode("utf-32-le"), "<u4")
            )
            hashes.append(selected.hashes)
            positions.append(selected.positions.astype(np.int32))
        offsets = pa.array(
            counts_to_offsets([len(text_hashes) for text_hashes in hashes[1:]]),
            pa.int32(),
        )
        list_arrays = [
            pa.ListArray.from_arrays(offsets, np.concatenate(column))
            for column in (hashes, positions)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["hashes", "positions"])

    return winnow(text)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = F.size(array_intersect(left["hashes"], right["hashes"]))
    return coalesce(
        try_divide(
            intersection_size, F.size(array_union(left["hashes"], right["hashes"]))
        ),
        lit(1.0),
    )


def fingerprint_documents(
    docs: DataFrame,
    gram_size: int = DEFAULT_GRAM_SIZE,
    window_size: int = DEFAULT_WINDOW_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``hashes`` and ``positions`` for each document, without a shuffle."""
    return docs.select(
        "doc_id", fingerprint(col("text"), gram_size, window_size).alias("picks")
    ).select("doc_id", "picks.*")


def find_shared_passages(fingerprints: DataFrame) -> DataFrame:
    """Link each selected k-gram that an earlier document also selected to its first occurrence in the corpus.

    Returns ``doc_id``, ``position``, ``first_doc_id`` and ``first_position``. Matching is against the first occurrence
    rather than pairwise, so a passage in n documents yields n - 1 rows per hash. Null ids sort first.
    """
    grams = stage(fingerprints, "fingerprints").select(
        "doc_id", inline(arrays_zip("hashes", "positions"))
    )
    occurrence = struct("doc_id", "positions")
    occurrence_bounds = grams.groupBy("hashes").agg(
        F.min(occurrence).alias("first"), F.max(occurrence)["doc_id"].alias("last_id")
    )
    shared_hashes = occurrence_bounds.filter(
        ~col("first.doc_id").eqNullSafe(col("last_id"))
    )
    return (
        join_dimension(grams, shared_hashes, ["hashes"], "doc_id")
        .filter(~col("first.doc_id").eqNullSafe(col("doc_id")))
        .select("doc_id", "positions", "first.doc_id", "first.positions")
        .toDF("doc_id", "position", "first_doc_id", "first_position")
    )
