"""Word shingle sets, MinHash signatures and exact Jaccard similarity for batches of texts."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from meterflow.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    classify_bytes,
    to_byte_buffer,
    concat_ranges,
    run_starts,
    mix64,
    hash_spans,
    token_spans,
)

_IS_WORD_BYTE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_COLUMNS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes of each text, in ascending order. Sets are never empty."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int, fold_case: bool) -> ShingleSets:
        """Shingle texts split on ASCII whitespace. A text under ``width`` words, even if empty, yields one shingle."""
        data, offsets = to_byte_buffer(pc.utf8_lower(texts) if fold_case else texts)
        starts, lengths, word_counts = token_spans(
            classify_bytes(data, _IS_WORD_BYTE), offsets
        )
        padded_offsets = counts_to_offsets(np.maximum(word_counts, width))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = hash_spans(
            data, starts, lengths
        )
        rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for i in range(width):
            rolling_hashes = (
                rolling_hashes * GOLDEN_RATIO_64 + padded[i : i + len(rolling_hashes)]
            )
        counts = np.diff(padded_offsets) - width + 1
        hashes = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)])
        offsets = counts_to_offsets(counts)
        for shingle_set in np.split(hashes, offsets[1:-1]):
            shingle_set.sort()
        distinct_idx = run_starts(hashes, np.repeat(np.arange(len(counts)), counts))
        return cls(hashes[distinct_idx], np.searchsorted(distinct_idx, offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        return [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(self.hashes, self.bounds[1:-1])
        ]

    def signatures(
        self, length: int, sample_fraction: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return MinHash signatures of ``length`` 16-bit values for each set and for a pseudo-random sample of it.

        The sample is the ``sample_fraction`` of shingles with the smallest hashes. MinHash uses only the low 32 bits
        of each hash, which are independent of that ordering.
        """
        values = self.hashes.astype(np.uint32)
        sample_ends = self.bounds[:-1] + np.ceil(self.sizes * sample_fraction).astype(
            np.int64
        )
        is_full_set = sample_ends >= self.bounds[1:]
        offsets = np.column_stack(
            [self.bounds[:-1], np.where(is_full_set, self.bounds[:-1], sample_ends)]
        ).ravel()
        multipliers = mix64(np.arange(1, length + 1, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        minima = np.stack(
            [
                np.minimum.reduceat(values * multiplier, offsets)
                for multiplier in multipliers
            ],
            axis=1,
        )
        set_minima = np.minimum(minima[0::2], minima[1::2])
        return set_minima.astype(np.uint16), np.where(
            is_full_set[:, None], set_minima, minima[0::2]
        ).astype(np.uint16)

    def majority(self) -> np.ndarray:
        """Return the shingles present in more than half of the sets, in ascending order."""
        shingles, doc_freqs = np.unique(self.hashes, return_counts=True)
        return shingles[2 * doc_freqs > len(self.sizes)]

    def similarities_to(self, other_sets: Iterable[np.ndarray]) -> np.ndarray:
        """Return the exact Jaccard similarity of each set to the corresponding array of distinct hashes."""
        pairs = list(
            zip(np.split(self.hashes, self.bounds[1:-1]), other_sets, strict=True)
        )
        overlaps = np.array(
            [
                len(np.intersect1d(left, right, assume_unique=True))
                for left, right in pairs
            ]
        )
        return overlaps / (self.sizes + [len(right) for _, right in pairs] - overlaps)

    def similarities(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return exact pairwise Jaccard similarities between two lists of sets, using incidence matrix products."""
        _, shingle_ids, doc_freqs = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        set_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)
        is_shared = doc_freqs[shingle_ids] > 1
        set_ids = set_ids[is_shared]
        shingle_ids = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
        overlaps = np.zeros((len(rows), len(columns)))
        for start in range(
            0, int(shingle_ids.max(initial=-1)) + 1, _COLUMNS_PER_PRODUCT
        ):
            block_idx = np.flatnonzero(
                (shingle_ids >= start) & (shingle_ids < start + _COLUMNS_PER_PRODUCT)
            )
            incidence = np.zeros(
                (len(self.sizes), shingle_ids[block_idx].max() - start + 1), np.float32
            )
            incidence[set_ids[block_idx], shingle_ids[block_idx] - start] = 1
            overlaps += incidence[rows] @ incidence[columns].T
        return overlaps / (
            self.sizes[rows, None] + self.sizes[None, columns] - overlaps
        )
