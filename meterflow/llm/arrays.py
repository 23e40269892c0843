"""NumPy views of Arrow texts, and the hashing that tasks do on them."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The odd 64-bit number nearest to 2**64 over the golden ratio; multiplying by it spreads all bits into the top ones.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_SHORT_SPAN_BYTES = 32


def chunk_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes sum to at most ``budget``. A larger item stands alone."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + budget, "right")),
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``max_bytes`` in one column, which bounds a task's working arrays."""
    for batch in batches:
        for rows in chunk_by_size(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[rows]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries end to end, and the offsets that bound each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between successive ``bounds``, counted in items, as binary values without a copy."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def classify_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Look every byte up in a table of 256 classes."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """The offsets that bound stretches of the given lengths."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, end to end."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any column differs from the position before, and the first."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """The stable order of rows by several non-negative columns.

    As many columns as fit one number beside the rows' places are sorted at once, the last ones first.
    """
    order, places = None, np.arange(len(columns[0]))
    place_bits = len(places).bit_length()
    waiting = [(column, int(column.max(initial=0)).bit_length()) for column in columns]
    if place_bits + max(bits for _, bits in waiting) > 63:
        return np.lexsort(columns[::-1])
    while waiting:
        keys, used = np.zeros_like(places), place_bits
        while waiting and used + waiting[-1][1] <= 63:
            column, bits = waiting.pop()
            keys |= np.left_shift(column, used, dtype=np.int64)
            used += bits
        keys = (keys if order is None else keys.take(order)) | places
        keys.sort()
        keys &= (1 << place_bits) - 1
        order = keys if order is None else order.take(keys)
    return order


def _encode_sort_keys(
    columns: Sequence[np.ndarray], spans: Sequence[int]
) -> np.ndarray:
    """One number per row, in the order of the rows. Each column's values lie below its span."""
    numbers = columns[0].astype(np.int64)
    for column, span in zip(columns[1:], spans[1:]):
        numbers *= span
        numbers += column
    return numbers


def argsort_sorted_runs(*columns: np.ndarray) -> np.ndarray:
    """Like :func:`row_order`, for rows that come in a few sorted runs."""
    spans = [int(column.max(initial=0)) + 1 for column in columns]
    if math.prod(spans) >= 1 << 63:
        return argsort_rows(*columns)
    return np.argsort(_encode_sort_keys(columns, spans), kind="stable")


def count_distinct_rows(*columns: np.ndarray) -> list[np.ndarray]:
    """The distinct rows of several non-negative columns in order, and last how often each occurs."""
    spans = [int(column.max(initial=0)) + 1 for column in columns]
    if math.prod(spans) >= 1 << 63:
        order = argsort_rows(*columns)
        starts = run_starts(*(column[order] for column in columns))
        return [
            *(column[order[starts]] for column in columns),
            np.diff(starts, append=len(order)),
        ]
    # Sorting rows as plain numbers takes a fraction of the time and memory that finding their order does.
    keys = _encode_sort_keys(columns, spans)
    keys.sort()
    starts = run_starts(keys)
    keys, found = keys[starts], [np.diff(starts, append=len(keys))]
    for column, span in zip(columns[::-1], spans[::-1]):
        higher = keys // span
        keys -= higher * span
        found.append(keys.astype(column.dtype, copy=False))
        keys = higher
    return found[::-1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values one to one, so that every bit depends on all."""
    values = (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64
    values = (values ^ (values >> np.uint64(29))) * GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(32))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every position and the end, the eight bytes from there as a little-endian number, padded with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hashes of non-empty byte spans. Short ones, such as words, are hashed together eight bytes a step."""
    loads = sliding_uint64(data)
    hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
    going = np.arange(len(starts))
    for done in range(0, _SHORT_SPAN_BYTES, 8):
        left = lengths[going] - done
        surplus_bits = (64 - 8 * np.minimum(left, 8)).astype(np.uint64)
        hashes[going] = mix64(
            hashes[going] ^ (loads[starts[going] + done] << surplus_bits)
        )
        going = going[left > 8]
    for span in going:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def token_spans(
    classes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of one non-zero byte class within each text, and their number per text."""
    edge = np.zeros(len(classes) + 1, bool)
    edge[1:-1] = classes[1:] != classes[:-1]
    edge[bounds] = True
    edges = np.flatnonzero(edge)
    tokens = np.flatnonzero(classes[edges[:-1]])
    starts = edges[tokens]
    return starts, edges[tokens + 1] - starts, np.diff(np.searchsorted(starts, bounds))
