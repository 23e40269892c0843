"""Byte-plane and bit-plane compression for integers.

Plane ``p`` holds byte (or bit) ``p`` of every value. High-order planes are nearly constant and low-order planes are
noisy, so they compress better separately than interleaved.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard


def to_planes(values: np.ndarray, width: int, plane_bits: int = 8) -> np.ndarray:
    """Transpose the low ``width`` bytes of little-endian values into one row per plane of 8 bits or 1 bit."""
    matrix = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(len(values), values.itemsize)[:, :width]
    )
    if plane_bits == 8:
        return np.ascontiguousarray(matrix.T)
    return np.ascontiguousarray(
        np.packbits(np.unpackbits(matrix, axis=1, bitorder="little").T, axis=1)
    )


def from_planes(
    planes: Sequence[np.ndarray], count: int, dtype: str, plane_bits: int = 8
) -> np.ndarray:
    """Reconstruct ``count`` values of little-endian ``dtype`` from the output of :func:`to_planes`."""
    if plane_bits == 1:
        planes = np.packbits(
            np.unpackbits(np.stack(planes), axis=1, count=count),
            axis=0,
            bitorder="little",
        )
    matrix = np.zeros((count, np.dtype(dtype).itemsize), np.uint8)
    for index, plane in enumerate(planes):
        matrix[:, index] = plane
    return matrix.view(dtype).ravel()


def pack_table(keys: np.ndarray, *value_columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns into one blob for a shuffle. The ascending keys are delta-encoded."""
    columns = [
        column.astype("<i8", copy=False)
        for column in (np.diff(keys, prepend=0), *value_columns)
    ]
    widths = [
        max(1, (int(column.view("<u8").max(initial=0)).bit_length() + 7) // 8)
        for column in columns
    ]
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=len(keys) * sum(widths))
    parts = [bytes([len(widths), *widths])]
    for column, width in zip(columns, widths):
        for plane in to_planes(column, width):
            parts += [
                stream.compress(plane),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, stream.flush()])


def unpack_table(packed: bytes) -> list[np.ndarray]:
    """Decode the output of :func:`pack_table` into 64-bit integer columns."""
    widths = list(packed[1 : 1 + packed[0]])
    data = np.frombuffer(zstandard.decompress(packed[1 + packed[0] :]), np.uint8)
    count = len(data) // sum(widths)
    planes = np.split(data.reshape(sum(widths), count), np.cumsum(widths)[:-1])
    deltas, *value_columns = (from_planes(column, count, "<i8") for column in planes)
    return [np.cumsum(deltas), *value_columns]


def pack_sorted(keys: Sequence[np.ndarray], *value_columns: np.ndarray) -> bytes:
    """Like :func:`pack_table`, for rows sorted by multiple non-negative keys.

    A key is delta-encoded wherever all preceding keys match the previous row.
    """
    encoded_keys = [keys[0]]
    same_prefix = np.diff(keys[0], prepend=-1) == 0
    for column in keys[1:]:
        deltas = np.diff(column, prepend=0)
        encoded_keys.append(np.where(same_prefix, deltas, column))
        same_prefix &= deltas == 0
    return pack_table(*encoded_keys, *value_columns)


def unpack_sorted(packed: bytes, num_keys: int) -> list[np.ndarray]:
    """Decode the output of :func:`pack_sorted`, whose first ``num_keys`` columns are sort keys."""
    columns = unpack_table(packed)
    same_prefix = np.ones(len(columns[0]), bool)
    for index in range(1, num_keys):
        same_prefix &= np.diff(columns[index - 1], prepend=-1) == 0
        sums = np.cumsum(columns[index])
        columns[index] = sums - np.maximum.accumulate(
            np.where(same_prefix, 0, sums - columns[index])
        )
    return columns
