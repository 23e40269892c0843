"""Tests for memory usage when transferring large packed rows between Spark and Python."""

from __future__ import annotations

import sys
import tracemalloc

import pyarrow as pa

from meterflow.llm.corpus import map_packed, iter_packed_rows

MB = 1 << 20


def test_map_packed_limits_buffered_output(spark):
    def generate_large_rows(_):
        payload = bytes(MB)
        baseline_refcount = sys.getrefcount(payload)
        for _ in range(40):
            yield {
                "held": (sys.getrefcount(payload) - baseline_refcount) * MB,
                "table": payload,
            }

    packed_df = map_packed(
        spark.range(1, numPartitions=1), generate_large_rows, "held long, table binary"
    )
    max_buffered_bytes, total_bytes = packed_df.selectExpr(
        "max(held)", "sum(length(table))"
    ).first()
    assert total_bytes == 40 * MB and max_buffered_bytes < 8 * MB


def test_iter_packed_rows_limits_peak_memory():
    batch = pa.record_batch({"table": [bytes([i]) * MB for i in range(40)]})
    tracemalloc.start()
    try:
        assert [
            row["table"][-1] for row in iter_packed_rows([batch, batch[:0]])
        ] == list(range(40))
        assert tracemalloc.get_traced_memory()[1] < 8 * MB
    finally:
        tracemalloc.stop()
