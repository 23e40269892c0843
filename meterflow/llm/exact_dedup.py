"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into runs. In each round, ``fan_in`` adjacent partition groups shuffle their runs, and
each task merges one slice of the digest range from all of them. Groups grow as slices narrow, so each slice is reduced
along a binomial tree of radix ``fan_in`` and the load stays balanced across tasks, even at the root. Each merge
collapses identical texts into one entry with the id to keep, so a text with a billion copies takes one entry per run.

To guard against hash collisions, entries with the same digest are only collapsed if their length and an independent
secondary hash also match. The texts themselves are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    lit,
    lpad,
    nullif,
    octet_length,
    sha2,
    spark_partition_id,
    unhex,
)

from meterflow.llm.arrays import to_binary_array, to_byte_buffer, run_starts
from meterflow.llm.corpus import (
    filter_by_row_keys,
    map_packed,
    iter_packed_rows,
    reduce_packed,
    stage,
    text_hash,
    text_or_empty,
)
from meterflow.operators.joins import join_dimension

# "identity" is the deduplication key: the digest (32 bytes), then the secondary hash and length (8 bytes each).
_ENTRY_DTYPE = np.dtype([("identity", "S48"), ("rank", "<i8"), ("copies", "<i8")])
_RUNS_SCHEMA = "group long, slice long, run binary"
_NULL_ID_RANK = 2**63 - 1


def sha256_hex(text: Column) -> Column:
    """Return the SHA-256 of a text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame,
    keep_largest: bool = False,
    fan_in: int = 4,
    run_entries: int = 500_000,
    digest: Callable[[Column], Column] = sha256_hex,
) -> DataFrame:
    """Map each row to the id to keep among rows with identical text: the smallest, or largest with ``keep_largest``.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` (64 hex digits) and ``text_hash``. Each merge
    holds at most about ``run_entries`` entries. Null and empty texts are treated as equal. A null id is kept only if
    its group has no other id. Rows with the same id and text all count toward ``group_size`` and get the same ``kept``.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")

    def apply_sort_direction(value: Column) -> Column:
        return bitwise_not(value) if keep_largest else value

    fingerprint_cols = (
        digest(text_or_empty()).alias("digest"),
        text_hash(),
        octet_length(text_or_empty()).alias("length"),
    )
    digests = stage(
        docs.select(col("doc_id").cast("long"), *fingerprint_cols), "digests"
    )
    verification_cols = (lpad(F.hex(name), 16, "0") for name in ("text_hash", "length"))
    digests = digests.withColumn(
        "identity", unhex(concat("digest", *verification_cols))
    )
    rank = coalesce(apply_sort_direction(col("doc_id")), lit(_NULL_ID_RANK))
    entries = digests.select(
        spark_partition_id().alias("leaf"), "identity", rank.alias("rank")
    )
    duplicate_groups = stage(_tree_merge(entries, fan_in, run_entries), "winners")
    keep_id = coalesce(
        apply_sort_direction(nullif(col("rank"), lit(_NULL_ID_RANK))), col("doc_id")
    )
    return join_dimension(
        digests, duplicate_groups, ["identity"], "doc_id", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "digest",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame, keep_largest: bool = False) -> DataFrame:
    """Return one row of ``docs`` per distinct text, with all columns, even if duplicates share an id."""
    return filter_by_row_keys(
        docs, find_exact_duplicates(docs, keep_largest).filter("kept"), once=True
    )


def _tree_merge(entries: DataFrame, fan_in: int, run_entries: int) -> DataFrame:
    """Return the ``identity``, minimum ``rank`` and number of ``copies`` of each duplicated text."""
    max_leaf_id, max_leaf_size = (
        entries.groupBy("leaf").count().agg(F.max("leaf"), F.max("count")).first()
    )
    num_groups = num_leaves = (max_leaf_id or 0) + 1
    num_slices = initial_slices = math.ceil((max_leaf_size or 1) / run_entries) * min(
        fan_in, num_groups
    )

    def sort_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in filter(len, batches):
            run = np.ones(len(batch), _ENTRY_DTYPE)
            run["identity"], run["rank"] = (
                to_byte_buffer(batch["identity"])[0].view(_ENTRY_DTYPE["identity"]),
                batch["rank"],
            )
            yield from _range_partition_run(
                _merge_runs([run]),
                batch["leaf"][0].as_py() % num_leaves // fan_in,
                initial_slices,
            )

    def merge_round(
        next_slices: int, key: tuple, rows: Iterator[dict]
    ) -> Iterator[dict]:
        return _range_partition_run(
            _merge_runs(np.frombuffer(row["run"], _ENTRY_DTYPE) for row in rows),
            key[0] // fan_in,
            next_slices,
        )

    runs = map_packed(entries, sort_leaves, _RUNS_SCHEMA)
    while True:
        num_groups = math.ceil(num_groups / fan_in)
        num_slices *= min(fan_in, num_groups)
        runs = reduce_packed(
            runs, ["group", "slice"], partial(merge_round, num_slices), _RUNS_SCHEMA
        )
        if num_groups == 1:
            return runs.mapInArrow(
                _extract_duplicate_entries, "identity binary, rank long, copies long"
            )


def _merge_runs(runs: Iterable[np.ndarray]) -> np.ndarray:
    """Merge runs into one with a single entry per text. The stable sort detects presorted runs and merges them."""
    entries = np.concatenate(list(runs))
    entries = entries[np.argsort(entries["identity"], kind="stable")]
    starts = run_starts(entries["identity"])
    merged = entries[starts]
    merged["rank"] = np.minimum.reduceat(entries["rank"], starts)
    merged["copies"] = np.add.reduceat(entries["copies"], starts)
    return merged


def _range_partition_run(
    run: np.ndarray, group_id: int, num_slices: int
) -> Iterator[dict]:
    """Partition a sorted run into equal-width slices of the digest range for the next round's tasks."""
    slice_ids = (
        run["identity"].astype("S4").view(">u4").astype(np.int64) * num_slices >> 32
    )
    starts = run_starts(slice_ids)
    for slice_id, part in zip(slice_ids[starts].tolist(), np.split(run, starts[1:])):
        yield {"group": group_id, "slice": slice_id, "run": part.tobytes()}


def _extract_duplicate_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in iter_packed_rows(batches):
        run = np.frombuffer(row["run"], _ENTRY_DTYPE)
        run = run[run["copies"] > 1]
        identities = to_binary_array(run["identity"].copy(), np.arange(len(run) + 1))
        yield pa.record_batch(
            {
                "identity": identities,
                "rank": run["rank"].copy(),
                "copies": run["copies"].copy(),
            }
        )
