"""Pack documents into context windows that each match the target source mixture, using deficit round-robin.

Each source is a token queue: its documents concatenated in a seeded random order. One round over the queues fills one
window. A queue is credited its weighted share of the remaining capacity, emits as many whole tokens as its credit
allows, and carries the fraction forward as its deficit. Credit accumulates linearly, so each queue's cumulative token
count and deficit can be computed for any window without simulating earlier rounds. Every task therefore follows the
same global schedule exactly, and the result is independent of partitioning.

Sources too small for a slot in every window are interleaved in one shared queue, one document at a time. Their
documents are ordered by their source's cumulative tokens divided by its weight, so each also carries its own deficit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    greatest,
    lit,
    nullifzero,
    rpad,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from meterflow.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    to_byte_buffer,
    concat_ranges,
    split_batches,
)
from meterflow.llm.corpus import (
    get_shuffle_partitions,
    stage,
    null_safe_key,
    text_or_empty,
)
from meterflow.llm.tokens import TextEncoder
from meterflow.operators.joins import join_dimension

CREDIT_BITS = 30

_PIECES_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"
_SHARED_QUEUE = "shared"
_RANGES_PER_PARTITION = 16
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class RoundRobinSchedule:
    """A deficit round-robin schedule that visits queues in the order in which they will be exhausted.

    ``shares`` holds each queue's fraction of the capacity left by earlier queues, in units of ``2**-CREDIT_BITS``. An
    exhausted queue's capacity is redistributed to the others by weight.
    """

    names: tuple[str, ...]
    tokens: tuple[int, ...]
    shares: tuple[int, ...]
    window: int

    @classmethod
    def of(
        cls, queues: dict[str, tuple[int, float]], window: int
    ) -> RoundRobinSchedule:
        """Build a schedule from a mapping of queue name to token count and positive weight."""
        names = sorted(
            queues, key=lambda name: (queues[name][0] / queues[name][1], name)
        )
        weights = [queues[name][1] for name in names]
        shares = [
            round(weight / sum(weights[index:]) * 2**CREDIT_BITS)
            for index, weight in enumerate(weights)
        ]
        return cls(
            tuple(names),
            tuple(queues[name][0] for name in names),
            tuple(shares),
            window,
        )

    def given(
        self, queues: np.ndarray, rounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token counts emitted after ``rounds`` rounds by each queue and by all queues preceding it."""
        remaining_tokens = sum(self.tokens)
        capacity = total_emitted = np.minimum(rounds * self.window, remaining_tokens)
        queue_totals = np.zeros_like(capacity)
        preceding_totals = np.zeros_like(capacity)
        for index, (tokens, share) in enumerate(zip(self.tokens, self.shares)):
            remaining_tokens -= tokens
            # Multiply in two parts, as capacity * share can overflow 64 bits. The bits shifted out are the deficit.
            credit = (capacity >> CREDIT_BITS) * share + (
                (capacity & (2**CREDIT_BITS - 1)) * share >> CREDIT_BITS
            )
            emitted = np.minimum(
                np.maximum(credit, capacity - remaining_tokens), tokens
            )
            mask = queues == index
            queue_totals[mask], preceding_totals[mask] = (
                emitted[mask],
                total_emitted[mask] - capacity[mask],
            )
            capacity = capacity - emitted
        return queue_totals, preceding_totals

    def window_of(self, queues: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find the window containing the token at each queue offset, using binary search."""
        window_ids = np.zeros_like(offsets)
        for bit in reversed(range((sum(self.tokens) // self.window).bit_length())):
            candidates = window_ids + (1 << bit)
            window_ids = np.where(
                self.given(queues, candidates)[0] <= offsets, candidates, window_ids
            )
        return window_ids


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    window: int = 2048,
    weight: Column | None = None,
    min_slot_tokens: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Split all documents into pieces that fill windows of ``window`` tokens; only the last window may be short.

    Returns one row per piece: the document's ``doc_id``, ``source`` and ``doc_tokens``, the ``start`` and ``length``
    within the document, the destination ``sequence_id`` and ``offset``, and the token ``ids`` as little-endian uint32.

    ``weight`` is an expression over the sources table, which has ``source`` and ``source_size`` in tokens. It defaults
    to the size, so every window matches the corpus distribution. Until a queue is exhausted, every window is within a
    few tokens of each queue's target. Sources with a target below ``min_slot_tokens`` per window share one queue of at
    least that weight. This bounds the number of queues and avoids fragmenting rare sources into single tokens. Within
    the shared queue, each source stays within one document of its weighted share.

    An empty text is encoded as just the end token. Every row is packed, including duplicates.
    """
    if not 1 <= min_slot_tokens <= window:
        raise ValueError("Need 1 <= min_turn <= window.")
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    dtype = encoder.dtype
    texts = docs.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        text_or_empty().alias("text"),
    )
    encoded = texts.mapInArrow(
        lambda batches: broadcast_encoder.value.encode(batches),
        "doc_id long, source string, ids binary",
    )
    encoded = stage(
        encoded.withColumn("doc_tokens", expr(f"length(ids) div {encoder.id_bytes}")),
        "ids",
    )
    sources = encoded.groupBy("source").agg(F.sum("doc_tokens").alias("source_size"))
    weight = greatest(
        (col("source_size") if weight is None else weight).cast("double"), lit(0.0)
    )
    sources = stage(
        sources.withColumn("weight", weight).withColumn(
            "name", null_safe_key("source")
        ),
        "sources",
    )
    schedule = _plan_schedule(sources, window, min_slot_tokens)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids", _BATCH_BYTES):
            yield _split_into_pieces(batch, schedule, dtype)

    return _assign_queue_offsets(encoded, sources, schedule, seed).mapInArrow(
        split_documents, _PIECES_SCHEMA
    )


def assemble_windows(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per window: ``sequence_id``, ``n_tokens``, padded ``ids``, and ``pieces`` for attention masks.

    A short window is padded to ``window`` tokens, unless its length is a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    windows = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    num_tokens = col("n_tokens")
    padded_length = (
        when(bit_count(num_tokens) == 1, num_tokens).otherwise(window).cast("int")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return windows.select(
        "sequence_id",
        "n_tokens",
        rpad(ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _plan_schedule(
    sources: DataFrame, window: int, min_slot_tokens: int
) -> RoundRobinSchedule:
    """Aggregate sources into at most ``window / min_slot_tokens + 1`` queues and build their schedule."""
    min_weight = (
        (sources.agg(F.sum("weight")).first()[0] or 1.0) * min_slot_tokens / window
    )
    name = when(col("weight") >= min_weight, col("name")).otherwise(_SHARED_QUEUE)
    totals = sources.groupBy(name).agg(F.sum("source_size"), F.sum("weight")).collect()
    return RoundRobinSchedule.of(
        {name: (tokens, max(weight, min_weight)) for name, tokens, weight in totals},
        window,
    )


def _assign_queue_offsets(
    encoded: DataFrame, sources: DataFrame, schedule: RoundRobinSchedule, seed: int
) -> DataFrame:
    """Add each document's ``queue`` and its starting token offset in that queue (``place``).

    Cumulative sums are computed per bucket (``stretch``) of random rank. Large sources get more buckets to avoid skew.
    """
    names = lit(list(schedule.names)).cast("array<string>")
    dedicated_position = nullifzero(array_position(names, col("name")))
    queue = (
        coalesce(dedicated_position, array_position(names, _SHARED_QUEUE)).cast("int")
        - 1
    )
    tokens_per_bucket = 1 + sum(schedule.tokens) // (
        _RANGES_PER_PARTITION * get_shuffle_partitions(encoded)
    )
    rows = encoded.withColumn("name", null_safe_key("source"))
    rows = rows.withColumns(
        {"queue": queue, "rank": _hash_uniform("packing", seed, "doc_id")}
    )

    def assign_bucket(source_size: Column) -> Column:
        return floor(col("rank") * ceil(source_size / tokens_per_bucket))

    dedicated_docs = rows.withColumn(
        "stretch", assign_bucket(lit(list(schedule.tokens) or [1])[col("queue")])
    )
    columns = "doc_id", "source", "doc_tokens", "queue", "place", "ids"
    if _SHARED_QUEUE not in schedule.names:
        return _placed(dedicated_docs, "queue").select(*columns)
    shared_index = schedule.names.index(_SHARED_QUEUE)
    shared_sources = sources.filter(queue == shared_index).drop("source")
    shared_docs = join_dimension(
        rows.filter(col("queue") == shared_index), shared_sources, ["name"], "doc_id"
    )
    shared_docs = _placed(
        shared_docs.withColumn("stretch", assign_bucket(col("source_size"))), "name"
    )
    shared_docs = _rank_by_deficit(
        shared_docs,
        shared_sources,
        2 + schedule.tokens[shared_index] // tokens_per_bucket,
        seed,
    )
    dedicated_docs = _placed(
        dedicated_docs.filter(col("queue") != shared_index), "queue"
    )
    return dedicated_docs.select(*columns).union(
        _placed(shared_docs, "queue").select(*columns)
    )


def _hash_uniform(salt: str, seed: int, key: str) -> Column:
    return shiftrightunsigned(xxhash64(lit(salt), lit(seed), key), 11) / 2.0**53


def _placed(docs: DataFrame, group_col: str) -> DataFrame:
    """Set ``place`` to each document's token offset within ``group_col``, ordered by ``stretch`` and ``rank``."""

    def sum_preceding_tokens(partition_cols: list[str], *order_cols: str) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum("doc_tokens").over(preceding_window))

    totals = docs.groupBy(group_col, "stretch").agg(
        F.sum("doc_tokens").alias("doc_tokens")
    )
    bucket_offsets = totals.select(
        group_col, "stretch", sum_preceding_tokens([group_col], "stretch").alias("base")
    )
    offset = col("base") + sum_preceding_tokens(
        [group_col, "stretch"], "rank", "doc_id", "source", "ids"
    )
    return (
        docs.join(bucket_offsets, [group_col, "stretch"])
        .withColumn("place", offset)
        .drop("base")
    )


def _rank_by_deficit(
    docs: DataFrame, sources: DataFrame, num_buckets: int, seed: int
) -> DataFrame:
    """Rank documents by source offset (``place``) divided by source weight, then split them into quantile buckets.

    Each offset is shifted by a seeded, per-source fraction of the document's length so that sources do not all start at
    once. Zero-weight sources come last. Bucket boundaries only distribute the work and do not affect the offsets.
    """
    max_virtual_time = (
        sources.agg(F.max(try_divide("source_size", "weight"))).first()[0] or 0.0
    )
    virtual_time = try_divide(
        col("place") + _hash_uniform("phase", seed, "name") * col("doc_tokens"),
        col("weight"),
    )
    rank = coalesce(virtual_time, (max_virtual_time + 1) * (1 + col("rank"))).alias(
        "rank"
    )
    docs = stage(
        docs.select("doc_id", "source", "doc_tokens", "queue", rank, "ids"),
        "shared-queue",
    )
    boundaries = docs.approxQuantile(
        "rank",
        [step / num_buckets for step in range(1, num_buckets)],
        0.25 / num_buckets,
    )
    bucketizer = Bucketizer(
        splits=[-np.inf, *sorted(set(boundaries)), np.inf],
        inputCol="rank",
        outputCol="stretch",
    )
    return bucketizer.transform(docs).withColumn("stretch", col("stretch").cast("long"))


def _split_into_pieces(
    batch: pa.RecordBatch, schedule: RoundRobinSchedule, dtype: str
) -> pa.RecordBatch:
    """Split each document by intersecting its token range with its queue's slot in each window."""
    queues = batch["queue"].to_numpy()
    doc_starts = batch["place"].to_numpy()
    doc_ends = doc_starts + batch["doc_tokens"].to_numpy()
    first_windows = schedule.window_of(queues, doc_starts)
    window_counts = schedule.window_of(queues, doc_ends - 1) - first_windows + 1
    doc_indices = np.repeat(np.arange(len(queues)), window_counts)
    windows = concat_ranges(first_windows, window_counts)
    slot_starts, preceding_at_start = schedule.given(queues[doc_indices], windows)
    slot_ends, preceding_at_end = schedule.given(queues[doc_indices], windows + 1)
    piece_starts = np.maximum(slot_starts, doc_starts[doc_indices])
    piece_ends = np.minimum(slot_ends, doc_ends[doc_indices])
    ids = to_byte_buffer(batch["ids"])[0].view(dtype).astype("<u4")
    pieces = {
        name: batch[name].take(doc_indices)
        for name in ("doc_id", "source", "doc_tokens")
    } | {
        "start": piece_starts - doc_starts[doc_indices],
        "length": piece_ends - piece_starts,
        "sequence_id": windows,
        "offset": preceding_at_end - preceding_at_start + piece_starts - slot_starts,
        "ids": to_binary_array(ids, counts_to_offsets(piece_ends - piece_starts)),
    }
    return pa.record_batch(pieces).filter(piece_ends > piece_starts)
