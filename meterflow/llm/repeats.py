"""Exact substring deduplication with sharded run-length indexes.

A *window* is a substring of ``min_length`` bytes. Its *anchor* is its winnowed k-gram, which depends only on its
content. Consecutive windows with the same anchor form a *segment*. Equal windows have equal anchors, so the corpus can
be sharded by anchor without missing a match:

1. Split each text into segments, identified by hash. Drop segments whose anchor occurs once, as they cannot match.
2. Deduplicate the rest into a dictionary of each distinct segment's bytes and occurrence count.
3. Build a run-length index for each dictionary shard and compute its matching statistics. A window is repeated if
   its match length is at least ``min_length``.
4. Join the repeated ranges back to every occurrence of their segment and remove them from the texts.

An anchor with too many distinct segments for one index is split recursively, keyed on progressively longer substrings
that equal windows must share. This avoids task skew even if a passage appears in a third of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from meterflow.llm.arrays import (
    counts_to_offsets,
    chunk_by_size,
    to_byte_buffer,
    run_starts,
    split_batches,
)
from meterflow.llm.corpus import row_key, stage, text_or_empty
from meterflow.llm.run_index import MAX_SYMBOLS, RunIndex
from meterflow.llm.winnowing import Winnower
from meterflow.operators.joins import join_dimension
from meterflow.runtime import repartition_for_compute

_SEGMENT_KEYS = ["anchor", "content"]
_OCCURRENCES_SCHEMA = "row struct<doc_id: long, text_hash: long>, anchor long, content long, start int, windows int, lead int, copies int"
_REPEAT_RANGES_SCHEMA = "anchor long, content long, first int, last int"
_BATCH_BYTES = 4 << 20
_SPLIT_FANOUT = 4


@dataclass(frozen=True)
class _IndexConfig:
    """Window length and target index size, in bytes."""

    length: int
    shard_bytes: int

    @property
    def leads(self) -> int:
        """The number of possible anchor offsets in a window, which is also the maximum windows per segment."""
        return max(1, self.length * 3 // 4)

    @property
    def gram(self) -> int:
        """The anchor (k-gram) length in bytes."""
        return self.length - self.leads + 1


def remove_repeats(
    docs: DataFrame, min_length: int = 400, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document. Matches never cross document
    boundaries. Returns one row per document: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as zero-based
    ``start`` and ``end``, and the remaining bytes in the binary column ``kept``, which may contain partial characters.
    Texts shorter than ``min_length`` are unchanged. Duplicate rows count as repeats of each other.
    """
    if not 1 <= 8 * min_length <= shard_bytes <= MAX_SYMBOLS:
        raise ValueError(
            f"Need a positive min_length, and shard_bytes from 8 times that to {MAX_SYMBOLS}."
        )
    config = _IndexConfig(min_length, shard_bytes)
    texts = docs.select(row_key(), text_or_empty().cast("binary").alias("bytes"))
    occurrences = stage(
        texts.mapInArrow(
            lambda batches: _extract_segments(batches, config), _OCCURRENCES_SCHEMA
        ),
        "segments",
    )
    repeated_anchors = (
        occurrences.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 1)
    )
    candidates = stage(
        occurrences.join(repeated_anchors, "anchor", "left_semi"), "suspects"
    )
    ranges = stage(
        _find_repeat_ranges(
            _build_segment_dictionary(texts, candidates, config), config, config.leads
        ),
        "marks",
    )
    # A segment has fewer windows than a window has bytes, so its repeated windows cover one contiguous span.
    end = col("start") + (col("copies") - 1) * col("windows") + col("last") + min_length
    span = struct((col("start") + col("first")).alias("start"), end.alias("end"))
    spans = (
        candidates.join(ranges, _SEGMENT_KEYS)
        .groupBy("row")
        .agg(sort_array(collect_set(span)).alias("spans"))
    )
    spans = stage(
        spans.select("row", _merge_overlapping_spans(col("spans")).alias("spans")),
        "spans",
    )
    return (
        texts.join(spans.hint("merge"), "row", "left")
        .withColumn("spans", coalesce("spans", array()))
        .select(
            "row.doc_id",
            F.length("bytes").cast("long").alias("n_bytes"),
            "spans",
            _bytes_outside_spans().alias("kept"),
        )
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], config: _IndexConfig
) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment, collapsing consecutive duplicates from periodic text into a ``copies`` count.

    ``lead`` is the anchor's offset within the segment.
    """
    winnower = Winnower(config.gram, config.leads)
    for batch in split_batches(batches, "bytes", _BATCH_BYTES):
        data, offsets = to_byte_buffer(batch["bytes"])
        segments = []
        for row in np.flatnonzero(np.diff(offsets) >= config.length):
            text = data[offsets[row] : offsets[row + 1]]
            anchors, positions, starts = winnower.pick(text)
            ends, view = np.append(starts[1:] + config.length - 1, len(text)), text.data
            hashes = [
                xxhash.xxh3_64_intdigest(view[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            content_hashes = np.array(hashes, np.uint64).view(np.int64)
            segments.append(
                (
                    np.full(len(starts), row),
                    anchors,
                    content_hashes,
                    starts,
                    ends,
                    positions,
                )
            )
        if segments:
            rows, anchors, content_hashes, starts, ends, positions = map(
                np.concatenate, zip(*segments)
            )
            run_idx = run_starts(rows, content_hashes)
            position_cols = {
                "start": starts,
                "windows": ends - starts - config.length + 1,
                "lead": positions - starts,
            }
            yield pa.record_batch(
                {
                    "row": batch["row"].take(rows[run_idx]),
                    "anchor": anchors[run_idx],
                    "content": content_hashes[run_idx],
                }
                | {
                    name: column[run_idx].astype(np.int32)
                    for name, column in position_cols.items()
                }
                | {"copies": np.diff(run_idx, append=len(rows)).astype(np.int32)}
            )


def _build_segment_dictionary(
    texts: DataFrame, candidates: DataFrame, config: _IndexConfig
) -> DataFrame:
    """Return each distinct segment with its ``copies`` count and its ``bytes``, sliced from one source text."""
    first_occurrence = F.min(struct("row", "start", "windows", "lead")).alias("holder")
    distinct = candidates.groupBy(*_SEGMENT_KEYS).agg(
        F.sum("copies").alias("copies"), first_occurrence
    )
    request = struct(
        *_SEGMENT_KEYS, "copies", "holder.start", "holder.windows", "holder.lead"
    )
    requests = stage(
        distinct.groupBy("holder.row").agg(collect_list(request).alias("requests")),
        "requests",
    )

    def extract_bytes(segment: Column) -> Column:
        content = substring(
            "bytes", segment["start"] + 1, segment["windows"] + config.length - 1
        )
        return segment.withField("bytes", content).dropFields("start", "windows")

    # Never broadcast: the per-document lists grow with the corpus and are far larger in memory than on disk.
    source_texts = texts.join(requests.hint("merge"), "row").dropDuplicates(["row"])
    return stage(
        source_texts.select(inline(transform("requests", extract_bytes))), "dictionary"
    )


def _index_size_bytes() -> Column:
    """Return a segment's size in the index, including its terminator."""
    return F.length("bytes") + 1


def _find_repeat_ranges(
    segments: DataFrame, config: _IndexConfig, width: int
) -> DataFrame:
    """Find the ``first`` and ``last`` repeated window in each distinct segment of at most ``width`` windows."""
    anchor_sizes = segments.groupBy("anchor").agg(
        F.sum(_index_size_bytes()).alias("crowd")
    )
    skewed_anchors = stage(
        anchor_sizes.filter(col("crowd") > config.shard_bytes), "crowded"
    )
    if skewed_anchors.isEmpty():
        return _find_repeat_ranges_by_index(segments, config)
    segments = join_dimension(segments, skewed_anchors, ["anchor"], "content", "left")
    width = -(-width // _SPLIT_FANOUT)
    parts = stage(
        _split_segments(segments.filter(col("crowd").isNotNull()), config, width),
        "parts",
    )
    first_values = [F.first(name).alias(name) for name in ("lead", "bytes")]
    distinct_parts = stage(
        parts.groupBy(*_SEGMENT_KEYS).agg(
            F.sum("copies").alias("copies"), *first_values
        ),
        "dictionary",
    )
    skewed_ranges = (
        parts.join(_find_repeat_ranges(distinct_parts, config, width), _SEGMENT_KEYS)
        .groupBy("whole.anchor", "whole.content")
        .agg(expr("min(shift + first) AS first"), expr("max(shift + last) AS last"))
    )
    return stage(
        _find_repeat_ranges_by_index(
            segments.filter(col("crowd").isNull()), config
        ).unionByName(skewed_ranges),
        "marks",
    )


def _split_segments(segments: DataFrame, config: _IndexConfig, width: int) -> DataFrame:
    """Split segments into parts by bucketing their windows into bands of ``width`` anchor offsets.

    Equal windows have the same anchor offset. All windows in a band share a core substring around the anchor, which
    is only ``width - 1`` bytes shorter than a window and becomes the part's anchor. At width 1 the core is the whole
    window, so each anchor has a single distinct part and the recursion terminates.
    """
    lead, low = col("lead"), col("band") * width
    n_windows = F.length("bytes") - config.length + 1
    high = least(low + width - 1, lit(config.leads - 1))
    bands = sequence(
        floor((lead - n_windows + 1) / width).cast("int"),
        floor(lead / width).cast("int"),
    )
    first = greatest(lead - high, lit(0))
    last = least(lead - low, n_windows - 1)
    core = substring("bytes", lead - low + 1, config.length - (high - low))
    content = substring("bytes", first + 1, last - first + config.length)
    return segments.withColumn("band", explode(bands)).select(
        struct(*_SEGMENT_KEYS).alias("whole"),
        first.alias("shift"),
        xxhash64("anchor", "band", core).alias("anchor"),
        xxhash64(content).alias("content"),
        "copies",
        (lead - first).alias("lead"),
        content.alias("bytes"),
    )


def _find_repeat_ranges_by_index(
    segments: DataFrame, config: _IndexConfig
) -> DataFrame:
    def find_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, config.shard_bytes):
            data, offsets = to_byte_buffer(shard["bytes"])
            match_lengths = RunIndex.build(
                data, offsets, shard["copies"].to_numpy()
            ).matching_statistics()
            repeat_starts = np.flatnonzero(match_lengths >= config.length)
            bounds = np.searchsorted(repeat_starts, offsets)
            matched = np.flatnonzero(np.diff(bounds))
            range_cols = {
                "first": repeat_starts[bounds[matched]],
                "last": repeat_starts[bounds[matched + 1] - 1],
            }
            yield pa.record_batch(
                {name: shard[name].take(matched) for name in _SEGMENT_KEYS}
                | {
                    name: (positions - offsets[matched]).astype(np.int32)
                    for name, positions in range_cols.items()
                }
            )

    by_anchor = repartition_for_compute(
        segments.select(*_SEGMENT_KEYS, "copies", "bytes"), "anchor"
    ).sortWithinPartitions("anchor")
    return by_anchor.withColumn("room", _index_size_bytes()).mapInArrow(
        find_ranges, _REPEAT_RANGES_SCHEMA
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted segments into shards without splitting an anchor across shards."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        anchor_starts = run_starts(rows["anchor"].to_numpy())
        offsets = np.append(anchor_starts, len(rows))
        sizes = np.diff(counts_to_offsets(rows["room"].to_numpy())[offsets])
        shards = [
            rows[offsets[anchors.start] : offsets[anchors.stop]]
            for anchors in chunk_by_size(sizes, shard_bytes)
        ]
        yield from shards[:-1]
        pending = shards[-1:]
    yield from pending


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Assumes a text's spans are sorted by both start and end."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > get(spans, i - 1)["end"])
    )
    last_spans = F.filter(
        spans,
        lambda span, i: ~(get(spans, i + 1)["start"] <= span["end"]).eqNullSafe(True),
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _bytes_outside_spans() -> Column:
    """Concatenate the bytes not covered by any span."""
    starts = array_prepend(col("spans.end"), lit(0))
    ends = array_append(col("spans.start"), F.length("bytes"))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring("bytes", start + 1, end - start).cast("string"),
    )
    # The casts leave the bytes unchanged; as strings they can be concatenated in one pass.
    return array_join(gaps, "").cast("binary")
