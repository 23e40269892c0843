"""Jaccard similarity self-join on word shingles using a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

1. Documents with identical shingle sets are deduplicated into one *item*, so exact duplicates add no further work.
2. Each tree labels an item with a separate slice of its MinHash signature. Sorting a tree's entries by label gives an
   implicit prefix trie, in which a node is a contiguous range of entries with a common prefix.
3. The required prefix length starts at the maximum and decreases until the target recall is reached. Recall is
   measured on the corpus by probing each item with a synthetic neighbour that barely meets the similarity threshold.
4. Items that share a node are candidate pairs, and are verified using exact Jaccard similarity.

Pairs are never materialized as rows. Nodes are verified in bounded-size *tiles* (pairs of blocks), and each tile emits
one row per item: its link count and one edge for connected components. This spreads a large group of near duplicates
over many tasks. Pairs within its *core*, the members close to a common centroid, skip verification because the triangle
inequality guarantees that they are linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    zeroifnull,
)

from meterflow.llm.arrays import to_binary_array, to_byte_buffer, split_batches
from meterflow.llm.components import connected_components
from meterflow.llm.corpus import (
    filter_by_row_keys,
    reduce_packed,
    row_key,
    stage,
    text_or_empty,
)
from meterflow.llm.shingles import ShingleSets
from meterflow.operators.joins import join_dimension

_SIGNATURES_SCHEMA = "row struct<doc_id: long, text_hash: long>, shingle_set binary, signature binary, twin_depth int"
_VERIFIED_SCHEMA = "item long, root long, links long, text_links long"
_CENTRES_SCHEMA = "pivot long, blocks int, centre binary"
_CORES_SCHEMA = "item long, copies long, pivot long"
_EPSILON = 1e-9
_BATCH_BYTES = 1 << 19
_TILE_SIDE_BYTES = 2 << 20
_DIGIT_BYTES = 2


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity settings and LSH forest parameters.

    ``recall`` is the target for pairs exactly at ``threshold``; more similar pairs are missed far less often.
    ``tile_side`` is the approximate maximum number of items on each side of a tile.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    fold_case: bool = True
    recall: float = 0.99999
    trees: int = 32
    max_depth: int = 8
    tile_side: int = 512

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or not 1 <= self.trees <= 256
            or self.expected_recall(1) < self.recall
        ):
            raise ValueError(
                "Need a threshold in (0, 1], and 1 to 256 trees that can reach the recall at it."
            )

    def shingle_sets(self, texts: pa.Array) -> ShingleSets:
        """Build the shingle sets used to compare the texts."""
        return ShingleSets.of(texts, self.shingle_words, self.fold_case)

    def expected_recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold matches to ``depth`` in any tree, given ideal hashes."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    def matching_depth(self, depth_counts: Mapping[int, int]) -> int:
        """Return the longest prefix length that meets the target recall, given the probe count for each match depth.

        A small corpus has too few probes to measure a high recall, so the expected recall must also meet the target.
        """
        num_probes = sum(depth_counts.values())
        num_matched = 0
        for depth in range(self.max_depth, 1, -1):
            num_matched += depth_counts.get(depth, 0)
            if (
                num_matched >= self.recall * num_probes
                and self.expected_recall(depth) >= self.recall
            ):
                return depth
        return 1


def cluster_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Cluster documents by linking pairs that meet the similarity threshold, and return one row per document.

    ``class_id`` is the smallest id in the cluster (connected component), and ``class_size`` is its document count.
    ``n_links`` counts the other directly linked documents, and ``n_text_links`` counts their distinct shingle sets,
    excluding the document's own. ``kept`` flags the cluster representative, and ``text_hash`` distinguishes rows that
    share an id.

    Words are split on ASCII whitespace. A text shorter than one shingle links only to texts with the same words, so all
    null, empty and blank texts form one cluster. Duplicate rows link to each other. A null id represents a cluster only
    if the cluster has no non-null id.
    """
    return _build_clusters(docs, forest, _count_all_links)


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns of ``docs``.

    The clusters match those of :func:`cluster_near_duplicates`. Link counts are not needed here, so the cost of a large
    group of near duplicates is linear in its size.
    """
    return filter_by_row_keys(
        docs,
        _build_clusters(docs, forest, _find_connecting_links).filter("kept"),
        once=True,
    )


def _build_clusters(
    docs: DataFrame,
    forest: LSHForestConfig,
    verify: Callable[[DataFrame, LSHForestConfig], DataFrame],
) -> DataFrame:
    texts = docs.select(row_key(), text_or_empty().alias("text"))
    hashed_docs = texts.mapInArrow(
        lambda batches: _compute_signatures(batches, forest), _SIGNATURES_SCHEMA
    )
    # Assign row ids as part of the write so that they stay stable across task retries.
    hashed_docs = stage(
        hashed_docs.withColumn("number", monotonically_increasing_id()), "signatures"
    )
    sort_key = struct(col("row.doc_id").isNull().alias("unnamed"), "row", "number")
    items = hashed_docs.groupBy("shingle_set").agg(
        F.min(sort_key).alias("first"), count("*").alias("copies")
    )
    items = stage(items.withColumn("item", col("first.number")), "items")
    depth = forest.matching_depth(
        dict(hashed_docs.groupBy("twin_depth").count().collect())
    )
    signatures = hashed_docs.select(col("number").alias("item"), "signature").join(
        items, "item", "left_semi"
    )
    candidates = items.select("item", "first.row", "copies").join(
        _find_shared_nodes(signatures, forest, depth), "item"
    )
    candidates = texts.join(candidates, "row").dropDuplicates(["row"]).drop("row")
    candidates = stage(
        candidates.withColumn("bytes", octet_length("text")), "candidates"
    )
    # Deduplicate pivots so that a text is sent to each one once, even if several trees share that pivot.
    verified = verify(
        candidates.withColumn("pivot", explode(array_distinct("pivots"))), forest
    )
    roots = connected_components(verified.select("item", "root")).toDF("item", "root")
    link_counts = verified.groupBy("item").agg(
        *(F.sum(name).alias(name) for name in ("links", "text_links"))
    )
    assignments = items.join(link_counts, "item", "left").join(roots, "item", "left")
    assignments = stage(
        assignments.withColumn("root", coalesce("root", "item")), "classes"
    )
    clusters = assignments.groupBy("root").agg(
        F.min("first")["row"].alias("leader"), F.sum("copies").alias("class_size")
    )
    return hashed_docs.join(assignments.join(clusters, "root"), "shingle_set").select(
        "row.doc_id",
        col("leader.doc_id").alias("class_id"),
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        zeroifnull("text_links").alias("n_text_links"),
        "class_size",
        col("leader").eqNullSafe(col("row")).alias("kept"),
        "row.text_hash",
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], forest: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    """Compute each text's MinHash signature and the longest prefix it shares with its recall probe in any tree."""
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        shingles = forest.shingle_sets(batch["text"])
        signatures, probe_signatures = shingles.signatures(
            forest.trees * forest.max_depth, forest.threshold
        )
        matches = (signatures == probe_signatures).reshape(
            len(batch), forest.trees, forest.max_depth
        )
        yield pa.record_batch(
            {
                "row": batch["row"],
                "shingle_set": shingles.digests(),
                "signature": to_binary_array(
                    signatures.ravel(), np.arange(len(batch) + 1) * signatures.shape[1]
                ),
                "twin_depth": np.logical_and.accumulate(matches, axis=2)
                .sum(axis=2, dtype=np.int32)
                .max(axis=1),
            }
        )


def _find_shared_nodes(
    signatures: DataFrame, forest: LSHForestConfig, depth: int
) -> DataFrame:
    """Return the ``trees`` in which each item shares a node at ``depth``, and the ``pivots`` of those nodes.

    A node's pivot is its smallest item id, which uniquely identifies the node within a tree.
    """
    label_bytes = _DIGIT_BYTES * forest.max_depth
    prefix_bytes = _DIGIT_BYTES * depth
    labels = array(
        *(
            substring("signature", 1 + tree * label_bytes, label_bytes)
            for tree in range(forest.trees)
        )
    )
    entries = signatures.select("item", posexplode(labels).alias("tree", "label"))
    tries = entries.repartitionByRange("tree", "label", "item").sortWithinPartitions(
        "tree", "label"
    )

    def drop_singletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Drop entries with a unique prefix, except at batch boundaries, where they may match an adjacent batch."""
        for batch in batches:
            prefixes = to_byte_buffer(batch["prefix"])[0].view(f"S{prefix_bytes}")
            matches_previous = np.concatenate(
                [[True], prefixes[1:] == prefixes[:-1], [True]]
            )
            yield batch.filter(
                matches_previous[: len(batch)] | matches_previous[1 : len(batch) + 1]
            )

    truncated = tries.select(
        "item", "tree", substring("label", 1, prefix_bytes).alias("prefix")
    )
    siblings = stage(
        truncated.mapInArrow(drop_singletons, "item long, tree int, prefix binary"),
        "siblings",
    )
    nodes = siblings.groupBy("tree", "prefix").agg(
        F.min("item").alias("pivot"), count("*").alias("items")
    )
    return (
        siblings.join(nodes.filter(col("items") > 1), ["tree", "prefix"])
        .groupBy("item")
        .agg(collect_list(struct("tree", "pivot")).alias("nodes"))
        .select(
            "item", col("nodes.tree").alias("trees"), col("nodes.pivot").alias("pivots")
        )
    )


def _count_all_links(members: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Count all links, deriving those within a core from its size and verifying the rest in tiles."""
    blocks = _assign_blocks(members.withColumn("settled", lit(False)), forest)
    large_pivot_members = blocks.filter(col("blocks") > 2)
    if large_pivot_members.isEmpty():
        return _verify(blocks, lit(0), col("blocks") - 1, forest)
    cores = _find_cores(large_pivot_members, forest)
    totals = cores.groupBy("circle").agg(F.min("item"), F.sum("copies"), count("*") - 1)
    totals = stage(
        totals.toDF("circle", "root", "documents", "text_links"), "core-sizes"
    )
    links = (col("documents") - col("copies")).alias("links")
    core_links = join_dimension(cores, totals, ["circle"], "item").select(
        "item", "root", links, "text_links"
    )
    return core_links.union(
        _verify_across_groups(members, cores.select("item", "circle"), forest)
    )


def _find_cores(large_pivot_members: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return ``item``, ``copies`` and ``circle`` (the core id) for each item in the core of its largest pivot group.

    Jaccard distance is a metric, so sets within half the maximum distance of a common centroid are all linked. The
    centroid is the set of shingles shared by a majority of the pivot's first block. A poor centroid leaves more pairs
    to verify in tiles, but cannot add or drop a link.
    """

    def compute_centroid(key: tuple, rows: Iterator[dict]) -> Iterator[dict]:
        shingles = forest.shingle_sets(pa.array([row["text"] for row in rows]))
        yield {
            "pivot": key[0],
            "blocks": key[1],
            "centre": shingles.majority().tobytes(),
        }

    def filter_near_centroid(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            centroids = (
                np.frombuffer(centroid.as_py(), np.uint64)
                for centroid in batch["centre"]
            )
            distances = 1 - forest.shingle_sets(batch["text"]).similarities_to(
                centroids
            )
            yield batch.select(["item", "copies", "pivot"]).filter(
                2 * distances < 1 - forest.threshold - _EPSILON
            )

    sample = large_pivot_members.filter(col("block") == 0).select(
        "pivot", "blocks", "text"
    )
    centroids = stage(
        reduce_packed(sample, ["pivot", "blocks"], compute_centroid, _CENTRES_SCHEMA),
        "centres",
    )
    centroids = centroids.select(
        "pivot", explode(sequence(lit(0), col("blocks") - 1)).alias("block"), "centre"
    )
    primary_pivots = large_pivot_members.groupBy("item").agg(
        max_by("pivot", struct("blocks", -col("pivot"))).alias("pivot")
    )
    candidates = large_pivot_members.join(
        stage(primary_pivots, "homes"), ["item", "pivot"], "left_semi"
    ).join(centroids, ["pivot", "block"])
    core_members = candidates.select(
        "item", "copies", "pivot", "text", "centre"
    ).mapInArrow(filter_near_centroid, _CORES_SCHEMA)
    return stage(core_members.withColumnRenamed("pivot", "circle"), "cores")


def _find_connecting_links(members: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Verify enough pairs to determine the clusters, skipping only pairs already known to share a cluster.

    The first pass compares each block with itself and its two neighbours, which connects most of a group of near
    duplicates.
    """
    blocks = _assign_blocks(members.withColumn("settled", lit(False)), forest)
    block = col("block")
    adjacent_links = _verify(
        blocks, greatest(block - 1, lit(0)), least(block + 1, col("blocks") - 1), forest
    )
    remaining = blocks.filter(col("blocks") > 2).select(members.columns)
    if remaining.isEmpty():
        return adjacent_links
    roots = connected_components(adjacent_links.select("item", "root"))
    groups = roots.union(roots.select("root").distinct().select("root", "root")).toDF(
        "item", "circle"
    )
    return adjacent_links.union(_verify_across_groups(remaining, groups, forest))


def _verify_across_groups(
    members: DataFrame, groups: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Verify all pairs except those within a group (``circle``), whose internal links are already resolved.

    Each pivot's largest group is marked ``settled``: its blocks are compared only with those of the other members.
    """
    members = members.join(groups, "item", "left")
    group_sizes = (
        members.filter(col("circle").isNotNull()).groupBy("pivot", "circle").count()
    )
    largest_groups = group_sizes.groupBy("pivot").agg(
        F.max(struct("count", "circle"))["circle"].alias("largest")
    )
    members = join_dimension(
        members, stage(largest_groups, "largest-circles"), ["pivot"], "item", "left"
    )
    in_largest_group = (col("circle") == col("largest")).eqNullSafe(True)
    blocks = _assign_blocks(
        members.withColumn("settled", in_largest_group), forest
    ).filter(col("open_blocks") > 0)
    last_block = when(col("settled"), col("open_blocks")).otherwise(col("blocks")) - 1
    return _verify(blocks, lit(0), last_block, forest)


def _assign_blocks(members: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Hash each pivot's members into bounded-size ``blocks``; ``settled`` members follow the first ``open_blocks``."""

    def count_blocks(condition: Column) -> Column:
        blocks_by_bytes = F.sum(when(condition, col("bytes"))) / _TILE_SIDE_BYTES
        return ceil(
            greatest(count_if(condition) / forest.tile_side, blocks_by_bytes)
        ).cast("int")

    is_resolved = col("settled")
    blocks = col("blocks")
    open_blocks = col("open_blocks")
    item_hash = F.hash("item")
    counts = count_blocks(~is_resolved).alias("open_blocks"), (
        count_blocks(~is_resolved) + count_blocks(is_resolved)
    ).alias("blocks")
    non_default_counts = stage(
        members.groupBy("pivot").agg(*counts).filter((blocks > 1) | (open_blocks == 0)),
        "large-pivots",
    )
    block = when(
        is_resolved, open_blocks + pmod(item_hash, blocks - open_blocks)
    ).otherwise(pmod(item_hash, open_blocks))
    with_counts = join_dimension(
        members, non_default_counts, ["pivot"], "item", "left"
    ).fillna(1, ["blocks", "open_blocks"])
    return with_counts.withColumn("block", block)


def _verify(
    blocks: DataFrame, first: Column, last: Column, forest: LSHForestConfig
) -> DataFrame:
    """Compare each member's block with blocks ``first`` through ``last``, using one tile per block pair."""
    tiles = blocks.withColumn("other", explode(sequence(first, last)))
    tiles = tiles.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    links = reduce_packed(
        tiles,
        ["pivot", "low", "high"],
        lambda key, rows: _verify_tile(key, rows, forest),
        _VERIFIED_SCHEMA,
    )
    return stage(links, "links")


def _verify_tile(
    key: tuple, rows: Iterator[dict], forest: LSHForestConfig
) -> Iterator[dict]:
    """Verify the pairs assigned to this tile: those whose first shared node, in tree order, has the tile's pivot."""
    (pivot, low, high), members = key, list(rows)
    items, copies, blocks = (
        np.array([member[name] for member in members])
        for name in ("item", "copies", "block")
    )
    # Give singleton nodes a sentinel pivot unique to the item so that they never match another item.
    pivots = np.repeat(~items[:, None], forest.trees, axis=1)
    for index, member in enumerate(members):
        pivots[index, member["trees"]] = member["pivots"]
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    same_node = pivots[left, None, :] == pivots[None, right, :]
    pair_mask = same_node.any(axis=2) & (
        pivots[left[:, None], same_node.argmax(axis=2)] == pivot
    )
    groups = np.array(
        [
            ~member["item"] if member.get("circle") is None else member["circle"]
            for member in members
        ]
    )
    pair_mask &= groups[left, None] != groups[None, right]
    if low == high:
        pair_mask = np.triu(pair_mask, 1)
    if not pair_mask.any():
        return
    shingles = forest.shingle_sets(pa.array([member["text"] for member in members]))
    adjacency = np.zeros((len(members), len(members)), bool)
    adjacency[np.ix_(left, right)] = pair_mask & (
        shingles.similarities(left, right) >= forest.threshold
    )
    adjacency |= adjacency.T
    roots = items[_find_local_roots(adjacency, items)]
    links = adjacency @ copies
    text_links = adjacency.sum(axis=1)
    for index in np.flatnonzero(text_links):
        yield {
            "item": items[index],
            "root": roots[index],
            "links": links[index],
            "text_links": text_links[index],
        }


def _find_local_roots(adjacency: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the index of the smallest item in each member's connected component within a tile."""
    roots = np.where(adjacency.any(axis=1), -1, np.arange(len(items)))
    for start in np.argsort(items):
        frontier = np.array([start] if roots[start] < 0 else [], np.int64)
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
