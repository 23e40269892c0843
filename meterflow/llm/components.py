"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from meterflow.llm.corpus import stage


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. The number of iterations is logarithmic in component size, even for chains.
    Neighbours are reduced with a map-side minimum and never collected, and each iteration is written to shared
    scratch space.
    """
    endpoint_cols = edges_df.columns
    edges_df = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges_df = stage(edges_df.filter(col("node") != col("root")).distinct(), "edges")
    while not _is_star_forest(edges_df):
        edges_df = stage(_small_star(_large_star(edges_df)), "edges")
    return edges_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.select(
        stack(lit(2), "node", "root", "root", "node").alias("centre", "neighbour")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour must have degree 1."""
    node_stats_df = (
        _symmetrize_edges(edges_df)
        .groupBy("centre")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return node_stats_df.filter(
        (col("least") < col("centre")) & (col("degree") > 1)
    ).isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours_df = (
        edges_df.groupBy("node").agg(F.min("root")).toDF("root", "least")
    )
    return edges_df.join(min_neighbours_df, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        edges_df.join(min_neighbours_df, "node")
        .select(source_node.alias("node"), col("least").alias("root"))
        .distinct()
    )
