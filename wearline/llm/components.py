"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from wearline.llm.corpus import with_group_aggregate
from wearline.session import materialize_to_parquet


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots get no row of their own.

    ``edges_df`` has the same two columns, with ``root < node``. No step increases the edge count or collects a node's
    neighbours. Each pass is materialised, so losing an executor recomputes at most one pass.
    """
    edges_df = materialize_to_parquet(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize_to_parquet(
            _small_star(materialize_to_parquet(_large_star(edges_df)))
        )
    return edges_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.unionByName(
        edges_df.select(col("root").alias("node"), col("node").alias("root"))
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.min("root").alias("least"), count("*").alias("degree"))
    )
    return nodes_df.filter("least < node AND degree > 1").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbors_df = with_group_aggregate(
        _symmetrize_edges(edges_df), "node", "least", F.min("root")
    ).filter("root > node")
    return neighbors_df.select(
        col("root").alias("node"), least("node", "least").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    neighbors_df = with_group_aggregate(edges_df, "node", "least", F.min("root"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return neighbors_df.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()
