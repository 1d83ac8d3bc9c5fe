"""Connected components for distributed edge DataFrames and for in-memory edges within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from demoyard.llm.groups import with_group_aggregates
from demoyard.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (id, component_id) for each connected node, excluding each component's minimum id.

    That minimum is the component_id. `edges_df` must have two id columns. Large-star and
    small-star steps alternate until every component is a star (Kiveris et al., 2014), which takes
    a number of iterations roughly logarithmic in its diameter. Each iteration is materialized to
    the shared scratch directory, and edges are salted to handle skew from high-degree nodes.
    """
    current_df = materialize(_edges(edges_df, *edges_df.columns))
    while not _is_star_forest(current_df):
        current_df = materialize(_small_star(_large_star(current_df)))
    return current_df.select(col("high").alias("id"), col("low").alias("component_id"))


def with_components(df: DataFrame, id_column: str, edges_df: DataFrame) -> DataFrame:
    """Add `component_id` (the component's minimum id) and `kept` (whether the row has that id)."""
    components_df = connected_components(edges_df).withColumnRenamed("id", id_column)
    return (
        df.join(components_df, id_column, "left")
        .withColumn("component_id", coalesce("component_id", id_column))
        .withColumn("kept", col(id_column).eqNullSafe(col("component_id")))
    )


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest in which each index points to its tree's minimum index."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _edges(edges_df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    endpoints = [
        greatest(src_column, dst_column).alias("high"),
        least(src_column, dst_column).alias("low"),
    ]
    return (
        edges_df.where(col(src_column) != col(dst_column)).select(*endpoints).distinct()
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    neighbours_df = with_group_aggregates(
        _symmetrize_edges(edges_df), "node", "neighbour", least=F.min("neighbour")
    )
    larger_df = neighbours_df.where("neighbour > node")
    return larger_df.select(
        col("neighbour").alias("high"), least("node", "least").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_df = with_group_aggregates(edges_df, "high", "low", least=F.min("low"))
    src_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _edges(smaller_df.withColumn("moved", src_node), "moved", "least")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every component is a star: any node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges_df).groupBy("node")
    degrees_df = by_node.agg(
        count("*").alias("degree"), F.min("neighbour").alias("least")
    )
    return degrees_df.where("least < node AND degree > 1").count() == 0
