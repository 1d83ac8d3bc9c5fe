"""Transitive closure of a directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from demoyard.operators.lookup import many_to_many_join
from demoyard.sources.scratch import materialize


def transitive_closure(edges: DataFrame, group_col: str) -> DataFrame:
    """Return every (`source`, `target`) pair connected by one or more edges within a group.

    `depth` is the shortest path length, and a node in a cycle reaches itself. Uses path doubling:
    given all shortest paths up to length n, those up to 2n are a path of length n followed by a
    known path, so the number of iterations is logarithmic in the maximum depth.
    """
    direct_paths = edges.select(group_col, "source", "target", lit(1).alias("depth"))
    paths = materialize(direct_paths.distinct())
    current_depth = 1
    while True:
        frontier = paths.where(col("depth") == current_depth)
        if frontier.isEmpty():
            return paths
        extended_paths = many_to_many_join(
            frontier.selectExpr(group_col, "source", "target AS via"),
            paths.selectExpr(
                group_col,
                "source AS via",
                "target",
                f"depth + {current_depth} AS depth",
            ),
            [group_col, "via"],
        )
        paths = materialize(
            paths.unionByName(extended_paths.drop("via"))
            .groupBy(group_col, "source", "target")
            .agg(F.min("depth").alias("depth"))
        )
        current_depth *= 2
