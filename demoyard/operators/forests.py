"""Path algorithms for deep graphs, with an iteration count logarithmic in the path length.

A *forest* is a table in which each `node` has at most one parent, stored in `up`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from demoyard.operators.sizing import hint_shuffle_join
from demoyard.sources.scratch import materialize

# Each pointer-jumping iteration multiplies the distance a pointer covers by this factor.
HOPS_PER_ITERATION = 6

# Values at or above this sentinel mark a node as unreached.
UNREACHABLE_COST = 1 << 60


def decompose_into_chains(forest: DataFrame, tips: DataFrame) -> DataFrame:
    """Add `depth` (distance to the root) and `chain` (largest tip ID in the node's subtree).

    Node IDs must be positive. Tips are the nodes in `tips` plus all leaves, so each chain is a
    path identified by the tip it starts from. Cycles are broken by setting `up` to null on their
    smallest node.
    """
    parents = forest.selectExpr("up AS node", "true AS below").distinct()
    internal_nodes = parents.join(hint_shuffle_join(tips), "node", "left_anti")
    initial = forest.join(hint_shuffle_join(internal_nodes), "node", "left").selectExpr(
        "node",
        "up",
        "up AS reach",
        "bigint(up IS NOT NULL) total",
        "IF(below, -node, node) chain",
    )
    traversed, unresolved_count = _traverse_to_roots(materialize(initial))
    if not unresolved_count:
        return traversed.selectExpr("node", "up", "total AS depth", "chain")
    cycle_breaks = traversed.groupBy("chain").agg(
        F.min("reach").alias("node"), lit(True).alias("cut")
    )
    flagged = traversed.join(hint_shuffle_join(cycle_breaks), ["chain", "node"], "left")
    return decompose_into_chains(
        flagged.selectExpr("node", "IF(cut, NULL, up) AS up"), tips
    )


def compute_shortest_paths(edges: DataFrame, forest: DataFrame) -> DataFrame:
    """Return the minimum `value` per `node`: a root's value plus the path `cost` from that root.

    `edges` has source, target and a non-negative cost. `forest` is an initial estimate of the
    shortest paths, with each node's `cost` from `up` (for a root, its value) and a `value` that is
    exact or `UNREACHABLE_COST`. Each iteration relaxes the edges, then propagates the improvements
    along entire paths by pointer jumping, until convergence (policy iteration).
    """
    while True:
        reached = forest.where(col("value") < UNREACHABLE_COST).selectExpr(
            "node AS source", "value"
        )
        candidates = edges.join(hint_shuffle_join(reached), "source").selectExpr(
            "target AS node",
            "value + cost AS value",
            "true AS switched",
            "source AS up",
            "cost",
        )
        best = materialize(
            candidates.unionByName(forest.withColumn("switched", lit(False)))
            .groupBy("node")
            .agg(expr("min((value, switched, up, cost)) AS best"))
            .select("node", "best.*")
        )
        if not best.where("switched").count():
            return best.where(col("value") < UNREACHABLE_COST).select("node", "value")
        traversed, _ = _traverse_to_roots(
            best.selectExpr("node", "up", "cost", "up AS reach", "cost AS total")
        )
        forest = traversed.selectExpr("node", "up", "cost", "total AS value")


def _traverse_to_roots(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Follow `reach` to the roots, summing `total`, and count the nodes that never reach one."""
    unresolved_count, distance = None, 1
    while True:
        nodes = materialize(_jump_pointers(nodes))
        distance = distance * HOPS_PER_ITERATION
        previous_count = unresolved_count
        unresolved_count = nodes.where("reach IS NOT NULL").count()
        if not unresolved_count or previous_count == unresolved_count <= distance:
            return nodes, unresolved_count


def _jump_pointers(nodes: DataFrame) -> DataFrame:
    """Advance `HOPS_PER_ITERATION` hops, propagating `chain` (if present) to each visited node."""
    # Each side of these joins has its own shuffle, which lets Spark split skewed target nodes.
    hops = hint_shuffle_join(
        nodes.selectExpr("node AS via", "reach AS further", "total AS more")
    )
    # Nodes that reach a root early use their own ID as join key; null keys would all go to one task.
    join_condition = expr("nvl(reach, node) = via AND reach IS NOT NULL")
    nodes = nodes.withColumn("passed", array("node"))
    advanced = nodes.where("reach IS NOT NULL")
    for _ in range(HOPS_PER_ITERATION - 1):
        advanced = advanced.join(hops, join_condition, "left").selectExpr(
            "* EXCEPT (reach, total, passed, via, further, more)",
            "further AS reach",
            "total + zeroifnull(more) AS total",
            "array_append(passed, reach) AS passed",
        )
    advanced = advanced.unionByName(nodes.where("reach IS NULL"))
    if "chain" not in nodes.columns:
        return advanced.drop("passed")
    visits = advanced.selectExpr("*", "explode(array_compact(passed)) AS visited")
    node_aggs = [
        expr(f"max(IF(node = visited, {c}, NULL)) AS {c}")
        for c in ("up", "reach", "total")
    ]
    merged = visits.groupBy("visited").agg(*node_aggs, F.max("chain").alias("chain"))
    return merged.withColumnRenamed("visited", "node")
