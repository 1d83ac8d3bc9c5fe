"""Find connected components within each group without enumerating all pairs.

Each group is hash-partitioned into task-sized blocks, and one member, the pivot, is replicated to
every block. Members connected to the pivot are resolved (the `settled` column): comparing them with
each other cannot change the components, so a large group of near-duplicates takes linear time. Only
unresolved members are then compared across blocks. No connection is missed, and tasks return only
spanning trees.

The cross-block step is quadratic for an *oversized* group, one with very many unresolved members.
Such groups can be returned to the caller to be split another way.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from demoyard.llm.components import union_components
from demoyard.llm.groups import map_groups, with_group_aggregates
from demoyard.sources.scratch import materialize

# Takes a block's payloads and returns a function from probe indices to a probe-by-member match mask.
Matcher = Callable[[list[bytes]], Callable[[np.ndarray], np.ndarray]]

PROBE_BATCH_SIZE = 64


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    block_load: int,
    max_unresolved_blocks: float = math.inf,
) -> tuple[DataFrame, DataFrame | None]:
    """Return links (id, root) with the same connected components as the within-group matches.

    `members` has columns group, id and load; `payloads` has id and payload. All except payload are
    integers. Each block has a total load of about `block_load`, and a task holds at most two blocks.

    Groups whose unresolved members need more than `max_unresolved_blocks` blocks are only partially
    linked. The second return value holds all their members, or is None if there are no such groups.
    """
    first_pass = materialize(
        _link_within_blocks(members, payloads, matcher, block_load)
    )
    links = first_pass.select("id", "root")
    multi_block = first_pass.where("divided")
    is_resolved = col("settled")
    unresolved_blocks = col("loose_blocks")
    block_counts = (
        multi_block.where(~is_resolved)
        .groupBy("group")
        .agg(_num_blocks(~is_resolved, block_load).alias("n"))
    )
    largest_block_count = block_counts.agg(F.max("n")).first()[0]
    if not largest_block_count:
        return links, None
    with_counts = with_group_aggregates(
        multi_block.select("group", "id", "load", "settled").distinct(),
        "group",
        "id",
        loose_blocks=_num_blocks(~is_resolved, block_load),
        settled_blocks=_num_blocks(is_resolved, block_load),
    )
    pending = with_counts.where(unresolved_blocks.between(1, max_unresolved_blocks))
    links = links.union(_link_across_blocks(pending, payloads, matcher))
    if largest_block_count <= max_unresolved_blocks:
        return links, None
    return links, materialize(
        with_counts.where(unresolved_blocks > max_unresolved_blocks).select(
            members.columns
        )
    )


def _num_blocks(condition: Column, block_load: int) -> Column:
    """Return an aggregate for the number of blocks needed by members matching `condition`."""
    total_load = F.sum(when(condition, col("load")).otherwise(0))
    return least(ceil(total_load / block_load), count_if(condition))


def _link_within_blocks(
    members: DataFrame, payloads: DataFrame, matcher: Matcher, block_load: int
) -> DataFrame:
    # A random pivot is likely to belong to the group's largest cluster.
    member_hash = xxhash64("id", "group")
    with_stats = with_group_aggregates(
        members,
        "group",
        "id",
        size=count("*"),
        blocks=_num_blocks(lit(True), block_load),
        pivot=min_by("id", member_hash),
    )
    is_pivot = col("id") == col("pivot")
    pivot_blocks = when(is_pivot, expr("sequence(0, blocks - 1)"))
    assigned = (
        with_stats.where("size > 1")
        .join(payloads, "id")
        .withColumn(
            "block", explode(pivot_blocks.otherwise(array(pmod(member_hash, "blocks"))))
        )
        .withColumns({"probe": is_pivot, "divided": col("blocks") > 1})
        .drop("size", "blocks", "pivot")
    )
    schema_ddl = (
        "group long, id long, load long, root long, divided boolean, settled boolean"
    )
    cluster_fn = partial(_cluster_block, matcher)
    schema = StructType.fromDDL(schema_ddl)
    return map_groups(
        assigned, ["group", "block"], ["id", "payload"], cluster_fn, schema
    )


def _link_across_blocks(
    members: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Compare each unresolved block with every block in its group, numbering unresolved ones first."""
    is_resolved = col("settled")
    member_hash = xxhash64("id", "group")
    unresolved_blocks = col("loose_blocks")
    total_blocks = expr("loose_blocks + settled_blocks")
    own_block = when(
        is_resolved, unresolved_blocks + pmod(member_hash, "settled_blocks")
    )
    last_partner = when(is_resolved, unresolved_blocks).otherwise(total_blocks) - 1
    assigned = (
        members.join(payloads, "id")
        .withColumn("own", own_block.otherwise(pmod(member_hash, unresolved_blocks)))
        .withColumn("partner", explode(sequence(lit(0), last_partner)))
        .selectExpr(
            "`group`",
            "least(own, partner) AS low",
            "greatest(own, partner) AS high",
            "own <= partner AS probe",
            "id",
            "payload",
        )
    )
    link_fn = partial(_link_blocks, matcher)
    schema = StructType.fromDDL("id long, root long")
    return map_groups(assigned, ["group", "low", "high"], ["id"], link_fn, schema)


def _cluster_block(matcher: Matcher, block: Iterator[dict]) -> Iterator[dict]:
    rows = list(block)
    match_fn = matcher([row.pop("payload") for row in rows])
    pivot = np.flatnonzero([row["probe"] for row in rows])[:1]
    roots = _union_probe_matches(match_fn, np.arange(len(rows)), pivot)
    roots = _union_probe_matches(match_fn, roots, np.flatnonzero(roots != roots[pivot]))
    for row, root, is_resolved in zip(
        rows, roots.tolist(), (roots == roots[pivot]).tolist()
    ):
        if row["divided"] or rows[root] is not row:
            yield row | {"root": rows[root]["id"], "settled": is_resolved}


def _link_blocks(matcher: Matcher, blocks: Iterator[dict]) -> Iterator[dict]:
    rows = list(blocks)
    match_fn = matcher([row.pop("payload") for row in rows])
    roots = _union_probe_matches(
        match_fn, np.arange(len(rows)), np.flatnonzero([row["probe"] for row in rows])
    )
    for row, root in zip(rows, roots.tolist()):
        if rows[root] is not row:
            yield {"id": row["id"], "root": rows[root]["id"]}


def _union_probe_matches(
    match_fn: Callable, roots: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    for start in range(0, len(probes), PROBE_BATCH_SIZE):
        batch = probes[start : start + PROBE_BATCH_SIZE]
        probe_indices, member_indices = np.nonzero(match_fn(batch))
        roots = union_components(roots, batch[probe_indices], member_indices)
    return roots
