"""Compute how far the commits used by runs are behind their repository's head.

Listing every commit's ancestors would take space quadratic in the repository size. Instead, the
commit graph is decomposed into first-parent *chains*, along which `depth` increases and ancestor
sets are nested. The head's chain is the *mainline* (`on_spine`), and two values summarize most of
any commit's ancestry:

  merged  for an ancestor of the head, the minimum mainline depth from which it is reachable
  base    the maximum mainline depth reachable from the commit

A commit's ancestors include everything merged at or before its base. Any other ancestors it shares
with the head are on side chains. These are computed once per chain as depth intervals and counted
with running totals along the chain. The result is exact for any graph, even one with missing
commits or cycles.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, greatest, lead, min_by

from demoyard.operators.forests import (
    UNREACHABLE_COST,
    decompose_into_chains,
    compute_shortest_paths,
)
from demoyard.operators.lookup import lookup_join
from demoyard.operators.running import with_row_number, with_running_total
from demoyard.operators.sizing import hint_shuffle_join
from demoyard.plans.concurrency import run_concurrently
from demoyard.sources.scratch import materialize
from demoyard.sources.tables import read_tables

# Four values are computed together, each on its own copy (layer) of the graph. `meets` is non-null
# for commits that share an ancestor with the head.
_LAYERS = ("steps", "merged", "minus_base", "meets")

_LAYERED_EDGES_EXPR = """
    stack(5, 4 * node,       4 * parent,     1L,
             4 * node + 1,   4 * parent + 1, 0L,
             4 * parent + 2, 4 * node + 2,   0L,
             4 * parent + 3, 4 * node + 3,   0L,
             4 * parent + 1, 4 * node + 3,   0L) AS (source, target, cost)"""

_INITIAL_FOREST_EXPR = """
    stack(4, 4 * node,     child,                     1L, IF(on_spine, head_depth - depth, NULL),
             4 * node + 1, IF(on_spine, NULL, child), 0L, IF(on_spine, depth, NULL),
             4 * node + 2, IF(on_spine, NULL, up),    0L, IF(on_spine, -depth, NULL),
             4 * node + 3, IF(on_spine, NULL, up),    0L, IF(on_spine, 0L, NULL))
    AS (node, up, cost, known)"""


def commits_behind_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every commit used by a run with the head, following parent edges through merges.

    Returns the shortest distance from the head, the number of commits reachable from the head but
    not from this commit, and the number of files those commits changed.
    """
    commits, polls = read_tables(spark, data_dir, "repo_commits", "job_runs")
    used_commits = polls.selectExpr(
        "explode(array_distinct(tasks.used_commit)) AS commit_sha"
    )
    return compare_with_head(commits, used_commits)


def compare_with_head(commits: DataFrame, wanted: DataFrame) -> DataFrame:
    """Compare each commit whose `commit_sha` is in `wanted` with its repository's latest commit."""
    used_flags = wanted.selectExpr("commit_sha", "true AS used").distinct()
    flagged_commits = commits.join(hint_shuffle_join(used_flags), "commit_sha", "left")
    repo_ids = flagged_commits.where("used").select("repo_id").distinct()
    repo_commits = lookup_join(flagged_commits, repo_ids, ["repo_id"], "left_semi")
    nodes = materialize(
        with_row_number(repo_commits, [], ["committed_at", "commit_sha"], "node")
    )
    parent_refs = nodes.selectExpr(
        "repo_id", "node", "posexplode(parents) AS (place, commit_sha)"
    )
    parent_nodes = nodes.selectExpr("repo_id", "commit_sha", "node AS parent")
    edges = materialize(
        lookup_join(parent_refs, parent_nodes, ["repo_id", "commit_sha"], "inner")
        .where("node <> parent")
        .select("node", "parent", "place")
    )

    positions = _compute_commit_positions(nodes, edges)
    head_history = positions.where("steps IS NOT NULL").select(
        "repo_id", "node", "merged"
    )
    files = nodes.selectExpr(
        "node", "explode(array_distinct(array_compact(changed_files))) file"
    )
    changes = head_history.join(hint_shuffle_join(files), "node")
    latest_first = [desc("merged"), "node"]
    ranked = with_row_number(changes, ["repo_id", "file"], latest_first, "rank")
    file_changes, side_ancestors = run_concurrently(
        commits.sparkSession,
        [lambda: materialize(ranked), lambda: side_commits(positions, edges)],
    )
    behind_counts = _with_behind_counts(
        positions.where("used"), head_history, file_changes, side_ancestors
    )
    return behind_counts.join(
        hint_shuffle_join(nodes.select("node", "commit_sha")), "node"
    ).selectExpr(
        "commit_sha",
        "repo_id",
        "head_commit",
        "int(steps) AS steps_from_head",
        "commits_behind",
        "files_changed",
    )


def side_commits(placed: DataFrame, edges: DataFrame) -> DataFrame:
    """For each chain (`branch`), return every `node` its used commits reach beyond their base.

    `arrival` is the (base, depth) of the first used commit that reaches the node, so each node is
    listed once per chain rather than once per commit. A *segment* is a part of a chain whose
    commits were merged together; a branch that enters it at some depth reaches every commit from
    there down to the segment's minimum depth (`bottom`).
    """
    segment_keys = ["chain", "merged"]
    entry_keys = ["branch", "chain", "merged", "bottom", "depth"]
    side_nodes = placed.where("NOT on_spine AND coalesce(steps, meets) IS NOT NULL")
    min_depths = side_nodes.groupBy(*segment_keys).agg(F.min("depth").alias("bottom"))
    side_nodes = materialize(lookup_join(side_nodes, min_depths, segment_keys, "inner"))
    exit_edges = (
        edges.join(
            hint_shuffle_join(
                side_nodes.selectExpr("node", "up", "depth > bottom AS stays")
            ),
            "node",
        )
        .where("NOT (stays AND parent <=> up)")
        .join(
            hint_shuffle_join(side_nodes.selectExpr("node AS parent", *entry_keys[1:])),
            "parent",
        )
        .select("node", *entry_keys[1:])
    )
    depth_window = Window.partitionBy("branch", *segment_keys).orderBy(desc("depth"))
    lower_bound = coalesce(lead("depth").over(depth_window) + 1, "bottom")

    candidates = side_nodes.where("used").selectExpr(
        "*", "chain AS branch", "(base, depth) AS arrival"
    )
    entries = candidates.where("merged > base").select(*entry_keys, "arrival")
    while True:
        reachable = materialize(
            entries.withColumns(
                {"low": lower_bound, "arrival": F.min("arrival").over(depth_window)}
            )
            .selectExpr(
                "branch", "arrival", "chain", "explode(sequence(low, depth)) AS depth"
            )
            .join(
                hint_shuffle_join(side_nodes.select("chain", "depth", "node")),
                ["chain", "depth"],
            )
            .select("branch", "arrival", "node")
        )
        candidates = reachable.join(hint_shuffle_join(exit_edges), "node").where(
            "merged > arrival.base"
        )
        entries = materialize(
            entries.selectExpr(*entry_keys, "arrival", "false AS new")
            .union(candidates.selectExpr(*entry_keys, "arrival", "true"))
            .groupBy(*entry_keys)
            .agg(expr("min((arrival, new)) AS first"))
            .select(*entry_keys, "first.*")
        )
        if not entries.where("new").count():
            return reachable


def _compute_commit_positions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each commit with its chain position, repository head and `_LAYERS` values."""
    first_parents = edges.groupBy("node").agg(min_by("parent", "place").alias("up"))
    head_nodes = (
        nodes.groupBy("repo_id").agg(F.max("node").alias("node")).select("node")
    )
    forest = nodes.select("node").join(hint_shuffle_join(first_parents), "node", "left")
    chains = decompose_into_chains(forest, head_nodes)
    children = hint_shuffle_join(
        chains.dropna().selectExpr("up AS node", "chain", "node AS child")
    )
    chain_nodes = chains.join(
        hint_shuffle_join(nodes.select("node", "repo_id", "commit_sha", "used")), "node"
    )
    heads = chain_nodes.groupBy("repo_id").agg(
        expr("max(node) AS head"),
        expr("max_by(depth, node) AS head_depth"),
        expr("max_by(commit_sha, node) AS head_commit"),
    )
    chain_nodes = materialize(
        lookup_join(
            chain_nodes.join(children, ["node", "chain"], "left"), heads, ["repo_id"]
        )
        .withColumn("on_spine", expr("chain = head"))
        .drop("commit_sha")
    )

    initial_value_expr = f"coalesce(known, {UNREACHABLE_COST})"
    initial_forest = chain_nodes.selectExpr(_INITIAL_FOREST_EXPR).selectExpr(
        "node",
        "4 * up + node % 4 AS up",
        f"IF(up IS NULL, {initial_value_expr}, cost) AS cost",
        f"{initial_value_expr} AS value",
    )
    layer_aggs = [
        f"max(IF(layer = {n}, value, NULL)) AS {name}" for n, name in enumerate(_LAYERS)
    ]
    layer_values = (
        compute_shortest_paths(edges.selectExpr(_LAYERED_EDGES_EXPR), initial_forest)
        .selectExpr("node div 4 AS node", "node % 4 AS layer", "value")
        .groupBy("node")
        .agg(*map(expr, layer_aggs))
    )
    null_filled_cols = {
        "merged": expr(f"coalesce(merged, {UNREACHABLE_COST})"),
        "base": expr("coalesce(-minus_base, -1)"),
    }
    positions = chain_nodes.join(hint_shuffle_join(layer_values), "node", "left")
    return materialize(positions.withColumns(null_filled_cols))


def _with_behind_counts(
    used_commits: DataFrame,
    head_history: DataFrame,
    file_changes: DataFrame,
    side_ancestors: DataFrame,
) -> DataFrame:
    """Add `commits_behind` and `files_changed` to the used commits.

    A commit or file counts as missing for any base below the depth at which it is fully merged.
    If a branch fully includes it earlier, an offsetting delta cancels the count for that interval.
    """

    def build_interval_deltas(
        df: DataFrame, scope_col: str, measure: str, start: str, sign: int
    ) -> DataFrame:
        return df.selectExpr(
            f"'{scope_col}' AS scope",
            f"{scope_col} AS line",
            f"'{measure}' AS measure",
            f"stack(2, {start}, {sign}, merged, -1L, {-sign}) AS (base, depth, change)",
        )

    from_start = "-1L, -1L"
    from_arrival = "arrival.base, arrival.depth"
    partition_cols = ["scope", "line", "measure"]
    order_cols = ["base", "depth"]
    side_history = side_ancestors.join(hint_shuffle_join(head_history), "node")
    deltas = (
        build_interval_deltas(head_history, "repo_id", "commits", from_start, 1)
        .union(
            build_interval_deltas(
                file_changes.where("rank = 1"), "repo_id", "files", from_start, 1
            )
        )
        .union(
            build_interval_deltas(side_history, "branch", "commits", from_arrival, -1)
        )
        .union(
            build_interval_deltas(
                _compute_side_file_arrivals(side_ancestors, file_changes),
                "branch",
                "files",
                from_arrival,
                -1,
            )
        )
        .groupBy(*partition_cols, *order_cols)
        .agg(F.sum("change").alias("change"))
    )
    commit_cols = ["node", "repo_id", "head_commit", "steps"]
    query_points = used_commits.selectExpr(
        *commit_cols,
        *order_cols,
        "stack(2, 'repo_id', repo_id, 'branch', chain) AS (scope, line)",
    ).selectExpr("*", "0L AS change", "explode(array('commits', 'files')) AS measure")
    events = query_points.unionByName(deltas, allowMissingColumns=True)
    totals = with_running_total(
        events, partition_cols, [*order_cols, "node"], col("change"), "lacking"
    )
    return (
        totals.where("node IS NOT NULL")
        .groupBy(*commit_cols)
        .agg(
            expr("sum(IF(measure = 'commits', lacking, 0)) AS commits_behind"),
            expr("sum(IF(measure = 'files', lacking, 0)) AS files_changed"),
        )
    )


def _compute_side_file_arrivals(
    side_ancestors: DataFrame, file_changes: DataFrame
) -> DataFrame:
    """Compute the position (`arrival`) from which a branch includes every change to a file.

    Only covers files whose last merged change is on the branch's side chains. Changes outside
    those chains are included once the branch's base reaches the latest of them.
    """
    side_changes = side_ancestors.join(hint_shuffle_join(file_changes), "node")
    ranked = with_row_number(side_changes, ["branch", "file"], ["rank"], "own_rank")
    files = ranked.groupBy("branch", "repo_id", "file").agg(
        expr("count_if(rank = own_rank) + 1 AS rank"),
        expr("max(arrival) AS arrival"),
        expr("max(merged) AS merged"),
    )
    merge_points = file_changes.selectExpr(
        "repo_id", "file", "rank", "(merged base, -1L depth) AS other"
    )
    arrivals = files.where("rank > 1").join(
        hint_shuffle_join(merge_points), ["repo_id", "file", "rank"], "left"
    )
    return arrivals.withColumn("arrival", greatest("arrival", "other"))
