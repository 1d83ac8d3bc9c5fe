"""Diagnose run failures and plan repairs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    get,
    inline,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from demoyard.functions.text import truncate
from demoyard.notebooks.errors import extract_page_errors
from demoyard.notebooks.pages import with_model, with_page_html
from demoyard.operators.projection import compute_once
from demoyard.runs.history import (
    FAILED_STATES,
    FINISHED_STATES,
    get_bundle_jobs,
    get_current_runs,
    latest_runs,
)
from demoyard.sources.output import JobOutput
from demoyard.sources.tables import read_table, read_tables

MAX_TRACE_CHARS = 2000


def failed_tasks(assets: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the failed tasks of each bundle job's latest run, with their index in the run."""
    failures_expr = f"""
        filter(transform(array_compact(tasks), (task, task_index) -> struct(task_index, task)),
               entry -> entry.task.result_state IN {FAILED_STATES}) AS failures"""
    return (
        get_bundle_jobs(assets)
        .join(latest_runs(polls, failures_expr), "job_id")
        .select("job_id", "demo_name", "run_id", inline("failures"))
        .selectExpr(
            "* EXCEPT (task)",
            "task.task_key",
            "task.notebook_path",
            "task.error",
            "task.error_trace",
        )
    )


def explain_failures(failures: DataFrame, exports: DataFrame) -> DataFrame:
    """Add each failed task's API error, falling back to the first error in its latest export.

    Pages are joined by ID, so only those of failed tasks are decoded.
    """
    join_keys = ["run_id", "task_key"]
    latest_exports = exports.groupBy(*join_keys).agg(
        F.max("export_id").alias("export_id")
    )
    pages = with_model(
        with_page_html(failures.join(latest_exports, join_keys, "left"), exports)
    )
    source_expr = """
        CASE WHEN error <> '' OR error_trace <> '' THEN 'api'
             WHEN size(cell_errors) > 0 THEN 'notebook'
             ELSE 'none' END"""
    trace = expr("IF(error_source = 'api', error_trace, first.error_trace)")
    return (
        compute_once(pages, cell_errors=coalesce(extract_page_errors("model"), array()))
        .withColumns(
            {"error_source": expr(source_expr), "first": get("cell_errors", 0)}
        )
        .select(
            *failures.drop("error", "error_trace").columns,
            "error_source",
            expr(
                """IF(error_source = 'api', error, first.error_name || ': ' || first.error_message)
                   AS error_message"""
            ),
            truncate(trace, MAX_TRACE_CHARS, "\n... (truncated)").alias("error_trace"),
            "cell_errors",
        )
    )


def failure_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report error details for every failed task in the bundle jobs' latest runs.

    Writes `failure_report` as one JSON line per job, nesting the failed tasks of its latest run
    and all their cell errors. An unreadable page yields no cell errors.
    """
    assets, polls, exports = read_tables(
        spark, data_dir, "workspace_assets", "job_runs", "notebook_exports"
    )
    errors = explain_failures(failed_tasks(assets, polls), exports)
    job_cols = ["job_id", "demo_name", "run_id"]
    task = struct(*errors.drop(*job_cols).columns)
    per_job = errors.groupBy(*job_cols).agg(
        sort_array(collect_list(task)).alias("failed_tasks")
    )
    report = (
        JobOutput(spark, output_dir).table("failure_report", "json").replace(per_job)
    )
    return report.select(*job_cols, inline("failed_tasks")).drop("cell_errors")


def repair_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which tasks to rerun to repair each bundle job's latest run, if it has terminated.

    Tasks that were only blocked by an upstream task are omitted, since the repair runs them anyway.
    """
    assets, polls = read_tables(spark, data_dir, "workspace_assets", "job_runs")
    failed_keys_expr = f"""
        sort_array(array_distinct(array_compact(
            filter(tasks, t -> t.result_state IN {FAILED_STATES}).task_key))) AS failed_keys"""
    action_expr = """
        CASE WHEN run_id IS NULL THEN 'no_runs'
             WHEN life_cycle_state IS DISTINCT FROM 'TERMINATED' THEN 'not_terminated'
             WHEN result_state = 'SUCCESS' THEN 'already_succeeded'
             WHEN size(failed_keys) > 0 THEN 'repair'
             ELSE 'nothing_to_repair' END"""
    return (
        get_bundle_jobs(assets)
        .join(
            latest_runs(polls, "life_cycle_state", "result_state", failed_keys_expr),
            "job_id",
            "left",
        )
        .withColumn("action", expr(action_expr))
        .selectExpr(
            "job_id",
            "demo_name",
            "run_id",
            "action",
            "IF(action = 'repair', array_join(failed_keys, ','), NULL) AS rerun_tasks",
        )
    )


def flaky_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's failure rate and count the commits on which it both passed and failed.

    Each retry counts as a separate attempt. A task with mixed results on the same commit is flaky
    rather than broken.
    """
    attempts_expr = f"""
        transform(
            filter(tasks, t -> t.task_key IS NOT NULL AND t.result_state IN {FINISHED_STATES}),
            t -> struct(t.task_key, t.used_commit, t.result_state <> 'SUCCESS' AS failed))
        AS attempts"""
    return (
        get_current_runs(read_table(spark, data_dir, "job_runs"), attempts_expr)
        .select("job_id", inline("attempts"))
        .groupBy("job_id", "task_key", "used_commit")
        .agg(expr("count(*) AS tried"), expr("count_if(failed) AS failed"))
        .groupBy("job_id", "task_key")
        .agg(
            expr("sum(tried) AS attempts"),
            expr("sum(failed) AS failures"),
            expr("sum(failed) / sum(tried) AS failure_rate"),
            expr(
                "count_if(used_commit <> '' AND failed > 0 AND failed < tried) AS flaky_commits"
            ),
        )
    )


def _find_downstream_tasks(graph: Column, start_key: Column) -> Column:
    """Search breadth-first from `start_key`; element i lists the task keys i steps downstream."""

    def expand_frontier(acc: Column, _: Column) -> Column:
        frontier = element_at(acc["rings"], -1)

        def depends_on_frontier(task: Column) -> Column:
            return arrays_overlap(task["depends_on"], frontier).eqNullSafe(True)

        next_level = F.filter(acc["rest"], depends_on_frontier)["task_key"]
        next_state = struct(
            array_append(acc["rings"], next_level).alias("rings"),
            F.filter(acc["rest"], lambda task: ~depends_on_frontier(task)).alias(
                "rest"
            ),
        )
        return when(size(frontier) > 0, next_state).otherwise(acc)

    unvisited = F.filter(graph, lambda task: task["task_key"] != start_key)
    initial_state = struct(
        array(array(start_key)).alias("rings"), unvisited.alias("rest")
    )
    return aggregate(graph, initial_state, expand_frontier)["rings"]


def blocked_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the downstream tasks blocked by each failed task in a run.

    A run's dependency graph is stored in a single row, so it is traversed within that row, once
    per failed task.
    """
    reversed_tasks_expr = f"""
        reverse(transform(
            filter(tasks, t -> t.task_key IS NOT NULL),
            t -> struct(t.task_key, t.depends_on, t.result_state IN {FAILED_STATES} AS failed)))
        AS last_first"""
    runs = get_current_runs(
        read_table(spark, data_dir, "job_runs"), reversed_tasks_expr
    )
    runs = compute_once(
        runs.where("array_contains(last_first.failed, true)"),
        keys=col("last_first.task_key"),
    )
    deduped_tasks = expr(
        "filter(last_first, (t, n) -> array_position(keys, t.task_key) = n + 1)"
    )
    levels = posexplode(_find_downstream_tasks(col("graph"), col("blocker"))).alias(
        "distance", "ring"
    )
    return (
        compute_once(runs, graph=deduped_tasks)
        .selectExpr(
            "run_id",
            "graph",
            "explode(filter(graph, t -> t.failed).task_key) AS blocker",
        )
        .select("run_id", "blocker", levels)
        .where("distance > 0")
        .withColumn("task_key", explode("ring"))
        .groupBy("run_id", "task_key")
        .agg(
            expr("int(count(*)) AS blocker_count"),
            expr("min(distance) AS distance"),
            expr("min((distance, blocker)).blocker AS nearest_blocker"),
        )
    )
