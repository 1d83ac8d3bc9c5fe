"""Build and schedule the job that tests each demo before it is packaged."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    concat,
    exists,
    explode,
    expr,
    format_string,
    inline_outer,
    isnotnull,
    lit,
    map_from_arrays,
    map_keys,
    nvl,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from demoyard.catalog.compute import (
    CLUSTER_DEFAULTS,
    NODE_TYPE_KEYS,
    default_settings,
    without_workers_if_single_node,
)
from demoyard.catalog.entries import get_bundled_demos, notebook_entries
from demoyard.functions.arrays import let
from demoyard.functions.json_values import json_object, json_string
from demoyard.functions.settings import (
    leaf,
    flatten_settings,
    merge_settings,
    unflatten_settings,
)
from demoyard.functions.text import escape_regex
from demoyard.install.assets import get_asset_table, upsert_assets
from demoyard.operators.projection import compute_once
from demoyard.runs.changes import (
    HISTORY_TABLES,
    attribute_commits_to_demos,
    with_commit_time,
)
from demoyard.runs.history import (
    JOB_PREFIX,
    USED_COMMIT_EXPR,
    get_test_job_per_demo,
    with_test_run,
)
from demoyard.sources.output import JobOutput
from demoyard.sources.tables import read_table, read_tables

# 'normal' reuses a successful run if the demo is unchanged; 'force' never does; 'skip' always does.
RUN_MODES = ("normal", "force", "skip")

TEST_USER = "tester@staff.example.test"
TEST_CLOUD = "AWS"
TEST_CLUSTER_KEY = "field_demo_test"

# Base test cluster settings, overridden by the shared defaults and then by the demo's settings.
TEST_CLUSTER = {
    "num_workers": 3,
    "data_security_mode": "NONE",
    "runtime_engine": "STANDARD",
}

# Matches the demo name placeholder in JSON string values, but not in object keys.
_NAME_PLACEHOLDER_PATTERN = r'\{\{DEMO_NAME\}\}(?!(?:[^"\\]|\\.)*+":)'

# Tests preserve the demo's data unless the notebook's parameters override `reset_all_data`.
_TASKS_EXPR = """
    transform(to_run, (entry, n) -> struct(
        n AS task_index,
        concat_ws('_', 'bundle', demo_name, n) AS task_key,
        demo_path || '/' || entry.path AS notebook_path,
        IF(n > 0 AND entry.depends_on_previous IS NOT FALSE,
           concat_ws('_', 'bundle', demo_name, n - 1), NULL) AS depends_on,
        IF(map_contains_key(entry.parameters, 'reset_all_data'),
           entry.parameters,
           map_concat(map('reset_all_data', 'false'), coalesce(entry.parameters, map())))
        AS parameters)) AS tasks"""


def build_desired_test_jobs(catalog: DataFrame) -> DataFrame:
    """Build the `tasks` array for each bundled demo that has notebooks to run."""
    demos = get_bundled_demos(catalog).where("task_count > 0")
    demos_with_notebooks = demos.withColumn("to_run", notebook_entries("pre_run"))
    return demos_with_notebooks.selectExpr("demo_name", "cluster_conf", _TASKS_EXPR)


def bundle_job_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the notebook tasks of each demo's test job with their dependencies and parameters."""
    parameter_pairs_expr = """
        transform(sort_array(map_keys(parameters)), k -> k || '=' || coalesce(parameters[k], ''))"""
    return (
        build_desired_test_jobs(read_table(spark, data_dir, "demo_catalog"))
        .select("demo_name", inline_outer("tasks"))
        .withColumn("parameters", array_join(expr(parameter_pairs_expr), ","))
    )


def _build_fixed_settings(values: Mapping[str, str | int]) -> Column:
    kinds = {str: "text", int: "other"}
    leaves = [
        leaf(lit([k]), lit(str(v)), kinds[type(v)], "test") for k, v in values.items()
    ]
    return array(*leaves)


def _adapt_settings_for_test_job(settings: Column) -> Column:
    """Drop settings specific to long-lived clusters and select the node types for `TEST_CLOUD`."""

    def adapt_setting(setting: Column) -> Column:
        path = setting["path"]
        cloud_path = array(path[0], lit(TEST_CLOUD))
        has_cloud_value = exists(
            settings, lambda x: F.slice(x["path"], 1, 2) == cloud_path
        )
        unnested = setting.withField(
            "path", F.filter(path, lambda _, index: index != 1)
        )
        cloud_setting = when(F.slice(path, 1, 2) == cloud_path, unnested)
        return when(
            path[0].isin(*NODE_TYPE_KEYS) & has_cloud_value, cloud_setting
        ).when(~path[0].isin("cluster_name", "idle_minutes"), setting)

    return array_compact(transform(settings, adapt_setting))


def _build_task_definition(task: Column) -> Column:
    raw = task["parameters"]
    keys = sort_array(map_keys(raw))
    parameters = map_from_arrays(keys, transform(keys, lambda k: nvl(raw[k], lit(""))))
    notebook_task = struct(
        parameters.alias("base_parameters"),
        task["notebook_path"].alias("notebook_path"),
        lit("GIT").alias("source"),
    )
    dependencies = array(struct(task["depends_on"].alias("task_key")))
    return struct(
        when(isnotnull(task["depends_on"]), dependencies).alias("depends_on"),
        lit(TEST_CLUSTER_KEY).alias("job_cluster_key"),
        notebook_task.alias("notebook_task"),
        task["task_key"].alias("task_key"),
        lit(0).alias("timeout_seconds"),
    )


def bundle_job_definitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    user: str = TEST_USER,
) -> DataFrame:
    """Write each demo's full test job definition (cluster, user and tasks) as JSON.

    The demo's cluster settings override the defaults. The cluster targets the test cloud and is
    assigned to `user`. JSON keys are sorted. Definitions are upserted into `test_jobs` by demo name.
    """
    catalog, files = read_tables(spark, data_dir, "demo_catalog", "stored_files")
    jobs = build_desired_test_jobs(catalog).withColumn(
        "shared", default_settings(files, CLUSTER_DEFAULTS)
    )
    jobs = compute_once(
        jobs,
        defaults=merge_settings(_build_fixed_settings(TEST_CLUSTER), "shared"),
        own=flatten_settings("cluster_conf", "demo"),
    )
    merged = let(
        let(merge_settings("defaults", "own"), without_workers_if_single_node),
        _adapt_settings_for_test_job,
    )
    template = unflatten_settings(
        merge_settings("merged", _build_fixed_settings({"single_user_name": user}))
    )
    json_name = regexp_extract(json_string("demo_name"), '(?s)"(.*)"', 1)
    cluster = json_object(
        job_cluster_key=json_string(lit(TEST_CLUSTER_KEY)),
        new_cluster=regexp_replace(
            template, _NAME_PLACEHOLDER_PATTERN, escape_regex(json_name)
        ),
    )
    definition = json_object(
        format=lit('"MULTI_TASK"'),
        job_clusters=format_string("[%s]", cluster),
        max_concurrent_runs=lit("1"),
        name=json_string(concat(lit(JOB_PREFIX), "demo_name")),
        run_as=json_object(user_name=json_string(lit(user))),
        tasks=to_json(
            transform("tasks", _build_task_definition), {"ignoreNullFields": "true"}
        ),
        timeout_seconds=lit("0"),
    )
    job_definitions = compute_once(jobs, merged=merged).select(
        "demo_name", definition.alias("definition")
    )
    return (
        JobOutput(spark, output_dir)
        .table("test_jobs")
        .upsert(job_definitions, ["demo_name"])
    )


def bundle_job_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each demo's test job by name, and return all jobs with the action taken on each.

    The stored `jobs` table is initialized with the jobs from all workspaces.
    """
    catalog, assets = read_tables(spark, data_dir, "demo_catalog", "workspace_assets")
    jobs_table = get_asset_table(
        JobOutput(spark, output_dir), "jobs", assets.where("kind = 'job'")
    )
    existing_jobs = jobs_table.read()
    desired_jobs = build_desired_test_jobs(catalog).selectExpr(
        "'job' AS kind",
        f"'{JOB_PREFIX}' || demo_name AS asset_name",
        "to_json(struct(struct(asset_name AS name, tasks) AS settings)) AS definition",
        "size(tasks) AS task_count",
    )
    upserted = upsert_assets(jobs_table, desired_jobs, ["kind", "asset_name"])
    job_cols = ["asset_id AS job_id", "asset_name AS job_name"]
    unchanged = existing_jobs.selectExpr(*job_cols).subtract(
        upserted.selectExpr(*job_cols)
    )
    return upserted.selectExpr(*job_cols, "action", "task_count").union(
        unchanged.selectExpr("*", "'keep'", "NULL")
    )


def run_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide, per demo and run mode, whether to run the test or reuse a successful latest run.

    `cancel_first` is true if the latest run is still active and must be canceled before a new run.
    """
    catalog, assets, polls, commits = read_tables(spark, data_dir, *HISTORY_TABLES)
    demos = get_bundled_demos(catalog).select(
        "demo_name", "demo_path", "repo_id", "task_count"
    )
    last_changes = (
        attribute_commits_to_demos(demos, commits)
        .groupBy("demo_name")
        .agg(F.max("committed_at").alias("changed_at"))
    )
    demo_runs = with_test_run(
        demos,
        get_test_job_per_demo(assets),
        polls,
        "life_cycle_state <=> 'TERMINATED' AS ended",
        "result_state",
        USED_COMMIT_EXPR,
    )
    is_unchanged = "committed_at >= coalesce(changed_at, committed_at)"
    decision_expr = f"""
        CASE WHEN task_count = 0 THEN 'none'
             WHEN ended AND result_state = 'SUCCESS'
                  AND (run_mode = 'skip' OR run_mode = 'normal' AND {is_unchanged}) THEN 'reuse'
             ELSE 'run' END"""
    return (
        with_commit_time(demo_runs, commits)
        .join(last_changes, "demo_name", "left")
        .withColumn("run_mode", explode(lit(list(RUN_MODES))))
        .withColumn("decision", expr(decision_expr))
        .selectExpr(
            "demo_name",
            "run_mode",
            "decision",
            "IF(decision = 'reuse', run_id, NULL) AS reused_run_id",
            "decision = 'run' AND ended IS FALSE AS cancel_first",
        )
    )
