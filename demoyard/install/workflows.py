"""Set up the jobs and dataflows for each install."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, expr, posexplode, replace

from demoyard.catalog.entries import INIT_JOB, workflow_tasks, workflows
from demoyard.errors import RequiredJobFailed
from demoyard.functions import ColumnOrName
from demoyard.functions.arrays import entries
from demoyard.functions.json_values import parse_strict, value_at
from demoyard.functions.text import concat_parts, replace_each
from demoyard.install.assets import get_asset_table, upsert_assets
from demoyard.install.context import (
    DEMO_FOLDER,
    ON_CURRENT_CLUSTER,
    asset_name,
    join_installs,
)
from demoyard.operators.latest import keep_max_by_key
from demoyard.operators.lookup import lookup_join
from demoyard.plans.concurrency import run_concurrently
from demoyard.runs.history import latest_runs
from demoyard.sources.output import JobOutput
from demoyard.sources.tables import read_tables

RUNS_ON = f"""
    CASE WHEN serverless THEN 'serverless'
         WHEN {ON_CURRENT_CLUSTER} THEN 'current_cluster'
         ELSE 'job_cluster' END"""

MAX_REPORTED_ERRORS = 10


def with_dataflow_uids(text: ColumnOrName) -> Column:
    """Replace dataflow placeholders in `text` with the uids of the install's dataflows."""

    def replace_placeholder(acc: Column, flow: Column) -> Column:
        return replace(
            acc, concat_parts("{{DYNAMIC_SDP_ID_", flow["id"], "}}"), flow["uid"]
        )

    flows = "filter(created, c -> c.kind = 'dataflow' AND c.id IS NOT NULL AND c.uid IS NOT NULL)"
    return aggregate(entries(expr(flows)), text, replace_placeholder)


def install_workflow_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every workflow task's notebook path, dataflow ID and compute type for each install."""
    installs, catalog = read_tables(spark, data_dir, "installs", "demo_catalog")
    tasks = workflow_tasks(catalog).select(
        "demo_name",
        "workflow_index",
        "task_index",
        value_at("task", "$.task_key").alias("task_key"),
        value_at("task", "$.notebook_task.notebook_path").alias("path"),
        value_at("task", "$.dataflow_id").alias("dataflow"),
    )
    return join_installs(installs, tasks).select(
        "install_id",
        "workflow_index",
        "task_index",
        "task_key",
        replace_each("path", [("{{DEMO_FOLDER}}", expr(DEMO_FOLDER))]).alias(
            "notebook_path"
        ),
        with_dataflow_uids("dataflow").alias("dataflow_id"),
        expr(RUNS_ON).alias("runs_on"),
    )


def declared_assets(catalog: DataFrame) -> DataFrame:
    """Return the jobs and dataflows that demos declare. `name` is a template, null if unreadable."""
    jobs = workflows(catalog).selectExpr(
        "demo_name",
        "'job' AS kind",
        "workflow_index AS entry_index",
        "workflow.id AS entry_id",
        "try_variant_get(settings, '$.name', 'string') AS name",
        "workflow.start_on_install AS start_now",
        "workflow.definition",
    )
    flows = catalog.select(
        "demo_name", posexplode(entries("dataflows")).alias("place", "flow")
    )
    flows = flows.selectExpr(
        "demo_name",
        "'dataflow'",
        "place",
        "flow.id",
        "flow.name",
        "flow.run_after_creation",
        "to_json(flow)",
    )
    start_now = expr(f"(start_now OR entry_id = '{INIT_JOB}') IS TRUE")
    return jobs.union(flows).withColumn("start_now", start_now)


def install_workflow_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each install's jobs and dataflows by name, and flag the ones to start.

    When several installs target the same asset, the latest wins. Upserts into `assets`, which is
    initialized from the workspace assets, and writes entries without a readable name to
    `unreadable_entries`.
    """
    installs, catalog, assets = read_tables(
        spark, data_dir, "installs", "demo_catalog", "workspace_assets"
    )
    declared = declared_assets(catalog)
    merge_keys = ["org_id", "kind", "asset_name"]
    updates = join_installs(installs, declared.where("name IS NOT NULL")).select(
        "org_id",
        "kind",
        asset_name("name").alias("asset_name"),
        "install_id",
        "entry_index",
        "entry_id",
        "start_now",
        asset_name("definition").alias("definition"),
    )
    latest_updates = keep_max_by_key(updates, merge_keys, ["install_id", "entry_index"])
    output = JobOutput(spark, output_dir)
    unreadable = declared.where("name IS NULL").drop("name", "start_now")
    merged, _ = run_concurrently(
        spark,
        [
            lambda: upsert_assets(
                get_asset_table(output, "assets", assets), latest_updates, merge_keys
            ),
            lambda: output.publish("unreadable_entries", unreadable),
        ],
    )
    return merged.drop("entry_index", "definition")


def install_status_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each install's setup job exists and that its latest run succeeded."""
    installs, catalog, assets, polls = read_tables(
        spark, data_dir, "installs", "demo_catalog", "workspace_assets", "job_runs"
    )
    definition = expr(
        f"get(filter(workflows, entry -> entry.id = '{INIT_JOB}'), 0).definition"
    )
    job_names = catalog.select(
        "demo_name", value_at(parse_strict(definition), "$.settings.name").alias("name")
    )
    expected_jobs = join_installs(installs, job_names).select(
        "install_id", "org_id", asset_name("name").alias("job_name")
    )
    existing_jobs = (
        assets.where("kind = 'job'")
        .groupBy("org_id", col("asset_name").alias("job_name"))
        .agg(expr("min(asset_id) AS job_id"))
        .join(latest_runs(polls, "life_cycle_state", "result_state"), "job_id", "left")
    )
    return lookup_join(expected_jobs, existing_jobs, ["org_id", "job_name"]).selectExpr(
        "install_id",
        "job_name",
        "job_id",
        "run_id",
        """CASE WHEN job_name IS NULL THEN 'no_init_job'
                WHEN job_id IS NULL THEN 'job_missing'
                WHEN run_id IS NULL THEN 'no_runs'
                WHEN life_cycle_state IN ('PENDING', 'RUNNING') THEN 'running'
                WHEN result_state = 'SUCCESS' THEN 'ok'
                ELSE 'failed' END AS status""",
    )


def require_successful_setup(statuses: DataFrame) -> None:
    """Raise `RequiredJobFailed` if any given install has a setup job that has not succeeded."""
    failures = statuses.where("status NOT IN ('ok', 'no_init_job')").orderBy(
        "install_id"
    )
    error_lines = [
        f"install {row.install_id}: {row.status}, "
        f"job {row.job_name!r} ({row.job_id}), run {row.run_id}"
        for row in failures.take(MAX_REPORTED_ERRORS)
    ]
    if error_lines:
        header = (
            f"set-up is not complete for {failures.count()} installs; the first are"
        )
        raise RequiredJobFailed("\n".join([header, *error_lines]))
