"""Release pipeline: select the bundled demos, check their test results and package them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import every, expr, lit, struct, to_json, transform

from demoyard.catalog.entries import get_bundled_demos
from demoyard.errors import RequiredJobFailed
from demoyard.functions.arrays import let
from demoyard.notebooks.pages import (
    commands,
    readable_pages,
    with_model,
    with_page_html,
)
from demoyard.operators.lookup import lookup_join
from demoyard.plans.stages import stage
from demoyard.release.packaging import (
    has_old_setup,
    package_pages,
    without_build_traces,
)
from demoyard.runs.history import get_test_job_per_demo, with_test_run
from demoyard.sources.output import JobOutput
from demoyard.sources.scratch import materialize
from demoyard.sources.tables import read_exports, read_table, read_tables

OUTCOMES = ("succeeded", "failed", "skipped")
SETTINGS_FILE = "settings.json"


def assess_demos(demos: DataFrame, assets: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Return each bundled demo with its test `outcome` and the outcome counts for its release."""
    outcome_expr = """
        CASE WHEN task_count = 0 THEN 'skipped'
             WHEN result_state = 'SUCCESS' THEN 'succeeded'
             ELSE 'failed' END AS outcome"""
    demo_outcomes = materialize(
        with_test_run(
            demos, get_test_job_per_demo(assets), job_runs, "result_state"
        ).selectExpr(
            "demo_name",
            "repo_id",
            outcome_expr,
            "job_id",
            "IF(task_count > 0, run_id, NULL) AS run_id",
        )
    )
    count_exprs = [
        expr(f"count_if(outcome = '{name}') AS release_{name}") for name in OUTCOMES
    ]
    return lookup_join(
        demo_outcomes, demo_outcomes.groupBy("repo_id").agg(*count_exprs), ["repo_id"]
    ).selectExpr(
        *demo_outcomes.columns,
        *[f"release_{name}" for name in OUTCOMES],
        "release_failed = 0 AS packaged",
    )


def select_release_pages(eligible_demos: DataFrame, exports: DataFrame) -> DataFrame:
    """Return the readable pages of the given demos, without their HTML.

    `eligible_demos` must include the test `run_id`. `rejected` flags pages that reference the
    legacy global setup.
    """
    demo_runs = eligible_demos.selectExpr(
        "demo_name", "explode(array_distinct(array(run_id, NULL))) run_id"
    )
    origin = struct("demo_name", "run_id")
    candidates = lookup_join(
        exports.withColumn("origin", origin),
        demo_runs.select(origin.alias("origin")),
        ["origin"],
        "left_semi",
    )
    cleaned_commands = transform(
        commands("model"), lambda text: without_build_traces(text)
    )
    page_columns = ["demo_name", "notebook_path", "run_id", "exported_at", "export_id"]
    return readable_pages(candidates).select(
        *page_columns, let(cleaned_commands, has_old_setup).alias("rejected")
    )


def bundle_files(demos: DataFrame, pages: DataFrame, exports: DataFrame) -> DataFrame:
    """Build each bundle's `file` and `content` rows from the output of `select_release_pages`.

    One export is selected per notebook, preferring those with test results and then the latest.
    Only that export is cleaned and encoded.
    """
    selected_exports = (
        pages.where("NOT rejected")
        .groupBy("demo_name", "notebook_path")
        .agg(expr("max((run_id, exported_at, export_id)).export_id AS export_id"))
    )
    exports_with_env = lookup_join(
        selected_exports, demos.select("demo_name", "env_version"), ["demo_name"]
    )
    page_files = package_pages(
        with_model(with_page_html(exports_with_env, exports))
    ).selectExpr("demo_name", "notebook_path || '.html' AS file", "html AS content")
    return page_files.union(
        demos.select("demo_name", lit(SETTINGS_FILE), to_json(struct("*")))
    )


def release_all_demos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Release each repository's demos together, provided none of their tests failed.

    Pages and settings are upserted into `bundles` by demo. A release with a failed test leaves its
    existing bundles unchanged, and `failed_demos` records the job and run to investigate.
    Pages that reference the legacy global setup are excluded and listed in `rejected_pages`.
    """
    output = JobOutput(spark, output_dir)
    with stage("gather"):
        catalog = read_table(spark, data_dir, "demo_catalog")
        demos = get_bundled_demos(catalog).select("demo_name", "repo_id", "task_count")
        if demos.isEmpty():
            raise RequiredJobFailed("no demo is marked to be bundled")
    with stage("assess"):
        demo_outcomes = assess_demos(
            demos, *read_tables(spark, data_dir, "workspace_assets", "job_runs")
        )
        failed_demos = demo_outcomes.where("outcome = 'failed'").select(
            "demo_name", "repo_id", "job_id", "run_id"
        )
        output.publish("failed_demos", failed_demos)
    with stage("package"):
        eligible_demos = demo_outcomes.where("packaged")
        pages = materialize(
            select_release_pages(eligible_demos, read_exports(spark, data_dir))
        )
        demos = catalog.join(eligible_demos, "demo_name", "left_semi")
        files = bundle_files(
            demos, pages, read_table(spark, data_dir, "notebook_exports")
        )
        output.table("bundles").upsert(files, ["demo_name"])
        rejected_pages = pages.where("rejected").select(
            "demo_name", "notebook_path", "export_id"
        )
        output.publish("rejected_pages", rejected_pages)
    page_counts = (
        pages.groupBy("demo_name", "notebook_path")
        .agg(every("rejected").alias("rejected"))
        .groupBy("demo_name")
        .agg(
            expr("count_if(NOT rejected) AS page_count"),
            expr("count_if(rejected) AS rejected_count"),
        )
    )
    return (
        demo_outcomes.drop("job_id")
        .join(page_counts, "demo_name", "left")
        .fillna(0, page_counts.columns[1:])
    )
