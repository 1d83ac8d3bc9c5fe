"""Per-demo health metrics for maintainers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from demoyard.operators.lookup import lookup_join
from demoyard.runs.history import FINISHED_STATES, get_bundle_jobs, get_current_runs
from demoyard.sources.tables import read_table, read_tables
from demoyard.usage.counts import distinct_views


def _test_run_stats(assets: DataFrame, polls: DataFrame) -> DataFrame:
    job_stats = (
        get_current_runs(polls, "result_state")
        .where(f"result_state IN {FINISHED_STATES}")
        .groupBy("job_id")
        .agg(
            expr("count(*) AS runs"),
            expr("count_if(result_state = 'SUCCESS') AS passed"),
        )
    )
    return (
        get_bundle_jobs(assets)
        .join(job_stats, "job_id")
        .groupBy("demo_name")
        .agg(
            expr("sum(runs) AS finished_runs"),
            expr("sum(passed) / sum(runs) AS success_rate"),
        )
    )


def _fix_attempt_counts(events: DataFrame) -> DataFrame:
    attempts = events.where("kind = 'fix_attempt'")
    return attempts.groupBy("demo_name").agg(
        expr("count(DISTINCT event_id) AS fix_attempts")
    )


def _install_counts(catalog: DataFrame, installs: DataFrame) -> DataFrame:
    names_expr = "array_union(array(demo_name), coalesce(former_names, array()))"
    aliases = catalog.selectExpr("demo_name", f"explode({names_expr}) AS typed")
    counts_by_name = installs.groupBy(col("demo_name").alias("typed")).count()
    return (
        lookup_join(aliases, counts_by_name, ["typed"], "inner")
        .groupBy("demo_name")
        .agg(expr("sum(count) AS install_count"))
    )


def _view_counts(hits: DataFrame) -> DataFrame:
    return (
        distinct_views(hits, "demo_name")
        .groupBy("demo_name")
        .agg(expr("count(*) AS view_count"))
    )


def demo_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each demo's test results, fix attempts, installs (including former names) and views.

    Each source is first aggregated to one row per demo, so popular demos do not skew the joins.
    """
    catalog = read_table(spark, data_dir, "demo_catalog")
    health = catalog.select("demo_name", "category")
    for metrics in (
        _test_run_stats(*read_tables(spark, data_dir, "workspace_assets", "job_runs")),
        _fix_attempt_counts(read_table(spark, data_dir, "release_events")),
        _install_counts(catalog, read_table(spark, data_dir, "installs")),
        _view_counts(read_table(spark, data_dir, "usage_hits")),
    ):
        health = health.join(metrics, "demo_name", "left")
    return health.fillna(
        0, ["finished_runs", "fix_attempts", "install_count", "view_count"]
    )
