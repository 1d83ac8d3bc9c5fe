"""Status reports for jobs and their recent runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, desc_nulls_last, expr

from demoyard.functions.times import NOT_AVAILABLE, format_duration, format_millis
from demoyard.operators.latest import keep_top_n_by_key
from demoyard.runs.history import (
    FAILED_STATES,
    USED_COMMIT_EXPR,
    get_bundle_jobs,
    get_current_runs,
    latest_runs,
)
from demoyard.sources.output import JobOutput
from demoyard.sources.tables import read_table, read_tables

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def job_statuses(assets: DataFrame, polls: DataFrame) -> DataFrame:
    """Return each bundle job with the result, verdict, commit and task count of its latest run."""
    task_count_expr = "array_size(array_compact(tasks)) AS task_count"
    runs = latest_runs(
        polls, "life_cycle_state", "result_state", USED_COMMIT_EXPR, task_count_expr
    )
    return (
        get_bundle_jobs(assets)
        .join(runs, "job_id", "left")
        .selectExpr(
            "job_id",
            "demo_name",
            "run_id",
            """IF(run_id IS NULL, 'NO RUNS', coalesce(result_state, life_cycle_state, 'UNKNOWN'))
           AS result""",
            f"""CASE WHEN result_state = 'SUCCESS' THEN 'succeeded'
                 WHEN result_state IN {FAILED_STATES} THEN 'failed'
                 WHEN life_cycle_state = 'RUNNING' THEN 'running'
                 ELSE 'other' END AS verdict""",
            "used_commit",
            "zeroifnull(task_count) AS task_count",
        )
    )


def job_status_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    failed_only: bool = False,
) -> DataFrame:
    """List every bundle job, or only the failed ones, with the state of its latest run.

    Writes all jobs to `job_statuses`, and the total, succeeded, failed and running job counts to
    `job_status_totals`.
    """
    output = JobOutput(spark, output_dir)
    inputs = read_tables(spark, data_dir, "workspace_assets", "job_runs")
    statuses = output.publish("job_statuses", job_statuses(*inputs))
    count_exprs = [
        f"count_if(verdict = '{name}') AS {name}"
        for name in ("succeeded", "failed", "running")
    ]
    output.publish(
        "job_status_totals", statuses.selectExpr("count(*) AS jobs", *count_exprs)
    )
    return statuses.where("verdict = 'failed'") if failed_only else statuses


def job_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each workspace's jobs by the outcome of their latest run.

    `gate_passed` is true only if the latest run of every job in the workspace succeeded.
    """
    assets, polls = read_tables(spark, data_dir, "workspace_assets", "job_runs")
    return (
        assets.where("kind = 'job'")
        .selectExpr("asset_id AS job_id", "org_id")
        .join(latest_runs(polls, "life_cycle_state", "result_state"), "job_id", "left")
        .groupBy("org_id")
        .agg(
            expr("count(*) AS total_jobs"),
            expr("count_if(result_state = 'SUCCESS') AS succeeded"),
            expr(f"count_if(result_state IN {FAILED_STATES}) AS failed"),
            expr("count_if(life_cycle_state = 'RUNNING') AS running"),
            expr("count_if(run_id IS NULL) AS never_run"),
        )
        .selectExpr("*", "succeeded = total_jobs AS gate_passed")
    )


def recent_runs(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each job's latest `count` runs with formatted UTC timestamps and durations."""
    polls = read_table(spark, data_dir, "job_runs")
    runs = get_current_runs(polls, "end_time", "life_cycle_state", "result_state")
    latest_first = [desc_nulls_last("start_time"), desc("run_id")]
    return (
        keep_top_n_by_key(runs, ["job_id"], latest_first, count, "run_rank")
        .fillna(NOT_AVAILABLE, ["life_cycle_state", "result_state"])
        .select(
            "job_id",
            "run_rank",
            "run_id",
            "life_cycle_state",
            "result_state",
            format_millis("start_time").alias("started"),
            format_millis("end_time").alias("ended"),
            format_duration("start_time", "end_time").alias("duration"),
        )
    )


def run_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 run durations per job and across all jobs (null job_id).

    Quantiles use mergeable sketches, so a job's runs never have to be collected in one place.
    """
    quantiles = f"percentile_approx(ms, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS quantiles"
    return (
        get_current_runs(
            read_table(spark, data_dir, "job_runs"), "end_time", "life_cycle_state"
        )
        .where(
            "life_cycle_state = 'TERMINATED' AND start_time > 0 AND end_time >= start_time"
        )
        .selectExpr("job_id", "end_time - start_time AS ms")
        .rollup("job_id")
        .agg(
            *map(
                expr,
                [
                    "count(*) AS run_count",
                    "min(ms) AS min_ms",
                    "max(ms) AS max_ms",
                    quantiles,
                ],
            )
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50_ms",
            "quantiles[1] AS p90_ms",
            "quantiles[2] AS p99_ms",
        )
    )
