"""Deduplicate polls into runs, and map demos to their test jobs.

`job_runs` has one row per poll of a run. Callers pass the columns they need as SQL expressions,
which are evaluated before the shuffle so that task arrays rarely need to be shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, concat, lit

from demoyard.functions.text import after_prefix
from demoyard.operators.latest import keep_max_by_key, keep_min_by_key

# A test job's name is one of these prefixes followed by the demo name. New jobs use the
# first prefix.
JOB_PREFIX = "field-demos_"
BUNDLE_JOB_PREFIXES = (JOB_PREFIX, "field-bundle_")

# Result states that count as a failure, and those in which a run or task has passed or failed.
FAILED_STATES = ("FAILED", "TIMEDOUT", "CANCELED")
FINISHED_STATES = ("SUCCESS", *FAILED_STATES)

# Tasks in one run may report different commits; use the lexicographic maximum for the run.
USED_COMMIT_EXPR = "nullif(array_max(tasks.used_commit), '') AS used_commit"


def get_current_runs(polls: DataFrame, *exprs: str) -> DataFrame:
    """Return run_id, poll_id, job_id, start_time and `exprs` from each run's latest poll."""
    projected = polls.selectExpr("run_id", "poll_id", "job_id", "start_time", *exprs)
    return keep_max_by_key(projected, ["run_id"], ["poll_id"])


def get_latest_run_per_job(runs: DataFrame) -> DataFrame:
    """Return each job's latest run by start_time. Nulls count as earliest; run_id breaks ties."""
    return keep_max_by_key(runs, ["job_id"], ["start_time", "run_id"])


def latest_runs(polls: DataFrame, *exprs: str) -> DataFrame:
    """Return job_id, run_id and `exprs` from the latest poll of each job's latest run."""
    return get_latest_run_per_job(get_current_runs(polls, *exprs)).drop(
        "poll_id", "start_time"
    )


def get_bundle_jobs(
    assets: DataFrame, prefixes: Sequence[str] = BUNDLE_JOB_PREFIXES
) -> DataFrame:
    """Return job_id, demo_name and job_name for the demo test jobs in all workspaces."""
    jobs = assets.where("kind = 'job'").select(
        col("asset_id").alias("job_id"),
        after_prefix("asset_name", prefixes).alias("demo_name"),
        col("asset_name").alias("job_name"),
    )
    return jobs.where("demo_name <> ''")


def get_test_job_per_demo(
    assets: DataFrame, prefixes: Sequence[str] = (JOB_PREFIX,)
) -> DataFrame:
    """Select one test job per demo, preferring earlier `prefixes`, then the lowest job_id."""
    candidate_names = array(*[concat(lit(prefix), "demo_name") for prefix in prefixes])
    ranked = get_bundle_jobs(assets, prefixes).withColumn(
        "rank", array_position(candidate_names, col("job_name"))
    )
    return keep_min_by_key(
        ranked.drop("job_name"), ["demo_name"], ["rank", "job_id"]
    ).drop("rank")


def with_test_run(
    demos: DataFrame, jobs: DataFrame, polls: DataFrame, *exprs: str
) -> DataFrame:
    """Add each demo's job_id from `jobs`, plus run_id and `exprs` from that job's latest run."""
    return demos.join(
        jobs.join(latest_runs(polls, *exprs), "job_id", "left"), "demo_name", "left"
    )
