"""Attribute commits to the demos they changed and relate them to test runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from demoyard.operators.lookup import lookup_join
from demoyard.operators.matching import prefix_join
from demoyard.operators.running import with_row_number, with_running_total
from demoyard.runs.history import (
    BUNDLE_JOB_PREFIXES,
    FINISHED_STATES,
    USED_COMMIT_EXPR,
    get_current_runs,
    get_test_job_per_demo,
    with_test_run,
)
from demoyard.sources.scratch import materialize
from demoyard.sources.tables import read_tables

HISTORY_TABLES = ("demo_catalog", "workspace_assets", "job_runs", "repo_commits")


def attribute_commits_to_demos(catalog: DataFrame, commits: DataFrame) -> DataFrame:
    """Return one row per demo and commit in its repository that changed a file under its path.

    The path is matched as a string prefix, so a sibling folder with a longer name also matches.
    This errs on the side of rerunning a test. `inside_count` excludes such files.
    """
    files = commits.selectExpr(
        "repo_id",
        "commit_sha",
        "committed_at",
        "explode(array_distinct(changed_files)) AS file",
    )
    demos = catalog.select("repo_id", "demo_path", "demo_name")
    return (
        prefix_join(files, "file", demos, "demo_path", ["repo_id"])
        .groupBy("demo_name", "commit_sha", "committed_at")
        .agg(
            expr("count(*) AS file_count"),
            expr("count_if(startswith(file, demo_path || '/')) AS inside_count"),
        )
    )


def with_commit_time(df: DataFrame, commits: DataFrame) -> DataFrame:
    """Add `committed_at` for each `used_commit`, or null if it is not in the row's repository."""
    commit_times = commits.selectExpr(
        "repo_id", "commit_sha AS used_commit", "committed_at"
    )
    return lookup_join(df, commit_times, ["repo_id", "used_commit"])


def changed_demos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changed files per demo and commit. An unchanged demo gets one row with zero counts."""
    catalog, commits = read_tables(spark, data_dir, "demo_catalog", "repo_commits")
    changes = materialize(attribute_commits_to_demos(catalog, commits))
    changed_names = changes.select("demo_name").distinct()
    unchanged_names = catalog.select("demo_name").join(
        changed_names, "demo_name", "left_anti"
    )
    return changes.unionByName(unchanged_names, allowMissingColumns=True).fillna(0)


def jobs_up_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each demo's latest test run used its repository's latest commit."""
    catalog, assets, polls, commits = read_tables(spark, data_dir, *HISTORY_TABLES)
    heads = commits.groupBy("repo_id").agg(
        expr("max((committed_at, commit_sha)).commit_sha AS head_commit")
    )
    demos = lookup_join(catalog.select("demo_name", "repo_id"), heads, ["repo_id"])
    jobs = get_test_job_per_demo(assets, BUNDLE_JOB_PREFIXES)
    return with_test_run(demos, jobs, polls, USED_COMMIT_EXPR).selectExpr(
        "demo_name",
        "job_id",
        "used_commit",
        "head_commit",
        "(used_commit = head_commit) IS TRUE AS up_to_date",
    )


def breaks(polls: DataFrame) -> DataFrame:
    """Return regressions: failed runs where the job's previous finished run succeeded."""
    finished_runs = get_current_runs(polls, "result_state", USED_COMMIT_EXPR).where(
        f"result_state IN {FINISHED_STATES}"
    )
    is_success = "result_state = 'SUCCESS'"
    # Add 1 to a successful run's row number so it groups with the next run only if that run failed.
    return (
        with_row_number(finished_runs, ["job_id"], ["start_time", "run_id"], "place")
        .groupBy("job_id", expr(f"place + int({is_success}) AS place"))
        .agg(
            expr(f"max(run_id) FILTER (WHERE NOT {is_success}) AS run_id"),
            expr(f"max(run_id) FILTER (WHERE {is_success}) AS previous_run_id"),
            expr(f"max(used_commit) FILTER (WHERE {is_success}) AS good_commit"),
            expr(f"max(used_commit) FILTER (WHERE NOT {is_success}) AS bad_commit"),
        )
        .dropna(subset=["run_id", "previous_run_id"])
    )


def breaking_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each demo's test regressions and the commits to the demo that may have caused them.

    An active demo has many regressions and many commits, so a range join is avoided. Instead, each
    regression's endpoints are sorted into the demo's commit timeline; the running commit count at
    the two endpoints gives the number of suspect commits and the position of the first one.
    """
    catalog, assets, polls, commits = read_tables(spark, data_dir, *HISTORY_TABLES)
    regression_keys = [
        "demo_name",
        "run_id",
        "previous_run_id",
        "good_commit",
        "bad_commit",
    ]
    demo_jobs = catalog.select("demo_name", "repo_id").join(
        get_test_job_per_demo(assets), "demo_name"
    )
    endpoints = lookup_join(breaks(polls), demo_jobs, ["job_id"], "inner").selectExpr(
        *regression_keys,
        "repo_id",
        "stack(2, 'good', good_commit, 'bad', bad_commit) AS (end, used_commit)",
    )
    timeline = with_commit_time(endpoints, commits).unionByName(
        attribute_commits_to_demos(catalog, commits).select(
            "demo_name", "commit_sha", "committed_at"
        ),
        allowMissingColumns=True,
    )
    order_cols = ["committed_at", "end", "commit_sha", "run_id"]
    timeline = materialize(
        with_running_total(
            timeline, ["demo_name"], order_cols, expr("int(end IS NULL)"), "seen"
        )
    )
    suspect_ranges = (
        timeline.where("end IS NOT NULL")
        .groupBy(*regression_keys)
        .agg(
            expr(
                "max(IF(end = 'good' AND committed_at IS NOT NULL, seen, NULL)) AS good"
            ),
            expr(
                "max(IF(end = 'bad' AND committed_at IS NOT NULL, seen, NULL)) AS bad"
            ),
        )
        .selectExpr(
            *regression_keys,
            "IF(bad < good, 0, bad - good) AS suspect_count",
            "IF(bad > good, good + 1, NULL) AS seen",
        )
    )
    commits_by_position = timeline.where("end IS NULL").selectExpr(
        "demo_name", "seen", "commit_sha AS first_suspect"
    )
    return lookup_join(suspect_ranges, commits_by_position, ["demo_name", "seen"]).drop(
        "seen"
    )
