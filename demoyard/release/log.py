"""Process the release event log: statuses, fix attempts and fix results.

Events are ordered by event time and ID, so results do not depend on arrival order. Rows with the
same `event_id` are duplicates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from demoyard.operators.lookup import lookup_join
from demoyard.operators.running import with_row_number, with_running_total
from demoyard.operators.sizing import materialize_if_large
from demoyard.sources.output import JobOutput
from demoyard.sources.tables import read_table

RELEASE_DEMO_KEYS = ("repo_id", "release_id", "demo_name")
MAX_ERROR_CHARS = 50


def extract_partial_states(events: DataFrame) -> DataFrame:
    """Map each event to a partial demo state that can be merged in any order."""
    is_status = "kind = 'status' AND status IS NOT NULL"
    return events.selectExpr(
        *RELEASE_DEMO_KEYS,
        "IF(kind = 'fix_attempt', event_id, NULL) AS attempt_id",
        f"IF({is_status}, struct(event_ts, event_id, status), NULL) AS last_status",
        f"""IF({is_status} AND error_summary IS NOT NULL,
               struct(event_ts, event_id, error_summary), NULL) AS last_error""",
        f"IF({is_status} AND status = 'running', event_ts, NULL) AS started_at",
        f"IF({is_status} AND status IN ('success', 'failed'), event_ts, NULL) AS completed_at",
    )


def _merged() -> list[Column]:
    agg_funcs = {
        "last_status": F.max,
        "last_error": F.max,
        "started_at": F.min,
        "completed_at": F.max,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def merge_partial_states(partial_states: DataFrame) -> DataFrame:
    """Merge partial states into one row per demo and one per fix attempt, ignoring duplicates."""
    return partial_states.groupBy(*RELEASE_DEMO_KEYS, "attempt_id").agg(*_merged())


def compute_release_states(partial_states: DataFrame) -> DataFrame:
    """Compute each demo's state per release. Fix attempts must already be deduplicated."""
    return (
        partial_states.groupBy(*RELEASE_DEMO_KEYS)
        .agg(*_merged(), expr("count(attempt_id) AS fix_attempts"))
        .selectExpr(
            *RELEASE_DEMO_KEYS,
            "coalesce(last_status.status, 'pending') AS status",
            "started_at",
            "completed_at",
            "last_error.error_summary",
            "fix_attempts",
        )
    )


def release_status_fold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the persisted state of each demo and release from the event log.

    Events are merged with the partial states from previous runs, so the input may contain already
    processed events or only new ones. Writes `release_status`, sorted by release for `read_release`,
    and writes currently failed demos to `release_errors`.
    """
    output = JobOutput(spark, output_dir)
    state_table = output.table("release_evidence")
    partial_states = extract_partial_states(
        read_table(spark, data_dir, "release_events")
    )
    if state_table.exists():
        partial_states = partial_states.unionByName(state_table.read())
    states = compute_release_states(
        state_table.replace(merge_partial_states(partial_states))
    )
    status, _ = output.publish_all(
        release_status=states.orderBy(*RELEASE_DEMO_KEYS),
        release_errors=states.where("status = 'failed'").drop("status", "started_at"),
    )
    return status


def read_release(
    spark: SparkSession, output_dir: str, repo_id: int, release_id: str
) -> DataFrame:
    """Read the persisted states for one release, skipping the data files of other releases."""
    states = JobOutput(spark, output_dir).read("release_status")
    return states.where((col("repo_id") == repo_id) & (col("release_id") == release_id))


def fix_attempt_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Number each demo's fix attempts and attach the last result reported before the next attempt.

    Attempts without a result are 'pending'. Writes `fix_attempts`, sorted by release and demo.
    """
    is_attempt = "kind = 'fix_attempt'"
    events = (
        read_table(spark, data_dir, "release_events")
        .where(f"{is_attempt} OR kind = 'fix_result' AND fix_result IS NOT NULL")
        .selectExpr(
            *RELEASE_DEMO_KEYS,
            "event_ts",
            "event_id",
            f"""IF({is_attempt},
                   struct(event_ts AS attempted_at, branch, description,
                          zeroifnull(array_size(array_compact(files_changed))) AS file_count),
                   NULL) AS attempt""",
            f"IF({is_attempt}, 'pending', fix_result) AS result",
        )
        .distinct()
    )
    attempt_indicator = expr("int(attempt IS NOT NULL)")
    attempts = (
        with_running_total(
            events,
            RELEASE_DEMO_KEYS,
            ["event_ts", "event_id"],
            attempt_indicator,
            "so_far",
        )
        .where("so_far > 0")
        .groupBy(*RELEASE_DEMO_KEYS, expr("int(so_far) AS attempt_number"))
        .agg(
            expr("max(attempt) AS attempt"),
            expr("max_by(result, (event_ts, event_id)) AS result"),
        )
        .select(*RELEASE_DEMO_KEYS, "attempt_number", "attempt.*", "result")
    )
    history = attempts.orderBy(*RELEASE_DEMO_KEYS, "attempt_number")
    return JobOutput(spark, output_dir).publish("fix_attempts", history)


def latest_release_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary line per demo for each repository's latest release (highest ID)."""
    events = read_table(spark, data_dir, "release_events")
    latest_releases = events.groupBy("repo_id").agg(
        F.max("release_id").alias("release_id")
    )
    join_keys = ["repo_id", "release_id"]
    partial_states = lookup_join(
        extract_partial_states(events),
        materialize_if_large(latest_releases),
        join_keys,
        "left_semi",
    )
    states = compute_release_states(merge_partial_states(partial_states))
    return with_row_number(
        states, ["repo_id"], ["demo_name"], "line_number"
    ).selectExpr(
        *RELEASE_DEMO_KEYS,
        "int(line_number) AS line_number",
        "status",
        f"""demo_name || ': ' || status
            || IF(error_summary <> '', ' - ' || left(error_summary, {MAX_ERROR_CHARS}) || '...', '')
            || IF(fix_attempts > 0, ' (' || fix_attempts || ' fix attempts)', '')
            AS summary_line""",
    )
