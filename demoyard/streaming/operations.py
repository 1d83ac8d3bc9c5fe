"""Streaming jobs for run polls, release events and usage hits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct, timestamp_micros, window

from demoyard.functions.times import epoch_micros, utc_date
from demoyard.operators.lookup import lookup_join
from demoyard.operators.sizing import materialize_if_large
from demoyard.release.log import (
    RELEASE_DEMO_KEYS,
    extract_partial_states,
    merge_partial_states,
    compute_release_states,
)
from demoyard.runs.history import (
    FAILED_STATES,
    USED_COMMIT_EXPR,
    get_current_runs,
    get_latest_run_per_job,
)
from demoyard.sources.output import JobOutput
from demoyard.sources.scratch import force_evaluation, materialize
from demoyard.sources.tables import arrives_in_order, stream_table
from demoyard.streaming.runner import bucket_partition_expr, run_available_now
from demoyard.usage.tracker import EVENTS, extract_url_parameters

LATEST_HIT_HOURS = 24


def release_status_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each demo's release state in `live_release_status`, with no limit on event lateness.

    Each batch is merged into the partial states stored in `live_release_evidence` for its demos.
    The merge is idempotent, so duplicate events and replayed batches are safe.
    """
    output = JobOutput(spark, output_dir)
    evidence_table, status_table = (
        output.table(name, part=bucket_partition_expr(*RELEASE_DEMO_KEYS))
        for name in ("live_release_evidence", "live_release_status")
    )

    def write_batch(batch: DataFrame, batch_id: int | None) -> None:
        if evidence_table.exists():
            batch_keys = materialize_if_large(
                batch.select(*RELEASE_DEMO_KEYS).distinct()
            )
            existing = lookup_join(
                evidence_table.read_beside(batch_keys),
                batch_keys,
                RELEASE_DEMO_KEYS,
                "left_semi",
            )
            batch = batch.unionByName(existing)
        merged = evidence_table.upsert(
            merge_partial_states(batch), RELEASE_DEMO_KEYS, batch_id
        )
        status_table.upsert(compute_release_states(merged), RELEASE_DEMO_KEYS, batch_id)

    events = stream_table(spark, data_dir, "release_events", files_per_batch)
    return run_available_now(
        extract_partial_states(events), "append", status_table, write_batch
    )


def run_history_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each run's latest poll into `runs` and each job's latest run into `latest_runs`.

    Runs in a batch are normally compared only with their job's stored latest run. The history is
    scanned only when a new poll moves a latest run's start time earlier or reassigns it to another
    job. Returns all runs with an `is_latest` flag.
    """
    output = JobOutput(spark, output_dir)
    runs = output.table("runs", part=bucket_partition_expr("run_id"))
    latest_runs = output.table("latest_runs")
    ranking_cols = ["job_id", "start_time", "run_id"]

    def write_batch(changed_runs: DataFrame, batch_id: int | None) -> None:
        if runs.has_batch(batch_id):
            force_evaluation(changed_runs)
        candidates = changed_runs = runs.upsert(
            changed_runs, ["run_id"], batch_id
        ).select(*ranking_cols)
        if latest_runs.exists():
            existing = latest_runs.read()
            updates = changed_runs.select("run_id", struct(*ranking_cols).alias("new"))
            stale_jobs = materialize(
                existing.join(updates, "run_id")
                .where(
                    "job_id <> new.job_id OR struct(new.start_time) < struct(start_time)"
                )
                .select("job_id")
            )
            unchanged = existing.join(changed_runs, "run_id", "left_anti")
            existing_candidates = unchanged.join(
                changed_runs.select("job_id").distinct(), "job_id", "left_semi"
            )
            # A stale job's null placeholder row is selected only if the job has no runs left.
            for extra_rows in (existing_candidates, stale_jobs):
                candidates = candidates.unionByName(
                    extra_rows, allowMissingColumns=True
                )
            if not stale_jobs.isEmpty():
                history = lookup_join(
                    runs.read().select(*ranking_cols),
                    stale_jobs,
                    ["job_id"],
                    "left_semi",
                )
                candidates = candidates.unionByName(history)
        latest_runs.upsert(get_latest_run_per_job(candidates), ["job_id"], batch_id)

    failed_tasks = (
        f"zeroifnull(array_size(filter(tasks, t -> t.result_state IN {FAILED_STATES})))"
    )
    changes = get_current_runs(
        stream_table(spark, data_dir, "job_runs", files_per_batch),
        "life_cycle_state",
        "result_state",
        USED_COMMIT_EXPR,
        f"{failed_tasks} AS failed_tasks",
    )
    latest_flags = run_available_now(
        changes, "update", latest_runs, write_batch
    ).selectExpr("job_id", "run_id", "true AS is_latest")
    return (
        runs.read()
        .join(latest_flags, ["job_id", "run_id"], "left")
        .selectExpr(
            *changes.drop("start_time").columns, "is_latest IS TRUE AS is_latest"
        )
    )


def usage_counts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each day's final usage counts to `closed_usage_days` once its window closes.

    A hit is counted if it was received within a day of its event time. This depends only on the
    hit, so with files in arrival order the watermark never drops one, regardless of batch
    boundaries. Out-of-order files are processed in a single batch, and a hit for a day closed by an
    earlier call raises `LateInput`. All state is keyed by day and evicted when the window closes.
    """
    if files_per_batch and not arrives_in_order(
        spark, data_dir, "usage_hits", "received_at"
    ):
        files_per_batch = None
    is_on_time = (
        f"received_at BETWEEN hit_ts AND hit_ts + INTERVAL {LATEST_HIT_HOURS} HOURS"
    )
    hits = stream_table(spark, data_dir, "usage_hits", files_per_batch).where(
        is_on_time
    )
    group_cols = ["day", "category", "event"]
    # Stack each hit into a hit_id row and a user_hash row (null if absent), so one aggregation
    # deduplicates both hits and users before they are counted. Unlike `distinct` on a stream, an
    # aggregation partially deduplicates before the shuffle.
    counts = (
        extract_url_parameters(hits, "category", "event", "user_hash")
        .where(f"event IN {EVENTS}")
        .withColumn("at", timestamp_micros(epoch_micros("hit_ts")))
        .withWatermark("at", f"{LATEST_HIT_HOURS} hours")
        .withColumn("day", window("at", "1 day"))
        .selectExpr(
            *group_cols,
            "stack(2, hit_id, NULL, NULL, user_hash) AS (hit_id, user_hash)",
        )
        .groupBy(*group_cols, "hit_id", "user_hash")
        .count()
        .groupBy(*group_cols)
        .agg(expr("count(hit_id) AS hit_count"), expr("count(user_hash) AS user_count"))
        .select(
            utc_date("day.start").alias("hit_date"),
            "category",
            "event",
            "hit_count",
            "user_count",
        )
    )
    table = JobOutput(spark, output_dir).table("closed_usage_days")
    return run_available_now(counts, "append", table, table.append)
