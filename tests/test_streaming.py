"""Test that streaming output is independent of batch boundaries, arrival order and restarts."""

import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from demoyard.errors import InvalidSpec, LateInput
from demoyard.jobs import discover_jobs
from demoyard.plain_sql import statement
from demoyard.sources.output import JobOutput
from demoyard.sources.stored import StoredTable
from demoyard.streaming.mail import campaign_metrics_stream, mail_ingest_stream
from demoyard.streaming.operations import run_history_stream, usage_counts_stream
from tests.support import (
    NOON,
    assert_matches_sql,
    read_rows,
    settings,
    to_sorted_tuples,
    write_rows,
)

SOURCES = {
    "mail_ingest_stream": "mail_events",
    "campaign_metrics_stream": "mail_events",
    "customer_upsert_stream": "raw_customers",
    "release_status_stream": "release_events",
    "run_history_stream": "job_runs",
    "usage_counts_stream": "usage_hits",
}


@pytest.fixture
def arrive(tmp_path):
    """Provide a function that adds one file to an input table and returns the input directory."""

    def add_input_file(table_name, rows):
        table_dir = tmp_path / "input" / f"{table_name}.parquet"
        file_index = len(list(table_dir.glob("*")))
        write_rows(table_dir / f"{file_index}.parquet", table_name, rows)
        os.utime(
            table_dir / f"{file_index}.parquet", (1e9 + file_index, 1e9 + file_index)
        )
        return str(table_dir.parent)

    return add_input_file


def stop_after_next_write(monkeypatch):
    original_write = StoredTable._write

    def write_then_raise(*args):
        original_write(*args)
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(StoredTable, "_write", write_then_raise)


@pytest.mark.parametrize("name", SOURCES)
def test_multi_batch_stream_recovers_from_mid_batch_failure(
    spark, rough_dir, arrive, output_dir, name
):
    rows = read_rows(rough_dir, SOURCES[name])
    if name == "usage_counts_stream":
        rows.sort(key=lambda row: row["received_at"])
    batch_size = len(rows) // 4 + 1
    input_dir = arrive("raw_campaigns", read_rows(rough_dir, "raw_campaigns"))

    def ingest_batches(*batch_indices):
        for index in batch_indices:
            arrive(SOURCES[name], rows[index * batch_size : (index + 1) * batch_size])
        return discover_jobs()[name](spark, input_dir, output_dir, files_per_batch=1)

    ingest_batches(0)
    with pytest.MonkeyPatch.context() as patch:
        stop_after_next_write(patch)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            ingest_batches(1)
    assert_matches_sql(ingest_batches(2, 3), statement(name), rough_dir)
    assert_matches_sql(ingest_batches(), statement(name), rough_dir)


def test_late_event_rewrites_only_its_day_and_next_six_days(spark, arrive, output_dir):
    events = [
        {"event_type": "delivered", "event_ts": NOON + timedelta(n)} for n in range(20)
    ]
    campaign_metrics_stream(spark, arrive("mail_events", events), output_dir)
    late_event = {
        "event_id": 99,
        "event_type": "click",
        "customer_id": "c",
        "event_ts": NOON + timedelta(8),
    }
    metrics_df = campaign_metrics_stream(
        spark, arrive("mail_events", [late_event]), output_dir
    )
    rates = [row.ctr_t7d for row in metrics_df.orderBy("date").collect()]
    assert rates == [0] * 8 + [1 / 7] * 7 + [0] * 5
    last_partition = (
        JobOutput(spark, output_dir).table("campaign_metrics").current_folders()[-1]
    )
    assert spark.read.parquet(str(Path(last_partition).parent)).count() == 7


def test_files_read_per_batch_stay_bounded_as_history_grows(
    spark, arrive, output_dir, monkeypatch
):
    def scan_and_count_files(table, folders):
        df = original_scan(table, folders)
        if table.path.endswith("ingested_events"):
            file_counts.append(len(df.inputFiles()))
        return df

    original_scan, file_counts = StoredTable._scan, []
    monkeypatch.setattr(StoredTable, "_scan", scan_and_count_files)
    events = [
        {"event_id": n, "campaign_id": 1, "event_type": "sent", "event_ts": NOON}
        | {"received_at": NOON + timedelta(3 * n)}
        for n in range(50)
    ]
    for event in events:
        arrive("mail_events", [event, events[0]])
    input_dir = arrive("raw_campaigns", [{"campaign_id": 1}])
    assert (
        mail_ingest_stream(spark, input_dir, output_dir, files_per_batch=1).count()
        == 50
    )
    *batch_file_counts, full_scan_file_count = file_counts
    assert max(batch_file_counts) <= 6 and full_scan_file_count == 50


def test_out_of_order_usage_files_do_not_drop_hits(spark, data_dir, arrive, output_dir):
    hits = sorted(read_rows(data_dir, "usage_hits"), key=lambda hit: hit["received_at"])
    batch_size = len(hits) // 4 + 1
    for index in (3, 2, 1, 0):
        input_dir = arrive(
            "usage_hits", hits[index * batch_size : (index + 1) * batch_size]
        )
    counts_df = usage_counts_stream(spark, input_dir, output_dir, files_per_batch=1)
    assert_matches_sql(counts_df, statement("usage_counts_stream"), data_dir)
    arrive("usage_hits", [{"hit_ts": NOON, "url": "?event=LIST"}])
    with pytest.raises(LateInput):
        usage_counts_stream(spark, input_dir, output_dir)


def test_late_hit_is_reported_beyond_recent_progress_limit(spark, arrive, output_dir):
    def ingest_hits(*day_offsets):
        for offset in day_offsets:
            ts = NOON + timedelta(offset)
            hit = {
                "hit_id": offset,
                "hit_ts": ts,
                "received_at": ts,
                "url": "?event=LIST",
            }
            input_dir = arrive("usage_hits", [hit])
        usage_counts_stream(spark, input_dir, output_dir, files_per_batch=1)

    ingest_hits(10)
    with settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
        with pytest.raises(LateInput):
            ingest_hits(0, 11, 12)


def test_is_latest_is_recomputed_after_run_correction(spark, arrive, output_dir):
    polls = [{"run_id": n, "job_id": 1, "start_time": 10 * n} for n in (1, 2)]
    run_history_stream(spark, arrive("job_runs", polls), output_dir)
    start_time_correction = {"poll_id": 3, "run_id": 2, "job_id": 1, "start_time": 5}
    runs_df = run_history_stream(
        spark, arrive("job_runs", [start_time_correction]), output_dir
    )
    assert to_sorted_tuples(runs_df.select("run_id", "is_latest")) == [
        (1, True),
        (2, False),
    ]
    job_id_correction = {"poll_id": 4, "run_id": 1, "job_id": 2, "start_time": 10}
    runs_df = run_history_stream(
        spark, arrive("job_runs", [job_id_correction]), output_dir
    )
    assert to_sorted_tuples(runs_df.select("run_id", "is_latest")) == [
        (1, True),
        (2, True),
    ]


def test_daily_window_is_finalized_exactly_one_day_after_window_end(
    spark, arrive, output_dir
):
    def ingest_hit(hit_id, hit_ts, received_at):
        hit = {
            "hit_id": hit_id,
            "hit_ts": hit_ts,
            "received_at": received_at,
            "url": "?event=LIST",
        }
        counts_df = usage_counts_stream(spark, arrive("usage_hits", [hit]), output_dir)
        return to_sorted_tuples(counts_df.select("hit_date", "hit_count"))

    march_2, march_3, march_4 = (datetime(2025, 3, day) for day in (2, 3, 4))
    just_before_cutoff = march_3 - timedelta(microseconds=1)
    assert ingest_hit(1, NOON, NOON) == []
    assert ingest_hit(2, just_before_cutoff, just_before_cutoff) == []
    assert ingest_hit(3, march_3, march_3) == [(date(2025, 3, 1), 1)]
    assert ingest_hit(4, march_2, march_3) == [(date(2025, 3, 1), 1)]
    assert ingest_hit(5, march_4, march_4) == [
        (date(2025, 3, 1), 1),
        (date(2025, 3, 2), 2),
    ]
    assert Path(output_dir, "closed_usage_days_progress", "state").is_dir()


def test_existing_table_without_checkpoint_is_rejected(spark, tiny_dir, output_dir):
    JobOutput(spark, output_dir).table("campaign_metrics").append(
        spark.range(1), batch_id=0
    )
    with pytest.raises(InvalidSpec, match="progress"):
        campaign_metrics_stream(spark, tiny_dir, output_dir)
