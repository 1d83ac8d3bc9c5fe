"""Streaming jobs for mail events and customer exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from demoyard.functions.text import non_empty, normalize_text
from demoyard.marketing.customers import filter_records_with_id
from demoyard.marketing.events import (
    COUNTERS,
    EVENT_TYPES,
    build_counter_aggregates,
    get_dated_events,
    get_distinct_occurrences,
    with_campaign_known,
    with_clean_type,
)
from demoyard.operators.rolling import with_rolling_aggregates
from demoyard.sources.output import JobOutput
from demoyard.sources.scratch import materialize
from demoyard.sources.stored import StoredTable
from demoyard.sources.tables import read_table, stream_table
from demoyard.streaming.runner import (
    bucket_partition_expr,
    run_available_now,
    upsert_available,
    week_partition_expr,
)

CAMPAIGN_DAY = ["campaign_id", "date"]
RATE_DAYS = 7

REJECT_REASON = f"""
    CASE WHEN event_ts IS NULL THEN 'no_time'
         WHEN (event_type IN {EVENT_TYPES}) IS NOT TRUE THEN 'bad_type'
         WHEN NOT campaign_known THEN 'unknown_campaign' END AS reject_reason"""


def _rebalance_by_week(df: DataFrame, time_col: str) -> DataFrame:
    """Rebalance rows by week to avoid small files. Spark splits oversized partitions."""
    return (
        df.withColumn("week", expr(week_partition_expr(time_col)))
        .hint("rebalance", "week")
        .drop("week")
    )


def _ingest_batch(
    silver: StoredTable,
    quarantine: StoredTable,
    campaigns: DataFrame,
    batch: DataFrame,
    batch_id: int | None,
) -> None:
    """Deduplicate a batch against both tables and append new events to silver or quarantine."""
    enriched = with_campaign_known(with_clean_type(batch), campaigns)
    new_events = enriched.selectExpr(*batch.columns, REJECT_REASON).distinct()
    # Duplicates have identical timestamps, so only this batch's week partitions need scanning.
    for table in (quarantine, silver):
        if table.exists():
            new_events = new_events.join(
                table.read_beside(batch).select("event_id"), "event_id", "left_anti"
            )
    new_events = materialize(_rebalance_by_week(new_events, "received_at"))
    quarantine.append(new_events.where("reject_reason IS NOT NULL"), batch_id)
    silver.append(
        new_events.where("reject_reason IS NULL").drop("reject_reason"), batch_id
    )


def mail_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each mail event once into `ingested_events`, or into `quarantined_events` if invalid.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the deduplication state.
    Events are deduplicated against the two tables instead. Returns the union of both tables.
    """
    output = JobOutput(spark, output_dir)
    silver, quarantine = (
        output.table(name, part=week_partition_expr("received_at"))
        for name in ("ingested_events", "quarantined_events")
    )
    write_batch = partial(
        _ingest_batch, silver, quarantine, read_table(spark, data_dir, "raw_campaigns")
    )
    events = stream_table(spark, data_dir, "mail_events", files_per_batch)
    valid_events = run_available_now(events, "append", silver, write_batch)
    return valid_events.unionByName(quarantine.read(), allowMissingColumns=True).drop(
        "received_at"
    )


def _update_campaign_metrics(
    counted: StoredTable, metrics: StoredTable, batch: DataFrame, batch_id: int | None
) -> None:
    """Add a batch's new events to the daily counters and recompute the affected rolling rates."""
    new_events = get_distinct_occurrences(batch, ["campaign_id"])
    if counted.exists():
        new_events = new_events.subtract(counted.read_beside(get_dated_events(batch)))
    new_events = counted.append(_rebalance_by_week(new_events, "date"), batch_id)
    increments = new_events.groupBy(*CAMPAIGN_DAY).agg(*build_counter_aggregates())
    daily_counts = increments.withColumn("changed", lit(True))
    if metrics.exists():
        window_dates = expr(
            f"explode(sequence(date - {RATE_DAYS - 1}, date + {RATE_DAYS - 1})) AS date"
        )
        existing_metrics = metrics.read_beside(increments.select(window_dates))
        daily_counts = (
            daily_counts.union(existing_metrics.select(*increments.columns, lit(False)))
            .groupBy(*CAMPAIGN_DAY)
            .agg(
                *[F.sum(name).alias(name) for name in COUNTERS],
                F.max("changed").alias("changed"),
            )
        )
    rolling_aggs = {
        "affected": (F.max("changed"), RATE_DAYS),
        "clicks": (F.sum("unique_clicks"), RATE_DAYS),
        "delivered": (F.sum("total_delivered"), RATE_DAYS),
    }
    ctr_expr = f"try_divide(clicks, delivered) AS ctr_t{RATE_DAYS}d"
    affected_days = with_rolling_aggregates(
        daily_counts, rolling_aggs, ["campaign_id"]
    ).where("affected")
    metrics.upsert(
        affected_days.selectExpr(*increments.columns, ctr_expr), CAMPAIGN_DAY, batch_id
    )


def campaign_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each campaign's daily counters and 7-day click-through rate in `campaign_metrics`.

    Late events are never dropped: each updates its own day and the rates of the next six days.
    Events already counted are stored in `counted_events` for deduplication.
    """
    output = JobOutput(spark, output_dir)
    counted, metrics = (
        output.table(name, part=week_partition_expr("date"))
        for name in ("counted_events", "campaign_metrics")
    )
    events = stream_table(spark, data_dir, "mail_events", files_per_batch)
    return run_available_now(
        events, "append", metrics, partial(_update_campaign_metrics, counted, metrics)
    )


def customer_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each customer's latest record into `current_customers`, regardless of arrival order."""
    records = filter_records_with_id(
        stream_table(spark, data_dir, "raw_customers", files_per_batch)
    )
    text_cols = [
        non_empty(normalize_text(name)).alias(name)
        for name in ("email", "customer_segment")
    ]
    latest_record = F.max(struct("exported_at", "record_id", *text_cols)).alias(
        "newest"
    )
    customers = (
        records.groupBy("id")
        .agg(latest_record, expr("count(*) AS version_count"))
        .select(
            "id",
            "newest.record_id",
            "newest.exported_at",
            "newest.email",
            "newest.customer_segment",
            "version_count",
        )
    )
    table = JobOutput(spark, output_dir).table(
        "current_customers", part=bucket_partition_expr("id")
    )
    return upsert_available(customers, table, ["id"])
