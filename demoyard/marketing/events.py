"""Cleaning and daily aggregation of email events.

The collector sends some events twice. Rows with the same `event_id` are exact duplicates, so it is
safe to deduplicate after selecting only the columns that a job needs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, to_date

from demoyard.functions.text import normalize_text
from demoyard.operators.lookup import lookup_join

EVENT_TYPES = ("sent", "delivered", "bounce", "open", "click", "optout", "spam")

# Maps each counter column to the event type it counts.
COUNTERS = {
    "total_sent": "sent",
    "total_delivered": "delivered",
    "unique_clicks": "click",
    "total_optouts": "optout",
    "total_spam": "spam",
}


def with_clean_type(events: DataFrame) -> DataFrame:
    """Normalize `event_type` by trimming and lowercasing it."""
    return events.withColumn("event_type", normalize_text("event_type"))


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct events with `event_id`, normalized `event_type` and the given columns."""
    return with_clean_type(events).select("event_id", "event_type", *columns).distinct()


def get_dated_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return timestamped events with a `date` and normalized type, optionally filtered by type."""
    dated_events = with_clean_type(events.where("event_ts IS NOT NULL"))
    dated_events = dated_events.withColumn("date", to_date("event_ts"))
    return (
        dated_events.where(col("event_type").isin(*event_types))
        if event_types
        else dated_events
    )


def with_campaign_known(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add a `campaign_known` flag indicating whether the event's campaign exists in `campaigns`."""
    known_campaigns = campaigns.select(
        "campaign_id", lit(True).alias("campaign_known")
    ).distinct()
    return lookup_join(events, known_campaigns, ["campaign_id"]).fillna(
        False, ["campaign_known"]
    )


def build_counter_aggregates() -> list[Column]:
    """Build one aggregate expression per counter. Expects a normalized `event_type`."""
    return [
        expr(f"count_if(event_type = '{event_type}') AS {name}")
        for name, event_type in COUNTERS.items()
    ]


def get_distinct_occurrences(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate events per key and date so that each occurrence is counted once.

    Clicks are keyed by customer and all other counted events by event ID, so a single deduplication
    removes both duplicate events and repeat clicks.
    """
    return (
        get_dated_events(events)
        .selectExpr(
            *keys,
            "date",
            "IF(event_type = 'click' AND customer_id IS NULL, NULL, event_type) AS event_type",
            "IF(event_type IN ('sent', 'delivered', 'optout', 'spam'), event_id, NULL) AS event_id",
            "IF(event_type = 'click', customer_id, NULL) AS clicked_by",
        )
        .distinct()
    )


def aggregate_daily_counters(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate the counters for each key and date that has at least one event of any type."""
    return (
        get_distinct_occurrences(events, keys)
        .groupBy(*keys, "date")
        .agg(*build_counter_aggregates())
    )
