"""Email engagement metrics by customer and customer segment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from demoyard.marketing.campaigns import bronze_step
from demoyard.marketing.events import with_clean_type
from demoyard.plans.sql_batches import run_batches
from demoyard.plans.table_chain import TablePipeline, Step, run_full_refresh
from demoyard.sources.filesystem import Location
from demoyard.sources.output import JobOutput
from demoyard.sources.schemas import Field, Schema, TableSpec
from demoyard.sources.tables import read_table

SILVER_ALL_EVENTS = TableSpec(
    "silver_all_events", "Each event once, with a clean type", {"layer": "silver"}
)
GOLD_ENGAGEMENT = TableSpec(
    "gold_engagement",
    "What each customer was sent and did with it",
    {"layer": "gold"},
    [
        Field("customer_id", "string", "The customer, as the events name it"),
        Field("sent_count", "bigint", "Mails sent to the customer"),
        Field("click_count", "bigint", "Clicks, repeated ones included"),
        Field(
            "opted_out", "boolean", "Whether the customer opted out or reported spam"
        ),
        Field("first_event_ts", "timestamp_ntz", "Time of the first event, in UTC"),
        Field("last_event_ts", "timestamp_ntz", "Time of the last event, in UTC"),
    ],
)

CREATE_CUSTOMERS = """
CREATE OR REPLACE TABLE `{{CATALOG}}`.`{{SCHEMA}}`.customers USING parquet
COMMENT 'The segment of each customer, as last exported' AS
SELECT trim(id) AS id,
       lower(trim(max_by(customer_segment, (exported_at, record_id)))) AS customer_segment
FROM parquet.`{{DATA_DIR}}/raw_customers.parquet`
WHERE trim(id) <> ''
GROUP BY trim(id)
"""
CREATE_EVENTS = """
CREATE OR REPLACE TABLE `{{CATALOG}}`.`{{SCHEMA}}`.events USING parquet
COMMENT 'Each mail event once' AS
SELECT DISTINCT event_id, customer_id, lower(trim(event_type)) AS event_type
FROM parquet.`{{DATA_DIR}}/mail_events.parquet`
"""
# Pre-aggregate to one row per customer and event type so very active customers don't skew the join.
CREATE_SEGMENT_ENGAGEMENT = """
CREATE OR REPLACE TABLE `{{CATALOG}}`.`{{SCHEMA}}`.segment_engagement USING parquet
COMMENT 'Events and customers per segment and event type' AS
WITH per_customer AS (
    SELECT customer_id, event_type, count(*) AS event_count
    FROM `{{CATALOG}}`.`{{SCHEMA}}`.events
    WHERE event_type IS NOT NULL
    GROUP BY customer_id, event_type
)
SELECT coalesce(nullif(c.customer_segment, ''), 'unknown') AS customer_segment,
       e.event_type,
       sum(e.event_count) AS event_count,
       count(e.customer_id) AS customer_count
FROM per_customer e
LEFT JOIN `{{CATALOG}}`.`{{SCHEMA}}`.customers c ON c.id = e.customer_id
GROUP BY 1, 2
"""
SEGMENT_BATCHES = ([CREATE_CUSTOMERS, CREATE_EVENTS], [CREATE_SEGMENT_ENGAGEMENT])


def customer_engagement(events: DataFrame) -> DataFrame:
    """Compute engagement metrics per customer. Expects cleaned, deduplicated events."""
    return (
        events.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            expr("count_if(event_type = 'sent') AS sent_count"),
            expr("count_if(event_type = 'click') AS click_count"),
            expr("count_if(event_type IN ('optout', 'spam')) > 0 AS opted_out"),
            expr("min(event_ts) AS first_event_ts"),
            expr("max(event_ts) AS last_event_ts"),
        )
    )


ENGAGEMENT_PIPELINE = TablePipeline(
    [
        bronze_step("mail_events"),
        Step(
            SILVER_ALL_EVENTS,
            ["bronze_events"],
            lambda df: with_clean_type(df).distinct(),
        ),
        Step(GOLD_ENGAGEMENT, ["silver_all_events"], customer_engagement),
    ]
)


def rebuild_engagement(target: Schema, events: DataFrame) -> DataFrame:
    """Drop the schema, rerun the engagement pipeline on `events` and return its gold table."""
    run_full_refresh(target, [ENGAGEMENT_PIPELINE], {"mail_events": events})
    return target.table(GOLD_ENGAGEMENT.name)


def refresh_engagement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Run a full refresh of the bronze, silver and gold customer engagement tables.

    The schema is dropped first, so it should contain only this pipeline's tables.
    """
    target = JobOutput(spark, output_dir).schema(schema)
    return rebuild_engagement(target, read_table(spark, data_dir, "mail_events"))


def segment_engagement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
    *,
    later_batches: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Count events and customers per segment and event type using batches of templated SQL.

    Events from unknown customers are assigned to the 'unknown' segment. `later_batches` run
    afterwards with the same template values, for example to tag the tables.
    """
    target = JobOutput(spark, output_dir).schema(schema).ensure()
    template_values = {
        **target.template_values(),
        "DATA_DIR": Location(spark, data_dir).full_path(),
    }
    run_batches(spark, [*SEGMENT_BATCHES, *later_batches], template_values)
    return target.table("segment_engagement")
