"""Campaign effectiveness: a medallion pipeline from three raw sources to a gold table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from demoyard.functions.text import trimmed
from demoyard.marketing.customers import SILVER_CUSTOMERS, clean_customers
from demoyard.marketing.events import (
    COUNTERS,
    build_counter_aggregates,
    with_campaign_known,
    with_clean_type,
)
from demoyard.operators.keys import (
    find_foreign_key_violations,
    find_primary_key_violations,
)
from demoyard.operators.lookup import lookup_join
from demoyard.operators.sizing import spread
from demoyard.plans.table_chain import Step, build_tables
from demoyard.sources.output import JobOutput
from demoyard.sources.schemas import Field, ForeignKey, TableSpec
from demoyard.sources.tables import read_table, read_tables

# Maps each raw source to its bronze table name.
BRONZE_NAMES = {
    "raw_campaigns": "bronze_campaigns",
    "raw_customers": "bronze_customers",
    "mail_events": "bronze_events",
}

SILVER_CAMPAIGNS = TableSpec(
    "silver_campaigns", "Each campaign once", {"layer": "silver"}
)
SILVER_EVENTS = TableSpec(
    "silver_events", "Each timed event of a known campaign once", {"layer": "silver"}
)
QUARANTINED_EVENTS = TableSpec(
    "set_aside_events",
    "Events that can't be counted, with the reason",
    {"layer": "silver"},
)
GOLD_CAMPAIGNS = TableSpec(
    "gold_campaigns",
    "What each campaign cost and what it achieved",
    {"layer": "gold"},
    [
        Field("campaign_id", "bigint", "Identifies the campaign"),
        Field("campaign_name", "string", "Name of the campaign"),
        Field("cost", "double", "Cost of the campaign in USD"),
        Field("total_sent", "bigint", "Mails sent"),
        Field("total_delivered", "bigint", "Mails delivered"),
        Field("unique_clicks", "bigint", "Customers who clicked at least once"),
        Field("total_optouts", "bigint", "Requests to get no more mail"),
        Field("total_spam", "bigint", "Mails reported as spam"),
        Field(
            "customers_reached",
            "bigint",
            "Known customers to whom a mail was delivered",
        ),
        Field("ctr", "double", "Unique clicks per delivered mail"),
        Field("delivery_rate", "double", "Delivered mails per sent mail"),
        Field("cost_per_click", "double", "USD per unique click"),
    ],
    primary_key="campaign_id",
    foreign_keys=[ForeignKey("campaign_id", "silver_campaigns", "campaign_id")],
)


def bronze_step(source: str) -> Step:
    """Build a step that ingests a raw source unchanged, into enough files for parallel reads."""
    properties = {"layer": "bronze", "source": source}
    table_spec = TableSpec(BRONZE_NAMES[source], f"{source} as received", properties)
    return Step(table_spec, [source], lambda df: spread(df, df.columns[0]))


def clean_campaigns(campaigns: DataFrame) -> DataFrame:
    """Trim campaign names and drop duplicate rows."""
    return campaigns.withColumn("campaign_name", trimmed("campaign_name")).distinct()


def usable_events(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return deduplicated events that have a timestamp and a known campaign."""
    timestamped_events = with_clean_type(events.where("event_ts IS NOT NULL"))
    return (
        lookup_join(timestamped_events, campaigns, ["campaign_id"], "left_semi")
        .select(events.columns)
        .distinct()
    )


def set_aside_events(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the distinct events rejected by `usable_events`, with their quarantine `reason`."""
    reason_expr = """CASE WHEN event_ts IS NULL THEN 'no_time'
                     WHEN NOT campaign_known THEN 'unknown_campaign' END AS reason"""
    classified = with_campaign_known(events, campaigns).selectExpr(
        *events.columns, reason_expr
    )
    return classified.where("reason IS NOT NULL").distinct()


def campaign_effectiveness(
    campaigns: DataFrame, customers: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute counters and rates for each campaign from the three silver tables.

    Events are pre-aggregated by campaign and customer, which shrinks the input to the customer
    join and turns both distinct counts into plain counts.
    """
    customer_counters = events.groupBy("campaign_id", "customer_id").agg(
        *build_counter_aggregates()
    )
    known_customers = customers.selectExpr("id AS customer_id", "true AS is_known")
    campaign_totals = (
        customer_counters.join(known_customers, "customer_id", "left")
        .groupBy("campaign_id")
        .agg(
            *[F.sum(name).alias(name) for name in COUNTERS if name != "unique_clicks"],
            expr(
                "count_if(unique_clicks > 0 AND customer_id IS NOT NULL) AS unique_clicks"
            ),
            expr("count_if(total_delivered > 0 AND is_known) AS customers_reached"),
        )
    )
    return (
        campaigns.join(campaign_totals, "campaign_id", "left")
        .fillna(0, [*COUNTERS, "customers_reached"])
        .selectExpr(
            "*",
            "try_divide(unique_clicks, total_delivered) AS ctr",
            "try_divide(total_delivered, total_sent) AS delivery_rate",
            "try_divide(cost, unique_clicks) AS cost_per_click",
        )
    )


CAMPAIGN_STEPS = (
    *map(bronze_step, BRONZE_NAMES),
    Step(SILVER_CAMPAIGNS, ["bronze_campaigns"], clean_campaigns),
    Step(SILVER_CUSTOMERS, ["bronze_customers"], clean_customers),
    Step(SILVER_EVENTS, ["bronze_events", "silver_campaigns"], usable_events),
    Step(QUARANTINED_EVENTS, ["bronze_events", "silver_campaigns"], set_aside_events),
    Step(
        GOLD_CAMPAIGNS,
        ["silver_campaigns", "silver_customers", "silver_events"],
        campaign_effectiveness,
    ),
)


def medallion_campaign_gold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Build the documented campaign effectiveness table through the bronze and silver layers.

    Every table is overwritten, so the job is idempotent. The gold table is published only after
    its primary and foreign keys have been validated.
    """
    target = JobOutput(spark, output_dir).schema(schema)
    sources = {name: read_table(spark, data_dir, name) for name in BRONZE_NAMES}
    build_tables(target, CAMPAIGN_STEPS, sources)
    return target.table(GOLD_CAMPAIGNS.name)


def gold_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values that violate the gold tables' primary and foreign key constraints.

    This shows how much the cleaning steps have to fix. The result is empty for clean data.
    """
    campaigns, raw_customers, events = read_tables(spark, data_dir, *BRONZE_NAMES)
    customers = raw_customers.select(trimmed("id").alias("id"))
    violations = [
        find_primary_key_violations("pk_campaigns", campaigns, "campaign_id"),
        find_primary_key_violations("pk_customers", customers, "id"),
        find_primary_key_violations("pk_events", events, "event_id"),
        find_foreign_key_violations(
            "fk_events_campaign", events, "campaign_id", campaigns, "campaign_id"
        ),
        find_foreign_key_violations(
            "fk_events_customer", events, "customer_id", customers, "id"
        ),
    ]
    return reduce(DataFrame.union, violations)
