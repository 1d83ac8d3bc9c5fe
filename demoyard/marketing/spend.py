"""Spend and customer feedback per campaign."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from demoyard.loading.scans import read_stored_records
from demoyard.loading.specs import FEEDBACK, SPEND, FolderSpec
from demoyard.marketing.events import with_clean_type
from demoyard.sources.output import JobOutput
from demoyard.sources.schemas import Field, TableSpec
from demoyard.sources.tables import read_tables

GOLD_SPEND_FEEDBACK = TableSpec(
    "gold_spend_feedback",
    "What was spent on each campaign and how customers took it",
    {"layer": "gold"},
    [
        Field("campaign_id", "bigint", "Identifies the campaign"),
        Field("total_spend", "decimal(22,2)", "Spend less refunds, in USD"),
        Field("feedback_count", "bigint", "Feedback records, rated or not"),
        Field("mean_rating", "double", "Mean of the ratings given"),
        Field("unique_clicks", "bigint", "Customers who clicked at least once"),
        Field("spend_per_click", "double", "USD per unique click"),
    ],
    primary_key="campaign_id",
)


def _read_distinct_records(files: DataFrame, spec: FolderSpec) -> DataFrame:
    valid_records = read_stored_records(files, spec).where(
        "bad_record IS NULL AND campaign_code IS NOT NULL"
    )
    return valid_records.drop("file_path", "bad_record").distinct()


def join_spend_and_feedback(
    campaigns: DataFrame, events: DataFrame, files: DataFrame
) -> DataFrame:
    """Aggregate spend, feedback and clicks separately, then join them into one row per campaign."""
    spend = (
        _read_distinct_records(files, SPEND)
        .groupBy("campaign_code")
        .agg(expr("sum(amount) AS spent"))
    )
    feedback = (
        _read_distinct_records(files, FEEDBACK)
        .groupBy("campaign_code")
        .agg(expr("count(*) AS answers"), expr("avg(rating) AS mean_rating"))
    )
    clicks = (
        with_clean_type(events)
        .where("event_type = 'click'")
        .groupBy("campaign_id")
        .agg(expr("count(DISTINCT customer_id) AS clicks"))
    )
    return (
        campaigns.select("campaign_id", "campaign_code")
        .distinct()
        .join(spend, "campaign_code", "left")
        .join(feedback, "campaign_code", "left")
        .join(clicks, "campaign_id", "left")
        .selectExpr(
            "campaign_id",
            "zeroifnull(spent) AS total_spend",
            "zeroifnull(answers) AS feedback_count",
            "mean_rating",
            "zeroifnull(clicks) AS unique_clicks",
            "try_divide(double(zeroifnull(spent)), clicks) AS spend_per_click",
        )
    )


def campaign_spend_feedback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Combine the spend and feedback files with click events into a per-campaign report.

    Records are deduplicated across files. Replaces `gold_spend_feedback`.
    """
    inputs = read_tables(
        spark, data_dir, "raw_campaigns", "mail_events", "stored_files"
    )
    target = JobOutput(spark, output_dir).schema(schema).ensure()
    return target.replace_table(GOLD_SPEND_FEEDBACK, join_spend_and_feedback(*inputs))
