"""Cleaning and deduplication of customer exports into one typed row per customer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import element_at, isnull, lower, regexp_extract, trim

from demoyard.functions.arrays import map_of
from demoyard.functions.text import normalize_text, trimmed
from demoyard.functions.times import iso_date
from demoyard.operators.latest import keep_max_by_key
from demoyard.plans.table_chain import Step, build_tables
from demoyard.sources.output import JobOutput
from demoyard.sources.schemas import Field, TableSpec
from demoyard.sources.tables import read_table

SEGMENTS = ("New", "Loyal", "At-Risk", "Churned")

SILVER_CUSTOMERS = TableSpec(
    "silver_customers",
    "The newest record of each customer, cleaned and typed",
    {"layer": "silver"},
)
CUSTOMERS_WITHOUT_ID = TableSpec(
    "customers_without_id",
    "Exported records that name no customer",
    {"layer": "silver"},
)
GOLD_CUSTOMERS = TableSpec(
    "gold_customers",
    "One row per customer, as last exported",
    {"layer": "gold"},
    [
        Field("id", "string", "Identifies the customer; case matters"),
        Field("first_name", "string", "Given name"),
        Field("last_name", "string", "Family name"),
        Field("email", "string", "Mail address in lower case"),
        Field("signup_date", "date", "Day on which the account was opened"),
        Field(
            "last_activity_date", "date", "Last day on which the customer was active"
        ),
        Field("customer_segment", "string", f"One of {', '.join(SEGMENTS)}"),
        Field("lifetime_value", "double", "All that the customer has spent, in USD"),
    ],
    primary_key="id",
)


def filter_records_with_id(records: DataFrame) -> DataFrame:
    """Trim `id` and drop records that have no customer ID."""
    return records.withColumn("id", trimmed("id")).where("id IS NOT NULL")


def _normalize_segment(col_name: str) -> Column:
    return element_at(
        map_of({name.lower(): name for name in SEGMENTS}), normalize_text(col_name)
    )


def _parse_number(col_name: str) -> Column:
    return regexp_extract(trim(col_name), r"\A-?\d+(\.\d+)?\z", 0).try_cast("double")


def clean_customers(records: DataFrame) -> DataFrame:
    """Return each customer's latest record with typed columns. Unparseable values become null.

    Nulls in the latest record are never filled from older records.
    """
    latest_records = keep_max_by_key(
        filter_records_with_id(records), ["id"], ["exported_at", "record_id"]
    )
    return latest_records.select(
        "id",
        trimmed("first_name").alias("first_name"),
        trimmed("last_name").alias("last_name"),
        lower(trimmed("email")).alias("email"),
        iso_date(trim("signup_date")).alias("signup_date"),
        iso_date(trim("last_activity_date")).alias("last_activity_date"),
        _normalize_segment("customer_segment").alias("customer_segment"),
        _parse_number("lifetime_value").alias("lifetime_value"),
        "record_id",
        "exported_at",
    )


CUSTOMER_STEPS = (
    Step(SILVER_CUSTOMERS, ["raw_customers"], clean_customers),
    Step(
        CUSTOMERS_WITHOUT_ID,
        ["raw_customers"],
        lambda df: df.where(isnull(trimmed("id"))),
    ),
    Step(GOLD_CUSTOMERS, ["silver_customers"]),
)


def customer_gold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Build the typed, documented customer table from the raw exports.

    Overwrites `silver_customers`, `customers_without_id` and `gold_customers`. The gold table is
    published only after its primary key has been validated.
    """
    target = JobOutput(spark, output_dir).schema(schema)
    raw_customers = read_table(spark, data_dir, "raw_customers")
    build_tables(target, CUSTOMER_STEPS, {"raw_customers": raw_customers})
    return target.table(GOLD_CUSTOMERS.name)
