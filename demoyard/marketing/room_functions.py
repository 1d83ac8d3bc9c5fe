"""Documented SQL functions that a Q&A room can call on the gold tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demoyard.marketing.events import COUNTERS, aggregate_daily_counters
from demoyard.plans.sql_batches import run_batches
from demoyard.sources.output import JobOutput
from demoyard.sources.schemas import Field, TableSpec
from demoyard.sources.tables import read_table

GOLD_DAILY_COUNTERS = TableSpec(
    "gold_daily_counters",
    "Each mail counter on each day that has any event",
    {"layer": "gold"},
    [
        Field("counter", "string", f"One of {', '.join(COUNTERS)}"),
        Field("date", "date", "The day, in UTC"),
        Field("amount", "bigint", "The counter's value on that day"),
    ],
)

# A Q&A room uses the SQL comments to decide when to call the function and with which arguments.
CREATE_FORECAST_FUNCTION = """
CREATE OR REPLACE FUNCTION `{{CATALOG}}`.`{{SCHEMA}}`.forecast_counter(
    counter_name STRING COMMENT 'The counter to forecast, as named in gold_daily_counters',
    on_date DATE COMMENT 'The day for which to forecast it')
RETURNS DOUBLE
COMMENT 'The expected value of a daily mail counter on a given day, by its linear trend'
RETURN
    (SELECT regr_intercept(amount, unix_date(date))
     FROM `{{CATALOG}}`.`{{SCHEMA}}`.gold_daily_counters WHERE counter = counter_name)
    + unix_date(on_date) *
    (SELECT regr_slope(amount, unix_date(date))
     FROM `{{CATALOG}}`.`{{SCHEMA}}`.gold_daily_counters WHERE counter = counter_name)
"""


def forecast_function(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
    periods: int = 14,
) -> DataFrame:
    """Create the SQL function `forecast_counter` and forecast each counter `periods` days ahead.

    Replaces `gold_daily_counters`, which the function reads whenever it is called.
    """
    target = JobOutput(spark, output_dir).schema(schema).ensure()
    daily = aggregate_daily_counters(read_table(spark, data_dir, "mail_events"))
    gold_counters = target.replace_table(
        GOLD_DAILY_COUNTERS, daily.unpivot("date", None, "counter", "amount")
    )
    run_batches(spark, [[CREATE_FORECAST_FUNCTION]], target.template_values())
    forecast_expr = f"{target.sql_name('forecast_counter')}(counter, forecast_date)"
    return (
        gold_counters.groupBy("counter")
        .agg(F.max("date").alias("last"))
        .selectExpr(
            "counter",
            f"explode(sequence(last + 1, last + {periods:d})) AS forecast_date",
        )
        .selectExpr("*", f"{forecast_expr} AS forecast")
    )
