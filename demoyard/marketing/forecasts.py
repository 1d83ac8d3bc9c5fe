"""Forecasts of mail volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    datediff,
    dayofweek,
    desc,
    explode,
    expr,
    lit,
    zeroifnull,
)

from demoyard.marketing.events import get_dated_events
from demoyard.operators.forecast import forecast, seasonal_forecast
from demoyard.sources.output import JobOutput
from demoyard.sources.tables import read_table

HOLDOUT_DAYS = 28
BASELINE_DAYS = 28
MAX_GAP_DAYS = 35
METRICS = ("sent", "delivered")


def forecast_linear(spark: SparkSession, data_dir: str, periods: int = 7) -> DataFrame:
    """Forecast each campaign's daily deliveries `periods` days ahead using a linear trend."""
    events = read_table(spark, data_dir, "mail_events").where("campaign_id IS NOT NULL")
    deliveries = get_dated_events(events, "delivered").select(
        "event_id", "campaign_id", "date"
    )
    unique_deliveries = deliveries.distinct().withColumn("deliveries", lit(1))
    return forecast(
        unique_deliveries, "deliveries", "date", periods, keys=["campaign_id"]
    )


def aggregate_daily_volume(events: DataFrame) -> DataFrame:
    """Count distinct events per metric and date as `actual`, filling missing dates with zero.

    The series runs from the first event to the last, extended backwards if needed to cover the
    holdout period. `days_left` is the number of days until the last date.
    """
    counts = (
        get_dated_events(events, *METRICS)
        .selectExpr("event_id", "event_type AS metric", "date")
        .distinct()
        .groupBy("metric", "date")
        .agg(expr("count(*) AS actual"))
    )
    date_spine = (
        events.selectExpr(
            "to_date(min(event_ts)) AS first", "to_date(max(event_ts)) AS last"
        )
        .where("last IS NOT NULL")
        .withColumn(
            "span", expr(f"greatest(datediff(last, first), {HOLDOUT_DAYS - 1})")
        )
        .withColumn("days_left", expr("explode(sequence(0, span))"))
        .withColumn("metric", explode(lit(list(METRICS))))
        .selectExpr("metric", "date_sub(last, days_left) AS date", "days_left")
    )
    return date_spine.join(counts, ["metric", "date"], "left").fillna(0, ["actual"])


def backtest(volume: DataFrame) -> DataFrame:
    """Return the holdout days with `forecast` and `baseline`, both fitted on earlier days only.

    Zero-volume days are excluded from model training if they fall in a long gap that has ended,
    or on a weekday that usually has mail, which indicates an outage.
    """
    in_training = f"days_left >= {HOLDOUT_DAYS}"
    in_baseline = f"{in_training} AND days_left < {HOLDOUT_DAYS + BASELINE_DAYS}"
    per_metric = Window.partitionBy("metric")
    per_weekday = Window.partitionBy("metric", dayofweek("date"))
    active_date = expr(f"IF({in_training} AND actual > 0, date, NULL)")
    gap_start = coalesce(
        F.max(active_date).over(per_metric.orderBy("date")),
        F.min("date").over(per_metric),
    )
    gap_days = datediff(
        F.min(active_date).over(per_metric.orderBy(desc("date"))), gap_start
    )
    series = (
        volume.withColumn(
            "baseline", expr(f"avg(IF({in_baseline}, actual, NULL))").over(per_metric)
        )
        .withColumn(
            "counts", expr(in_training) & (zeroifnull(gap_days) <= MAX_GAP_DAYS)
        )
        .withColumn(
            "active", expr("avg(IF(counts, int(actual > 0), NULL))").over(per_weekday)
        )
        .withColumn(
            "known", expr("IF(counts AND (actual > 0 OR active < 0.75), actual, NULL)")
        )
    )
    return (
        seasonal_forecast(series, "known", "date", ["metric"])
        .where(f"NOT {in_training}")
        .selectExpr("metric", "date AS forecast_date", "actual", "forecast", "baseline")
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit trend and weekly seasonality to mail volume, and backtest on the last four weeks.

    Writes `volume_backtest`, and `volume_backtest_errors` with the mean absolute error of the
    model and of a baseline that predicts the mean of the four weeks before the holdout.
    """
    output = JobOutput(spark, output_dir)
    volume = aggregate_daily_volume(read_table(spark, data_dir, "mail_events"))
    predictions = output.publish("volume_backtest", backtest(volume))
    errors = predictions.groupBy("metric").agg(
        expr("avg(abs(forecast - actual)) AS model_error"),
        expr("avg(abs(zeroifnull(baseline) - actual)) AS baseline_error"),
    )
    output.publish("volume_backtest_errors", errors)
    return predictions.drop("baseline")
