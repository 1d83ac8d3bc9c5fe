"""Daily, rolling and monthly mail metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofweek, expr, hll_union_agg, struct, to_date, trunc

from demoyard.functions.sketches import distinct_estimate, distinct_sketch
from demoyard.marketing.events import aggregate_daily_counters, get_dated_events
from demoyard.operators.rolling import with_rolling_aggregates
from demoyard.sources.output import JobOutput
from demoyard.sources.tables import read_table

WINDOW_DAYS = (7, 28, 91)
TREND_MONTHS = 6

DAILY_RATES = (
    "try_divide(unique_clicks, total_delivered) AS ctr",
    "try_divide(total_delivered, total_sent) AS delivery_rate",
    "try_divide(total_optouts, total_delivered) AS optout_rate",
    "try_divide(total_spam, total_delivered) AS spam_rate",
)


def with_click_windows(
    daily: DataFrame,
    keys: Sequence[str] = (),
    windows: Sequence[int] = WINDOW_DAYS,
    rates: Sequence[str] = (),
) -> DataFrame:
    """Add rolling clicks, deliveries and CTR for each window, plus the `rates` expressions."""
    sums = {}
    for days in windows:
        sums[f"clicks_t{days}d"] = (F.sum("unique_clicks"), days)
        sums[f"delivered_t{days}d"] = (F.sum("total_delivered"), days)
    click_rates = [
        f"try_divide(clicks_t{n}d, delivered_t{n}d) AS ctr_t{n}d" for n in windows
    ]
    return with_rolling_aggregates(daily, sums, keys).selectExpr(
        "*", *rates, *click_rates
    )


def rolling_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily mail counters across campaigns, with rolling 7, 28 and 91 day sums and rates.

    A rate is null when its denominator is zero. Writes the table `daily_metrics`.
    """
    daily = aggregate_daily_counters(read_table(spark, data_dir, "mail_events"))
    metrics = with_click_windows(daily, rates=DAILY_RATES)
    return JobOutput(spark, output_dir).publish("daily_metrics", metrics)


def rolling_metrics_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling clicks, deliveries and click-through rates per campaign."""
    events = read_table(spark, data_dir, "mail_events").where("campaign_id IS NOT NULL")
    daily = aggregate_daily_counters(events, ["campaign_id"])
    return with_click_windows(
        daily.select("campaign_id", "date", "total_delivered", "unique_clicks"),
        ["campaign_id"],
    )


def rolling_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct customers received mail in the trailing 7, 28 and 91 days.

    Daily distinct counts aren't additive, since a customer can receive mail on many days. Each
    day is aggregated into an HLL sketch instead, so only sketches are shuffled. Daily sketches
    are merged into a weekly sketch ending on each date, and each window then merges the
    non-overlapping weeks that end on the same weekday.
    """
    delivered = get_dated_events(
        read_table(spark, data_dir, "mail_events"), "delivered"
    )
    daily_sketches = (
        delivered.where("customer_id IS NOT NULL")
        .groupBy("date")
        .agg(distinct_sketch("customer_id").alias("customers"))
    )
    weekly_sketches = (
        daily_sketches.withColumn("later", expr("explode(sequence(0, 6))"))
        .groupBy(expr("date + later AS date"))
        .agg(
            hll_union_agg("customers").alias("week"), expr("min(later) = 0 AS has_mail")
        )
        .withColumn("weekday", dayofweek("date"))
    )
    aggregates = {
        f"reach_t{days}d": (hll_union_agg("week"), days) for days in WINDOW_DAYS
    }
    estimates = [distinct_estimate(name).alias(name) for name in aggregates]
    return (
        with_rolling_aggregates(weekly_sketches, aggregates, ["weekday"])
        .where("has_mail")
        .select("date", *estimates)
    )


def monthly_mail_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sends, deliveries and daily unique clicks for each of the last six months.

    The range ends with the month of the latest event. Each counter includes its month-over-month
    change; months without events count as zero. Older events are filtered out before the shuffle.
    """
    events = read_table(spark, data_dir, "mail_events")
    cutoff = events.selectExpr(
        f"add_months(trunc(to_date(max(event_ts)), 'MM'), -{TREND_MONTHS})"
    )
    change_cols = {
        "total_sent": "sent_change",
        "total_delivered": "delivered_change",
        "unique_clicks": "clicks_change",
    }
    monthly_totals = (
        aggregate_daily_counters(events.where(to_date("event_ts") >= cutoff.scalar()))
        .groupBy(trunc("date", "MM").alias("month"))
        .agg(struct(*[F.sum(name).alias(name) for name in change_cols]).alias("totals"))
        .selectExpr(
            "max(month) AS last",
            "map_from_entries(collect_list((month, totals))) AS totals",
        )
    )
    return (
        monthly_totals.where("last IS NOT NULL")
        .withColumn("back", expr(f"explode(sequence({TREND_MONTHS - 1}, 0))"))
        .selectExpr(
            "add_months(last, -back) AS month_start",
            "totals[add_months(last, -back)] AS now",
            "totals[add_months(last, -back - 1)] AS before",
        )
        .selectExpr(
            "month_start",
            *[f"zeroifnull(now.{name}) AS {name}" for name in change_cols],
            *[
                f"{name} - zeroifnull(before.{name}) AS {alias}"
                for name, alias in change_cols.items()
            ],
        )
    )
