"""Exact and approximate counts of tracker hits. Rows with the same `hit_id` are duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, hll_union_agg, inline

from demoyard.functions.sketches import distinct_estimate, distinct_sketch
from demoyard.functions.times import epoch_micros
from demoyard.operators.lookup import lookup_join
from demoyard.sources.output import JobOutput
from demoyard.sources.scratch import materialize
from demoyard.sources.tables import read_table
from demoyard.usage.tracker import EVENTS, extract_url_parameters

WEEK_MICROS = 7 * 24 * 3600 * 1_000_000

# Minimum share of all views for a notebook to be reported. The sketch is sized to keep the count
# error within 0.03% of all views, so no notebook at 0.5% is missed and none below 0.4% is reported.
TOP_SHARE = 0.0045
MAX_TRACKED_NOTEBOOKS = 10_000

# At most this many notebooks can each have 0.4% of the views.
TOP_K = 250


def usage_daily_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count hits, workspaces and staff users per day, category and event, including late hits.

    Writes `daily_usage` sorted by date so that date filters can skip files.
    """
    hits = read_table(spark, data_dir, "usage_hits").where("hit_ts IS NOT NULL")
    hits = hits.selectExpr("hit_id", "to_date(hit_ts) AS hit_date", "url")
    counts = (
        extract_url_parameters(hits, "category", "event", "org_id", "user_hash")
        .where(f"event IN {EVENTS}")
        .distinct()
        .groupBy("hit_date", "category", "event")
        .agg(
            expr("count(*) AS hit_count"),
            expr("count(DISTINCT org_id) AS org_count"),
            expr("count(DISTINCT user_hash) AS user_count"),
        )
    )
    return JobOutput(spark, output_dir).publish(
        "daily_usage", counts.orderBy("hit_date")
    )


def usage_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct workspaces and staff users per demo and month, with totals over both.

    A null demo or month marks a total over that dimension. HLL sketches are built from the hits
    once and merged to compute the totals.
    """
    hits = read_table(spark, data_dir, "usage_hits").where("hit_ts IS NOT NULL")
    return (
        extract_url_parameters(hits, "demo_name", "org_id", "user_hash")
        .where("demo_name IS NOT NULL")
        .groupBy("demo_name", expr("trunc(to_date(hit_ts), 'MM') AS month_start"))
        .agg(
            distinct_sketch("org_id").alias("orgs"),
            distinct_sketch("user_hash").alias("users"),
        )
        .cube("demo_name", "month_start")
        .agg(hll_union_agg("orgs").alias("orgs"), hll_union_agg("users").alias("users"))
        .select(
            "demo_name",
            "month_start",
            distinct_estimate("orgs").alias("org_estimate"),
            distinct_estimate("users").alias("user_estimate"),
        )
    )


def distinct_views(hits: DataFrame, *param_names: str) -> DataFrame:
    """Return deduplicated view events that have all the given URL parameters."""
    parsed = extract_url_parameters(hits.select("hit_id", "url"), "event", *param_names)
    return parsed.where("event = 'VIEW'").drop("event").dropna().distinct()


def top_notebooks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most viewed notebooks with a fixed-size frequent-items sketch."""
    views = distinct_views(
        read_table(spark, data_dir, "usage_hits"), "demo_name", "notebook"
    )
    top_k_expr = f"approx_top_k(to_json(array(demo_name, notebook)), {TOP_K}, {MAX_TRACKED_NOTEBOOKS})"
    return (
        views.selectExpr("count(*) AS total_views", f"{top_k_expr} AS top")
        .select("total_views", inline("top"))
        .where(f"count >= {TOP_SHARE} * total_views")
        .withColumn("item", from_json("item", "array<string>"))
        .selectExpr(
            "item[0] AS demo_name",
            "item[1] AS notebook",
            "count AS view_estimate",
            "total_views",
        )
    )


def install_to_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per demo how many workspaces open a notebook within a week of their first install."""
    keys = ["demo_name", "org_id"]
    hits = materialize(
        extract_url_parameters(
            read_table(spark, data_dir, "usage_hits"), "event", *keys
        )
        .where("event IN ('INSTALL', 'VIEW')")
        .select(*keys, "event", epoch_micros("hit_ts").alias("at"))
        .dropna()
    )
    first_installs = (
        hits.where("event = 'INSTALL'")
        .groupBy(*keys)
        .agg(F.min("at").alias("installed_at"))
    )
    is_view_within_week = (
        f"event = 'VIEW' AND at - installed_at BETWEEN 0 AND {WEEK_MICROS}"
    )
    return (
        lookup_join(hits, first_installs, keys, "inner")
        .groupBy(*keys)
        .agg(
            expr(f"min(at - installed_at) FILTER (WHERE {is_view_within_week}) AS wait")
        )
        .groupBy("demo_name")
        .agg(
            expr("count(*) AS installing_orgs"),
            expr("count(wait) AS viewing_orgs"),
            expr("count(wait) / count(*) AS view_rate"),
            expr("avg(wait) / 1000000 AS mean_seconds_to_view"),
        )
    )
