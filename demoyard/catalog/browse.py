"""List demos and look them up by search term."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, lower, posexplode

from demoyard.catalog.entries import clean_paths
from demoyard.operators.lookup import lookup_join
from demoyard.operators.matching import substring_join
from demoyard.operators.projection import compute_once
from demoyard.operators.running import with_row_number
from demoyard.sources.scratch import materialize
from demoyard.sources.tables import read_table, read_tables

# Categories that are always listed, in display order.
PRIORITY_CATEGORIES = (
    "lakehouse",
    "data-engineering",
    "governance",
    "SQL",
    "data-science",
    "AI-BI",
)


def list_demos(catalog: DataFrame, category: str | None = None) -> DataFrame:
    """Return active demos with their `category_rank` and per-category `demo_rank`.

    An empty priority category gets a placeholder row with `demo_rank` 0. The case-insensitive
    `category` filter is applied after ranking, so ranks match the full listing.
    """
    active_demos = catalog.where(
        "lifecycle IS NULL OR lifecycle NOT IN ('deprecated', 'removed')"
    )
    priority_ranks = (
        catalog.sparkSession.range(0, 1, 1, 1)
        .select(posexplode(lit(list(PRIORITY_CATEGORIES))).alias("place", "category"))
        .selectExpr("category", "bigint(place + 1) AS category_rank")
    )
    other_categories = (
        active_demos.where(~col("category").isin(*PRIORITY_CATEGORIES))
        .select("category")
        .distinct()
    )
    other_ranks = with_row_number(
        other_categories, [], ["category"], "place"
    ).selectExpr("category", f"place + {len(PRIORITY_CATEGORIES)}")
    ranked_demos = with_row_number(
        active_demos.select("category", "demo_name", "title"),
        ["category"],
        ["demo_name"],
        "demo_rank",
    )
    empty_categories = priority_ranks.join(
        active_demos.select("category").distinct(), "category", "left_anti"
    )
    listing = (
        lookup_join(
            ranked_demos, priority_ranks.union(other_ranks), ["category"], "inner"
        )
        .unionByName(
            empty_categories.withColumn("demo_rank", lit(0)), allowMissingColumns=True
        )
        .select("category", "category_rank", "demo_rank", "demo_name", "title")
    )
    if category is None:
        return listing
    return listing.where(lower("category") == lower(lit(category)))


def catalog_listing(
    spark: SparkSession, data_dir: str, category: str | None = None
) -> DataFrame:
    """List the demos that are neither deprecated nor removed, by category and name."""
    return list_demos(read_table(spark, data_dir, "demo_catalog"), category)


def find_demos(terms: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each distinct `term` by exact path, then exact name, then substring of either.

    The substring search runs only for terms with no exact match.
    """
    exact_keys = catalog.selectExpr(
        "demo_path", "stack(2, 1, demo_path, 2, demo_name) AS (tier, term)"
    )
    best_exact_matches = (
        exact_keys.groupBy("term", "tier")
        .agg(expr("count(*) AS matches"), expr("min(demo_path) AS path"))
        .groupBy("term")
        .agg(expr("min((tier, matches, path)) AS exact"))
    )
    exact_results = materialize(
        terms.select("term").distinct().join(best_exact_matches, "term", "left")
    )
    search_texts = catalog.selectExpr(
        "demo_name", "demo_path", "explode(array(demo_name, demo_path)) AS text"
    )
    # Skip names contained in their own path, since they can't produce additional matches.
    search_texts = search_texts.where(
        "text = demo_path OR NOT contains(demo_path, demo_name)"
    )
    partial_matches = (
        substring_join(
            search_texts,
            "text",
            exact_results.where("exact IS NULL").select("term"),
            "term",
        )
        .select("term", "demo_name", "demo_path")
        .distinct()
        .groupBy("term")
        .agg(
            expr(
                "struct(3 AS tier, count(*) AS matches, min(demo_path) AS path) AS partial"
            )
        )
    )
    return (
        exact_results.join(partial_matches, "term", "left")
        .withColumn("found", coalesce("exact", "partial"))
        .selectExpr(
            "term",
            """CASE WHEN found IS NULL THEN 'not_found'
                    WHEN found.tier = 1 THEN 'path'
                    WHEN found.tier = 2 THEN 'name'
                    WHEN found.matches = 1 THEN 'partial'
                    ELSE 'ambiguous' END AS status""",
            "zeroifnull(found.matches) AS match_count",
            "IF(found.matches = 1, found.path, NULL) AS demo_path",
        )
    )


def demo_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve user-entered demo names, reporting any that are ambiguous or not found."""
    installs, catalog = read_tables(spark, data_dir, "installs", "demo_catalog")
    return find_demos(installs.selectExpr("demo_name AS term"), catalog)


def first_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the entry-point notebook for each demo.

    Uses the first top-level path in sort order, falling back to the first non-resource path.
    """
    demos = compute_once(
        read_table(spark, data_dir, "demo_catalog"), paths=clean_paths()
    )
    return demos.selectExpr(
        "demo_name",
        "array_min(filter(paths, path -> NOT contains(path, '/'))) AS top",
        "array_min(filter(paths, path -> NOT contains(path, 'resources'))) AS nested",
        "size(filter(paths, path -> NOT contains(path, '_resources'))) AS visible_count",
    ).selectExpr(
        "demo_name",
        "coalesce(top, nested) AS first_path",
        """CASE WHEN top IS NOT NULL THEN 'top_level'
                WHEN nested IS NOT NULL THEN 'nested'
                ELSE 'none' END AS pick_rule""",
        "visible_count",
    )
