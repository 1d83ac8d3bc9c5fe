"""Select and configure clusters and SQL warehouses for installs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    create_map,
    expr,
    forall,
    lit,
    lower,
    map_contains_key,
    map_entries,
    transform_values,
    when,
)

from demoyard.functions import ColumnOrName, as_column
from demoyard.functions.json_values import members, parse_strict, get_string
from demoyard.functions.text import concat_parts, non_empty, user_name
from demoyard.install.assets import get_asset_table, upsert_assets
from demoyard.install.context import ON_CURRENT_CLUSTER, join_installs
from demoyard.operators.lookup import lookup_join
from demoyard.operators.projection import compute_once
from demoyard.operators.running import with_row_number
from demoyard.sources.output import JobOutput
from demoyard.sources.tables import read_table, read_tables

# Workspace URL substrings and their cloud providers. The first match takes precedence.
CLOUD_HOSTS = (
    ("azurehosted.example", "AZURE"),
    ("gcp.hosted.example", "GCP"),
    ("hosted.example", "AWS"),
)
DEFAULT_CLOUD = "AWS"

LIVE_STATES = ("RUNNING", "PENDING", "RESIZING", "RESTARTING")
STOPPED_STATES = ("TERMINATED", "TERMINATING", "ERROR")

# Warehouse selection rules in priority order, used when the user does not specify a warehouse.
WAREHOUSE_RULES = {
    "default": "asset_name = 'demos-shared-endpoint'",
    "starter": "contains(lower(asset_name), 'serverless starter warehouse')",
    "endpoint": "contains(lower(asset_name), 'shared-sql-endpoint')",
    "shared": "contains(lower(asset_name), 'shared')",
}


def cluster_name() -> Column:
    """Build the cluster name for an install. Each user has one cluster per demo."""
    return concat_parts("demos-", col("demo_name"), "-", user_name("user_email"))


def cluster_tags(demo_name: ColumnOrName) -> Column:
    """Build the tags that identify a demo's cluster."""
    return create_map(lit("project"), lit("demos"), lit("demo"), demo_name)


def has_tags(tags: ColumnOrName, required: ColumnOrName) -> Column:
    """Check that `tags` contains every key in `required` with the same non-null value."""
    all_match = forall(
        map_entries(required), lambda tag: as_column(tags)[tag["key"]] == tag["value"]
    )
    return coalesce(all_match, lit(False))


def with_cloud(installs: DataFrame) -> DataFrame:
    """Add `url_cloud`, inferred from the workspace URL, and fill in missing `cloud` values."""
    url = lower("workspace_url")
    url_cloud = coalesce(
        *[when(url.contains(host), cloud) for host, cloud in CLOUD_HOSTS]
    )
    cloud = coalesce(non_empty("cloud"), "url_cloud", lit(DEFAULT_CLOUD))
    return installs.withColumn("url_cloud", url_cloud).withColumn("cloud", cloud)


def install_cloud_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each install's cloud from its workspace URL and select the demo's node types for it.

    The status is 'cloud_missing' if the demo sets custom node types but not for that cloud.
    """
    installs, catalog = read_tables(spark, data_dir, "installs", "demo_catalog")
    conf = col("conf")

    def get_node_types_by_cloud(key: str) -> Column:
        return transform_values(members(conf[key]), lambda _, value: get_string(value))

    demos = compute_once(catalog, conf=members(parse_strict("cluster_conf"))).select(
        "demo_name",
        map_contains_key(conf, "driver_node_type_id").alias("sets_nodes"),
        get_node_types_by_cloud("node_type_id").alias("workers"),
        get_node_types_by_cloud("driver_node_type_id").alias("heads"),
    )
    status = """
        CASE WHEN sets_nodes IS NOT TRUE THEN 'default'
             WHEN workers[cloud] IS NOT NULL AND heads[cloud] IS NOT NULL THEN 'custom'
             ELSE 'cloud_missing' END"""
    return (
        join_installs(with_cloud(installs), demos)
        .withColumn("node_status", expr(status))
        .selectExpr(
            "install_id",
            "url_cloud",
            "cloud",
            "node_status",
            "IF(node_status = 'custom', workers[cloud], NULL) AS node_type",
            "IF(node_status = 'custom', heads[cloud], NULL) AS driver_node_type",
        )
    )


def install_cluster_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each user's demo cluster by name within their workspace.

    If several installs target the same cluster, the latest install's settings are used. The stored
    `assets` table is seeded from the workspace assets, and its other rows are left unchanged.
    """
    installs, catalog, assets = read_tables(
        spark, data_dir, "installs", "demo_catalog", "workspace_assets"
    )
    demos = catalog.where("create_cluster IS NOT FALSE").select(
        "demo_name", "cluster_conf"
    )
    updates = (
        join_installs(installs.where(f"NOT {ON_CURRENT_CLUSTER}"), demos)
        .groupBy("org_id", cluster_name().alias("asset_name"))
        .agg(
            expr("count(*) AS install_count"),
            expr("max((install_id, demo_name, cluster_conf)) AS last"),
        )
        .select(
            "org_id",
            lit("cluster").alias("kind"),
            "asset_name",
            "last.install_id",
            "install_count",
            cluster_tags("last.demo_name").alias("custom_tags"),
            col("last.cluster_conf").alias("definition"),
        )
    )
    target = get_asset_table(JobOutput(spark, output_dir), "assets", assets)
    return upsert_assets(target, updates, ["org_id", "kind", "asset_name"]).selectExpr(
        "org_id",
        "asset_name AS cluster_name",
        "install_id",
        "install_count",
        "asset_id",
        "action",
    )


def cluster_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each install's cluster by name and demo tags.

    Clusters with the same name are aggregated before joining to avoid duplicating install rows.
    """
    installs, assets = read_tables(spark, data_dir, "installs", "workspace_assets")
    join_keys = ["org_id", "cluster_name"]
    clusters = assets.where("kind = 'cluster'").selectExpr(
        "*", "asset_name AS cluster_name", "custom_tags['demo'] AS demo_name"
    )
    name_counts = clusters.groupBy(*join_keys).agg(expr("count(*) AS matches"))
    tagged = (
        clusters.where(has_tags("custom_tags", cluster_tags("demo_name")))
        .groupBy(*join_keys, "demo_name")
        .agg(expr("min(asset_id) AS cluster_id"))
    )
    requests = installs.select(
        "install_id", "org_id", "demo_name", cluster_name().alias("cluster_name")
    )
    with_counts = lookup_join(requests, name_counts, join_keys)
    return lookup_join(with_counts, tagged, [*join_keys, "demo_name"]).selectExpr(
        "install_id",
        "cluster_name",
        "zeroifnull(matches) AS name_matches",
        "cluster_id",
    )


def cluster_listing(
    spark: SparkSession, data_dir: str, pattern: str = "retail"
) -> DataFrame:
    """List each workspace's user clusters, live ones first, and select one by name substring.

    Selects the first running match, falling back to the first match. Matching is case-insensitive.
    """
    clusters = (
        read_table(spark, data_dir, "workspace_assets")
        .where("kind = 'cluster' AND cluster_source IN ('UI', 'API')")
        .where(f"asset_state IN {LIVE_STATES + STOPPED_STATES}")
        .selectExpr(
            "asset_id",
            "org_id",
            "asset_name AS cluster_name",
            f"IF(asset_state IN {LIVE_STATES}, 'live', 'stopped') AS state_group",
            "asset_state <> 'RUNNING' AS is_idle",
        )
    )
    best_matches = (
        clusters.where(contains(lower("cluster_name"), lower(lit(pattern))))
        .groupBy("org_id")
        .agg(expr("min((is_idle, state_group, asset_id)).asset_id AS pick"))
    )
    ranked = with_row_number(
        clusters.drop("is_idle"), ["org_id"], ["state_group", "asset_id"], "list_rank"
    )
    return lookup_join(ranked, best_matches, ["org_id"]).selectExpr(
        *ranked.columns, "asset_id <=> pick AS is_pick"
    )


def pick_warehouses(installs: DataFrame, assets: DataFrame) -> DataFrame:
    """Return each install's warehouse, its selection rule and the warehouse for SQL statements."""
    warehouses = assets.where("kind = 'warehouse'")
    conditions = {
        **WAREHOUSE_RULES,
        "running": "asset_state = 'RUNNING'",
        "any": "true",
    }
    candidates = warehouses.groupBy("org_id").agg(
        *[
            expr(f"min(IF({cond}, asset_id, NULL)) AS {rule}_id")
            for rule, cond in conditions.items()
        ]
    )
    name_lookup = warehouses.groupBy(
        "org_id", col("asset_name").alias("warehouse_name")
    ).agg(expr("min(asset_id) AS named_id"))
    requests = lookup_join(
        installs.select("install_id", "org_id", "warehouse_name"),
        candidates,
        ["org_id"],
    )
    when_clauses = " ".join(
        f"WHEN {rule}_id IS NOT NULL THEN '{rule}'" for rule in WAREHOUSE_RULES
    )
    candidate_columns = ", ".join(f"{rule}_id" for rule in WAREHOUSE_RULES)
    return lookup_join(requests, name_lookup, ["org_id", "warehouse_name"]).selectExpr(
        "install_id",
        f"""CASE WHEN named_id IS NOT NULL THEN 'named'
                 WHEN warehouse_name IS NOT NULL THEN 'name_not_found'
                 {when_clauses}
                 ELSE 'create' END AS pick_rule""",
        f"IF(warehouse_name IS NULL, coalesce({candidate_columns}), named_id) AS warehouse_id",
        "coalesce(shared_id, running_id, any_id) AS statement_warehouse_id",
    )


def warehouse_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each install's SQL warehouse by requested name or by rule priority."""
    return pick_warehouses(
        *read_tables(spark, data_dir, "installs", "workspace_assets")
    )
