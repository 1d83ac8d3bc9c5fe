"""Compute configuration for demos: cluster settings and serverless environments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    explode,
    explode_outer,
    expr,
    from_json,
    isnotnull,
    lit,
    posexplode,
    transform,
    transform_values,
    when,
)

from demoyard.catalog.entries import workflow_tasks, workflows
from demoyard.functions import ColumnOrName
from demoyard.functions.arrays import entries, let, map_of
from demoyard.functions.json_values import elements, get_member, members, value_at
from demoyard.functions.settings import (
    leaf,
    flatten_settings,
    merge_settings,
    setting_columns,
)
from demoyard.functions.text import concat_parts
from demoyard.operators.projection import compute_once
from demoyard.operators.sizing import HEAVY_WORK_BYTES, spread
from demoyard.sources.stores import deduplicate_by_path, filter_store_objects
from demoyard.sources.tables import read_table, read_tables

CLOUDS = ("AWS", "AZURE", "GCP")
CLUSTER_DEFAULTS = "resources/default_cluster_config.json"
CLOUD_DEFAULTS = {
    cloud: f"resources/default_cluster_config-{cloud}.json" for cloud in CLOUDS
}
JOB_CLUSTER_DEFAULTS = "resources/default_cluster_job_config.json"
SERVERLESS_CLIENT = "2"
NODE_TYPE_KEYS = ("node_type_id", "driver_node_type_id")


def _read_default_layers(files: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Return one row whose `layers` column maps each existing path to its flattened settings."""
    default_files = filter_store_objects(files, "repo").where(
        col("file_path").isin(*paths)
    )
    layer = when(col("file_path").isin(*CLOUD_DEFAULTS.values()), "cloud").otherwise(
        "default"
    )
    return (
        deduplicate_by_path(default_files, "content")
        .withColumn("leaves", flatten_settings("content", layer))
        .selectExpr("map_from_entries(collect_list((file_path, leaves))) AS layers")
    )


def _get_layer(path: Column | str) -> Column:
    return entries(col("layers")[path])


def cloud_defaults(files: DataFrame, base_path: str) -> Column:
    """Return a map from each cloud to its defaults, merged over the defaults in `base_path`."""
    merged = transform_values(
        map_of(CLOUD_DEFAULTS),
        lambda _, path: merge_settings(_get_layer(base_path), _get_layer(path)),
    )
    return (
        _read_default_layers(files, [base_path, *CLOUD_DEFAULTS.values()])
        .select(merged)
        .scalar()
    )


def default_settings(files: DataFrame, path: str) -> Column:
    """Return the flattened settings from a single defaults file."""
    return _read_default_layers(files, [path]).select(_get_layer(path)).scalar()


def without_workers_if_single_node(settings: Column) -> Column:
    """Remove autoscaling and set `num_workers` to 0 for single-node clusters."""

    def is_single_node(setting: Column) -> Column:
        is_profile = setting["path"] == lit(["spark_conf", "spark.cluster.profile"])
        return is_profile & (setting["value"] == "singleNode")

    other_settings = F.filter(
        settings, lambda setting: ~setting["path"][0].isin("autoscale", "num_workers")
    )
    zero_workers = array(leaf(lit(["num_workers"]), lit("0"), "other", "demo"))
    return when(
        exists(settings, is_single_node), concat(other_settings, zero_workers)
    ).otherwise(settings)


def cluster_settings(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Merge the default, cloud and demo layers, in that order, into `settings` per demo and cloud.

    The defaults are a single row, so the merge runs within each partition without a shuffle.
    """
    demos = spread(
        catalog.select("demo_name", "cluster_conf"), "demo_name", HEAVY_WORK_BYTES
    )
    return (
        compute_once(demos, own=flatten_settings("cluster_conf", "demo"))
        .withColumn("by_cloud", cloud_defaults(files, CLUSTER_DEFAULTS))
        .select("demo_name", "own", explode("by_cloud").alias("cloud", "defaults"))
        .select(
            "demo_name",
            "cloud",
            let(
                merge_settings("defaults", "own"), without_workers_if_single_node
            ).alias("settings"),
        )
    )


def cluster_config_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the merged cluster settings for each demo and cloud, with their source layers.

    Single-node clusters have no autoscaling and zero workers, regardless of the layer values.
    """
    merged = cluster_settings(
        *read_tables(spark, data_dir, "demo_catalog", "stored_files")
    )
    return (
        merged.select("demo_name", "cloud", explode_outer("settings").alias("leaf"))
        .where("leaf IS NOT NULL")
        .select("demo_name", "cloud", *setting_columns("leaf"), "leaf.layer")
    )


def job_cluster_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deep-merge the default settings into each workflow's job clusters.

    Values set by the workflow always take precedence, including explicit nulls.
    """
    catalog, files = read_tables(spark, data_dir, "demo_catalog", "stored_files")
    # Read settings from the raw JSON, since parsed values lose key order inside arrays.
    raw_definition = from_json(
        "workflow.definition", "settings struct<job_clusters array<string>>"
    )
    clusters = (
        workflows(spread(catalog, "demo_name", HEAVY_WORK_BYTES))
        .select(
            "demo_name",
            "workflow_index",
            raw_definition["settings"]["job_clusters"].alias("texts"),
            posexplode(elements("settings", "$.job_clusters")).alias(
                "cluster_index", "cluster"
            ),
        )
        .where(isnotnull(members(get_member("cluster", "new_cluster"))))
    )
    cluster_json = expr(
        "from_json(get(texts, cluster_index), 'new_cluster string').new_cluster"
    )
    overrides = compute_once(
        compute_once(clusters, text=cluster_json),
        own=flatten_settings("text", "workflow"),
    )
    keys = ("demo_name", "workflow_index", "cluster_index")
    return (
        overrides.withColumn("defaults", default_settings(files, JOB_CLUSTER_DEFAULTS))
        .select(*keys, explode(merge_settings("defaults", "own")).alias("leaf"))
        .select(
            *keys,
            *setting_columns("leaf"),
            expr("leaf.layer = 'default' AS from_default"),
        )
    )


def task_packages(task: ColumnOrName) -> Column:
    """Extract the PyPI packages from a JSON task's libraries, preserving order."""
    libraries = elements(task, "$.libraries")
    return entries(
        transform(libraries, lambda library: value_at(library, "$.pypi.package"))
    )


def environment_key(task: ColumnOrName) -> Column:
    """Return the serverless environment key for a JSON task."""
    return concat_parts("env_", value_at(task, "$.task_key"))


def serverless_environments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a serverless environment for each workflow task with Python dependencies.

    Serverless compute has no cluster to install libraries on.
    """
    tasks = workflow_tasks(read_table(spark, data_dir, "demo_catalog"))
    return (
        compute_once(tasks, dependencies=task_packages("task"))
        .where("size(dependencies) > 0")
        .select(
            "demo_name",
            "workflow_index",
            "task_index",
            environment_key("task").alias("environment_key"),
            lit(SERVERLESS_CLIENT).alias("client"),
            "dependencies",
        )
    )
