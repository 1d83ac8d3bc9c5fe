"""Build the JSON cluster and job definitions that an install sends to its workspace."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    create_map,
    expr,
    isnotnull,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    parse_json,
    size,
    struct,
    to_json,
    to_variant_object,
    transform_values,
    when,
)

from demoyard.catalog.compute import (
    JOB_CLUSTER_DEFAULTS,
    NODE_TYPE_KEYS,
    SERVERLESS_CLIENT,
    cloud_defaults,
    cluster_settings,
    environment_key,
    task_packages,
)
from demoyard.catalog.entries import workflows
from demoyard.functions.arrays import entries, let, map_of
from demoyard.functions.json_values import (
    elements,
    members,
    with_members,
    without_members,
)
from demoyard.functions.settings import (
    leaf,
    flatten_settings,
    merge_settings,
    unflatten_settings,
)
from demoyard.functions.templates import render_json_template
from demoyard.functions.text import non_empty
from demoyard.install.compute import cluster_name, pick_warehouses, with_cloud
from demoyard.install.context import (
    NAMESPACE_COLUMNS,
    ON_CURRENT_CLUSTER,
    join_installs,
    template_values,
)
from demoyard.install.workflows import RUNS_ON, with_dataflow_uids
from demoyard.operators.lookup import lookup_join
from demoyard.operators.projection import compute_once
from demoyard.sources.tables import read_tables

Edit = Callable[[Column], Column]

# Placeholder used in job templates until the caller's cluster ID is known.
CURRENT_CLUSTER_KEY = "DYNAMIC_CURRENT_CLUSTER_ID"
UNKNOWN_CLUSTER = "local"


def _resolve_cloud_node_types(settings: Column) -> Column:
    """Resolve per-cloud node type settings to the values for the row's `cloud`."""

    def resolve_setting(setting: Column) -> Column:
        path = setting["path"]
        is_per_cloud = path[0].isin(*NODE_TYPE_KEYS) & (array_size(path) == 2)
        resolved = when(
            path[1] == col("cloud"), setting.withField("path", F.slice(path, 1, 1))
        )
        return when(is_per_cloud, resolved).otherwise(setting)

    return array_compact(F.transform(settings, resolve_setting))


def cluster_definitions(
    installs: DataFrame, catalog: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the `cluster_name` and JSON `definition` for each install that needs a cluster."""
    demos = catalog.where("create_cluster IS NOT FALSE")
    name_override = array(
        leaf(lit(["cluster_name"]), lit("{{CLUSTER_NAME}}"), "text", "install")
    )
    merged = compute_once(
        cluster_settings(demos, files),
        chosen=_resolve_cloud_node_types(col("settings")),
    )
    templates = merged.where(
        "array_contains(chosen.path, array('node_type_id'))"
    ).select(
        "demo_name",
        "cloud",
        unflatten_settings(merge_settings("chosen", name_override)).alias("template"),
    )
    requests = join_installs(
        with_cloud(installs.where(f"NOT {ON_CURRENT_CLUSTER}")),
        demos.select("demo_name", *NAMESPACE_COLUMNS),
    )
    values = map_concat(
        template_values(), create_map(lit("CLUSTER_NAME"), cluster_name())
    )
    return lookup_join(requests, templates, ["demo_name", "cloud"]).select(
        "install_id",
        "cloud",
        cluster_name().alias("cluster_name"),
        render_json_template("template", values).alias("definition"),
    )


def install_cluster_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON cluster creation payload for each install that needs a cluster.

    Merges the config layers, selects node types for the install's cloud and renders templates.
    `definition` is null if the cloud has no defaults or no node type.
    """
    tables = read_tables(spark, data_dir, "installs", "demo_catalog", "stored_files")
    return cluster_definitions(*tables).drop("cluster_name")


def _transform_objects(items: Column, transform: Edit) -> Column:
    """Apply `transform` to the fields of each object in a JSON array, preserving other elements."""

    def transform_item(item: Column) -> Column:
        fields = members(item)
        return when(isnotnull(fields), to_variant_object(transform(fields))).otherwise(
            item
        )

    return coalesce(F.transform(elements(items), transform_item).cast("variant"), items)


def _with_cluster_defaults(fields: Column) -> Column:
    def apply_defaults(name: Column, value: Column) -> Column:
        settings = flatten_settings(to_json(value), "workflow")
        merged = parse_json(
            unflatten_settings(
                let(settings, lambda overrides: merge_settings("defaults", overrides))
            )
        )
        return when(
            (name == "new_cluster") & isnotnull(members(value)), merged
        ).otherwise(value)

    return transform_values(fields, apply_defaults)


def _bind_to_serverless(task: Column) -> Column:
    task_variant = to_variant_object(task)
    base_task = without_members(
        task, "new_cluster", "job_cluster_key", "existing_cluster_id", "libraries"
    )
    with_environment = with_members(
        base_task, environment_key=environment_key(task_variant)
    )
    return when(size(task_packages(task_variant)) > 0, with_environment).otherwise(
        base_task
    )


def _bind_to_current_cluster(task: Column) -> Column:
    placeholder = lit("{{" + CURRENT_CLUSTER_KEY + "}}")
    bound_task = with_members(
        without_members(task, "job_cluster_key"), existing_cluster_id=placeholder
    )
    return when(map_contains_key(task, "job_cluster_key"), bound_task).otherwise(task)


def _environments(settings: Column) -> Column:
    def build_environment(task: Column) -> Column:
        packages = task_packages(task)
        spec = struct(
            lit(SERVERLESS_CLIENT).alias("client"), packages.alias("dependencies")
        )
        environment = struct(
            environment_key(task).alias("environment_key"), spec.alias("spec")
        )
        return when(size(packages) > 0, environment)

    return entries(F.transform(elements(settings, "$.tasks"), build_environment))


def job_templates(jobs: DataFrame) -> DataFrame:
    """Add `template`: the JSON `settings` with cluster `defaults` and `runs_on` applied."""
    runs_on = col("runs_on")

    def bind_to_compute(task: Column) -> Column:
        return (
            when(runs_on == "serverless", _bind_to_serverless(task))
            .when(runs_on == "current_cluster", _bind_to_current_cluster(task))
            .otherwise(task)
        )

    def transform_arrays(fields: Column, names: list[str], transform: Edit) -> Column:
        return transform_values(
            fields,
            lambda name, v: when(
                name.isin(names), _transform_objects(v, transform)
            ).otherwise(v),
        )

    applicable_fields = map_filter(
        members("settings"),
        lambda name, _: (name != "job_clusters") | (runs_on == "job_cluster"),
    )
    with_defaults = transform_arrays(
        applicable_fields, ["tasks", "job_clusters"], _with_cluster_defaults
    )
    jobs = compute_once(
        jobs,
        fields=transform_arrays(with_defaults, ["tasks"], bind_to_compute),
        wanted=_environments(col("settings")),
    )
    final_fields = when(
        expr("runs_on = 'serverless' AND size(wanted) > 0"),
        with_members("fields", environments=to_variant_object("wanted")),
    ).otherwise(col("fields"))
    return jobs.withColumn("template", to_json(to_variant_object(final_fields)))


def job_definitions(
    installs: DataFrame,
    callers: DataFrame,
    catalog: DataFrame,
    files: DataFrame,
    assets: DataFrame,
) -> DataFrame:
    """Return the JSON `definition` of every parseable workflow in each install."""
    requests = with_cloud(installs).withColumn("runs_on", expr(RUNS_ON))
    # Transform the JSON once per demo, cloud and compute type rather than once per install.
    join_keys = ["demo_name", "cloud", "runs_on"]
    jobs = (
        workflows(catalog)
        .where(isnotnull(members("settings")))
        .join(requests.select(*join_keys).distinct(), "demo_name")
        .withColumn(
            "defaults",
            entries(cloud_defaults(files, JOB_CLUSTER_DEFAULTS)[col("cloud")]),
        )
    )
    templates = job_templates(jobs).select(*join_keys, "workflow_index", "template")
    requests = (
        join_installs(requests, catalog.select("demo_name", *NAMESPACE_COLUMNS))
        .join(
            pick_warehouses(installs, assets).select("install_id", "warehouse_id"),
            "install_id",
        )
        .join(callers, "install_id", "left")
    )
    compute_ids = {
        "SHARED_WAREHOUSE_ID": col("warehouse_id").cast("string"),
        CURRENT_CLUSTER_KEY: coalesce(non_empty("cluster_id"), lit(UNKNOWN_CLUSTER)),
    }
    rendered = render_json_template(
        "template", map_concat(template_values(), map_of(compute_ids))
    )
    return lookup_join(requests, templates, join_keys, "inner").select(
        "install_id",
        "workflow_index",
        "runs_on",
        with_dataflow_uids(rendered).alias("definition"),
    )


def install_job_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON job creation payload for every workflow in each install.

    Job clusters inherit the cloud's defaults, or are replaced by the caller's cluster ID when
    running on that cluster. On serverless compute, libraries become environments. Placeholders are
    rendered, including dataflow and warehouse IDs; those without a value are left unchanged.
    """
    table_names = (
        "installs",
        "install_callers",
        "demo_catalog",
        "stored_files",
        "workspace_assets",
    )
    return job_definitions(*read_tables(spark, data_dir, *table_names))
