"""Customize a demo's code files, dashboards, SQL and tracking URLs for each install."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    col,
    explode,
    expr,
    posexplode,
    transform,
    when,
)

from demoyard.catalog.entries import DASHBOARD_ENDING, DASHBOARD_FOLDER, clean_paths
from demoyard.functions.arrays import entries
from demoyard.functions.paths import lineage, parent_of
from demoyard.functions.templates import render_template, unknown_keys
from demoyard.functions.text import concat_parts, replace_first
from demoyard.install.context import (
    NAMESPACE_COLUMNS,
    join_installs,
    filter_installed_demos,
    template_values,
)
from demoyard.install.namespaces import retarget_code, retarget_dashboard
from demoyard.operators.lookup import lookup_join
from demoyard.operators.projection import compute_once
from demoyard.sources.output import JobOutput
from demoyard.sources.stores import (
    deduplicate_by_path,
    get_code_files,
    filter_store_objects,
    with_content,
)
from demoyard.sources.tables import read_tables
from demoyard.usage.tracker import build_tracker_url

# Matches the empty room UID placeholder in a dashboard definition.
ROOM_ID_PLACEHOLDER_PATTERN = r'"overrideId"\s*:\s*""'


def customize_code_files(
    installs: DataFrame, catalog: DataFrame, files: DataFrame
) -> DataFrame:
    """Return one row per install and demo code file (Python or SQL), with rewritten `content`."""
    file_ancestors = get_code_files(files).select(
        "file_id",
        "file_path",
        explode(lineage(parent_of("file_path"))).alias("demo_path"),
    )
    demos = filter_installed_demos(
        catalog.select("demo_name", "demo_path", *NAMESPACE_COLUMNS), installs
    )
    demo_files = lookup_join(file_ancestors, demos, ["demo_path"], "inner")
    return join_installs(
        installs, with_content(demo_files, get_code_files(files))
    ).select(
        "install_id",
        "demo_path",
        "file_path",
        retarget_code("content").alias("content"),
    )


def install_code_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite each demo's Python and SQL files to use each install's catalog and schema.

    Writes `installed_code_files`, one row per install and file.
    """
    tables = read_tables(spark, data_dir, "installs", "demo_catalog", "stored_files")
    customized = customize_code_files(*tables).drop("demo_path")
    return JobOutput(spark, output_dir).publish("installed_code_files", customized)


def customize_dashboards(
    installs: DataFrame, catalog: DataFrame, files: DataFrame
) -> DataFrame:
    """Return one row per install and dashboard, with a null `definition` if the file is missing."""
    path = concat_parts(
        col("demo_path"), f"/{DASHBOARD_FOLDER}/", col("board.id"), DASHBOARD_ENDING
    )
    dashboard_entries = filter_installed_demos(catalog, installs).select(
        "demo_name",
        "demo_path",
        *NAMESPACE_COLUMNS,
        posexplode(entries("dashboards")).alias("dashboard_index", "board"),
    )
    repo_files = filter_store_objects(files, "repo").where(
        col("file_path").endswith(DASHBOARD_ENDING)
    )
    dashboards = lookup_join(
        dashboard_entries.withColumn("file_path", path),
        deduplicate_by_path(repo_files),
        ["file_path"],
    )
    joined = compute_once(
        join_installs(installs, with_content(dashboards, repo_files)),
        room_uid=expr(
            "get(filter(created, c -> c.kind = 'room' AND c.id = board.room_id), 0).uid"
        ),
        retargeted=retarget_dashboard("content"),
    )
    with_room_uid = replace_first(
        "retargeted",
        ROOM_ID_PLACEHOLDER_PATTERN,
        concat_parts('"overrideId": "', col("room_uid"), '"'),
    )
    definition = when(expr("room_uid <> ''"), with_room_uid).otherwise(
        col("retargeted")
    )
    return joined.select(
        "install_id",
        "dashboard_index",
        expr("replace(board.name, '/', '') AS display_name"),
        "room_uid",
        definition.alias("definition"),
        "file_path",
    )


def install_dashboards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set each dashboard's catalog, schema, room UID and sanitized name for every install.

    Writes `installed_dashboards`, and `missing_dashboards` for definitions not found in the
    repository.
    """
    tables = read_tables(spark, data_dir, "installs", "demo_catalog", "stored_files")
    output = JobOutput(spark, output_dir)
    customized = output.publish("installed_dashboards", customize_dashboards(*tables))
    missing = customized.where("definition IS NULL").select(
        "install_id", "dashboard_index", "file_path"
    )
    output.publish("missing_dashboards", missing)
    return customized.drop("file_path")


def render_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each demo's SQL statement templates with each install's values.

    Statements with unknown keys are not rendered; those keys are listed in `unknown_keys`.
    """
    installs, catalog = read_tables(spark, data_dir, "installs", "demo_catalog")
    statements = (
        catalog.select(
            "demo_name",
            *NAMESPACE_COLUMNS,
            posexplode(entries("sql_queries")).alias("batch_index", "batch"),
        )
        .select("*", posexplode(entries("batch")).alias("statement_index", "statement"))
        .drop("batch")
    )
    joined = compute_once(join_installs(installs, statements), values=template_values())
    can_render = expr("size(unknown) = 0")
    return compute_once(joined, unknown=unknown_keys("statement", "values")).select(
        "install_id",
        "batch_index",
        "statement_index",
        when(can_render, render_template("statement", "values")).alias("rendered"),
        when(~can_render, array_join("unknown", ",")).alias("unknown_keys"),
    )


def tracker_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build usage-tracking URLs for every install and each of its notebooks."""
    installs, catalog = read_tables(spark, data_dir, "installs", "demo_catalog")
    notebooks = array_prepend(
        transform(clean_paths(), lambda path: concat_parts("/", path)), ""
    )
    events = catalog.select(
        "demo_name", "category", explode(notebooks).alias("notebook")
    )
    events = events.withColumn("event", expr("IF(notebook = '', 'INSTALL', 'VIEW')"))
    url = build_tracker_url(col("event"), col("notebook"))
    return join_installs(installs, events).select(
        "install_id", "event", "notebook", url.alias("url")
    )
