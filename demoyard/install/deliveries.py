"""End-to-end install pipeline, from install requests to the items delivered to a workspace."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    forall,
    lit,
    posexplode,
    size,
    when,
)

from demoyard.catalog.entries import clean_paths
from demoyard.functions.arrays import entries
from demoyard.functions.paths import lineage
from demoyard.functions.templates import render_template, unknown_keys
from demoyard.install.assets import get_asset_table, upsert_assets
from demoyard.install.calls import record_installs, resolve_installs
from demoyard.install.compute import cluster_tags
from demoyard.install.content import customize_code_files, customize_dashboards
from demoyard.install.context import (
    DEMO_FOLDER,
    NAMESPACE_COLUMNS,
    asset_name,
    join_installs,
    filter_installed_demos,
    template_values,
)
from demoyard.install.definitions import cluster_definitions, job_definitions
from demoyard.install.notebooks import customize_pages
from demoyard.install.rooms import room_payload, room_texts, transform_room_texts
from demoyard.install.workflows import declared_assets
from demoyard.notebooks.pages import with_model
from demoyard.operators.latest import keep_max_by_key
from demoyard.operators.lookup import lookup_join
from demoyard.operators.projection import compute_once
from demoyard.plans.concurrency import run_concurrently
from demoyard.sources.output import JobOutput
from demoyard.sources.scratch import materialize
from demoyard.sources.tables import read_exports, read_tables

ITEM_KEYS = ["install_id", "kind", "item"]
FOLDER_KEYS = ["org_id", "demo_folder"]
ASSET_KEYS = ["org_id", "kind", "asset_name"]


def install_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    install_id: int | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Run all installs, or only `install_id`, and return each request with its delivered items.

    Former demo names resolve to the renamed demo. A request delivers nothing if it is rejected, or
    if an earlier request owns its folder, unless `overwrite` lets it replace the folder's contents.
    Writes `delivered_items`, `refused_calls`, `undelivered_items` and `start_requests`, and upserts
    clusters, jobs and dataflows into `assets`. A rerun replaces its previous output.
    """
    table_names = (
        "installs",
        "install_callers",
        "demo_catalog",
        "stored_files",
        "workspace_assets",
    )
    installs, callers, catalog, files, assets = read_tables(
        spark, data_dir, *table_names
    )
    requests = materialize(
        resolve_install_requests(installs, catalog, install_id, overwrite)
    )
    accepted = requests.where("status = 'ok'").select(*installs.columns)
    builders = [
        partial(
            _build_notebook_items, accepted, catalog, read_exports(spark, data_dir)
        ),
        partial(_build_file_items, accepted, catalog, files),
        partial(_build_cluster_items, accepted, catalog, files),
        partial(
            _build_job_and_dataflow_items, accepted, callers, catalog, files, assets
        ),
        partial(_build_dashboard_items, accepted, catalog, files),
        partial(_build_room_items, accepted, catalog),
    ]
    item_dfs = run_concurrently(
        spark,
        [lambda build=build: materialize(build()) for build in builders],
        len(builders),
    )
    request_items = requests.selectExpr("install_id", "'call' AS kind", "typed AS item")
    items = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [request_items, *item_dfs],
    )
    items = lookup_join(
        items,
        requests.select("install_id", "status", "demo_name", *FOLDER_KEYS),
        ["install_id"],
        "inner",
    )
    _write_deliveries(items, assets, JobOutput(spark, output_dir), install_id)
    return items.where("problem IS NULL").select(
        "install_id", "status", "kind", "item", "content"
    )


def resolve_install_requests(
    installs: DataFrame, catalog: DataFrame, install_id: int | None, overwrite: bool
) -> DataFrame:
    """Return the install requests with their `status` and resolved demo name and folder.

    When several requests target the same folder, the first wins. With `overwrite`, the last wins
    and the others are marked 'overwritten'.
    """
    is_selected = lit(True) if install_id is None else col("install_id") == install_id
    candidates = installs.where(is_selected) if overwrite else installs
    requests = materialize(
        candidates.join(resolve_installs(candidates, catalog), "install_id")
    )
    owner_agg, conflict_status = (
        (F.max, "overwritten") if overwrite else (F.min, "folder_exists")
    )
    owners = (
        requests.where("status = 'ok'")
        .groupBy(*FOLDER_KEYS)
        .agg(owner_agg("install_id").alias("owner"))
    )
    parent_folder = "left(demo_folder, length(demo_folder) - length(resolved_name) - 1)"
    resolved_columns = {
        "status": expr(f"IF(install_id <> owner, '{conflict_status}', status)"),
        "typed": col("demo_name"),
        "demo_name": col("resolved_name"),
        "current_folder": expr(parent_folder),
    }
    return lookup_join(requests.where(is_selected), owners, FOLDER_KEYS).withColumns(
        resolved_columns
    )


def _build_notebook_items(
    installs: DataFrame, catalog: DataFrame, exports: DataFrame
) -> DataFrame:
    """Build an item from each notebook's latest readable export, or set `problem` if it has none."""
    page_keys = ["demo_name", "notebook_path"]
    declared_pages = materialize(
        filter_installed_demos(catalog, installs)
        .select("demo_name", explode(clean_paths()))
        .toDF(*page_keys)
    )
    candidates = with_model(
        lookup_join(
            exports.where("run_id IS NULL"), declared_pages, page_keys, "left_semi"
        )
    )
    latest_exports = candidates.groupBy(*page_keys).agg(
        expr(
            "max(IF(model IS NULL, NULL, (exported_at, export_id))).export_id AS export_id"
        ),
        lit("unreadable").alias("problem"),
    )
    sources = materialize(declared_pages.join(latest_exports, page_keys, "left"))
    pages = lookup_join(
        exports, sources.select("export_id"), ["export_id"], "left_semi"
    )
    customized = customize_pages(installs, catalog, pages).selectExpr(
        "install_id", "notebook_path", "array_join(commands, '\n') AS content", "html"
    )
    unavailable = join_installs(
        installs, sources.where("export_id IS NULL")
    ).selectExpr("install_id", "notebook_path", "nvl(problem, 'missing') AS problem")
    items = customized.unionByName(unavailable, allowMissingColumns=True)
    return _with_item_path(
        items, installs, "notebook", expr("'/' || notebook_path")
    ).drop(page_keys[1])


def _build_file_items(
    installs: DataFrame, catalog: DataFrame, files: DataFrame
) -> DataFrame:
    relative_path = expr("substr(file_path, length(demo_path) + 1)")
    customized = customize_code_files(installs, catalog, files)
    return _with_item_path(customized, installs, "file", relative_path).drop(
        "file_path", "demo_path"
    )


def _with_item_path(
    df: DataFrame, installs: DataFrame, kind: str, relative_path: Column
) -> DataFrame:
    folders = installs.selectExpr("install_id", f"{DEMO_FOLDER} AS item")
    joined = lookup_join(df, folders, ["install_id"], "inner")
    return joined.withColumns(
        {"kind": lit(kind), "item": concat("item", relative_path)}
    )


def _build_cluster_items(
    installs: DataFrame, catalog: DataFrame, files: DataFrame
) -> DataFrame:
    return cluster_definitions(installs, catalog, files).selectExpr(
        "install_id",
        "'cluster' AS kind",
        "cluster_name AS item",
        "definition AS content",
        "cluster_name AS asset_name",
    )


def _build_dashboard_items(
    installs: DataFrame, catalog: DataFrame, files: DataFrame
) -> DataFrame:
    return customize_dashboards(installs, catalog, files).selectExpr(
        "install_id",
        "'dashboard' kind",
        "string(dashboard_index) item",
        "definition AS content",
    )


def _build_job_and_dataflow_items(
    installs: DataFrame,
    callers: DataFrame,
    catalog: DataFrame,
    files: DataFrame,
    assets: DataFrame,
) -> DataFrame:
    definitions = job_definitions(installs, callers, catalog, files, assets).selectExpr(
        "install_id", "'job' AS kind", "workflow_index AS entry_index", "definition"
    )
    declared = join_installs(installs, declared_assets(catalog).drop("definition"))
    declared = lookup_join(
        declared, catalog.select("demo_name", *NAMESPACE_COLUMNS), ["demo_name"]
    )
    rendered_name = when(_can_render(col("name")), render_template("name", "values"))
    return (
        compute_once(declared, values=template_values())
        .join(definitions.hint("merge"), ["install_id", "kind", "entry_index"], "left")
        .select(
            "install_id",
            "kind",
            expr("string(entry_index) AS item"),
            when(expr("kind = 'job'"), col("definition"))
            .otherwise(rendered_name)
            .alias("content"),
            coalesce(rendered_name, asset_name("name")).alias("asset_name"),
            "start_now",
        )
    )


def _build_room_items(installs: DataFrame, catalog: DataFrame) -> DataFrame:
    rooms = catalog.select(
        "demo_name",
        *NAMESPACE_COLUMNS,
        posexplode(entries("rooms")).alias("place", "room"),
    )
    joined = compute_once(join_installs(installs, rooms), values=template_values())
    rendered_room = transform_room_texts(
        col("room"), lambda text: render_template(text, "values")
    )
    is_renderable = forall(room_texts(col("room")), _can_render)
    return compute_once(joined, filled=rendered_room).select(
        "install_id",
        lit("room").alias("kind"),
        expr("string(place) AS item"),
        when(is_renderable, room_payload(col("filled"))).alias("content"),
    )


def _can_render(text: Column) -> Column:
    return size(unknown_keys(text, "values")) == 0


def _get_undelivered_items(items: DataFrame) -> DataFrame:
    """Return the items without content, excluding notebook entries that were delivered as files."""
    file_paths = items.where("kind = 'file'").select(
        "install_id", explode(lineage("item"))
    )
    file_paths = file_paths.toDF("install_id", "item").withColumn(
        "kind", lit("notebook")
    )
    problem_expr = """
        CASE kind WHEN 'notebook' THEN problem WHEN 'file' THEN 'unreadable'
                  WHEN 'dashboard' THEN 'missing' ELSE 'no_definition' END AS problem"""
    empty_items = items.where("content IS NULL AND kind <> 'call'").selectExpr(
        *ITEM_KEYS, problem_expr
    )
    return empty_items.join(file_paths, ITEM_KEYS, "left_anti")


def _write_deliveries(
    items: DataFrame, assets: DataFrame, output: JobOutput, install_id: int | None
) -> None:
    """Write the delivered items and the reports, and upsert the delivered assets."""
    delivered = items.where("status = 'ok' AND (content IS NOT NULL OR kind = 'call')")
    asset_items = delivered.where("asset_name IS NOT NULL")
    request_expr = "IF(kind = 'job', 'run_now', 'full_refresh') AS request"
    reports = {
        "refused_calls": items.where("status <> 'ok'").selectExpr(
            "install_id", "status AS reason"
        ),
        "start_requests": asset_items.where("start_now").selectExpr(
            "install_id", *ASSET_KEYS, request_expr
        ),
        "undelivered_items": _get_undelivered_items(items),
    }

    def merge_assets() -> None:
        tags = when(expr("kind = 'cluster'"), cluster_tags("demo_name")).alias(
            "custom_tags"
        )
        updates = asset_items.select(
            *ASSET_KEYS, "install_id", "item", expr("content AS definition"), tags
        )
        latest_updates = keep_max_by_key(updates, ASSET_KEYS, ["install_id", "item"])
        upsert_assets(
            get_asset_table(output, "assets", assets), latest_updates, ASSET_KEYS
        )

    contents = delivered.selectExpr(
        *FOLDER_KEYS, *ITEM_KEYS, "coalesce(html, content) AS content"
    )
    writes = [
        partial(record_installs, output.table(name), df, install_id)
        for name, df in reports.items()
    ]
    writes += [
        partial(output.table("delivered_items").upsert, contents, FOLDER_KEYS),
        merge_assets,
    ]
    run_concurrently(output.spark, writes)
