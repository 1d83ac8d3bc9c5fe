"""Assemble each demo's release artifacts into a bundle."""

import io
import zipfile
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    col,
    concat,
    explode,
    expr,
    from_json,
    isnotnull,
    lit,
    map_contains_key,
    struct,
    to_json,
    transform,
)

from demoyard.catalog.entries import (
    DASHBOARD_ENDING,
    DASHBOARD_FOLDER,
    get_bundled_demos,
    notebook_entries,
)
from demoyard.functions.paths import clean_path, lineage, parent_of
from demoyard.functions.text import concat_parts
from demoyard.notebooks.pages import with_model, with_page_html
from demoyard.operators.latest import keep_min_by_key
from demoyard.operators.lookup import many_to_many_join, lookup_join
from demoyard.plans.concurrency import run_concurrently
from demoyard.plans.stages import stage
from demoyard.release.bundles import SETTINGS_FILE, assess_demos
from demoyard.release.packaging import (
    GLOBAL_SETUP,
    build_manifest_entries,
    package_pages,
)
from demoyard.release.site import (
    render_code_page,
    build_index_pages,
    get_published_paths,
    with_site_page,
)
from demoyard.sources.output import JobOutput
from demoyard.sources.scratch import materialize
from demoyard.sources.stores import (
    deduplicate_by_path,
    detect_code_language,
    filter_store_objects,
    with_content,
)
from demoyard.sources.tables import read_tables

SETUP_PATH = f"_resources/{GLOBAL_SETUP}"

# Columns common to all bundle parts. `shipped` holds the text written to `bundle_file`.
_PART_COLUMNS = ("demo_name", "kind", "path", "bundle_file", "object_type")

_LATEST_EXPORT_EXPR = "max((exported_at, export_id)).export_id AS export_id"


def package_bundles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    demo_name: str | None = None,
) -> DataFrame:
    """Build bundles for all demos, or only `demo_name`, and return their parts.

    Demos whose test failed are skipped. A bundle contains the demo's cleaned pages, files, zipped
    folders, dashboards and settings, its site under `site/`, and the global setup page if required.
    Complete bundles are upserted into `bundle_files` by demo. Incomplete bundles are not published,
    and the parts that block them are written to `bundle_gaps`.
    """
    table_names = (
        "demo_catalog",
        "workspace_assets",
        "job_runs",
        "notebook_exports",
        "stored_files",
    )
    catalog, assets, job_runs, exports, files = read_tables(
        spark, data_dir, *table_names
    )
    selected_demos = (
        catalog if demo_name is None else catalog.where(col("demo_name") == demo_name)
    )
    with stage("gather"):
        bundled_demos = get_bundled_demos(selected_demos).select(
            "demo_name", "repo_id", "task_count"
        )
        eligible_demos = assess_demos(bundled_demos, assets, job_runs).where(
            "outcome <> 'failed'"
        )
        demos = materialize(
            selected_demos.join(eligible_demos, "demo_name", "left_semi")
        )
        parts = build_bundle_parts(
            demos,
            build_manifest_entries(demos, assets, job_runs, files),
            exports,
            files,
        )
        parts = parts.unionByName(
            _build_setup_pages(parts, catalog, exports), allowMissingColumns=True
        )
    with stage("publish"):
        output = JobOutput(spark, output_dir)
        report_columns = ["demo_name", "kind", "path", "status", "source_id"]
        gaps = output.publish(
            "bundle_gaps", parts.where("status <> 'ok'").select(*report_columns)
        )
        complete_demos = materialize(demos.join(gaps, "demo_name", "left_anti"))
        complete_flags = complete_demos.select("demo_name", lit(True).alias("complete"))
        parts = lookup_join(parts, complete_flags, ["demo_name"]).fillna(
            False, ["complete"]
        )
        bundle_contents = build_bundle_contents(
            complete_demos, parts.where("complete"), files
        )
        output.table("bundle_files").upsert(bundle_contents, ["demo_name"])
    return parts.select(*report_columns, "content", "complete")


def build_bundle_parts(
    demos: DataFrame, manifest: DataFrame, exports: DataFrame, files: DataFrame
) -> DataFrame:
    """Return each demo's manifest entries and dashboards with their `status` and content."""
    entries = materialize(
        keep_min_by_key(manifest, ["demo_name", "clean_path"], ["entry_index"])
        .join(demos.select("demo_name", "env_version"), "demo_name")
        .withColumnsRenamed({"clean_path": "path", "status": "listed"})
        .withColumn("object_type", expr("IF(pre_run, 'NOTEBOOK', object_type)"))
        .withColumn("kind", lit("entry"))
    )
    is_page = expr("listed = 'ok' AND object_type = 'NOTEBOOK'")
    file_entries = entries.where(~is_page).selectExpr(
        *_PART_COLUMNS, "listed", "IF(listed = 'ok', file_id, NULL) AS file_id"
    )
    page_parts, file_parts = run_concurrently(
        demos.sparkSession,
        [
            lambda: materialize(_build_page_parts(entries.where(is_page), exports)),
            lambda: materialize(
                _build_file_parts(
                    file_entries.unionByName(_find_dashboard_files(demos, files)), files
                )
            ),
        ],
    )
    return page_parts.unionByName(file_parts, allowMissingColumns=True)


def build_bundle_contents(
    demos: DataFrame, parts: DataFrame, files: DataFrame
) -> DataFrame:
    """Return (demo_name, file, content) rows for the given complete bundles."""
    is_folder = expr("object_type = 'DIRECTORY'")
    text_files = parts.where(~is_folder).select("demo_name", "bundle_file", "shipped")
    text_files = text_files.union(_build_settings(demos, parts)).union(
        _build_site_pages(demos, parts)
    )
    encoded_files = text_files.selectExpr(
        "demo_name", "bundle_file AS file", "binary(shipped) AS content"
    )
    return encoded_files.union(_zip_folders(parts.where(is_folder), files))


def _build_page_parts(entries: DataFrame, exports: DataFrame) -> DataFrame:
    """Package each notebook's latest export: from its test task if pre-run, else the repository."""
    join_keys = ["demo_name", "path", "origin"]
    latest_exports = (
        exports.withColumn(
            "origin", expr("(run_id, nvl2(run_id, task_key, NULL) AS task_key)")
        )
        .where("run_id IS NULL OR task_key IS NOT NULL")
        .groupBy("demo_name", col("notebook_path").alias("path"), "origin")
        .agg(expr(_LATEST_EXPORT_EXPR))
    )
    keyed_entries = entries.withColumn(
        "origin", expr("(IF(pre_run, run_id, NULL) AS run_id, task_key)")
    )
    resolved_entries = keyed_entries.join(latest_exports, join_keys, "left").select(
        *_PART_COLUMNS, "env_version", "export_id"
    )
    return package_pages(
        with_model(with_page_html(resolved_entries, exports))
    ).selectExpr(
        *_PART_COLUMNS,
        "IF(export_id IS NULL, 'missing', status) AS status",
        "export_id AS source_id",
        "IF(status = 'ok', array_join(cells.text, '\n'), NULL) AS content",
        "html AS shipped",
        "needs_global_setup",
    )


def _find_dashboard_files(demos: DataFrame, files: DataFrame) -> DataFrame:
    dashboard_ids = explode(array_distinct(array_compact("dashboards.id")))
    path = concat_parts(DASHBOARD_FOLDER, "/", col("id"), DASHBOARD_ENDING)
    dashboard_entries = demos.withColumn("id", dashboard_ids).select(
        "demo_name",
        lit("dashboard").alias("kind"),
        path.alias("path"),
        path.alias("bundle_file"),
        lit("FILE").alias("object_type"),
        lit("ok").alias("listed"),
        concat_parts(col("demo_path"), "/", path).alias("file_path"),
    )
    is_dashboard = col("file_path").endswith(DASHBOARD_ENDING)
    dashboard_files = filter_store_objects(files, "repo", "FILE").where(is_dashboard)
    return lookup_join(
        dashboard_entries, deduplicate_by_path(dashboard_files), ["file_path"]
    ).drop("file_path")


def _build_file_parts(entries: DataFrame, files: DataFrame) -> DataFrame:
    status_expr = """
        CASE WHEN listed <> 'ok' THEN listed
             WHEN file_id IS NULL THEN 'missing'
             WHEN object_type = 'FILE' AND content IS NULL THEN 'unreadable'
             ELSE 'ok' END AS status"""
    content_expr = "IF(object_type = 'FILE', content, NULL)"
    return with_content(entries, files).selectExpr(
        *_PART_COLUMNS,
        status_expr,
        "file_id AS source_id",
        f"{content_expr} AS content",
        f"{content_expr} AS shipped",
    )


def _build_setup_pages(
    parts: DataFrame, catalog: DataFrame, exports: DataFrame
) -> DataFrame:
    """Return the repository's latest global setup page, unmodified, for each demo that needs it."""
    demo_repos = catalog.select("demo_name", "repo_id")
    setup_exports = exports.where(
        f"run_id IS NULL AND notebook_path = '{SETUP_PATH}'"
    ).drop("html")
    latest_exports = (
        setup_exports.join(demo_repos, "demo_name")
        .groupBy("repo_id")
        .agg(expr(_LATEST_EXPORT_EXPR))
    )
    dependent_demos = (
        parts.where("status = 'ok' AND needs_global_setup")
        .select("demo_name")
        .distinct()
    )
    demo_exports = lookup_join(
        dependent_demos.join(demo_repos, "demo_name"), latest_exports, ["repo_id"]
    )
    pages = with_model(with_page_html(demo_exports, exports)).selectExpr(
        "demo_name",
        "'setup' AS kind",
        f"'{SETUP_PATH}' AS path",
        f"'{SETUP_PATH}.html' AS bundle_file",
        "'NOTEBOOK' AS object_type",
        "nvl2(export_id, IF(model IS NULL, 'unreadable', 'ok'), 'missing') AS status",
        "export_id AS source_id",
        "html AS shipped",
    )
    return materialize(pages)


def _build_settings(demos: DataFrame, parts: DataFrame) -> DataFrame:
    """Serialize each demo's catalog row to JSON, adding object types and any setup page entry."""
    parts_by_path = parts.where("kind <> 'dashboard'").groupBy("demo_name", "path")
    object_types = (
        parts_by_path.agg(F.max("object_type").alias("type"))
        .groupBy("demo_name")
        .agg(expr("map_from_entries(collect_list((path, type))) AS types"))
    )
    setup_entries = from_json(
        lit(f'[{{"path": "{SETUP_PATH}"}}]'), demos.schema["notebooks"].dataType
    )
    has_setup_entry = array_contains(notebook_entries()["path"], SETUP_PATH)
    extra_entries = F.filter(
        setup_entries,
        lambda _: map_contains_key("types", SETUP_PATH) & ~has_setup_entry,
    )
    notebooks = transform(
        concat(notebook_entries(), extra_entries),
        lambda entry: entry.withField(
            "object_type", col("types")[clean_path(entry["path"])]
        ),
    )
    enriched_demos = demos.join(object_types, "demo_name", "left").withColumn(
        "notebooks", notebooks
    )
    return enriched_demos.select(
        "demo_name", lit(SETTINGS_FILE), to_json(struct(*demos.columns))
    )


def _build_site_pages(demos: DataFrame, parts: DataFrame) -> DataFrame:
    entries = parts.where("kind = 'entry'").selectExpr(
        "demo_name", "path AS clean_path", "object_type", "shipped AS html"
    )
    published_entries = lookup_join(
        entries, get_published_paths(demos), ["demo_name", "clean_path"], "left_semi"
    )
    notebooks = published_entries.where("object_type = 'NOTEBOOK'")
    code_files = published_entries.where(
        expr("object_type = 'FILE'") & isnotnull(detect_code_language("clean_path"))
    )
    site_path = expr("'site/' || clean_path || '.html'")
    index_pages = build_index_pages(demos, notebooks.union(code_files))
    return (
        with_site_page(with_model(notebooks))
        .select("demo_name", site_path, "page")
        .union(
            code_files.select(
                "demo_name", site_path, render_code_page("clean_path", "html")
            )
        )
        .union(index_pages.selectExpr("demo_name", "'site/' || file_name", "html"))
    )


def _zip_folders(folders: DataFrame, files: DataFrame) -> DataFrame:
    """Build one ZIP per folder. Files are streamed, so a task buffers only the compressed bytes."""
    archive_keys = ["demo_name", "bundle_file"]
    paths = files.selectExpr("file_id AS source_id", "file_path AS folder")
    folders = materialize(
        folders.select(*archive_keys, "source_id").join(paths, "source_id")
    )
    files_by_ancestor = filter_store_objects(files, "repo", "FILE").select(
        "file_id", "file_path", explode(lineage(parent_of("file_path"))).alias("folder")
    )
    members = many_to_many_join(files_by_ancestor, folders, ["folder"]).selectExpr(
        *archive_keys, "file_id", "substr(file_path, length(folder) + 2) AS name"
    )
    member_contents = with_content(members, files).select(
        *archive_keys, "name", "content"
    )
    return (
        member_contents.unionByName(
            folders.select(*archive_keys), allowMissingColumns=True
        )
        .repartition(*archive_keys)
        .sortWithinPartitions(*archive_keys, "name")
        .mapInArrow(_iter_zip_archives, "demo_name string, file string, content binary")
    )


def _iter_zip_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for (demo_name, bundle_file), members in groupby(
        rows, lambda row: (row["demo_name"], row["bundle_file"])
    ):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for member in filter(lambda row: row["name"], members):
                # ZipInfo defaults to a fixed timestamp, so reruns produce identical bytes.
                entry = zipfile.ZipInfo(member["name"])
                archive.writestr(entry, member["content"] or "", zipfile.ZIP_DEFLATED)
        yield pa.record_batch(
            {
                "demo_name": [demo_name],
                "file": [bundle_file],
                "content": [buffer.getvalue()],
            }
        )
