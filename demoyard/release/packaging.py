"""Package demo sources into release artifacts."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    to_variant_object,
    transform,
    when,
    zeroifnull,
)

from demoyard.catalog.entries import notebook_entries
from demoyard.functions import ColumnOrName, as_column
from demoyard.functions.arrays import let
from demoyard.functions.exact_json import parse_exact, restore_marked_values
from demoyard.functions.json_values import (
    is_true,
    get_member,
    members,
    value_at,
    with_members,
)
from demoyard.functions.paths import clean_path, collapse_climbs
from demoyard.functions.text import replace_each
from demoyard.notebooks.pages import (
    editable_cells,
    encode_page,
    contains_marker,
    rewrite_commands,
    with_fields,
    with_model,
)
from demoyard.operators.lookup import lookup_join
from demoyard.operators.projection import compute_once
from demoyard.operators.sizing import materialize_if_large
from demoyard.runs.history import get_test_job_per_demo, with_test_run
from demoyard.sources.output import JobOutput
from demoyard.sources.stores import deduplicate_by_path, filter_store_objects
from demoyard.sources.tables import read_exports, read_table, read_tables

DEFAULT_ENV_VERSION = 2

# Internal build workspace names and their user-facing replacements.
BUILD_NAMES = (("demos__build", "demos"), ("build-lab", "xxxx"))

OLD_GLOBAL_SETUP = "00-global-setup"
GLOBAL_SETUP = "00-global-setup-v2"
UNCOMMENT_MARKER = "UNCOMMENT_FOR_DEMO"
HIDE_MARKER = "#hide_this_code"
DRY_RUN_RESULT = "This query is syntactically valid"

SOURCE_COLUMNS = ("pre_run", "run_id", "object_type", "file_id")


def build_manifest_entries(
    catalog: DataFrame, assets: DataFrame, job_runs: DataFrame, files: DataFrame
) -> DataFrame:
    """Return every bundle entry with its `status`, source and `bundle_file`.

    Pre-run notebooks are sourced from their test task, including results. All other entries are
    sourced from the repository.
    """
    run_tasks_expr = (
        "transform(tasks, task -> struct(task.task_key, task.notebook_path)) AS ran"
    )
    demos = catalog.where("bundle").select("demo_name", "demo_path", "notebooks")
    entries = (
        with_test_run(
            demos,
            get_test_job_per_demo(assets),
            job_runs,
            "result_state",
            run_tasks_expr,
        )
        .select("*", posexplode(notebook_entries()).alias("entry_index", "entry"))
        .withColumn("clean_path", clean_path("entry.path"))
        .select(
            "demo_name",
            "entry_index",
            "clean_path",
            "entry.pre_run",
            "run_id",
            "result_state",
            expr(
                "get(filter(ran, task -> endswith(task.notebook_path, clean_path)), 0) AS task"
            ),
            collapse_climbs(expr("demo_path || '/' || entry.path")).alias("file_path"),
        )
    )
    status_expr = """
        CASE WHEN pre_run AND result_state IS DISTINCT FROM 'SUCCESS' THEN 'run_not_ok'
             WHEN pre_run THEN IF(task IS NULL, 'no_task', 'ok')
             WHEN object_type IS NULL THEN 'missing'
             WHEN object_type IN ('NOTEBOOK', 'DIRECTORY', 'FILE') THEN 'ok'
             ELSE 'unsupported' END"""
    return (
        lookup_join(
            entries,
            deduplicate_by_path(filter_store_objects(files, "repo"), "object_type"),
            ["file_path"],
        )
        .withColumn("status", expr(status_expr))
        .selectExpr(
            "demo_name",
            "entry_index",
            "clean_path",
            "status",
            "IF(pre_run AND status = 'ok', task.task_key, NULL) AS task_key",
            """clean_path || CASE WHEN status <> 'ok' THEN NULL
                                  WHEN pre_run OR object_type = 'NOTEBOOK' THEN '.html'
                                  WHEN object_type = 'DIRECTORY' THEN '.zip'
                                  ELSE '' END AS bundle_file""",
            *SOURCE_COLUMNS,
        )
    )


def package_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve the source and output file name of every bundle entry.

    Writes all entries to `manifest` and those without a source to `blocking_entries`.
    """
    tables = read_tables(
        spark, data_dir, "demo_catalog", "workspace_assets", "job_runs", "stored_files"
    )
    output = JobOutput(spark, output_dir)
    manifest = output.publish(
        "manifest", build_manifest_entries(*tables).drop(*SOURCE_COLUMNS)
    )
    output.publish(
        "blocking_entries",
        manifest.where("status <> 'ok'").drop("task_key", "bundle_file"),
    )
    return manifest


def without_build_traces(text: ColumnOrName, white_space: str = r"\s") -> Column:
    """Uncomment marked lines, replace build names and rewrite the global setup path to `./`."""
    text = as_column(text)
    uncomment_pattern = rf"[#-]{{1,2}}{white_space}*+{UNCOMMENT_MARKER} ?"
    has_marker = text.contains(UNCOMMENT_MARKER)
    uncommented = when(
        has_marker, regexp_replace(text, uncomment_pattern, "")
    ).otherwise(text)
    renamed = replace_each(uncommented, BUILD_NAMES)
    cleaned = regexp_replace(
        renamed, rf"(?:\.\./)*+_resources/({GLOBAL_SETUP})", "./$1"
    )
    # Most text contains none of these tokens, and substring checks are far cheaper than rewriting.
    token_checks = [
        text.contains(token) for token in (*dict(BUILD_NAMES), GLOBAL_SETUP)
    ]
    return when(reduce(or_, token_checks, has_marker), cleaned).otherwise(text)


def _with_clean_results(cell: Column) -> Column:
    def clean_results(results: Column) -> Column:
        # Results can be arbitrarily nested, so rewrite them as JSON text, where newlines are escaped.
        cleaned_json = without_build_traces(
            results, white_space=r"(?: |\\[tnfr]|\\u000B)"
        )
        updated_results = let(
            cleaned_json, lambda text: when(text != results, parse_exact(text))
        )
        return let(
            updated_results,
            lambda parsed: when(isnotnull(parsed), with_fields(cell, results=parsed)),
        )

    return coalesce(
        let(
            restore_marked_values(to_json(get_member(cell["source"], "results"))),
            clean_results,
        ),
        cell,
    )


def _with_hide_flags(cell: Column) -> Column:
    text = cell["text"]
    results = get_member(cell["source"], "results")
    has_dry_run_message = value_at(results, "$.data[0][0]").startswith(DRY_RUN_RESULT)
    is_dry_run = (
        value_at(get_member(results, "type")) == "table"
    ) & has_dry_run_message

    def set_flag_if(target_cell: Column, flag: str, condition: Column) -> Column:
        return when(condition, with_fields(target_cell, **{flag: lit(True)})).otherwise(
            target_cell
        )

    return let(
        set_flag_if(cell, "hideCommandCode", contains_marker(text, HIDE_MARKER)),
        lambda updated_cell: set_flag_if(
            updated_cell, "hideCommandResult", text.contains("%run ") | is_dry_run
        ),
    )


def _any_contains(texts: ColumnOrName, substring: str) -> Column:
    return exists(texts, lambda text: text.contains(substring))


def has_old_setup(cleaned_texts: ColumnOrName) -> Column:
    """Check whether cleaned commands reference the legacy global setup but not the current one."""
    return ~_any_contains(cleaned_texts, GLOBAL_SETUP) & _any_contains(
        cleaned_texts, OLD_GLOBAL_SETUP
    )


def package_pages(pages: DataFrame) -> DataFrame:
    """Clean pages for release. Requires each page's `model` and its demo's `env_version`.

    Replaces `html` (null if unreadable) and adds the cleaned `cells`, `env_client`,
    `needs_global_setup` and `status`. Pages that still reference the legacy global setup get the
    status 'rejected'.
    """
    cleaned_cells = rewrite_commands(editable_cells("model"), without_build_traces)
    client_version = regexp_extract(
        value_at("model", "$.environmentMetadata.client"), r"\A\d{1,9}\z", 0
    )
    pages = compute_once(
        pages,
        cells=transform(
            transform(cleaned_cells, _with_clean_results), _with_hide_flags
        ),
        env_client=greatest(
            zeroifnull(client_version.try_cast("int")),
            coalesce("env_version", lit(DEFAULT_ENV_VERSION)),
        ),
    )
    environment = with_members(
        members("model", "$.environmentMetadata"),
        client=col("env_client").cast("string"),
    )
    encoded_html = encode_page(
        "html", "model", "cells", environmentMetadata=to_variant_object(environment)
    )
    status = (
        when(isnull("model"), "unreadable")
        .when(has_old_setup("cells.text"), "rejected")
        .otherwise("ok")
    )
    return pages.withColumns(
        {
            "needs_global_setup": _any_contains("cells.text", GLOBAL_SETUP),
            "status": status,
            "html": when(isnotnull("model"), encoded_html),
        }
    )


def package_notebooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean all exported notebooks for release and return one row per packaged cell.

    Removes build markers, hides marked code and noisy results, and raises the environment version
    to at least the demo's. Overwrites `packaged_pages`. Pages that cannot be released have null
    `html` there and are listed with the reason in `unpackaged_pages`.
    """

    def summarize_cell(cell: Column, index: Column) -> Column:
        return struct(
            index.alias("cell_index"),
            cell["text"].alias("command"),
            is_true(get_member(cell["source"], "hideCommandCode")).alias("hide_code"),
            is_true(get_member(cell["source"], "hideCommandResult")).alias(
                "hide_result"
            ),
        )

    env_versions = read_table(spark, data_dir, "demo_catalog").select(
        "demo_name", "env_version"
    )
    env_versions = env_versions.where(col("env_version") != DEFAULT_ENV_VERSION)
    exports = lookup_join(
        read_exports(spark, data_dir), materialize_if_large(env_versions), ["demo_name"]
    )
    pages = package_pages(with_model(exports))
    page_columns = ("export_id", "demo_name", "notebook_path", "status")
    is_valid = expr("status = 'ok'")
    output = JobOutput(spark, output_dir)
    packaged_pages = output.publish(
        "packaged_pages",
        pages.select(
            *page_columns,
            when(is_valid, col("html")).alias("html"),
            when(is_valid, transform("cells", summarize_cell)).alias("cells"),
            "env_client",
            "needs_global_setup",
        ),
    )
    output.publish(
        "unpackaged_pages", packaged_pages.where(~is_valid).select(*page_columns)
    )
    return packaged_pages.select(
        "export_id", inline("cells"), "env_client", "needs_global_setup"
    )
