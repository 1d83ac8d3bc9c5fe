"""Validate install requests and record the entries installed by accepted requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode, regexp_replace, size

from demoyard.catalog.entries import notebook_entries
from demoyard.functions.paths import clean_path
from demoyard.install.context import (
    CATALOG_NAME,
    NAMESPACE_COLUMNS,
    ON_CURRENT_CLUSTER,
    SCHEMA_NAME,
    join_installs,
)
from demoyard.operators.latest import keep_min_by_key
from demoyard.operators.lookup import lookup_join
from demoyard.plans.concurrency import run_concurrently
from demoyard.sources.output import JobOutput
from demoyard.sources.scratch import materialize
from demoyard.sources.stored import StoredTable
from demoyard.sources.tables import read_tables

_STATUS = f"""
    CASE WHEN demo_name IS NULL THEN 'not_found'
         WHEN lifecycle = 'removed' THEN 'removed'
         WHEN coalesce(target_catalog, target_schema) IS NOT NULL
              AND custom_schema_supported IS NOT TRUE THEN 'custom_schema_unsupported'
         WHEN contains({CATALOG_NAME}, '-') OR contains({SCHEMA_NAME}, '-') THEN 'bad_name'
         ELSE 'ok' END"""

_BASE_FOLDER = """
    CASE WHEN install_path IS NULL THEN current_folder
         WHEN startswith(install_path, '/') THEN install_path
         WHEN startswith(install_path, './') THEN current_folder || substr(install_path, 2)
         ELSE current_folder || '/' || install_path END"""


def resolve_installs(installs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolve the demo, status, namespace and folder for each install request.

    A former name resolves to the renamed demo, even if another demo now uses that name.
    """
    demos = catalog.select(
        "demo_name",
        "lifecycle",
        *NAMESPACE_COLUMNS,
        size(notebook_entries()).alias("entries"),
        expr(
            "posexplode(array(demo_name) || coalesce(former_names, array())) AS (place, typed)"
        ),
    ).selectExpr("* EXCEPT (place)", "place = 0 AS is_own_name")
    demo_lookup = keep_min_by_key(demos, ["typed"], ["is_own_name", "demo_name"])
    return (
        lookup_join(
            installs.withColumnRenamed("demo_name", "typed"), demo_lookup, ["typed"]
        )
        .withColumn("status", expr(_STATUS))
        .withColumn("base", regexp_replace(expr(_BASE_FOLDER), r"/\z", ""))
        .selectExpr(
            "install_id",
            "demo_name AS resolved_name",
            "status",
            f"{CATALOG_NAME} AS catalog_name",
            f"{SCHEMA_NAME} AS schema_name",
            "IF(status = 'ok', base || '/' || demo_name, NULL) AS demo_folder",
            f"IF(status = 'ok', {ON_CURRENT_CLUSTER}, NULL) AS on_current_cluster",
            "IF(status = 'ok', entries, NULL) AS entry_count",
        )
    )


def delivered_entries(accepted: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the target workspace path of every entry in each accepted install."""
    entries = catalog.select(
        "demo_name", posexplode(notebook_entries()).alias("entry_index", "entry")
    )
    return join_installs(
        accepted.selectExpr("install_id", "resolved_name AS demo_name", "demo_folder"),
        entries.select(
            "demo_name", "entry_index", clean_path("entry.path").alias("path")
        ),
    ).selectExpr(
        "install_id", "entry_index", "demo_folder || '/' || path AS target_path"
    )


def record_installs(
    table: StoredTable, rows: DataFrame, install_id: int | None
) -> None:
    """Overwrite the whole table, or only the rows for `install_id` if it is given."""
    if install_id is None or not table.exists():
        table.replace(rows)
    elif not rows.isEmpty():
        table.upsert(rows, ["install_id"])
    elif not table.read().where(col("install_id") == install_id).isEmpty():
        table.replace(table.read().where(col("install_id") != install_id))


def install_demos(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    install_id: int | None = None,
) -> DataFrame:
    """Resolve demo names and target paths for all install requests, or only for `install_id`.

    Writes `accepted_installs`, `refused_installs` (with the reason) and `installed_entries`.
    Reprocessing an install replaces its existing rows.
    """
    installs, catalog = read_tables(spark, data_dir, "installs", "demo_catalog")
    if install_id is not None:
        installs = installs.where(col("install_id") == install_id)
    resolved = materialize(resolve_installs(installs, catalog))
    accepted = resolved.where("status = 'ok'").drop("status")
    refused = resolved.where("status <> 'ok'").selectExpr(
        "install_id", "resolved_name", "status AS reason"
    )
    tables = {
        "accepted_installs": accepted,
        "refused_installs": refused,
        "installed_entries": delivered_entries(accepted, catalog),
    }
    output = JobOutput(spark, output_dir)
    writes = [
        partial(record_installs, output.table(name), df, install_id)
        for name, df in tables.items()
    ]
    run_concurrently(spark, writes)
    return resolved
