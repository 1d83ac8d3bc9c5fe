"""Idempotent loading of source folders into tables."""

import dataclasses
import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, expr, isnull, lit

from demoyard.functions.paths import basename, is_direct_child
from demoyard.loading.landing import check_landable, land_folder
from demoyard.loading.scans import fetch_and_scan, scan_copies, list_source_files
from demoyard.loading.specs import FEEDBACK, SPEND, FolderSpec
from demoyard.plans.concurrency import run_concurrently
from demoyard.sources.folders import UNREADABLE_NAME_PATTERN, scan_folder
from demoyard.sources.output import JobOutput
from demoyard.sources.schemas import Schema, TableSpec
from demoyard.sources.scratch import materialize
from demoyard.sources.stores import get_origin_files, with_content
from demoyard.sources.tables import read_table

log = logging.getLogger(__name__)

MAX_CONCURRENT_LOADS = 3


def get_bad_records_table_name(table_name: str) -> str:
    """Return the name of the table that stores the records rejected by a load."""
    return f"{table_name}_bad_records"


def load_if_not_exists(
    target: Schema, table_name: str, scan: Callable[[], DataFrame]
) -> DataFrame:
    """Create a table from a folder scan, skipping the scan if the table already exists.

    Bad records are written first, so the table never exists without them.
    """
    table_spec = TableSpec(table_name, "Loaded from files")
    bad_records_spec = TableSpec(
        get_bad_records_table_name(table_name), f"Records that don't fit {table_name}"
    )
    if target.restore(table_spec):
        target.restore(bad_records_spec)
        return target.table(table_name)
    records = scan()
    if "bad_record" in records.columns:
        parsed = materialize(records.hint("rebalance"))
        is_valid = isnull("bad_record")
        target.replace_table(
            bad_records_spec, parsed.where(~is_valid).select("file_path", "bad_record")
        )
        records = parsed.where(is_valid).drop("file_path", "bad_record")
    return target.replace_table(table_spec, records)


def load_folder(
    target: Schema,
    table_name: str,
    folder: str,
    file_format: str,
    layout: str | None = None,
) -> DataFrame:
    """Create a table from a folder accessible to Spark. An existing table is left unchanged."""

    def scan() -> DataFrame:
        records = scan_folder(target.spark, folder, file_format, layout)
        if "bad_record" not in records.columns:
            return records
        file_path = concat(lit(f"{folder}/"), "file_name")
        return records.withColumn("file_path", file_path).drop("file_name")

    return load_if_not_exists(target, table_name, scan)


def load_through_landing(
    target: Schema, files: DataFrame, spec: FolderSpec
) -> DataFrame:
    """Copy a source folder to the landing zone, then create its table from there if missing."""
    folder, landed_files = land_folder(
        files, spec, JobOutput(target.spark, target.folder)
    )
    if not landed_files.where(
        basename("file_path").rlike(UNREADABLE_NAME_PATTERN)
    ).isEmpty():
        scan = partial(scan_copies, with_content(landed_files, files), spec)
        return load_if_not_exists(target, spec.table_name, scan)
    return load_folder(target, spec.table_name, folder, spec.source_format, spec.layout)


def load_with_landing_fallback(
    target: Schema, files: DataFrame, spec: FolderSpec
) -> DataFrame:
    """Load a table directly, or via the landing zone if an origin file can't be fetched or read."""
    folder_files = get_origin_files(files).where(
        is_direct_child("file_path", spec.source_folder)
    )
    source_files = folder_files.where(
        col("file_path").endswith(f".{spec.source_format}")
    )
    if source_files.where("http_status IS DISTINCT FROM 200").isEmpty():
        try:
            return load_if_not_exists(
                target, spec.table_name, partial(fetch_and_scan, files, spec)
            )
        except (PySparkException, Py4JJavaError) as error:
            log.warning("%s can't be read directly: %.300s", spec.source_folder, error)
    return load_through_landing(target, files, spec)


def load_folders(
    target: Schema,
    files: DataFrame,
    specs: Sequence[FolderSpec],
    create_schema: bool = True,
    use_landing_fallback: bool = False,
) -> None:
    """Load each source folder into its table, its landing folder, or its table via landing.

    Existing tables are skipped, so rerunning an interrupted job loads only the missing ones. A
    direct load reads the files available from the origin, or uses `load_with_landing_fallback`
    if `use_landing_fallback` is set.
    """

    def load(spec: FolderSpec) -> None:
        if not spec.table_name:
            land_folder(files, spec, JobOutput(target.spark, target.folder))
        elif spec.landing_folder:
            load_through_landing(target, files, spec)
        elif use_landing_fallback:
            load_with_landing_fallback(target, files, spec)
        else:
            load_if_not_exists(
                target, spec.table_name, partial(fetch_and_scan, files, spec)
            )

    for spec in specs:
        if spec.landing_folder:
            check_landable(spec)
    target.ensure(create_schema)
    run_concurrently(
        target.spark, [partial(load, spec) for spec in specs], MAX_CONCURRENT_LOADS
    )


def summarize_loads(
    target: Schema, files: DataFrame, specs: Sequence[FolderSpec]
) -> DataFrame:
    """Return the number of source files, rows and bad records for each loaded table."""

    def count_rows(df: DataFrame, table_name: str, measure: str) -> DataFrame:
        count_df = df.agg(count("*").alias("amount"))
        return count_df.withColumns(
            {"table_name": lit(table_name), "measure": lit(measure)}
        )

    counts = []
    for spec in specs:
        if name := spec.table_name:
            counts += [
                count_rows(list_source_files(files, spec), name, "file"),
                count_rows(target.table(name), name, "row"),
            ]
            if target.has_table(get_bad_records_table_name(name)):
                counts.append(
                    count_rows(
                        target.table(get_bad_records_table_name(name)), name, "bad"
                    )
                )
    agg_exprs = [
        f"sum(IF(measure = '{m}', amount, 0)) AS {m}_count"
        for m in ("file", "row", "bad")
    ]
    return (
        reduce(DataFrame.union, counts).groupBy("table_name").agg(*map(expr, agg_exprs))
    )


def load_data_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Load the spend and feedback folders into tables and return per-table counts."""
    target = JobOutput(spark, output_dir).schema(schema)
    files = read_table(spark, data_dir, "stored_files")
    load_folders(target, files, [SPEND, FEEDBACK])
    return summarize_loads(target, files, [SPEND, FEEDBACK])


def land_then_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Load the feedback via the landing zone and aggregate it by campaign.

    Intended for workspaces that can't read the origin directly.
    """
    target = JobOutput(spark, output_dir).schema(schema).ensure()
    spec = dataclasses.replace(FEEDBACK, landing_folder="raw_feedback")
    feedback = load_through_landing(
        target, read_table(spark, data_dir, "stored_files"), spec
    )
    return feedback.groupBy("campaign_code").agg(
        expr("count(*) AS feedback_count"),
        expr("count(rating) AS rated_count"),
        expr("avg(rating) AS mean_rating"),
    )
