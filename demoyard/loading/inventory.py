"""File inventory of the stores and the load plan for each demo."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, posexplode

from demoyard.functions.arrays import entries
from demoyard.functions.paths import basename, dirname, lineage
from demoyard.functions.text import non_empty
from demoyard.loading.specs import LANDING_FORMATS
from demoyard.operators.lookup import lookup_join
from demoyard.sources.stores import get_origin_files
from demoyard.sources.tables import read_table, read_tables


def folder_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the file statistics of each store to all ancestor folders.

    Files are pre-aggregated by parent folder, so only folder rows are exploded up the hierarchy.
    """
    files = read_table(spark, data_dir, "stored_files").where(
        "object_type <> 'DIRECTORY' AND contains(file_path, '/') AND NOT endswith(file_path, '/')"
    )
    folder_stats = files.groupBy("store", dirname("file_path").alias("home")).agg(
        expr("count(*) AS files"),
        expr("sum(zeroifnull(octet_length(content))) AS bytes"),
        expr("max(modified_at) AS modified_at"),
    )
    return (
        folder_stats.withColumn("above", lineage("home"))
        .selectExpr("*", "posexplode(above) AS (level, folder)")
        .groupBy("store", "folder", expr("level + 1 AS depth"))
        .agg(
            expr("sum(files) AS file_count"),
            expr("sum(IF(folder = home, files, 0)) AS direct_files"),
            expr("count(DISTINCT get(above, level + 1)) AS subfolders"),
            expr("sum(bytes) AS total_bytes"),
            expr("max(modified_at) AS last_modified"),
        )
    )


def resolve_folder_routes(catalog: DataFrame) -> DataFrame:
    """Return each data folder entry with its `route`, `target` and file selection criteria.

    An entry selects the files in `folder` whose names have the suffix `ending`. An empty suffix
    matches all files and a null suffix matches none.
    """
    specs = catalog.select(
        "demo_name", posexplode(entries("data_folders")).alias("folder_index", "spec")
    ).withColumns(
        {
            "folder": non_empty("spec.source_folder"),
            "source_format": non_empty("spec.source_format"),
            "table_name": non_empty("spec.target_table_name"),
            "landing_folder": non_empty("spec.target_volume_folder"),
        }
    )
    route_expr = f"""
        CASE WHEN table_name IS NOT NULL THEN 'table'
             WHEN landing_folder IS NULL THEN 'no_target'
             WHEN source_format IN {LANDING_FORMATS} THEN 'landing'
             ELSE 'bad_format' END"""
    return specs.withColumn("route", expr(route_expr)).selectExpr(
        "demo_name",
        "folder_index",
        "route",
        "CASE route WHEN 'table' THEN table_name WHEN 'landing' THEN landing_folder END AS target",
        "source_format",
        "folder",
        "table_name",
        "landing_folder",
        "CASE route WHEN 'table' THEN '.' || source_format WHEN 'landing' THEN '' END AS ending",
    )


def explode_file_suffixes(files: DataFrame) -> DataFrame:
    """Return one row per origin file and suffix (`ending`), with the file's `folder`.

    `a.csv.bak` has the suffixes `.csv.bak`, `.bak` and the empty string. This allows suffix
    matching with an equi-join.
    """
    suffixes_expr = """transform(split(name, '[.]'),
                           (_, n) -> IF(n = 0, '', '.' || substring_index(name, '.', -n)))"""
    return (
        get_origin_files(files)
        .withColumns({"folder": dirname("file_path"), "name": basename("file_path")})
        .withColumn("bytes", expr("zeroifnull(octet_length(content))"))
        .withColumn("ending", explode(expr(suffixes_expr)))
    )


def data_folder_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each demo's data folder entries and report the file count and size of each load."""
    catalog, files = read_tables(spark, data_dir, "demo_catalog", "stored_files")
    file_stats = (
        explode_file_suffixes(files)
        .groupBy("folder", "ending")
        .agg(expr("count(*) AS file_count"), expr("sum(bytes) AS total_bytes"))
    )
    return (
        lookup_join(resolve_folder_routes(catalog), file_stats, ["folder", "ending"])
        .select(
            "demo_name", "folder_index", "route", "target", "file_count", "total_bytes"
        )
        .fillna(0, ["file_count", "total_bytes"])
    )
