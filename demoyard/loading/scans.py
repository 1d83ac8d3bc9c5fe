"""Reading records from folders in the origin store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, endswith, lit, regexp_extract

from demoyard.functions.paths import is_direct_child
from demoyard.loading.specs import FEEDBACK, SPEND, FolderSpec
from demoyard.operators.lookup import lookup_join
from demoyard.operators.sizing import materialize_if_large
from demoyard.sources.folders import scan_folder, write_files
from demoyard.sources.records import parse_records, split_into_lines
from demoyard.sources.scratch import new_scratch_path
from demoyard.sources.stores import get_origin_files
from demoyard.sources.tables import read_table


def list_available_files(files: DataFrame, folder: str) -> DataFrame:
    """List the successfully fetched files directly in an origin folder, regardless of extension."""
    fetched_files = get_origin_files(files).where("http_status = 200")
    return fetched_files.where(is_direct_child("file_path", folder))


def list_source_files(files: DataFrame, spec: FolderSpec) -> DataFrame:
    """List the available files that match the folder and format of `spec`."""
    suffix = lit(f".{spec.source_format}")
    return list_available_files(files, spec.source_folder).where(
        endswith("file_path", suffix)
    )


def read_stored_records(files: DataFrame, spec: FolderSpec) -> DataFrame:
    """Parse a folder's records directly from the store, including `file_path` and `bad_record`."""
    contents = list_source_files(files, spec).select("file_path", "content")
    return parse_records(
        split_into_lines(contents, spec.source_format), spec.source_format, spec.layout
    )


def fetch_and_scan(files: DataFrame, spec: FolderSpec) -> DataFrame:
    """Copy an origin folder to a scratch directory and scan the copied files.

    If `spec.layout` is set, the result matches `read_stored_records`. Reading from files also
    supports specs without a layout, since Spark's readers can infer the schema.
    """
    return scan_copies(list_available_files(files, spec.source_folder), spec)


def scan_copies(files: DataFrame, spec: FolderSpec) -> DataFrame:
    """Scan scratch copies of files, named by ID because Spark skips or misreads some file names."""
    spark = files.sparkSession
    scratch_dir = new_scratch_path(spark)
    file_name = concat("file_id", regexp_extract("file_path", r"\.\w{1,20}\z", 0))
    write_files(files, scratch_dir, file_name, "content")
    records = scan_folder(spark, scratch_dir, spec.source_format, spec.layout)
    if "bad_record" not in records.columns:
        return records
    path_lookup = materialize_if_large(
        files.select(file_name.alias("file_name"), "file_path")
    )
    records_with_path = lookup_join(records, path_lookup, ["file_name"])
    return records_with_path.select("file_path", *records.drop("file_name").columns)


def scan_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the spend folder's CSV files into typed rows, skipping bad records."""
    records = fetch_and_scan(read_table(spark, data_dir, "stored_files"), SPEND)
    return records.where("bad_record IS NULL").drop("bad_record")


def scan_json_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feedback folder's JSON Lines files into typed rows, keeping bad records as text."""
    return fetch_and_scan(
        read_table(spark, data_dir, "stored_files"), FEEDBACK
    ).selectExpr(
        "* EXCEPT (device, bad_record)", "device.os AS device_os", "bad_record"
    )
