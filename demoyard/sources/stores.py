"""Helpers for querying the three stores in the `stored_files` table.

`repo` holds the demos' source folders, `origin` lists the data files and `mirror` holds copies
of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, endswith, isnotnull, lit, when

from demoyard.functions import ColumnOrName
from demoyard.operators.latest import keep_max_by_key
from demoyard.operators.lookup import join_payload

# Maps code file extensions to their languages.
CODE_LANGUAGES = {".py": "python", ".sql": "sql"}


def filter_store_objects(
    files: DataFrame, store: str, object_type: str | None = None
) -> DataFrame:
    """Return the objects in a store, optionally filtered by object type."""
    objects = files.where(col("store") == store)
    return objects.where(col("object_type") == object_type) if object_type else objects


def get_origin_files(files: DataFrame) -> DataFrame:
    """Return the data files listed in the origin store, including failed fetches."""
    return filter_store_objects(files, "origin", "FILE").where(
        "NOT endswith(file_path, '/')"
    )


def deduplicate_by_path(objects: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Deduplicate on `file_path` for lookups, keeping the latest fetch (highest `file_id`)."""
    return keep_max_by_key(
        objects.select("file_path", "file_id", *columns), ["file_path"], ["file_id"]
    )


def with_content(df: DataFrame, files: DataFrame) -> DataFrame:
    """Join in `content` on `file_id`. Every non-null `file_id` must exist in `files`."""
    return join_payload(df, files.select("file_id", "content"), "file_id")


def union_data_files(files: DataFrame, blobs: DataFrame) -> DataFrame:
    """Union the stored files and Parquet blobs, with binary `content` and non-overlapping IDs."""
    common_columns = ["store", "file_path", "http_status"]
    # Invalid base64 passes through unchanged and fails Parquet validation downstream.
    decode_expr = "nvl(try_to_binary(content_base64, 'base64'), binary(content_base64))"
    text_files = files.selectExpr(
        "2BD * file_id AS file_id",
        *common_columns,
        "object_type",
        "binary(content) AS content"
    )
    return text_files.union(
        blobs.selectExpr("2BD * blob_id + 1", *common_columns, "'FILE'", decode_expr)
    )


def detect_code_language(path: ColumnOrName) -> Column:
    """Return a code file's language based on its extension, or null for any other path."""
    return coalesce(
        *[
            when(endswith(path, lit(extension)), language)
            for extension, language in CODE_LANGUAGES.items()
        ]
    )


def get_code_files(files: DataFrame) -> DataFrame:
    """Return the Python and SQL files in the repo store."""
    return filter_store_objects(files, "repo", "FILE").where(
        isnotnull(detect_code_language("file_path"))
    )
