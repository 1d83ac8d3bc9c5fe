"""Extract and rank cell errors in exported notebooks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    desc,
    equal_null,
    expr,
    inline,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring,
    transform,
    when,
)

from demoyard.functions import ColumnOrName
from demoyard.functions.text import non_empty, strip_colours, strip_whitespace
from demoyard.notebooks.pages import cells, readable_pages
from demoyard.operators.running import with_row_number
from demoyard.sources.tables import read_exports

# Captures the exception name, starting at a word boundary, and the first line of its message.
EXCEPTION_PATTERN = r"(?<![\p{L}\p{N}_])([\p{L}\p{N}_]+(?:Error|Exception)):\s*([^\n]+)"

# The error summary of a cell that never ran because an earlier one failed.
SKIPPED_MESSAGE = "Command skipped"

MAX_SOURCE_CHARS = 500


def _extract_cell_error(cell: Column, index: Column) -> Column:
    summary = non_empty(cell["errorSummary"])
    trace = non_empty(cell["error"])
    is_root_error = (
        (cell["state"] == "error")
        & isnotnull(coalesce(summary, trace))
        & ~equal_null(summary, lit(SKIPPED_MESSAGE))
    )
    name, message = (
        non_empty(regexp_extract(summary, EXCEPTION_PATTERN, group)) for group in (1, 2)
    )
    error = struct(
        index.alias("cell_index"),
        coalesce(name, lit("Error")).alias("error_name"),
        coalesce(strip_whitespace(message), summary, lit("Unknown error")).alias(
            "error_message"
        ),
        strip_colours(trace).alias("error_trace"),
        non_empty(substring(cell["command"], 1, MAX_SOURCE_CHARS)).alias("cell_source"),
    )
    return when(is_root_error, error)


def extract_page_errors(model: ColumnOrName) -> Column:
    """Return a page's root errors in cell order, excluding skipped cells."""
    cell_schema = "state string, error string, errorSummary string, command string"
    return array_compact(transform(cells(model, cell_schema), _extract_cell_error))


def cell_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all notebooks' root errors, with exception name, message and cleaned stack trace."""
    pages = readable_pages(read_exports(spark, data_dir))
    return pages.select("export_id", inline(extract_page_errors("model")))


def error_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank notebook errors across all test runs by the number of demos affected.

    Messages that differ only in their numbers are grouped together.
    """
    pages = readable_pages(read_exports(spark, data_dir).where("run_id IS NOT NULL"))
    error_stats = (
        pages.select(
            "run_id", "demo_name", "exported_at", inline(extract_page_errors("model"))
        )
        .groupBy(
            "error_name",
            regexp_replace("error_message", "[0-9]+", "#").alias("message_pattern"),
        )
        .agg(
            expr("count(*) AS error_count"),
            expr("count(DISTINCT run_id) AS run_count"),
            expr("count(DISTINCT demo_name) AS demo_count"),
            expr("min(exported_at) AS first_seen"),
            expr("max(exported_at) AS last_seen"),
        )
    )
    order_by = [
        desc("demo_count"),
        desc("error_count"),
        "error_name",
        "message_pattern",
    ]
    return with_row_number(error_stats, [], order_by, "error_rank")
