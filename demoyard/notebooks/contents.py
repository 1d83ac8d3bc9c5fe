"""Cell extraction, text search and markdown summaries for notebooks."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    transform,
    when,
)

from demoyard.functions import ColumnOrName
from demoyard.functions.arrays import let
from demoyard.functions.text import concat_parts, replace_each
from demoyard.notebooks.pages import (
    cells,
    commands,
    filter_markdown_commands,
    extract_model_text,
    readable_pages,
    with_model,
)
from demoyard.operators.projection import compute_once
from demoyard.sources.tables import read_exports

# Build-only or obsolete names that shouldn't appear in published notebooks.
BUILD_ONLY_TERMS = (
    "00-global-setup",
    "main__build",
    "main_build",
    "demos__build",
    "UNCOMMENT_FOR_DEMO",
)

MAX_HEADING_LEVEL = 5


def notebook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every exported page into one row per cell.

    A page without cells produces a single row with the reason in `page_status`.
    """
    cell_schema = (
        "command string, position string, state string, results struct<type string>"
    )
    pages = compute_once(
        with_model(read_exports(spark, data_dir)), cells=cells("model", cell_schema)
    )
    status = (
        when(expr("array_size(cells) > 0"), "ok")
        .when(isnotnull("cells"), "empty")
        .when(isnotnull(extract_model_text("html")), "bad_model")
        .otherwise("no_model")
    )
    return (
        pages.withColumn("page_status", status)
        .select(
            "export_id",
            "page_status",
            posexplode_outer("cells").alias("cell_index", "cell"),
        )
        .selectExpr(
            "* EXCEPT (cell)",
            "IF(page_status = 'ok', coalesce(cell.command, ''), NULL) AS command",
            "try_cast(cell.position AS double) AS stored_position",
            "cell.state",
            "cell.results.type AS result_type",
        )
    )


def notebook_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = BUILD_ONLY_TERMS
) -> DataFrame:
    """Search all notebook cells for literal terms, and count the matches per term and demo."""
    pages = compute_once(
        readable_pages(read_exports(spark, data_dir)), texts=commands("model")
    )
    hits = expr("size(filter(texts, text -> contains(text, term)))")
    return (
        compute_once(
            pages.withColumn("term", explode(lit(sorted(set(terms))))), hits=hits
        )
        .where("hits > 0")
        .groupBy("term", "demo_name")
        .agg(
            expr("sum(hits) AS cell_count"),
            expr("count(*) AS export_count"),
            expr("count(DISTINCT notebook_path) AS notebook_count"),
            expr("min(notebook_path) AS first_path"),
        )
    )


def _render_headings(level: int, text: Column) -> Column:
    # Anchor matches to the start of a whitespace run to keep matching linear in the text length.
    heading_pattern = rf"(?=[\s#])(?:\G|(?<!\s))\s*+#{{{level}}}\s*([^\n]*)"
    rendered = regexp_replace(text, heading_pattern, f"<h{level}>$1</h{level}>")
    return when(text.contains("#" * level), rendered).otherwise(text)


def markdown_to_html(command: ColumnOrName) -> Column:
    """Render a markdown cell as basic HTML with headings and line breaks. Nothing is escaped."""
    text = regexp_replace(command, r"\A(?:%md-sandbox)?(?:%md)?", "")
    for level in range(MAX_HEADING_LEVEL, 0, -1):
        text = let(text, partial(_render_headings, level))
    return concat_parts("<div>", replace_each(text, [("\n", "<br/>")]), "</div>")


def summary_html(markdown: ColumnOrName) -> Column:
    """Render an array of markdown cells as a single HTML string."""
    return array_join(transform(markdown, markdown_to_html), "")


def markdown_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render notebook markdown as HTML for search engines, which can't index the encoded model."""
    pages = readable_pages(read_exports(spark, data_dir))
    return (
        compute_once(pages, markdown=filter_markdown_commands(commands("model")))
        .where("size(markdown) > 0")
        .select(
            "export_id",
            size("markdown").alias("markdown_cells"),
            summary_html("markdown").alias("summary_html"),
        )
    )
