"""Page transformations that depend only on the page's own content."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    exists,
    get,
    inline,
    isnotnull,
    lit,
    regexp_count,
    regexp_replace,
    size,
    struct,
    to_variant_object,
    transform,
    when,
    zeroifnull,
)

from demoyard.functions import ColumnOrName
from demoyard.functions.exact_json import get_exact_string
from demoyard.functions.json_values import elements, get_member, members, with_members
from demoyard.functions.text import replace_each
from demoyard.notebooks.pages import (
    commands,
    editable_cells,
    encode_page,
    readable_pages,
    rewrite_commands,
    with_fields,
    with_model,
    extract_page_wrapper,
)
from demoyard.operators.projection import compute_once
from demoyard.sources.output import JobOutput
from demoyard.sources.scratch import materialize
from demoyard.sources.tables import read_exports
from demoyard.usage.tracker import TRACKER_ENDPOINTS

TRACKER_URL_PATTERN = "(?:" + "|".join(map(re.escape, TRACKER_ENDPOINTS)) + ')[^"]*'
TRACKING_PIXEL_PATTERN = rf'<img\s*width="1px"\s*src="{TRACKER_URL_PATTERN}"\s?/?>'
ROBOTS_TAG = '<meta name="robots" content="nofollow, noindex">'
SETTINGS_SCRIPT_PATTERN = r"<script>\s?window\.__STATIC_SETTINGS__[^\n]*</script>"

# The calls that print links to the build workspace, the marker that identifies their output,
# and the notice that replaces that output.
LINK_CALL_PATTERN = "display_automl_[a-zA-Z]*_link"
LINK_OUTPUT_MARKER = "Data exploration notebook"
LINK_NOTICE = "Please run the notebook cells to get your AutoML links"


def notebook_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode every page, renumber its cells from 0 and re-encode it.

    Importing a notebook orders cells by their stored position, which may not match the list order
    after editing. Unreadable pages pass through unchanged. Writes `renumbered_pages`.
    """
    pages = compute_once(
        with_model(read_exports(spark, data_dir)), cells=editable_cells("model")
    )
    is_readable = isnotnull("model")
    html = when(is_readable, encode_page("html", "model", "cells")).otherwise(
        col("html")
    )
    rewritten = pages.select(
        "export_id",
        is_readable.alias("rewritten"),
        html.alias("html"),
        when(is_readable, extract_page_wrapper(pages["html"])).alias("wrapper"),
        array_size("cells").alias("cell_count"),
    )
    return JobOutput(spark, output_dir).publish("renumbered_pages", rewritten)


def strip_robots_tag(html: ColumnOrName) -> Column:
    """Remove the robots meta tag that blocks search engine indexing."""
    return replace_each(html, [(ROBOTS_TAG, "")])


def page_scrub(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Strip tracking pixels, the large settings script and the robots tag from every page.

    Writes the re-encoded pages to `scrubbed_pages`.
    """
    pages = compute_once(
        readable_pages(read_exports(spark, data_dir)),
        cells=rewrite_commands(
            editable_cells("model"),
            lambda text: regexp_replace(text, TRACKING_PIXEL_PATTERN, ""),
        ),
        wrapper=regexp_replace(
            strip_robots_tag(extract_page_wrapper("html")), SETTINGS_SCRIPT_PATTERN, ""
        ),
    )
    pixel_counts = transform(
        "cells.text_as_read",
        lambda text: regexp_count(text, lit(TRACKING_PIXEL_PATTERN)),
    )
    total_pixels = aggregate(pixel_counts, lit(0), lambda acc, count: acc + count)
    scrubbed = pages.select(
        "export_id",
        total_pixels.alias("pixels_removed"),
        array_join("cells.text", "\n").alias("commands_text"),
        "wrapper",
        coalesce(encode_page("wrapper", "model", "cells"), "wrapper").alias("html"),
    )
    return JobOutput(spark, output_dir).publish("scrubbed_pages", scrubbed).drop("html")


def _extract_results(cell: Column) -> Column:
    return elements(cell["source"], "$.results.data")


def _extract_result_texts(cell: Column) -> Column:
    texts = transform(
        _extract_results(cell),
        lambda result: get_exact_string(get_member(result, "data")),
    )
    return array_compact(texts)


def _has_link_call(cell: Column) -> Column:
    return cell["text"].rlike(LINK_CALL_PATTERN)


def _has_link_output(cell: Column) -> Column:
    return exists(
        _extract_result_texts(cell), lambda text: text.contains(LINK_OUTPUT_MARKER)
    )


def without_workspace_links(cell: Column) -> Column:
    """Replace an editable cell's results with a notice if they link to the build workspace."""
    notice = array(struct(lit("ansi").alias("type"), lit(LINK_NOTICE).alias("data")))
    results = with_members(
        members(cell["source"], "$.results"), data=to_variant_object(notice)
    )
    cleaned_cell = with_fields(cell, results=to_variant_object(results))
    return when(_has_link_call(cell) & _has_link_output(cell), cleaned_cell).otherwise(
        cell
    )


def blank_result_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace cell results that link to the build workspace, which users can't access.

    Returns the cells that print such links, with their results after replacement. Writes the
    modified pages to `blanked_pages`.
    """

    def summarize_link_cell(cell: Column, index: Column) -> Column:
        cleaned_cell = get("cleaned", index)
        texts = _extract_result_texts(cleaned_cell)
        summary = struct(
            index.alias("cell_index"),
            coalesce(_has_link_output(cell), lit(False)).alias("blanked"),
            zeroifnull(array_size(_extract_results(cleaned_cell))).alias(
                "result_count"
            ),
            when(size(texts) > 0, array_join(texts, "\n")).alias("result_text"),
        )
        return when(_has_link_call(cell), summary)

    pages = readable_pages(read_exports(spark, data_dir))
    pages = pages.where(
        exists(commands("model"), lambda text: text.rlike(LINK_CALL_PATTERN))
    )
    pages = compute_once(
        pages, cleaned=transform(editable_cells("model"), without_workspace_links)
    )
    pages = compute_once(
        pages,
        found=array_compact(transform(editable_cells("model"), summarize_link_cell)),
    )
    changed_html = when(
        array_contains("found.blanked", True), encode_page("html", "model", "cleaned")
    )
    pages = materialize(pages.select("export_id", "found", changed_html.alias("html")))
    JobOutput(spark, output_dir).publish("blanked_pages", pages.drop("found").dropna())
    return pages.select("export_id", inline("found"))
