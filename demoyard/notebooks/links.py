"""Resolve links and `%run` includes between the notebooks of a demo."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    flatten,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    when,
)

from demoyard.functions import ColumnOrName
from demoyard.functions.paths import resolve_relative_path
from demoyard.functions.text import replace_first
from demoyard.notebooks.pages import (
    commands,
    editable_cells,
    encode_page,
    filter_markdown_commands,
    readable_pages,
    rewrite_commands,
)
from demoyard.operators.closure import transitive_closure
from demoyard.operators.latest import keep_max_by_key
from demoyard.operators.lookup import lookup_join
from demoyard.operators.projection import compute_once
from demoyard.sources.output import JobOutput
from demoyard.sources.scratch import materialize
from demoyard.sources.tables import read_exports, read_table

# Matches the URL of a markdown link or an HTML anchor.
HREF_PATTERN = r'(?<=\]\()[^)]++(?=\))|(?<=<a href=")[^"]++(?=")'

# Prefixes that identify a link to another notebook. Only the first one that matches is stripped.
NOTEBOOK_LINK_PREFIXES = ("/$./", "$./", "$")

# Captures the target of an include, either in double quotes or up to the first whitespace.
INCLUDE_PATTERN = r'\A%run "?((?<=")[^"]*|\S*)'


def with_site_links(command: ColumnOrName) -> Column:
    """Rewrite a cell's markdown links to notebooks so that they point to site pages."""
    return regexp_replace(command, r"\]\(\$\./([^)]*)\)", "](./$1.html)")


def _strip_link_prefix(href: Column) -> Column:
    candidates = [
        when(href.contains(prefix), replace_first(href, rf"\Q{prefix}\E", ""))
        for prefix in NOTEBOOK_LINK_PREFIXES
    ]
    return regexp_replace(coalesce(*candidates), r"\A\./", "")


def resolve_links(links: DataFrame, exports: DataFrame) -> DataFrame:
    """Add `link_kind` for each `href`, and `target_page` and `target_exists` for notebook links."""
    link_path = col("rest")
    target = when(link_path.startswith("/"), substr(link_path, lit(2))).otherwise(
        resolve_relative_path("notebook_path", link_path)
    )
    resolved = compute_once(links, rest=_strip_link_prefix(col("href"))).withColumn(
        "target", target
    )
    existing_targets = exports.selectExpr(
        "demo_name", "notebook_path AS target", "true AS found"
    ).distinct()
    return lookup_join(resolved, existing_targets, ["demo_name", "target"]).selectExpr(
        *links.columns,
        """CASE WHEN contains(href, '$') THEN 'internal'
                WHEN startswith(href, '#') OR startswith(href, 'http') THEN 'kept'
                ELSE 'unlinked' END AS link_kind""",
        "target || '.html' AS target_page",
        "IF(target IS NULL, NULL, found IS TRUE) AS target_exists",
    )


def relative_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve the links in every notebook's markdown to site pages, and flag broken links.

    Writes the pages, with notebook links rewritten to point to site pages, to `site_linked_pages`.
    """
    markdown = filter_markdown_commands(commands("model"))
    hrefs = flatten(
        transform(markdown, lambda text: regexp_extract_all(text, lit(HREF_PATTERN), 0))
    )
    rewritten_cells = rewrite_commands(editable_cells("model"), with_site_links)
    page_cols = ("export_id", "demo_name", "notebook_path")
    pages = readable_pages(read_exports(spark, data_dir)).select(
        *page_cols,
        hrefs.alias("hrefs"),
        encode_page("html", "model", rewritten_cells).alias("html"),
    )
    pages = JobOutput(spark, output_dir).publish("site_linked_pages", pages)
    links = pages.select(*page_cols, posexplode("hrefs").alias("link_index", "href"))
    exports = read_table(spark, data_dir, "notebook_exports")
    return resolve_links(links, exports).drop("demo_name", "notebook_path")


def notebook_include_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each notebook's transitive `%run` dependencies.

    Uses the latest readable repository export of each notebook. A notebook in a cycle depends on
    itself, and `is_missing` flags includes whose target wasn't found.
    """
    includes = transform(
        F.filter(commands("model"), lambda text: text.startswith("%run ")),
        lambda text: resolve_relative_path(
            "notebook_path", regexp_extract(text, INCLUDE_PATTERN, 1)
        ),
    )
    pages = readable_pages(
        read_exports(spark, data_dir).where("run_id IS NULL")
    ).select(
        "demo_name",
        "notebook_path",
        "exported_at",
        "export_id",
        includes.alias("includes"),
    )
    notebooks = materialize(
        keep_max_by_key(
            pages, ["demo_name", "notebook_path"], ["exported_at", "export_id"]
        )
    )
    edges = notebooks.selectExpr(
        "demo_name", "notebook_path AS source", "explode(includes) AS target"
    )
    existing_targets = notebooks.selectExpr(
        "demo_name", "notebook_path AS target", "true AS found"
    )
    dependencies = transitive_closure(edges, "demo_name")
    return lookup_join(
        dependencies, existing_targets, ["demo_name", "target"]
    ).selectExpr(
        "demo_name",
        "source AS notebook_path",
        "target AS included_path",
        "depth",
        "found IS NULL AS is_missing",
    )
