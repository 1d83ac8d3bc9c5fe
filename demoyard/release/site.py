"""Generate the static site for previewing demos without installing them."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from demoyard.catalog.entries import clean_paths
from demoyard.functions.paths import basename, lineage, parent_of
from demoyard.functions.text import (
    escape_html,
    concat_parts,
    replace_each,
    replace_first,
)
from demoyard.functions.urls import percent_encode
from demoyard.notebooks.contents import summary_html
from demoyard.notebooks.links import with_site_links
from demoyard.notebooks.pages import (
    commands,
    editable_cells,
    encode_page,
    filter_markdown_commands,
    rewrite_commands,
    with_model,
    with_page_html,
    drop_marked_cells,
)
from demoyard.notebooks.rewrites import strip_robots_tag
from demoyard.operators.lookup import lookup_join
from demoyard.operators.projection import compute_once
from demoyard.sources.folders import write_files
from demoyard.sources.output import JobOutput
from demoyard.sources.stores import (
    deduplicate_by_path,
    get_code_files,
    detect_code_language,
    with_content,
)
from demoyard.sources.tables import read_table, read_tables


def code_viewer_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """HTML-escape every Python and SQL file in the repositories for safe display in a web page."""
    files = get_code_files(read_table(spark, data_dir, "stored_files")).where(
        "content IS NOT NULL"
    )
    return files.select(
        "file_path",
        basename("file_path").alias("file_name"),
        detect_code_language("file_path").alias("language"),
        escape_html("content").alias("escaped"),
    )


def get_published_paths(catalog: DataFrame) -> DataFrame:
    """Return one row per bundled demo and `clean_path` published on its site."""
    path = explode(clean_paths("publish_on_website")).alias("clean_path")
    return catalog.where("bundle").select("demo_name", "demo_path", path)


def build_menu_nodes(paths: DataFrame) -> DataFrame:
    """Expand each demo's `clean_path` values into file and folder nodes with file counts."""
    return (
        paths.select("*", posexplode(lineage("clean_path")).alias("level", "node_path"))
        .groupBy(
            "demo_name",
            "node_path",
            expr("node_path <> clean_path AS is_folder"),
            expr("level + 1 AS depth"),
        )
        .agg(expr("count(*) AS file_count"))
        .select(
            "demo_name",
            "node_path",
            "is_folder",
            basename("node_path").alias("node_name"),
            parent_of("node_path").alias("parent_path"),
            "depth",
            "file_count",
        )
    )


def minisite_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each demo's navigation tree from its published pages, with folders sorted first.

    All of a demo's nodes come from one catalog row, which bounds the window partition size.
    """
    sibling_window = Window.partitionBy("demo_name", "parent_path").orderBy(
        desc("is_folder"), "node_name"
    )
    nodes = build_menu_nodes(
        get_published_paths(read_table(spark, data_dir, "demo_catalog"))
    )
    return nodes.withColumn("sibling_rank", row_number().over(sibling_window))


def _render_document(title: Column, *body: Column | str) -> Column:
    head = concat_parts(
        '<!DOCTYPE html>\n<html><head><meta charset="utf-8"><title>', escape_html(title)
    )
    return concat_parts(
        head,
        "</title></head>\n<body><h1>",
        escape_html(title),
        "</h1>",
        *body,
        "</body></html>\n"
    )


def with_site_page(pages: DataFrame) -> DataFrame:
    """Add the visible `cells` and the rendered `page` HTML. Requires the `model` column."""
    visible_cells = rewrite_commands(
        drop_marked_cells(editable_cells("model")), with_site_links
    )
    summary = summary_html(filter_markdown_commands("cells.text"))
    page_html = replace_first(
        encode_page(strip_robots_tag("html"), "model", "cells"),
        r"<body>|\z",
        concat_parts('<body><section id="summary" hidden>', summary, "</section>"),
    )
    return compute_once(pages, cells=visible_cells).withColumn(
        "page", when(isnotnull("model"), page_html)
    )


def render_code_page(path_col: str, code_col: str) -> Column:
    """Render a code file as an HTML page."""
    code_block = concat_parts(
        '<pre><code class="',
        detect_code_language(path_col),
        '">',
        escape_html(code_col),
    )
    return _render_document(basename(path_col), code_block, "</code></pre>")


def _build_notebook_pages(paths: DataFrame, exports: DataFrame) -> DataFrame:
    latest_exports = exports.groupBy(
        "demo_name", col("notebook_path").alias("clean_path")
    ).agg(expr("max((exported_at, export_id)).export_id AS export_id"))
    pages = with_model(
        with_page_html(
            paths.join(latest_exports, ["demo_name", "clean_path"], "left"), exports
        )
    )
    return with_site_page(pages).select(
        "demo_name",
        "clean_path",
        lit("notebook").alias("page_kind"),
        col("export_id").alias("source_id"),
        col("page").alias("html"),
        array_size(filter_markdown_commands(commands("model"))).alias("markdown_count"),
        array_size("cells").alias("cell_count"),
    )


def _build_code_pages(paths: DataFrame, files: DataFrame) -> DataFrame:
    file_paths = paths.withColumn("file_path", expr("demo_path || '/' || clean_path"))
    resolved_files = lookup_join(
        file_paths, deduplicate_by_path(get_code_files(files)), ["file_path"]
    )
    return with_content(resolved_files, get_code_files(files)).select(
        "demo_name",
        "clean_path",
        lit("code").alias("page_kind"),
        col("file_id").alias("source_id"),
        render_code_page("clean_path", "content").alias("html"),
    )


def site_pages(catalog: DataFrame, exports: DataFrame, files: DataFrame) -> DataFrame:
    """Return every published path with its `status` and, if 'ok', its rendered `html`."""
    paths = get_published_paths(catalog)
    is_code = isnotnull(detect_code_language("clean_path"))
    pages = _build_notebook_pages(paths.where(~is_code), exports).unionByName(
        _build_code_pages(paths.where(is_code), files), allowMissingColumns=True
    )
    return pages.selectExpr(
        "demo_name",
        "clean_path",
        "demo_name || '/' || clean_path || '.html' AS site_path",
        "page_kind",
        "source_id",
        """CASE WHEN source_id IS NULL THEN 'missing'
                WHEN html IS NULL THEN 'unreadable'
                ELSE 'ok' END AS status""",
        "markdown_count",
        "cell_count",
        "html",
    )


def build_index_pages(catalog: DataFrame, pages: DataFrame) -> DataFrame:
    """Build each demo's index page with a menu of `pages`.

    The file is named `index.htm` if a notebook called `index` already uses `index.html`.
    """
    href = replace_each(percent_encode("node_path"), [("%2F", "/")])
    name = escape_html("node_name")
    label = when(col("is_folder"), concat_parts(name, "/")).otherwise(
        concat_parts('<a href="./', href, '.html">', name, "</a>")
    )
    item = concat_parts(
        '<li style="margin-left: ', col("depth"), 'em">', label, "</li>"
    )
    sort_key_expr = """
        transform(split(node_path, '/'), (name, n) -> (n + 1 = depth AND NOT is_folder, name))"""
    menus = (
        build_menu_nodes(pages.select("demo_name", "clean_path"))
        .groupBy("demo_name")
        .agg(
            sort_array(
                collect_list(struct(expr(sort_key_expr), item.alias("item")))
            ).alias("menu"),
            expr("bool_or(node_path = 'index' AND NOT is_folder) AS name_taken"),
        )
    )
    menu = concat_ws("\n", "menu.item")
    return (
        catalog.where("bundle")
        .join(menus, "demo_name", "left")
        .select(
            "demo_name",
            expr("IF(name_taken, 'index.htm', 'index.html') AS file_name"),
            _render_document(
                col("title"),
                "<p>",
                escape_html("description"),
                "</p>\n<ul>",
                menu,
                "</ul>",
            ).alias("html"),
        )
    )


def build_minisite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each demo's static site from its published notebooks and code files.

    Writes the pages and one index per demo to a new version of the `site` folder, so pages that
    are no longer published are dropped. Also writes the `site_pages` table, and records missing
    or unreadable sources and unwritable pages in `site_problems`.
    """
    catalog, exports, files = read_tables(
        spark, data_dir, "demo_catalog", "notebook_exports", "stored_files"
    )
    output = JobOutput(spark, output_dir)
    pages = output.publish("site_pages", site_pages(catalog, exports, files))
    with output.files("site").new_version() as root:
        failed_writes = write_files(
            pages.where("status = 'ok'"), root, "site_path", "html"
        )
        page_errors = failed_writes.selectExpr(
            "path AS site_path", "'unwritable' AS problem"
        ).distinct()
        page_statuses = lookup_join(
            pages.drop("html"), page_errors, ["site_path"]
        ).selectExpr(
            "demo_name",
            "clean_path",
            "source_id",
            "coalesce(problem, status) AS status",
        )
        index_pages = build_index_pages(catalog, page_statuses.where("status = 'ok'"))
        failed_writes = write_files(
            index_pages, root, concat_ws("/", "demo_name", "file_name"), "html"
        )
    index_errors = failed_writes.select(
        parent_of("path"), basename("path"), lit(None), lit("unwritable")
    )
    output.publish(
        "site_problems", page_statuses.where("status <> 'ok'").union(index_errors)
    )
    return pages.drop("html")
