"""Customize a demo's notebooks for each install."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_insert,
    array_size,
    call_function,
    coalesce,
    col,
    expr,
    flatten,
    inline,
    isnotnull,
    least,
    lit,
    parse_json,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)

from demoyard.catalog.entries import clean_paths
from demoyard.functions import ColumnOrName
from demoyard.functions.arrays import map_of
from demoyard.functions.text import concat_parts
from demoyard.install.context import (
    NAMESPACE_COLUMNS,
    ON_CURRENT_CLUSTER,
    created_uid,
    join_installs,
    filter_installed_demos,
)
from demoyard.install.namespaces import retarget_code
from demoyard.notebooks.pages import (
    commands,
    editable_cell,
    editable_cells,
    encode_page,
    readable_pages,
    rewrite_commands,
    with_model,
    drop_marked_cells,
    extract_page_wrapper,
)
from demoyard.notebooks.rewrites import TRACKER_URL_PATTERN, without_workspace_links
from demoyard.operators.lookup import lookup_join
from demoyard.operators.projection import compute_once
from demoyard.operators.sizing import materialize_if_large
from demoyard.sources.output import JobOutput
from demoyard.sources.tables import read_exports, read_table, read_tables
from demoyard.usage.tracker import build_tracker_url

# Maps each resource kind that a notebook can link to, to the URL prefix that precedes its uid.
UID_MARKERS = {
    "dashboard": "/sql/dashboardsv3/",
    "room": "/rooms/",
    "dataflow": "#joblist/dataflows/",
    "workflow": "#job/",
    "repo": "#workspace/",
}

_QUOTED_VALUE_PATTERN = r"""["']((?<=")[^"]*(?=")|(?<=')[^']*(?='))["']"""
TAGGED_LINK_PATTERN = f"<a demo-({'|'.join(UID_MARKERS)})-id={_QUOTED_VALUE_PATTERN} href={_QUOTED_VALUE_PATTERN}"

TRACKING_PIXEL_PREFIX = '<img width="1px" src="'
CLUSTER_CELL = "%md\n### A cluster has been created for this demo"


def extract_tagged_links(model: ColumnOrName) -> Column:
    """Extract a page's resource links, in order, as `kind`, `link_id` and build-time `old_uid`."""
    uid_patterns = map_of(
        {kind: rf"\Q{marker}\E([\w-]*)" for kind, marker in UID_MARKERS.items()}
    )

    def parse_tag(tag: Column) -> Column:
        kind, link_id, href = (
            regexp_extract(tag, TAGGED_LINK_PATTERN, group) for group in (1, 2, 3)
        )
        old_uid = call_function("regexp_extract", href, uid_patterns[kind])
        return struct(
            kind.alias("kind"), link_id.alias("link_id"), old_uid.alias("old_uid")
        )

    tags = transform(
        commands(model),
        lambda text: regexp_extract_all(text, lit(TAGGED_LINK_PATTERN), 0),
    )
    return F.filter(
        transform(flatten(tags), parse_tag), lambda link: link["old_uid"] != ""
    )


def resolve_links(links: ColumnOrName) -> Column:
    """Add the installed resource's `new_uid` and a `status` to links from `extract_tagged_links`."""

    def resolve(link: Column) -> Column:
        kind = link["kind"]
        uid = created_uid(kind, link["link_id"])
        new_uid = when(kind == "repo", regexp_replace(uid, r"\A/", "")).otherwise(uid)
        status = (
            when(isnotnull(uid), "resolved")
            .when(array_contains("created.kind", kind), "unmatched")
            .otherwise("skipped")
        )
        return link.withField("new_uid", new_uid).withField("status", status)

    return transform(links, resolve)


def dynamic_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the tagged links in a demo's notebooks to the resources that each install created.

    A link is 'skipped' if the install created no resource of its kind. It is 'unmatched' if the
    install created only other resources of that kind, which indicates an error in the demo.
    """
    pages = readable_pages(read_exports(spark, data_dir).where("run_id IS NULL"))
    pages_with_links = compute_once(pages, links=extract_tagged_links("model")).where(
        "size(links) > 0"
    )
    install_pages = join_installs(
        read_table(spark, data_dir, "installs"),
        pages_with_links.select("demo_name", "export_id", "links"),
    )
    links = posexplode(resolve_links("links")).alias("link_index", "link")
    return install_pages.select("install_id", "export_id", links).selectExpr(
        "* EXCEPT (link)", "link.*"
    )


def _prepare_pages(exports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Decode each repository page once, regardless of how many times its demo is installed."""
    demos = catalog.select(
        "demo_name",
        "category",
        *NAMESPACE_COLUMNS,
        clean_paths("add_cluster_setup_cell").alias("with_cluster_cell"),
    )
    pages = lookup_join(
        exports.where("run_id IS NULL"),
        materialize_if_large(demos),
        ["demo_name"],
        "inner",
    )
    return with_model(pages).select(
        *demos.drop("with_cluster_cell").columns,
        "export_id",
        "notebook_path",
        expr("array_contains(with_cluster_cell, notebook_path) AS wants_cluster_cell"),
        "model",
        extract_page_wrapper("html").alias("wrapper"),
        extract_tagged_links("model").alias("tagged"),
    )


def _with_cluster_cell(cells: Column) -> Column:
    cluster_cell = editable_cell(parse_json(lit(json.dumps({"command": CLUSTER_CELL}))))
    updated_cells = array_insert(
        cells, least(array_size(cells) + 1, lit(2)), cluster_cell
    )
    return when(
        expr(f"wants_cluster_cell AND NOT {ON_CURRENT_CLUSTER}"), updated_cells
    ).otherwise(cells)


def _with_new_uids(text: Column) -> Column:
    def replace_uid(acc: Column, link: Column) -> Column:
        return replace(acc, link["old_uid"], coalesce(link["new_uid"], link["old_uid"]))

    return aggregate("links", text, replace_uid)


def _replace_tracking_pixel(text: Column) -> Column:
    # The URL is form-encoded, so it needs no escaping in a regex replacement string.
    return regexp_replace(
        text, f'{TRACKING_PIXEL_PREFIX}{TRACKER_URL_PATTERN}"', col("pixel")
    )


def customize_pages(
    installs: DataFrame, catalog: DataFrame, exports: DataFrame
) -> DataFrame:
    """Return one row per install and page with its `html`, `commands` and `unmatched_links`.

    All three columns are null for an unreadable page.
    """
    view_url = build_tracker_url(lit("VIEW"), concat_parts("/", col("notebook_path")))
    pages = _prepare_pages(exports, filter_installed_demos(catalog, installs))
    install_pages = compute_once(
        join_installs(installs, pages),
        links=resolve_links("tagged"),
        pixel=concat_parts(TRACKING_PIXEL_PREFIX, view_url, '"'),
        shipped=transform(editable_cells("model"), without_workspace_links),
    )
    cells = _with_cluster_cell(col("shipped"))
    cells = rewrite_commands(cells, lambda text: retarget_code(_with_new_uids(text)))
    cells = drop_marked_cells(cells)
    cells = rewrite_commands(cells, _replace_tracking_pixel)
    return compute_once(install_pages, cells=cells).select(
        "install_id",
        "export_id",
        "notebook_path",
        when(isnotnull("model"), encode_page("wrapper", "model", "cells")).alias(
            "html"
        ),
        col("cells.text").alias("commands"),
        expr("filter(links, link -> link.status = 'unmatched') AS unmatched_links"),
    )


def install_notebooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Customize a demo's notebooks for each install and return their cells.

    Inserts the cluster setup cell, rewrites resource links, the catalog and schema and the tracking
    pixel for the install, and drops cells marked for deletion. Writes `installed_pages` and the
    `unreadable_pages` and `unmatched_links` reports.
    """
    installs, catalog = read_tables(spark, data_dir, "installs", "demo_catalog")
    output = JobOutput(spark, output_dir)
    pages = output.publish(
        "installed_pages",
        customize_pages(installs, catalog, read_exports(spark, data_dir)),
    )
    page_keys = ("install_id", "export_id")
    output.publish_all(
        unreadable_pages=pages.where("unmatched_links IS NULL").select(
            *page_keys, "notebook_path"
        ),
        unmatched_links=pages.select(*page_keys, inline("unmatched_links")).drop(
            "new_uid", "status"
        ),
    )
    return pages.select(
        *page_keys, posexplode("commands").alias("cell_index", "command")
    )
