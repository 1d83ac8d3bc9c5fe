"""Tests for the page rewrite jobs, verified by decoding their output in Python."""

import base64
import re
from urllib.parse import quote, unquote

import pytest
from pyspark.errors import PySparkException

from demoyard.install.notebooks import install_notebooks
from demoyard.notebooks.contents import notebook_cells
from demoyard.notebooks.links import relative_links
from demoyard.notebooks.rewrites import (
    LINK_NOTICE,
    blank_result_links,
    notebook_roundtrip,
    page_scrub,
)
from demoyard.release.packaging import package_notebooks
from demoyard.sources.output import JobOutput
from tests.brute_force.common import MODEL_PATTERN, decode, texts
from tests.support import page, wrap_model_in_html, read_rows, to_sorted_tuples

AUTOML_LINK_CELL = {
    "command": "display_automl_link()\ndisplay_automl_churn_link()",
    "results": {
        "type": "listResults",
        "data": [{"data": "Data exploration notebook"}],
        "n": 1,
    },
}
BLANKED_RESULTS = {
    "type": "listResults",
    "data": [{"type": "ansi", "data": LINK_NOTICE}],
    "n": 1,
}


def read_stored_models(spark, output_dir, table):
    return [
        decode(row.html)
        for row in JobOutput(spark, output_dir)
        .read(table)
        .orderBy("export_id")
        .collect()
    ]


def test_roundtrip_is_lossless_and_idempotent(spark, rough_dir, tables):
    exports = read_rows(rough_dir, "notebook_exports")
    results = {
        row[0]: row[1:]
        for row in to_sorted_tuples(notebook_roundtrip(spark, rough_dir))
    }
    assert len(results) == len(exports)
    for export in exports:
        rewritten, html, wrapper, cell_count = result = results[export["export_id"]]
        model = decode(export["html"])
        if not model:
            assert result == (False, export["html"], None, None)
            continue
        for position, cell in enumerate(model["commands"]):
            cell["position"] = position
        assert (rewritten, decode(html), cell_count) == (
            True,
            model,
            len(model["commands"]),
        )
        assert (
            wrapper
            == MODEL_PATTERN.sub("", html, 1)
            == MODEL_PATTERN.sub("", export["html"], 1)
        )
        assert re.fullmatch(
            rb"(?:[\w.*-]|%[0-9A-F]{2})*",
            base64.b64decode(MODEL_PATTERN.search(html)[0]),
        )
    rerun_dir = tables(
        notebook_exports=[{"export_id": n, "html": r[1]} for n, r in results.items()]
    )
    assert {
        row[0]: row[1:]
        for row in to_sorted_tuples(notebook_roundtrip(spark, rerun_dir))
    } == results


def test_large_page_is_not_truncated_and_only_first_model_is_rewritten(spark, tables):
    text = "é + % " * 500_000 + "end"
    second_page = page("other")
    input_dir = tables(notebook_exports=[{"html": page(text) + second_page}])
    html = notebook_roundtrip(spark, input_dir).first().html
    assert texts(decode(html)) == [text]
    assert html.endswith(second_page)


def test_string_over_parser_length_limit_is_read_and_preserved(spark, tables):
    long_text = 'é"\\' * 1000 + "x" * 3_996_999 + "🚀" + "x" * 21_000_000
    cells = [
        {"command": "first", "results": {"type": "text", "data": long_text}},
        long_text[:5_000_000],
    ]
    input_dir = tables(notebook_exports=[{"html": page(*cells)}])
    cells_df = notebook_cells(spark, input_dir).select(
        "page_status", "command", "result_type"
    )
    assert cells_df.collect() == [("ok", "first", "text"), ("ok", cells[1], None)]
    first, second = decode(notebook_roundtrip(spark, input_dir).first().html)[
        "commands"
    ]
    assert first["results"]["data"] == long_text and second["command"] == cells[1]


def test_edge_case_numbers_and_lone_surrogates_are_preserved_verbatim(spark, tables):
    values = r'[1234567890123456789012345678901234567890123,1e400,-1.50E-7,"\ud83d 1e5","\\ud83d"]'
    model = rf'{{"commands":[{{"command":"a\udc00","position":25e-1,"x":{values}}}]}}'
    input_dir = tables(notebook_exports=[{"html": wrap_model_in_html(quote(model))}])
    html = notebook_roundtrip(spark, input_dir).first().html
    assert unquote(
        base64.b64decode(MODEL_PATTERN.search(html)[0]).decode()
    ) == model.replace("25e-1", "0")
    assert notebook_cells(spark, input_dir).first()[3:5] == ("a\ufffd", 2.5)


def test_model_over_nesting_limit_raises_instead_of_reporting_bad_model(spark, tables):
    model = '{"commands": [], "x": ' + "[" * 2000 + "]" * 2000 + "}"
    with pytest.raises(PySparkException, match="too deeply nested"):
        notebook_cells(
            spark, tables(notebook_exports=[{"html": wrap_model_in_html(model)}])
        ).collect()
    truncated_dir = tables(notebook_exports=[{"html": wrap_model_in_html(model[:-9])}])
    assert notebook_cells(spark, truncated_dir).first().page_status == "bad_model"


def test_scrubbed_and_relinked_pages_are_stored(spark, tables, output_dir):
    tracking_pixel = '<img width="1px" src="https://stats.example.test/collect?a">'
    input_dir = tables(
        notebook_exports=[{"html": page(f"%md [a]($./x/y){tracking_pixel}")}]
    )
    page_scrub(spark, input_dir, output_dir)
    relative_links(spark, input_dir, output_dir)
    assert texts(*read_stored_models(spark, output_dir, "scrubbed_pages")) == [
        "%md [a]($./x/y)"
    ]
    assert texts(*read_stored_models(spark, output_dir, "site_linked_pages")) == [
        f"%md [a](./x/y.html){tracking_pixel}"
    ]


def test_only_pages_with_blanked_results_are_stored(spark, tables, output_dir):
    pages = [page("first", AUTOML_LINK_CELL), page(AUTOML_LINK_CELL["command"])]
    blank_result_links(
        spark, tables(notebook_exports=[{"html": p} for p in pages]), output_dir
    )
    (model,) = read_stored_models(spark, output_dir, "blanked_pages")
    assert [cell.get("results") for cell in model["commands"]] == [
        None,
        BLANKED_RESULTS,
    ]


def test_packaging_cleans_results_preserves_other_fields_and_reports_failures(
    spark, tables, output_dir
):
    cell = {
        "command": "%run x",
        "results": {"data": [["--\nUNCOMMENT_FOR_DEMO on build-lab"]]},
        "x": None,
    }
    pages = [
        page(cell, environmentMetadata={"base": "b"}, name="n"),
        page("00-global-setup"),
        None,
    ]
    package_notebooks(
        spark, tables(notebook_exports=[{"html": page("old")}] * 5), output_dir
    )
    package_notebooks(
        spark, tables(notebook_exports=[{"html": p} for p in pages]), output_dir
    )
    cleaned_fields = {
        "results": {"data": [["on xxxx"]]},
        "position": 0,
        "hideCommandResult": True,
    }
    model = {
        "commands": [cell | cleaned_fields],
        "environmentMetadata": {"base": "b", "client": "2"},
    }
    assert read_stored_models(spark, output_dir, "packaged_pages") == [
        model | {"name": "n"},
        None,
        None,
    ]
    report_df = (
        JobOutput(spark, output_dir)
        .read("unpackaged_pages")
        .select("export_id", "status")
    )
    assert to_sorted_tuples(report_df) == [(2, "rejected"), (3, "unreadable")]


def test_installed_pages_are_stored_with_their_reports(spark, tables, output_dir):
    links = '<a demo-room-id="a" href="/rooms/old"> old <a demo-room-id="b" href="/rooms/x9">'
    input_dir = tables(
        demo_catalog=[
            {
                "demo_name": "one",
                "notebooks": [{"path": "intro", "add_cluster_setup_cell": True}],
            }
        ],
        installs=[
            {"demo_name": "one", "created": [{"kind": "room", "id": "a", "uid": "new"}]}
        ],
        notebook_exports=[
            {"html": page(links, AUTOML_LINK_CELL, name="n")},
            {"html": "<html>"},
            {"html": page()},
        ],
    )
    install_notebooks(spark, input_dir, output_dir)
    model, unreadable, empty = read_stored_models(spark, output_dir, "installed_pages")
    cluster_notice = "%md\n### A cluster has been created for this demo"
    assert texts(model) == [
        links.replace("old", "new"),
        cluster_notice,
        AUTOML_LINK_CELL["command"],
    ]
    assert (model["name"], model["commands"][2]["results"]) == ("n", BLANKED_RESULTS)
    assert (unreadable, texts(empty)) == (None, [cluster_notice])
    output = JobOutput(spark, output_dir)
    assert to_sorted_tuples(output.read("unreadable_pages")) == [(1, 2, "intro")]
    assert to_sorted_tuples(output.read("unmatched_links")) == [
        (1, 1, "room", "b", "x9")
    ]
