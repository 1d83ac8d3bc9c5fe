import io
import json
import zipfile

import pytest

from demoyard.errors import StageFailed
from demoyard.plain_sql import statement
from demoyard.release.assembly import SETUP_PATH, package_bundles
from demoyard.release.bundles import release_all_demos
from demoyard.release.log import read_release, release_status_fold
from demoyard.release.packaging import package_manifest
from demoyard.release.site import build_minisite
from demoyard.release.testing import bundle_job_definitions, bundle_job_upsert
from demoyard.sources.output import JobOutput
from tests.brute_force.common import decode, texts
from tests.support import (
    assert_matches_sql,
    page,
    get_query_plan,
    read_rows,
    stored_files,
    to_sorted_tuples,
)


def demo(name, *paths, **overrides):
    notebooks = [
        {"path": path, "pre_run": True, "publish_on_website": True} for path in paths
    ]
    return {"demo_name": name, "bundle": True, "notebooks": notebooks, **overrides}


def job(name, **overrides):
    return {"kind": "job", "asset_name": f"field-demos_{name}", **overrides}


def test_repeated_job_upsert_creates_no_duplicates(spark, tables, output_dir):
    input_dir = tables(
        demo_catalog=[demo("one", "a", "b"), demo("two", "a")],
        workspace_assets=[job("one"), job("one"), job("other")],
    )
    bundle_job_upsert(spark, input_dir, output_dir)
    rerun_df = bundle_job_upsert(spark, input_dir, output_dir)
    assert sorted(row.action for row in rerun_df.collect()) == [
        "keep",
        "keep",
        "update",
        "update",
    ]
    definitions = dict(
        to_sorted_tuples(
            JobOutput(spark, output_dir).read("jobs").select("asset_id", "definition")
        )
    )
    task_counts = {
        asset_id: text and len(json.loads(text)["settings"]["tasks"])
        for asset_id, text in definitions.items()
    }
    assert task_counts == {1: 2, 2: None, 3: None, None: 1}


def test_release_replaces_bundles_only_if_nothing_failed(spark, tables, output_dir):
    def run_release(second_job_state, paths):
        input_dir = tables(
            demo_catalog=[
                demo("one", "a"),
                demo("two", "a", repo_id=2),
                demo("three", repo_id=2),
            ],
            workspace_assets=[job("one"), job("two")],
            job_runs=[
                {"run_id": 10, "job_id": 1, "result_state": "SUCCESS"},
                {"run_id": 20, "job_id": 2, "result_state": second_job_state},
            ],
            notebook_exports=[
                {
                    "demo_name": name,
                    "notebook_path": path,
                    "run_id": run_id,
                    "html": page(f"demos__build {run_id}"),
                }
                for name in ("one", "three")
                for path in paths
                for run_id in (10, None)
            ],
        )
        release_all_demos(spark, input_dir, output_dir)
        pages_df = (
            JobOutput(spark, output_dir)
            .read("bundles")
            .where("file <> 'settings.json'")
        )
        return {
            (name, file): texts(decode(html))
            for name, file, html in to_sorted_tuples(pages_df)
        }

    first_release = run_release("FAILED", ["a"])
    assert (
        first_release
        == {("one", "a.html"): ["demos 10"]}
        == run_release("FAILED", ["a"])
    )
    assert to_sorted_tuples(JobOutput(spark, output_dir).read("failed_demos")) == [
        ("two", 2, 2, 20)
    ]
    assert set(run_release("SUCCESS", ["b"])) == {
        ("one", "b.html"),
        ("three", "b.html"),
    }
    assert run_release("FAILED", []) == {("three", "b.html"): ["demos None"]}


def test_release_without_bundles_fails_in_first_stage(spark, empty_dir):
    with pytest.raises(StageFailed, match="'gather'.*no demo"):
        release_all_demos(spark, empty_dir)


def test_entries_that_block_packaging_are_reported(spark, tables, output_dir):
    package_manifest(spark, tables(demo_catalog=[demo("one", "a")]), output_dir)
    assert to_sorted_tuples(JobOutput(spark, output_dir).read("blocking_entries")) == [
        ("one", 0, "a", "run_not_ok")
    ]


def test_build_minisite_writes_html_files(spark, tables, output_dir):
    robots_tag = '<meta name="robots" content="nofollow, noindex">'
    input_dir = tables(
        demo_catalog=[
            demo("one", "intro", "z/code é.py", "gone", title="R&D"),
            demo("two", "index"),
        ],
        notebook_exports=[
            {
                "html": robots_tag
                + page("%md # Hi\n[n]($./next)", "%md #demos__delete_this_cell")
            },
            {
                "demo_name": "two",
                "notebook_path": "index",
                "html": page("x").replace("<body>", ""),
            },
        ],
        stored_files=[
            {"store": "repo", "file_path": "demos/one/z/code é.py", "content": "a<b"}
        ],
    )
    build_minisite(spark, input_dir, output_dir)
    site = stored_files(spark, output_dir, "site")
    assert set(site) == {
        "one/index.html",
        "one/intro.html",
        "one/z/code é.py.html",
        "two/index.html",
        "two/index.htm",
    }
    intro = site["one/intro.html"]
    index = site["one/index.html"]
    assert texts(decode(intro)) == ["%md # Hi\n[n](./next.html)"]
    assert "robots" not in intro and "delete_this" not in intro
    assert '<body><section id="summary" hidden><div><h1>Hi</h1>' in intro
    assert "a&lt;b" in site["one/z/code é.py.html"]
    assert "R&amp;D" in index and "Description" in index
    assert (
        index.index("z/<")
        < index.index("./z/code%20%C3%A9.py.html")
        < index.index("./intro.html")
    )
    assert to_sorted_tuples(JobOutput(spark, output_dir).read("site_problems")) == [
        ("one", "gone", None, "missing")
    ]


def test_site_rebuild_removes_stale_pages_and_reports_unwritable_pages(
    spark, tables, output_dir
):
    exports = [
        {"notebook_path": path, "html": page("x")} for path in ("old", "new", "n" * 260)
    ]
    for published_paths in (["old", "new"], ["new", "n" * 260]):
        input_dir = tables(
            demo_catalog=[demo("one", *published_paths)], notebook_exports=exports
        )
        build_minisite(spark, input_dir, output_dir)
    site = stored_files(spark, output_dir, "site")
    assert (
        set(site) == {"one/index.html", "one/new.html"}
        and "nnn" not in site["one/index.html"]
    )
    problems_df = JobOutput(spark, output_dir).read("site_problems")
    assert to_sorted_tuples(problems_df) == [("one", "n" * 260, 3, "unwritable")]


def test_rejected_page_is_reported_and_not_published(spark, tables, output_dir):
    pages = [
        ("a", "fine"),
        ("a", "%run ./00-global-setup"),
        ("b", "%run ./00-global-setup"),
    ]
    exports = [{"notebook_path": path, "html": page(text)} for path, text in pages]
    input_dir = tables(demo_catalog=[demo("one")], notebook_exports=exports)
    assert to_sorted_tuples(release_all_demos(spark, input_dir, output_dir))[0][
        -2:
    ] == (1, 1)
    output = JobOutput(spark, output_dir)
    published_files = dict(to_sorted_tuples(output.read("bundles").drop("demo_name")))
    assert set(published_files) == {"a.html", "settings.json"}
    assert texts(decode(published_files["a.html"])) == ["fine"]
    assert to_sorted_tuples(output.read("rejected_pages")) == [
        ("one", "a", 2),
        ("one", "b", 3),
    ]


def test_bundle_is_published_only_when_complete(spark, tables, output_dir):
    def build_bundle(*paths):
        notebooks = [{"path": path, "publish_on_website": True} for path in paths]
        file_contents = {
            "run.py": "a<b",
            "kit/in/x.txt": "x",
            "_resources/dashboards/d.lvdash.json": "{}",
        }
        files = [
            {"file_path": f"demos/one/{p}", "content": text}
            for p, text in file_contents.items()
        ]
        files += [
            {"file_path": "demos/one/intro", "object_type": "NOTEBOOK"},
            {"file_path": "demos/one/kit", "object_type": "DIRECTORY"},
        ]
        input_dir = tables(
            demo_catalog=[
                demo("one", notebooks=notebooks, dashboards=[{"id": "d"}]),
                demo("two"),
            ],
            stored_files=[{"store": "repo", **file} for file in files],
            notebook_exports=[
                {"html": page(f"%run ../{SETUP_PATH}")},
                {"demo_name": "two", "notebook_path": SETUP_PATH, "html": setup_html},
            ],
        )
        package_bundles(spark, input_dir, output_dir, demo_name="one")
        return dict(
            to_sorted_tuples(
                JobOutput(spark, output_dir).read("bundle_files").drop("demo_name")
            )
        )

    setup_html = page("demos__build stays")
    bundle = build_bundle("intro", "run.py", "kit")
    base_files = {
        "_resources/dashboards/d.lvdash.json",
        "settings.json",
        "site/index.html",
    }
    pages = {"intro.html", f"{SETUP_PATH}.html", "site/intro.html", "site/run.py.html"}
    assert set(bundle) == base_files | pages | {"run.py", "kit.zip"}
    assert texts(decode(bundle["intro.html"].decode())) == ["%run ./00-global-setup-v2"]
    assert bundle[f"{SETUP_PATH}.html"].decode() == setup_html
    assert b"a&lt;b" in bundle["site/run.py.html"]
    assert zipfile.ZipFile(io.BytesIO(bundle["kit.zip"])).read("in/x.txt") == b"x"
    entries = json.loads(bundle["settings.json"])["notebooks"]
    assert [e["object_type"] for e in entries] == [
        "NOTEBOOK",
        "FILE",
        "DIRECTORY",
        "NOTEBOOK",
    ]
    assert build_bundle("intro", "gone") == bundle
    gaps_df = JobOutput(spark, output_dir).read("bundle_gaps")
    assert to_sorted_tuples(gaps_df) == [("one", "entry", "gone", "missing", None)]
    assert set(build_bundle()) == base_files


def test_job_definition_includes_cluster_config_and_overwrites_previous(
    spark, tables, output_dir
):
    custom_conf = (
        '{"{{DEMO_NAME}}": ["{{DEMO_NAME}}"], "node_type_id": {"AWS": "a", "GCP": 1}}'
    )
    for conf in ("{}", custom_conf):
        input_dir = tables(demo_catalog=[demo('o"$1', "a", cluster_conf=conf)])
        bundle_job_definitions(spark, input_dir, output_dir, user="ann@example.test")
    (stored_job,) = JobOutput(spark, output_dir).read("test_jobs").collect()
    cluster = json.loads(stored_job.definition)["job_clusters"][0]["new_cluster"]
    assert (cluster["{{DEMO_NAME}}"], cluster["node_type_id"]) == (['o"$1'], "a")
    assert (cluster["num_workers"], cluster["single_user_name"]) == (
        3,
        "ann@example.test",
    )


def test_release_status_resumes_from_saved_state(
    spark, data_dir, tables, output_dir, capsys
):
    events = read_rows(data_dir, "release_events")
    for batch in (events[:1000], events[700:]):
        states_df = release_status_fold(spark, tables(release_events=batch), output_dir)
    assert_matches_sql(states_df, statement("release_status_fold"), data_dir)
    errors_df = JobOutput(spark, output_dir).read("release_errors")
    assert errors_df.count() == states_df.where("status = 'failed'").count() > 0
    key = (events[0]["repo_id"], events[0]["release_id"])
    release_df = read_release(spark, output_dir, *key)
    assert to_sorted_tuples(release_df) == [
        row for row in to_sorted_tuples(states_df) if row[:2] == key
    ]
    assert "EqualTo(release_id" in get_query_plan(release_df, capsys)
