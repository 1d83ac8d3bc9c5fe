import pytest

from demoyard.errors import RequiredJobFailed
from demoyard.install.calls import install_demos
from demoyard.install.compute import cluster_listing, install_cluster_upsert
from demoyard.install.content import install_dashboards
from demoyard.install.deliveries import install_deliveries
from demoyard.install.rooms import create_placeholders, drop_placeholders
from demoyard.install.workflows import (
    install_status_check,
    install_workflow_upsert,
    require_successful_setup,
)
from demoyard.sources.output import JobOutput
from tests.brute_force.common import decode, texts
from tests.support import page, to_sorted_tuples

INIT_JOB = {
    "id": "init-job",
    "definition": '{"settings": {"name": "init {{CURRENT_USER_NAME}}"}}',
}
DEMO_ONE = {"demo_name": "one"}


def test_single_install_replaces_only_its_own_records(spark, tables, output_dir):
    def run_install(first_request, install_id):
        catalog = [{**DEMO_ONE, "notebooks": [{"path": "../a"}]}]
        input_dir = tables(demo_catalog=catalog, installs=[first_request, DEMO_ONE])
        assert install_demos(spark, input_dir, output_dir, install_id).count() == (
            1 if install_id else 2
        )
        output = JobOutput(spark, output_dir)
        entries_df = output.read("installed_entries")
        rejected_df = output.read("refused_installs")
        assert output.read("accepted_installs").count() == entries_df.count()
        return to_sorted_tuples(entries_df.drop("entry_index")), to_sorted_tuples(
            rejected_df.drop("resolved_name")
        )

    second_entry = (2, "/home/one/a")
    assert run_install(DEMO_ONE, None) == ([(1, "/home/one/a"), second_entry], [])
    assert run_install({**DEMO_ONE, "install_path": "/new/"}, 1) == (
        [(1, "/new/one/a"), second_entry],
        [],
    )
    assert run_install({"demo_name": "none"}, 1) == ([second_entry], [(1, "not_found")])


def test_full_install_resolves_renamed_demos_and_detects_folder_conflicts(
    spark, tables, output_dir
):
    demo = {
        **DEMO_ONE,
        "former_names": ["old"],
        "workflows": [INIT_JOB],
        "dashboards": [{"id": "d"}],
    }
    demo["cluster_conf"] = '{"node_type_id": "small"}'
    input_dir = tables(
        demo_catalog=[
            {**demo, "notebooks": [{"path": p} for p in ("intro", "a.py", "gone")]}
        ],
        installs=[
            {"demo_name": "old"},
            {**DEMO_ONE, "user_email": "bo@x.test"},
            {**DEMO_ONE, "target_schema": "s"},
        ],
        notebook_exports=[
            {"html": html} for html in (page("older"), page("a", "b"), "unreadable")
        ],
        stored_files=[
            {"store": "repo", "file_path": "demos/one/a.py", "content": "pass"}
        ],
    )
    output = JobOutput(spark, output_dir)
    for _ in range(2):
        deliveries_df = install_deliveries(spark, input_dir, output_dir)
    assert to_sorted_tuples(deliveries_df.drop("content")) == [
        (1, "ok", "call", "old"),
        (1, "ok", "cluster", "demos-one-ann"),
        (1, "ok", "dashboard", "0"),
        (1, "ok", "file", "/home/one/a.py"),
        (1, "ok", "job", "0"),
        (1, "ok", "notebook", "/home/one/intro"),
        (2, "folder_exists", "call", "one"),
        (3, "custom_schema_unsupported", "call", "one"),
    ]
    (notebook,) = output.read("delivered_items").where("kind = 'notebook'").collect()
    assert texts(decode(notebook.content)) == ["a", "b"]
    assert to_sorted_tuples(output.read("assets").select("asset_name")) == [
        ("demos-one-ann",),
        ("init ann",),
    ]
    assert to_sorted_tuples(output.read("start_requests")) == [
        (1, "org", "job", "init ann", "run_now")
    ]
    assert to_sorted_tuples(output.read("undelivered_items")) == [
        (1, "dashboard", "0", "missing"),
        (1, "notebook", "/home/one/gone", "missing"),
    ]

    install_deliveries(spark, input_dir, output_dir, install_id=2, overwrite=True)
    assert {row.install_id for row in output.read("delivered_items").collect()} == {2}
    assert to_sorted_tuples(output.read("refused_calls")) == [
        (3, "custom_schema_unsupported")
    ]


def test_cluster_upsert_leaves_other_assets_unchanged(spark, tables, output_dir):
    input_dir = tables(
        demo_catalog=[{**DEMO_ONE, "cluster_conf": '{"a": 1}'}],
        installs=[DEMO_ONE, {**DEMO_ONE, "org_id": "other"}],
        workspace_assets=[
            {"kind": kind, "asset_name": "demos-one-ann", "asset_state": "RUNNING"}
            for kind in ("job", "cluster", "cluster")
        ],
    )
    for expected_actions in (["create", "update"], ["update", "update"]):
        merged_df = install_cluster_upsert(spark, input_dir, output_dir)
        assert sorted(row.action for row in merged_df.collect()) == expected_actions
    assets_df = (
        JobOutput(spark, output_dir)
        .read("assets")
        .select("asset_id", "asset_state", "definition")
    )
    assert to_sorted_tuples(assets_df) == [
        (1, "RUNNING", None),
        (2, "RUNNING", '{"a": 1}'),
        (3, "RUNNING", None),
        (None, None, '{"a": 1}'),
    ]


def test_upserts_workflows_and_reports_malformed_definitions(spark, tables, output_dir):
    workflows = [INIT_JOB, {"id": "cut", "definition": '{"settings":'}]
    input_dir = tables(
        demo_catalog=[
            {
                **DEMO_ONE,
                "workflows": workflows,
                "dataflows": [{"id": "f", "name": "flow"}],
            }
        ],
        installs=[DEMO_ONE, DEMO_ONE],
        workspace_assets=[{"kind": "job", "asset_name": "init ann"}],
    )
    for _ in range(2):
        merged_df = install_workflow_upsert(spark, input_dir, output_dir)
    assert {row.action for row in merged_df.collect()} == {"update"}
    output = JobOutput(spark, output_dir)
    assert to_sorted_tuples(output.read("assets").select("asset_id", "definition")) == [
        (1, '{"settings": {"name": "init ann"}}'),
        (None, '{"id":"f","name":"flow"}'),
    ]
    assert to_sorted_tuples(output.read("unreadable_entries").select("entry_id")) == [
        ("cut",)
    ]


def test_setup_check_error_identifies_job_and_run(spark, tables):
    def check_setup(result_state):
        input_dir = tables(
            demo_catalog=[
                {**DEMO_ONE, "workflows": [INIT_JOB]},
                {"demo_name": "plain"},
            ],
            installs=[DEMO_ONE, {"demo_name": "plain"}],
            workspace_assets=(
                [{"asset_id": 7, "kind": "job", "asset_name": "init ann"}]
                if result_state
                else []
            ),
            job_runs=[{"run_id": 70, "job_id": 7, "result_state": result_state}],
        )
        require_successful_setup(install_status_check(spark, input_dir))

    check_setup("SUCCESS")
    with pytest.raises(
        RequiredJobFailed, match=r"failed, job 'init ann' \(7\), run 70"
    ):
        check_setup("FAILED")
    with pytest.raises(
        RequiredJobFailed, match="for 1 installs.*\n.*job_missing, job 'init ann'"
    ):
        check_setup(None)


def test_only_placeholders_are_dropped(spark, output_dir):
    schema = JobOutput(spark, output_dir).schema().ensure()
    spark.range(1).write.saveAsTable(schema.sql_name("real"))
    room_tables = [f"{schema.name}.real", f"{schema.name}.soon"]
    other_room_tables = [f"{schema.name}.other"]
    assert len(create_placeholders(spark, room_tables + other_room_tables)) == 2
    assert len(drop_placeholders(spark, room_tables)) == 1
    assert [schema.has_table(name) for name in ("real", "soon", "other")] == [
        True,
        False,
        True,
    ]


def test_missing_dashboards_are_reported(spark, tables, output_dir):
    input_dir = tables(
        demo_catalog=[{**DEMO_ONE, "dashboards": [{"id": "d"}]}], installs=[DEMO_ONE]
    )
    install_dashboards(spark, input_dir, output_dir)
    missing_df = JobOutput(spark, output_dir).read("missing_dashboards")
    assert to_sorted_tuples(missing_df) == [
        (1, 0, "demos/one/_resources/dashboards/d.lvdash.json")
    ]


def test_cluster_listing_prefers_running_cluster_over_earlier_match(spark, tables):
    clusters = [
        {
            "kind": "cluster",
            "cluster_source": "UI",
            "asset_name": "My 100% Lab",
            "asset_state": state,
        }
        for state in ("PENDING", "RUNNING")
    ]
    listing_df = cluster_listing(
        spark, tables(workspace_assets=clusters), pattern="0% LAB"
    )
    assert to_sorted_tuples(listing_df.select("list_rank", "is_pick")) == [
        (1, False),
        (2, True),
    ]
