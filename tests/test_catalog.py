from demoyard.catalog.browse import catalog_listing
from demoyard.catalog.compute import cluster_config_merge
from demoyard.catalog.configs import catalog_upsert, scan_bundle_configs
from demoyard.sources.output import JobOutput
from tests.support import to_sorted_tuples

CONFIG = """{"name": "one", "category": "new", "title": "t", "description": "d", "bundle": True,
"notebooks": [{"path": "p", "title": "t", "description": "d", "pre_run": True,
               "publish_on_website": False, "parameters": {"n": 1}}]}"""


def make_config_file(demo_path, content):
    path = f"{demo_path}/_resources/bundle_config"
    return {
        "store": "repo",
        "object_type": "NOTEBOOK",
        "file_path": path,
        "content": content,
    }


def test_category_filter_is_case_insensitive(spark, tables):
    input_dir = tables(
        demo_catalog=[{"demo_name": "a"}, {"demo_name": "b", "category": "sql"}]
    )
    listing_df = catalog_listing(spark, input_dir, category="Sql").drop("title")
    assert to_sorted_tuples(listing_df) == [("SQL", 4, 1, "a"), ("sql", 7, 1, "b")]


def test_scan_writes_accepted_and_rejected_configs(spark, tables, output_dir):
    input_dir = tables(
        stored_files=[make_config_file("a", CONFIG), make_config_file("b", "{}")]
    )
    scan_bundle_configs(spark, input_dir, output_dir)
    output = JobOutput(spark, output_dir)
    assert to_sorted_tuples(
        output.read("accepted_configs").select("demo_path", "demo_name")
    ) == [("a", "one")]
    assert to_sorted_tuples(output.read("rejected_configs")) == [
        ("b/_resources/bundle_config", "missing_key")
    ]


def test_upsert_updates_only_fields_set_in_config(spark, tables, output_dir):
    input_dir = tables(
        demo_catalog=[{"demo_name": "one", "repo_id": 7, "former_names": ["old"]}],
        stored_files=[make_config_file("moved", CONFIG)],
    )
    catalog_upsert(spark, input_dir, output_dir)
    (demo,) = JobOutput(spark, output_dir).read("demo_catalog").collect()
    assert (demo.demo_path, demo.category, demo.repo_id, demo.former_names) == (
        "moved",
        "new",
        7,
        ["old"],
    )
    assert (demo.notebooks[0].pre_run, demo.notebooks[0].parameters) == (
        True,
        {"n": "1"},
    )


def test_upsert_is_idempotent(spark, data_dir, output_dir):
    merged_df = catalog_upsert(spark, data_dir, output_dir).drop("action")
    first_run_df = JobOutput(spark, output_dir).read("demo_catalog")
    assert to_sorted_tuples(first_run_df.select(merged_df.columns)) == to_sorted_tuples(
        merged_df
    )
    assert (
        catalog_upsert(spark, data_dir, output_dir).where("action = 'create'").isEmpty()
    )
    assert to_sorted_tuples(
        JobOutput(spark, output_dir).read("demo_catalog")
    ) == to_sorted_tuples(first_run_df)


def test_missing_or_invalid_default_configs_are_treated_as_empty(spark, tables):
    defaults = {"-AWS": '{"a": {"b": 1, "c": 2}}', "-GCP": "[]"}
    input_dir = tables(
        demo_catalog=[{"demo_name": "one", "cluster_conf": '{"a": {"b": null}}'}],
        stored_files=[
            {
                "store": "repo",
                "file_path": f"resources/default_cluster_config{suffix}.json",
                "content": content,
            }
            for suffix, content in defaults.items()
        ],
    )
    assert to_sorted_tuples(
        cluster_config_merge(spark, input_dir).drop("demo_name")
    ) == [
        ("AWS", "a/b", None, "demo"),
        ("AWS", "a/c", "2", "cloud"),
        ("AZURE", "a/b", None, "demo"),
        ("GCP", "a/b", None, "demo"),
    ]


def test_config_merge_preserves_numeric_literals(spark, tables):
    numbers = ["0.0001", "0.12345678901234567890", "1E+400", "[1.50,-0]"]
    conf = (
        "{"
        + ", ".join(f'"{index}": {number}' for index, number in enumerate(numbers))
        + "}"
    )
    input_dir = tables(demo_catalog=[{"demo_name": "one", "cluster_conf": conf}])
    merged_df = (
        cluster_config_merge(spark, input_dir).where("cloud = 'AWS'").orderBy("setting")
    )
    assert [row.setting_value for row in merged_df.collect()] == numbers


def test_new_demo_repo_is_inferred_from_folder_or_reported_missing(
    spark, tables, output_dir
):
    configs = [
        make_config_file(f"{root}/x", CONFIG.replace("one", root))
        for root in ("demos", "far")
    ]
    existing_demo = {"demo_name": "one", "repo_id": 7}
    catalog_upsert(
        spark, tables(demo_catalog=[existing_demo], stored_files=configs), output_dir
    )
    output = JobOutput(spark, output_dir)
    catalog_df = output.read("demo_catalog").select("demo_name", "repo_id")
    assert to_sorted_tuples(catalog_df) == [("demos", 7), ("far", None), ("one", 7)]
    assert to_sorted_tuples(output.read("demos_without_repository")) == [
        ("far", "far/x")
    ]
