import base64
import dataclasses
import io
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from demoyard.errors import InvalidSpec, MissingSchema
from demoyard.loading.data_sets import parse_untyped_records
from demoyard.loading.loads import (
    land_then_table,
    load_data_folders,
    load_folder,
    load_folders,
)
from demoyard.loading.scans import fetch_and_scan, read_stored_records
from demoyard.loading.specs import FEEDBACK, SPEND, FolderSpec
from demoyard.sources.output import JobOutput
from demoyard.sources.schemas import Schema
from demoyard.sources.tables import read_table
from tests.support import stored_files, to_sorted_tuples

SPEND_FILE = {
    "file_path": "marketing/spend/a.csv",
    "content": "header\ns1,c,2025-01-01,1.00,\nbad",
}
FEEDBACK_FILE = {"file_path": "marketing/feedback/a.json", "content": '{"rating": 4}'}


def test_load_does_not_overwrite_existing_table(spark, tmp_path, output_dir):
    schema = JobOutput(spark, output_dir).schema().ensure()
    input_dir = str(tmp_path / "raw")
    spark.range(2).write.parquet(input_dir)
    Path(input_dir, "notes.txt").write_text("no Parquet")
    load_folder(schema, "first", input_dir, "parquet")
    spark.range(3).write.mode("append").parquet(input_dir)
    assert load_folder(schema, "first", input_dir, "parquet").count() == 2
    assert load_folder(schema, "second", input_dir, "parquet").count() == 5


def test_reloads_dropped_table_and_resumes_interrupted_load(
    spark, tmp_path, output_dir
):
    def append_and_load(num_rows):
        spark.range(num_rows).write.mode("append").parquet(input_dir)
        return load_folder(schema.ensure(), "t", input_dir, "parquet").count()

    schema = JobOutput(spark, output_dir).schema()
    input_dir = str(tmp_path / "raw")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Schema, "_register", lambda *_: 1 / 0)
        append_and_load(3)
    assert append_and_load(50) == 3
    schema.drop()
    assert append_and_load(50) == 103
    spark.sql(f"DROP TABLE {schema.sql_name('t')}")
    assert append_and_load(1) == 104


def test_rerun_loads_only_missing_tables_and_keeps_bad_records(
    spark, tables, output_dir
):
    schema = JobOutput(spark, output_dir).schema()
    load_folders(
        schema,
        read_table(spark, tables(stored_files=[SPEND_FILE]), "stored_files"),
        [SPEND],
    )
    updated_dir = tables(
        stored_files=[{**SPEND_FILE, "content": "header"}, FEEDBACK_FILE]
    )
    summary_df = load_data_folders(spark, updated_dir, output_dir)
    assert to_sorted_tuples(summary_df) == [("feedback", 1, 1, 0), ("spend", 1, 1, 1)]
    assert to_sorted_tuples(schema.table("spend_bad_records")) == [
        ("marketing/spend/a.csv", "bad")
    ]


def test_specs_and_schemas_are_validated_before_loading(spark, empty_dir, output_dir):
    schema = JobOutput(spark, output_dir).schema()
    files_df = read_table(spark, empty_dir, "stored_files")
    with pytest.raises(InvalidSpec, match="target"):
        FolderSpec("a", "csv")
    for spec in (
        FolderSpec("a", "xml", None, "raw"),
        FolderSpec("a", "csv", None, "../raw"),
    ):
        with pytest.raises(InvalidSpec):
            load_folders(schema, files_df, [SPEND, spec])
    with pytest.raises(MissingSchema):
        load_folders(schema, files_df, [SPEND], create_schema=False)


def test_each_spec_loads_to_its_table_or_landing_folder(spark, tables, output_dir):
    schema = JobOutput(spark, output_dir).schema()
    files_df = read_table(spark, tables(stored_files=[FEEDBACK_FILE]), "stored_files")
    inferred_schema_spec = dataclasses.replace(FEEDBACK, layout=None)
    landing_only_spec = dataclasses.replace(
        FEEDBACK, table_name=None, landing_folder="raw"
    )
    load_folders(schema, files_df, [inferred_schema_spec, landing_only_spec])
    assert schema.table("feedback").dtypes == [("rating", "bigint")]
    assert stored_files(spark, output_dir, "landing/raw") == {
        "a.json": FEEDBACK_FILE["content"]
    }


@pytest.mark.parametrize("spec", [SPEND, FEEDBACK])
def test_file_scan_matches_stored_records(spark, rough_dir, spec):
    files_df = read_table(spark, rough_dir, "stored_files")
    assert to_sorted_tuples(fetch_and_scan(files_df, spec)) == to_sorted_tuples(
        read_stored_records(files_df, spec)
    )


@pytest.fixture
def demo_with_folders(tables):
    def make_folder_spec(name, file_format, **targets):
        return {
            "source_folder": f"data/{name}",
            "source_format": file_format,
            **targets,
        }

    pq.write_table(pa.table({"n": [5, 6]}), parquet_buffer := io.BytesIO())
    namespace = "`{{CATALOG}}`.`{{SCHEMA}}`"
    total_sql = f"""
        CREATE OR REPLACE TABLE {namespace}.total COMMENT 'by {{{{CURRENT_USER}}}}' AS SELECT sum(n) AS n
        FROM (TABLE {namespace}.near UNION ALL TABLE {namespace}.far
              UNION ALL SELECT n FROM json.`/Volumes/{{{{CATALOG}}}}/raw/notes`)"""
    folder_specs = [
        make_folder_spec("a", "csv", target_table_name="near"),
        make_folder_spec("b", "parquet", target_table_name="far"),
        make_folder_spec("notes", "json", target_volume_folder="raw_notes"),
        make_folder_spec("a", "avro", target_table_name="odd"),
        make_folder_spec("none", "csv", target_table_name="empty"),
    ]
    return tables(
        demo_catalog=[
            {
                "demo_name": "one",
                "data_folders": folder_specs,
                "sql_queries": [[total_sql], None],
            }
        ],
        stored_files=[
            {"file_path": "data/a/1.csv", "content": "n\n1\n2"},
            {"file_path": "data/notes/1.json", "content": '{"n": 100}'},
            {"file_path": "data/notes/2.json", "http_status": 500},
        ],
        stored_blobs=[
            {"file_path": "data/b/1.parquet", "http_status": 403},
            {
                "store": "mirror",
                "file_path": "data/b/1.parquet",
                "content_base64": base64.b64encode(parquet_buffer.getvalue()).decode(),
            },
        ],
    )


def test_landing_zone_reload_updates_files_but_not_tables(spark, tables, output_dir):
    assert to_sorted_tuples(
        land_then_table(spark, tables(stored_files=[FEEDBACK_FILE]), output_dir)
    ) == [(None, 1, 1, 4.0)]
    updated_dir = tables(stored_files=[{**FEEDBACK_FILE, "content": "{}"}])
    assert to_sorted_tuples(land_then_table(spark, updated_dir, output_dir)) == [
        (None, 1, 1, 4.0)
    ]
    assert stored_files(spark, output_dir, "landing/raw_feedback") == {"a.json": "{}"}


def test_untyped_records_are_keyed_by_source_field_names(spark):
    files = [
        ("csv", 'a,"b,c"\r\n"x ""y""",\n1,2,3'),
        ("json", '{"a": [1], "b": null}\n7'),
    ]
    records_df = parse_untyped_records(
        spark.createDataFrame(files, "source_format string, content string")
    )
    assert [(row.fields, row.bad_record) for row in records_df.collect()] == [
        ({"a": 'x "y"', "b,c": None}, None),
        (None, "1,2,3"),
        ({"a": "[1]", "b": None}, None),
        (None, "7"),
    ]
