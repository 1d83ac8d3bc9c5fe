from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from demoyard.errors import InvalidSpec, KeyViolation, MissingSchema
from demoyard.session import REQUIRED_SETTINGS
from demoyard.sources import folders, stored
from demoyard.sources.folders import list_files, scan_folder, write_files
from demoyard.sources.output import JobOutput
from demoyard.sources.records import parse_records
from demoyard.sources.schemas import Field, ForeignKey, Schema, TableSpec
from demoyard.sources.scratch import materialize, get_checkpoint_dir
from demoyard.sources.stored import StoredTable
from demoyard.sources.tables import read_table
from tests.support import assert_same_rows, get_query_plan, settings, to_sorted_tuples


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "k int, v string").coalesce(1)


def test_upsert_replaces_all_rows_per_key_and_is_null_safe(spark, pairs, output_dir):
    table = StoredTable(spark, output_dir)
    original_df = table.replace(pairs((1, "a"), (1, "b"), (2, "c"), (None, "d")))
    table.upsert(pairs((1, "e"), (None, "f"), (3, "g")), ["k"])
    table.upsert(pairs((3, "h"), (3, "i")), ["k"])
    expected = [(1, "e"), (2, "c"), (None, "f"), (3, "h"), (3, "i")]
    assert_same_rows(to_sorted_tuples(StoredTable(spark, output_dir).read()), expected)
    assert original_df.count() == 4


def test_repeated_upserts_trigger_compaction(spark, pairs, output_dir, monkeypatch):
    monkeypatch.setattr(stored, "WRITES_BEFORE_COMPACTION", 2)
    table = StoredTable(spark, output_dir)
    for n in range(6):
        table.upsert(pairs((n % 2, str(n))), ["k"], batch_id=n)
    assert to_sorted_tuples(table.read()) == [(0, "4"), (1, "5")]
    assert len(table.current_folders()) <= 3
    assert not set(table.current_folders()) & set(table.superseded_folders())


def test_only_affected_partitions_are_read_and_rewritten(
    spark, pairs, output_dir, monkeypatch
):
    monkeypatch.setattr(stored, "WRITES_BEFORE_COMPACTION", 2)
    table = StoredTable(spark, output_dir, part="k % 10")
    assert table.upsert(pairs(), ["k"]).isEmpty()
    assert StoredTable(spark, output_dir).read().columns == ["k", "v"]
    table.upsert(pairs(*[(k, "old") for k in range(30)]), ["k"])
    for n in range(5):
        table.upsert(pairs((3, str(n))), ["k"])
    partition_df = table.read_beside(pairs((43, "any")))
    assert_same_rows(
        to_sorted_tuples(partition_df), [(3, "4"), (13, "old"), (23, "old")]
    )
    assert (
        all("part=3" in file for file in partition_df.inputFiles())
        and len(partition_df.inputFiles()) <= 3
    )
    assert len(list(Path(output_dir).glob("*/part=4"))) == 1
    assert StoredTable(spark, output_dir).read().count() == 30


def test_read_table_preserves_caller_session_config(spark, tiny_dir):
    session, (config_key,) = spark.newSession(), REQUIRED_SETTINGS
    session.conf.set(config_key, "false")
    read_table(session, tiny_dir, "demo_catalog")
    assert session.conf.get(config_key) == "false"
    session.conf.unset(config_key)
    read_table(session, tiny_dir, "mail_events")
    assert session.conf.get(config_key, None) is None


def test_append_is_idempotent_per_batch_id(spark, pairs, output_dir):
    StoredTable(spark, output_dir).append(pairs((1, "first")), batch_id=0)
    reopened = StoredTable(spark, output_dir)
    assert to_sorted_tuples(reopened.append(pairs((1, "second")), batch_id=0)) == [
        (1, "first")
    ]
    assert to_sorted_tuples(reopened.read()) == [(1, "first")]


def test_failed_write_leaves_table_unchanged(spark, pairs, tmp_path):
    table_dir = str(tmp_path / "odd [name] 100%")
    StoredTable(spark, table_dir).replace(pairs((1, "a")))
    with pytest.raises(PySparkException):
        StoredTable(spark, table_dir).replace(
            pairs((2, "b")).withColumn("v", expr("string(raise_error(v))"))
        )
    assert to_sorted_tuples(StoredTable(spark, table_dir).read()) == [(1, "a")]


def test_intermediate_tables_are_stored_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    assert JobOutput(spark).folder.startswith(checkpoint_dir)


def test_cluster_requires_explicit_checkpoint_dir():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(InvalidSpec, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_table_is_published_with_types_comments_and_keys(spark, pairs, output_dir):
    schema = JobOutput(spark, output_dir).schema().ensure()
    fields = [Field("k", "bigint", "It's the key"), Field("v", "string", "The value")]
    published_df = schema.replace_table(
        TableSpec("t", "About t", {"a": "b"}, fields, "k"), pairs((1, "x"))
    )
    name = schema.sql_name("t")
    assert published_df.dtypes == [("k", "bigint"), ("v", "string")]
    assert [c.description for c in spark.catalog.listColumns(name)] == [
        "It's the key",
        "The value",
    ]
    assert spark.catalog.getTable(name).description == "About t"
    assert dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()) == {
        "a": "b",
        "primary_key": "k",
    }


@pytest.mark.parametrize(
    "rows", [[(1, "a"), (1, "a")], [(None, "a")], [(1, "unknown")]]
)
def test_rows_violating_key_constraints_are_not_published(
    spark, pairs, output_dir, rows
):
    schema = JobOutput(spark, output_dir).schema().ensure()
    schema.replace_table(TableSpec("parent"), pairs((1, "a")))
    spec = TableSpec(
        "child", primary_key="k", foreign_keys=[ForeignKey("v", "parent", "v")]
    )
    schema.replace_table(spec, pairs((7, None)))
    with pytest.raises(KeyViolation):
        schema.replace_table(spec, pairs(*rows))
    assert to_sorted_tuples(schema.table("child")) == [(7, None)]
    assert to_sorted_tuples(JobOutput(spark, output_dir).read("child")) == [(7, None)]


def test_invalid_identifiers_and_missing_schema_raise(spark, output_dir):
    for identifiers in ({"name": "a-b"}, {"name": "a", "catalog": "b-c"}):
        with pytest.raises(InvalidSpec):
            Schema(spark, folder=output_dir, **identifiers)
    missing_schema = Schema(spark, "never_made", output_dir)
    missing_schema.drop()
    with pytest.raises(MissingSchema):
        missing_schema.ensure(create=False)


def test_scan_folder_ignores_other_extensions_and_subdirectories(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    for name in ("a.csv", "b.CSV", "c.csv.bak", "sub/d.csv"):
        (tmp_path / name).write_text(f"n,name\n1,{name}\n")
    assert to_sorted_tuples(scan_folder(spark, str(tmp_path), "csv")) == [(1, "a.csv")]
    explicit_schema_df = scan_folder(spark, str(tmp_path), "csv", "n int, name string")
    assert to_sorted_tuples(explicit_schema_df) == [("a.csv", 1, "a.csv", None)]


def test_csv_split_across_partitions_skips_only_header(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "WHOLE_FILE_BYTES", 100)
    (tmp_path / "large.csv").write_text("\r\n".join(["0", *map(str, range(3000))]))
    (tmp_path / "small.csv").write_text("n\n-1")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        rows = scan_folder(spark, str(tmp_path), "csv", "n int").select("n").collect()
    assert sorted(row.n for row in rows) == list(range(-1, 3000))


def test_json_parsing_validates_top_level_and_nested_types(spark):
    good = '{"on": "2025-01-02", "tags": [1, null], "rates": {"a": 1.5}, "ok": true}'
    bad = [
        '{"on": "soon"}',
        '{"tags": ["1"]}',
        '{"tags": 1}',
        '{"rates": {"a": "x"}}',
        '{"ok": 1}',
    ]
    lines_df = spark.createDataFrame(zip([good, *bad]), "line string")
    schema = "on date, tags array<int>, rates map<string,double>, ok boolean"
    assert_same_rows(
        to_sorted_tuples(parse_records(lines_df, "json", schema)),
        [
            (date(2025, 1, 2), [1, None], [("a", 1.5)], True, None),
            *[(*[None] * 4, b) for b in bad],
        ],
    )


def test_write_files_writes_only_under_root(spark, tmp_path, capsys):
    rows = [("a/b.txt.gz", "é"), ("../../up", "x"), ("/top", "y"), ("none", None)]
    root = tmp_path / "deep" / "site root"
    rejected_df = write_files(
        spark.createDataFrame(rows, "p string, c string"), str(root), "p", "c"
    )
    files = [file for file in tmp_path.rglob("*") if file.is_file()]
    content_by_path = {str(file.relative_to(root)): file.read_text() for file in files}
    assert content_by_path == {"a/b.txt.gz": "é", "none": ""}
    assert to_sorted_tuples(rejected_df) == [("../../up",), ("/top",)]
    listing_df = list_files(spark, str(Path(root, "a")))
    assert to_sorted_tuples(listing_df.select("file_name", "size")) == [("b.txt.gz", 2)]
    assert "content" not in get_query_plan(listing_df, capsys)


def test_paths_rejected_by_filesystem_are_reported_not_renamed(spark, tmp_path):
    paths = ["x" * 300 + ".json", "a", "a/b", "a/b/c", "d/e", "d"]
    files_df = spark.createDataFrame(zip(paths), "p string").coalesce(1)
    rejected_paths = [
        row.path for row in write_files(files_df, str(tmp_path), "p", "p").collect()
    ]
    assert sorted(f.read_text() for f in tmp_path.rglob("*") if f.is_file()) == [
        "a",
        "d/e",
    ]
    assert rejected_paths == [paths[0], "a/b", "a/b/c", "d"]
