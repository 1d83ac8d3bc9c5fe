"""Test helpers for building input tables and comparing results."""

import base64
import json
import os
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from pathlib import Path
from urllib.parse import quote

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from demoyard.sources.output import JobOutput
from demoyard.sources.tables import SCHEMAS

NOON = datetime(2025, 3, 1, 12)

# Default values for non-nullable columns that a test row omits.
COLUMN_DEFAULTS = {
    "raw_customers": {"exported_at": NOON},
    "mail_events": {"received_at": NOON},
    "demo_catalog": {
        "demo_path": "demos/one",
        "repo_id": 1,
        "category": "SQL",
        "title": "Title",
        "description": "Description",
    },
    "stored_files": {"store": "origin", "object_type": "FILE", "http_status": 200},
    "repo_commits": {"repo_id": 1, "committed_at": NOON},
    "installs": {
        "requested_at": NOON,
        "org_id": "org",
        "user_email": "ann@example.test",
        "current_folder": "/home",
    },
    "workspace_assets": {"org_id": "org"},
    "job_runs": {"polled_at": NOON},
    "notebook_exports": {
        "demo_name": "one",
        "notebook_path": "intro",
        "exported_at": NOON,
    },
    "release_events": {
        "repo_id": 1,
        "release_id": "r1",
        "demo_name": "one",
        "event_ts": NOON,
        "received_at": NOON,
    },
    "usage_hits": {"received_at": NOON},
    "stored_blobs": {"store": "origin", "http_status": 200},
}


@cache
def arrow_schema(name):
    return pq.read_table(
        Path(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
    ).schema


def write_rows(path, name, rows):
    """Write input table rows to Parquet. An omitted numeric ID defaults to the 1-based row number."""
    schema = arrow_schema(name)
    records = [
        {schema.names[0]: n, **COLUMN_DEFAULTS.get(name, {}), **row}
        for n, row in enumerate(rows, 1)
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **tables):
    for name in SCHEMAS:
        write_rows(Path(folder, f"{name}.parquet"), name, tables.get(name, []))
    return str(folder)


def read_rows(folder, name):
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def stored_files(spark, output_dir, name):
    """Return file contents by relative path for the current version of an output folder."""
    root = Path(JobOutput(spark, output_dir).files(name).current())
    files = [file for file in root.rglob("*") if file.is_file()]
    return {str(file.relative_to(root)): file.read_text() for file in files}


def page(*cells, **fields):
    """Build a notebook HTML export. Each cell is a command string or a dict of cell fields."""
    commands = [{"command": cell} if isinstance(cell, str) else cell for cell in cells]
    return wrap_model_in_html(quote(json.dumps({"commands": commands, **fields})))


def wrap_model_in_html(encoded_model):
    model = base64.b64encode(encoded_model.encode()).decode()
    return f"<html><script>var __NOTEBOOK_MODEL = '{model}';</script>\n<body></body></html>"


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in sql:
                connection.register(path.stem, pq.read_table(path))
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(table):
    """Return the rows of a DataFrame or Arrow table as sorted tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda r: repr([v for v in r if not isinstance(v, float)])
    )


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, 1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)


def assert_matches_sql(result_df, sql, folder):
    expected = run_sql(sql, folder)
    actual = result_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(to_sorted_tuples(actual), to_sorted_tuples(expected))


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"place int, value {data_type}"
    ).coalesce(1)
    return [
        row[1] for row in sorted(df.select("place", function(df["value"])).collect())
    ]


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
