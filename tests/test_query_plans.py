"""Tests for the query plan properties that determine whether jobs scale to large tables."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from demoyard.jobs import discover_jobs
from demoyard.operators.forests import (
    UNREACHABLE_COST,
    decompose_into_chains,
    compute_shortest_paths,
)
from demoyard.runs.changes import attribute_commits_to_demos
from demoyard.sources.scratch import materialize
from demoyard.sources.tables import read_tables
from tests.support import get_query_plan

JOBS = discover_jobs()


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_prefix_and_substring_matches_are_equi_joins(
    spark, tiny_dir, as_if_large, capsys
):
    prefix_matches_df = attribute_commits_to_demos(
        *read_tables(spark, tiny_dir, "demo_catalog", "repo_commits")
    )
    for df in (prefix_matches_df, JOBS["demo_lookup"](spark, tiny_dir)):
        operators = extract_operators(get_query_plan(df, capsys))
        assert "SortMergeJoin" in operators
        assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators)


@pytest.mark.parametrize(
    "name", ["notebook_cells", "cell_errors", "markdown_summary", "dynamic_links"]
)
def test_page_is_decoded_once_in_the_jvm(spark, tiny_dir, capsys, name):
    plan = get_query_plan(JOBS[name](spark, tiny_dir), capsys)
    assert plan.count("unbase64(") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "first_notebook",
        "install_rooms",
        "bundle_job_tasks",
        "code_viewer_pages",
        "cell_errors",
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, tiny_dir, capsys, name):
    assert "Exchange" not in extract_operators(
        get_query_plan(JOBS[name](spark, tiny_dir), capsys)
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every table written during a test, including scratch tables."""
    plans, original_write = [], DataFrame.write.fget

    def record_plan(df):
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        plans.append(explain(df._jdf.queryExecution(), "formatted"))
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(record_plan))
    return plans


def exchanges_text_columns(plan, exchange):
    return re.search(
        rf"(?m)^\(\d+\) {exchange}\nInput .*\b(html|model|wrapper|content)#", plan
    )


@pytest.mark.parametrize(
    "name", ["release_all_demos", "failure_report", "package_notebooks"]
)
def test_pages_are_bloom_filtered_before_any_shuffle(
    spark, tiny_dir, as_if_large, written_plans, name
):
    JOBS[name](spark, tiny_dir)
    shuffle_plans = [
        plan for plan in written_plans if exchanges_text_columns(plan, "Exchange")
    ]
    assert shuffle_plans and all("_bits" in plan for plan in shuffle_plans)


def test_graph_traversals_do_not_broadcast(spark, written_plans):
    node_count = 200_000
    nodes_df = spark.range(1, node_count + 1, numPartitions=4)
    paths_df = materialize(
        nodes_df.selectExpr("id AS node", "IF(id % 4 = 1, NULL, id - 1) AS up")
    )
    chains_df = decompose_into_chains(
        paths_df, paths_df.select("node").where("node % 4 = 0")
    )
    assert (
        chains_df.where("depth = (node - 1) % 4 AND chain = node - depth + 3").count()
        == node_count
    )

    edges_df = paths_df.dropna().selectExpr(
        "up AS source", "node AS target", "1L AS cost"
    )
    initial_paths_df = paths_df.selectExpr(
        "*",
        "IF(up IS NULL, 0L, 1L) AS cost",
        f"IF(up IS NULL, 0L, {UNREACHABLE_COST}) AS value",
    )
    assert (
        compute_shortest_paths(edges_df, initial_paths_df)
        .where("value = (node - 1) % 4")
        .count()
        == node_count
    )
    assert not [plan for plan in written_plans if "BroadcastExchange" in plan]


def test_blocked_tasks_are_computed_in_the_jvm(spark, tiny_dir, capsys):
    assert not re.search(
        "Python|Arrow", get_query_plan(JOBS["blocked_tasks"](spark, tiny_dir), capsys)
    )


def test_recent_runs_are_limited_before_the_shuffle(spark, tiny_dir, capsys):
    assert "row_number(), 5, Partial" in get_query_plan(
        JOBS["recent_runs"](spark, tiny_dir), capsys
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_dir, capsys):
    plan = get_query_plan(JOBS["jobs_up_to_date"](spark, tiny_dir), capsys)
    assert "tasks:array<struct<used_commit:string>>" in plan
    assert "EqualTo(kind,job)" in plan
    assert "changed_files" not in plan
