"""Accessors for the nested arrays in a catalog row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, expr, posexplode, size, transform

from demoyard.functions.arrays import entries
from demoyard.functions.json_values import elements, get_member, parse_strict
from demoyard.functions.paths import clean_path
from demoyard.operators.projection import compute_once

INIT_JOB = "init-job"

# Folder (relative to the demo) and file suffix of dashboard definitions, which are named by ID.
DASHBOARD_FOLDER = "_resources/dashboards"
DASHBOARD_ENDING = ".lvdash.json"


def notebook_entries(flag: str | None = None) -> Column:
    """Return a demo's notebook, code file and folder entries, optionally filtered by `flag`."""
    predicate = (
        f"entry.path IS NOT NULL AND entry.{flag}" if flag else "entry.path IS NOT NULL"
    )
    return expr(f"coalesce(filter(notebooks, entry -> {predicate}), array())")


def clean_paths(flag: str | None = None) -> Column:
    """Return the distinct bundle-relative paths of `notebook_entries`."""
    return array_distinct(
        transform(notebook_entries(flag), lambda e: clean_path(e["path"]))
    )


def get_bundled_demos(catalog: DataFrame) -> DataFrame:
    """Return demos marked for release, with the number of notebooks tested as `task_count`."""
    return catalog.where("bundle").withColumn(
        "task_count", size(notebook_entries("pre_run"))
    )


def workflows(catalog: DataFrame) -> DataFrame:
    """Return one row per `workflow` with its definition's JSON `settings` (null if unparseable)."""
    exploded = catalog.select(
        "demo_name",
        posexplode(entries("workflows")).alias("workflow_index", "workflow"),
    )
    return compute_once(
        exploded, settings=get_member(parse_strict("workflow.definition"), "settings")
    )


def workflow_tasks(catalog: DataFrame) -> DataFrame:
    """Return one row per JSON `task` in each parseable workflow."""
    tasks = posexplode(elements("settings", "$.tasks")).alias("task_index", "task")
    return workflows(catalog).select("demo_name", "workflow_index", tasks)
