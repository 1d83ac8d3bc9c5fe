"""Shared expressions and joins for install requests and their demos."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from demoyard.functions import ColumnOrName
from demoyard.functions.arrays import first_where, map_of
from demoyard.functions.text import replace_each, user_name
from demoyard.operators.lookup import many_to_many_join, lookup_join
from demoyard.operators.sizing import spread

# Demo columns that determine the target catalog and schema.
NAMESPACE_COLUMNS = ("custom_schema_supported", "default_catalog", "default_schema")

CATALOG_NAME = "coalesce(target_catalog, default_catalog)"
SCHEMA_NAME = "coalesce(target_schema, default_schema)"
DEMO_FOLDER = "current_folder || '/' || demo_name"

# Demos prefixed with 'aibi' are dashboard-only and never get a dedicated cluster.
ON_CURRENT_CLUSTER = (
    "(use_current_cluster OR serverless OR startswith(demo_name, 'aibi')) IS TRUE"
)


def join_installs(installs: DataFrame, demo_rows: DataFrame) -> DataFrame:
    """Join installs to `demo_rows` on an exact `demo_name` match.

    Compute demo-level columns in `demo_rows` first, before the join fans them out per install.
    """
    return many_to_many_join(spread(installs, "install_id"), demo_rows, ["demo_name"])


def filter_installed_demos(demo_rows: DataFrame, installs: DataFrame) -> DataFrame:
    """Keep rows whose `demo_name` exactly matches at least one install."""
    names = installs.select("demo_name").distinct()
    return lookup_join(demo_rows, names, ["demo_name"], "left_semi")


def template_values() -> Column:
    """Build an install's map of template values. Requires the demo's `NAMESPACE_COLUMNS`."""
    values = {
        "TODAY": expr("string(to_date(requested_at))"),
        "CURRENT_USER": col("user_email"),
        "CURRENT_USER_NAME": user_name("user_email"),
        "DEMO_NAME": col("demo_name"),
        "DEMO_FOLDER": expr(DEMO_FOLDER),
        "CATALOG": expr(CATALOG_NAME),
        "SCHEMA": expr(SCHEMA_NAME),
    }
    return map_of(values)


def asset_name(template: ColumnOrName) -> Column:
    """Render a job or dataflow name template with the install's user and demo names."""
    replacements = [
        ("{{CURRENT_USER_NAME}}", user_name("user_email")),
        ("{{DEMO_NAME}}", col("demo_name")),
    ]
    return replace_each(template, replacements)


def created_uid(kind: Column | str, resource_id: Column) -> Column:
    """Return the first workspace-assigned UID of an install's resource, or null if it has none."""

    def matches_resource(entry: Column) -> Column:
        return (
            (entry["kind"] == kind)
            & (entry["id"] == resource_id)
            & isnotnull(entry["uid"])
        )

    return first_where("created", matches_resource)["uid"]
