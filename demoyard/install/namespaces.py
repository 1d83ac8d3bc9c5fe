"""Rewrite demo code to use an install's target catalog and schema.

These functions expect install rows joined with their demo's `NAMESPACE_COLUMNS`.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, regexp_replace, when

from demoyard.functions import ColumnOrName, as_column
from demoyard.functions.arrays import let
from demoyard.functions.text import concat_parts, escape_regex, replace_each
from demoyard.install.context import CATALOG_NAME, SCHEMA_NAME
from demoyard.sources.schemas import quote_literal

# Demos are built in a dedicated catalog, which has two names, and target `main` when released.
BUILD_CATALOGS = ("main__build", "main_build")
MAIN_CATALOG = "main"

# Templates for references to the build catalog, in replacement order.
BUILD_TEMPLATES = ('catalog = "{catalog}"', "{catalog}.{schema}", "Volumes/{catalog}")

# Templates for references to the demo's default catalog and schema, in replacement order.
NAMESPACE_TEMPLATES = (
    "{catalog}.{schema}",
    'widgets.text("catalog", "{catalog}"',
    'widgets.text("schema", "{schema}"',
    'widgets.text("db", "{schema}"',
    "Volumes/{catalog}/{schema}",
    'catalog = "{catalog}"',
    'db = "{schema}"',
    'schema = "{schema}"',
    "USE SCHEMA {schema}",
    "USE CATALOG {catalog}",
    "CREATE CATALOG IF NOT EXISTS {catalog}",
    "CREATE SCHEMA IF NOT EXISTS {schema}",
)

# Matches the catalog and schema arguments that one notebook passes to another.
RUN_ARGUMENTS_PATTERN = r"\$catalog=[0-9a-z_]*\s{1,3}\$(schema|db)=[0-9a-z_]*"

_DEFAULT_NAMESPACE = {
    "catalog": "coalesce(default_catalog, '')",
    "schema": "coalesce(default_schema, '')",
}
_TARGET_NAMESPACE = {
    "catalog": f"coalesce({CATALOG_NAME}, '')",
    "schema": f"coalesce({SCHEMA_NAME}, '')",
}


def _spelled(template: str, namespace: dict[str, str]) -> Column:
    """Fill the placeholders in `template` with the SQL expressions in `namespace`."""
    parts = re.split(r"\{(\w+)\}", template)
    return expr(
        " || ".join(
            namespace[part] if i % 2 else quote_literal(part)
            for i, part in enumerate(parts)
        )
    )


def _escape_names(namespace: dict[str, str]) -> list[Column]:
    return [escape_regex(expr(expression)) for expression in namespace.values()]


def _rewrite_if(
    text: Column,
    predicate: Callable[[Column], Column],
    rewrite: Callable[[Column], Column],
) -> Column:
    return let(
        text, lambda value: when(predicate(value), rewrite(value)).otherwise(value)
    )


def _is_customizable(_: Column) -> Column:
    return col("custom_schema_supported")


def _replace_build_catalog(text: Column) -> Column:
    def render_reference(template: str, catalog: str) -> Column:
        return _spelled(
            template, {**_DEFAULT_NAMESPACE, "catalog": quote_literal(catalog)}
        )

    replacements = [
        (
            render_reference(template, build_catalog),
            render_reference(template, MAIN_CATALOG),
        )
        for template in BUILD_TEMPLATES
        for build_catalog in BUILD_CATALOGS
    ]
    return replace_each(text, replacements)


def _with_target_arguments(text: Column) -> Column:
    catalog, schema = _escape_names(_TARGET_NAMESPACE)
    return regexp_replace(
        text,
        RUN_ARGUMENTS_PATTERN,
        concat_parts(r"\$catalog=", catalog, r" \$$1=", schema),
    )


def _replace_default_namespace(text: Column) -> Column:
    replacements = [
        (_spelled(template, _DEFAULT_NAMESPACE), _spelled(template, _TARGET_NAMESPACE))
        for template in NAMESPACE_TEMPLATES
    ]
    return replace_each(text, replacements)


def retarget_code(code: ColumnOrName) -> Column:
    """Rewrite the build catalog to `main`, then apply the install's namespace if the demo allows it.

    Most text needs no replacements, so each group of them is guarded by a cheap check.
    """

    def contains_changed_name(text: Column) -> Column:
        has_old_catalog, has_old_schema = (
            expr(f"{_DEFAULT_NAMESPACE[part]} <> {_TARGET_NAMESPACE[part]}")
            & text.contains(expr(_DEFAULT_NAMESPACE[part]))
            for part in _DEFAULT_NAMESPACE
        )
        return _is_customizable(text) & (has_old_catalog | has_old_schema)

    def has_run_arguments(text: Column) -> Column:
        return _is_customizable(text) & text.contains("$catalog=")

    code = _rewrite_if(
        as_column(code), lambda text: text.contains("_build"), _replace_build_catalog
    )
    code = _rewrite_if(code, has_run_arguments, _with_target_arguments)
    return _rewrite_if(code, contains_changed_name, _replace_default_namespace)


def retarget_dashboard(definition: ColumnOrName) -> Column:
    """Retarget dashboard queries like `retarget_code`, handling backtick-quoted identifiers."""

    def replace_namespace(text: Column) -> Column:
        (old_catalog, old_schema), (catalog, schema) = _escape_names(
            _DEFAULT_NAMESPACE
        ), _escape_names(_TARGET_NAMESPACE)
        default_pattern = concat_parts("`?", old_catalog, r"`?\.`?", old_schema, "`?")
        return regexp_replace(
            text, default_pattern, concat_parts("`", catalog, "`.`", schema, "`")
        )

    build_pattern = f"(?:{'|'.join(BUILD_CATALOGS)})"
    unquoted = regexp_replace(definition, f"`?{build_pattern}`", MAIN_CATALOG)
    with_main_catalog = regexp_replace(
        unquoted, rf"{build_pattern}(?=\.)", MAIN_CATALOG
    )
    return _rewrite_if(with_main_catalog, _is_customizable, replace_namespace)
