"""Render `{{KEY}}` templates in a string column or a single SQL statement."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    element_at,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    transform_values,
)

from demoyard.errors import InvalidSpec
from demoyard.functions import ColumnOrName
from demoyard.functions.arrays import let
from demoyard.functions.json_values import json_string
from demoyard.functions.text import concat_parts, replace_matches

TEMPLATE_KEY_PATTERN = r"\{\{([^\n]*?)\}\}"

# Placeholders for IDs that are only known after a resource is created. They may remain unresolved.
DEFERRED_KEY_PATTERN = "^DYNAMIC|^SHARED_WAREHOUSE|Drift_detection"


def unknown_keys(text: ColumnOrName, values: ColumnOrName) -> Column:
    """Return the sorted template keys that are neither deferred nor set in the `values` map."""
    keys = array_distinct(regexp_extract_all(text, lit(TEMPLATE_KEY_PATTERN), 1))
    return sort_array(
        F.filter(
            keys,
            lambda key: ~key.rlike(DEFERRED_KEY_PATTERN)
            & isnull(element_at(values, key)),
        )
    )


def render_template(text: ColumnOrName, values: ColumnOrName) -> Column:
    """Substitute placeholders from the `values` map, leaving those without a value unchanged."""
    return replace_matches(
        text,
        TEMPLATE_KEY_PATTERN,
        lambda key: coalesce(element_at(values, key), concat_parts("{{", key, "}}")),
    )


def render_json_template(text: ColumnOrName, values: ColumnOrName) -> Column:
    """Like `render_template`, but escape the values for use inside JSON strings."""
    escaped = transform_values(
        values, lambda _, v: regexp_extract(json_string(v), '(?s)"(.*)"', 1)
    )
    return let(escaped, lambda escaped_values: render_template(text, escaped_values))


def render_statement(statement: str, values: Mapping[str, str]) -> str:
    """Render a single statement before execution. Raises `InvalidSpec` for an unknown key."""

    def resolve_placeholder(match: re.Match) -> str:
        if values.get(match[1]) is not None:
            return values[match[1]]
        if re.search(DEFERRED_KEY_PATTERN, match[1]):
            return match[0]
        raise InvalidSpec(f"unknown template key {match[1]!r} in: {statement}")

    return re.sub(TEMPLATE_KEY_PATTERN, resolve_placeholder, statement)
