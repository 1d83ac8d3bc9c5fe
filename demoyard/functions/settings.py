"""Flatten nested JSON settings into arrays of leaf nodes so config layers can be merged.

A leaf is any value other than a non-empty object. It is represented as a struct of
  path   the keys from the root to the value
  value  a string's text, null for JSON null, otherwise compact JSON with numbers kept verbatim
  kind   'text', 'object' (an empty object) or 'other'
  layer  the name of the source layer
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    equal_null,
    exists,
    expr,
    flatten,
    from_json,
    get,
    isnotnull,
    lit,
    map_entries,
    named_struct,
    regexp_count,
    repeat,
    replace,
    reverse,
    sort_array,
    struct,
    transform,
    try_parse_json,
    when,
)

from demoyard.functions import ColumnOrName
from demoyard.functions.arrays import first_where, let
from demoyard.functions.exact_json import (
    NUMBER_MARKER,
    INTEGER_PATTERN,
    restore_marked_values,
    mark_numbers,
)
from demoyard.functions.json_values import (
    json_string,
    members,
    parse_strict,
    get_string,
)
from demoyard.functions.text import concat_parts

LEAVES_SCHEMA = (
    "array<struct<path:array<string>,value:string,kind:string,layer:string>>"
)


def leaf(
    path: Column, value: Column, kind: Column | str, layer: Column | str
) -> Column:
    """Build a leaf struct."""
    return named_struct(
        *map(lit, ("path", path, "value", value, "kind", kind, "layer", layer))
    )


def _is_branch(node: Column) -> Column:
    return (node["kind"] == "object") & ~node["value"].rlike(r"\A\s*\{\s*\}")


def _children(node: Column) -> Column:
    # Raw text preserves key order inside arrays; variants distinguish "{}" from an object.
    raw_entries = map_entries(from_json(node["value"], "map<string,string>"))

    def build_child(
        key: Column, typed_value: Column, reversed_entries: Column
    ) -> Column:
        kind = (
            when(isnotnull(members(typed_value)), "object")
            .when(isnotnull(get_string(typed_value)), "text")
            .otherwise("other")
        )
        text = first_where(reversed_entries, lambda entry: entry["key"] == key)["value"]
        return leaf(concat(node["path"], array(key)), text, kind, node["layer"])

    typed_entries = map_entries(members(try_parse_json(node["value"])))
    return let(
        reverse(raw_entries),
        lambda reversed_entries: transform(
            typed_entries, lambda e: build_child(e["key"], e["value"], reversed_entries)
        ),
    )


def flatten_settings(text: ColumnOrName, layer: Column | str) -> Column:
    """Flatten a JSON object of any depth into leaves. Any other input yields an empty array."""
    root = leaf(array(), mark_numbers(text, but=INTEGER_PATTERN), "object", layer)
    initial = when(isnotnull(members(parse_strict(text))), array(root)).otherwise(
        array()
    )
    max_depth = coalesce(regexp_count(text, lit(r"\{")), lit(0))

    def expand_level(nodes: Column, _: Column) -> Column:
        return flatten(
            transform(
                nodes, lambda n: when(_is_branch(n), _children(n)).otherwise(array(n))
            )
        )

    nodes = aggregate(
        array_repeat(lit(0), max_depth), initial.cast(LEAVES_SCHEMA), expand_level
    )
    return transform(
        F.filter(nodes, lambda node: array_size(node["path"]) > 0), _original_json
    )


def _original_json(node: Column) -> Column:
    value = node["value"]
    number_leaf = leaf(
        node["path"], replace(value, lit(NUMBER_MARKER)), "other", node["layer"]
    )
    restored_leaf = node.withField("value", restore_marked_values(value))
    return when(value.startswith(NUMBER_MARKER), number_leaf).otherwise(restored_leaf)


def _has_path_prefix(node: Column, prefix_node: Column) -> Column:
    return (
        F.slice(node["path"], 1, array_size(prefix_node["path"])) == prefix_node["path"]
    )


def merge_settings(base: ColumnOrName, overrides: ColumnOrName) -> Column:
    """Deep-merge two leaf arrays. Objects merge by key; otherwise `overrides` takes precedence."""

    def is_noop(override: Column) -> Column:
        has_descendants = exists(
            base,
            lambda node: _has_path_prefix(node, override)
            & (node["path"] != override["path"]),
        )
        return (override["kind"] == "object") & has_descendants

    def apply_overrides(effective_overrides: Column) -> Column:
        def is_overridden(node: Column) -> Column:
            return exists(
                effective_overrides,
                lambda override: _has_path_prefix(node, override)
                | _has_path_prefix(override, node),
            )

        return concat(
            F.filter(base, lambda node: ~is_overridden(node)), effective_overrides
        )

    return let(
        F.filter(overrides, lambda override: ~is_noop(override)), apply_overrides
    )


def unflatten_settings(leaves: ColumnOrName) -> Column:
    """Serialize leaves as a nested JSON object with sorted keys. Inverse of `flatten_settings`."""

    def append_leaf(acc: Column, node: Column) -> Column:
        # `open` is the stack of keys for objects not yet closed in the accumulated text.
        path = node["path"]
        depth = array_size(node["path"])
        key_matches = transform(
            acc["open"], lambda key, i: equal_null(key, get(path, i))
        )
        prefix_length = (
            array_position(array_append(key_matches, False), False) - 1
        ).cast("int")
        keys = transform(F.slice(path, prefix_length + 1, depth), json_string)
        value = when(node["kind"] == "text", json_string(node["value"])).otherwise(
            node["value"]
        )
        text = concat_parts(
            acc["text"],
            repeat(lit("}"), array_size(acc["open"]) - prefix_length),
            when(acc["text"] == "", "").otherwise(","),
            array_join(keys, ":{"),
            ":",
            coalesce(value, lit("null")),
        )
        return struct(text.alias("text"), F.slice(path, 1, depth - 1).alias("open"))

    def close_objects(acc: Column) -> Column:
        return concat_parts(
            "{", acc["text"], repeat(lit("}"), array_size(acc["open"]) + 1)
        )

    initial = expr("CAST(('', array()) AS struct<text:string,open:array<string>>)")
    return aggregate(sort_array(leaves), initial, append_leaf, close_objects)


def setting_columns(leaf_column: str) -> list[Column]:
    """Project a leaf into `setting` (its slash-separated key path) and `setting_value` columns."""
    return [
        array_join(f"{leaf_column}.path", "/").alias("setting"),
        col(f"{leaf_column}.value").alias("setting_value"),
    ]
