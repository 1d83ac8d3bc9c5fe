"""Read and modify JSON with an unknown schema using Spark's VARIANT type."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    create_map,
    equal_null,
    is_variant_null,
    isnull,
    lit,
    map_concat,
    map_filter,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from demoyard.functions import ColumnOrName, as_column
from demoyard.functions.arrays import let, map_of
from demoyard.functions.text import concat_parts

_END_SENTINEL = "end of input 6f1c9a"


def parse_strict(text: ColumnOrName) -> Column:
    """Parse text as JSON, returning null unless the entire input is exactly one value.

    Spark stops parsing after the first value. Wrapping the text in an array with a sentinel as
    the second element turns trailing content into a parse error.
    """
    wrapped = try_parse_json(concat_parts("[", as_column(text), f',"{_END_SENTINEL}"]'))
    return let(
        wrapped,
        lambda p: when(
            value_at(p, "$[1]") == _END_SENTINEL, value_at(p, "$[0]", "variant")
        ),
    )


def get_member(value: ColumnOrName, name: str) -> Column:
    """Return the member `name` of a JSON object, or null if it is missing."""
    # Struct field access is much faster than a path lookup when the key is often missing.
    return try_variant_get(value, "$", f"struct<`{name}` variant>")[name]


def value_at(value: ColumnOrName, path: str = "$", data_type: str = "string") -> Column:
    """Cast the value at `path` to `data_type`; return null if missing, JSON null or uncastable."""
    return try_variant_get(value, path, data_type)


def get_string(value: ColumnOrName) -> Column:
    """Return the text of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value_at(value))


def is_true(value: ColumnOrName) -> Column:
    """Check whether a value is JSON `true`, as opposed to `1`, `"true"` or missing."""
    return equal_null(to_json(value), lit("true"))


def is_absent(value: ColumnOrName) -> Column:
    """Check whether a value is missing or JSON null."""
    return isnull(value) | is_variant_null(value)


def members(value: ColumnOrName, path: str = "$") -> Column:
    """Return the object at `path` as a map of variants, or null if it is not an object."""
    return try_variant_get(value, path, "map<string,variant>")


def elements(value: ColumnOrName, path: str = "$") -> Column:
    """Return the JSON array at `path` as an array of variants, or null if it is not an array."""
    return try_variant_get(value, path, "array<variant>")


def without_members(fields: ColumnOrName, *keys: str) -> Column:
    """Remove the given keys from a map returned by `members`."""
    return map_filter(fields, lambda key, _: ~key.isin(*keys))


def with_members(fields: ColumnOrName, **values: Column) -> Column:
    """Add or replace entries in a `members` map. Values can be scalars, arrays or variants."""
    other_fields = coalesce(without_members(fields, *values), create_map())
    return map_concat(
        other_fields,
        map_of({key: value.cast("variant") for key, value in values.items()}),
    )


def json_text(value: ColumnOrName) -> Column:
    """Serialize a struct, array or map as compact JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def json_string(text: ColumnOrName) -> Column:
    """Encode text as a quoted JSON string."""
    return to_json(as_column(text).cast("variant"))


def json_object(**fields: Column) -> Column:
    """Build a JSON object from serialized JSON values in the given order, omitting SQL nulls."""
    pairs = [concat_parts(f'"{name}":', value) for name, value in fields.items()]
    return concat_parts("{", concat_ws(",", *pairs), "}")
