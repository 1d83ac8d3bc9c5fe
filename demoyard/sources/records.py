"""Strict parsing of CSV and JSON lines into typed records.

Spark's built-in readers coerce values to the schema, accepting `7` as a string and `2025-1-5` as
a date. Here a type mismatch marks the record as malformed. A malformed record keeps its raw text
in `bad_record`, has null in every field and never fails the read.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    forall,
    from_csv,
    isnotnull,
    isnull,
    map_values,
    posexplode,
    regexp_replace,
    schema_of_variant,
    split,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    NumericType,
    StructType,
)

from demoyard.errors import InvalidSpec
from demoyard.functions import ColumnOrName
from demoyard.functions.json_values import (
    elements,
    is_absent,
    members,
    parse_strict,
    value_at,
)
from demoyard.functions.text import non_empty
from demoyard.functions.times import iso_date
from demoyard.operators.projection import compute_once

LINE_FORMATS = ("csv", "json")


def strip_byte_order_mark(content: ColumnOrName) -> Column:
    """Remove a leading byte order mark, as Spark's line reader does."""
    return regexp_replace(content, "\\A\ufeff", "")


def split_into_lines(files: DataFrame, file_format: str) -> DataFrame:
    """Explode `content` into a `line` column with one row per line, skipping CSV headers."""
    line_array = split(strip_byte_order_mark("content"), "\n")
    lines = files.select("*", posexplode(line_array).alias("_number", "line"))
    if file_format == "csv":
        lines = lines.where("_number > 0")
    return lines.drop("content", "_number")


def parse_records(lines: DataFrame, file_format: str, schema_ddl: str) -> DataFrame:
    """Parse `line` into the fields of `schema_ddl` plus `bad_record`, skipping empty lines."""
    if file_format not in LINE_FORMATS:
        raise InvalidSpec(f"records are csv or json, not {file_format!r}")
    schema = StructType.fromDDL(schema_ddl)
    lines = lines.withColumn("line", regexp_replace("line", r"\r\z", "")).where(
        "line <> ''"
    )
    parse = _parse_csv if file_format == "csv" else _parse_json
    return parse(lines, schema).selectExpr(
        *[f"`{name}`" for name in lines.columns if name != "line"],
        *[f"IF(_good, _record.`{name}`, NULL) AS `{name}`" for name in schema.names],
        "IF(_good, NULL, line) AS bad_record",
    )


def _cast_text(text: Column, data_type: DataType) -> Column:
    return (
        iso_date(text) if isinstance(data_type, DateType) else text.try_cast(data_type)
    )


def _parse_csv(lines: DataFrame, schema: StructType) -> DataFrame:
    string_schema = ", ".join(
        f"`{name}` string" for name in [*schema.names, "_miscounted"]
    )
    options = {"escape": '"', "columnNameOfCorruptRecord": "_miscounted"}
    parsed_df = compute_once(lines, _fields=from_csv("line", string_schema, options))
    values = []
    checks = [isnull("_fields._miscounted")]
    for field in schema:
        text = non_empty(f"_fields.`{field.name}`")
        value = _cast_text(text, field.dataType)
        values.append(value.alias(field.name))
        checks.append(isnull(text) | isnotnull(value))
    return compute_once(parsed_df, _record=struct(*values), _good=reduce(and_, checks))


def _parse_json(lines: DataFrame, schema: StructType) -> DataFrame:
    parsed_df = compute_once(lines, _fields=members(parse_strict("line")))
    record, is_valid = _parse_json_object(col("_fields"), schema)
    return compute_once(parsed_df, _record=record, _good=is_valid)


def _parse_json_object(fields: Column, schema: StructType) -> tuple[Column, Column]:
    parsed_fields = {
        field.name: _parse_json_value(fields[field.name], field.dataType)
        for field in schema
    }
    record = struct(*[value.alias(name) for name, (value, _) in parsed_fields.items()])
    is_valid = reduce(
        and_,
        [field_valid for _, field_valid in parsed_fields.values()],
        isnotnull(fields),
    )
    return when(isnotnull(fields), record), is_valid


def _parse_json_value(node: Column, data_type: DataType) -> tuple[Column, Column]:
    """Return a JSON value cast to `data_type`, and whether it was null or matched that type."""
    if isinstance(data_type, StructType):
        value, is_valid = _parse_json_object(members(node), data_type)
    elif isinstance(data_type, ArrayType):
        value = transform(
            elements(node),
            lambda item: _parse_json_value(item, data_type.elementType)[0],
        )
        is_valid = forall(
            elements(node),
            lambda item: _parse_json_value(item, data_type.elementType)[1],
        )
    elif isinstance(data_type, MapType):
        value_type = data_type.valueType
        value = transform_values(
            members(node), lambda _, item: _parse_json_value(item, value_type)[0]
        )
        is_valid = forall(
            map_values(members(node)),
            lambda item: _parse_json_value(item, value_type)[1],
        )
    else:
        value = _cast_text(value_at(node), data_type)
        is_valid = schema_of_variant(node).rlike(
            _json_type_pattern(data_type)
        ) & isnotnull(value)
    return value, is_absent(node) | is_valid


def _json_type_pattern(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "^BIGINT"
    if isinstance(data_type, NumericType):
        return "^(BIGINT|DECIMAL|DOUBLE)"
    return "^BOOLEAN" if isinstance(data_type, BooleanType) else "^STRING"
