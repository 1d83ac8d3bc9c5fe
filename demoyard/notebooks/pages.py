"""Decoding and encoding of the exported page format.

A page embeds its notebook as a *model*: JSON, percent-encoded, then base64-encoded. A page is
*readable* if the model is an object with a `commands` list of objects, which are its *cells*.
Models are parsed into VARIANT values with `parse_exact`, so unknown fields keep their original
values across rewrites.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    base64,
    coalesce,
    forall,
    get,
    isnotnull,
    lit,
    split,
    struct,
    substring_index,
    to_json,
    to_variant_object,
    transform,
    try_element_at,
    try_to_binary,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from demoyard.functions import ColumnOrName
from demoyard.functions.arrays import let
from demoyard.functions.exact_json import parse_exact, plain_text, restore_marked_values
from demoyard.functions.json_values import elements, members, value_at, with_members
from demoyard.functions.text import concat_parts
from demoyard.functions.urls import percent_decode, percent_encode
from demoyard.operators.lookup import join_payload
from demoyard.operators.projection import compute_once
from demoyard.operators.sizing import spread

MODEL_PREFIX = "__NOTEBOOK_MODEL = '"

MARKDOWN_MAGIC = "%md"
DELETE_MARKER = "#demos__delete_this_cell"


def with_page_html(df: DataFrame, exports: DataFrame) -> DataFrame:
    """Add `html` by joining on `export_id`, which must be null or present in `exports`."""
    return join_payload(
        df, spread(exports.select("export_id", "html"), "export_id"), "export_id"
    )


def _split_model_and_suffix(html: ColumnOrName) -> Column:
    """Return the model text and the HTML after its closing quote, if any; null without a model."""
    return split(get(split(html, MODEL_PREFIX, 2), 1), "'", 2)


def extract_model_text(html: ColumnOrName) -> Column:
    """Return the encoded text of a page's first model, or null if it has none."""
    return try_element_at(_split_model_and_suffix(html), lit(-2))


def _replace_model_text(html: ColumnOrName, text: Column | str) -> Column:
    html_prefix = substring_index(html, MODEL_PREFIX, 1)
    return concat_parts(
        html_prefix, MODEL_PREFIX, text, "'", get(_split_model_and_suffix(html), 1)
    )


def decode_model(html: ColumnOrName) -> Column:
    """Decode a page's model, returning null if the page isn't readable."""

    def validate_model(model: Column) -> Column:
        cell_structs = value_at(model, "$.commands", "array<struct<state variant>>")
        return when(forall(cell_structs, isnotnull), model)

    percent_encoded = try_to_binary(extract_model_text(html), lit("base64")).cast(
        "string"
    )
    return let(
        parse_exact(percent_decode(try_validate_utf8(percent_encoded))), validate_model
    )


def with_model(pages: DataFrame) -> DataFrame:
    """Add `model`, decoded once from `html`."""
    return compute_once(pages, model=decode_model("html"))


def readable_pages(pages: DataFrame) -> DataFrame:
    """Add `model` and filter out unreadable pages."""
    return with_model(pages).where("model IS NOT NULL")


def cells(model: ColumnOrName, cell_schema: str) -> Column:
    """Read the cells as structs with the given DDL schema. Fields that can't be cast are null."""

    def decode_string_fields(cell: Column) -> Column:
        def read_field(field: StructField) -> Column:
            value = cell[field.name]
            is_string = field.dataType == StringType()
            return (plain_text(value) if is_string else value).alias(field.name)

        return struct(*map(read_field, StructType.fromDDL(cell_schema)))

    return transform(
        value_at(model, "$.commands", f"array<struct<{cell_schema}>>"),
        decode_string_fields,
    )


def commands(model: ColumnOrName) -> Column:
    """Return the text of every cell, defaulting to an empty string."""
    return transform(
        cells(model, "command string"), lambda cell: coalesce(cell["command"], lit(""))
    )


def filter_markdown_commands(texts: ColumnOrName) -> Column:
    """Keep only the markdown commands."""
    return F.filter(texts, lambda text: text.startswith(MARKDOWN_MAGIC))


def editable_cell(source: Column) -> Column:
    """Wrap a JSON cell in a struct with its editable `text`, original text and `source` object."""

    def build_struct(text: Column) -> Column:
        return struct(
            text.alias("text"), text.alias("text_as_read"), source.alias("source")
        )

    return let(
        let(coalesce(value_at(source, "$.command"), lit("")), plain_text), build_struct
    )


def editable_cells(model: ColumnOrName) -> Column:
    """Apply `editable_cell` to every cell of a model."""
    return transform(elements(model, "$.commands"), editable_cell)


def with_fields(cell: Column, **values: Column) -> Column:
    """Set fields other than the text on an editable cell."""
    fields = with_members(members(cell["source"]), **values)
    return cell.withField("source", to_variant_object(fields))


def rewrite_commands(
    page_cells: ColumnOrName, rewrite: Callable[[Column], Column]
) -> Column:
    """Apply `rewrite` to the text of each editable cell."""
    return transform(
        page_cells, lambda cell: cell.withField("text", rewrite(cell["text"]))
    )


def drop_marked_cells(page_cells: ColumnOrName) -> Column:
    """Drop editable cells that contain `DELETE_MARKER` (case-insensitive)."""
    return F.filter(
        page_cells, lambda cell: ~contains_marker(cell["text"], DELETE_MARKER)
    )


def contains_marker(text: Column, marker: str) -> Column:
    """Check whether a cell's text contains the given `#` marker (case-insensitive)."""
    return text.contains("#") & text.rlike(f"(?i){marker}")


def extract_page_wrapper(html: ColumnOrName) -> Column:
    """Return the page HTML with its model replaced by an empty string."""
    return _replace_model_text(html, "")


def encode_page(
    html: ColumnOrName, model: ColumnOrName, page_cells: ColumnOrName, **fields: Column
) -> Column:
    """Encode a page with the given editable cells, renumbered from 0, and model field overrides."""

    def serialize_cell(cell: Column, index: Column) -> Column:
        source_fields = members(cell["source"])
        renumbered = with_members(source_fields, position=index)
        rewritten = with_members(source_fields, position=index, command=cell["text"])
        return when(cell["text"] == cell["text_as_read"], renumbered).otherwise(
            rewritten
        )

    new_cells = to_variant_object(transform(page_cells, serialize_cell))
    new_model = with_members(members(model), commands=new_cells, **fields)
    lines = split(
        base64(percent_encode(restore_marked_values(to_json(new_model)))), "\r\n"
    )
    return _replace_model_text(html, array_join(lines, ""))
