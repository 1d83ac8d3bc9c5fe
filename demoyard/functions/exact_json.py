"""Lossless round-tripping of JSON values through Spark's parser.

The parser rounds some numbers, corrupts lone surrogates and rejects very long strings. These
values are escaped with markers before parsing: numbers and lone surrogates as text, and long
strings as arrays of chunks. Their original representation is restored on serialization.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    from_json,
    greatest,
    isnotnull,
    lit,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from demoyard.functions import ColumnOrName, as_column
from demoyard.functions.arrays import let
from demoyard.functions.json_values import parse_strict, get_string, value_at
from demoyard.functions.text import concat_parts, replace_each

MARKER = "~6f1c9a~"
NUMBER_MARKER = f"{MARKER}n"
_SURROGATE_MARKER = f"{MARKER}u"
_OPENING = f'["{MARKER}(",'
_SEAM = f'","{MARKER}+","'
_CLOSING = f',"{MARKER})"]'

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+(?=\s*+[,\]}])"
_SURROGATE_PAIR_PATTERN = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"

# The parser preserves the exact text of these integers, and at least the value of plain numbers.
INTEGER_PATTERN = r"(?:0|-?[1-9]\d{0,17}+)"
_PLAIN_NUMBER_PATTERN = r"-?\d{1,18}+(?:\.\d{1,20}+)?+"

STRING_CHUNK_SIZE = 4_000_000

# Hard parser limits that escaping can't work around.
MAX_JSON_BYTES = 100 << 20
MAX_NESTING_DEPTH = 997
MAX_KEY_LENGTH = 50_000


def parse_exact(text: ColumnOrName) -> Column:
    """Parse like `parse_strict`, escaping unsafe values. Raise if JSON exceeds parser limits."""

    def parse(raw: Column) -> Column:
        has_unsafe_number = raw.rlike(r"[:,\[]\s*+-?[\d.]++(?:[eE]|(?<=[\d.]{19}))")
        marked = when(
            has_unsafe_number, mark_numbers(raw, _PLAIN_NUMBER_PATTERN)
        ).otherwise(raw)
        value = parse_strict(
            let(let(marked, _mark_lone_surrogates), _split_long_strings)
        )
        error = raise_error(
            "a JSON object is too large or too deeply nested to be read"
        )
        return coalesce(value, when(_exceeds_limits(raw), error))

    return let(as_column(text), parse)


def mark_numbers(json: ColumnOrName, but: str) -> Column:
    """Replace JSON numbers with marker-prefixed strings, except those matching the regex `but`."""
    prefix_pattern = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++|{but}(?![\d.eE]))*+)'
    return regexp_replace(
        json, f"{prefix_pattern}({_NUMBER_PATTERN})", f'$1"{NUMBER_MARKER}$2"'
    )


def restore_marked_values(json: Column) -> Column:
    """Restore each marked value in JSON text to its original representation."""

    def restore(text: Column) -> Column:
        numbers_restored = regexp_replace(text, f'"{NUMBER_MARKER}([^"]*)"', "$1")
        replacements = [
            (_OPENING, ""),
            (_SEAM, ""),
            (_CLOSING, ""),
            (_SURROGATE_MARKER, "\\u"),
        ]
        return when(
            text.contains(MARKER), replace_each(numbers_restored, replacements)
        ).otherwise(text)

    return let(json, restore)


def plain_text(text: Column) -> Column:
    """Strip markers from a parsed value read as a string. Lone surrogates become U+FFFD."""
    chunks = F.filter(from_json(text, "array<string>"), lambda _, index: index % 2 == 1)
    joined = when(text.startswith(_OPENING), array_join(chunks, "")).otherwise(text)
    unmarked = regexp_replace(
        replace(joined, lit(NUMBER_MARKER)), f"{_SURROGATE_MARKER}....", "\ufffd"
    )
    return when(text.contains(MARKER), unmarked).otherwise(text)


def get_exact_string(value: Column) -> Column:
    """Extract a string like `get_string`, from a value returned by `parse_exact`."""

    def extract_string(text: Column) -> Column:
        is_string = isnotnull(get_string(value)) & ~text.startswith(NUMBER_MARKER)
        return when(text.startswith(_OPENING) | is_string, plain_text(text))

    return let(value_at(value), extract_string)


def _mark_lone_surrogates(json: Column) -> Column:
    prefix_pattern = (
        rf"\G((?:[^\\]++|{_SURROGATE_PAIR_PATTERN}|\\(?!u[dD][89a-fA-F]).)*+)"
    )
    marked = regexp_replace(
        json, prefix_pattern + r"\\u(\p{XDigit}{4})", f"$1{_SURROGATE_MARKER}$2"
    )
    return when(json.contains("\\ud") | json.contains("\\uD"), marked).otherwise(json)


def _split_long_strings(json: Column) -> Column:
    def split_token(token: Column) -> Column:
        chunk_pattern = rf'(?s)(?:[^"\\]|{_SURROGATE_PAIR_PATTERN}|\\u[^"]{{4}}|\\.){{1,{STRING_CHUNK_SIZE}}}+'
        chunks = array_join(regexp_extract_all(token, lit(chunk_pattern), 0), _SEAM)
        is_long = (octet_length(token) > STRING_CHUNK_SIZE) & token.startswith('"')
        return when(
            is_long, concat_parts(_OPENING, '"', chunks, '"', _CLOSING)
        ).otherwise(token)

    tokens = regexp_extract_all(json, lit(f'{_STRING_PATTERN}|[^"]++|"'), 0)
    is_long = octet_length(json) > STRING_CHUNK_SIZE
    return when(is_long, array_join(transform(tokens, split_token), "")).otherwise(json)


def _exceeds_limits(json: Column) -> Column:
    """Check whether the text looks like a complete JSON object and exceeds a parser limit."""

    def update_depths(depths: Column, bracket: Column) -> Column:
        depth = depths[0] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return array(depth, greatest(depth, depths[1]))

    def check_limits(depths: Column) -> Column:
        has_long_key = json.rlike(rf'(?<!\\)"(?:[^"\\]|\\.){{{MAX_KEY_LENGTH},}}+"\s*:')
        is_over_limit = (
            (depths[1] > MAX_NESTING_DEPTH)
            | (octet_length(json) > MAX_JSON_BYTES)
            | has_long_key
        )
        return (depths[0] == 0) & json.rlike(r"\A\s*\{") & is_over_limit

    brackets = split(regexp_replace(json, _STRING_PATTERN + r'|[^\[\]{}"]++', ""), "")
    return aggregate(brackets, lit([0, 0]), update_depths, check_limits)
