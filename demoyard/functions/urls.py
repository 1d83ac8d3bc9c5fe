"""Percent-encoding and query strings."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    rlike,
    split,
    try_url_decode,
    url_encode,
    when,
)

from demoyard.functions import ColumnOrName, as_column
from demoyard.functions.arrays import let
from demoyard.functions.text import concat_parts, replace_each


def form_decode(text: ColumnOrName) -> Column:
    """Decode a form value, treating `+` as a space and preserving invalid `%` escapes."""
    sanitized = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    # Sanitizing is slow and rarely needed. The decoder rejects a bare `%`, except before `+` or `-`.
    can_use_fast_path = ~rlike(text, lit("[-+](?<=%.)"))
    return coalesce(
        when(can_use_fast_path, try_url_decode(text)), try_url_decode(sanitized)
    )


def percent_decode(text: ColumnOrName) -> Column:
    """Like `form_decode`, but treat `+` as a literal."""
    return let(_replace_plus_signs(text, "%2B"), form_decode)


def form_encode(text: ColumnOrName) -> Column:
    """Encode a form value, preserving alphanumerics and `_.-~` and converting spaces to `+`."""
    return replace_each(url_encode(text), [("*", "%2A"), ("%7E", "~")])


def percent_encode(text: ColumnOrName) -> Column:
    """Percent-encode a string, converting spaces to `%20`. Inverse of `percent_decode`."""
    return _replace_plus_signs(url_encode(text), "%20")


def _replace_plus_signs(text: ColumnOrName, replacement: str) -> Column:
    # On long strings this is several times faster than `replace`, which compares byte by byte.
    return array_join(split(text, r"\+"), replacement)


def extract_query(url: ColumnOrName) -> Column:
    """Extract the query between the first `?` and any `#`, prefixed so every pair follows `&`."""
    return concat_parts("&", get(split(get(split(url, r"\?", 2), 1), "#", 2), 0))


def extract_raw_parameter(query: ColumnOrName, name: str) -> Column:
    """Return the first raw value of `name` in an `extract_query` result, or "" if missing."""
    return regexp_extract(query, f"&{re.escape(name)}=([^&]*)", 1)


def decode_parameter(raw: ColumnOrName) -> Column:
    """Decode a value from `extract_raw_parameter`, returning null if it is empty."""
    raw = as_column(raw)
    return when(raw.contains("%") | raw.contains("+"), form_decode(raw)).when(
        raw != "", raw
    )


def build_query_string(**parameters: Column) -> Column:
    """Build a query string of `name=value` pairs in argument order, omitting null values."""
    pairs = [
        concat_parts(f"{name}=", form_encode(value))
        for name, value in parameters.items()
    ]
    return concat_ws("&", *pairs)
