"""Column functions for cleaning, matching and replacing strings."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    call_function,
    coalesce,
    concat,
    concat_ws,
    isnotnull,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    trim,
    when,
    zip_with,
)

from demoyard.functions import ColumnOrName, as_column

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"

# HTML special characters and their entities. The ampersand comes first
# to avoid double-escaping the other entities.
HTML_ENTITIES = (
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    ('"', "&quot;"),
    ("'", "&#x27;"),
)


def non_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def trimmed(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return non_empty(trim(text))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase a string so that inconsistently formatted codes can be compared."""
    return lower(trim(text))


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip all leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def concat_parts(*parts: Column | str) -> Column:
    """Concatenate columns and string literals, returning null if any column is null."""
    return concat(*[lit(part) for part in parts])


def replace_each(
    text: ColumnOrName, replacements: Iterable[tuple[Column | str, Column | str]]
) -> Column:
    """Apply literal `(old, new)` replacements in order, each to the previous result."""
    result = as_column(text)
    for old, new in replacements:
        result = replace(result, lit(old), lit(new))
    return result


def replace_first(
    text: ColumnOrName, pattern: str, replacement: Column | str
) -> Column:
    """Replace the first match of `pattern` with the literal `replacement`."""
    return call_function("array_join", split(text, pattern, 2), lit(replacement))


def replace_matches(
    text: ColumnOrName, pattern: str, replacer: Callable[[Column], Column]
) -> Column:
    """Replace each match of `pattern` with `replacer` applied to its first capture group.

    Runs in a single pass: replacements are inserted literally and are not rescanned.
    """
    segments = zip_with(
        split(text, pattern),
        regexp_extract_all(text, lit(pattern), 1),
        lambda prefix, match: concat_ws(
            "", prefix, when(isnotnull(match), replacer(match))
        ),
    )
    return array_join(segments, "")


def escape_regex(text: ColumnOrName) -> Column:
    """Escape a string for literal use in a regex pattern or replacement."""
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def escape_html(text: ColumnOrName) -> Column:
    """Escape HTML special characters."""
    return replace_each(text, HTML_ENTITIES)


def strip_colours(text: ColumnOrName) -> Column:
    """Remove ANSI colour codes, preserving other escape sequences."""
    return regexp_replace(text, r"\x1b\[[0-9;]*m", "")


def truncate(text: ColumnOrName, limit: int, suffix: str = "...") -> Column:
    """Truncate a string to `limit` characters, appending `suffix` if it was shortened."""
    truncated = concat_parts(substring(text, 1, limit), suffix)
    return when(length(text) > limit, truncated).otherwise(as_column(text))


def after_prefix(text: ColumnOrName, prefixes: Iterable[str]) -> Column:
    """Strip the first matching prefix, returning null if none matches."""
    text = as_column(text)
    suffixes = [
        when(text.startswith(p), substr(text, lit(len(p) + 1))) for p in prefixes
    ]
    return coalesce(*suffixes)


def user_name(email: ColumnOrName) -> Column:
    """Return an email's local part (before the last `@`), sanitized for use in object names."""
    return regexp_replace(regexp_replace(email, r"@[^@]*\z", ""), "[^A-Za-z0-9]", "_")
