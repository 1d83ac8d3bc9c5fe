"""Column functions for slash-separated paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_size,
    call_function,
    concat,
    contains,
    greatest,
    lit,
    locate,
    regexp_extract,
    sequence,
    split,
    startswith,
    substring_index,
    transform,
    when,
)

from demoyard.functions import ColumnOrName, as_column


def basename(path: ColumnOrName) -> Column:
    """Return the last path segment."""
    return substring_index(path, "/", -1)


def dirname(path: ColumnOrName) -> Column:
    """Return the text before the last slash, or an empty string if there is no slash."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def parent_of(path: ColumnOrName) -> Column:
    """Return the text before the last slash, or null if there is no slash."""
    return when(contains(path, lit("/")), dirname(path))


def path_depth(path: ColumnOrName) -> Column:
    """Return the number of path segments."""
    return array_size(split(path, "/"))


def lineage(path: ColumnOrName) -> Column:
    """Return all ancestors of a path, outermost first, followed by the path itself."""
    path = as_column(path)
    return transform(
        sequence(lit(1), path_depth(path)),
        lambda depth: call_function("substring_index", path, lit("/"), depth),
    )


def is_direct_child(path: ColumnOrName, folder: str) -> Column:
    """Check whether a path is directly under `folder`. The prefix filter is pushed down."""
    has_prefix = startswith(path, lit(folder + "/"))
    return has_prefix & (locate("/", path, len(folder) + 2) == 0)


def clean_path(path: ColumnOrName) -> Column:
    """Return the bundle-relative path of an entry.

    If the path leaves the demo's folder via n `..` segments, its first 2n - 1 segments are
    dropped so that files shared between demos are placed inside the bundle.
    """
    segments = split(path, "/")
    parent_count = array_size(segments) - array_size(array_remove(segments, ".."))
    bundle_segments = F.slice(
        segments, greatest(parent_count * 2, lit(1)), array_size(segments)
    )
    return when(contains(path, lit("..")), array_join(bundle_segments, "/")).otherwise(
        as_column(path)
    )


def _resolve_segments(base_segments: Column, segments: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(array_size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(concat(acc, array(segment)))

    return array_join(
        aggregate(segments, base_segments.cast("array<string>"), apply_segment), "/"
    )


def collapse_climbs(path: ColumnOrName) -> Column:
    """Remove each `..` and its preceding segment, leaving the rest of the path unchanged."""
    return _resolve_segments(array(), split(path, "/"))


def resolve_relative_path(
    source_path: ColumnOrName, relative_path: ColumnOrName
) -> Column:
    """Resolve `relative_path` against the folder containing the file `source_path`.

    `..` moves up one folder, stopping at the root; `.` and empty segments are skipped.
    """
    base_segments = F.slice(split(source_path, "/"), 1, path_depth(source_path) - 1)
    segments = array_remove(array_remove(split(relative_path, "/"), "."), "")
    return _resolve_segments(base_segments, segments)
