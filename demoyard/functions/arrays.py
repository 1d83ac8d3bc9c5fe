"""Array and map helpers. As in the tables, null arrays are empty and null elements are ignored."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    create_map,
    get,
    lit,
    transform,
)

from demoyard.functions import ColumnOrName


def entries(items: ColumnOrName) -> Column:
    """Return the non-null elements of an array, or an empty array for null input."""
    return coalesce(array_compact(items), array())


def first_where(items: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element matching `predicate`, or null if none matches."""
    return get(F.filter(items, predicate), 0)


def map_of(mapping: Mapping[str, Column | str]) -> Column:
    """Build a map column with literal keys and column or string literal values."""
    return create_map(*[lit(part) for pair in mapping.items() for part in pair])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it repeatedly."""
    return get(transform(array(value), body), 0)
