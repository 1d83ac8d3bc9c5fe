"""HyperLogLog sketches for approximate distinct counts, mergeable across days or groups."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    when,
    xxhash64,
)

from demoyard.functions import ColumnOrName

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
REGISTER_BITS = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate non-null values, including empty strings, into a HyperLogLog sketch."""
    return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), REGISTER_BITS)


def distinct_estimate(sketch: ColumnOrName) -> Column:
    """Estimate the number of distinct values in a sketch.

    Unioning the sketch with itself discards state that depends on insertion order, so the
    estimate depends only on the set of values.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
