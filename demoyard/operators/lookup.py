"""Equi-joins for join keys that may be heavily skewed.

Spark's adaptive skew handling doesn't apply when one side is itself an aggregate on the key, as
most lookups are, and it can't detect join fan-out. These joins broadcast a side if its measured
size is small and it has no payload columns. Otherwise a Bloom filter removes unmatched rows before
the shuffle, and hot keys are detected by sampling and then salted, with matching rows from the
other side replicated to every salt bucket.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from demoyard.errors import InvalidSpec
from demoyard.operators.sieve import apply_bloom_filter
from demoyard.operators.sizing import (
    has_payload_columns,
    is_expensive_to_recompute,
    can_broadcast,
    materialize_if_expensive,
    get_shuffle_partitions,
)
from demoyard.sources.scratch import materialize

# Target rows per salt bucket on one side of a join, for low and high fan-out respectively.
LOOKUP_ROWS_PER_SALT = 50_000
MANY_TO_MANY_ROWS_PER_SALT = 250

# Maximum number of keys to salt, most skewed first. Any other key accounts for less than
# 1 / MOST_HOT_KEYS of the result and is joined without salting.
MOST_HOT_KEYS = 2000

# Approximate number of rows sampled per salt bucket when detecting skew.
SAMPLES_PER_SALT = 50


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_slice: int | None = None,
) -> DataFrame:
    """Compute `df.join(lookup, keys, how)` with skew handling, for a lookup with few rows per key."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise InvalidSpec(f"a lookup can't be a {how} join")
    lookup, is_broadcastable = _prepare_join_side(lookup)
    if is_broadcastable:
        return df.join(broadcast(lookup), list(keys), how)

    def join_with_salting(left: DataFrame) -> DataFrame:
        salt_counts = _find_skewed_keys(
            [left], keys, rows_per_slice or LOOKUP_ROWS_PER_SALT
        )
        return _salted_join(left, lookup, keys, how, salt_counts)

    if how in ("inner", "left_semi"):
        return join_with_salting(_prefilter_by_keys(df, lookup, keys))
    df = materialize_if_expensive(df)
    if not has_payload_columns(df):
        return join_with_salting(df)
    unmatched = apply_bloom_filter(df, lookup, keys, passing=False)
    return join_with_salting(apply_bloom_filter(df, lookup, keys)).unionByName(
        unmatched, allowMissingColumns=True
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_slice: int | None = None,
) -> DataFrame:
    """Inner join two tables that may both have many rows per key.

    Both sides are salted, so a hot key is joined in small blocks, one per pair of salt values.
    """
    right, is_broadcastable = _prepare_join_side(right)
    if is_broadcastable:
        return left.join(broadcast(right), list(keys))
    left = (
        _prefilter_by_keys(left, right, keys)
        if has_payload_columns(left)
        else materialize_if_expensive(left)
    )
    salt_counts = _find_skewed_keys(
        [left, right], keys, rows_per_slice or MANY_TO_MANY_ROWS_PER_SALT
    )
    return _salted_join(left, right, keys, "inner", salt_counts)


def join_payload(df: DataFrame, payload_df: DataFrame, key: str) -> DataFrame:
    """Join the columns of `payload_df` on `key`, which must be null or present in `payload_df`.

    Selecting by ID first and joining the payload afterwards keeps unused payloads out of every
    shuffle. If `df` is small enough to broadcast, no payload is shuffled at all.
    """
    selected = materialize(df)
    matched = many_to_many_join(payload_df, selected.dropna(subset=[key]), [key])
    return matched.unionByName(selected.where(isnull(key)), allowMissingColumns=True)


def _prepare_join_side(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return `df`, materialized if needed to measure its size, and whether it can be broadcast."""
    if can_broadcast(df):
        return df, True
    materialized = materialize_if_expensive(df)
    return materialized, materialized is not df and can_broadcast(materialized)


def _prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    filtered = apply_bloom_filter(df, keys_df, keys)
    return materialize(filtered) if is_expensive_to_recompute(df) else filtered


def _hash_keys(keys: Sequence[str]) -> Column:
    return xxhash64(*[col(key).cast("string") for key in keys])


def _find_skewed_keys(
    sides: Sequence[DataFrame], keys: Sequence[str], rows_per_slice: int
) -> list[tuple[int, int, int]]:
    """Return (key hash, left salt count, right salt count) for each key that needs salting."""
    sample_fraction = min(1.0, SAMPLES_PER_SALT / rows_per_slice)
    samples_per_salt = sample_fraction * rows_per_slice
    left, *right = (
        side.select(_hash_keys(keys).alias("key"), lit(index).alias("side")).sample(
            sample_fraction, 0
        )
        for index, side in enumerate(sides)
    )
    skewed_keys = (
        (left.union(*right) if right else left)
        .groupBy("key")
        .agg(
            *[
                expr(f"greatest(count_if(side = {index}), 1) AS rows{index}")
                for index in (0, 1)
            ]
        )
        .where(greatest("rows0", "rows1") > samples_per_salt)
        .orderBy(expr("double(rows0) * rows1").desc())
    )
    max_salts = 8 * get_shuffle_partitions(left.sparkSession)
    return [
        (
            key,
            *[min(max_salts, math.ceil(count / samples_per_salt)) for count in counts],
        )
        for key, *counts in skewed_keys.take(MOST_HOT_KEYS)
    ]


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_counts: list[tuple[int, int, int]],
) -> DataFrame:
    # Force a sort-merge join, or Spark would broadcast a large side whose files are small on disk.
    if not salt_counts:
        left = left.repartition(get_shuffle_partitions(left.sparkSession), *keys)
        return left.join(right.hint("merge"), list(keys), how)
    spark = left.sparkSession
    salted_keys = [*keys, "_left", "_right"]
    values = ", ".join("({}L, {}, {})".format(*entry) for entry in salt_counts)
    hot_keys = broadcast(spark.sql(f"VALUES {values} AS hot(_hash, _left, _right)"))

    def add_salt(
        df: DataFrame, salt_col: str, other_salt_col: str, hash_cols: list[str]
    ) -> DataFrame:
        # Hashing the source partition ID spreads even exact duplicates. Neither it nor the row's
        # values depend on row order, so a retried task assigns every row the same salt.
        return (
            df.withColumn("_hash", _hash_keys(keys))
            .join(hot_keys, "_hash", "left")
            .drop("_hash")
            .fillna(1, [salt_col, other_salt_col])
            .withColumn(
                salt_col, pmod(F.hash(*hash_cols, spark_partition_id()), salt_col)
            )
            .withColumn(
                other_salt_col, expr(f"explode(sequence(0, {other_salt_col} - 1))")
            )
            .repartition(get_shuffle_partitions(spark), *salted_keys)
        )

    # One hash column, usually an ID, is enough on the left. The rest can still be pruned at the scan.
    left = add_salt(left, "_left", "_right", _get_hashable_columns(left, keys)[:1])
    right_is_salted = any(right_salts > 1 for _, _, right_salts in salt_counts)
    right = add_salt(
        right,
        "_right",
        "_left",
        _get_hashable_columns(right, keys) if right_is_salted else [],
    )
    return left.join(right.hint("merge"), salted_keys, how).drop("_left", "_right")


def _get_hashable_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    non_key_dtypes = [(name, dtype) for name, dtype in df.dtypes if name not in keys]
    return [
        name
        for name, dtype in non_key_dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
