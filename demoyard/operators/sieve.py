"""Bloom filtering to drop unmatched rows at the scan, before they reach a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

# Maximum filter size in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 20


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], passing: bool = True
) -> DataFrame:
    """Return rows whose keys may be in `keys_df`. Follow with an exact join to drop false positives.

    Only a fixed-size Bloom filter is broadcast. The false positive rate climbs beyond roughly ten
    million keys, but there are no false negatives. `passing=False` returns the rejected rows.
    """
    word_index, bit_mask = _get_bloom_position(keys)
    cast_keys = keys_df.select(
        [col(key).try_cast(df.schema[key].dataType) for key in keys]
    )
    bloom_filter = (
        cast_keys.toDF(*keys)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bit_mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) == bit_mask
    )
    return df.join(
        broadcast(bloom_filter), might_contain, "left_semi" if passing else "left_anti"
    )


def _get_bloom_position(keys: Sequence[str]) -> tuple[Column, Column]:
    hash_expr = "xxhash64(" + ", ".join(f"`{key}`" for key in keys) + ")"
    bit_exprs = [
        f"shiftleft(1L, int(shiftright({hash_expr}, {offset}) & 63))"
        for offset in (32, 40, 48)
    ]
    return expr(f"{hash_expr} & {BLOOM_FILTER_WORDS - 1}"), expr(" | ".join(bit_exprs))
