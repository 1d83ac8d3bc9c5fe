"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr


def keep_max_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the largest `order_by` values for each key. Nulls sort lowest.

    Uses an aggregation, so each task shuffles at most one row per key.
    """
    return _deduplicate_by_key("max_by", df, keys, order_by)


def keep_min_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest `order_by` values for each key. See `keep_max_by_key`."""
    return _deduplicate_by_key("min_by", df, keys, order_by)


def keep_top_n_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, sorted by `order_by` and numbered from 1 in `rank_col`.

    For `n` up to 1000, Spark applies the limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def _deduplicate_by_key(
    agg_func: str, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    agg_expr = expr(
        f"{agg_func}(struct({_quote_columns(value_cols)}), struct({_quote_columns(order_by)})) AS _best"
    )
    return df.groupBy(*keys).agg(agg_expr).select(*keys, "_best.*")


def _quote_columns(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)
