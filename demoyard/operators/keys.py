"""Primary and foreign key validation. Violations are rows of check_name, key_value, row_count.

A key is a column or a list of columns. A composite key is null if any of its columns is null.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when

from demoyard.errors import KeyViolation

MAX_VIOLATIONS_SHOWN = 5

Key = str | Sequence[str]


def find_primary_key_violations(check_name: str, df: DataFrame, key: Key) -> DataFrame:
    """Return the duplicate and null values of `key`."""
    return _format_violations(
        check_name, _count_by_key(df, key).where("row_count > 1 OR key IS NULL")
    )


def find_foreign_key_violations(
    check_name: str, df: DataFrame, key: Key, parent_df: DataFrame, parent_key: Key
) -> DataFrame:
    """Return non-null `key` values missing from the parent. Rows are counted before the join."""
    parent_keys = parent_df.select(_value(parent_key)).distinct()
    key_counts = _count_by_key(df, key).where("key IS NOT NULL")
    return _format_violations(
        check_name, key_counts.join(parent_keys, "key", "left_anti")
    )


def require_no_violations(table: str, violations: Sequence[DataFrame]) -> None:
    """Raise `KeyViolation`, with a few examples, if there is any violation."""
    sample = (
        reduce(DataFrame.union, violations)
        .orderBy("key_value")
        .take(MAX_VIOLATIONS_SHOWN)
    )
    if sample:
        examples = "; ".join(
            f"{check} {value!r} in {count} rows" for check, value, count in sample
        )
        raise KeyViolation(f"{table} breaks its keys: {examples}")


def _value(key: Key) -> Column:
    columns = [col(f"`{name}`") for name in ([key] if isinstance(key, str) else key)]
    if len(columns) == 1:
        return columns[0].alias("key")
    fields = [column.alias(str(index)) for index, column in enumerate(columns)]
    return when(reduce(and_, map(isnotnull, columns)), struct(*fields)).alias("key")


def _count_by_key(df: DataFrame, key: Key) -> DataFrame:
    return df.groupBy(_value(key)).agg(expr("count(*) AS row_count"))


def _format_violations(check_name: str, counts: DataFrame) -> DataFrame:
    return counts.select(
        lit(check_name).alias("check_name"),
        expr("string(key) AS key_value"),
        "row_count",
    )
