"""Running totals and row numbers over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from demoyard.functions import ColumnOrName
from demoyard.operators.sizing import is_small, get_shuffle_partitions
from demoyard.sources.scratch import materialize


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the cumulative sum of the non-null `value` per key, sorted by `order_by`.

    A window sends all rows of a key to one task, so it is used on small input only. Larger input
    is range-partitioned and each partition is summed independently. A key that spans several
    partitions is offset by its total from the preceding ones.
    """
    if is_small(df):
        return df.withColumn(
            output_col, F.sum(value).over(_cumulative_window(keys, order_by))
        )

    # Range boundaries are sampled, so materialize to give both consumers the same partitioning.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = df.repartitionByRange(num_partitions, *keys, *order_by)
    tagged = materialize(
        partitioned.withColumns({"_range": spark_partition_id(), "_value": value})
    )
    tagged = tagged.withColumn("_key", struct(*keys) if keys else lit(0))
    # Only a partition's first key can start in an earlier one, so each has at most one offset row.
    offsets = (
        tagged.groupBy("_key", "_range")
        .agg(F.sum("_value").alias("_sum"))
        .withColumn(
            "_carry",
            F.sum("_sum").over(_cumulative_window(["_key"], ["_range"])) - col("_sum"),
        )
        .where("_carry <> 0")
    )
    local_total = F.sum("_value").over(_cumulative_window([*keys, "_range"], order_by))
    return (
        tagged.join(broadcast(offsets), ["_key", "_range"], "left")
        .repartitionById(num_partitions, "_range")
        .withColumn(output_col, local_total + zeroifnull("_carry"))
        .select(*df.columns, output_col)
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the 1-based row number within each key, as a bigint."""
    return with_running_total(df, keys, order_by, lit(1), output_col)


def _cumulative_window(
    keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
