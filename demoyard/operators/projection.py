"""Projection of columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are computed exactly once per row.

    After `withColumn`, Spark inlines the expression into every filter on the column and may push
    those filters below a shuffle. It does neither with the output of a generator.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", inline(array(values)))
