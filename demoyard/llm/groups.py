"""Grouping operations that stay balanced under key skew."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_set,
    explode,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demoyard.functions import ColumnOrName
from demoyard.operators.sizing import get_shuffle_partitions

ROWS_PER_BATCH = 10_000


def uniform(*columns: ColumnOrName) -> Column:
    """Hash the columns to a pseudo-random value in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, **values: Column
) -> DataFrame:
    """Add per-key aggregates to rows with a non-null key, like a window but salted against skew.

    Values are partially aggregated before the shuffle, and the results are replicated once per
    salt used by the key's rows. `salt_by` must name a column that varies within a key.
    """
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted_df = rows.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(num_salts)).cast("int")
    )
    aggregates = [value.alias(name) for name, value in values.items()]
    aggregated_df = (
        salted_df.groupBy(key)
        .agg(collect_set("_salt").alias("_salt"), *aggregates)
        .withColumn("_salt", explode("_salt"))
    )
    return salted_df.join(aggregated_df, [key, "_salt"]).drop("_salt")


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    work: Callable[[Iterator[dict]], Iterable[dict]],
    schema: StructType,
) -> DataFrame:
    """Stream each group's rows through `work`, sorted by `order`. Callers must bound group sizes.

    Unlike `applyInArrow`, this sends many small groups to Python in one batch.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        results = (
            row
            for _, group in groupby(records, itemgetter(*keys))
            for row in work(group)
        )
        while batch_rows := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )
