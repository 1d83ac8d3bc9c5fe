"""Helpers for writing streams to stored tables with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming.listener import StreamingQueryProgress

from demoyard.errors import InvalidSpec, LateInput
from demoyard.session import fallback_settings, is_local
from demoyard.sources.filesystem import Location
from demoyard.sources.scratch import force_evaluation
from demoyard.sources.stored import StoredTable

# RocksDB keeps state on disk instead of the heap, and each batch checkpoints only its changes.
_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

# The bucket count must not change once a stored table has been created.
KEY_BUCKETS = 32

WriteBatch = Callable[[DataFrame, int | None], None]


def run_available_now(
    stream: DataFrame, output_mode: str, table: StoredTable, write_batch: WriteBatch
) -> DataFrame:
    """Pass all available input to `write_batch` in micro-batches and return the rows of `table`.

    `write_batch` must write to `table` last, using the batch ID. The checkpoint is stored next to
    the table. On restart Spark replays the unfinished batch; if the table already has it, the batch
    is only evaluated to update the streaming state. If the watermark dropped any rows, `LateInput`
    is raised after all other rows have been written.
    """

    def write_idempotently(batch: DataFrame, batch_id: int) -> None:
        # Spark retains only recent progress, so each batch records the previous one's late rows.
        if query and (progress := query.lastProgress):
            dropped_by_batch[progress.batchId] = _count_dropped_late_rows(progress)
        if table.has_batch(batch_id):
            force_evaluation(batch)
        else:
            write_batch(batch, batch_id)

    query, dropped_by_batch = None, {}
    spark = stream.sparkSession
    checkpoint_path = f"{table.path}_progress"
    if table.exists() and not Location(spark, checkpoint_path).exists():
        raise InvalidSpec(
            f"{checkpoint_path} is gone, so the stream can't tell what the table holds"
        )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_idempotently)
        .trigger(availableNow=True)
    )
    # Each shuffle partition opens a state store, and the default of 200 is too many for one machine.
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with fallback_settings(
        spark, STATE_SETTINGS | (local_settings if is_local(spark) else {})
    ):
        query = writer.start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    dropped_by_batch.update(
        {
            progress.batchId: _count_dropped_late_rows(progress)
            for progress in query.recentProgress
        }
    )
    if dropped_count := sum(dropped_by_batch.values()):
        raise LateInput(
            f"{dropped_count} rows for {table.path} came after their period was closed"
        )
    if not table.exists():
        write_batch(spark.createDataFrame([], stream.schema), None)
    return table.read()


def _count_dropped_late_rows(progress: StreamingQueryProgress) -> int:
    return sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )


def week_partition_expr(time_col: str) -> str:
    """Return a weekly partition expression (`part`) for a table read and updated by time."""
    return f"unix_date(date({time_col})) div 7"


def bucket_partition_expr(*keys: str) -> str:
    """Return a hash bucket partition expression (`part`) for a table read and updated by key."""
    return f"pmod(hash({', '.join(keys)}), {KEY_BUCKETS})"


def upsert_available(
    changes: DataFrame, table: StoredTable, keys: Sequence[str]
) -> DataFrame:
    """Sync `table` with a streaming aggregation by upserting only the rows each batch changed."""
    return run_available_now(
        changes,
        "update",
        table,
        lambda batch, batch_id: table.upsert(batch, keys, batch_id),
    )
