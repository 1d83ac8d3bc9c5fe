"""Size-based heuristics for broadcasting, materializing and repartitioning DataFrames."""

import math
import re
from collections import defaultdict
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull

from demoyard.sources.filesystem import Location, escape_glob
from demoyard.sources.scratch import materialize

# Input with more files or tables than this is treated as large without being measured.
MAX_FILES_MEASURED = 64
MAX_TABLES_MEASURED = 5

# With this much input per core, Spark's own file splits keep every core busy.
AUTO_SPLIT_BYTES = 4 << 20

# Columns that hold whole pages or files. They compress so well that their size on disk says
# nothing about their decoded size.
PAYLOAD_COLUMNS = {"html", "model", "wrapper", "content"}

# Maximum decoded size of a broadcast, as a multiple of the broadcast threshold.
MAX_EXPANSION_RATIO = 16

# Maximum on-disk size of a join side that an iterative job may broadcast.
REPEATED_BROADCAST_BYTES = 512 << 10

# Target compressed bytes per task, for expensive and very expensive per-row processing.
WORK_BYTES = 128 << 10
HEAVY_WORK_BYTES = 16 << 10


def get_input_bytes(df: DataFrame) -> float:
    """Return the total input file size, or infinity if the files are too many or unknown."""
    files = df.inputFiles()
    if not files or len(files) > MAX_FILES_MEASURED:
        return math.inf
    return sum(Location(df.sparkSession, unquote(file)).size() for file in files)


def is_small(df: DataFrame) -> bool:
    """Whether the files behind a DataFrame are within `spark.sql.autoBroadcastJoinThreshold`.

    This bounds the rows only if they all come from those files and aren't multiplied by a join.
    """
    return get_input_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small both on disk and decoded, and has no payload columns.

    Compressed text can expand arbitrarily, so the small files are scanned for their decoded size.
    If `df` is expensive to compute, its full source tables are measured instead.
    """
    if has_payload_columns(df) or not is_small(df):
        return False
    if not _get_variable_width_columns(df):
        return True
    decoded_bytes = (
        _measure_decoded_input_bytes(df)
        if is_expensive_to_recompute(df)
        else _measure_decoded_bytes(df)
    )
    return decoded_bytes <= MAX_EXPANSION_RATIO * _get_broadcast_threshold(
        df.sparkSession
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast, unless `df` is tiny.

    Spark plans each join independently, based on compressed size. An iterative job would otherwise
    broadcast its intermediate tables through the driver repeatedly.
    """
    return df if get_input_bytes(df) <= REPEATED_BROADCAST_BYTES else df.hint("merge")


def has_payload_columns(df: DataFrame) -> bool:
    """Return whether `df` has payload columns (whole pages or files), which are never broadcast."""
    return not PAYLOAD_COLUMNS.isdisjoint(df.columns)


def is_expensive_to_recompute(df: DataFrame) -> bool:
    """Return whether recomputing `df` would cost more than a second scan."""
    plan = df._jdf.queryExecution().analyzed().treeString()
    return bool(
        re.search(r"(?m)^[ :+-]*(Join|Aggregate|Deduplicate|Generate|Window) ", plan)
    )


def materialize_if_expensive(df: DataFrame) -> DataFrame:
    """Materialize `df` if it is expensive to recompute."""
    return materialize(df) if is_expensive_to_recompute(df) else df


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` if its input is large, so that its output size can be measured."""
    return df if is_small(df) else materialize(df.hint("rebalance"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def spread(
    df: DataFrame, unique_key: str, bytes_per_task: int = WORK_BYTES
) -> DataFrame:
    """Repartition small input across the cores before expensive per-row processing.

    Large input already has enough splits and is never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = get_input_bytes(df)
    if not 2 * bytes_per_task <= input_bytes < cores * AUTO_SPLIT_BYTES:
        return df
    return df.repartition(min(cores, int(input_bytes // bytes_per_task)), unique_key)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def _get_variable_width_columns(df: DataFrame) -> list[str]:
    return [
        name for name, dtype in df.dtypes if re.search("string|binary|variant|<", dtype)
    ]


def _measure_decoded_bytes(df: DataFrame) -> int:
    """Return the total size of all variable-width values, measuring nested values as strings."""
    string_cols = [
        df[f"`{name}`"].cast("string") for name in _get_variable_width_columns(df)
    ]
    sizes = [zeroifnull(F.sum(octet_length(column))) for column in string_cols]
    return sum(df.agg(*sizes).first()) if sizes else 0


def _measure_decoded_input_bytes(df: DataFrame) -> float:
    """Return the source tables' decoded size, or infinity if they are too many or not Parquet."""
    spark = df.sparkSession
    files_by_table = defaultdict(list)
    for file in sorted(map(unquote, df.inputFiles())):
        if not file.endswith(".parquet"):
            return math.inf
        folder, name = re.fullmatch(
            r"(?s)(.*?)(?:/[^/=]*=[^/]*)*/([^/]*)", file
        ).groups()
        is_part_file = name.startswith("part-") or folder.endswith(".parquet")
        files_by_table[folder if is_part_file else file].append(
            (file, Location(spark, file).version())
        )
    if len(files_by_table) > MAX_TABLES_MEASURED:
        return math.inf
    return sum(
        _measure_decoded_table_bytes(spark, tuple(files))
        for files in files_by_table.values()
    )


@lru_cache(maxsize=1024)
def _measure_decoded_table_bytes(spark: SparkSession, versioned_files: tuple) -> int:
    return _measure_decoded_bytes(
        spark.read.parquet(*[escape_glob(file) for file, _ in versioned_files])
    )
