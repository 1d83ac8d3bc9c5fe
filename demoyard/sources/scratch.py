"""Scratch space in the checkpoint directory shared by all cluster nodes."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from demoyard.errors import InvalidSpec
from demoyard.session import is_local
from demoyard.sources.filesystem import Location, escape_glob

NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise InvalidSpec(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="demoyard-"))
    return sc.getCheckpointDir()


@cache
def _scratch_root(spark: SparkSession, parent: str) -> str:
    root = f"{parent}/demoyard-scratch-{uuid.uuid4().hex}"
    Location(spark, root).make_temporary_folder()
    return root


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for temporary files, which are kept until the application exits."""
    return f"{_scratch_root(spark, get_checkpoint_dir(spark))}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream
    joins accurate size statistics.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark)
    df.write.options(**NO_SUCCESS_FILE_OPTIONS).parquet(scratch_path)
    return spark.read.schema(df.schema).parquet(escape_glob(scratch_path))


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every row for its side effects and discard the output."""
    df.write.format("noop").mode("append").save()
