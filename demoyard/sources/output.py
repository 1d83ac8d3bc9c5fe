"""Access to the tables and files in a job's output folder."""

import hashlib
import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from demoyard.plans.concurrency import run_concurrently
from demoyard.sources.filesystem import escape_glob
from demoyard.sources.folders import VersionedFolder
from demoyard.sources.schemas import Schema
from demoyard.sources.scratch import get_checkpoint_dir
from demoyard.sources.stored import StoredTable

log = logging.getLogger(__name__)

# Column metadata key that links a join key to the folder of shared rows it references.
_SHARED_ROWS = "demoyard.shared_rows"


class JobOutput:
    """A job's output folder. Defaults to a new folder under the checkpoint directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        if folder is None:
            folder = f"{get_checkpoint_dir(spark)}/demoyard-output/{uuid.uuid4().hex}"
            log.info("no output folder was given; writing to %s", folder)
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of `name` inside the output folder."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, file_format: str = "parquet", part: str | None = None
    ) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, self.path(name), file_format, part)

    def files(self, name: str) -> VersionedFolder:
        """Return a handle to the named versioned folder, which may not exist yet."""
        return VersionedFolder(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the current rows of an output table, joining in any shared rows."""
        df = self.table(name).read()
        for field in df.schema:
            if folder := field.metadata.get(_SHARED_ROWS):
                shared_df = self.spark.read.parquet(escape_glob(self.path(folder)))
                return df.join(shared_df, field.name).drop(field.name)
        return df

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its rows read back from storage."""
        return self.table(name).replace(df)

    def publish_shared(
        self, name: str, referencing_df: DataFrame, shared_df: DataFrame, join_key: str
    ) -> DataFrame:
        """Overwrite a table in normalized form, storing the rows of `shared_df` only once.

        `read` joins the two DataFrames on `join_key` and drops that column. `referencing_df` is
        written last and points to its version of the shared rows, so both change atomically.
        Returns `shared_df` read back from storage.
        """
        shared_table = self.table(f"{name}.shared")
        written_df = shared_table.replace(shared_df)
        (folder,) = shared_table.current_folders()
        metadata = {_SHARED_ROWS: folder.removeprefix(self.path(""))}
        self.publish(name, referencing_df.withMetadata(join_key, metadata))
        return written_df

    def publish_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Overwrite independent tables concurrently and return them in the given order."""
        writes = [partial(self.publish, name, df) for name, df in tables.items()]
        return run_concurrently(self.spark, writes)

    def schema(self, name: str | None = None) -> Schema:
        """Return a catalog schema backed by this folder, named from its path hash by default."""
        default_name = (
            "demoyard_" + hashlib.sha256(self.folder.encode()).hexdigest()[:12]
        )
        return Schema(self.spark, name or default_name, self.folder)
