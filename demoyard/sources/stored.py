"""File-backed output tables with atomic overwrites and upserts.

Each write goes to a new numbered subfolder and becomes visible only once it is committed with a
`_SUCCESS` marker. An interrupted job therefore leaves the table unchanged, a DataFrame read
earlier keeps its snapshot, and writes never delete files. Concurrent writers are not supported.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regexp_extract, struct

from demoyard.errors import InvalidSpec
from demoyard.operators.lookup import lookup_join
from demoyard.sources.filesystem import Location, escape_glob
from demoyard.sources.scratch import NO_SUCCESS_FILE_OPTIONS

# A table or partition with more writes than this is compacted before the next write.
WRITES_BEFORE_COMPACTION = 16


class _SubfolderName(NamedTuple):
    """The components of a write's subfolder name."""

    number: str
    kind: str
    keys: str
    batch: str
    token: str
    file_format: str


class StoredTable:
    """A table stored under one folder.

    `part` is a SQL expression that assigns rows to numbered partitions, such as weeks or key
    buckets. Rows with the same upsert key must map to the same partition. Partitions are read and
    compacted independently, so a micro-batch only processes those it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        part: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._file_format = file_format
        self._part = part
        self._schema = None
        committed_folders = Location(spark, path).subfolders_holding("_SUCCESS")
        self._writes = [_SubfolderName(*name.split("-")) for name in committed_folders]
        self._parts = defaultdict(list)
        for name, partition in (
            Location(spark, path).matches("*/part=*") if committed_folders else []
        ):
            self._parts[f"{path}/{name}"].append(partition)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._writes)

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether the given micro-batch has already been committed."""
        return batch_id is not None and any(
            w.batch == str(batch_id) for w in self._writes
        )

    def read(self) -> DataFrame:
        """Read the table's current snapshot."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return self._read(self._live())

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of `df` map to."""
        affected_partitions = (
            df.selectExpr(f"'part=' || ({self._part})").distinct().collect()
        )
        return self._read([partition for (partition,) in affected_partitions])

    def replace(
        self, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` and return the rows read back from storage.

        `check` validates the written rows before the commit and can abort it by raising.
        """
        self._write(df, "full", check=check)
        return self.read()

    def create_if_absent(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first creating it from `build()` if it doesn't exist."""
        return self.read() if self.exists() else self.replace(build())

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append `df` and return the appended rows read back from storage.

        If `batch_id` is already committed, skip the write and return that batch's original rows.
        """
        if self._upserts():
            raise InvalidSpec(f"{self.path} is kept by key; upsert into it instead")
        return self._write_once(df, "append", (), batch_id)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> DataFrame:
        """Upsert `df`, replacing all stored rows that match on `keys` with null-safe equality.

        Only the rows of `df` are written. The return value is the same as for `append`.
        """
        pending_upserts = self._upserts()
        if pending_upserts and pending_upserts[0].keys != ".".join(keys):
            raise InvalidSpec(
                f"{self.path} is kept by the keys {pending_upserts[0].keys}"
            )
        return self._write_once(
            df, "upsert" if self.exists() else "full", keys, batch_id
        )

    def compact(self, max_writes: int = 1) -> None:
        """Compact each partition with more than `max_writes` writes into a single write."""
        partitions = [
            partition
            for partition, writes in self._live().items()
            if len(writes) > max_writes
        ]
        if partitions:
            df = self._read(partitions)
            self._write(df if self._part else df.hint("rebalance"), "fold")

    def current_folders(self) -> list[str]:
        """Return the folders in the table's current snapshot."""
        return self._folders(self._live(), lambda _: True)

    def superseded_folders(self) -> list[str]:
        """Return the subfolders that a retention job may delete once they have no readers."""
        retained_writes = {
            write for writes in self._live().values() for write in writes
        }
        retained_writes.update([write for write in self._writes if write.batch][-1:])
        return [
            self._folder(write)
            for write in self._writes
            if write not in retained_writes
        ]

    def _live(self) -> dict[str, list[_SubfolderName]]:
        """Return the active writes by partition. An unpartitioned table has the single key ''."""
        active_writes = defaultdict(list)
        for write in self._writes:
            if write.kind == "full":
                active_writes.clear()
            for partition in self._parts.get(
                self._folder(write), [] if any(active_writes) else [""]
            ):
                if write.kind == "fold":
                    active_writes[partition].clear()
                active_writes[partition].append(write)
        return dict(active_writes)

    def _upserts(self) -> list[_SubfolderName]:
        return [
            w for writes in self._live().values() for w in writes if w.kind == "upsert"
        ]

    def _folder(self, write: _SubfolderName) -> str:
        return f"{self.path}/{'-'.join(write)}"

    def _folders(
        self, partitions: Collection[str], predicate: Callable[[_SubfolderName], bool]
    ) -> list[str]:
        active_writes = self._live()
        matches = [
            (w, partition)
            for partition in partitions
            for w in active_writes.get(partition, [])
            if predicate(w)
        ]
        return sorted(
            f"{self._folder(write)}/{partition}".rstrip("/")
            for write, partition in matches
        )

    def _write_once(
        self, df: DataFrame, kind: str, keys: Sequence[str], batch_id: int | None
    ) -> DataFrame:
        if not self.has_batch(batch_id):
            self.compact(WRITES_BEFORE_COMPACTION)
            self._write(df, kind, keys, batch_id)
        *_, write = (
            w for w in self._writes if batch_id is None or w.batch == str(batch_id)
        )
        folder = self._folder(write)
        return self._scan(
            [f"{folder}/{partition}" for partition in self._parts.get(folder, [""])]
        )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        keys: Sequence[str] = (),
        batch_id: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        write_number = int(self._writes[-1].number) + 1 if self._writes else 1
        batch = "" if batch_id is None else str(batch_id)
        token = uuid.uuid4().hex[:8]
        write = _SubfolderName(
            f"{write_number:09d}", kind, ".".join(keys), batch, token, self._file_format
        )
        folder = self._folder(write)
        if self._part:
            partitioned_df = df.withColumn("part", expr(self._part))
            partitioned_df.write.save(
                folder, self._file_format, partitionBy="part", **NO_SUCCESS_FILE_OPTIONS
            )
            for (partition,) in Location(self.spark, folder).matches("part=*"):
                self._parts[folder].append(partition)
            # Empty input creates no partitions, so write an empty file to preserve the schema.
            if folder not in self._parts:
                writer = df.limit(0).write.options(**NO_SUCCESS_FILE_OPTIONS)
                writer.save(folder, self._file_format, "append")
        elif any(self._live()) and kind != "full":
            raise InvalidSpec(
                f"{self.path} is kept in parts; say how its rows are dealt"
            )
        else:
            df.write.save(folder, self._file_format, **NO_SUCCESS_FILE_OPTIONS)
        if check:
            check(
                self.spark.read.load(escape_glob(folder), self._file_format, df.schema)
            )
        Location(self.spark, f"{folder}/_SUCCESS").touch()
        self._writes.append(write)
        self._schema = df.schema

    def _scan(self, folders: list[str]) -> DataFrame:
        paths = [escape_glob(folder) for folder in folders]
        df = self.spark.read.load(paths, self._writes[-1].file_format, self._schema)
        self._schema = self._schema or df.schema
        return df

    def _read(self, partitions: Collection[str]) -> DataFrame:
        base_folders = self._folders(partitions, lambda write: write.kind != "upsert")
        upsert_folders = self._folders(partitions, lambda write: write.kind == "upsert")
        base_df = (
            self._scan(base_folders)
            if base_folders
            else self._scan(self.current_folders()[-1:]).limit(0)
        )
        if not upsert_folders:
            return base_df
        upsert_key = struct(*self._upserts()[0].keys.split("."))
        write_number = regexp_extract("_metadata.file_path", r".*/(\d+)-upsert-", 1)
        changes_df = self._scan(upsert_folders).withColumns(
            {"_key": upsert_key, "_at": write_number}
        )
        latest_writes_df = changes_df.groupBy("_key").agg(F.max("_at").alias("_at"))
        if len(upsert_folders) > 1:
            changes_df = lookup_join(
                changes_df, latest_writes_df, ["_key", "_at"], "left_semi"
            )
        unchanged_df = lookup_join(
            base_df.withColumn("_key", upsert_key),
            latest_writes_df,
            ["_key"],
            "left_anti",
        )
        return unchanged_df.drop("_key").unionByName(changes_df.drop("_key", "_at"))
