"""Readers and writers for folders of plain files."""

import errno
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id, row_number

from demoyard.functions import ColumnOrName, as_column
from demoyard.sources.filesystem import Location, escape_glob
from demoyard.sources.records import LINE_FORMATS, parse_records, split_into_lines
from demoyard.sources.scratch import materialize

# CSV files up to this size are read whole; larger ones are split across tasks.
WHOLE_FILE_BYTES = 32 << 20

# Filesystem errors for a name that is too long or is used as both a file and a folder.
INVALID_PATH_ERRNOS = (errno.ENAMETOOLONG, errno.ENOTDIR, errno.EISDIR, errno.EEXIST)

# File names that Spark's readers skip or fail on.
UNREADABLE_NAME_PATTERN = r"\A[._]|:|\._COPYING_\z"


class VersionedFolder:
    """A directory tree of plain files that is replaced atomically.

    Each version is written to a new subfolder and becomes visible once committed. Files from
    earlier versions never appear in the current one, even though nothing is deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def current(self) -> str:
        """Return the root path of the latest committed version."""
        if not (versions := self._versions()):
            raise FileNotFoundError(f"no files have been written to {self.path}")
        return f"{self.path}/{versions[-1]}/files"

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield the root path of a new version and commit it if the block exits without error."""
        version_number = (
            max((int(name.partition("-")[0]) for name in self._versions()), default=0)
            + 1
        )
        version_path = f"{self.path}/{version_number:09d}-{uuid.uuid4().hex[:8]}"
        yield f"{version_path}/files"
        Location(self.spark, f"{version_path}/_SUCCESS").touch()

    def _versions(self) -> list[str]:
        return Location(self.spark, self.path).subfolders_holding("_SUCCESS")


def reader_options(file_format: str) -> dict[str, str]:
    """Return the options, with lowercase keys, for reading a format with schema inference."""
    csv_options = {"header": "true", "inferschema": "true", "escape": '"'}
    return {"pathglobfilter": f"*.{file_format}"} | (
        csv_options if file_format == "csv" else {}
    )


def scan_folder(
    spark: SparkSession, folder: str, file_format: str, layout: str | None = None
) -> DataFrame:
    """Read the `*.<file_format>` files directly under a folder.

    For CSV and JSON Lines with a DDL schema in `layout`, the columns are `file_name`, the
    schema's fields and `bad_record`. Otherwise the columns are those of the files.
    """
    if layout is None or file_format not in LINE_FORMATS:
        return spark.read.load(
            escape_glob(folder), file_format, layout, **reader_options(file_format)
        )
    read_text = partial(
        spark.read.text, escape_glob(folder), pathGlobFilter=f"*.{file_format}"
    )
    if file_format == "csv":
        lines = _drop_csv_headers(read_text(wholetext=True), read_text(lineSep="\n"))
    else:
        lines = read_text(lineSep="\n").selectExpr(
            "_metadata.file_name", "value AS line"
        )
    return parse_records(lines, file_format, layout)


def _drop_csv_headers(whole_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Drop the first line of each file. Only the first split of a large file is shuffled."""
    small_files = whole_files.where(f"_metadata.file_size <= {WHOLE_FILE_BYTES}")
    large_file_lines = lines.where(
        f"_metadata.file_size > {WHOLE_FILE_BYTES}"
    ).selectExpr(
        "_metadata.file_name",
        "value AS line",
        "_metadata.file_path",
        "_metadata.file_block_start AS start",
    )
    file_window = Window.partitionBy("file_path").orderBy("place")
    first_splits = (
        large_file_lines.where("start = 0")
        .withColumn("place", monotonically_increasing_id())
        .withColumn("place", row_number().over(file_window))
        .where("place > 1")
    )
    return (
        split_into_lines(
            small_files.selectExpr("_metadata.file_name", "value AS content"), "csv"
        )
        .union(first_splits.select("file_name", "line"))
        .union(large_file_lines.where("start > 0").select("file_name", "line"))
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list non-empty files (path, name, size, mtime) without reading their content."""
    files = spark.read.load(escape_glob(folder), "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "path",
        "substring_index(path, '/', -1) AS file_name",
        "length AS size",
        "modificationTime AS modified_at",
    )


def write_files(
    files: DataFrame, root: str, path: ColumnOrName, content: ColumnOrName
) -> DataFrame:
    """Write one file per row under `root` and return the `path` of each rejected file.

    A path is rejected if it is invalid on the filesystem or has an empty, `.` or `..` segment.
    Paths are never altered to make them valid. Writes run on the executors and are idempotent
    under task retries.
    """
    target = Location(files.sparkSession, root)
    target.make_folder()
    df = files.select(
        as_column(path).alias("path"),
        coalesce(as_column(content).cast("binary"), lit(b"")).alias("content"),
    )
    uri = re.sub("^s3[an]:", "s3:", target.uri())
    return materialize(df.mapInArrow(partial(_write_batches, uri), "path string"))


def _write_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store, root = pyarrow.fs.FileSystem.from_uri(uri)
    for batch in batches:
        rejected_paths = []
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            if "\0" in path or {"", ".", ".."} & set(path.split("/")):
                rejected_paths.append(path)
                continue
            try:
                _write_file(store, f"{root}/{path}", content.as_buffer())
            except OSError as error:
                if error.errno not in INVALID_PATH_ERRNOS:
                    raise
                rejected_paths.append(path)
        yield pa.record_batch({"path": pa.array(rejected_paths, pa.string())})


def _write_file(store: pyarrow.fs.FileSystem, path: str, content: pa.Buffer) -> None:
    # Object stores have no folders and their writes are atomic. On other filesystems,
    # write to a hidden temporary file first.
    has_folders = store.type_name in ("local", "hdfs")
    write_path = (
        f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}" if has_folders else path
    )
    if has_folders:
        store.create_dir(posixpath.dirname(path))
    with store.open_output_stream(write_path, compression=None) as stream:
        stream.write(content)
    if has_folders:
        try:
            store.move(write_path, path)
        except OSError:
            store.delete_file(write_path)
            raise
