"""File system operations missing from the DataFrame API, for any storage Spark can read."""

import re

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop file system, resolved using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._text = str(path)
        self._path = self._hadoop_path(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def version(self) -> tuple[int, int]:
        """Return (modification time, size), used to detect that the file was rewritten."""
        status = self._fs.getFileStatus(self._path)
        return status.getModificationTime(), status.getLen()

    def touch(self) -> None:
        """Create an empty file."""
        self._fs.createNewFile(self._path)

    def make_folder(self) -> None:
        """Create the folder and its parents if they don't exist."""
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a folder that is deleted on application exit. Raise if the path already exists."""
        if self.exists():
            raise FileExistsError(self._text)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def subfolders_holding(self, file_name: str) -> list[str]:
        """Return the sorted names of the immediate subfolders that contain `file_name`."""
        return sorted(folder for folder, _ in self.matches(f"*/{file_name}"))

    def matches(self, pattern: str) -> list[list[str]]:
        """Return the relative path segments of each glob match under this folder."""
        statuses = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self._text)}/{pattern}")
        )
        depth = pattern.count("/") + 1
        return [
            status.getPath().toString().split("/")[-depth:] for status in statuses or []
        ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)
