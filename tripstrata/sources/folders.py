"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import secrets
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Matches the non-hidden entries that Spark reads as data.
VISIBLE_FILES_GLOB = "[!_.]*"


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that commits only its own files.

    By default all appends to a folder stage files in `_temporary/0`, so the next append would also
    commit files left by a killed application. A random attempt ID isolates this writer's files.
    """
    attempt_id = 1 + secrets.randbits(30)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def contains(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return len(self._glob(pattern)) > 0

    def names(self, pattern: str = "*") -> list[str]:
        """List the entry names that match a glob pattern, in ascending order."""
        return [entry.getPath().getName() for entry in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None."""
        entries = self._glob(pattern)
        return entries[-1].getPath().getName() if len(entries) else None

    def has(self, name: str) -> bool:
        """Return whether an entry with this exact name exists."""
        return self._files.exists(self._entry(name))

    def name_of(self, uri: str) -> str | None:
        """Return an encoded URI's path relative to this folder, or None if it is outside it."""
        folder_path = self._files.makeQualified(self._path).toUri().getPath()
        path = unquote(urlsplit(uri).path)
        return (
            path[len(folder_path) + 1 :] if path.startswith(f"{folder_path}/") else None
        )

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._files.create(self._entry(name), False)) as stream:
            stream.write(text.encode())

    def move(self, source: str, target: str) -> None:
        """Rename an entry without overwriting. Do nothing if the target already exists."""
        if not self.has(target):
            self._files.mkdirs(self._entry(target).getParent())
            moved = self._files.rename(self._entry(source), self._entry(target))
            if not moved and not self.has(target):
                raise OSError(f"Cannot move {source} to {target} in {self.uri}.")

    def create_temporary(self) -> None:
        """Create the folder, which must not exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Create the folder, which must not exist, yield its URI, and delete it on context exit."""
        self.create_temporary()
        try:
            yield self.uri
        finally:
            self._files.delete(self._path, True)

    def _entry(self, name: str):
        return self._path_type(self._path, name)

    def _glob(self, pattern: str):
        return self._files.globStatus(self._entry(pattern)) or []
