"""File operations that Spark's reader and writer don't provide.

They use Hadoop's ``FileSystem`` API, so they work on any storage the session can access.
"""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_MADE_IN_THIS_RUN: set[str] = set()


class Folder:
    """A directory on a Hadoop-compatible filesystem. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._storage = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def has_file(self, file_path: str) -> bool:
        """Return whether the path exists and is a file."""
        return self._storage.isFile(self._at(file_path))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
        path = self._at(subdir)
        if not self._storage.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._storage.listStatus(path)
        )

    def describe(self) -> dict:
        """Return this file's path, size and modification time for change detection."""
        status = self._storage.getFileStatus(self._at(""))
        size = status.getLen()
        modified_at = status.getModificationTime()
        return {"path": self.absolute_path(), "bytes": size, "modified": modified_at}

    def absolute_path(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._storage.makeQualified(self._at("")).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._storage.makeQualified(self._at("")).toUri().toASCIIString()

    def new_folder(self, parent: str, prefix: str) -> str:
        """Generate a unique directory name in ``parent`` and record it so this run can delete it."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        _MADE_IN_THIS_RUN.add(f"{self.path}/{parent}/{name}")
        return name

    def remove_own(self, subdir: str) -> bool:
        """Delete a directory only if this run got it from ``new_folder``; return True if deleted."""
        is_owned = f"{self.path}/{subdir}" in _MADE_IN_THIS_RUN
        return is_owned and self._storage.delete(self._at(subdir), True)

    def read_text(self, file_path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._storage.open(self._at(file_path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, file_path: str, text: str) -> None:
        """Atomically create a small UTF-8 file, raising ``FileExistsError`` if it exists."""
        target_path = self._at(file_path)
        temp_path = self._at(f"{file_path}.{uuid.uuid4().hex}.draft")
        with closing(self._storage.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._storage.exists(target_path) or not self._storage.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{file_path}")

    def _at(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")
