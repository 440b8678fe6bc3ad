"""Path utilities for any file system Spark supports, meant for metadata rather than table data."""

from __future__ import annotations

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._text = spark, path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    def absolute(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI, matching how Spark reports file paths."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def stamp(self) -> list[int]:
        """Return file count, size and mtime, to detect changes without fetching file names."""
        summary = self._files.getContentSummary(self._path)
        modified_at = self._files.getFileStatus(self._path).getModificationTime()
        return [summary.getFileCount(), summary.getLength(), modified_at]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def write_text(self, text: str) -> None:
        """Create a small file atomically, without overwriting an existing one."""
        temp_path = SharedPath(self._spark, f"{self._text}.draft")
        stream = self._files.create(temp_path._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def resolve_executor_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``SharedPath.uri`` to a PyArrow file system and path for use on an executor."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
