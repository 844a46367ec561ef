"""Folder access for any file system Spark supports: local, HDFS or an object store."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A Hadoop FileSystem wrapper for file operations that the DataFrame API lacks."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def size(self) -> int:
        """Return the total size of this path in bytes, including subfolders."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        fs, path = (self / name)._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a small file atomically. If it exists, leave it unchanged and return False."""
        fs, target_path = (self / name)._resolve()
        _, temp_path = (self / f"_draft-{uuid.uuid4().hex}")._resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.exists(target_path) and fs.rename(temp_path, target_path):
            return True
        fs.delete(temp_path, False)
        return False

    def discard(self) -> None:
        """Delete this folder recursively. Use only on a folder the caller has just written."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def _resolve(self):
        """Get the Hadoop FileSystem and Path via the JVM; PySpark has no public file system API."""
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
