"""Basic file operations for any file system that Spark can write to."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a mounted disk. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        # Join the paths in the JVM so the listing takes one Py4J call instead of several per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = (
            self._java("scala.collection.mutable.ArraySeq").make(paths).mkString("\n")
        )
        return sorted(entry.rpartition("/")[2] for entry in listing.splitlines())

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the session."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def add_marker(self, name: str) -> None:
        """Create an empty marker file, which appears atomically on every file system."""
        fs, path = (self / name)._resolve()
        fs.create(path, False).close()

    def _resolve(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder that is deleted on application exit if not removed earlier."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{os.urandom(12).hex()}")
        fs, path = self._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        fs, path = self._resolve()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)
