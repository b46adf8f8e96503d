"""File utilities for any Hadoop-compatible file system. None of them delete data."""

import uuid

from pyspark.sql import SparkSession


def new_staging_path(parent: str) -> str:
    """Return a unique staging path under ``parent`` that Spark's readers ignore."""
    return f"{parent}/_drafts/_{uuid.uuid4().hex}"


class HadoopFileSystem:
    """Wrapper for the Hadoop file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return (
            self.exists(path) and self._system.getFileStatus(self._path(path)).isFile()
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def matches_any(self, pattern: str) -> bool:
        return bool(self._system.globStatus(self._path(pattern)))

    def matching(self, pattern: str) -> list[str]:
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staging_path: str, target: str) -> bool:
        """Rename a staging directory to ``target``. Return False if another writer did so first."""
        source = self._path(staging_path)
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        renamed = not self.exists(target) and self._system.rename(source, destination)
        if not self.exists(target):
            raise OSError(f"could not rename {staging_path} to {target}")
        # If a concurrent writer created the target, rename nests the source instead of overwriting.
        return renamed and not self.exists(f"{target}/{source.getName()}")
