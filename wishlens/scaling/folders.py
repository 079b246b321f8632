"""File system utilities that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, resolved using the session's Hadoop configuration."""
        return (
            self._files.makeQualified(self._path(self.location)).toUri().toASCIIString()
        )

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._files.exists(self._entry(name))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob, or None if nothing matches."""
        statuses = self._files.globStatus(self._entry(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def names(self, pattern: str) -> list[str]:
        """List the entry names matching a glob, in lexicographic order."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._entry(pattern)) or []
        ]

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small file atomically. Never overwrites an existing file."""
        temp_path = self._entry(f".{uuid.uuid4().hex}.draft")
        target_path = self._entry(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.location}/{name}")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path(self.location))

    def create_until_exit(self) -> None:
        """Create the directory and mark it for deletion on application exit. It must not already exist."""
        path = self._path(self.location)
        if self._files.exists(path):
            raise FileExistsError(self.location)
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)

    def remove(self) -> None:
        """Delete the directory recursively. Use only for scratch tables written by the running application."""
        self._files.delete(self._path(self.location), True)

    def _entry(self, name: str):
        return self._path(self.location, name)
