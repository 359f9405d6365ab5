"""File operations missing from Spark's API, for any file system that Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_of(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether the path is an existing directory. A regular file returns False."""
        return self._fs.isDirectory(self._path)

    def mounted_path(self) -> str | None:
        """Return the local OS path, or None if the file system is only accessible through Hadoop."""
        uri = self._fs.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None if none match."""
        matches = self._fs.globStatus(self._path_of(self._path, pattern))
        return matches[-1].getPath().getName() if matches else None

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each directory entry, excluding hidden entries."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        sizes = {entry.getPath().getName(): entry.getLen() for entry in entries}
        return {
            name: size
            for name, size in sizes.items()
            if not name.startswith(("_", "."))
        }

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Fails if it already exists."""
        temp_name = f"_{uuid.uuid4().hex}"
        stream = self._fs.create(self._path_of(self._path, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a directory entry. Fails if the target already exists."""
        source, target = (
            self._path_of(self._path, name) for name in (old_name, new_name)
        )
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise FileExistsError(f"{self.path}/{new_name} was written by another job")
