"""Lightweight metadata operations on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. No method overwrites an existing file."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toUri().toString()

    def location(self) -> str:
        """Return the fully qualified path without URI escaping, for passing to Spark."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List the names of the directory's entries, or return an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._files.listStatus(self._path)]
            if self.exists()
            else []
        )

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def holds_data(self) -> bool:
        """Return whether the path contains data for Spark to read. Spark ignores names starting with ``_`` or ``.``."""
        return self._files.isFile(self._path) or bool(
            self._files.globStatus(self._child("[^_.]*"))
        )

    def first_ending_in(self, *suffixes: str) -> str | None:
        """List files recursively and return the first of ``suffixes`` encountered, or None if no file matches."""
        files = self._files.listFiles(self._path, True) if self.exists() else None
        while files is not None and files.hasNext():
            name = files.next().getPath().getName()
            if name.endswith(suffixes):
                return next(suffix for suffix in suffixes if name.endswith(suffix))
        return None

    def rename_to(self, target: "Folder") -> None:
        """Rename the directory to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"{self.uri()} could not become {target.uri()}")

    def remove(self) -> None:
        """Recursively delete the directory. Only use this on a uniquely named directory the caller has just created."""
        self._files.delete(self._path, True)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri()}/{name} was written by another job")

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")
