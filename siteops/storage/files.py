"""Small-file operations that use the Hadoop API to support any file system Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class Files:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the files and directories matching a glob pattern."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching base name in sort order, without fetching the other names."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._path(pattern)) or []
