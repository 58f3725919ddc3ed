"""Basic directory operations for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wraps the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether an existing path is a directory."""
        return self._files.getFileStatus(self._path(path)).isDirectory()

    def names(self, path: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(path))
        ]

    def visible_names(self, path: str) -> list[str]:
        """Return the entry names in a directory, excluding hidden ones that Spark ignores."""
        return [name for name in self.names(path) if not name.startswith(("_", "."))]

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        if not self._files.mkdirs(self._path(path)):
            raise OSError(f"Could not create {path}")
