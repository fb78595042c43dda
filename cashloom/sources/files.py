"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on cluster storage, used for small metadata files."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._new_path = sc._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def location(self, name: str = ".") -> str:
        """Return the fully qualified path of this directory or an entry in it. A qualified ``name`` is unchanged."""
        return self._new_path(self._path, name).toString()

    def holds(self, name: str) -> bool:
        """Return whether a file or subdirectory called ``name`` exists in this directory."""
        return self._fs.exists(self._new_path(self._path, name))

    def remove(self) -> None:
        """Delete this directory recursively."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark this directory for deletion when the application exits."""
        self._fs.deleteOnExit(self._path)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a small file atomically. Return False if ``name`` already exists."""
        temp_path = self._new_path(self._path, f".draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.holds(name) and self._fs.rename(
            temp_path, self._new_path(self._path, name)
        )
