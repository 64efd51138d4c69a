"""Basic file operations on any file system that Spark supports."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop: JavaObject = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return True if a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._hadoop.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def size_in_bytes(self, directory: str) -> int:
        """Return the total size of the files under ``directory``."""
        return self._hadoop.getContentSummary(self._path(directory)).getLength()

    def modified(self, path: str) -> int:
        """Return a file's modification time in milliseconds since the Unix epoch."""
        return self._hadoop.getFileStatus(self._path(path)).getModificationTime()

    def touch(self, path: str) -> None:
        """Write an empty file."""
        self._hadoop.create(self._path(path)).close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory to a path that does not exist yet."""
        destination = self._path(target)
        self._hadoop.mkdirs(destination.getParent())
        if not self._hadoop.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def make_temporary_folder(self, directory: str) -> None:
        """Create a directory that is deleted when Spark exits. Do nothing if it already exists."""
        if not self.exists(directory):
            self._hadoop.mkdirs(self._path(directory))
            self._hadoop.deleteOnExit(self._path(directory))

    def discard(self, path: str) -> None:
        """Recursively delete a file or directory. Use only on paths the caller has just created."""
        self._hadoop.delete(self._path(path), True)
