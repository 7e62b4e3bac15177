"""File operations for tables and checkpoints on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class FileSystemDirectory:
    """A directory on the file system resolved from its path. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_subfolders: set[str] = set()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def subfolders_with(self, file_name: str) -> list[str]:
        """Return the sorted names of the subdirectories that contain ``file_name``."""
        statuses = self._files.globStatus(self._at(f"*/{file_name}")) or []
        return sorted(status.getPath().getParent().getName() for status in statuses)

    def exists(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._files.exists(self._at(name))

    def has_file(self, name: str) -> bool:
        """Return whether ``name`` exists and is a regular file."""
        return self.exists(name) and self._files.getFileStatus(self._at(name)).isFile()

    def size(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_subfolder(self, name: str) -> None:
        """Create a subdirectory. Raises ``FileExistsError`` if it already exists."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._files.mkdirs(self._at(name))
        self._own_subfolders.add(name)

    def remove_if_own(self, name: str) -> bool:
        """Delete a subdirectory only if this instance created it. Return whether it was deleted."""
        if name not in self._own_subfolders:
            return False
        self._own_subfolders.remove(name)
        return self._files.delete(self._at(name), True)
