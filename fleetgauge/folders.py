"""Read and write small metadata files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class StorageDirectory:
    """A directory on cluster storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_of(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the directory's total size in bytes, including subdirectories."""
        if not self._files.exists(self._path):
            return 0
        return self._files.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        """Return whether the relative path exists."""
        return self._files.exists(self._path_of(self._path, name))

    def has_file(self, name: str) -> bool:
        """Return whether the relative path is a regular file."""
        return self._files.isFile(self._path_of(self._path, name))

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, content: str | bytes = "") -> None:
        """Write a small file, or an empty marker file if no content is given."""
        stream = self._files.create(self._path_of(self._path, name))
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target exists or the rename fails."""
        source = self._path_of(self._path, old_name)
        target = self._path_of(self._path, new_name)
        if self.has(new_name) or not self._files.rename(source, target):
            raise FileExistsError(f"{target.toString()} was written by another job")

    def publish(self, name: str, text: str) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_name = f"_{uuid.uuid4().hex}"
        self.write(temp_name, text)
        self.rename(temp_name, name)
