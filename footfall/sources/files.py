"""Small-file I/O and directory listings through the Hadoop FileSystem API."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._fs.mkdirs(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory called ``name``."""
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        dir_path = self._hadoop_path(self.path)
        if not self._fs.exists(dir_path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(dir_path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._hadoop_path(self.path)).getLength()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file atomically by renaming a temporary file."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, f"{self.path}/{name}")

    def move(self, name: str, target: str) -> None:
        """Move an entry to the path ``target``, which must not already exist."""
        destination = self._hadoop_path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        if not self._fs.rename(self._entry(name), destination):
            raise OSError(f"could not move {self.path}/{name} to {target}")

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
