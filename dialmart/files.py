"""Directory listings and small marker files on any Hadoop-compatible file system."""

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> "Location":
        """Return this location as a fully qualified path, including the scheme."""
        fs, path = self.hadoop()
        return Location(self.spark, fs.makeQualified(path).toString())

    def require(self) -> "Location":
        """Return this location, or raise ``FileNotFoundError`` if the path or glob has no match."""
        fs, path = self.hadoop()
        if not fs.globStatus(path):
            raise FileNotFoundError(f"there is no input at {self.path}")
        return self

    def is_file(self) -> bool:
        fs, path = self.hadoop()
        return fs.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def numbered_names(self) -> Iterator[str]:
        """Lazily yield the entry names that start with a digit, in descending order."""
        fs, pattern = (self / "[0-9]*").hadoop()
        return (entry.getPath().getName() for entry in reversed(fs.globStatus(pattern)))

    def read_text(self) -> str:
        fs, path = self.hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: str | bytes = "") -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        fs, path = self.hadoop()
        temp_path = path.getParent().suffix(f"/.draft-{uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"could not create {self.path}")
