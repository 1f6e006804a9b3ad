"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        path = self._java_class("org.apache.hadoop.fs.Path")(str(uri))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)

    def _java_class(self, name: str):
        return getattr(self._spark._jvm, name)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> "Location":
        return Location(self._spark, f"{self}/{child}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        return Location(self._spark, self._path.getParent().toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if this path is missing or is a file."""
        if not self._fs.isDirectory(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Create this file atomically. Return False if it already exists."""
        temp_file = self.parent / f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists() and self._fs.rename(temp_file._path, self._path)

    def new_temporary_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(folder._path)
        self._fs.deleteOnExit(folder._path)
        return folder


class FolderManager:
    """Allocates uniquely named subfolders and only ever deletes those it allocated."""

    def __init__(self):
        self._names: dict[str, set[str]] = {}

    def make(self, parent: Location, prefix: str) -> str:
        """Reserve a new name under `parent` for this process to write to."""
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self._names.setdefault(str(parent), set()).add(name)
        return name

    def remove_except(self, parent: Location, retained_names: set[str]) -> None:
        owned_names = self._names.get(str(parent), set())
        for name in owned_names - retained_names:
            folder = parent / name
            folder._fs.delete(folder._path, True)
            owned_names.remove(name)
