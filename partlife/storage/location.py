"""Lightweight metadata operations on any file system that Spark can read."""

import uuid
from typing import Self
from urllib.parse import quote

from pyspark.sql import SparkSession

_temporary_folders: list[str] = []


class Location:
    """A path on local disk, HDFS or an object store, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = self._files.makeQualified(self._path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self}/{name}")

    def address(self) -> str:
        """Return the percent-encoded URI that Python tasks use with Arrow file systems."""
        return quote(self._text, safe=":/@")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matches_anything(self) -> bool:
        """Return whether the path, as a glob pattern, matches at least one file or folder."""
        return bool(self._files.globStatus(self._path))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this folder that matches a glob pattern."""
        matches = self._files.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a new file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def rename(self, target: Self) -> None:
        """Rename the file to `target`. Fails if `target` already exists."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"{target} was created by another writer")

    def make_temporary_folder(self, prefix: str) -> Self:
        """Create a subfolder with a random name, which is removed when the application ends."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(folder._path)
        self._files.deleteOnExit(folder._path)
        _temporary_folders.append(f"{folder}/")
        return folder

    def is_temporary(self) -> bool:
        """Return whether this is inside a folder created by `make_temporary_folder` in this run."""
        return self._text.startswith(tuple(_temporary_folders))

    def remove_if_temporary(self) -> None:
        if self.is_temporary():
            self._files.delete(self._path, True)
