"""Directory listing and small-file I/O for any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    path: str

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def entries(self, path: str) -> Iterator[FileEntry]:
        """Yield a folder's entries, or the file itself, skipping names that Spark treats as hidden."""
        for status in self._hadoop.listStatus(self._path(path)):
            entry = FileEntry(status.getPath().toString())
            if not re.fullmatch(r"\..*|_[^=]*", entry.name):
                yield entry

    def read_text(self, path: str) -> str:
        with closing(self._hadoop.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file. An existing file is never overwritten."""
        with closing(self._hadoop.create(self._path(path), False)) as stream:
            stream.write(content)

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def publish_text(self, path: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if the path already exists."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        self.write_text(temp_path, text)
        return not self.exists(path) and self._hadoop.rename(
            self._path(temp_path), self._path(path)
        )

    def make_temporary(self, folder: str) -> None:
        """Create a folder that is deleted on application exit. Raise `FileExistsError` if it already exists."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self._hadoop.mkdirs(self._path(folder))
        self._hadoop.deleteOnExit(self._path(folder))
