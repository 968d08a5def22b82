"""Helpers for small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from itertools import takewhile
from typing import Any, NamedTuple

from py4j.java_gateway import get_java_class
from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    name: str
    size: int
    modified_ms: int


class Folder:
    """A directory accessed through the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(path)
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._path.getFileSystem(self._settings)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        return [status.getPath().getName() for status in self._statuses()]

    def subfolders(self) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._statuses()
            if status.isDirectory()
        ]

    def files_empty_or_starting_with(self, prefixes: Iterable[str]) -> list[FileInfo]:
        """List files that are empty or start with one of the single-character ``prefixes``.

        A Py4J call per entry costs far more than the listing itself, so the listing is kept and
        sorted in the JVM and only the matching ranges are fetched.
        """
        if not self._files.exists(self._path):
            return []
        listing = self._files.listStatusIterator(self._path)
        statuses = self._jvm.org.apache.hadoop.util.functional.RemoteIterators.toList(
            listing
        )
        sort, matches = self._jvm.java.util.Collections.sort, []
        sort(statuses)
        for prefix in prefixes:
            start = bisect_left(statuses, prefix, key=_first_uri_char)
            stop = bisect_right(statuses, prefix, start, key=_first_uri_char)
            matches += [statuses.get(i) for i in range(start, stop)]
        sort(statuses, self._by_size())
        matches += takewhile(lambda status: not status.getLen(), statuses)
        files = {
            FileInfo(
                status.getPath().getName(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in matches
            if status.isFile()
        }
        return sorted(files)

    def size(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def copy(self, name: str, target: str) -> None:
        """Stream a file to a new path, which may be on a different file system."""
        path = self._path_class(target)
        copy_args = (
            self._files,
            self._child(name),
            path.getFileSystem(self._settings),
            path,
        )
        self._jvm.org.apache.hadoop.fs.FileUtil.copy(
            *copy_args, False, False, self._settings
        )

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` rather than overwrite one."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(
                f"Another writer has created {self._child(name).toString()}"
            )

    def _statuses(self):
        return (
            self._files.listStatus(self._path) if self._files.exists(self._path) else []
        )

    def _by_size(self):
        """Build ``Comparator.comparingLong(FileStatus::getLen)`` without a Python callback."""
        java = self._jvm.java
        status_class = self._jvm.org.apache.hadoop.fs.FileStatus
        get_len_handle = java.lang.invoke.MethodHandles.publicLookup().findVirtual(
            get_java_class(status_class),
            "getLen",
            java.lang.invoke.MethodType.methodType(java.lang.Long.TYPE),
        )
        key_extractor = java.lang.invoke.MethodHandleProxies.asInterfaceInstance(
            get_java_class(java.util.function.ToLongFunction), get_len_handle
        )
        return java.util.Comparator.comparingLong(key_extractor)

    def _child(self, name: str):
        return self._path_class(self._path, name)


class Journal:
    """A single-writer, append-only log that stores each JSON entry in a numbered file."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._known_length = 0

    def entries(self) -> list[Any]:
        """Return all entries, oldest first."""
        return [self._entry(index) for index in range(self._length())]

    def last(self) -> Any:
        """Return the latest entry without reading the others, or None if the log is empty."""
        length = self._length()
        return self._entry(length - 1) if length else None

    def append(self, entry: Any) -> None:
        self._folder.publish(
            _entry_file_name(self._length()), json.dumps(entry).encode()
        )

    def _entry(self, index: int) -> Any:
        return json.loads(self._folder.read(_entry_file_name(index)))

    def _length(self) -> int:
        """Find the number of entries by exponential search from the last known length."""
        length, step = self._known_length, 1
        while step:
            if self._folder.holds(_entry_file_name(length + step - 1)):
                length, step = length + step, step * 2
            else:
                step //= 2
        self._known_length = length
        return length


def _first_uri_char(status) -> str:
    """Return the first character of the URI-encoded file name, since Hadoop sorts by URI."""
    return status.getPath().toUri().getRawPath().rpartition("/")[2][:1]


def _entry_file_name(index: int) -> str:
    return f"{index:010d}.json"
