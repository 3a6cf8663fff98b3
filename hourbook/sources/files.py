"""File operations missing from DataFrame readers and writers, built on Hadoop's FileSystem API."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their PyArrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Matches the fields that follow the path in Hadoop's FileStatus.toString() output.
_FILE_STATUS_PATTERN = re.compile(
    r"; isDirectory=(\w+)(?:; length=(\d+);.*?)?; modification_time=(\d+)"
)


@dataclass(frozen=True)
class FileStatus:
    """File system metadata for a path."""

    path: str
    is_folder: bool
    size: int
    modified: int


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto `folder`, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rpartition("/")[2]


def literal_path(path: str) -> str:
    """Escape a path so that Spark's readers do not treat `[1]` or `{a}` as a glob pattern."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


@lru_cache(maxsize=64)
def arrow_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified folder to a PyArrow file system and path for use in Python tasks."""
    scheme, _, location = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )


class HadoopFileSystem:
    """File access using the session's Hadoop configuration. For metadata only, not row data."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_class = self._java("org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        hadoop_fs, hadoop_path = self._locate(path)
        return hadoop_fs.exists(hadoop_path)

    def status(self, path: str) -> FileStatus:
        hadoop_fs, hadoop_path = self._locate(path)
        return _to_file_status(path, hadoop_fs.getFileStatus(hadoop_path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, so readers outside Spark resolve it the same way."""
        hadoop_fs, hadoop_path = self._locate(path)
        return hadoop_fs.makeQualified(hadoop_path).toString()

    def children(self, folder: str) -> list[str]:
        """Return the sorted paths directly in a folder, or an empty list if it does not exist."""
        hadoop_fs, hadoop_path = self._locate(folder)
        if not hadoop_fs.exists(hadoop_path):
            return []
        return sorted(self._paths(hadoop_fs.listStatus(hadoop_path)))

    def data_files(self, path: str) -> list[FileStatus]:
        """List a single file, or a folder recursively, skipping entries Spark treats as hidden."""
        status = self.status(self.qualified(path))
        files = self._walk(status.path) if status.is_folder else [status]
        return sorted(files, key=lambda file: file.path)

    def read_from(self, path: str, offset: int = 0) -> bytes:
        """Read from `offset` to the end of a file."""
        hadoop_fs, hadoop_path = self._locate(path)
        with closing(hadoop_fs.open(hadoop_path)) as stream:
            stream.seek(offset)
            return bytes(stream.readAllBytes())

    def read_start(self, path: str, size: int) -> bytes:
        """Read up to `size` bytes from the start of a file."""
        hadoop_fs, hadoop_path = self._locate(path)
        with closing(hadoop_fs.open(hadoop_path)) as stream:
            return bytes(stream.readNBytes(size))

    def create(self, path: str, content: bytes) -> None:
        """Atomically create a small file."""
        hadoop_fs, hadoop_path = self._locate(path)
        temp_path = hadoop_path.suffix(".pending")
        with closing(hadoop_fs.create(temp_path, False)) as stream:
            stream.write(content)
        if not hadoop_fs.rename(temp_path, hadoop_path):
            raise OSError(f"could not create {path}")

    def move(self, folder: str, target: str) -> None:
        """Rename a folder the caller just wrote to its final path, which must not exist."""
        hadoop_fs, source = self._locate(folder)
        if self.exists(target) or not hadoop_fs.rename(
            source, self._path_class(target)
        ):
            raise OSError(f"could not create {target}")

    def remove(self, folder: str) -> None:
        """Recursively delete a temporary folder. The caller must have created it in this run."""
        hadoop_fs, hadoop_path = self._locate(folder)
        hadoop_fs.delete(hadoop_path, True)

    def _walk(self, folder: str) -> Iterator[FileStatus]:
        hadoop_fs, hadoop_path = self._locate(folder)
        statuses = hadoop_fs.listStatus(hadoop_path)
        for index, (path, text) in enumerate(
            zip(self._paths(statuses), self._texts(statuses))
        ):
            if base_name(path).startswith(("_", ".")):
                continue
            if match := _FILE_STATUS_PATTERN.match(text.partition(f"path={path}")[2]):
                status = FileStatus(
                    path, match[1] == "true", int(match[2] or 0), int(match[3])
                )
            else:
                status = _to_file_status(path, statuses[index])
            yield from self._walk(path) if status.is_folder else [status]

    def _paths(self, statuses) -> list[str]:
        return self._texts(
            self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        )

    def _texts(self, java_array) -> list[str]:
        # Join in the JVM so that a large folder takes one Py4J call instead of one per file.
        joined = self._java("scala.Predef").genericWrapArray(java_array).mkString("\0")
        return joined.split("\0") if joined else []

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)


def _to_file_status(path: str, status) -> FileStatus:
    return FileStatus(
        path, status.isDirectory(), status.getLen(), status.getModificationTime()
    )
