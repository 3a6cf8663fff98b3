"""Atomic writes and byte-range reads for custom file formats, for use inside Spark tasks.

Folders must be full URIs on storage shared by all executors and supported by PyArrow: a mounted
file system, HDFS, S3 or Google Cloud Storage.
"""

from __future__ import annotations

import uuid
from contextlib import AbstractContextManager

import xxhash
from pyspark.sql import SparkSession

from hourbook.sources.files import HadoopFileSystem, arrow_file_system


def require_empty_folder(spark: SparkSession, folder: str) -> None:
    """Raise `FileExistsError` if the folder is not empty, so existing data is never overwritten."""
    if HadoopFileSystem(spark).children(folder):
        raise FileExistsError(f"{folder} is not empty")


class AtomicFileWriter(AbstractContextManager):
    """Writes a file atomically, under a `name` that includes its content hash.

    A retried or speculative task either rewrites an identical file or writes one with a different
    name, so it can never modify bytes that an index already references.
    """

    def __init__(self, folder: str, stem: str, suffix: str):
        self._system, self._folder = arrow_file_system(folder)
        self._stem, self._suffix = stem, suffix
        self._pending = f"{self._folder}/_pending-{uuid.uuid4().hex}"
        self._system.create_dir(self._folder)
        self._stream = self._system.open_output_stream(
            self._pending, buffer_size=1024**2
        )
        self._hash = xxhash.xxh3_64()
        self.size = 0

    @property
    def name(self) -> str:
        """The file name based on the content written so far."""
        return f"{self._stem}-{self._hash.hexdigest()}{self._suffix}"

    def append(self, content: bytes) -> tuple[int, int]:
        """Append bytes and return their offset and length."""
        self._stream.write(content)
        self._hash.update(content)
        self.size += len(content)
        return self.size - len(content), len(content)

    def __exit__(self, exc_type, *_) -> None:
        self._stream.close()
        if exc_type is None:
            self._system.move(self._pending, f"{self._folder}/{self.name}")


class RangeReader(AbstractContextManager):
    """Reads byte ranges from files in a folder, keeping the most recently used file open."""

    def __init__(self, folder: str):
        self._system, self._folder = arrow_file_system(folder)
        self._name = self._file = None

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Read exactly `length` bytes from the named file, starting at `offset`."""
        if name != self._name:
            self._close()
            self._name, self._file = name, self._system.open_input_file(
                f"{self._folder}/{name}"
            )
        content = self._file.read_at(length, offset)
        if len(content) != length:
            raise EOFError(f"{name} ends before byte {offset + length}")
        return content

    def __exit__(self, *_) -> None:
        self._close()

    def _close(self) -> None:
        if self._file is not None:
            self._file.close()
