"""A two-level index of sorted lines, similar to the "ZipNum" indexes used by web archives.

Each line starts with a key and a space. Spark sorts the lines into range partitions, stored as:

- `part-N-HASH.cdxj.gz`: a partition's lines, in blocks compressed as separate gzip members.
- `part-N-HASH.idx`: its sparse block index, one line per block: first key, last key, offset, length.
- `parts/`: a Parquet manifest of each partition's key range and two files. Other files are ignored.

A lookup binary-searches the manifest, then a block index, and reads only blocks that may hold a key.
"""

from __future__ import annotations

import gzip
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain, compress, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.llm.batches import Columns, iter_rows, iter_chunks, map_batches
from hourbook.llm.storage import AtomicFileWriter, RangeReader
from hourbook.operators.sizes import shuffle_partitions
from hourbook.sources.files import HadoopFileSystem, join_path
from hourbook.sources.tables import Table

# Caps the size of the manifest that a search broadcasts. Beyond this, partitions get larger instead.
MAX_PARTS = 50_000

_PARTS_SCHEMA = "first_key string, last_key string, blocks string, directory string, directory_size long"
_READ_REQUESTS_SCHEMA = "file string, offset long, length long, low string, high string"
_MATCHED_LINES_SCHEMA = "file string, offset long, number long, line string"


class CaptureIndex:
    """A capture index stored in a shared folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = HadoopFileSystem(spark).qualified(str(folder))
        self._parts = Table(spark, join_path(self.folder, "parts"))

    def write(self, lines_df: DataFrame, block_lines: int = 1000) -> None:
        """Index a column of lines. Keys must have no spaces or control characters, lines no newlines.

        Partitioning uses the whole line, so a hot key is spread across many partitions.
        """
        num_partitions = min(shuffle_partitions(lines_df), MAX_PARTS)
        sorted_df = (
            lines_df.toDF("line")
            .repartitionByRange(num_partitions, "line")
            .sortWithinPartitions("line")
        )
        self._parts.write(
            map_batches(
                sorted_df, _PARTS_SCHEMA, partial(_write, self.folder, block_lines)
            )
        )

    def search(self, ranges_df: DataFrame, *, may_overlap: bool = True) -> DataFrame:
        """Return each `line` whose key falls in any of the [`low`, `high`) ranges, exactly once.

        If ranges are pairwise equal or disjoint, `may_overlap=False` avoids shuffling the lines.
        """
        # Any number of missing keys can map to one block; salt by source partition to avoid skew.
        requests_df = self.blocks_for(ranges_df).withColumn(
            "asker", F.spark_partition_id()
        )
        partitioned_df = requests_df.repartition(
            shuffle_partitions(ranges_df), "file", "offset", "asker"
        )
        sorted_df = partitioned_df.drop("asker").sortWithinPartitions("file", "offset")
        matches_df = map_batches(
            sorted_df, _MATCHED_LINES_SCHEMA, partial(_read_matching_lines, self.folder)
        )
        return (matches_df.distinct() if may_overlap else matches_df).select("line")

    def blocks_for(self, ranges_df: DataFrame) -> DataFrame:
        """Return each range with the `file`, `offset` and `length` of every block it overlaps."""
        manifest = sorted(map(tuple, self._parts.read().collect()))
        locate_blocks = partial(
            _locate, self.folder, self.spark.sparkContext.broadcast(manifest)
        )
        # Sort the ranges by key so that each task reads only a few block indexes.
        sorted_ranges_df = ranges_df.select("low", "high").distinct().orderBy("low")
        return map_batches(sorted_ranges_df, _READ_REQUESTS_SCHEMA, locate_blocks)


def _write(
    folder: str, block_lines: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    blocks = iter_chunks((line for (line,) in iter_rows(batches)), block_lines)
    if (first_block := next(blocks, None)) is None:
        return
    stem = f"part-{TaskContext.get().partitionId():05d}"
    entries = []
    with AtomicFileWriter(folder, stem, ".cdxj.gz") as data_file, AtomicFileWriter(
        folder, stem, ".idx"
    ) as index_file:
        for lines in chain([first_block], blocks):
            byte_range = data_file.append(
                gzip.compress("\n".join([*lines, ""]).encode(), 6, mtime=0)
            )
            entries.append(
                (_extract_key(lines[0]), _extract_key(lines[-1]), *byte_range)
            )
            index_file.append(("\t".join(map(str, entries[-1])) + "\n").encode())
    first_key = entries[0][0]
    last_key = entries[-1][1]
    yield [
        [first_key],
        [last_key],
        [data_file.name],
        [index_file.name],
        [index_file.size],
    ]


def _locate(
    folder: str, parts: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    with RangeReader(folder) as reader:

        @lru_cache(maxsize=4)
        def read_block_index(index_file: str, size: int) -> list[list[str]]:
            lines = reader.read(index_file, 0, size).decode().split("\n")[:-1]
            return [line.split("\t") for line in lines]

        requests = (
            (data_file, int(offset), int(length), low, high)
            for low, high in iter_rows(batches)
            for _, _, data_file, index_file, size in _find_overlapping_entries(
                parts.value, low, high
            )
            for _, _, offset, length in _find_overlapping_entries(
                read_block_index(index_file, size), low, high
            )
        )
        for chunk in iter_chunks(requests, 10_000):
            yield list(zip(*chunk))


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Binary-search sorted `(first_key, last_key, ...)` entries for those that overlap a range."""
    start = bisect_left(entries, low, key=itemgetter(1))
    return entries[start : bisect_left(entries, high, start, key=itemgetter(0))]


def _read_matching_lines(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    with RangeReader(folder) as reader:
        for (data_file, offset, length), requests in groupby(
            iter_rows(batches), key=itemgetter(0, 1, 2)
        ):
            lines = (
                gzip.decompress(reader.read(data_file, offset, length))
                .decode()
                .split("\n")[:-1]
            )
            keys, match_mask = list(map(_extract_key, lines)), bytearray(len(lines))
            for *_, low, high in requests:
                start, stop = bisect_left(keys, low), bisect_left(keys, high)
                match_mask[start:stop] = b"\1" * (stop - start)
            if matches := list(compress(enumerate(lines), match_mask)):
                yield [
                    [data_file] * len(matches),
                    [offset] * len(matches),
                    *zip(*matches),
                ]


def _extract_key(line: str) -> str:
    return line.partition(" ")[0]
