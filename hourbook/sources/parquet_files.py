"""Per-file schema discovery for any number of Parquet files."""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from hourbook.shipping import ship_library
from hourbook.sources.files import HadoopFileSystem, FileStatus, arrow_file_system

# Up to this many files, reading footers on the driver is faster than launching a Spark job.
_MAX_DRIVER_READ_FILES = 16


def group_paths_by_schema(
    spark: SparkSession, files: Sequence[FileStatus]
) -> dict[pa.Schema | None, list[str]]:
    """Group file paths by schema, with truncated or non-Parquet files under None.

    Footers of large file sets are read on the executors. The driver reads any that they cannot,
    such as those in storage that only Hadoop clients can access.
    """
    paths_by_schema = (
        _read_schemas_on_executors(spark, files)
        if len(files) > _MAX_DRIVER_READ_FILES
        else {}
    )
    resolved = {path for paths in paths_by_schema.values() for path in paths}
    remaining, paths_by_schema = [
        file for file in files if file.path not in resolved
    ], defaultdict(list, paths_by_schema)
    read_schema = partial(_read_schema_via_hadoop, HadoopFileSystem(spark))
    with ThreadPoolExecutor(_MAX_DRIVER_READ_FILES) as pool:
        schemas = (
            pool.map(read_schema, remaining)
            if len(remaining) > _MAX_DRIVER_READ_FILES
            else map(read_schema, remaining)
        )
        for file, schema in zip(remaining, schemas):
            paths_by_schema[schema].append(file.path)
    return dict(paths_by_schema)


def _read_schema_via_hadoop(
    files: HadoopFileSystem, file: FileStatus
) -> pa.Schema | None:
    # A Parquet file ends with its footer, a 4-byte footer length and the magic bytes "PAR1".
    trailer = files.read_from(file.path, max(file.size - 8, 0))
    if not trailer.endswith(b"PAR1"):
        return None
    footer_start = file.size - 8 - int.from_bytes(trailer[:4], "little")
    return pq.read_schema(
        io.BytesIO(files.read_from(file.path, footer_start))
    ).remove_metadata()


def _read_schemas_on_executors(
    spark: SparkSession, files: Sequence[FileStatus]
) -> dict[pa.Schema, list[str]]:
    ship_library(spark)
    paths_table = pa.table(
        {"number": range(len(files)), "path": [file.path for file in files]}
    )
    paths_df = spark.createDataFrame(paths_table).repartition(
        spark.sparkContext.defaultParallelism
    )
    paths_by_schema = defaultdict(list)
    for row in paths_df.mapInArrow(
        _group_files_by_schema, "columns binary, numbers array<long>"
    ).collect():
        schema = pa.ipc.read_schema(pa.py_buffer(row.columns))
        paths_by_schema[schema] += [files[index].path for index in row.numbers]
    return paths_by_schema


def _group_files_by_schema(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each distinct schema in a partition with the indices of the files that have it."""
    indices_by_schema = defaultdict(list)
    for file in (row for batch in batches for row in batch.to_pylist()):
        folder, _, name = file["path"].rpartition("/")
        try:
            arrow_fs, folder_path = arrow_file_system(folder)
            schema = pq.read_schema(f"{folder_path}/{name}", filesystem=arrow_fs)
        except (OSError, pa.ArrowException):
            continue
        indices_by_schema[schema.remove_metadata()].append(file["number"])
    for schema, indices in indices_by_schema.items():
        yield pa.record_batch(
            {"columns": [schema.serialize().to_pybytes()], "numbers": [indices]}
        )
