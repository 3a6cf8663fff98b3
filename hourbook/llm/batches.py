"""Helpers for running NumPy and Arrow code on text inside Spark tasks, in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourbook.llm.columns import null_to_empty, with_struct_fields
from hourbook.shipping import ship_library

# Intermediate arrays are many times larger than the text, so Spark batches are sliced to this size.
SLICE_BYTES = 2 * 1024**2

# Columnar data, with one Arrow array, NumPy array or list per column.
Columns = Sequence[pa.Array | np.ndarray | Sequence]


def with_computed_columns(
    df: DataFrame, texts: Sequence[str], schema_ddl: str, func: Callable[..., Columns]
) -> DataFrame:
    """Add the columns declared in `schema_ddl` by applying `func` to the columns in `texts`.

    `func` gets one Arrow array per text column (nulls as empty strings), at most `SLICE_BYTES` in
    total or else a single row. Other columns stay in the JVM and are replaced on a name collision.
    """
    ship_library(df.sparkSession)
    schema = _parse_arrow_schema(schema_ddl)

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slices(sum(map(byte_lengths, columns)), SLICE_BYTES):
                values = func(*(column[row_slice] for column in columns))
                yield _build_record_batch(values, schema).to_struct_array()
        _release_memory()

    input_struct = F.struct(
        *(null_to_empty(text).alias(f"text{i}") for i, text in enumerate(texts))
    )
    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    return with_struct_fields(
        df, F.arrow_udf(compute_columns, schema_ddl).asNondeterministic()(input_struct)
    )


def map_batches(
    df: DataFrame,
    schema_ddl: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Run `mapInArrow` with a function that yields the columns of `schema_ddl`, in schema order."""
    ship_library(df.sparkSession)
    schema = _parse_arrow_schema(schema_ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (_build_record_batch(values, schema) for values in func(batches))
        _release_memory()

    return df.mapInArrow(map_partition, schema_ddl)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, materializing only a small chunk at a time."""
    for batch in batches:
        for chunk in pa.Table.from_batches([batch]).to_batches(max_chunksize=256):
            yield from zip(*(column.to_pylist() for column in chunk.columns))


def iter_chunks(items: Iterable, size: int) -> Iterator[list]:
    """Iterate over lists of `size` items. The last list may be shorter."""
    iterator = iter(items)
    return iter(lambda: list(islice(iterator, size)), [])


def slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices that each total at most `max_weight` or contain a single item."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text. The array must not contain nulls."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def array_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array without nulls."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array without copying the data bytes; the inverse of `array_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_string_list(texts: pa.Array) -> list[str]:
    """Convert a string array to a list, several times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def _release_memory() -> None:
    """Release unused Arrow pool memory, which a reused worker would otherwise hold between tasks."""
    pa.default_memory_pool().release_unused()


def _parse_arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def _build_record_batch(values: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(values, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
