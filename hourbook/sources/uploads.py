"""Read uploads from a CSV or Parquet file, a directory mixing both, or a previously written sheet.

Uploads are maintained manually, so every file's schema and every CSV record are validated before
any rows reach a job. Columns are matched by header or field name, in any order, and missing-value
markers are converted to null.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from hourbook.functions.numbers import leading_decimal, leading_integer
from hourbook.functions.text import null_if_missing
from hourbook.sources.csv_files import complaint, parse_file_stream, read_csv_files
from hourbook.sources.csv_records import MISSING_COLUMN
from hourbook.sources.files import (
    HadoopFileSystem,
    FileStatus,
    base_name,
    join_path,
    literal_path,
)
from hourbook.sources.layouts import Field, Layout
from hourbook.sources.parquet_files import group_paths_by_schema
from hourbook.sources.tables import (
    COMMIT_MARKER,
    VERSION_NAME_PATTERN,
    Table,
    union_by_name,
)

_FORMAT_BY_SUFFIX = {
    ".parquet": "parquet",
    ".csv": "csv",
    ".csv.gz": "csv",
    ".csv.bz2": "csv",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class UploadError(ValueError):
    """An upload is missing, is malformed, has an unsupported format or lacks a required column."""


class EmptyUploadError(UploadError):
    """The upload directory contains no data files."""


class Upload:
    """An upload whose files are listed on construction and validated on read."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        self._files = HadoopFileSystem(spark)
        self._path = self._resolve(str(path), layout)
        self._files_of: dict[str, list[FileStatus]] = defaultdict(list)
        for file in self._files.data_files(self._path):
            self._files_of[self._format_of(file)].append(file)
        if not self._files_of:
            raise EmptyUploadError(f"upload {layout.name} has no files in {path}")

    def read(self) -> DataFrame:
        """Return all rows conformed to the layout, or raise `UploadError` for an invalid file."""
        dfs = []
        if "parquet" in self._files_of:
            paths_by_schema = self._parquet_paths()
            if len(paths_by_schema) == len(self._files_of) == 1:
                paths_by_schema = dict.fromkeys(paths_by_schema, [self._path])
            for arrow_schema, paths in paths_by_schema.items():
                dfs.append(
                    self._scan(
                        self.spark.read, arrow_schema, list(map(literal_path, paths))
                    )
                )
        if "csv" in self._files_of:
            dfs.append(self._read_csv())
        missing_cols = {
            name for df in dfs for name in self.layout.without(*df.columns).names
        }
        return (
            union_by_name(dfs).drop(*missing_cols)
            if missing_cols
            else union_by_name(dfs)
        )

    def stream(self, reader: DataStreamReader) -> DataFrame:
        """Stream existing and newly arriving files, which must all have the same format.

        Parquet files must share one schema. Each CSV file is validated on ingestion with bounded
        memory, and is split across tasks if it is large and uncompressed.
        """
        pattern = literal_path(self._path)
        if not self._files.status(self._path).is_folder:
            # The file stream source requires a directory or glob, so wrap a single file in a glob.
            parent, separator, name = pattern.rpartition("/")
            pattern = f"{parent}{separator}{{{name}}}"
        if "parquet" not in self._files_of:
            files_df = reader.load(
                pattern, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
            )
            return conform_to_layout(
                parse_file_stream(files_df, self.layout), self.layout
            )
        arrow_schema, *other_schemas = self._parquet_paths()
        if other_schemas or "csv" in self._files_of:
            raise UploadError(f"the files in {self._path} differ in format or columns")
        return self._scan(reader, arrow_schema, pattern)

    @property
    def fingerprint(self) -> str:
        """A hash of the file listing that changes when a file is added, removed or rewritten."""
        return hashlib.sha256(repr(list(self._files_of.values())).encode()).hexdigest()

    def _resolve(self, path: str, layout: Layout) -> str:
        """Return the latest version's directory for a versioned table, otherwise `path` itself."""
        if not self._files.exists(path):
            raise UploadError(f"upload {layout.name} is missing: {path}")
        if VERSION_NAME_PATTERN.fullmatch(base_name(path)) and not self._files.exists(
            join_path(path, COMMIT_MARKER)
        ):
            raise UploadError(f"upload {layout.name} was never finished: {path}")
        if not any(
            VERSION_NAME_PATTERN.fullmatch(base_name(child))
            for child in self._files.children(path)
        ):
            return path
        latest = Table(self.spark, path).latest()
        if latest is None:
            raise UploadError(f"upload {layout.name} was never finished: {path}")
        if latest.is_partial:
            raise UploadError(
                f"{path} is kept in several versions; read it through its own class"
            )
        return latest.path

    def _format_of(self, file: FileStatus) -> str:
        # Part files without an extension inherit the directory's, as in NAME.parquet.
        name = file.path if "." in base_name(file.path) else base_name(self._path)
        suffix = next(filter(name.lower().endswith, _FORMAT_BY_SUFFIX), None)
        if suffix is None:
            raise UploadError(f"{file.path} is none of {', '.join(_FORMAT_BY_SUFFIX)}")
        return _FORMAT_BY_SUFFIX[suffix]

    def _read_csv(self) -> DataFrame:
        files = self._files_of["csv"]
        directory = self._path if len(self._files_of) == 1 else None
        df, errors_df, missing_cols = read_csv_files(
            self.spark, files, self.layout, directory
        )
        if first_error := errors_df.orderBy(*errors_df.columns).first():
            raise UploadError(complaint(self.layout, *first_error))
        return conform_to_layout(df, self.layout.without(*missing_cols))

    def _parquet_paths(self) -> dict[pa.Schema, list[str]]:
        paths_by_schema = group_paths_by_schema(self.spark, self._files_of["parquet"])
        for arrow_schema, (path, *_) in paths_by_schema.items():
            if arrow_schema is None:
                raise UploadError(f"{path} is not a whole Parquet file")
            if missing_required := self.layout.lacking_in(arrow_schema.names):
                raise UploadError(
                    complaint(self.layout, path, MISSING_COLUMN, missing_required)
                )
        return paths_by_schema

    def _scan(
        self,
        reader: DataFrameReader | DataStreamReader,
        arrow_schema: pa.Schema,
        paths: str | list[str],
    ) -> DataFrame:
        index_by_name = self.layout.places_in(arrow_schema.names)
        fields = [arrow_schema.field(index) for index in index_by_name.values()]
        schema = StructType(
            [StructField(field.name, from_arrow_type(field.type)) for field in fields]
        )
        df = reader.load(paths, "parquet", schema, recursiveFileLookup=True)
        return conform_to_layout(
            df.toDF(*index_by_name), self.layout.only(*index_by_name)
        )


def read_upload(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Validate an upload and return its rows, or raise `UploadError` if it is invalid."""
    return Upload(spark, path, layout).read()


def conform_to_layout(df: DataFrame, layout: Layout, *extra_cols: Column) -> DataFrame:
    """Select and cast the layout's columns, null missing-value markers and append `extra_cols`."""
    dtypes = dict(df.dtypes)
    columns = (
        _cast_field(field, dtypes[field.name]).alias(field.name)
        for field in layout.fields
    )
    return df.select(*columns, *extra_cols)


def _cast_field(field: Field, source_type: str) -> Column:
    if source_type == "string":
        return _cast_from_string(null_if_missing(field.name), field.type)
    value = F.col(field.name)
    if field.type == "string" and source_type in ("float", "double"):
        # Spreadsheets export a numeric ID as 1234.0, but it must match the string "1234".
        as_bigint = value.try_cast("bigint")
        return F.when(as_bigint == value, as_bigint.cast("string")).otherwise(
            value.cast("string")
        )
    return value if source_type == field.type else value.cast(field.type)


def _cast_from_string(text: Column, target_type: str) -> Column:
    if target_type == "string":
        return text
    if target_type == "bigint":
        return leading_integer(text)
    if target_type == "double":
        return leading_decimal(text)
    return text.cast(target_type)
