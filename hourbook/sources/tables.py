"""Versioned tables with atomic commits, so an interrupted job cannot corrupt them.

Every write is a regular Spark write to a new version folder (`v000001`, `v000002`, ...) and is
committed by adding a `_FINISHED` marker. Until then, readers see the previous table state.
Nothing is overwritten or deleted; `superseded()` lists the folders that can be cleaned up.
A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourbook.concurrency import run_concurrently
from hourbook.sources.files import HadoopFileSystem, base_name, join_path, literal_path

# RFC 4180 as written by spreadsheets, with values preserved verbatim.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}
# Spark reads a quoted empty field as null by default, so set nullValue to a Unicode noncharacter.
_READ_BACK_OPTIONS = {
    "parquet": {},
    "csv": {
        **CSV_OPTIONS,
        "nullValue": "\uffff",
        "mode": "FAILFAST",
        "enforceSchema": "false",
    },
}

VERSION_NAME_PATTERN = re.compile(r"v(\d{6,})")
COMMIT_MARKER = "_FINISHED"


@dataclass(frozen=True)
class Version:
    """A committed write, with the writer's commit metadata in `note`.

    If `is_partial` is set, the version is a delta that must be combined with earlier versions.
    """

    number: int
    path: str
    file_format: str
    schema: StructType
    is_partial: bool
    note: dict[str, Any]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


class Table:
    """A versioned table whose latest version replaces all earlier ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._files = HadoopFileSystem(spark)
        self._finished: dict[int, Version] = {}

    def write(
        self,
        df: DataFrame,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] | None = None,
        is_partial: bool = False,
        **note: Any,
    ) -> Version:
        """Commit `df` as the next version, storing `note` as metadata for later runs."""
        number = self._next_number()
        options = FORMAT_OPTIONS[file_format]
        df.write.save(
            self._folder(number), file_format, partitionBy=partition_by, **options
        )
        return self._finish(number, file_format, df.schema, is_partial, note)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return union_by_name(
            self.read_version(version) for version in self._required_versions()
        )

    def read_version(self, version: Version) -> DataFrame:
        """Read the rows written in a single version."""
        options = _READ_BACK_OPTIONS[version.file_format]
        path = literal_path(version.path)
        return self.spark.read.load(
            path, version.file_format, version.schema, **options
        )

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for number in sorted(self._numbers(), reverse=True):
            marker_path = join_path(self._folder(number), COMMIT_MARKER)
            if number in self._finished:
                yield self._finished[number]
            elif self._files.exists(marker_path):
                yield self._remember(
                    number, json.loads(self._files.read_from(marker_path))
                )

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.versions(), None)

    def noted(self, key: str) -> Any:
        """Return the value of `key` in the latest version's commit metadata, or None."""
        latest = self.latest()
        return latest.note.get(key) if latest else None

    def live_versions(self) -> list[Version]:
        """Return the versions that make up the current snapshot, newest first."""
        versions = []
        for version in self.versions():
            versions.append(version)
            if not version.is_partial:
                break
        return versions

    def superseded(self) -> list[str]:
        """List the folders of superseded or aborted writes, which no new reader will open."""
        live = [version.number for version in self.live_versions()]
        older = [
            number
            for number in sorted(self._numbers())
            if number < max(live, default=0)
        ]
        return [self._folder(number) for number in older if number not in live]

    def _finish(
        self,
        number: int,
        file_format: str,
        schema: StructType,
        is_partial: bool,
        note: Mapping,
    ) -> Version:
        commit_info = {
            "file_format": file_format,
            "schema": schema.jsonValue(),
            "is_partial": is_partial,
            "note": note,
        }
        self._files.create(
            join_path(self._folder(number), COMMIT_MARKER),
            json.dumps(commit_info).encode(),
        )
        return self._remember(number, commit_info)

    def _remember(self, number: int, commit_info: dict[str, Any]) -> Version:
        schema = StructType.fromJson(commit_info["schema"])
        version = Version(
            number, self._folder(number), **(commit_info | {"schema": schema})
        )
        self._finished[number] = version
        return version

    def _required_versions(self) -> list[Version]:
        versions = self.live_versions()
        if not versions:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return versions

    def _numbers(self) -> list[int]:
        names = map(base_name, self._files.children(self.path))
        return [
            int(match[1])
            for name in names
            if (match := VERSION_NAME_PATTERN.fullmatch(name))
        ]

    def _next_number(self) -> int:
        return max(self._numbers(), default=0) + 1

    def _folder(self, number: int) -> str:
        return join_path(self.path, f"v{number:06d}")


def write_concurrently(df_by_table: Mapping[Table, DataFrame]) -> None:
    """Concurrently write a new version of each table. Intended for a small number of tables."""
    tables = list(df_by_table)
    run_concurrently(
        tables[0].spark, lambda table: table.write(df_by_table[table]), tables
    )


class AppendTable(Table):
    """An append-only table in which each version adds rows."""

    def write(self, df: DataFrame, **options: Any) -> Version:
        return super().write(df, is_partial=True, **options)

    def write_pieces(
        self, df: DataFrame, notes: Sequence[Mapping], partition_by: Sequence[str] = ()
    ) -> None:
        """Stage `df` in a single write, then commit each `piece` partition as a version, in order.

        `piece` is the index of the version's metadata in `notes`. Every piece must be non-empty.
        """
        staging_dir = join_path(self.path, f"_pieces-{uuid.uuid4().hex}")
        schema = df.drop("piece").schema
        try:
            df.write.parquet(staging_dir, partitionBy=["piece", *partition_by])
            for piece, note in enumerate(notes):
                number = self._next_number()
                self._files.move(
                    join_path(staging_dir, f"piece={piece}"), self._folder(number)
                )
                self._finish(number, "parquet", schema, True, note)
        finally:
            self._files.remove(staging_dir)


class BatchLog(AppendTable):
    """An append-only table of many small, unpartitioned Parquet versions, read in a single scan."""

    def read(self, after: int = 0) -> DataFrame:
        """Read the versions numbered higher than `after` (all versions by default)."""
        versions = self._required_versions()
        paths = [
            literal_path(version.path) for version in versions if version.number > after
        ]
        return self.spark.read.schema(versions[0].schema).parquet(*paths)


class KeyedTable(Table):
    """A merge-on-read table with one row per key, using null-safe key comparison.

    An upsert writes only the changed rows, which readers merge with the last full snapshot.
    Beyond `max_upserts` versions, the newest are compacted into one. An older version is included
    only once at least as many rows have changed as it contains, so write amplification is
    logarithmic. With `sorted_by`, rows are clustered by that column to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_upserts: int = 16,
        *,
        sorted_by: str | None = None,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.max_upserts = max_upserts
        self.sorted_by = sorted_by

    def upsert(
        self, df: DataFrame, *, remove: Column | None = None, **note: Any
    ) -> None:
        """Insert or replace one row per key; rows matching `remove` delete their key instead."""
        is_removed = (
            F.lit(False) if remove is None else F.coalesce(remove, F.lit(False))
        )
        versions = self.live_versions()
        self._store(df.withColumn("_removed", is_removed), bool(versions), note)
        if len(versions) >= self.max_upserts:
            self._merge_newest(note)

    def read(
        self, filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current snapshot of the table, optionally filtered by `filter_fn`.

        The filter is applied before versions are merged, so if it keeps a row it must also keep
        every later row with the same key.
        """
        merged_df = self._overlaid(self._required_versions(), filter_fn)
        return merged_df.filter("NOT _removed").drop("_removed")

    def live_versions(self) -> list[Version]:
        versions: list[Version] = []
        for version in super().live_versions():
            if not versions or version.number < _first_version_number(versions[-1]):
                versions.append(version)
        return versions

    def _store(self, changes_df: DataFrame, is_partial: bool, note: Mapping) -> None:
        df = (
            changes_df
            if is_partial
            else changes_df.filter("NOT _removed").drop("_removed")
        )
        if self.sorted_by:
            df = df.sortWithinPartitions(self.sorted_by)
        self.write(df, is_partial=is_partial, **note)

    def _merge_newest(self, note: Mapping) -> None:
        to_compact, changed_row_count = [], 0
        for version in self.live_versions():
            row_count = self.read_version(version).count()
            if len(to_compact) >= 2 and row_count > changed_row_count:
                break
            to_compact.append(version)
            changed_row_count += row_count
        merged_df = self._overlaid(to_compact, lambda df: df)
        output_df = (
            merged_df.repartitionByRange(self.sorted_by, *self.keys)
            if self.sorted_by
            else merged_df
        )
        self._store(
            output_df,
            to_compact[-1].is_partial,
            {**note, "from": _first_version_number(to_compact[-1])},
        )

    def _overlaid(
        self, versions: Sequence[Version], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the latest row per key across consecutive versions, with the `_removed` flag."""
        upserts = [version for version in versions if version.is_partial]
        changes_df = self._newest_changes(upserts, filter_fn) if upserts else None
        if versions[-1].is_partial:
            return changes_df
        base_df = filter_fn(self.read_version(versions[-1])).withColumn(
            "_removed", F.lit(False)
        )
        if changes_df is None:
            return base_df
        join_condition = [base_df[key].eqNullSafe(changes_df[key]) for key in self.keys]
        return base_df.join(changes_df, join_condition, "left_anti").unionByName(
            changes_df
        )

    def _newest_changes(
        self, upserts: Sequence[Version], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if len(upserts) == 1:
            return filter_fn(self.read_version(upserts[0]))
        changes_df = union_by_name(
            self.read_version(version).withColumn("_version", F.lit(version.number))
            for version in upserts
        )
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        )
        return (
            filter_fn(changes_df)
            .withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_age", "_version")
        )


def _first_version_number(version: Version) -> int:
    """Return the earliest version number whose changes this keyed table version includes."""
    return version.note.get("from", version.number)
