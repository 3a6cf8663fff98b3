"""Sheets: tables stored with display headers, for use in spreadsheets or downstream jobs."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hourbook.policy import Policy
from hourbook.sources.layouts import Layout
from hourbook.sources.tables import Table, Version


class Sheet(Table):
    """A table written with a layout's display headers and read back with its column names.

    `read` returns values exactly as written. To use a sheet as input to a downstream job, pass
    its `path` to `read_upload`, which converts blank values to nulls.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout, policy: Policy = Policy()
    ):
        super().__init__(spark, path)
        self._header_of = {
            field.name: field.header for field in layout.under(policy).fields
        }

    def write(self, df: DataFrame, **options: Any) -> Version:
        headers = [self._header_of[name] for name in df.columns]
        return super().write(df.toDF(*headers), columns=df.columns, **options)

    def read_version(self, version: Version) -> DataFrame:
        name_by_header = {header: name for name, header in self._header_of.items()}
        names = version.note.get("columns") or map(
            name_by_header.get, version.schema.names
        )
        return super().read_version(version).toDF(*names)
