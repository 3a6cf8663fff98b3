"""Data quality checks on uploads before month-end close: profiling, quarantine and coercion."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions.dates import leading_day
from hourbook.functions.numbers import leading_decimal, leading_integer
from hourbook.functions.text import is_full_match
from hourbook.sources.files import join_path
from hourbook.sources.tables import Table, union_by_name, write_concurrently

# Characters treated as padding: space, tab and no-break space.
_WHITESPACE_CHARS = " \t\N{NO-BREAK SPACE}"


class ValidatedExport(NamedTuple):
    """The accepted and quarantined tables produced by validating an export."""

    accepted: Table
    quarantined: Table


def profile_uploads(uploads: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null, whitespace-padded and exact distinct counts per table and column."""
    cells = union_by_name(_unpivot_cells(name, df) for name, df in uploads.items())
    value_counts = cells.groupBy("table_name", "column_name", "value").agg(
        F.sum("rows").alias("rows")
    )
    is_padded = F.btrim("value", F.lit(_WHITESPACE_CHARS)) != F.col("value")
    row_count = F.col("rows")
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(F.isnull("value"), row_count)).alias("missing_count"),
        F.sum(F.when(is_padded, row_count).otherwise(0)).alias("padded_count"),
        F.count("value").alias("distinct_count"),
    )


def failed_checks() -> Column:
    """Return the comma-separated names of the checks an export row fails; empty if all pass."""
    checks = {
        "no_student": _is_not_blank("student_first") & _is_not_blank("student_last"),
        "no_logger": _is_not_blank("logged_by"),
        "bad_date": leading_day(F.trim("entry_date")).isNotNull(),
        "bad_minutes": is_full_match(F.trim("duration_minutes"), r"\d+"),
        "bad_hours": is_full_match(F.trim("duration_hours"), r"\d+(?:\.\d*)?|\.\d+"),
    }
    return F.concat_ws(
        ",",
        *(F.when(is_valid, None).otherwise(name) for name, is_valid in checks.items()),
    )


def validate(export: DataFrame, output_dir: str) -> ValidatedExport:
    """Write valid export rows to `accepted`, and invalid rows with `reasons` to `quarantine`.

    The accepted table can be used in place of the export in a month-end close.
    """
    checked = export.withColumn("reasons", failed_checks())
    accepted = Table(export.sparkSession, join_path(output_dir, "accepted"))
    quarantined = Table(export.sparkSession, join_path(output_dir, "quarantine"))
    write_concurrently(
        {
            accepted: checked.filter("reasons = ''").drop("reasons"),
            quarantined: checked.filter("reasons != ''"),
        }
    )
    return ValidatedExport(accepted, quarantined)


def coerced_durations(export: DataFrame) -> DataFrame:
    """List duration strings that are not plain numbers, with their coerced values and counts."""
    durations = export.unpivot(
        [], ["duration_minutes", "duration_hours"], "column_name", "text"
    )
    counts = durations.groupBy("column_name", F.trim("text").alias("raw_text")).count()
    is_minutes = F.col("column_name") == "duration_minutes"
    is_plain_number = F.when(is_minutes, is_full_match("raw_text", r"-?\d+")).otherwise(
        is_full_match("raw_text", r"-?\d+(?:\.\d+)?")
    )
    coerced_value = F.when(is_minutes, leading_integer("raw_text")).otherwise(
        leading_decimal("raw_text")
    )
    return counts.filter(~is_plain_number).select(
        "column_name",
        "raw_text",
        coerced_value.alias("taken_as"),
        counts["count"].alias("entry_count"),
    )


def _unpivot_cells(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, plus a zero-count row per column so empty tables appear."""
    # Adding 0 normalizes -0.0 to 0.0.
    string_exprs = [
        name if dtype == "string" else f"string({name} + 0) AS {name}"
        for name, dtype in df.dtypes
    ]
    cells = df.selectExpr(*string_exprs).unpivot([], df.columns, "column_name", "value")
    column_name = F.explode(F.lit(df.columns)).alias("column_name")
    single_row = df.sparkSession.range(1, numPartitions=1)
    placeholders = single_row.select(column_name, F.lit(0).alias("rows"))
    weighted = union_by_name([cells.withColumn("rows", F.lit(1)), placeholders])
    return weighted.withColumn("table_name", F.lit(table_name))


def _is_not_blank(column_name: str) -> Column:
    return F.trim(column_name) != ""
