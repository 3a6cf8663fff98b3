"""Merge mentors' corrections (updates and withdrawals) into the stored working sheet."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.concurrency import run_concurrently
from hourbook.operators.narrowing import build_key_filter
from hourbook.operators.sizes import materialize_if_large
from hourbook.operators.skew import lookup_join
from hourbook.sources.files import join_path
from hourbook.sources.scratch import scratch_scope
from hourbook.sources.tables import BatchLog, KeyedTable

CORRECTABLE_COLUMNS = ("entry_label", "duration_minutes", "duration_hours")


def net_corrections(corrections: DataFrame) -> DataFrame:
    """Aggregate corrections into a net change per line, ignoring duplicates and arrival order.

    Returns one row per `line_id` with `is_withdrawn`, `correction_count` and `new_X`, the latest
    non-null value of each correctable column X. A withdrawal is final.
    """
    order_key = F.struct("corrected_at", "correction_id")
    latest_values = [
        F.max_by(name, F.when(F.isnotnull(name), order_key)).alias(f"new_{name}")
        for name in CORRECTABLE_COLUMNS
    ]
    return (
        corrections.distinct()
        .groupBy("line_id")
        .agg(
            F.bool_or("is_deleted").alias("is_withdrawn"),
            F.count("*").alias("correction_count"),
            *latest_values,
        )
    )


def with_corrected_values(lines: DataFrame) -> DataFrame:
    """Apply the non-null new values to lines already joined to their `net_corrections`."""
    corrected = lines.withColumns(
        {name: F.coalesce(f"new_{name}", name) for name in CORRECTABLE_COLUMNS}
    )
    return corrected.drop(*(f"new_{name}" for name in CORRECTABLE_COLUMNS))


def apply_sheet_corrections(sheet: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply corrections to the sheet and drop withdrawn lines."""
    lines = sheet.join(
        materialize_if_large(net_corrections(corrections), "net-corrections"),
        "line_id",
        "left",
    )
    return with_corrected_values(lines.filter("is_withdrawn IS NOT TRUE")).select(
        sheet.columns
    )


class CorrectedSheet:
    """A stored working sheet that merges correction batches idempotently and in any order.

    Attributes:
        lines: Lines keyed by `line_id`. Withdrawn lines are soft-deleted so they cannot reappear.
        log: All corrections received so far.
        unmatched: Corrections that match no stored line.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.lines = KeyedTable(
            spark, join_path(folder, "lines"), ["line_id"], sorted_by="line_id"
        )
        self.log = BatchLog(spark, join_path(folder, "corrections"))
        self.unmatched = KeyedTable(
            spark, join_path(folder, "unmatched"), ["correction_id"]
        )

    def store(self, sheet: DataFrame) -> None:
        """Store the uncorrected sheet. The next merge replays the full correction log onto it."""
        uncorrected = sheet.selectExpr(
            "*", "false AS is_withdrawn", "0L AS correction_count"
        )
        if self.unmatched.latest():
            self.unmatched.write(self.unmatched.read().limit(0))
        self.lines.write(uncorrected)

    def merge(self, corrections: DataFrame) -> None:
        """Append a batch of corrections to the log and apply all pending batches.

        Reads only the lines referenced by pending batches and upserts only those that changed.
        """
        log_version = self.log.write(corrections).number
        applied_version = min(
            table.noted("log_version") or 0 for table in (self.lines, self.unmatched)
        )
        with scratch_scope(self.spark):
            key_filter = build_key_filter(
                self.log.read(after=applied_version).select("line_id").distinct()
            )
            changes = (
                materialize_if_large(key_filter(self.log.read()), "fixes")
                if applied_version
                else self.log.read()
            )
            stored = materialize_if_large(self.lines.read(key_filter), "named-lines")
            unmatched = lookup_join(
                changes, stored.select("line_id"), ["line_id"], "left_anti"
            ).distinct()
            writes = [
                partial(self.lines.upsert, _refresh_stale_lines(stored, changes)),
                partial(self.unmatched.upsert, unmatched),
            ]
            run_concurrently(
                self.spark, lambda write: write(log_version=log_version), writes
            )

    def read(self) -> DataFrame:
        """Read the corrected sheet, excluding withdrawn lines."""
        return self.lines.read().filter("NOT is_withdrawn").drop("is_withdrawn")


def _refresh_stale_lines(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return updated rows for the stored lines that have unapplied corrections."""
    current = stored.drop("is_withdrawn").withColumnRenamed(
        "correction_count", "applied"
    )
    stale = current.join(net_corrections(corrections), "line_id").filter(
        "applied < correction_count"
    )
    return with_corrected_values(stale).select(stored.columns)
