"""Incremental loading of export deliveries into a store partitioned by work day."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.dates import leading_day, utc_day, week_start
from hourbook.operators.sizes import repartition_for_write
from hourbook.sources.files import HadoopFileSystem, join_path, literal_path
from hourbook.sources.layouts import EXPORT
from hourbook.sources.scratch import scratch_scope, materialize
from hourbook.sources.tables import AppendTable
from hourbook.sources.uploads import UploadError


class _DeliveryChecksum(NamedTuple):
    """A delivery's row count and order-independent checksum (the sum of its row hashes)."""

    rows: int = 0
    checksum: int = 0


class ExportStore:
    """Export rows with their `delivery` and `work_day`, partitioned by work day.

    Loads are append-only, so late-arriving entries never overwrite a day's earlier ones. A
    delivery's rows and load metadata are committed atomically, so an interrupted run cannot lose
    or duplicate rows. Reloading a delivery appends only the missing rows, for example when a week
    was first exported halfway through. A reload raises `UploadError` if it omits or changes any
    stored row within the time range it covers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = AppendTable(spark, path)

    def deliveries(self) -> set[str]:
        """Return the names of the loaded deliveries."""
        return set(self._loaded())

    def load(self, delivery: str, export: DataFrame) -> bool:
        """Load one delivery and return whether it added any rows."""
        return bool(
            self._load(export.select(*EXPORT.names, F.lit(delivery).alias("delivery")))
        )

    def load_by_week(self, export: DataFrame) -> list[str]:
        """Load an export as one delivery per UTC week of `received_at`.

        Each delivery is named after its week's Monday. Returns the names of those that added rows.
        """
        monday = week_start(utc_day("received_at")).cast("string")
        return self._load(export.select(*EXPORT.names, monday.alias("delivery")))

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read stored entries in one scan, pruning to the partitions for `days` if given."""
        paths = [version.path for version in self.table.versions()]
        if days is not None:
            partition_paths = (
                join_path(path, f"work_day={day}")
                for path in paths
                for day in set(days)
            )
            paths = list(filter(HadoopFileSystem(self.spark).exists, partition_paths))
        return _with_work_day(self._scan(paths))

    def summary(self) -> DataFrame:
        """Return entry and delivery counts and the first and last receipt times per work day."""
        by_day = self.read().groupBy("work_day")
        return by_day.agg(
            F.count("*").alias("entry_count"),
            F.count_distinct("delivery").alias("delivery_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )

    def _load(self, df: DataFrame) -> list[str]:
        """Checksum all deliveries in one pass, then write those with new rows in a second pass."""
        loaded = self._loaded()
        incoming = _compute_checksums(df)
        if None in incoming:
            raise UploadError(f"{incoming[None].rows} entries have no time of receipt")
        new_checksums = {
            name: checksum for name, checksum in incoming.items() if name not in loaded
        }
        changed = [
            name
            for name, checksum in incoming.items()
            if loaded.get(name, checksum) != checksum
        ]
        new_rows = df.filter(df["delivery"].isin(*new_checksums))
        with scratch_scope(self.spark):
            if changed:
                missing_rows = materialize(
                    self._lacking(df, changed), "lacking-entries"
                )
                new_checksums, new_rows = new_checksums | _compute_checksums(
                    missing_rows
                ), new_rows.union(missing_rows)
            if names := sorted(new_checksums):
                delivery_index = F.array_position(F.lit(names), F.col("delivery")) - 1
                indexed = _with_work_day(new_rows).withColumn("piece", delivery_index)
                metadata = [
                    {"delivery": name, "tally": new_checksums[name]} for name in names
                ]
                self.table.write_pieces(
                    repartition_for_write(indexed, "piece", "work_day"),
                    metadata,
                    ["work_day"],
                )
        return names

    def _loaded(self) -> dict[str, _DeliveryChecksum]:
        checksums: dict[str, _DeliveryChecksum] = {}
        for version in self.table.versions():
            name, (row_count, checksum) = version.note["delivery"], version.note.get(
                "tally", _DeliveryChecksum()
            )
            previous = checksums.get(name, _DeliveryChecksum())
            checksums[name] = _DeliveryChecksum(
                previous.rows + row_count, previous.checksum + checksum
            )
        return checksums

    def _lacking(self, df: DataFrame, deliveries: Sequence[str]) -> DataFrame:
        """Return the given deliveries' rows that are not yet stored, preserving duplicates."""
        versions = [
            version
            for version in self.table.versions()
            if version.note["delivery"] in deliveries
        ]
        stored = self._scan([version.path for version in versions])
        incoming = df.filter(df["delivery"].isin(*deliveries))
        time_ranges = incoming.groupBy("delivery").agg(
            F.min("received_at").alias("since"), F.max("received_at").alias("until")
        )
        stored_only = stored.exceptAll(incoming).join(time_ranges, "delivery")
        if conflict := stored_only.filter(
            "received_at BETWEEN since AND until"
        ).first():
            raise UploadError(
                f"delivery {conflict.delivery} has lost or changed stored entries"
            )
        return incoming.exceptAll(stored)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        # Disable partition discovery, as Spark treats partitions under several roots as a conflict.
        reader = self.spark.read.schema(f"{EXPORT.schema}, delivery string")
        return reader.parquet(*map(literal_path, paths), recursiveFileLookup=True)


def _with_work_day(df: DataFrame) -> DataFrame:
    return df.withColumn("work_day", leading_day(F.trim("entry_date")))


def _compute_checksums(df: DataFrame) -> dict[str, _DeliveryChecksum]:
    """Collect the row count and checksum per delivery (a single delivery, or one per week)."""
    # xxhash64 skips nulls, so include null indicators to capture their positions.
    row_hash = F.xxhash64(*EXPORT.names, *map(F.isnull, EXPORT.names)).cast(
        "decimal(20)"
    )
    totals = df.groupBy("delivery").agg(F.count("*"), F.sum(row_hash)).collect()
    return {
        name: _DeliveryChecksum(count, int(checksum))
        for name, count, checksum in totals
    }
