"""Read one pay month's tables from a folder using their standard names."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hourbook.policy import Policy
from hourbook.sources import layouts
from hourbook.sources.arrivals import read_upload_stream
from hourbook.sources.files import HadoopFileSystem, join_path
from hourbook.sources.layouts import Layout
from hourbook.sources.uploads import read_upload


def read_policy(spark: SparkSession, path: str) -> Policy:
    """Load a policy from a TOML file; see `Policy.from_toml`."""
    return Policy.from_toml(HadoopFileSystem(spark).read_from(str(path)).decode())


def with_exempt_loggers(spark: SparkSession, policy: Policy, path: str) -> Policy:
    """Return a copy of the policy that also exempts the head-office staff listed in an upload."""
    # Collect to the driver: exemptions are configuration, embedded in query plans as literals.
    rows = read_upload(spark, path, layouts.EXEMPT_LOGGERS).collect()
    names = {row.logger for row in rows if row.logger is not None}
    return replace(
        policy, exempt_loggers=tuple(sorted(names.union(policy.exempt_loggers)))
    )


class DataFolder:
    """Lazily loads tables stored as `NAME.parquet`, `NAME.csv` or a `NAME` folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def path(self, layout: Layout) -> str:
        """Return the table's first existing candidate path, defaulting to the Parquet path."""
        paths = [
            join_path(self.folder, layout.name + suffix)
            for suffix in (".parquet", ".csv", "")
        ]
        return next(filter(HadoopFileSystem(self.spark).exists, paths), paths[0])

    def read(self, layout: Layout) -> DataFrame:
        return read_upload(self.spark, self.path(layout), layout)

    def stream(self, layout: Layout) -> DataFrame:
        return read_upload_stream(self.spark, self.path(layout), layout)

    @cached_property
    def limits(self) -> Policy:
        """The folder's `policy.toml`, or the default policy, for jobs that need no exemptions."""
        path = join_path(self.folder, "policy.toml")
        return (
            read_policy(self.spark, path)
            if HadoopFileSystem(self.spark).exists(path)
            else Policy()
        )

    @cached_property
    def policy(self) -> Policy:
        """`limits` extended with the names in the folder's exempt loggers table."""
        return with_exempt_loggers(
            self.spark, self.limits, self.path(layouts.EXEMPT_LOGGERS)
        )

    @cached_property
    def export(self) -> DataFrame:
        return self.read(layouts.EXPORT)

    @cached_property
    def sheet(self) -> DataFrame:
        return self.read(layouts.SHEET)

    @cached_property
    def master(self) -> DataFrame:
        return self.read(layouts.MASTER)

    @cached_property
    def prior_master(self) -> DataFrame:
        return self.read(layouts.PRIOR_MASTER)

    @cached_property
    def mentors(self) -> DataFrame:
        return self.read(layouts.MENTORS)

    @cached_property
    def meetings(self) -> DataFrame:
        return self.read(layouts.MEETINGS)

    @cached_property
    def extra_hours(self) -> DataFrame:
        return self.read(layouts.EXTRA_HOURS)

    @cached_property
    def corrections(self) -> DataFrame:
        return self.read(layouts.CORRECTIONS)
