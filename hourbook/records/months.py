"""Mentors' hours partitioned by work month, so each month can be settled independently."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.entries import is_billable, is_non_billable, work_day
from hourbook.functions.hours import ticks_to_hours, ticks, total_ticks
from hourbook.sources.tables import Table, Version, union_by_name

# Partition value for lines without a parseable date. Pass it as a month to rebuild that partition.
UNDATED = "undated"


def hours_by_month(sheet: DataFrame) -> DataFrame:
    """Aggregate line counts and hours per `pay_month` (`yyyy-MM`, null if undated) and logger."""
    month = F.when(work_day().isNotNull(), F.substring("entry_date", 1, 7))
    return (
        sheet.withColumns({"pay_month": month, "line_ticks": ticks()})
        .groupBy("pay_month", "logged_by")
        .agg(
            F.count("*").alias("line_count"),
            ticks_to_hours(total_ticks("line_ticks", is_billable())).alias(
                "billable_hours"
            ),
            ticks_to_hours(total_ticks("line_ticks", is_non_billable())).alias(
                "non_billable_hours"
            ),
        )
    )


class MonthlyHours(Table):
    """`hours_by_month` partitioned by month, with each month read from its latest rebuild."""

    def rebuild(self, sheet: DataFrame, months: Collection[str] | None = None) -> None:
        """Atomically overwrite the given months (`yyyy-MM` or `undated`), or all by default."""
        hours = hours_by_month(sheet).fillna({"pay_month": UNDATED})
        if months is not None:
            months = sorted(months)
            for month in months:
                if not re.fullmatch(rf"\d{{4}}-(0[1-9]|1[0-2])|{UNDATED}", month):
                    raise ValueError(
                        f"{month!r} is neither a yyyy-MM month nor {UNDATED!r}"
                    )
            hours = hours.filter(hours["pay_month"].isin(months))
        self.write(
            hours,
            partition_by=["pay_month"],
            is_partial=months is not None,
            months=months,
        )

    def read(self) -> DataFrame:
        dfs, seen_months = [], []
        for version in self._required_versions():
            dfs.append(
                self.read_version(version).filter(~F.col("pay_month").isin(seen_months))
            )
            seen_months = seen_months + (version.note["months"] or [])
        stored = union_by_name(dfs).withColumn(
            "pay_month", F.nullif("pay_month", F.lit(UNDATED))
        )
        return stored.select(version.schema.names)

    def live_versions(self) -> list[Version]:
        versions, seen_months = [], set()
        for version in super().live_versions():
            months = version.note["months"]
            if months is None or not seen_months.issuperset(months):
                versions.append(version)
                seen_months.update(months or [])
        return versions
