"""Streaming jobs for running totals per mentor. Lines are aggregated before any lookup join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.entries import counts_for_pay
from hourbook.functions.hours import (
    cap_at_allowance,
    convert_tick_columns_to_hours,
    ticks,
    ticks_in,
    total_ticks,
)
from hourbook.policy import Policy
from hourbook.sheets.flags import mentor_lines, part_time_names
from hourbook.sheets.payroll import allowances
from hourbook.sources.files import join_path
from hourbook.sources.scratch import materialize
from hourbook.sources.tables import KeyedTable
from hourbook.streaming.job import StreamJob


def overlong_days(
    sheet: DataFrame, mentors: DataFrame, policy: Policy, output: str
) -> StreamJob:
    """Maintain a table of the days on which a part-time mentor exceeds the daily limit."""
    spark = sheet.sparkSession
    flagged_table = KeyedTable(
        spark, join_path(output, "flagged_days"), ["logged_by", "entry_date"]
    )
    part_time_mentors_df = materialize(part_time_names(mentors), "part-time-names")
    daily_totals_df = (
        mentor_lines(sheet, policy)
        .withColumn("line_ticks", ticks())
        .groupBy(*flagged_table.keys)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("duration_minutes").alias("total_minutes"),
            total_ticks("line_ticks").alias("total_ticks"),
            total_ticks("line_ticks", F.col("line_ticks") > 0).alias("ceiling"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Negative durations can clear a flag, but only on days whose positive sum is over the limit.
        candidates_df = batch_df.filter(
            batch_df["ceiling"] > ticks_in(policy.daily_hours_limit)
        )
        part_time_days_df = candidates_df.join(
            part_time_mentors_df, "logged_by", "left_semi"
        )
        is_within_limit = F.col("total_hours") <= policy.daily_hours_limit
        flagged_table.upsert(
            convert_tick_columns_to_hours(part_time_days_df.drop("ceiling")),
            remove=is_within_limit,
        )

    return StreamJob(daily_totals_df, write_batch, output, flagged_table.read, "update")


def payroll_totals(
    sheet: DataFrame, master: DataFrame, policy: Policy, output: str
) -> StreamJob:
    """Maintain each mentor's month-to-date hours and remaining allowance."""
    spark = sheet.sparkSession
    totals_table = KeyedTable(spark, join_path(output, "totals"), ["mentor"])
    worked_ticks = F.col("total_ticks")
    allowed_ticks = F.col("allowed_ticks")
    allowances_df = materialize(allowances(master, policy), "allowances")
    balances_df = (
        sheet.filter("logged_by IS NOT NULL")
        .groupBy(sheet["logged_by"].alias("mentor"))
        .agg(
            total_ticks(ticks(), counts_for_pay()).alias("total_ticks"),
            F.max("received_at").alias("last_received"),
        )
        .join(allowances_df, "mentor", "left")
        .select(
            "mentor",
            worked_ticks,
            allowed_ticks,
            (allowed_ticks - worked_ticks).alias("remaining_ticks"),
            cap_at_allowance(worked_ticks, allowed_ticks).alias("payable_ticks"),
            "last_received",
        )
    )
    return StreamJob(
        convert_tick_columns_to_hours(balances_df),
        lambda batch_df, _: totals_table.upsert(batch_df),
        output,
        totals_table.read,
        "update",
    )
