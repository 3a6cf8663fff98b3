"""Itemized mentor pay statements showing the hours covered by the allowance on each line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.entries import counts_for_pay, work_day
from hourbook.functions.hours import (
    cap_at_allowance,
    convert_tick_columns_to_hours,
    split_ticks,
    ticks,
)
from hourbook.operators.ordered import along_groups, running_sum
from hourbook.operators.sizes import materialize_if_large
from hourbook.operators.skew import lookup_join
from hourbook.policy import Policy
from hourbook.sheets.payroll import allowances
from hourbook.sources.scratch import scratch_scope
from hourbook.sources.tables import Table


def build_pay_statements(
    sheet: DataFrame, master: DataFrame, policy: Policy
) -> DataFrame:
    """Itemize each mentor's pay-eligible lines, numbered by work day with undated lines last.

    An item's paid hours are the change in the running total capped at the allowance, so a negative
    adjustment can have negative paid hours. Without an allowance, paid and unpaid hours are null.
    """
    lines = sheet.filter(F.isnotnull("logged_by") & counts_for_pay()).select(
        "line_id",
        F.col("logged_by").alias("mentor"),
        work_day().alias("work_day"),
        F.zeroifnull(ticks()).alias("line_ticks"),
    )
    mentor_allowances = materialize_if_large(
        allowances(master, policy).drop("student_count"), "allowances"
    )
    high, low = split_ticks("line_ticks")
    items = along_groups(
        lines.withColumn("is_undated", F.isnull("work_day")),
        ["mentor"],
        ["is_undated", "work_day", "line_id"],
        item_no=running_sum(F.lit(1)),
        high=running_sum(high),
        low=running_sum(low),
    )
    running_total = F.col("high") + F.col("low")
    allowance = F.col("allowed_ticks")
    previous_total = (F.col("high") - high) + (F.col("low") - low)
    paid = cap_at_allowance(running_total, allowance) - cap_at_allowance(
        previous_total, allowance
    )
    statements = lookup_join(
        items, mentor_allowances, ["mentor"], left_keys=lines
    ).select(
        "line_id",
        "mentor",
        "item_no",
        "work_day",
        "line_ticks",
        running_total.alias("running_ticks"),
        allowance,
        paid.alias("paid_ticks"),
        (F.col("line_ticks") - paid).alias("unpaid_ticks"),
    )
    return convert_tick_columns_to_hours(statements)


def write_statements(
    sheet: DataFrame, master: DataFrame, policy: Policy, output_path: str
) -> Table:
    """Overwrite the statements table, globally sorted by mentor and item number."""
    table = Table(sheet.sparkSession, output_path)
    with scratch_scope(sheet.sparkSession):
        table.write(
            build_pay_statements(sheet, master, policy).orderBy("mentor", "item_no")
        )
    return table
