"""Entry-level streaming jobs: deduplication, preparation and auditing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.hours import merge_subtotals, subtotal, sum_subtotals, ticks
from hourbook.operators.narrowing import build_key_filter
from hourbook.operators.sizes import repartition_for_cores, materialize_if_large
from hourbook.policy import Policy
from hourbook.sheets import audit
from hourbook.sheets.preparation import (
    by_name,
    mentor_roster,
    prepare_with_rosters,
    student_roster,
)
from hourbook.sources.files import join_path
from hourbook.sources.layouts import EXPORT_COLUMNS, SHEET_COLUMNS
from hourbook.sources.scratch import materialize
from hourbook.sources.tables import BatchLog, KeyedTable
from hourbook.streaming.job import StreamJob, append_idempotent, find_batch_version

_STUDENT_KEY = "counted_student"


def distinct_entries(export: DataFrame, output: str) -> StreamJob:
    """Deduplicate export entries, tracking each one's first arrival time and occurrence count."""
    spark = export.sparkSession
    entries_table = KeyedTable(spark, join_path(output, "entries"), EXPORT_COLUMNS)
    deduplicated_df = export.groupBy(*EXPORT_COLUMNS).agg(
        F.min("received_at").alias("first_received"), F.count("*").alias("copy_count")
    )
    return StreamJob(
        deduplicated_df,
        lambda batch_df, _: entries_table.upsert(batch_df),
        output,
        entries_table.read,
        "update",
    )


def prepared_entries(
    export: DataFrame, master: DataFrame, mentors: DataFrame, output: str
) -> StreamJob:
    """Prepare incoming entries using the static student and mentor rosters, and append them."""
    spark = export.sparkSession
    prepared_log = BatchLog(spark, join_path(output, "prepared"))
    rosters = student_roster(master), mentor_roster(mentors)
    student_lookup, mentor_lookup = (
        by_name(materialize(roster, "roster")) for roster in rosters
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotent(
            prepared_log,
            prepare_with_rosters(batch_df, student_lookup, mentor_lookup),
            batch_id,
        )

    return StreamJob(export, write_batch, output, prepared_log.read)


def audited_lines(sheet: DataFrame, policy: Policy, output: str) -> StreamJob:
    """Update the audited sheet incrementally.

    Each micro-batch upserts its own lines and rewrites earlier lines only for students whose total
    crosses the limit in either direction. The table is sorted by student so that those lines can
    be looked up efficiently.
    """
    spark = sheet.sparkSession
    audited_table = KeyedTable(
        spark, join_path(output, "audited"), ["line_id"], sorted_by=_STUDENT_KEY
    )
    totals_table = KeyedTable(
        spark,
        join_path(output, "student_totals"),
        [_STUDENT_KEY],
        sorted_by=_STUDENT_KEY,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if find_batch_version(audited_table, batch_id):
            return
        lines_df = audit.apply_line_rules(repartition_for_cores(batch_df), policy)
        totals_df = _update_student_totals(
            totals_table, audit.filter_counted_lines(batch_df, policy), batch_id
        )
        if audited_table.latest():
            was_over_limit = audit.is_over_limit("earlier_ticks", policy)
            crossed_limit_df = totals_df.filter(
                audit.is_over_limit("student_ticks", policy) != was_over_limit
            )
            lines_df = lines_df.unionByName(
                audited_table.read(
                    build_key_filter(crossed_limit_df.select(_STUDENT_KEY))
                )
            )
        audited_df = audit.finalize_remarks(
            lines_df, audit.students_over_limit(totals_df, policy)
        )
        audited_table.upsert(audited_df.select(lines_df.columns), batch=batch_id)

    columns = ["line_id", *SHEET_COLUMNS]
    return StreamJob(
        sheet.select(columns),
        write_batch,
        output,
        lambda: audited_table.read().select(columns),
    )


def _update_student_totals(
    totals_table: KeyedTable, lines_df: DataFrame, batch_id: int
) -> DataFrame:
    """Upsert and return the batch's student totals: new `student_ticks`, prior `earlier_ticks`."""
    if not find_batch_version(totals_table, batch_id):
        subtotals_df = lines_df.groupBy(_STUDENT_KEY).agg(
            subtotal(ticks()).alias("time")
        )
        subtotals_df = subtotals_df.withColumn("is_earlier", F.lit(False))
        if totals_table.latest():
            subtotals_df = materialize_if_large(subtotals_df, "batch-totals")
            existing_df = totals_table.read(
                build_key_filter(subtotals_df.select(_STUDENT_KEY))
            )
            subtotals_df = subtotals_df.union(
                existing_df.select(_STUDENT_KEY, "time", F.lit(True))
            )
        totals_df = subtotals_df.groupBy(_STUDENT_KEY).agg(
            merge_subtotals(F.col("time")).alias("time"),
            sum_subtotals(F.col("time")).alias("student_ticks"),
            sum_subtotals(F.when(F.col("is_earlier"), F.col("time"))).alias(
                "earlier_ticks"
            ),
        )
        totals_table.upsert(totals_df, batch=batch_id)
    return totals_table.read_version(find_batch_version(totals_table, batch_id))
