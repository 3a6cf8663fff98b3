"""Streaming jobs for no-show alerts and for matching sessions to meeting reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourbook.operators.narrowing import build_key_filter
from hourbook.operators.skew import skew_join
from hourbook.policy import Policy
from hourbook.reports.meetings import MEETING_KEY, dated_reports, held_sessions
from hourbook.sheets.flags import student_absences
from hourbook.sources.files import join_path
from hourbook.sources.tables import BatchLog, KeyedTable, union_by_name
from hourbook.streaming.job import StreamJob, append_idempotent, find_batch_version


def no_show_alerts(sheet: DataFrame, policy: Policy, output: str) -> StreamJob:
    """Maintain one alert per student over the no-show limit, with the absence that triggered it.

    Absences are ordered by `received_at`, so late data can move an alert to an earlier time. Only
    the count and the earliest few absences are stored for each student.
    """
    spark = sheet.sparkSession
    counts_table = KeyedTable(
        spark, join_path(output, "absences"), ["ps_number"], sorted_by="ps_number"
    )
    alerts_table = KeyedTable(spark, join_path(output, "alerts"), ["ps_number"])
    limit = policy.no_show_count_limit

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not find_batch_version(counts_table, batch_id):
            counts_table.upsert(
                _update_no_show_counts(batch_df, counts_table, limit + 1),
                batch=batch_id,
            )
        updated_df = counts_table.read_version(
            find_batch_version(counts_table, batch_id)
        )
        triggering_absence = updated_df["earliest"][limit]
        alerts_table.upsert(
            updated_df.filter(updated_df["no_show_count"] > limit).select(
                "ps_number",
                "no_show_count",
                triggering_absence["line_id"].alias("alert_line_id"),
                triggering_absence["received_at"].alias("alert_at"),
            )
        )

    absences_df = student_absences(sheet).select("ps_number", "received_at", "line_id")
    return StreamJob(absences_df, write_batch, output, alerts_table.read)


def confirmed_sessions(
    sheet: DataFrame,
    meetings: DataFrame,
    output: str,
    max_gap: timedelta = timedelta(hours=72),
) -> StreamJob:
    """Append session-report pairs with the same student and date, received at most `max_gap` apart.

    Without a watermark, a stream-stream join would retain every row in state and process all rows
    for a key in one task. Instead, both streams are appended to a log, and each micro-batch is
    skew-joined to the log rows within `max_gap` of its time range.
    """
    spark = sheet.sparkSession
    arrivals_log = BatchLog(spark, join_path(output, "arrivals"))
    confirmed_log = BatchLog(spark, join_path(output, "confirmed"))
    gap_us = max_gap // timedelta(microseconds=1)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if find_batch_version(confirmed_log, batch_id):
            return
        new_df = append_idempotent(
            arrivals_log, batch_df.withColumn("batch", F.lit(batch_id)), batch_id
        )
        matched_dfs = [_match_sessions_to_reports(new_df, new_df, gap_us)]
        if confirmed_log.latest():
            # Collect the bounds as literals so the scan can skip files outside the time range.
            bounds = new_df.agg(
                F.min("stamp") - gap_us, F.max("stamp") + gap_us
            ).first()
            is_in_range = F.col("stamp").between(*bounds)
            prior_df = arrivals_log.read().filter(
                is_in_range & (F.col("batch") < batch_id)
            )
            matched_dfs += [
                _match_sessions_to_reports(new_df, prior_df, gap_us),
                _match_sessions_to_reports(prior_df, new_df, gap_us),
            ]
        confirmed_log.write(union_by_name(matched_dfs), batch=batch_id)

    common_exprs = (*MEETING_KEY, "unix_micros(received_at) AS stamp")
    streams = [
        held_sessions(sheet).selectExpr(*common_exprs, "true AS is_session", "line_id"),
        dated_reports(meetings).selectExpr(
            *common_exprs, "false AS is_session", "team_leader"
        ),
    ]
    return StreamJob(
        union_by_name(streams).dropna(subset=MEETING_KEY),
        write_batch,
        output,
        confirmed_log.read,
    )


def _match_sessions_to_reports(
    left_df: DataFrame, right_df: DataFrame, gap_us: int
) -> DataFrame:
    """Join sessions in `left_df` to reports in `right_df` received within `gap_us` microseconds."""
    sessions_df = left_df.filter("is_session").selectExpr(
        *MEETING_KEY, "line_id", "stamp AS logged"
    )
    reports_df = right_df.filter("NOT is_session").selectExpr(
        *MEETING_KEY, "team_leader", "stamp AS reported"
    )
    joined_df = skew_join(sessions_df, reports_df, MEETING_KEY, "inner")
    return joined_df.filter(F.expr("abs(logged - reported)") <= gap_us).selectExpr(
        "line_id",
        *MEETING_KEY,
        "team_leader",
        "timestamp_micros(logged) AS logged_at",
        "timestamp_micros(reported) AS reported_at",
    )


def _update_no_show_counts(
    absences_df: DataFrame, counts_table: KeyedTable, num_earliest: int
) -> DataFrame:
    """Merge a batch's absences with its students' stored `no_show_count` and `earliest` values."""
    arrival = F.struct("received_at", "line_id").alias("arrival")
    # Spark also applies the rank limit before the shuffle, so no task gets all of a student's rows.
    row_number = F.row_number().over(
        Window.partitionBy("ps_number").orderBy("received_at", "line_id")
    )
    dfs = [
        absences_df.select("ps_number", arrival, row_number.alias("place")).filter(
            F.col("place") <= num_earliest
        ),
        absences_df.groupBy("ps_number").agg(F.count("*").alias("no_show_count")),
    ]
    if counts_table.latest():
        existing_df = counts_table.read(
            build_key_filter(absences_df.select("ps_number").distinct())
        )
        dfs.append(
            existing_df.select("ps_number", F.explode("earliest").alias("arrival"))
        )
        dfs.append(existing_df.select("ps_number", "no_show_count"))
    return (
        union_by_name(dfs)
        .groupBy("ps_number")
        .agg(
            F.sum("no_show_count").alias("no_show_count"),
            F.slice(F.sort_array(F.collect_list("arrival")), 1, num_earliest).alias(
                "earliest"
            ),
        )
    )
