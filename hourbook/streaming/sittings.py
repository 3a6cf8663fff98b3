"""Sessionize logging activity to detect mentors backfilling many days of work at once.

A late entry can extend a session or merge two, long after they appeared closed. Each session is
stored as one row per logged date, and a micro-batch reads and rewrites only its own users' sessions
near its time range. Time is bucketed into slots the length of the maximum gap, so a user's entries
in one slot always belong to the same session. A session is identified by its first slot.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourbook.operators.sizes import materialize_if_large
from hourbook.operators.skew import lookup_join
from hourbook.sheets.preparation import clean_export
from hourbook.sources.files import join_path
from hourbook.sources.scratch import materialize
from hourbook.sources.tables import KeyedTable
from hourbook.streaming.job import StreamJob, find_batch_version

_SESSION_KEY = ["logged_by", "slot"]
_SESSION_DATE_KEY = [*_SESSION_KEY, "entry_date"]


def logging_bursts(
    export: DataFrame,
    output: str,
    max_pause: timedelta = timedelta(minutes=30),
    min_dates: int = 5,
) -> StreamJob:
    """Maintain each user's logging sessions and output those with at least `min_dates` dates."""
    spark = export.sparkSession
    gap_us = max_pause // timedelta(microseconds=1)
    activity_table = KeyedTable(
        spark, join_path(output, "activity"), _SESSION_DATE_KEY, sorted_by="last_slot"
    )
    sessions_table = KeyedTable(spark, join_path(output, "sittings"), _SESSION_KEY)
    is_tombstone = F.isnull("ended_at")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not find_batch_version(activity_table, batch_id):
            new_df = materialize_if_large(_slots(batch_df, gap_us), "batch-activity")
            updates_df = (
                _compute_session_updates(activity_table, new_df, gap_us)
                if activity_table.latest()
                else _sessionize(new_df, gap_us)
            )
            activity_table.upsert(updates_df, remove=is_tombstone, batch=batch_id)
        updates_by_session = activity_table.read_version(
            find_batch_version(activity_table, batch_id)
        ).groupBy(*_SESSION_KEY)
        date_count = F.count("entry_date").alias("date_count")
        sessions_table.upsert(
            updates_by_session.agg(*_session_bounds(), _entries(), date_count),
            remove=is_tombstone,
        )

    def read_bursts() -> DataFrame:
        return (
            sessions_table.read().filter(F.col("date_count") >= min_dates).drop("slot")
        )

    entries_df = clean_export(export).select("logged_by", "entry_date", "received_at")
    return StreamJob(
        entries_df.filter("logged_by IS NOT NULL"), write_batch, output, read_bursts
    )


def _slots(entries_df: DataFrame, gap_us: int) -> DataFrame:
    """Aggregate entries by user, time slot and date string."""
    slot = _time_bucket("received_at", gap_us).alias("slot")
    return entries_df.groupBy("logged_by", slot, "entry_date").agg(
        F.min("received_at").alias("started_at"),
        F.max("received_at").alias("ended_at"),
        F.count("*").alias("entry_count"),
    )


def _sessionize(activity_df: DataFrame, gap_us: int) -> DataFrame:
    """Merge a user's slots and existing sessions that are at most `gap_us` microseconds apart."""
    user_window = Window.partitionBy("logged_by").orderBy("slot")
    previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        F.unix_micros("started_at") - F.unix_micros(previous_end) <= gap_us
    )
    last_slot = F.max(_time_bucket("ended_at", gap_us)).over(
        Window.partitionBy("logged_by", "first_slot")
    )
    session_lookup_df = (
        activity_df.groupBy(*_SESSION_KEY)
        .agg(*_session_bounds())
        .withColumn("opening", F.when(is_same_session, None).otherwise(F.col("slot")))
        .withColumn("first_slot", F.max("opening").over(user_window))
        .select(*_SESSION_KEY, "first_slot", last_slot.alias("last_slot"))
    )
    return (
        lookup_join(activity_df, session_lookup_df, _SESSION_KEY, "inner")
        .groupBy(
            "logged_by", F.col("first_slot").alias("slot"), "entry_date", "last_slot"
        )
        .agg(*_session_bounds(), _entries())
    )


def _compute_session_updates(
    activity_table: KeyedTable, new_df: DataFrame, gap_us: int
) -> DataFrame:
    """Return new and affected sessions, plus tombstones (null `ended_at`) for superseded ones."""
    slot_bounds = [
        (F.min("slot") - 1).alias("since"),
        (F.max("slot") + 1).alias("until"),
    ]
    user_bounds_df = materialize_if_large(
        new_df.groupBy("logged_by").agg(*slot_bounds), "batch-loggers"
    )
    min_slot, max_slot = new_df.agg(*slot_bounds).first()

    def filter_affected_sessions(df: DataFrame) -> DataFrame:
        # Use the batch bounds as literals so the scan can skip files outside the time range.
        in_range_df = df.filter(
            (df["last_slot"] >= min_slot) & (df["slot"] <= max_slot)
        )
        joined_df = lookup_join(in_range_df, user_bounds_df, ["logged_by"], "inner")
        return joined_df.filter("last_slot >= since AND slot <= until").select(
            df.columns
        )

    affected_df = materialize(
        activity_table.read(filter_affected_sessions), "reopened-sittings"
    )
    merged_df = materialize_if_large(
        _sessionize(new_df.union(affected_df.select(new_df.columns)), gap_us),
        "sittings",
    )
    superseded_df = affected_df.join(
        merged_df.select(_SESSION_KEY).distinct(), _SESSION_KEY, "left_anti"
    )
    return merged_df.unionByName(
        superseded_df.select(*_SESSION_DATE_KEY, "last_slot"), allowMissingColumns=True
    )


def _time_bucket(timestamp_col: str, bucket_size_us: int) -> Column:
    return F.floor(F.unix_micros(timestamp_col) / bucket_size_us)


def _session_bounds() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]


def _entries() -> Column:
    return F.sum("entry_count").alias("entry_count")
