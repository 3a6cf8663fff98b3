"""Streams converge to the batch result regardless of order, micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hourbook import Policy
from hourbook.sources.arrivals import read_upload_stream
from hourbook.sources.layouts import EXPORT, MEETINGS, MENTORS, SHEET
from hourbook.sources.tables import Table
from hourbook.streaming.entries import audited_lines, distinct_entries, prepared_entries
from hourbook.streaming.meetings import confirmed_sessions, no_show_alerts
from hourbook.streaming.mentors import overlong_days, payroll_totals
from hourbook.streaming.sittings import logging_bursts
from tests.support import (
    make_arrow_table,
    at,
    make_df,
    sheet_lines,
    collect_sorted_tuples,
)

# Definition name -> (job, streaming sources, static inputs, stored tables).
STREAMS = {
    "distinct_entries": (distinct_entries, [EXPORT], [], ["entries"]),
    "prepared_entries": (
        prepared_entries,
        [EXPORT],
        ["master", "mentors"],
        ["prepared"],
    ),
    "audit_timesheets": (
        audited_lines,
        [SHEET],
        ["policy"],
        ["student_totals", "audited"],
    ),
    "overlong_days": (overlong_days, [SHEET], ["mentors", "policy"], ["flagged_days"]),
    "payroll_totals": (payroll_totals, [SHEET], ["master", "policy"], ["totals"]),
    "no_show_alerts": (no_show_alerts, [SHEET], ["policy"], ["absences", "alerts"]),
    "confirmed_sessions": (
        confirmed_sessions,
        [SHEET, MEETINGS],
        [],
        ["arrivals", "confirmed"],
    ),
    "logging_bursts": (logging_bursts, [EXPORT], [], ["activity", "sittings"]),
}


class LandingFolder:
    """A landing folder that is streamed one file per micro-batch."""

    def __init__(self, spark, base_dir, layout):
        self.spark = spark
        self.folder = base_dir / layout.name
        self.layout = layout
        self.folder.mkdir()

    def drop(self, table):
        pq.write_table(table, self.folder / f"{len(os.listdir(self.folder))}.parquet")

    def stream(self):
        return read_upload_stream(self.spark, self.folder, self.layout, max_files=1)

    def after(self, rows):
        self.drop(make_arrow_table(self.layout, rows))
        return self.stream()


def test_earlier_remarks_update_when_student_total_changes(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path, SHEET)

    def ingest_and_get_remarks(line_id, **fields):
        stream_df = landing.after(sheet_lines(fields, first_id=line_id))
        audited_df = audited_lines(
            stream_df, Policy(), str(tmp_path / "out")
        ).catch_up()
        return [
            remark
            for _, remark in collect_sorted_tuples(
                audited_df.select("line_id", "audit_remark")
            )
        ]

    total_remark = "Rectify the total time entered for this student"
    assert ingest_and_get_remarks(1, duration_hours=3.5, audit_remark="ok") == ["ok"]
    assert ingest_and_get_remarks(2, duration_hours=0.5) == [total_remark, total_remark]
    assert ingest_and_get_remarks(3, duration_hours=-0.5) == ["ok", None, None]


def test_negative_hours_retract_overlong_day_flag(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path, SHEET)
    mentors_df = make_df(spark, MENTORS, [("Mia Moss", None, "Part Time")] * 2)

    def ingest_and_get_flagged_totals(hours):
        stream_df = landing.after(
            sheet_lines({"duration_hours": hours, "entry_date": None})
        )
        flagged_df = overlong_days(
            stream_df, mentors_df, Policy(), str(tmp_path / "out")
        ).catch_up()
        return collect_sorted_tuples(flagged_df.select("total_hours"))

    assert [ingest_and_get_flagged_totals(hours) for hours in (9.0, -1.0, 0.5)] == [
        [(9.0,)],
        [],
        [(8.5,)],
    ]


def test_late_entry_merges_two_session_windows(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path, EXPORT)

    def ingest_and_get_bursts(*minute_offsets):
        entries = [
            {
                "logged_by": "Mia",
                "entry_date": str(n),
                "received_at": at(3) + timedelta(minutes=n),
            }
            for n in minute_offsets
        ]
        return collect_sorted_tuples(
            logging_bursts(landing.after(entries), str(tmp_path / "out")).catch_up()
        )

    later_burst = ("Mia", at(3, 13), at(3, 13, 4), 5, 5)
    assert ingest_and_get_bursts(0, 60, 61, 62, 63, 64, 95) == [later_burst]
    assert ingest_and_get_bursts(30) == [("Mia", at(3, 12), at(3, 13, 4), 7, 7)]
    assert ingest_and_get_bursts(31, 94) == [("Mia", at(3, 12), at(3, 13, 35), 10, 10)]

    ingest_and_get_bursts(600)
    activity_table = Table(spark, tmp_path / "out" / "activity")
    assert activity_table.read_version(activity_table.latest()).count() == 1


def test_malformed_csv_fails_stream_with_file_name(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path, EXPORT)
    header = ",".join(field.header for field in EXPORT.fields)
    # The quote in the label field is intentionally unclosed.
    (landing.folder / "spoilt.csv").write_text(
        f'{header}\nAda,Ash,"essay,,30,0.5,,Mia,{at(3)}\n'
    )
    with pytest.raises(StreamingQueryException, match="spoilt.csv: unclosed quote"):
        distinct_entries(landing.stream(), str(tmp_path / "out")).catch_up()


def test_running_stream_ingests_new_csv_files(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path, EXPORT)

    def upload_csv(file_name, received_at):
        header = ",".join(field.header for field in EXPORT.fields)
        (tmp_path / file_name).write_text(
            f"{header}\nAda,Ash,essay,,30,0.5,N/A,Mia,{received_at}\n"
        )
        (tmp_path / file_name).rename(landing.folder / file_name)

    upload_csv("first.csv", at(9).isoformat())
    job = distinct_entries(landing.stream(), str(tmp_path / "out"))
    query = job.start(every="200 milliseconds")
    try:
        query.processAllAvailable()
        upload_csv("second.csv", at(3).isoformat())
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(job.read()) == [
        ("Ada", "Ash", "essay", None, "30", "0.5", None, "Mia", at(3), 2)
    ]
