"""Tests for persisted tables under repeated, out-of-order and interrupted runs."""

from __future__ import annotations

import os

import pytest

from hourbook.definitions import load_sql_definition
from hourbook.records.corrections import CorrectedSheet
from hourbook.records.deliveries import ExportStore
from hourbook.records.months import MonthlyHours
from hourbook.records.revisions import reaudit
from hourbook.sources.folder import DataFolder
from hourbook.sources.layouts import CORRECTIONS, EXPORT
from hourbook.sources.uploads import UploadError
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    at,
    make_df,
    run_sql,
    sheet,
    stopping_at,
    collect_sorted_tuples,
)


@pytest.fixture
def data(spark, hostile_dir):
    return DataFolder(spark, hostile_dir)


def test_each_batch_is_loaded_exactly_once_in_any_order(spark, data, tmp_path):
    store = ExportStore(spark, tmp_path / "entries")
    last_week_df = data.export.filter(data.export["received_at"] >= at(30, 0))
    assert store.load_by_week(last_week_df) == ["2025-06-30"]
    with stopping_at("entries", after=1), pytest.raises(SimulatedJobFailure):
        store.load_by_week(data.export)
    assert store.deliveries() == {"2025-05-26", "2025-06-30"}

    store = ExportStore(spark, tmp_path / "entries")
    assert store.load_by_week(data.export) == ["2025-06-02", "2025-06-09"]
    assert store.load_by_week(data.export) == []
    assert_same_rows(
        store.summary(),
        run_sql(load_sql_definition("incremental_export_load"), data.folder),
    )
    assert_same_rows(store.read().select(data.export.columns), data.export)
    assert "work_day=2025-06-03" in os.listdir(store.table.latest().path)


def test_partially_loaded_week_is_backfilled(spark, tmp_path):
    def load(*entries):
        rows = [
            {"entry_label": label, "received_at": at(day)} for label, day in entries
        ]
        dated_rows = [
            {**row, "entry_date": f"{row['received_at']:%Y-%m-%d}"} for row in rows
        ]
        return store.load_by_week(make_df(spark, EXPORT, dated_rows))

    def read_labels(days=None):
        return "".join(
            label
            for (label,) in collect_sorted_tuples(
                store.read(days).select("entry_label")
            )
        )

    store = ExportStore(spark, tmp_path / "entries")
    assert read_labels() == ""
    first_half = [("a", 2), ("b", 3)]
    second_half = [("b", 3), ("c", 6)]
    assert load(*first_half) == ["2025-06-02"]
    assert load(*second_half, *first_half, ("d", 9)) == ["2025-06-02", "2025-06-09"]
    assert load(*first_half, *second_half) == load(("a", 2)) == []
    with pytest.raises(UploadError, match="2025-06-02 has lost or changed"):
        load(("edited", 2), ("b", 3), *second_half)
    assert (read_labels(), read_labels([at(3).date(), at(20).date()])) == (
        "abbcd",
        "bb",
    )


def test_correction_batch_writes_only_affected_lines(spark, tmp_path):
    def merge_correction(correction_id, line_id, minutes):
        correction = (correction_id, line_id, False, None, minutes, None, at(9))
        corrected_sheet.merge(make_df(spark, CORRECTIONS, [correction]))
        tables = (corrected_sheet.lines, corrected_sheet.unmatched)
        return [
            collect_sorted_tuples(table.read_version(table.latest()).select("line_id"))
            for table in tables
        ]

    corrected_sheet = CorrectedSheet(spark, tmp_path)
    corrected_sheet.store(sheet(spark, {}, {}))
    assert merge_correction(1, 3, 30) == [[], [(3,)]]
    assert merge_correction(2, 1, 10) == [[(1,)], []]
    corrected_sheet.store(sheet(spark, {}, {}, {}))
    assert merge_correction(3, 2, 20) == [[(1,), (2,), (3,)], []]
    assert collect_sorted_tuples(corrected_sheet.read().select("duration_minutes")) == [
        (10,),
        (20,),
        (30,),
    ]
    assert corrected_sheet.unmatched.read().isEmpty()


def test_rebuild_overwrites_only_requested_month_partitions(spark, tmp_path):
    def rebuild_and_collect(dates, months=None):
        monthly_hours.rebuild(
            sheet(spark, *({"entry_date": day} for day in dates)), months
        )
        return collect_sorted_tuples(
            monthly_hours.read().select("pay_month", "line_count")
        )

    monthly_hours = MonthlyHours(spark, tmp_path)
    dates = ["2025-05-31", "2025-06-01", "tbc"]
    assert rebuild_and_collect(dates) == [(None, 1), ("2025-05", 1), ("2025-06", 1)]
    assert {"pay_month=2025-05", "pay_month=undated"} < set(
        os.listdir(monthly_hours.latest().path)
    )
    assert rebuild_and_collect(dates * 2, ["2025-06"]) == [
        (None, 1),
        ("2025-05", 1),
        ("2025-06", 2),
    ]
    assert rebuild_and_collect(dates[1:] * 3, ["2025-05", "undated"]) == [
        (None, 3),
        ("2025-06", 2),
    ]
    assert rebuild_and_collect(dates * 4, ["2025-06"]) == [(None, 3), ("2025-06", 4)]
    assert len(monthly_hours.superseded()) == 1
    assert rebuild_and_collect(dates[:1]) == [("2025-05", 1)]
    with pytest.raises(ValueError, match="June"):
        rebuild_and_collect(dates, ["June"])


def test_corrections_are_idempotent_and_order_independent(spark, data, tmp_path):
    corrected_sheet = CorrectedSheet(spark, tmp_path)
    corrected_sheet.store(data.sheet.drop("received_at"))
    before = corrected_sheet.read().toArrow()
    with stopping_at("lines"), pytest.raises(SimulatedJobFailure):
        corrected_sheet.merge(data.corrections.filter("correction_id % 3 = 2"))
    assert_same_rows(corrected_sheet.read(), before)

    for batch_filter in ("correction_id % 3 = 1", "correction_id % 3 != 2", "true"):
        corrected_sheet.merge(data.corrections.filter(batch_filter))
    assert_same_rows(
        corrected_sheet.read(),
        run_sql(load_sql_definition("apply_corrections"), data.folder),
    )
    assert corrected_sheet.lines.read_version(corrected_sheet.lines.latest()).isEmpty()
    assert_same_rows(
        corrected_sheet.unmatched.read().select(CORRECTIONS.names),
        data.corrections.filter("line_id >= 5000").distinct(),
    )


def test_correction_updates_remarks_on_other_lines_for_same_student(spark, data):
    lines_df = sheet(
        spark,
        {"duration_hours": 3.5},
        {},
        {"ps_number": "PS2", "entry_label": "timesheet"},
    )
    corrections = [
        (1, 1, True, None, None, None, at(20)),
        (2, 3, False, "MPR", None, None, at(20)),
    ]
    total_time_remark = "Rectify the total time entered for this student"
    assert collect_sorted_tuples(
        reaudit(lines_df, make_df(spark, CORRECTIONS, corrections), data.policy)
    ) == [
        (1, "removed", total_time_remark, None),
        (2, "cleared", total_time_remark, None),
        (3, "added", None, "Reporting needs to be in Admin Profile"),
    ]
    assert reaudit(lines_df, make_df(spark, CORRECTIONS, []), data.policy).isEmpty()
