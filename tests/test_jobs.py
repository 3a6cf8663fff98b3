"""End-to-end tests for the monthly jobs: input validation, reruns and interrupted runs."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hourbook import Policy
from hourbook.definitions import load_sql_definition
from hourbook.plans.close import close_month
from hourbook.plans.jobs import Jobs
from hourbook.sources import layouts
from hourbook.sources.uploads import UploadError, read_upload
from tests.support import (
    SimulatedJobFailure,
    make_arrow_table,
    assert_same_rows,
    run_sql,
    sheet_lines,
    stopping_at,
    collect_sorted_tuples,
)

POLICY = Policy(exempt_loggers=("Hana Head",))


def uploads_in(folder):
    layouts_by_role = {
        "export": layouts.EXPORT,
        "master": layouts.MASTER,
        "mentors": layouts.MENTORS,
        "meetings": layouts.MEETINGS,
        "extra_hours": layouts.EXTRA_HOURS,
    }
    return {
        role: f"{folder}/{layout.name}.parquet"
        for role, layout in layouts_by_role.items()
    }


def count_committed_versions(month_tables):
    return [len(list(table.versions())) for table in month_tables]


def assert_month_close_matches(folder, month_tables):
    assert_same_rows(
        month_tables.prepared.read(),
        run_sql(load_sql_definition("prepare_timesheets"), folder),
    )
    assert_same_rows(
        month_tables.audited.read(),
        run_sql(load_sql_definition("prepare_and_audit"), folder),
    )
    audited_cte = (
        f"WITH entry_sheet AS MATERIALIZED ({load_sql_definition('audited_export')})"
    )
    for name in month_tables._fields[2:]:
        expected = run_sql(f"{audited_cte} FROM ({load_sql_definition(name)})", folder)
        assert_same_rows(getattr(month_tables, name).read(), expected)


@pytest.mark.parametrize("role", ["export", "meetings", "extra_hours"])
def test_writes_nothing_when_upload_is_invalid(spark, hostile_dir, tmp_path, role):
    uploads = uploads_in(hostile_dir)
    output = tmp_path / "out"
    for invalid_path, error_pattern in (
        (tmp_path / "absent.csv", "missing"),
        (uploads["mentors"], "lacks"),
    ):
        with pytest.raises(UploadError, match=error_pattern):
            close_month(Jobs(spark), **(uploads | {role: invalid_path}), output=output)
    assert not output.exists()


def test_job_writes_neither_sheet_when_one_input_is_missing(
    spark, hostile_dir, tmp_path
):
    with pytest.raises(UploadError, match="mentors is missing"):
        Jobs(spark).flags(
            f"{hostile_dir}/entry_sheet.parquet", "absent.csv", tmp_path / "out"
        )
    assert not (tmp_path / "out").exists()


def test_rerun_overwrites_sheet_and_uncommitted_output_is_rejected(spark, tmp_path):
    def run_audit(label):
        arrow_table = make_arrow_table(
            layouts.SHEET, sheet_lines({"entry_label": label})
        )
        pq.write_table(arrow_table, tmp_path / f"{label}.parquet")
        return Jobs(spark).audit(tmp_path / f"{label}.parquet", tmp_path / "out")

    with stopping_at("Data"), pytest.raises(SimulatedJobFailure):
        run_audit("stopped")
    for path in ("Data", "Data/v000001"):
        with pytest.raises(UploadError, match="never finished"):
            read_upload(spark, tmp_path / "out" / path, layouts.SHEET)
    run_audit("first")
    assert collect_sorted_tuples(
        run_audit("second").read().select("line_id", "entry_label")
    ) == [(1, "second")]


def test_resumed_month_close_detects_modified_part_file(spark, hostile_dir, tmp_path):
    export_dir = tmp_path / "export"
    export_dir.mkdir()

    def write_part(part_number, hours):
        entry = (
            "Nia",
            "New",
            "essay",
            "2025-06-03",
            "30",
            hours,
            "Billable",
            "Solo Sam",
        )
        part_path = export_dir / f"part-{part_number:05}-{'0' * 36}-c000.parquet"
        pq.write_table(make_arrow_table(layouts.EXPORT, [entry]), part_path)

    def compute_payroll_hours():
        uploads = uploads_in(hostile_dir) | {"export": export_dir}
        month_tables = close_month(
            Jobs(spark, POLICY), **uploads, output=tmp_path / "out"
        )
        return collect_sorted_tuples(
            month_tables.mentor_payroll.read().select("total_hours")
        )

    write_part(0, "0.5")
    write_part(1, "0.5")
    assert compute_payroll_hours() == [(1.0,)]
    write_part(1, "9.5")
    assert compute_payroll_hours() == [(10.0,)]


def test_titles_and_headers_include_policy_limits(spark, hostile_dir, tmp_path):
    jobs = Jobs(
        spark, Policy(hours_per_student=3, daily_hours_limit=7.5, no_show_count_limit=4)
    )
    sheet_path = f"{hostile_dir}/entry_sheet.parquet"
    lookup_paths = list(uploads_in(hostile_dir).values())[1:]
    flag_tables = jobs.flags(sheet_path, lookup_paths[1], tmp_path)
    titles = [Path(table.path).name for table in flag_tables]
    assert titles == ["PT Mentors time > 7.5 hours", "No Show Entries > 4"]
    payroll, _ = jobs.payroll(sheet_path, *lookup_paths, tmp_path)
    assert (
        "Standard Hour / Student (3 hours)"
        in spark.read.parquet(payroll.latest().path).columns
    )
