"""End-to-end tests that chain CLI commands as an operator would."""

from __future__ import annotations

import pytest

from hourbook.cli import main
from hourbook.definitions import load_sql_definition
from hourbook.records.deliveries import ExportStore
from hourbook.records.months import MonthlyHours
from hourbook.sources import layouts
from hourbook.sources.uploads import read_upload
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    run_sql,
    stopping_at,
    collect_sorted_tuples,
)

OPTION_TO_TABLE = {
    "export": "timesheet_export",
    "sheet": "entry_sheet",
    "master": "student_master",
    "mentors": "mentors",
    "meetings": "meeting_reports",
    "extra-hours": "extra_hours",
    "corrections": "entry_corrections",
    "exempt": "exempt_loggers",
}


@pytest.fixture
def run(spark, hostile_dir, tmp_path, capsys):
    """Provide a function that runs a command on the named test uploads and returns the printed paths."""

    def run_command(command: str, uploads: str = "", **options) -> list[str]:
        paths = {
            name: f"{hostile_dir}/{OPTION_TO_TABLE[name]}.parquet"
            for name in uploads.split()
        }
        options = {"output": tmp_path / command.split()[0], **paths, **options}
        flags = [f"--{name}={value}" for name, value in options.items()]
        assert main([*command.split(), *flags]) == 0
        return capsys.readouterr().out.splitlines()

    return run_command


def test_stateful_commands_update_tables(spark, run, hostile_dir, tmp_path):
    accepted_path, _ = run("validate", "export")
    run("load", export=accepted_path, delivery="first")
    assert ExportStore(spark, tmp_path / "load").deliveries() == {"first"}

    run("backfill", "sheet", months="2025-05")
    months_df = (
        MonthlyHours(spark, tmp_path / "backfill").read().select("pay_month").distinct()
    )
    assert collect_sorted_tuples(months_df) == [("2025-05",)]

    corrected_path, _ = run("correct", "sheet corrections")
    expected = run_sql(load_sql_definition("apply_corrections"), hostile_dir)
    expected = expected.drop_columns("correction_count")
    assert_same_rows(read_upload(spark, corrected_path, layouts.SHEET), expected)

    register_path, _ = run("register", "master")
    assert collect_sorted_tuples(
        spark.read.parquet(register_path).select("outcome").distinct()
    ) == [("inserted",)]


def test_query_and_stream_commands_write_results(spark, run, hostile_dir):
    commands = {
        "query late_logging": "late_logging",
        "stream no-shows": "no_show_alerts",
    }
    for command, query_name in commands.items():
        [result_path] = run(command, data=hostile_dir)
        assert_same_rows(
            spark.read.parquet(result_path),
            run_sql(load_sql_definition(query_name), hostile_dir),
        )


def test_propose_uses_model_saved_by_train(spark, run, tmp_path):
    run("train duration", "sheet")
    [result_path] = run("propose duration", "sheet", model=tmp_path / "train")
    proposals_df = spark.read.parquet(result_path)
    assert (
        proposals_df.count()
        == proposals_df.filter("expected_minutes BETWEEN 1 AND 720").count()
        > 0
    )


def test_missing_upload_exits_with_error_message(spark, tmp_path, capsys):
    assert (
        main(["audit", f"--sheet={tmp_path}/absent.csv", f"--output={tmp_path}/out"])
        == 1
    )
    assert "entry_sheet is missing" in capsys.readouterr().err


def test_publish_is_atomic_and_current_returns_latest_sheet(
    spark, run, hostile_dir, tmp_path
):
    def read_current_sheet():
        [path] = run("current", output=tmp_path / "publish")
        return read_upload(spark, path, layouts.SHEET)

    assert main(["current", f"--output={tmp_path}/publish"]) == 1
    run("publish", "sheet exempt", format="csv")
    with stopping_at("Final Output"), pytest.raises(SimulatedJobFailure):
        run("publish", "sheet exempt corrections")
    assert_same_rows(
        read_current_sheet(),
        run_sql(load_sql_definition("audit_timesheets"), hostile_dir),
    )
    run("publish", "sheet exempt corrections")
    assert_same_rows(
        read_current_sheet(),
        run_sql(load_sql_definition("publish_final_sheet"), hostile_dir),
    )


def test_intake_rejects_entire_upload_and_reports_each_malformed_file(
    spark, run, tmp_path
):
    header = ",".join(layouts.EXPORT_COLUMNS) + "\n"
    valid_csv = header + 'Ada,Ash,"a, b",NA,30,0.5,,Mia\n'
    # All files except the first two are deliberately malformed.
    files = {
        "mon 1%/a.csv": valid_csv,
        "tue/a.csv": valid_csv,
        "tue/b.csv": valid_csv + 'Bo,"Birch',
        "tue/late/c.csv": valid_csv + "1,2,3,4,5,6,7,8,9",
        "wed.csv": "",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(content)

    entries_df, errors_df, outcomes_df = map(
        spark.read.parquet, run(f"intake --uploads={tmp_path}/in")
    )
    stored_df = entries_df.select("upload", "entry_label", "entry_date")
    assert collect_sorted_tuples(stored_df) == [("mon 1%", "a, b", None)]
    assert [
        (file.partition("/in/")[2], error)
        for _, file, error, _ in collect_sorted_tuples(errors_df)
    ] == [
        ("tue/b.csv", "unclosed_quote"),
        ("tue/late/c.csv", "surplus_field"),
        ("wed.csv", "missing_column"),
    ]
    assert [row[1] for row in collect_sorted_tuples(outcomes_df)] == [
        "accepted",
        "unclosed_quote",
        "missing_column",
    ]
