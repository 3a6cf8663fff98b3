"""Tests for CSV upload ingestion: rows scanned and handling of malformed or empty files."""

from __future__ import annotations

from hourbook.records.intake import Intake
from hourbook.session import overridden
from hourbook.sources.layouts import EXPORT_COLUMNS
from tests.support import count_input_rows, collect_sorted_tuples

HEADER = ",".join(EXPORT_COLUMNS) + "\n"


def write_uploads(folder, contents):
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_text(content)
    return folder


def test_reusing_validation_errors_does_not_rescan_records(spark, tmp_path):
    valid_csv = HEADER + "".join(
        f"Ada,Ash,essay {i},,30,0.5,,Mia\n" for i in range(20_000)
    )
    # Synthetic data; the last two files are intentionally malformed.
    contents = {
        "a.csv": valid_csv,
        "b.csv": HEADER + "1,2,3,4,5,6,7,8,9",
        "c.csv": "billable\nyes",
    }
    uploads = write_uploads(tmp_path / "in", contents)
    intake = Intake(spark, tmp_path / "out")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        rows_read = count_input_rows(spark, lambda: intake.take_in(uploads))
    # Up to three scans: parse the records, aggregate the interleaved notes, and write the records.
    assert 40_000 <= rows_read < 61_000
    assert collect_sorted_tuples(
        intake.summary().select("upload", "outcome", "row_count")
    ) == [
        ("a.csv", "accepted", 20_000),
        ("b.csv", "surplus_field", 0),
        ("c.csv", "missing_column", 0),
    ]


def test_handles_blank_files_null_cells_and_duplicate_rows(spark, tmp_path, any_size):
    # Synthetic data; the last three files are intentionally malformed.
    contents = {
        "a.csv": HEADER + ",,,,,,,\nNA,,,,,,,Mia\n" * 2,
        "b.csv": HEADER,
        "c.csv": "billable\nyes",
        "d.csv": "\n\r\n",
        "e.csv": "",
    }
    intake = Intake(spark, tmp_path / "out")
    intake.take_in(write_uploads(tmp_path / "in", contents))
    assert collect_sorted_tuples(intake.summary()) == [
        ("a.csv", "accepted", 4, 1, 6),
        ("b.csv", "accepted", 0, 0, 0),
        *((f"{name}.csv", "missing_column", 0, 0, 0) for name in "cde"),
    ]
    assert collect_sorted_tuples(intake.faults.read().select("upload")) == [
        ("c.csv",),
        ("d.csv",),
        ("e.csv",),
    ]


def test_empty_upload_folder_produces_empty_tables(spark, tmp_path):
    intake = Intake(spark, tmp_path / "out")
    intake.take_in(write_uploads(tmp_path / "in", {}))
    assert (
        collect_sorted_tuples(intake.summary())
        == collect_sorted_tuples(intake.faults.read())
        == []
    )
