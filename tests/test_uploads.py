"""Test upload ingestion: file formats, headers, type casting and validation errors."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import random
from datetime import date
from itertools import cycle
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hourbook import Policy
from hourbook.session import overridden
from hourbook.sheets.audit import audit, filter_auditable_lines
from hourbook.sheets.preparation import prepare
from hourbook.sources.arrivals import read_upload_stream
from hourbook.sources.files import HadoopFileSystem
from hourbook.sources.folder import DataFolder
from hourbook.sources.layouts import (
    EXPORT,
    EXTRA_HOURS,
    MASTER,
    MEETINGS,
    MENTORS,
    SHEET,
)
from hourbook.sources.sheets import Sheet
from hourbook.sources.tables import AppendTable, KeyedTable
from hourbook.sources.uploads import UploadError, read_upload
from hourbook.wording import MISSING_MARKERS
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    data_dir,
    make_df,
    count_input_rows,
    sheet_lines,
    collect_sorted_tuples,
)

HEADERS = ["Mentor", "Regional Manager", "Mentor Status"]


def generate_edge_case_rows():
    """Generate synthetic rows with characters that CSV readers and writers often mishandle."""
    rng = random.Random(0)
    tokens = [
        *'a0 ,"\\\n\r\t#é👍\0',
        "\r\n",
        '""',
        "NA",
        "\N{NO-BREAK SPACE}",
        "\ufeff",
    ]
    values = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3_000)]
    values += ["007", " NA", None, "x" * 200_000, None, None, None, None, None]
    return list(zip(values[0::3], values[1::3], values[2::3]))


def replace_null_markers(rows):
    cleaned_rows = [
        [None if value in MISSING_MARKERS else value for value in row] for row in rows
    ]
    return make_arrow_table(MENTORS, cleaned_rows)


def write_csv(path, rows, **dialect):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, **dialect).writerows(rows)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_sheet_round_trip_is_lossless(spark, tmp_path, file_format):
    rows = generate_edge_case_rows()
    sheet = Sheet(spark, tmp_path / "sheet", MENTORS)
    sheet.write(make_df(spark, MENTORS, rows), file_format=file_format)
    assert_same_rows(sheet.read(), make_arrow_table(MENTORS, rows))
    assert_same_rows(
        read_upload(spark, sheet.path, MENTORS), replace_null_markers(rows)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_csv_from_external_writers(spark, tmp_path, line_end):
    rows = generate_edge_case_rows()
    write_csv(tmp_path / "staff.csv", [HEADERS, *rows], lineterminator=line_end)
    assert_same_rows(
        read_upload(spark, tmp_path / "staff.csv", MENTORS), replace_null_markers(rows)
    )


def test_reads_folder_with_mixed_formats_column_orders_and_extra_columns(
    spark, tmp_path
):
    upload_dir = tmp_path / "June [final] 100%"
    (upload_dir / "late").mkdir(parents=True)
    write_csv(
        upload_dir / "a {1}.CSV", [["\ufeffMentor", *HEADERS[1:]], ["a", "b", "c"]]
    )
    write_csv(
        upload_dir / "b.csv",
        [
            ["", "No. of x", *reversed(HEADERS), "Mentor", ""],
            ["0", "1", "f", "e", "d", "2", "3"],
        ],
    )
    snake_case_csv = b"mentor,regional_manager,mentor_status\ng,,NA"
    (upload_dir / "c.csv.gz").write_bytes(gzip.compress(snake_case_csv))
    late_table = pa.table([["h"], [None], ["i"], [[1]]], [*HEADERS, "x"])
    pq.write_table(late_table, upload_dir / "late" / "d.parquet")
    (upload_dir / "_SUCCESS").touch()
    assert collect_sorted_tuples(read_upload(spark, upload_dir, MENTORS)) == [
        ("a", "b", "c"),
        ("d", "e", "f"),
        ("g", None, None),
        ("h", None, "i"),
    ]


def test_values_are_cast_to_schema_types(spark, tmp_path):
    layout = SHEET.only("ps_number", "entry_date", "duration_minutes", "duration_hours")
    csv_rows = [["007", "", "45.0", "0.75h"], ["1", "x", "", "N/A"]]
    write_csv(tmp_path / "a.csv", [layout.names, *csv_rows])
    parquet_columns = [[1234.0, 1.5], [date(2025, 6, 3), None], [30.0, None], [1, None]]
    pq.write_table(pa.table(parquet_columns, layout.names), tmp_path / "b.parquet")
    assert collect_sorted_tuples(read_upload(spark, tmp_path, layout)) == [
        ("007", None, 45, 0.75),
        ("1", "x", None, None),
        ("1.5", None, None, None),
        ("1234", "2025-06-03", 30, 1.0),
    ]


def test_ingestion_columns_are_read_only_if_all_files_have_them(spark, tmp_path):
    pq.write_table(
        make_arrow_table(MEETINGS, [{"received_at": at(3)}]), tmp_path / "a.parquet"
    )
    assert collect_sorted_tuples(
        read_upload(spark, tmp_path, MEETINGS).select("received_at")
    ) == [(at(3),)]
    write_csv(tmp_path / "b.csv", [MEETINGS.without("received_at").names])
    assert "received_at" not in read_upload(spark, tmp_path, MEETINGS).columns
    with pytest.raises(UploadError, match="Received at"):
        read_upload(spark, tmp_path, MEETINGS.stamped())


@pytest.mark.parametrize("suffix", ["csv", "parquet"])
def test_missing_column_error_includes_file_name(spark, tmp_path, suffix):
    pq.write_table(make_arrow_table(MENTORS, [("a", "b", "c")]), tmp_path / "a.parquet")
    if suffix == "csv":
        write_csv(tmp_path / "b.csv", [HEADERS[:2]])
    else:
        pq.write_table(pa.table([["d"], ["e"]], HEADERS[:2]), tmp_path / "b.parquet")
    with pytest.raises(UploadError, match=rf'"Mentor Status".*b\.{suffix}'):
        read_upload(spark, tmp_path, MENTORS)


@pytest.mark.parametrize(
    ("name", "complaint"),
    [
        (None, "has no files"),
        ("a.txt", "is none of"),
        ("a.parquet", "not a whole"),
        ("a.csv", "lacks"),
    ],
)
def test_rejects_unreadable_uploads(spark, tmp_path, name, complaint):
    if name:
        (tmp_path / name).touch()
    with pytest.raises(UploadError, match=complaint):
        read_upload(spark, tmp_path, MENTORS)


def test_rejects_tables_spanning_multiple_versions(spark, tmp_path):
    df = make_df(spark, MENTORS, [("a",)])
    keyed_table = KeyedTable(spark, tmp_path / "keyed", ["mentor"])
    append_table = AppendTable(spark, tmp_path / "appended")
    for _ in range(2):
        keyed_table.upsert(df)
        append_table.write(df)
    for table in (keyed_table, append_table):
        with pytest.raises(UploadError, match="several versions"):
            read_upload(spark, table.path, MENTORS)


def test_stream_rejects_missing_path_and_missing_columns(spark, tmp_path):
    with pytest.raises(UploadError, match="missing"):
        read_upload_stream(spark, tmp_path / "nowhere", MENTORS)
    assert read_upload_stream(spark, tmp_path, MENTORS).columns == MENTORS.names
    pq.write_table(make_arrow_table(MENTORS.only("mentor"), []), tmp_path / "a.parquet")
    with pytest.raises(UploadError, match="Regional Manager"):
        read_upload_stream(spark, tmp_path, MENTORS)


def test_data_folder_finds_tables_and_policy(spark, tmp_path):
    write_csv(tmp_path / "extra_hours.csv", [EXTRA_HOURS.names, ["Mia", "1.5"]])
    write_csv(tmp_path / "exempt_loggers.csv", [["logger"], ["Zed"], ["NA"]])
    (tmp_path / "policy.toml").write_text(
        'exempt_loggers = ["Abe"]\nhours_per_student = 3'
    )
    data = DataFolder(spark, tmp_path)
    assert collect_sorted_tuples(data.extra_hours) == [("Mia", 1.5)]
    assert (data.policy.exempt_loggers, data.policy.hours_per_student) == (
        ("Abe", "Zed"),
        3,
    )
    with pytest.raises(UploadError, match="student_master is missing"):
        data.read(MASTER)


def test_supports_large_exempt_logger_list(spark, tmp_path):
    names = [f"Person {number}" for number in range(1_500)]
    write_csv(tmp_path / "exempt_loggers.csv", [["logger"], *zip(names)])
    lines = sheet_lines(
        *({"logged_by": name, "entry_label": "timesheet"} for name in [*names, "X"])
    )
    assert (
        filter_auditable_lines(
            make_df(spark, SHEET, lines), DataFolder(spark, tmp_path).policy
        ).count()
        == 1_500
    )


@pytest.fixture(params=["whole files", "split files"])
def any_splits(request, spark):
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.maxPartitionNum": "8",
    }
    with overridden(spark, small_split_conf if request.param == "split files" else {}):
        yield


def to_csv_bytes(rows, line_ends):
    buffer = io.StringIO()
    for row, line_end in zip(rows, line_ends):
        csv.writer(buffer, lineterminator=line_end).writerow(row)
    return buffer.getvalue().encode()


@pytest.mark.parametrize(
    "line_ends",
    [["\r\n", "\n"], ["\r\n", *["\n"] * 2_000], [*["\n"] * 500, *["\r\n"] * 500]],
)
def test_reads_mixed_line_endings_and_multiline_header(
    spark, tmp_path, any_splits, line_ends
):
    rows = [
        *generate_edge_case_rows(),
        ("a cell of many lines\n" * 200, '"\n' * 900, None),
    ]
    records = [["Note\nto staff", *HEADERS], *([None, *row] for row in rows)]
    path = tmp_path / "50% of staff + more.csv"
    path.write_bytes(b"\xef\xbb\xbf" + to_csv_bytes(records, cycle(line_ends)))
    assert_same_rows(read_upload(spark, path, MENTORS), replace_null_markers(rows))


def test_reads_long_header_blank_lines_and_quotes_in_unquoted_fields(spark, tmp_path):
    header = ",".join(["x" * 100_000, *HEADERS])
    (tmp_path / "a.csv").write_text(f'\n{header}\r0,a 5" disk,b"",c\n\n\r\n0,d,e,f')
    expected = [('a 5" disk', 'b""', "c"), ("d", "e", "f")]
    assert collect_sorted_tuples(read_upload(spark, tmp_path, MENTORS)) == expected


# Intentionally malformed records, each paired with its expected error message.
@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        (b'a,"b,c', "unclosed quote"),
        (b'a,b,"c', "unclosed quote"),
        (b'a,"b,c\nd,"e",f', "stray quote"),
        (b"a,b,c,d", "surplus field"),
        (b"a,b\nb,c", "missing field"),
        (b"a,b,\xe9", "not utf8"),
    ],
)
def test_malformed_record_error_includes_file_name(
    spark, tmp_path, any_splits, record, complaint
):
    header = ",".join(HEADERS).encode()
    valid_records = [b"a,b,c"] * 300
    (tmp_path / "fine.csv").write_bytes(b"\n".join([header, *valid_records]))
    (tmp_path / "spoilt.csv").write_bytes(
        b"\n".join([header, *valid_records, record, *valid_records])
    )
    with pytest.raises(UploadError, match=f"spoilt.csv: {complaint}"):
        read_upload(spark, tmp_path, MENTORS.only("mentor"))


@pytest.mark.parametrize("suffix", ["csv", "parquet"])
@pytest.mark.parametrize("parts", [3, 40])
def test_validates_schema_of_every_part_file(spark, tmp_path, suffix, parts):
    def write_part(index, headers):
        path = tmp_path / f"part-{index:05}-{'0' * 36}-c000.{suffix}"
        if suffix == "csv":
            write_csv(path, [headers, headers])
        else:
            pq.write_table(pa.table([[name] for name in headers], headers), path)

    for index in range(parts):
        write_part(index, HEADERS[:: -1 if index == 1 else 1])
    with mock.patch.object(
        HadoopFileSystem,
        "read_from",
        autospec=True,
        side_effect=HadoopFileSystem.read_from,
    ) as read_spy:
        assert (
            collect_sorted_tuples(read_upload(spark, tmp_path, MENTORS))
            == [tuple(HEADERS)] * parts
        )
    assert read_spy.call_count <= 6

    write_part(2, HEADERS[::2])
    with pytest.raises(UploadError, match='"Regional Manager".*part-00002'):
        read_upload(spark, tmp_path, MENTORS)


@pytest.mark.parametrize("layout", [EXPORT, SHEET], ids=["prepare", "audit"])
def test_large_csv_is_parsed_once_in_parallel(spark, tmp_path, layout):
    data = DataFolder(spark, data_dir("sf0.01"))
    table = data.read(layout).toArrow()
    write_csv(tmp_path / "month.csv", [layout.names, *zip(*table.to_pydict().values())])
    lookup_dfs = (data.master, data.mentors)
    conf = {
        "spark.sql.files.maxPartitionBytes": "256k",
        "spark.sql.autoBroadcastJoinThreshold": "1m",
    }
    with overridden(spark, conf):
        upload_df = read_upload(spark, tmp_path / "month.csv", layout)
        result_df = (
            audit(upload_df, Policy())
            if layout is SHEET
            else prepare(upload_df, *lookup_dfs)
        )
        assert result_df.select(F.spark_partition_id()).distinct().count() > 4
    assert len(upload_df.inputFiles()) > 4
    assert not any(path.endswith(".csv") for path in result_df.inputFiles())
    assert_same_rows(upload_df, table)


@pytest.mark.parametrize("cell_lines", [1, 300])
def test_file_is_reread_only_when_field_crosses_split_boundary(
    spark, tmp_path, cell_lines
):
    plain_rows = [(f"mentor {number}", "a, b", None) for number in range(60_000)]
    multiline_rows = [(("x" * 2_000 + "\n") * cell_lines, "long", "cell")]
    write_csv(tmp_path / "plain.csv", [HEADERS, *plain_rows])
    write_csv(tmp_path / "long.csv", [HEADERS, *multiline_rows])
    result_dfs = []
    # Small Parquet pages limit how many parsed records are scanned to find the metadata among them.
    conf = {
        "spark.sql.files.openCostInBytes": "200k",
        "parquet.page.row.count.limit": "100",
    }
    with overridden(spark, {**conf, "spark.sql.files.minPartitionNum": "8"}):
        rows_read = count_input_rows(
            spark, lambda: result_dfs.append(read_upload(spark, tmp_path, MENTORS))
        )
    assert len(plain_rows) < rows_read < 1.2 * len(plain_rows)
    assert_same_rows(result_dfs[0], replace_null_markers(plain_rows + multiline_rows))


@pytest.mark.parametrize("name", ["a.csv", "a.csv.bz2"])
@pytest.mark.parametrize("note_length", [4, 20_000])
def test_multiline_field_is_not_parsed_as_separate_records(
    spark, tmp_path, name, note_length
):
    # Synthetic field that spans several input splits and whose lines look like valid records.
    multiline_value = "".join(f"{number},a,b,c\n" for number in range(30_000))
    rows = [(None, "", "NA"), ("a", "b", "c")] * 3_000
    rows = [*rows, (multiline_value, "long", "cell"), *rows]
    records = [["n" * note_length, *HEADERS], *([None, *row] for row in rows)]
    content = to_csv_bytes(records, cycle(["\n"]))
    (tmp_path / name).write_bytes(
        bz2.compress(content, 1) if name.endswith("bz2") else content
    )
    conf = {
        "spark.sql.files.maxPartitionBytes": "8k",
        "spark.sql.files.maxPartitionNum": "8",
    }
    with overridden(spark, conf):
        result_df = read_upload(spark, tmp_path, MENTORS)
    assert_same_rows(result_df, replace_null_markers(rows))


@pytest.fixture(params=["handed over", "read in chunks"])
def streamed(request, spark, tmp_path):
    """Streams some files. To be read in chunks they must be too large for Spark to hand over."""
    size_limit_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.sources.binaryFile.maxLength",
    )
    landing_dir = tmp_path / "June [late] 100%"
    landing_dir.mkdir()

    def stream_files(contents_by_name):
        for name, content in contents_by_name.items():
            (landing_dir / name).write_bytes(content)
        writer = read_upload_stream(spark, landing_dir, MENTORS).writeStream.trigger(
            availableNow=True
        )
        writer.start(
            f"{tmp_path}/rows", checkpointLocation=f"{tmp_path}/state"
        ).awaitTermination()
        return spark.read.parquet(f"{tmp_path}/rows")

    with overridden(
        spark,
        {} if request.param == "handed over" else dict.fromkeys(size_limit_keys, "700"),
    ):
        yield stream_files


def test_stream_reads_plain_and_compressed_files_losslessly(streamed):
    rows = [
        *generate_edge_case_rows(),
        ("a cell longer than a chunk\n" * 50_000, None, "last"),
    ]
    content = (
        b"\xef\xbb\xbf" + to_csv_bytes([HEADERS, *rows], cycle(["\r\n", "\n"])).rstrip()
    )
    compressed_files = {
        "b.csv.gz": gzip.compress(content),
        "c.csv.bz2": bz2.compress(content),
    }
    result_df = streamed(
        {
            "50% + more.csv": content,
            "d.csv": ",".join(HEADERS).encode(),
            **compressed_files,
        }
    )
    assert_same_rows(result_df, replace_null_markers(rows * 3))


def test_stream_error_includes_name_of_malformed_file(streamed):
    # The last record is intentionally malformed.
    records = [",".join(HEADERS).encode(), *[b"a,b,c"] * 300, b'a,b,"c']
    with pytest.raises(StreamingQueryException, match="spoilt.csv: unclosed quote"):
        streamed({"spoilt.csv": b"\n".join(records)})


@pytest.mark.parametrize("blank_lines", [0, 2000])
def test_stream_splits_large_csv_across_tasks(spark, tmp_path, blank_lines):
    # Synthetic field that spans several input splits and whose lines look like valid records.
    rows = [
        *generate_edge_case_rows(),
        ("a,b,c\n" * 500, "long", "cell"),
        *generate_edge_case_rows(),
    ]
    content = to_csv_bytes([HEADERS, *rows], cycle(["\r\n", "\n"]))
    (tmp_path / "month.csv").write_bytes(b"\n" * blank_lines + content)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        stream_df = read_upload_stream(spark, tmp_path / "month.csv", MENTORS)
        writer = stream_df.withColumn("task", F.spark_partition_id()).writeStream
        writer = writer.trigger(availableNow=True).option(
            "checkpointLocation", f"{tmp_path}/state"
        )
        writer.start(f"{tmp_path}/rows").awaitTermination()
    result_df = spark.read.parquet(f"{tmp_path}/rows")
    assert_same_rows(result_df.drop("task"), replace_null_markers(rows))
    assert max(
        count for _, count in result_df.groupBy("task").count().collect()
    ) < 0.7 * len(rows)
