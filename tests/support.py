"""Helpers for building small test tables and comparing results with their SQL definitions."""

from __future__ import annotations

import itertools
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hourbook.operators.skew import MIN_HOT_ROWS, SAMPLE_FRACTION
from hourbook.sources import layouts
from hourbook.sources.files import HadoopFileSystem
from hourbook.sources.layouts import Layout

TABLES = (
    layouts.EXPORT,
    layouts.SHEET,
    layouts.MASTER,
    layouts.PRIOR_MASTER,
    layouts.MENTORS,
    layouts.MEETINGS,
    layouts.EXTRA_HOURS,
    layouts.CORRECTIONS,
    layouts.EXEMPT_LOGGERS,
)

# Force small test inputs through the code paths for large, skewed tables.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SAMPLE_FRACTION[0]: "1",
    MIN_HOT_ROWS[0]: "3",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def at(
    day: int, hour: int = 12, minute: int = 0, second: int = 0, month: int = 6
) -> datetime:
    return datetime(2025, month, day, hour, minute, second, tzinfo=timezone.utc)


def make_arrow_table(layout: Layout, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order. Missing values are null."""
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in layout.fields]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(layout.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, layout: Layout, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(layout, rows))


def columns(spark: SparkSession, **values: Sequence) -> DataFrame:
    return spark.createDataFrame(pa.table(values))


def sheet_lines(*overrides: Mapping, first_id: int = 1) -> list[dict]:
    """Build sheet lines with sequential IDs by applying each override to valid defaults."""
    defaults = {
        "ps_number": "PS1",
        "student_full_name": "Ada Ash",
        "entry_label": "essay feedback",
        "entry_date": "2025-06-03",
        "duration_minutes": 6,
        "duration_hours": 0.1,
        "billable": "Billable",
        "logged_by": "Mia Moss",
        "regional_manager": "Rae Reed",
        "received_at": at(3),
    }
    return [
        {"line_id": line_id, **defaults, **override}
        for line_id, override in enumerate(overrides, first_id)
    ]


def sheet(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return make_df(spark, layouts.SHEET, sheet_lines(*overrides))


def write_data_folder(folder: Path, rows_by_table: Mapping[str, Iterable]) -> str:
    """Write every table to `folder` as Parquet. Tables not in `rows_by_table` are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for layout in TABLES:
        table = make_arrow_table(layout, rows_by_table.get(layout.name, []))
        pq.write_table(table, folder / f"{layout.name}.parquet")
    return str(folder)


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for layout in TABLES:
            conn.read_parquet(f"{folder}/{layout.name}.parquet").create_view(
                layout.name
            )
        return conn.sql(sql).to_arrow_table()


def collect_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows (including duplicates) match, ignoring row order.

    Floats are compared to 12 significant digits.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    actual_rows = _count_normalized_rows(actual)
    expected_rows = _count_normalized_rows(expected)
    assert (
        actual_rows == expected_rows
    ), f"extra {list(actual_rows - expected_rows)[:3]}, lacking {list(expected_rows - actual_rows)[:3]}"


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of rows its tasks read from files."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of shuffle records its tasks wrote."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(
    table: str, *, after: int = 0, once_stored: bool = False
) -> Iterator[None]:
    """Inject a job failure when committing a version of the table whose path ends with `table`.

    The first `after` commits succeed. The failure occurs once the rows are written: just before
    the commit, or just after it if `once_stored` is true.
    """
    original_create = HadoopFileSystem.create
    commit_counter = itertools.count()

    def create_or_fail(fs: HadoopFileSystem, path: str, content: bytes) -> None:
        should_fail = f"/{table}/v" in path and next(commit_counter) == after
        if once_stored or not should_fail:
            original_create(fs, path, content)
        if should_fail:
            raise SimulatedJobFailure(path)

    with mock.patch.object(HadoopFileSystem, "create", create_or_fail):
        yield


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _count_normalized_rows(table: pa.Table) -> Counter:
    def normalize_value(value):
        return float(f"{value:.12g}") if isinstance(value, float) else value

    return Counter(
        zip(*(map(normalize_value, column.to_pylist()) for column in table.columns))
    )
