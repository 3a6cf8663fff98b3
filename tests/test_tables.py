"""Test versioned tables and scratch storage, including reads after committed and aborted writes."""

from __future__ import annotations

from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hourbook.operators.narrowing import build_key_filter
from hourbook.sources.files import HadoopFileSystem
from hourbook.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    IterationCheckpointer,
    new_scratch_folder,
    scratch_scope,
    materialize,
    materialize_with_cleanup,
)
from hourbook.sources.tables import BatchLog, KeyedTable, Table
from tests.support import (
    SimulatedJobFailure,
    columns,
    stopping_at,
    collect_sorted_tuples,
)


def test_new_version_supersedes_previous_without_deleting_it(spark, tmp_path):
    table = Table(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    first_version = table.write(columns(spark, n=[1, 2]))
    table.write(columns(spark, n=[3]))
    assert collect_sorted_tuples(Table(spark, tmp_path).read()) == [(3,)]
    assert table.superseded() == [first_version.path]
    assert collect_sorted_tuples(table.read_version(first_version)) == [(1,), (2,)]


def test_failed_and_interrupted_writes_preserve_previous_version(spark, tmp_path):
    table = Table(spark, tmp_path / "table")
    table.write(columns(spark, n=[1]))
    with pytest.raises(PySparkException):
        table.write(spark.range(8).selectExpr("8 DIV (7 - id) AS n"))
    with stopping_at("table"), pytest.raises(SimulatedJobFailure):
        table.write(columns(spark, n=[2]))
    assert collect_sorted_tuples(table.read()) == [(1,)]
    table.write(columns(spark, n=[3]))
    assert collect_sorted_tuples(table.read()) == [(3,)]
    assert len(table.superseded()) == 3


def test_batch_log_reads_all_committed_versions(spark, tmp_path):
    log = BatchLog(spark, tmp_path / "log")
    log.write(columns(spark, n=[1]))
    with stopping_at("log"), pytest.raises(SimulatedJobFailure):
        log.write(columns(spark, n=[2]))
    log.write(columns(spark, n=[1, 3]))
    assert collect_sorted_tuples(log.read()) == [(1,), (1,), (3,)]


def test_upserts_update_and_delete_keys_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], max_upserts=3)
    expected = {}
    for changes in (
        {"a": 1, "b": 1, None: 1, "gone": 0},
        {"a": 2, None: 2},
        {"a": 0, "c": 3},
        {"a": 4, "b": 0},
        {None: 0, "d": 5},
    ):
        changes_df = columns(spark, key=list(changes), n=list(changes.values()))
        table.upsert(changes_df, remove=F.col("n") == 0)
        expected = {key: n for key, n in (expected | changes).items() if n}
        assert sorted(collect_sorted_tuples(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
        assert len(table.live_versions()) <= 3


def test_small_upserts_have_bounded_write_amplification(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], sorted_by="key")
    table.upsert(columns(spark, key=range(-1_000, 0), n=[1] * 1_000).coalesce(1))
    for batch in range(45):
        keys = [-1 - batch, *range(10 * batch, 10 * batch + 10)]
        changes_df = columns(spark, key=keys, n=[0, *[1] * 10]).coalesce(1)
        table.upsert(changes_df, remove=F.col("n") == 0)
        assert len(table.live_versions()) <= 16

    assert collect_sorted_tuples(table.read().select("key")) == list(
        zip([*range(-1_000, -45), *range(450)])
    )
    assert table.live_versions()[-1].number == 1
    rows_written = sum(
        pq.read_metadata(part).num_rows for part in tmp_path.rglob("*.parquet")
    )
    assert rows_written <= 1_000 + 2 * 45 * 11


@pytest.mark.parametrize(
    ("keys", "pushed"), [(3, "In(key"), (300, "LessThanOrEqual(key,598)")]
)
def test_key_filter_is_pushed_down_to_scan(spark, tmp_path, capsys, keys, pushed):
    table = KeyedTable(spark, tmp_path, ["key"])
    table.upsert(columns(spark, key=range(1_000), n=[1] * 1_000))
    table.upsert(columns(spark, key=[2, 3], n=[2, 2]))
    lookup_keys = range(0, 2 * keys, 2)
    result_df = table.read(build_key_filter(columns(spark, key=lookup_keys)))
    assert collect_sorted_tuples(result_df) == [
        (key, 1 + (key == 2)) for key in lookup_keys
    ]
    result_df.explain("formatted")
    assert pushed in capsys.readouterr().out


def test_cleanup_keeps_only_latest_checkpoint_and_final_result(spark):
    checkpointer = IterationCheckpointer(spark.range(1), "counting")
    first_checkpoint_files = checkpointer.advance(
        lambda df: df.selectExpr("id + 1 AS id")
    ).inputFiles()
    checkpointer.advance(lambda df: df.selectExpr("id + 1 AS id"))
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(checkpointer.state, "on-the-way"))
        return intermediate_dfs[0]

    result_df = materialize_with_cleanup(spark, compute, "result")
    assert not any(
        map(
            HadoopFileSystem(spark).exists,
            first_checkpoint_files + intermediate_dfs[0].inputFiles(),
        )
    )
    assert (
        collect_sorted_tuples(result_df)
        == collect_sorted_tuples(checkpointer.state)
        == [(2,)]
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(1), "kept")
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(2), "passing")
        assert scoped_df.count() == 2
    assert not any(map(HadoopFileSystem(spark).exists, scoped_df.inputFiles()))
    assert outer_df.count() == 1


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = mock.Mock(conf={})
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_folder(mock_spark, "sheets")
    mock_spark.conf[CHECKPOINT_DIR_KEY] = "hdfs:///shared/"
    assert new_scratch_folder(mock_spark, "sheets").startswith(
        "hdfs:///shared/hourbook-sheets-"
    )
