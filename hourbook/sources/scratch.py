"""Scratch storage under the shared directory configured by `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hourbook.session import is_local
from hourbook.sources.files import HadoopFileSystem, join_path, literal_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return join_path(_get_checkpoint_dir(spark), f"hourbook-{label}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    """
    return _write_and_reload(df, _new_scoped_folder(df.sparkSession, label))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `compute()`, then delete the intermediate data it materialized."""
    folder = _new_scoped_folder(spark, label)
    with scratch_scope(spark):
        return _write_and_reload(compute(), folder)


class IterationCheckpointer:
    """Checkpoints each iteration's state, then deletes the previous checkpoint."""

    def __init__(self, start: DataFrame, label: str):
        self.state = start
        self._purpose = label
        self._folder: str | None = None

    def advance(self, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Checkpoint `step(state)` as the new state and return it."""
        spark = self.state.sparkSession
        previous_folder, self._folder = self._folder, _new_scoped_folder(
            spark, self._purpose
        )
        with scratch_scope(spark):
            self.state = _write_and_reload(step(self.state), self._folder)
        if previous_folder:
            HadoopFileSystem(spark).remove(previous_folder)
        return self.state


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this scope on exit. Results must be saved elsewhere first."""
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            HadoopFileSystem(spark).remove(folder)


def _new_scoped_folder(spark: SparkSession, label: str) -> str:
    folder = new_scratch_folder(spark, label)
    if (folders := _scoped_folders.get()) is not None:
        folders.append(folder)
    return folder


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(folder))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hourbook-"))
    return sc.getCheckpointDir()
