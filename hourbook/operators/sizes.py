"""Partitioning and materialization helpers based on the Spark optimizer's size estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from hourbook.sources.scratch import materialize

# Repartitioning pays off once each task gets about this much compressed input.
_MIN_TASK_BYTES = 512 * 1024
# A shuffle must increase parallelism by at least this factor.
_MIN_SPEED_UP = 3
# Spark can split a Parquet file only between row groups, which writers cap at this size.
_ROW_GROUP_BYTES = 128 * 1024**2
# Sorting this much compressed input with narrow rows takes tens of MB.
_SORTED_TASK_BYTES = 4 * 1024**2
# Cap the task count, as Spark assumes the maximum size for inputs without statistics.
_MAX_TASKS = 1_000_000


def is_small(df: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold` and so fit any task."""
    return _estimated_bytes(df) <= _broadcast_threshold_bytes(df)


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` so that it is cheap to reuse, unless it is small."""
    return df if is_small(df) else materialize(df, label)


def repartition_for_cores(
    df: DataFrame, partition_cols: Sequence[str] = ("logged_by", "entry_label")
) -> DataFrame:
    """Repartition an input with too few partitions for the cores, before expensive per-row work.

    Uses hash partitioning on `partition_cols`, which unlike round-robin needs no sort.
    An input that already has enough partitions is not shuffled, regardless of its size.
    """
    num_partitions = min(_estimated_bytes(df) // _MIN_TASK_BYTES, core_count(df))
    if (
        num_partitions < _MIN_SPEED_UP
        or num_partitions < _MIN_SPEED_UP * _input_partition_count(df)
    ):
        return df
    return df.repartition(num_partitions, *partition_cols)


def repartition_for_expansion(
    df: DataFrame, factor: int, partition_expr: Column
) -> DataFrame:
    """Repartition `df` so that each partition has room to grow by `factor`."""
    max_partition_bytes = df.sparkSession._jconf.filesMaxPartitionBytes()
    num_partitions = min(
        _estimated_bytes(df) * factor // max_partition_bytes, _MAX_TASKS
    )
    return df.repartition(max(num_partitions, core_count(df)), partition_expr)


def estimate_sort_partitions(df: DataFrame, factor: int) -> int:
    """Estimate the partitions needed to sort `df` after its row count grows by `factor`."""
    return min(_estimated_bytes(df) * factor // _SORTED_TASK_BYTES + 1, _MAX_TASKS)


def repartition_for_write(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition for a write partitioned by `partition_cols`, limiting file count and skew."""
    if is_small(df):
        # Rebalancing would leave a single task to write all the files sequentially.
        return df.repartition(core_count(df), *partition_cols)
    return df.hint("rebalance", *partition_cols)


def core_count(df: DataFrame) -> int:
    """Return the number of tasks that the DataFrame's session can run concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _broadcast_threshold_bytes(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _estimated_bytes(df: DataFrame) -> int:
    """Return Spark's estimate capped at the input size, as Spark multiplies sizes across joins."""
    plan_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return min(plan_bytes, _input_bytes(df))


def _input_partition_count(df: DataFrame) -> int:
    """Estimate the number of non-empty partitions when the input is read."""
    if num_files := len(df._jdf.inputFiles()):
        return max(num_files, _input_bytes(df) // _ROW_GROUP_BYTES)
    rdds = [
        source.rdd() for source in _leaf_nodes(df) if source.nodeName() == "LogicalRDD"
    ]
    return sum(rdd.getNumPartitions() for rdd in rdds) or core_count(df)


def _input_bytes(df: DataFrame) -> int:
    return sum(source.stats().sizeInBytes() for source in _leaf_nodes(df))


def _leaf_nodes(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]
