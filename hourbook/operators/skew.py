"""Hot key detection and salted joins for skewed data.

Timesheets are skewed by nature: office work, shared logins and missing ids each hold a large share
of the rows. Adaptive execution splits a skewed partition only when both sides come straight from a
shuffle, and never the right side of a left join, so these joins salt hot keys themselves.
Sampling affects only partitioning; results never depend on it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.operators.sizes import is_small, shuffle_partitions

# Session config keys and defaults: the sample fraction and the minimum row count of a hot key.
SAMPLE_FRACTION = ("spark.hourbook.skew.sampleShare", "0.01")
MIN_HOT_ROWS = ("spark.hourbook.skew.minHotRows", "10000")

# Caps the broadcast size. Any key beyond this limit holds under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# A key is hot once it fills half a shuffle partition; each salt bucket holds an eighth of one.
_HOT_KEY_PARTITION_RATIO = 0.5
_SALT_BUCKETS_PER_PARTITION = 8


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> DataFrame | None:
    """Sample `df` for keys that would overload a task; return None if there are none.

    Returns at most `MAX_HOT_KEYS` rows, marked for broadcast: `_hot_key`, a struct of the key
    columns, and `_slices`, the key's number of salt buckets. If given, `tasks` replaces the
    shuffle partition count, and `df` is sampled even if its estimated size is small.
    """
    if tasks is None and is_small(df):
        return None
    spark = df.sparkSession
    sample_fraction = float(spark.conf.get(*SAMPLE_FRACTION))
    sample = (
        df.select(*keys)
        .sample(sample_fraction, seed=0)
        .select(F.struct(*keys).alias("_hot_key"))
    )
    has_min_rows = (
        F.col("count") >= int(spark.conf.get(*MIN_HOT_ROWS)) * sample_fraction
    )
    # The rollup adds a grand total row (the sample size) with a null struct, which sorts first.
    counts = (
        sample.rollup("_hot_key")
        .count()
        .filter(has_min_rows)
        .orderBy(F.desc("count"), "_hot_key")
    )
    # Arrow can hold that null struct only if all its fields are nullable, which the cast ensures.
    nullable_key = counts["_hot_key"].cast(dict(counts.dtypes)["_hot_key"])
    top_keys = counts.limit(MAX_HOT_KEYS + 1).select(nullable_key, "count").toArrow()
    if top_keys.num_rows == 0:
        return None

    sample_size, *key_counts = top_keys["count"].to_pylist()
    rows_per_partition = sample_size / (tasks or shuffle_partitions(df))
    bucket_counts = [
        math.ceil(count / rows_per_partition * _SALT_BUCKETS_PER_PARTITION)
        for count in key_counts
        if count >= rows_per_partition * _HOT_KEY_PARTITION_RATIO
    ]
    if not bucket_counts:
        return None
    hot_keys = pa.table(
        {
            "_hot_key": top_keys["_hot_key"].slice(1, len(bucket_counts)),
            "_slices": bucket_counts,
        }
    )
    return F.broadcast(spark.createDataFrame(hot_keys))


def is_hot_key(keys: Sequence[str]) -> Column:
    """Build the join condition for `find_hot_keys` output; comparing structs makes it null-safe."""
    return F.struct(*keys) == F.col("_hot_key")


def split_by_hot_keys(
    df: DataFrame, hot_keys: DataFrame | None, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows whose key is in `hot_keys` and the remaining rows."""
    if hot_keys is None:
        return df.limit(0), df
    is_hot = is_hot_key(keys)
    return df.join(hot_keys, is_hot, "left_semi"), df.join(
        hot_keys, is_hot, "left_anti"
    )


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed `left` to a lookup table `right` that has one row per join key.

    Spark auto-broadcasts a small right side; a larger one is shuffled with hot keys salted.
    `how` is "left", "inner", "left_semi" or "left_anti". If `left` is expensive to compute, pass a
    cheaper DataFrame with a similar key distribution as `left_keys` to be sampled instead.
    """
    if is_small(right):
        return left.join(right, list(keys), how)
    left_hot_keys = find_hot_keys(left if left_keys is None else left_keys, keys)
    return _salted_join(left, right, keys, how, left_hot_keys, None)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join like `lookup_join`, allowing duplicate and hot keys on either side."""
    return SkewJoinRightSide(right, keys).join(left, how, left_keys=left_keys)


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with the left side's hot keys salted, ignoring the right side's estimated size."""
    return _salted_join(left, right, keys, "inner", find_hot_keys(left, keys), None)


class SkewJoinRightSide:
    """A reusable right side for `skew_join`, whose size and hot keys are computed once."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._is_small = is_small(df)
        self._rows = df if self._is_small else df.dropna(subset=self._keys)
        self._hot = None if self._is_small else find_hot_keys(self._rows, keys)

    def join(
        self, left: DataFrame, how: str = "left", *, left_keys: DataFrame | None = None
    ) -> DataFrame:
        """Join `left` to this right side, as in `skew_join`."""
        if self._is_small:
            return left.join(self._rows, self._keys, how)
        left_hot_keys = find_hot_keys(
            left if left_keys is None else left_keys, self._keys
        )
        return _salted_join(left, self._rows, self._keys, how, left_hot_keys, self._hot)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_hot_keys: DataFrame | None,
    right_hot_keys: DataFrame | None,
) -> DataFrame:
    """Salt each side's hot keys, replicate the other side's matching rows per salt, and join."""
    salt_cols = []
    if left_hot_keys is not None:
        salt_cols.append("_left_slice")
        left = _add_salt(left, left_hot_keys, keys, "_left_slice")
        right = _replicate_for_salts(right, left_hot_keys, keys, "_left_slice").drop(
            "_slices"
        )
    if right_hot_keys is None:
        return left.join(right, [*keys, *salt_cols], how).drop(*salt_cols)

    salt_cols.append("_right_slice")
    right = _add_salt(right, right_hot_keys, keys, "_right_slice").withColumn(
        "_found", F.lit(True)
    )
    joined = _replicate_for_salts(left, right_hot_keys, keys, "_right_slice").join(
        right, [*keys, *salt_cols], how
    )
    # A replicated row always matches in some salt bucket, so drop its unmatched replicas.
    return joined.filter("_found OR _slices IS NULL").drop(
        *salt_cols, "_found", "_slices"
    )


def _add_salt(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    # Hash the row and its partition ID to keep salts stable on retry yet spread duplicate rows.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), F.col("_slices"))
    return df.join(hot_keys, is_hot_key(keys), "left").select(
        *df.columns, F.coalesce(salt, F.lit(0)).alias(salt_col)
    )


def _replicate_for_salts(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    all_salts = F.expr("explode(sequence(0, coalesce(_slices, 1) - 1))")
    return df.join(hot_keys, is_hot_key(keys), "left").select(
        *df.columns, "_slices", all_salts.alias(salt_col)
    )
