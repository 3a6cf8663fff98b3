"""Key filters that can be pushed down to a table scan to enable file skipping."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.operators.sizes import materialize_if_large
from hourbook.operators.skew import lookup_join

_MAX_LITERALS = 256


def build_key_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for rows matching `keys_df`, a single column of distinct, non-null keys.

    Small key sets are pushed down as literals. For larger sets, only the min/max range is pushed
    down, followed by a semi join.
    """
    keys_df = materialize_if_large(keys_df, "wanted-keys")
    [key] = keys_df.columns
    key_values = [value for (value,) in keys_df.take(_MAX_LITERALS + 1)]
    if len(key_values) <= _MAX_LITERALS:
        is_in_keys = F.col(key).isin(key_values)
        return lambda df: df.filter(is_in_keys)
    is_in_range = F.col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())
    return lambda df: lookup_join(df.filter(is_in_range), keys_df, [key], "left_semi")
