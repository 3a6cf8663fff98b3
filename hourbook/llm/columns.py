"""Column expressions shared by the text operators, using only built-in Spark functions."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column | str) -> Column:
    """Split text into an array of words. Null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct_col)
    field_cols = {
        field: struct_df[temp_col][field]
        for field in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(field_cols).drop(temp_col)


def with_computed_struct_fields(
    df: DataFrame, value: Column, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Apply `with_struct_fields` to an expensive struct expression, `build_struct(value)`.

    The struct is evaluated in a generator because Spark would inline a projection into every
    downstream filter.
    """
    return with_struct_fields(df, F.explode(F.array(let(value, build_struct))))
