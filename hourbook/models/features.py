"""Build fixed-size feature vectors from a line's label and profile."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Model
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions.dates import utc_midnight
from hourbook.functions.entries import is_student_line
from hourbook.functions.text import ascii_lower

# Feature hashing keeps model size independent of vocabulary size.
_NUM_FEATURES = 2**14


def normalize_label(label: Column | str) -> Column:
    """Lowercase the label, single-space its words, and replace ids and other long numbers with 0."""
    without_ids = F.regexp_replace(ascii_lower(label), r"\d{3,}", "0")
    return F.trim(F.regexp_replace(without_ids, r"[^\p{L}\p{M}\p{N}]+", " "))


def model_input(**categorical_features: Column) -> Column:
    """Build the `input` struct that holds all of a line's raw features.

    These are the label, the profile type and any extra low-cardinality categorical features.
    """
    categorical_features = {"student": is_student_line(), **categorical_features}
    # The "=" prevents tags from colliding with label words; a null value yields just "name=".
    tags = (
        F.concat_ws("", F.lit(f"{name}="), value)
        for name, value in categorical_features.items()
    )
    return F.struct("entry_label", F.concat_ws(" ", *tags).alias("tags")).alias("input")


def with_terms(df: DataFrame) -> DataFrame:
    """Add `terms`: the unigrams and bigrams of the `input` label, plus its categorical tags."""
    normalized = F.coalesce(normalize_label("input.entry_label"), F.lit(""))
    bigrams = F.regexp_extract_all(normalized, F.lit(r"(?<![^ ])(?=([^ ]+ [^ ]+))"))
    terms = F.concat(F.split(normalized, " "), bigrams, F.split("input.tags", " "))
    return df.withColumn("terms", terms)


def with_features(df: DataFrame) -> DataFrame:
    """Add `features`, a sparse binary vector of the row's hashed `terms`."""
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(df)


def with_prediction(df: DataFrame, model: Model) -> DataFrame:
    """Add the model's `prediction` for each row's `input`, without a shuffle."""
    return model.transform(with_features(with_terms(df))).select(
        *df.columns, "prediction"
    )


def is_held_out(holdout_start: date) -> Column:
    """Return whether the line is in the holdout set: received on or after the given UTC date."""
    return F.col("received_at") >= utc_midnight(holdout_start)
