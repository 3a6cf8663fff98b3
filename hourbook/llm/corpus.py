"""Helpers for a directory of corpus tables, and configuration for its queries and pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.llm.mixing import TemperedWeights
from hourbook.operators.sizes import repartition_for_cores
from hourbook.sources.files import join_path, literal_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
WINDOW_WORDS = 35

# Downweight large sources, languages and topics, and sample this fraction of all tokens.
MIX_TARGETS = dict.fromkeys(("source", "lang", "topic"), TemperedWeights(exponent=0.7))
MIX_BUDGET_SHARE = 0.6


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `name.parquet`, repartitioning by its first column if it has too few files."""
    df = spark.read.parquet(literal_path(join_path(data_dir, f"{name}.parquet")))
    return repartition_for_cores(df, df.columns[:1])


def tokenizer_path(filename: str) -> str:
    """Resolve `filename` against the directory in the TOKENIZER_DIR environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def with_piece_digests(encoded_df: DataFrame) -> DataFrame:
    """Add `n_tokens` and SHA-256 digests of the comma-separated `ids` and of `decoded`."""
    # Spark's JSON writer formats numbers twice as fast as casting each one to a string.
    ids_csv = F.btrim(F.to_json("ids"), F.lit("[]"))
    return encoded_df.withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(ids_csv, 256),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )
