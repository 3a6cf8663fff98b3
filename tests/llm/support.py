"""Small test corpora and helpers. All texts defined here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import data_dir

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  Two\twords  ",
    "ÉCOLE école İstanbul straße 中文 没有空格 🙂🙂 e\u0301 \u0301e",
    "no\u00a0break and\u2003em\u2028space \x1c unit\x85next",
    "a nul\x00 inside, a ▁mark, <s> <unk> <|endoftext|> and \ufffd too",
    "it's 12,345.6!? they'll\r\nwin;\r\n\r\n   (really)...   ",
    "x" * 5_000,
    " " * 70 + "indented",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences and lines of random words, with a negligible chance of repeated phrases."""
    rng = random.Random(seed)
    syllables = "an er in on th re st ou ly ble tion ing ed ha ü é".split()

    def generate_word() -> str:
        word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return word + rng.choices(["", ",", ".", ".\n"], [30, 2, 2, 1])[0]

    return (
        " ".join(generate_word() for _ in range(num_words)).replace("\n ", "\n").strip()
    )


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build a `documents` table from tuples of its leading columns, leaving the rest null."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def add_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus others that might collide with an operator's internal columns."""
    conflicting_names = dict.fromkeys(
        [*names, "count", "value", "block", "cell", "result", "a.b c"]
    )
    return rows.selectExpr(
        "*", *(f"map('k', array(1)) AS `{name}`" for name in conflicting_names)
    )


def read_test_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(Path(data_dir(scale), f"{table_name}.parquet")).to_pylist()


def by_id(rows: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    records = rows.toArrow().to_pylist()
    assert len({row[key] for row in records}) == len(records)
    return {row[key]: row for row in records}


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
