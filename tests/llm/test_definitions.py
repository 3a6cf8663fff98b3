"""Compare corpus queries that can be expressed in SQL against their definitions run in DuckDB."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hourbook.definitions import load_sql_definition
from hourbook.llm.queries import archived_pages, repeated_passages
from tests.llm.support import EDGE_CASE_TEXTS, make_document_table, generate_text
from tests.support import assert_same_rows, data_dir

PAGE_SCHEMA = pa.schema({"page_id": "int64", "url": "string", "html": "string"})

# Synthetic texts on both sides of each threshold: 35 words for a passage, 100 bytes for a revisit.
BOUNDARY_TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    *(
        f"{generate_text(seed, 20)} {generate_text(size, size)}"
        for seed, size in enumerate([34, 34, 35, 35])
    ),
    *["é" * 49 + "e", "é" * 50] * 3,
    "again " * 35,
    "more " * 36,
]


def write_test_tables(directory, texts) -> str:
    ids = [(-1) ** i * i for i in range(len(texts))]
    urls = [
        f"https://example.org/{page_id % 5}" if page_id % 7 else None for page_id in ids
    ]
    pq.write_table(
        make_document_table(zip(ids, texts)), directory / "documents.parquet"
    )
    pq.write_table(
        pa.table([ids, urls, texts], schema=PAGE_SCHEMA), directory / "pages.parquet"
    )
    return str(directory)


@pytest.mark.parametrize("query", [archived_pages, repeated_passages])
@pytest.mark.parametrize(
    "texts", [None, BOUNDARY_TEXTS, []], ids=["typical", "odd", "empty"]
)
def test_query_matches_sql_definition(spark, tmp_path, query, texts):
    input_dir = (
        data_dir("sf0.001") if texts is None else write_test_tables(tmp_path, texts)
    )
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(load_sql_definition(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, input_dir), expected)
