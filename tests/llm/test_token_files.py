"""Tests for token files: StreamVByte encoding, parity with the tokenizers library, and round trips."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, normalizers

from hourbook.llm import streamvbyte
from hourbook.llm.corpus import WORD_TOKENIZER, tokenizer_path
from hourbook.llm.queries import stored_tokens
from hourbook.llm.text_encoder import TextEncoder
from hourbook.llm.token_files import TokenFiles
from hourbook.session import overridden
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_test_rows,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import data_dir, collect_sorted_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json, by_word=True), Tokenizer.from_str(tokenizer_json)


def write_test_token_files(spark, output_dir, docs_df) -> TokenFiles:
    files = TokenFiles(spark, output_dir)
    files.write(docs_df, tokenizer_path(WORD_TOKENIZER), end_id=1)
    return files


def decode_token_ranks(content: bytes) -> list[int]:
    """Decode a token file one value at a time, following the format specification."""
    ranks, offset = [], 0
    while offset < len(content):
        magic, count, _ = struct.unpack_from("<4sII", content, offset)
        assert magic == b"SVB1"
        control_offset = offset + 12
        offset = offset + 12 + (count + 3) // 4
        for i in range(count):
            size = 1 + (content[control_offset + i // 4] >> 2 * (i % 4) & 3)
            ranks.append(int.from_bytes(content[offset : offset + size], "little"))
            offset += size
    return ranks


def test_streamvbyte_separates_control_and_data_bytes():
    control, data = streamvbyte.encode(np.array([255, 256, 1 << 16, 1 << 24, 7]))
    assert control == bytes([0b11_10_01_00, 0])
    assert data == bytes([255, 0, 1, 0, 0, 1, 0, 0, 0, 1, 7])


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_streamvbyte_round_trip(values):
    control, data = streamvbyte.encode(np.array(values, np.uint32))
    assert streamvbyte.decode(control, data, len(values)).tolist() == values


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.text() | st.text("aJs' .,!1\n\u00a0\u2009\u2029\u030cé×Σ"), max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    word_encoder, tokenizer = encoders
    texts = ["", *texts]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert word_encoder.encode(pa.array(texts)).to_pylist() == expected


def test_per_word_encoding_rejects_cross_word_normalizer():
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    tokenizer.normalizer = normalizers.Replace("new york", "city")
    texts = pa.array(["in new york"])
    with pytest.raises(ValueError, match="by_word"):
        TextEncoder(tokenizer.to_str(), by_word=True).encode(texts)
    full_text_ids = TextEncoder(tokenizer.to_str(), by_word=False).encode(texts)
    assert full_text_ids.to_pylist() == [tokenizer.encode("in city").ids]


def test_segment_token_ids_are_context_independent(encoders):
    word_encoder, tokenizer = encoders
    rng = random.Random(1)
    parts = [
        *"aZ's.,1   \n\t\x85\xa0éİ中🙂\u0301\u0344\u0958\u1100\u1161",
        "<|endoftext|>",
    ]
    for _ in range(5):
        texts = ["".join(rng.choices(parts, k=12)) for _ in range(1_000)]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert word_encoder.encode(pa.array(texts)).to_pylist() == expected


def test_files_store_frequency_ranks_in_document_order(spark, tmp_path, ids_of):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 40) for seed in range(30))]
    rows = [(100 - 7 * i, text) for i, text in enumerate(texts)]
    with overridden(spark, NO_COALESCE_CONF):
        files = write_test_token_files(
            spark,
            tmp_path,
            add_conflicting_columns(documents(spark, rows), "ids", "start"),
        )

    tokenized = [(doc_id, ids_of(text)) for doc_id, text in reversed(rows)]
    starts = accumulate((len(ids) for _, ids in tokenized), initial=0)
    assert collect_sorted_tuples(files.read()) == [
        (doc_id, start, len(ids), ids)
        for (doc_id, ids), start in zip(tokenized, starts)
    ]

    stream = [token for _, ids in tokenized for token in ids]
    token_counts = Counter(stream)
    paths = sorted(tmp_path.glob("*.svb"))
    tokens_by_rank = np.fromfile(tmp_path / "ranks.u32", "<u4").tolist()
    assert tokens_by_rank == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    assert len(paths) > 1
    assert [
        tokens_by_rank[rank]
        for path in paths
        for rank in decode_token_ranks(path.read_bytes())
    ] == stream


def test_text_longer_than_block_is_not_truncated(spark, tmp_path, ids_of):
    line = generate_text(2, 100) + "\n"
    files = write_test_token_files(
        spark, tmp_path, make_documents_df(spark, ["first", line * 3_000, "last"])
    )
    expected = [ids_of("first"), ids_of(line)[:-1] * 3_000 + [1], ids_of("last")]
    assert [row[3] for row in collect_sorted_tuples(files.read())] == expected


def test_null_ids_sort_first_and_duplicate_rows_are_preserved(spark, tmp_path, ids_of):
    files = write_test_token_files(
        spark, tmp_path, documents(spark, [(5, "a"), (None, "b"), (5, "a"), (2, None)])
    )
    a_ids, b_ids = ids_of("a"), ids_of("b")
    assert collect_sorted_tuples(files.read()) == [
        (None, 0, 2, b_ids),
        (2, 2, 1, [1]),
        (5, 3, 2, a_ids),
        (5, 5, 2, a_ids),
    ]


def test_empty_input_commits_output_that_cannot_be_overwritten(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TokenFiles(spark, tmp_path).read()
    assert (
        write_test_token_files(spark, tmp_path, documents(spark, [])).read().collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_test_token_files(spark, tmp_path, documents(spark, []))


def test_read_fails_on_corrupt_block(spark, tmp_path):
    files = write_test_token_files(
        spark, tmp_path, make_documents_df(spark, ["some words to store"])
    )
    [path] = tmp_path.glob("*.svb")
    # Deliberately corrupt the last byte.
    path.write_bytes(path.read_bytes()[:-1] + b"\x03")
    with pytest.raises(PythonException, match="damaged"):
        files.read().collect()


def test_stored_tokens_matches_tokenizers_library(spark, ids_of):
    expected, start = [], 0
    for row in sorted(read_test_rows("documents"), key=lambda row: row["doc_id"]):
        ids = ids_of(row["text"])
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((row["doc_id"], start, len(ids), checksum))
        start += len(ids)
    assert collect_sorted_tuples(stored_tokens(spark, data_dir("sf0.01"))) == expected
