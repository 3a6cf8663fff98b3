"""Test encoding against the SentencePiece library, with built-in validation off for comparisons."""

from __future__ import annotations

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hourbook.llm.corpus import PIECE_MODEL, tokenizer_path
from hourbook.llm.pieces import (
    EncodingMismatchError,
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from hourbook.llm.queries import piece_round_trip
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    read_test_rows,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import data_dir, collect_sorted_tuples


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    return SentencePieceModel(Path(path).read_bytes())


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(st.text() | st.text("ab e▁\r\n);=-.é"), min_size=1, max_size=4))
def test_bpe_encoding_matches_library(model, library, texts):
    assert model.encode(texts).to_pylist() == library.encode(texts)


def test_equal_score_pairs_merge_left_to_right(model, library):
    texts = [character * size for character in " =a" for size in range(1, 40)]
    assert model.encode(texts).to_pylist() == library.encode(texts)


def test_vectorized_and_heap_merges_match_library_on_pieces_and_piece_pairs(
    model, library
):
    pieces = [
        library.decode([piece_id]) for piece_id in range(library.get_piece_size())
    ]
    texts = [
        *pieces,
        *map(str.__add__, pieces, reversed(pieces)),
        *("=" * n for n in range(70)),
    ]
    expected = library.encode(texts)
    assert model.encode(texts).to_pylist() == expected
    assert [
        model.merge(library.normalize(text).replace("▁", " ")) for text in texts
    ] == expected


def test_check_reports_text_with_mismatched_encoding(model):
    ids = pa.array([*model.encode(["right"]).to_pylist(), [5]], pa.list_(pa.int32()))
    with pytest.raises(EncodingMismatchError, match="wrong"):
        model.check(["right", "wrong"], ids)


def test_handles_edge_case_and_long_texts_with_conflicting_columns(
    spark, path, library
):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 1_000) * 300, "ab" * 50_000]
    docs = add_conflicting_columns(
        make_documents_df(spark, texts), "ids", "decoded", "text0"
    )
    results = by_id(encode_pieces(docs, path, check=False, round_trip=True))
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "")
        assert (results[doc_id]["ids"], results[doc_id]["decoded"]) == (
            ids,
            library.decode(ids),
        )
        assert results[doc_id]["text0"] == [("k", [1])]


def test_preserves_duplicate_rows_and_handles_empty_input(spark, path, library):
    encoded_df = encode_pieces(documents(spark, [(None, "again")] * 2), path)
    assert (
        collect_sorted_tuples(encoded_df.select("doc_id", "ids"))
        == [(None, library.encode("again"))] * 2
    )
    assert encode_pieces(documents(spark, []), path).collect() == []


def test_decode_pieces_handles_nulls_empty_ids_and_incomplete_utf8(
    spark, path, library
):
    lead_byte_id = library.piece_to_id("<0xE4>")
    input_ids = [
        library.encode("a 中 text"),
        None,
        [],
        [None, *library.encode("b")],
        [lead_byte_id],
    ]
    ids_df = spark.createDataFrame(pa.table({"number": range(5), "ids": input_ids}))
    decoded = decode_pieces(ids_df, path).orderBy("number").collect()
    assert [row.decoded for row in decoded] == ["a 中 text", "", "", "b", "\ufffd"]


def test_piece_round_trip_digests_match_library(spark, library):
    def build_expected_row(row):
        ids = library.encode(row["text"] or "")
        texts = (",".join(map(str, ids)), library.decode(ids))
        return (
            row["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    expected = sorted(map(build_expected_row, read_test_rows("documents")))
    assert (
        collect_sorted_tuples(piece_round_trip(spark, data_dir("sf0.01"))) == expected
    )
