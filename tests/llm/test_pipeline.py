"""Test the corpus pipeline stage by stage and end to end."""

from __future__ import annotations

import re

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from hourbook.llm.corpus import PIECE_MODEL, read_table, tokenizer_path
from hourbook.sources.files import HadoopFileSystem
from hourbook.sources.scratch import new_scratch_folder, materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    by_id,
    documents,
    plain_words,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_substrings import reference_deduplicate_substrings
from tests.support import data_dir, collect_sorted_tuples

STAGES = dict(corpus_pipeline.STAGES)
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_text(1, 80)),
    (20, generate_text(2, 80), "en", "a", 7),
    (20, generate_text(2, 80), "en", "a", 7),
    (21, generate_text(3, 50_000), None, "a", None),
]


def run_stage(spark, name, rows):
    docs = add_conflicting_columns(
        documents(spark, rows), "kept", "topic", "n_tokens", "n_removed", "ids"
    )
    result = STAGES[name](spark, docs, data_dir("sf0.001")).toArrow()
    if name != "sentencepiece_encoding":
        assert result.schema == DOCUMENT_SCHEMA
    return [doc_id for (doc_id,) in collect_sorted_tuples(result.select(["doc_id"]))]


def test_pipeline_applies_every_stage(spark):
    input_dir = data_dir("sf0.01")
    stage_dfs = [read_table(spark, input_dir, "documents")]
    for stage in STAGES.values():
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], input_dir), "stage"))
    raw, filtered, near_deduped, substring_deduped, mixed, encoded = map(
        by_id, stage_dfs
    )

    for before, after in (
        (raw, filtered),
        (filtered, near_deduped),
        (substring_deduped, mixed),
    ):
        assert 0 < len(after) < len(before)
        assert all(before[doc_id] == row for doc_id, row in after.items())
    assert not any(
        re.search(r"\$\$\$|!!| \| ", row["text"]) for row in filtered.values()
    )
    assert len({row["text"] for row in near_deduped.values()}) == len(near_deduped)

    remaining_words = zip(
        near_deduped,
        reference_deduplicate_substrings(
            [row["text"] for row in near_deduped.values()], 35
        ),
    )
    assert {i: plain_words(row["text"]) for i, row in substring_deduped.items()} == {
        i: w for i, w in remaining_words if w
    }
    assert any(row != near_deduped[doc_id] for doc_id, row in substring_deduped.items())
    assert all(row["n_chars"] == len(row["text"]) for row in substring_deduped.values())

    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    expected = {doc_id: tokenizer.encode(row["text"]) for doc_id, row in mixed.items()}
    assert {doc_id: row["ids"] for doc_id, row in encoded.items()} == expected
    assert by_id(corpus_pipeline.run(spark, input_dir)) == encoded


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", [None, 20, 20, 21]),
        ("simhash_near_dedup", [None, 0, *range(3, len(EDGE_CASE_TEXTS)), 20, 21]),
        ("substring_dedup", [None, *range(len(EDGE_CASE_TEXTS)), 21]),
        ("sentencepiece_encoding", [None, *range(len(EDGE_CASE_TEXTS)), 20, 20, 21]),
    ],
)
def test_stage_handles_edge_case_rows(spark, name, expected):
    assert run_stage(spark, name, EDGE_CASE_ROWS) == expected


def test_source_mixing_handles_edge_cases_and_samples_duplicates_consistently(spark):
    sampled_ids = run_stage(spark, "source_mixing", EDGE_CASE_ROWS)
    assert sampled_ids and set(sampled_ids) <= {row[0] for row in EDGE_CASE_ROWS}
    assert sampled_ids.count(20) in (0, 2)


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, name):
    assert run_stage(spark, name, []) == []


def test_cli_writes_output_and_cleans_up_scratch_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", data_dir("sf0.001"), f"{tmp_path}/ids"]
    )
    scratch_root = new_scratch_folder(spark, "any").rpartition("/")[0]
    entries_before = HadoopFileSystem(spark).children(scratch_root)
    corpus_pipeline.main()
    assert (
        spark.read.parquet(f"{tmp_path}/ids").filter("n_tokens = size(ids)").count()
        > 50
    )
    assert HadoopFileSystem(spark).children(scratch_root) == entries_before
