"""Tests for substring deduplication against a brute-force count of all word windows."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from xxhash import xxh3_128_digest

from hourbook.llm.countmin import CountMinSketch
from hourbook.llm.queries import repeated_passages
from hourbook.llm.substrings import SizingConfig, remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    read_test_rows,
    make_documents_df,
    plain_words,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import data_dir, collect_sorted_tuples


def reference_deduplicate_substrings(
    texts: list[str | None], width: int
) -> list[list[str]]:
    tokenized = list(map(plain_words, texts))
    windows = [
        [tuple(doc[i : i + width]) for i in range(len(doc) - width + 1)]
        for doc in tokenized
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    deduplicated = []
    for words, doc_windows in zip(tokenized, windows):
        starts = [
            i for i, window in enumerate(doc_windows) if window_counts[window] > 1
        ]
        duplicate_positions = {
            start + offset for start in starts for offset in range(width)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
    return deduplicated


def test_merged_sketches_have_no_false_negatives_and_few_false_positives():
    sketch = CountMinSketch(depth=2, shards=1, shard_size=60_000)
    partitions = [range(3_000), range(2_900, 5_000), [7_000, 7_000]]
    counters = [
        sketch.counters(
            np.array([xxh3_128_digest(b"%d" % item) for item in items], "S16")
        )
        for items in partitions
    ]
    sorted_counters = [np.sort(indices, axis=None) for indices in counters]
    duplicate_masks = sketch.merge(
        [(len(indices), sketch.pack(indices)) for indices in sorted_counters]
    )
    candidates = {
        item
        for items, indices, entries, mask in zip(
            partitions, counters, sorted_counters, duplicate_masks
        )
        for item, is_candidate in zip(
            items, np.isin(indices, entries[mask]).all(axis=0)
        )
        if is_candidate
    }
    duplicates = {*range(2_900, 3_000), 7_000}
    assert duplicates <= candidates
    assert len(candidates - duplicates) < 0.05 * 5_000


@pytest.mark.parametrize(
    "sizing",
    [
        pytest.param(SizingConfig(), id="default"),
        pytest.param(SizingConfig(counters_per_byte=1e-6), id="saturated sketch"),
        pytest.param(
            SizingConfig(block_bytes=300, shard_counters=2_000, depth=3),
            id="many pieces",
        ),
    ],
)
def test_deduplication_is_exact_regardless_of_sizing(spark, sizing):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdeABé", k=rng.randint(0, 60))) for _ in range(60)]
    texts += EDGE_CASE_TEXTS
    rows_by_id = by_id(
        remove_duplicate_substrings(
            make_documents_df(spark, texts), window_words=4, sizing=sizing
        )
    )
    for doc_id, expected_words in enumerate(reference_deduplicate_substrings(texts, 4)):
        row, words = rows_by_id[doc_id], plain_words(texts[doc_id])
        assert plain_words(row["text"]) == expected_words
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(words) - len(expected_words),
        )
        assert (
            sum(span["end"] - span["start"] for span in row["removed_spans"])
            == row["n_removed"]
        )
        assert row["n_removed"] or row["text"] == texts[doc_id]


@pytest.mark.parametrize("text_bytes", [10**9, 10**12, 10**14, 10**15])
def test_shard_count_is_far_below_windows_per_block(text_bytes):
    sizing = SizingConfig.for_corpus(text_bytes)
    num_shards = (
        sizing.depth * text_bytes * sizing.counters_per_byte / sizing.shard_counters
    )
    assert sizing.block_bytes / 6 > 10 * num_shards
    assert sizing.shard_counters < 2**32


def test_removes_all_occurrences_and_preserves_remaining_whitespace(spark):
    texts = [
        " Début:\n x  y\tz\n\nfin ",
        "x y z",
        "p q r, p q r, p",
        "X y z",
        "x y",
        "z",
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts), "n_words", "spread", "column0", "asker"
    )
    result_df = remove_duplicate_substrings(docs_df, window_words=3)
    assert result_df.columns == [*docs_df.columns, "n_removed", "removed_spans"]
    rows_by_id = by_id(result_df)
    assert [rows_by_id[i]["text"] for i in range(6)] == [
        " Début:\n fin ",
        "",
        "",
        "X y z",
        "x y",
        "z",
    ]
    assert rows_by_id[0]["removed_spans"] == [{"start": 1, "end": 4}]
    assert rows_by_id[0]["spread"] == [("k", [1])]


def test_detects_duplicate_passage_near_end_of_long_text(spark):
    passage = generate_text(2, 51)
    texts = [f"{generate_text(1, 200_000)} {passage} end", f"start {passage}"]
    result_df = remove_duplicate_substrings(make_documents_df(spark, texts)).select(
        "doc_id", "n_words", "n_removed"
    )
    assert collect_sorted_tuples(result_df) == [(0, 200_052, 51), (1, 52, 51)]


def test_deduplicates_text_in_duplicate_rows_and_rows_with_null_ids(spark):
    rows = [(1, "a b c")] * 300 + [(None, "d e f"), (None, "d e f g"), (1, "h i j")]
    result_df = remove_duplicate_substrings(
        documents(spark, rows), window_words=3, sizing=SizingConfig(block_bytes=200)
    )
    expected = {(1, ""): 300, (None, ""): 1, (None, "g"): 1, (1, "h i j"): 1}
    assert (
        Counter(collect_sorted_tuples(result_df.select("doc_id", "text"))) == expected
    )


@pytest.mark.parametrize("texts", [[], [None], ["too short"]])
def test_corpus_without_full_window_is_unchanged(spark, texts):
    assert [
        row.text
        for row in remove_duplicate_substrings(
            make_documents_df(spark, texts)
        ).collect()
    ] == texts


def test_repeated_passages_matches_reference_and_scans_input_once(spark):
    rows = read_test_rows("documents")
    expected = []
    for row, expected_words in zip(
        rows, reference_deduplicate_substrings([row["text"] for row in rows], 35)
    ):
        word_count = len(plain_words(row["text"]))
        digest = sha256(" ".join(expected_words).encode()).hexdigest()
        expected.append(
            (row["doc_id"], word_count, word_count - len(expected_words), digest)
        )
    result_df = repeated_passages(spark, data_dir("sf0.01"))
    assert collect_sorted_tuples(result_df) == sorted(expected)
    assert (
        get_executed_plan(result_df).partition("== Initial Plan")[0].count("FileScan")
        == 1
    )
