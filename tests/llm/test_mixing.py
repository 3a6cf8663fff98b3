"""Test raking against closed-form solutions and sampling against target marginals."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from hourbook.llm import mixing
from hourbook.llm.mixing import TemperedWeights, calibrate
from hourbook.llm.queries import mixture_draws
from hourbook.llm.raking import rake, allocate_budget
from hourbook.llm.topics import with_topics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    read_test_rows,
    make_documents_df,
    plain_words,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import data_dir, collect_sorted_tuples

ROWS_AND_COLUMNS = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
SCHEMA = pa.schema(
    {"doc_id": "int64", "source": "string", "lang": "string", "n_tokens": "int64"}
)


@pytest.fixture(params=["in memory", "by joins"])
def either_way(request, monkeypatch):
    if request.param == "by joins":
        disable_broadcast(monkeypatch)


def disable_broadcast(monkeypatch):
    monkeypatch.setattr(mixing, "GATHERED_BYTES", 0)
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)


def make_corpus_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def sum_tokens_by(rows: list[dict], margin: str, weight_col: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[margin]] += row["n_tokens"] * row[weight_col]
    return totals


def test_raking_matches_both_margins_and_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 200, 300])
    fitted = tokens * rake(
        tokens, ROWS_AND_COLUMNS, [np.array([120.0, 80]), np.array([100.0, 100])]
    )
    assert fitted.reshape(2, 2).sum(axis=1) == approx([120, 80])
    assert fitted.reshape(2, 2).sum(axis=0) == approx([100, 100])
    assert fitted[0] * fitted[3] / (fitted[1] * fitted[2]) == approx(6)


def test_raking_compensates_for_cell_capped_at_probability_one():
    tokens = np.array([900.0, 100, 100, 10])
    target_totals = [np.array([200.0, 80]), np.array([200.0, 80])]
    assert rake(tokens, ROWS_AND_COLUMNS, target_totals) == approx(
        [130 / 900, 0.7, 0.7, 1]
    )


def test_raking_converges_for_nearly_saturated_level():
    tokens = np.array([1e5, 10, 1e6, 1e6])
    expected = np.array([1, 0.8, 0.6, 0.2])
    target_totals = [
        np.bincount(level, tokens * expected) for level in ROWS_AND_COLUMNS
    ]
    assert rake(tokens, ROWS_AND_COLUMNS, target_totals) == approx(expected, rel=1e-4)


def test_raking_satisfies_first_margin_when_margins_conflict():
    rng = np.random.default_rng(0)
    sources = np.repeat(np.arange(2000), 4)
    levels = [sources, rng.choice(3, len(sources), p=[0.8, 0.1, 0.1])]
    tokens = np.ceil(1e8 / (sources + 50) * rng.random(len(sources)))
    sizes = [np.bincount(level, tokens) for level in levels]
    target_totals = [
        allocate_budget(0.6 * tokens.sum(), size**0.5, size) for size in sizes
    ]
    fitted = tokens * rake(tokens, levels, target_totals)
    assert np.bincount(levels[0], fitted) == approx(target_totals[0])
    assert np.bincount(levels[1], fitted) != approx(target_totals[1])


def test_allocate_budget_caps_levels_at_available_tokens():
    allocations = allocate_budget(
        90, np.array([1.0, 1, 2, 0]), np.array([10.0, 25, 500, 500])
    )
    assert allocations == approx([10, 25, 55, 0])


def test_sample_meets_targets_with_skewed_sources(spark, as_if_large):
    rng = random.Random(1)
    cells = rng.choices(
        ["aen", "ade", "ben", "bde", "cen", "cde"], [9, 3, 2, 2, 1, 3], k=30_000
    )
    rows = [
        (doc_id, cell[0], cell[1:], rng.randint(1, 99))
        for doc_id, cell in enumerate(cells)
    ]
    docs = add_conflicting_columns(
        make_corpus_df(spark, rows), "probability", "sampled", "level"
    )
    targets = {"source": {"a": 2, "b": 1, "c": 1}, "lang": {"en": 1, "de": 1}}
    mixture = calibrate(docs, targets, budget_share=0.4)
    result_df = mixture.draw(docs, key=["doc_id"])
    results = result_df.toArrow().to_pylist()

    budget = 0.4 * sum(row[3] for row in rows)
    for margin, weights in targets.items():
        target_totals = {
            level: budget * weight / sum(weights.values())
            for level, weight in weights.items()
        }
        assert sum_tokens_by(results, margin, "probability") == approx(target_totals)
        assert sum_tokens_by(results, margin, "sampled") == approx(
            target_totals, rel=0.05
        )
    assert all(level.expected == approx(level.goal) for level in mixture.fit)
    assert "Exchange hashpartitioning" not in get_executed_plan(result_df)

    def sample_ids(df, seed):
        return collect_sorted_tuples(
            mixture.draw(df, key=["doc_id"], seed=seed).filter("sampled")[["doc_id"]]
        )

    assert (
        sample_ids(docs, 0) == sample_ids(docs.repartition(5), 0) != sample_ids(docs, 1)
    )


def test_handles_nulls_unlisted_levels_and_duplicate_rows(spark):
    rows = [
        (1, "a", None, 30),
        (1, "a", None, 30),
        (2, None, None, 10),
        (None, "z", None, 30),
    ]
    docs = make_corpus_df(spark, [*rows, (3, "a", None, None), (4, "z", None, -5)])

    def compute_probabilities(weights):
        mixture = calibrate(
            docs, {"source": weights, "lang": TemperedWeights()}, budget_share=0.3
        )
        results = mixture.draw(docs, key=["doc_id"]).collect()
        assert (
            len(results) == 6
            and len({row.sampled for row in results if row.doc_id == 1}) == 1
        )
        return {row.source: row.probability for row in results}

    assert compute_probabilities({"a": 1, "absent": 1}) == approx(
        {"a": 0.5, None: 0, "z": 0}
    )
    assert compute_probabilities({"a": 1, None: 2}) == approx(
        {"a": 1 / 6, None: 0.5, "z": 0.5}
    )
    assert compute_probabilities(TemperedWeights(exponent=0)) == approx(
        {"a": 1 / 6, None: 1, "z": 1 / 3}
    )


def test_meets_targets_for_high_cardinality_skewed_sources(spark, caplog):
    rng = random.Random(2)
    sources = [None, *(f"source {rank}" for rank in range(2, 3001))]
    cells = [
        (rank, source) for rank, source in enumerate(sources, 20) for _ in range(12)
    ]
    rows = [
        (
            doc_id,
            source,
            f"lang {rng.randrange(150)}",
            rng.randint(1, 1_000_000 // rank),
        )
        for doc_id, (rank, source) in enumerate(cells)
    ]
    docs = make_corpus_df(spark, rows)
    mixture = calibrate(docs, {"source": TemperedWeights(), "lang": TemperedWeights()})
    results = [
        {**row, "all": 1}
        for row in mixture.draw(docs, key=["doc_id"]).toArrow().to_pylist()
    ]

    assert len(results) == len(rows) and any(row["probability"] == 1 for row in results)
    for margin in ("source", "lang"):
        available_tokens = sum_tokens_by(results, margin, "all")
        sizes = np.array(list(available_tokens.values()), float)
        target_totals = dict(
            zip(available_tokens, allocate_budget(0.6 * sizes.sum(), sizes**0.7, sizes))
        )
        assert sum_tokens_by(results, margin, "probability") == approx(target_totals)
    assert len(mixture.fit) == 3000 + 150 and "conflict" not in caplog.text


def test_distributed_calibration_matches_in_memory_calibration(
    spark, as_if_large, monkeypatch
):
    sources = [None, *(f"source {rank}" for rank in range(2, 3001))]
    cells = [
        (source, lang, (share + rank % 3) * 10_000 // rank)
        for rank, source in enumerate(sources, 1)
        for lang, share in [("en", 50), ("de", 30), (None, 20), ("unwanted", 10)]
    ]
    docs = make_corpus_df(
        spark,
        [(doc_id, *cell) for doc_id, cell in enumerate([*cells, ("empty", "en", 0)])],
    )
    targets = {
        "source": TemperedWeights(),
        "lang": {"en": 51, "de": 31, None: 21.1, "unwanted": 0},
    }

    def calibrate_and_sample():
        results = by_id(calibrate(docs, targets).draw(docs, key=["doc_id"]))
        return [
            [results[doc_id][name] for doc_id in sorted(results)]
            for name in ("probability", "sampled")
        ]

    probabilities, sampled = calibrate_and_sample()
    assert len(sampled) == len(cells) + 1 and {0, 1} < set(probabilities)
    disable_broadcast(monkeypatch)
    assert calibrate_and_sample() == [approx(probabilities), sampled]


def test_calibrate_prioritizes_first_margin_and_warns_on_conflict(
    spark, caplog, either_way
):
    docs = make_corpus_df(spark, [(1, "a", "en", 100), (2, "b", "de", 100)])
    targets = {"source": {"a": 3, "b": 1}, "lang": {"en": 1, "de": 1}}
    mixture = calibrate(docs, targets, budget_share=0.2)
    assert sorted(mixture.probabilities) == approx([0.1, 0.3])
    assert "conflict" in caplog.text


def test_mixture_calibrated_on_empty_input_samples_nothing(spark):
    mixture = calibrate(
        make_corpus_df(spark, []), {"source": TemperedWeights(), "lang": {"en": 1}}
    )
    result_df = mixture.draw(make_corpus_df(spark, [(1, "a", "en", 5)]), key=["doc_id"])
    assert collect_sorted_tuples(result_df.select("probability", "sampled")) == [
        (0.0, False)
    ]


@pytest.mark.parametrize("targets", [{}, {"source": {"a": -1}}])
def test_rejects_invalid_targets(spark, targets):
    with pytest.raises(ValueError):
        calibrate(make_corpus_df(spark, []), targets)


def test_topic_assignment_uses_full_text_vocabulary(spark):
    originals = [generate_text(seed, 301) for seed in range(40)]
    reworded = [" of ".join(reversed(plain_words(text))) for text in originals]
    texts = [*originals, *reworded, *EDGE_CASE_TEXTS, generate_text(99, 400_000)]
    results = by_id(
        with_topics(add_conflicting_columns(make_documents_df(spark, texts), "topic"))
    )
    counts, topics = (
        [results[doc_id][name] for doc_id in sorted(results)]
        for name in ("n_tokens", "topic")
    )
    assert counts == [len(plain_words(text)) for text in texts]
    assert topics[:40] == topics[40:80] and set(topics) == set(range(8))
    assert topics[80:83] == [0, 0, 0]


def test_mixture_draws_meets_tempered_targets_for_all_margins(spark):
    results = [
        {**row, "all": 1}
        for row in by_id(mixture_draws(spark, data_dir("sf0.01"))).values()
    ]
    assert len(results) == len(read_test_rows("documents"))
    for margin in ("source", "lang", "topic"):
        available_tokens = sum_tokens_by(results, margin, "all")
        scale = (
            0.6
            * available_tokens.total()
            / sum(tokens**0.7 for tokens in available_tokens.values())
        )
        target_totals = {
            level: scale * tokens**0.7 for level, tokens in available_tokens.items()
        }
        assert sum_tokens_by(results, margin, "probability") == approx(target_totals)
