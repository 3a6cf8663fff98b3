"""Test text metrics against a Python reference and learned rules against held-out labels."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from hourbook.llm.corpus import read_table
from hourbook.llm.decision_lists import (
    Condition,
    SequentialCoveringLearner,
    DecisionList,
    Rule,
)
from hourbook.llm.quality import apply_quality_rules, learn_rules
from hourbook.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_test_rows,
    make_documents_df,
    plain_words,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import columns, data_dir, collect_sorted_tuples

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_metrics(text: str | None) -> tuple:
    words = plain_words(text)
    lines = [line for line in (text or "").split("\n") if plain_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_for_edge_case_and_long_texts_with_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a a", "x\n\n\nx\nx \n \n \nx\r\n#*$%&|<>"]
    texts += ["ab c d a bc d", generate_text(1, 100_000), "spam " * 100_000]
    docs = add_conflicting_columns(
        make_documents_df(spark, texts), "n_words", "kept", "words", "symbol_share"
    )
    metrics_df = apply_quality_rules(docs, DecisionList()).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert collect_sorted_tuples(metrics_df) == [
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_quality_thresholds_are_inclusive(spark):
    def make_words(count: int, prefix: str) -> str:
        return " ".join(f"{prefix}{i}" for i in range(count))

    half_repeated = f"{make_words(15, 'a')} {make_words(30, 'b')} {make_words(15, 'a')}"
    texts = [
        make_words(49, "a"),
        make_words(50, "a"),
        half_repeated,
        half_repeated.replace(" b7 ", " "),
    ]
    result_df = apply_quality_rules(
        documents(spark, [*enumerate(texts), (1, texts[1])]), DecisionList()
    )
    expected = [(0, False), (1, True), (1, True), (2, True), (3, False)]
    assert collect_sorted_tuples(result_df.select("doc_id", "kept")) == expected


def test_sequential_covering_recovers_rules_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = rng.random((4_000, 4))
    a, b, c, _ = features.T
    labels = ((a > 0.6) & (b <= 0.5) | (c > 0.9)) ^ (rng.random(4_000) < 0.03)
    rules = (
        SequentialCoveringLearner(min_hits=10)
        .learn(["a", "b", "c", "noise"], features, labels)
        .rules
    )
    actual = [
        sorted(
            (cond.feature, cond.is_above, round(cond.threshold, 1))
            for cond in rule.conditions
        )
        for rule in rules
    ]
    assert sorted(actual) == [[("a", True, 0.6), ("b", False, 0.5)], [("c", True, 0.9)]]


@pytest.mark.parametrize("labels", [[], [True] * 6, [False] * 6, [True, False] * 3])
def test_learns_no_rules_from_constant_features(labels):
    features = np.ones((len(labels), 1))
    assert (
        SequentialCoveringLearner().learn(["a"], features, np.array(labels, bool))
        == DecisionList()
    )


def test_rules_apply_in_order_after_json_round_trip(spark):
    specific_rule = Rule((Condition("a", True, 1.5), Condition("b", False, 0.0)), 3, 0)
    general_rule = Rule((Condition("a", True, 1.0),), 2, 1)
    rules = DecisionList.from_json(
        DecisionList((specific_rule, general_rule)).to_json()
    )
    assert rules.rules == (specific_rule, general_rule)
    result_df = columns(spark, a=[1.0, 2.0, 3.0], b=[0.0, 0.0, 1.0]).select(
        "a", rules.first_match()
    )
    assert collect_sorted_tuples(result_df) == [
        (1.0, None),
        (2.0, "a > 1.5 AND b <= 0.0"),
        (3.0, "a > 1.0"),
    ]


def test_learn_rules_handles_dirty_labels_and_respects_max_examples(spark):
    low_quality = [
        (seed, generate_text(seed, 80).replace(" ", " | ")) for seed in range(12)
    ]
    high_quality = [(seed, generate_text(seed, 80)) for seed in range(12, 40)]
    docs = documents(
        spark, [*low_quality, *high_quality, (None, generate_text(50, 80)), (60, None)]
    )
    labels = columns(
        spark,
        doc_id=[*range(40), 0, 20, None, 60, 99],
        quality=[*[0] * 12, *[1] * 28, 1, None, 0, 0, 0],
    )
    [rule] = learn_rules(
        add_conflicting_columns(docs, "is_poor"),
        add_conflicting_columns(labels, "text"),
    ).rules
    assert (rule.hits, rule.false_alarms) == (12, 0)
    [rule] = learn_rules(docs, labels, max_examples=20).rules
    assert rule.hits < 12


def test_empty_input_returns_no_rules_and_no_rows(spark):
    docs = documents(spark, [])
    rules = learn_rules(docs, columns(spark, doc_id=[1], quality=[0]))
    assert rules == DecisionList()
    assert apply_quality_rules(docs, rules).collect() == []


def test_predictions_agree_with_held_out_labels(spark):
    docs, labels = (
        read_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    rules = learn_rules(docs, labels.filter("doc_id % 2 = 0"))
    held_out_df = apply_quality_rules(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), rules
    )
    confusion_matrix = Counter(
        collect_sorted_tuples(
            held_out_df.filter("NOT base_failed").select("quality", "kept")
        )
    )
    assert confusion_matrix[1, True] > 200 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 20 * confusion_matrix[0, True]


def test_quality_verdicts_matches_reference_metrics_without_python_udfs(spark):
    result_df = quality_verdicts(spark, data_dir("sf0.01"))
    expected = [
        (row["doc_id"], *compute_reference_metrics(row["text"]))
        for row in read_test_rows("documents")
    ]
    assert collect_sorted_tuples(result_df.select("doc_id", *METRIC_COLUMNS)) == sorted(
        expected
    )
    plan = get_executed_plan(result_df.filter("kept"))
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("sort_array") == 1
