"""Document quality filtering with two fixed rules plus rules learnt from labelled examples.

Statistics and rules are built-in Spark expressions, so evaluating a corpus takes one pass with no
shuffle and no Python on the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.llm.decision_lists import SequentialCoveringLearner, DecisionList
from hourbook.llm.text_statistics import with_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Length-normalized features, as (numerator, denominator) column pairs.
_RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}
FEATURES = ("n_words", *_RATIOS)


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 20_000,
    learner: SequentialCoveringLearner = SequentialCoveringLearner(),
) -> DecisionList:
    """Learn rules that identify documents labelled 0 among those that pass the fixed rules.

    Trains on the features of at most `max_examples` labelled documents, sampled by id hash. Null
    ids, null labels and labels with no matching document are ignored. A document with several
    labels uses the lowest. Returns no rules if the training set is empty or has only one class.
    """
    hash_order = [F.xxhash64("doc_id"), "doc_id"]
    valid_labels = (
        labels.select(doc_id, F.col(label).cast("int")).toDF("doc_id", "label").dropna()
    )
    # Only the lowest hashes can be sampled, so filter early to avoid shuffling and sorting the rest.
    fraction = (
        2
        * max_examples
        / max(valid_labels.agg(F.approx_count_distinct("doc_id")).first()[0], 1)
    )
    candidates = valid_labels.filter(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= fraction)
    sampled_labels = candidates.groupBy("doc_id").agg(
        (F.min("label") == 0).alias("is_poor")
    )
    sampled_labels = F.broadcast(
        sampled_labels.orderBy(*hash_order).limit(max_examples)
    )

    texts = (
        docs.select(doc_id, text).toDF("doc_id", "text").join(sampled_labels, "doc_id")
    )
    examples = (
        with_features(texts)
        .filter("NOT base_failed")
        .select("doc_id", "is_poor", *FEATURES)
    )
    # Duplicate document ids can fan out the join, so apply the limit again.
    rows = (
        examples.orderBy(*hash_order, *FEATURES)
        .limit(max_examples)
        .drop("doc_id")
        .collect()
    )
    training_data = np.array(rows, float).reshape(len(rows), 1 + len(FEATURES))
    return learner.learn(FEATURES, training_data[:, 1:], training_data[:, 0] == 1)


def apply_quality_rules(
    docs: DataFrame, rules: DecisionList, *, text: str = "text"
) -> DataFrame:
    """Add the `with_features` columns, `rejected_by` (first matching learnt rule or null) and `kept`.

    A document is kept unless `base_failed` is true or a rule matches. Each row is evaluated
    independently on its full text, so duplicates get the same result and empty input gives empty
    output. Null or empty text fails the minimum word count. Values equal to a threshold pass.
    Existing columns with the same names are replaced.
    """
    evaluated = with_features(docs, text=text).withColumn(
        "rejected_by", rules.first_match()
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.isnull("rejected_by"))


def with_features(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add text statistics, the `FEATURES` and a `base_failed` flag (too short or too repetitive)."""
    ratios = {
        name: F.col(num) / F.greatest(denom, F.lit(1))
        for name, (num, denom) in _RATIOS.items()
    }
    word_count = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    base_failed = (word_count < MIN_WORDS) | is_repetitive
    return with_statistics(docs, text).withColumns(
        {**ratios, "base_failed": base_failed}
    )
