"""Predict student no-shows in the second half of the month from activity in the first half."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook import wording
from hourbook.concurrency import run_concurrently
from hourbook.functions.entries import (
    is_absence,
    is_held_session,
    is_student_line,
    work_day,
)
from hourbook.models.store import ModelStore
from hourbook.operators.quantiles import value_ranks
from hourbook.policy import Policy
from hourbook.sources.scratch import materialize

_EARLY_DAYS = 15
_FOLDS = 4
_REG_PARAM = 1e-3
_TOLERANCE = 1e-4
_COUNT_COLUMNS = ("early_lines", "early_absences", "early_sessions", "early_marked")


def predict_no_show_risk(
    sheet: DataFrame, policy: Policy, store: ModelStore
) -> DataFrame:
    """Predict each student's probability of a later absence and write the ROC AUC to `store`.

    Predictions are out-of-fold to avoid target leakage: students are split into folds, and each
    fold is scored by a logistic regression trained on the other folds.
    """
    students = materialize(_build_student_features(sheet, policy), "student-histories")
    # Collapse students with identical counts into one weighted example to keep training sets small.
    grouped = students.groupBy("fold", "missed_later", *_COUNT_COLUMNS)
    examples = materialize(grouped.count(), "risk-examples")
    log_odds = run_concurrently(
        sheet.sparkSession, lambda fold: _fit_fold(examples, fold), range(_FOLDS)
    )
    risk = 1 / (1 + F.exp(-F.get(F.array(*log_odds), "fold")))
    predictions = students.select(
        "ps_number", "early_lines", "early_absences", "missed_later", risk.alias("risk")
    )
    store.report(accuracy(predictions))
    return predictions


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics: student count, no-show rate, mean risk and ROC AUC."""
    single_group = predictions.withColumn("everyone", F.lit(True))
    ranks = value_ranks(
        single_group, ["everyone"], "risk", F.count_if("missed_later").alias("missed")
    )
    totals = ranks.selectExpr(
        "coalesce(sum(value_rows), 0) AS students",
        "double(sum(missed)) AS missed",
        "sum(risk * value_rows) AS risk",
        "sum(missed * (last_rank - (value_rows - 1) / 2)) AS rank_sum",
    )
    # Mann-Whitney U statistic, using the average rank for tied scores.
    u_statistic = "rank_sum - missed * (missed + 1) / 2"
    return totals.selectExpr(
        "students",
        "missed / students AS missed_share",
        "risk / students AS mean_risk",
        f"try_divide({u_statistic}, missed * (students - missed)) AS roc_area",
    )


def _build_student_features(sheet: DataFrame, policy: Policy) -> DataFrame:
    cutoff_date = F.lit(policy.month_start + timedelta(days=_EARLY_DAYS))
    day = F.col("day")
    lines = sheet.filter(is_student_line()).select(
        "ps_number",
        work_day().alias("day"),
        is_absence().alias("is_absence"),
        is_held_session().alias("is_session"),
        (F.col("category") == wording.NO_SHOW).alias("is_marked"),
    )
    return (
        lines.filter(day.between(F.lit(policy.month_start), F.lit(policy.month_end)))
        .withColumn("is_early", day < cutoff_date)
        .groupBy("ps_number")
        .agg(
            F.expr("count_if(is_early) AS early_lines"),
            F.expr("count_if(is_early AND is_absence) AS early_absences"),
            F.expr("count_if(is_early AND is_session) AS early_sessions"),
            F.expr("count_if(is_early AND is_marked) AS early_marked"),
            F.expr("count_if(NOT is_early AND is_absence) > 0 AS missed_later"),
        )
        .filter("early_lines > 0")
        .withColumn("fold", F.pmod(F.xxhash64("ps_number"), _FOLDS).cast("int"))
    )


def _fit_fold(examples: DataFrame, fold: int) -> Column:
    """Train on all folds except `fold` and return an expression for the log odds of an absence."""
    features = {name: F.log1p(name) for name in _COUNT_COLUMNS}
    # A pseudo-observation of weight 0.5 per class keeps the fit defined when a class is missing.
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS missed_later",
        *(f"0L AS {name}" for name in _COUNT_COLUMNS),
        "0.5D AS count",
    )
    train_df = examples.filter(F.col("fold") != fold).drop("fold").unionByName(prior)
    train_df = train_df.withColumns(
        {**features, "label": F.col("missed_later").cast("double")}
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regression = LogisticRegression(
        weightCol="count", regParam=_REG_PARAM, tol=_TOLERANCE
    )
    model = regression.fit(assembler.transform(train_df))
    terms = (
        value * float(weight)
        for value, weight in zip(features.values(), model.coefficients)
    )
    return reduce(add, terms) + model.intercept
