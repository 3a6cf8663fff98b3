"""Predict entry durations, to suggest a value where the duration is missing or implausible.

Expected minutes are a baseline, from a ridge regression of log minutes on the label's terms,
multiplied by a per-mentor pace factor. The number of pace factors grows with headcount, so they
are joined from a lookup table instead of being included in the regression.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.models.features import (
    is_held_out,
    model_input,
    with_features,
    with_prediction,
    with_terms,
)
from hourbook.models.store import ModelStore
from hourbook.operators.sizes import repartition_for_cores
from hourbook.operators.skew import lookup_join
from hourbook.sources.scratch import scratch_scope, materialize

MIN_MINUTES, MAX_MINUTES = 1, 720

_ITERATIONS = 25
# Pseudo-count, in lines, that shrinks each term's and mentor's effect toward zero.
_PRIOR_LINES = 3


def is_plausible_duration() -> Column:
    """Return whether the duration is between `MIN_MINUTES` and `MAX_MINUTES`; false if null."""
    return F.zeroifnull("duration_minutes").between(MIN_MINUTES, MAX_MINUTES)


def train(sheet: DataFrame, store: ModelStore) -> None:
    """Fit the model to all lines with a plausible duration and save it."""
    lines = sheet.filter(is_plausible_duration()).select(
        model_input(), "logged_by", F.log("duration_minutes").alias("log_minutes")
    )
    with scratch_scope(sheet.sparkSession):
        examples = lines.groupBy("input").agg(
            F.avg("log_minutes").alias("log_minutes"), F.count("*").alias("lines")
        )
        examples = materialize(with_terms(examples), "duration-examples")
        [line_count] = examples.agg(F.sum("lines")).first()
        if not line_count:
            store.save(None, lines.selectExpr("logged_by", "0D AS pace"))
            return
        regression = LinearRegression(
            labelCol="log_minutes",
            weightCol="lines",
            maxIter=_ITERATIONS,
            regParam=_PRIOR_LINES / line_count,
            standardization=False,
        )
        model = regression.fit(with_features(examples))
        store.save(model, _compute_pace_offsets(with_prediction(lines, model)))


def predict(sheet: DataFrame, store: ModelStore) -> DataFrame:
    """Add `expected_minutes` using the saved model; null if there was no training data."""
    path = store.fitted_path()
    if path is None:
        return sheet.withColumn("expected_minutes", F.lit(None).cast("double"))
    baseline = with_prediction(
        sheet.select("*", model_input()), LinearRegressionModel.load(path)
    )
    scored = lookup_join(
        baseline.drop("input"), store.table.read(), ["logged_by"], left_keys=sheet
    )
    minutes = F.exp(F.col("prediction") + F.zeroifnull("pace"))
    clipped = F.least(F.greatest(minutes, F.lit(MIN_MINUTES)), F.lit(MAX_MINUTES))
    return scored.select(*sheet.columns, clipped.alias("expected_minutes"))


def expected_minutes(
    sheet: DataFrame, holdout_start: date, store: ModelStore
) -> DataFrame:
    """Train on lines before `holdout_start`, predict all durations, and report the holdout MAE."""
    lines = repartition_for_cores(sheet, ["line_id"]).select(
        "line_id",
        is_held_out(holdout_start).alias("held_out"),
        is_plausible_duration().alias("plausible"),
        "duration_minutes",
        "entry_label",
        "logged_by",
        "ps_number",
    )
    train(lines.filter("NOT held_out"), store)
    predictions = predict(lines, store).drop("entry_label", "logged_by", "ps_number")
    store.report(
        predictions.filter("held_out AND plausible").selectExpr(
            "count(*) AS held_out_lines",
            "avg(abs(expected_minutes - duration_minutes)) AS mean_absolute_error",
        )
    )
    return predictions


def _compute_pace_offsets(scored: DataFrame) -> DataFrame:
    """Compute `pace`, the smoothed mean residual in log minutes, for each `logged_by`."""
    # Clip residuals to [-1, 1] (a factor of e) so that one outlier cannot dominate a mentor's pace.
    residual = F.expr("least(greatest(log_minutes - prediction, -1), 1)")
    pace = F.sum(residual) / (F.count("*") + _PRIOR_LINES)
    return scored.groupBy("logged_by").agg(pace.alias("pace"))
