"""Category classifier trained on manually labelled lines, for entry labels that no rule matches."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions.entries import given_category
from hourbook.models.features import (
    is_held_out,
    model_input,
    with_features,
    with_prediction,
    with_terms,
)
from hourbook.models.store import ModelStore
from hourbook.operators.sizes import repartition_for_cores
from hourbook.sources.scratch import scratch_scope, materialize

_ITERATIONS = 20
# Regularization strength, in lines. Manual labels are noisy, so avoid overfitting to rare words.
_REGULARIZATION_LINES = 5


def train(sheet: DataFrame, store: ModelStore) -> None:
    """Fit a multinomial logistic regression to all labelled lines and save it."""
    labelled = (
        sheet.filter(given_category().isNotNull())
        .groupBy(_build_input(), "category")
        .count()
    )
    with scratch_scope(sheet.sparkSession):
        # Labels are highly repetitive, so train on distinct inputs weighted by their counts.
        examples = materialize(with_terms(labelled), "category-examples")
        class_counts = examples.groupBy("category").agg(
            F.sum("count").alias("line_count")
        )
        count_by_category = dict(class_counts.collect())
        categories = sorted(count_by_category)
        model = None
        if categories:
            label = F.array_position(F.lit(categories), F.col("category")) - 1
            regression = LogisticRegression(
                family="multinomial",
                weightCol="count",
                maxIter=_ITERATIONS,
                regParam=_REGULARIZATION_LINES / sum(count_by_category.values()),
                standardization=False,
                rawPredictionCol="",
                probabilityCol="",
            )
            model = regression.fit(with_features(examples).withColumn("label", label))
        store.save(model, class_counts, categories=categories)


def predict(sheet: DataFrame, store: ModelStore) -> DataFrame:
    """Add `predicted_category` using the saved model; null if there was no training data."""
    path = store.fitted_path()
    if path is None:
        return sheet.withColumn("predicted_category", F.lit(None).cast("string"))
    scored = with_prediction(
        sheet.select("*", _build_input()), LogisticRegressionModel.load(path)
    )
    category = F.get(
        F.lit(store.table.noted("categories")), F.col("prediction").cast("int")
    )
    return scored.select(*sheet.columns, category.alias("predicted_category"))


def train_category_model(
    sheet: DataFrame, holdout_start: date, store: ModelStore
) -> DataFrame:
    """Train on lines before `holdout_start`, classify all lines, and report the holdout error."""
    input_cols = (
        "entry_label",
        "ps_number",
        "duration_minutes",
        "duration_hours",
        "category",
    )
    lines = sheet.select(
        "line_id", is_held_out(holdout_start).alias("held_out"), *input_cols
    )
    train(lines.filter("NOT held_out"), store)
    predictions = predict(repartition_for_cores(lines, ["line_id"]), store).select(
        "line_id",
        "held_out",
        given_category().alias("given_category"),
        "predicted_category",
    )
    store.report(
        predictions.filter("held_out AND given_category IS NOT NULL").selectExpr(
            "count(*) AS held_out_lines",
            "avg(int(predicted_category != given_category)) AS error_rate",
        )
    )
    return predictions


def _build_input() -> Column:
    minutes = F.coalesce("duration_minutes", F.col("duration_hours") * 60)
    return model_input(length=F.floor(F.log2(minutes) + 0.5))
