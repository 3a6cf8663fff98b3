"""Queries that train models on a data folder. Models and reports go to a new shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourbook.models import absences, categories, durations, forecast, patterns, themes
from hourbook.models.store import ModelStore
from hourbook.sources.folder import DataFolder
from hourbook.sources.scratch import new_scratch_folder
from hourbook.sources.tables import Table


def learn_entry_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every line, holding out lines from the last full week onward."""
    data = DataFolder(spark, data_dir)
    return categories.train_category_model(
        data.sheet, data.limits.last_full_week, _create_model_store(spark)
    )


def expected_entry_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a duration for every line, holding out lines from the last full week onward."""
    data = DataFolder(spark, data_dir)
    return durations.expected_minutes(
        data.sheet, data.limits.last_full_week, _create_model_store(spark)
    )


def no_show_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each student's risk of missing a meeting in the second half of the month."""
    data = DataFolder(spark, data_dir)
    return absences.predict_no_show_risk(
        data.sheet, data.limits, _create_model_store(spark)
    )


def mentor_work_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster mentors into four groups by their shares of sessions, chats and reports."""
    summary = Table(spark, new_scratch_folder(spark, "work-patterns"))
    return patterns.work_patterns(DataFolder(spark, data_dir).sheet, summary)


def forecast_daily_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each manager's daily minutes for the last full week from the prior three weeks."""
    data = DataFolder(spark, data_dir)
    return forecast.daily_minutes(data.sheet, data.limits.last_full_week)


def discover_label_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find themes among the export's labels that match no audit keyword."""
    return themes.label_themes(DataFolder(spark, data_dir).export)


def _create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, new_scratch_folder(spark, "model"))
