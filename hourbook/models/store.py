"""Persist trained models and their evaluation metrics."""

from __future__ import annotations

import logging
import uuid
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from hourbook.sources.files import join_path
from hourbook.sources.tables import Table

log = logging.getLogger(__name__)


class ModelStore:
    """Storage for the current model, which is replaced only once a new one is fully written.

    Attributes:
        table: The model's tabular data. Its version metadata references the fitted MLlib model.
        accuracy: The latest evaluation metrics, as one row.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = str(folder)
        self.table = Table(spark, join_path(folder, "model"))
        self.accuracy = Table(spark, join_path(folder, "accuracy"))

    def save(self, fitted: MLWritable | None, df: DataFrame, **note: Any) -> None:
        """Save a model with its table and metadata; `fitted` is None if there was no training data."""
        name = f"fitted-{uuid.uuid4().hex}" if fitted else None
        if fitted:
            fitted.save(join_path(self.folder, name))
        self.table.write(df, fitted=name, **note)

    def fitted_path(self) -> str | None:
        """Return the path of the current MLlib model, or None if there was no training data."""
        if not self.table.latest():
            raise FileNotFoundError(f"no model has been trained in {self.folder}")
        name = self.table.noted("fitted")
        return join_path(self.folder, name) if name else None

    def report(self, metrics: DataFrame) -> None:
        """Save and log one row of evaluation metrics."""
        self.accuracy.write(metrics)
        log.info(
            "accuracy of %s: %s", self.folder, self.accuracy.read().first().asDict()
        )
