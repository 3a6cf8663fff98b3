"""Cluster mentors by activity mix so that each can be compared with similar peers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook import wording
from hourbook.concurrency import run_concurrently
from hourbook.functions.text import ascii_lower, contains_any
from hourbook.sources.scratch import materialize
from hourbook.sources.tables import Table

_SHARE_KEYWORDS = {
    "session_share": wording.SESSION_WORDS,
    "chat_share": wording.CHAT_WORDS,
    "report_share": (*wording.REPORT_WORDS, wording.REPORT_LABEL),
}
# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def work_patterns(
    sheet: DataFrame, summary: Table, num_clusters: int = 4, min_lines: int = 20
) -> DataFrame:
    """Return activity shares and a `pattern` cluster id per mentor with at least `min_lines` lines.

    Each cluster's size and mean session, chat and report shares are written to `summary`.
    """
    clustered = _cluster_mentors(
        materialize(_compute_activity_shares(sheet, min_lines), "mentor-shares"),
        num_clusters,
    )
    means = (F.avg(name).alias(name) for name in _SHARE_KEYWORDS)
    summary.write(
        clustered.groupBy("pattern").agg(F.count("*").alias("mentor_count"), *means)
    )
    return clustered


def _cluster_mentors(mentors: DataFrame, num_clusters: int) -> DataFrame:
    shares = F.array(*_SHARE_KEYWORDS)
    distinct_shares = sorted(
        row[0] for row in mentors.select(shares).distinct().take(num_clusters + 1)
    )
    if len(distinct_shares) <= num_clusters:
        # Skip k-means: each distinct share vector can have its own cluster.
        return mentors.withColumn(
            "pattern", F.array_position(F.lit(distinct_shares), shares).cast("int") - 1
        )

    features = VectorAssembler(
        inputCols=list(_SHARE_KEYWORDS), outputCol="features"
    ).transform(mentors)
    estimators = [KMeans(k=num_clusters, seed=seed, maxIter=100) for seed in _SEEDS]
    models = run_concurrently(
        mentors.sparkSession, lambda estimator: estimator.fit(features), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return (
        best_model.transform(features)
        .drop("features")
        .withColumnRenamed("prediction", "pattern")
    )


def _compute_activity_shares(sheet: DataFrame, min_lines: int) -> DataFrame:
    line_count = F.count("*")
    shares = (
        (F.count_if(contains_any(F.col("label"), keywords)) / line_count).alias(name)
        for name, keywords in _SHARE_KEYWORDS.items()
    )
    return (
        sheet.filter("logged_by IS NOT NULL")
        .withColumn("label", ascii_lower("entry_label"))
        .groupBy("logged_by")
        .agg(line_count.alias("line_count"), *shares)
        .filter(F.col("line_count") >= min_lines)
    )
