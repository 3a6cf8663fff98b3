"""Iterative proportional fitting of sampling probabilities (Deming and Stephan, 1940).

A cell is one combination of levels, such as a source, a language and a topic. Its probability is
the product of one factor per level, clipped at 1. Factors are rescaled one margin at a time so that
each level's expected token count meets its target. The `_distributed` functions do the same on
DataFrames, for when there are too many cells to collect to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.llm.columns import temp_column_name
from hourbook.sources.scratch import IterationCheckpointer

_TOLERANCE = 1e-9
_MAX_ROUNDS = 1000
# Probabilities this small are indistinguishable from 0 when sampling.
_LOG_EPSILON = math.log(2**-53)


def allocate_budget(
    budget: float, weights: np.ndarray, available: np.ndarray
) -> np.ndarray:
    """Allocate a budget by weight, capping levels at `available` and redistributing the excess."""
    is_capped = np.zeros(len(weights), bool)
    while (uncapped_weights := np.where(is_capped, 0, weights)).any():
        targets = (
            (budget - available[is_capped].sum())
            * uncapped_weights
            / uncapped_weights.sum()
        )
        if not (targets > available).any():
            return np.where(is_capped, available, targets)
        is_capped |= targets > available
    return np.where(is_capped, available, 0.0)


def allocate_budget_distributed(budget: float, levels: DataFrame) -> Column:
    """Compute each level's target from its `weight` and `available` columns, like `allocate_budget`."""
    weight = F.col("weight")
    available = F.col("available")
    rate = 0.0
    while True:
        is_capped = available < rate * weight
        sums = F.sum(F.when(is_capped, available).otherwise(0)), F.sum(
            F.when(~is_capped, weight)
        )
        allocated, uncapped_weight = levels.agg(*sums).first()
        if not uncapped_weight or (budget - allocated) / uncapped_weight <= rate:
            return F.least(available, rate * weight)
        rate = (budget - allocated) / uncapped_weight


def rake(
    tokens: np.ndarray,
    levels: Sequence[np.ndarray],
    targets: Sequence[np.ndarray],
    *,
    tolerance: float = _TOLERANCE,
    max_rounds: int = _MAX_ROUNDS,
) -> np.ndarray:
    """Fit each cell's probability from its `tokens`, its level in each margin and the level targets.

    If the targets conflict, the first margin takes priority: a final phase fits it alone. Iteration
    stops once all targets are met, or the only cells still changing stay at probability 0 or 1.
    """
    # Work in log space so that factors for conflicting targets can diverge without overflowing.
    log_product = np.zeros(len(tokens))
    margins = list(zip(levels, targets))
    for active_margins in (margins[::-1], margins[:1]):
        for _ in range(max_rounds):
            previous, max_residual = log_product.copy(), 0.0
            for level, target in active_margins:
                steps, residuals = _compute_scaling_steps(
                    tokens, log_product, level, target
                )
                log_product += steps[level]
                max_residual = max(max_residual, np.abs(residuals).max())
            increase = np.where(previous > 0, 0, log_product - previous)
            decrease = np.where(previous < _LOG_EPSILON, 0, previous - log_product)
            if (
                min(max_residual, np.maximum(increase, decrease).max(initial=0))
                < tolerance
            ):
                break
    return _clipped_probability(log_product)


def rake_distributed(
    cells: DataFrame,
    tokens: str,
    levels: Sequence[str],
    targets: Sequence[str],
    *,
    tolerance: float = _TOLERANCE,
    max_rounds: int = _MAX_ROUNDS,
) -> DataFrame:
    """Add a fitted `probability` to cells with token, level and target columns, like `rake`.

    Each margin update takes one pass over the cells, which are checkpointed to the shared folder.
    """
    checkpointer = IterationCheckpointer(
        cells.withColumn("log_product", F.lit(0.0)), "raking"
    )
    margins = [
        (level, target, temp_column_name()) for level, target in zip(levels, targets)
    ]
    previous = F.col("before")
    log_product = F.col("log_product")
    increase = F.when(previous > 0, 0).otherwise(log_product - previous)
    decrease = F.when(previous < _LOG_EPSILON, 0).otherwise(previous - log_product)
    for active_margins in (margins[::-1], margins[:1]):
        errors = F.array_max(
            F.array(*(residual for *_, residual in active_margins))
        ), F.greatest(increase, decrease)
        max_errors = [F.zeroifnull(F.max(error)) for error in errors]
        for _ in range(max_rounds):
            checkpointer.state = checkpointer.state.withColumn("before", log_product)
            for margin in active_margins:
                checkpointer.advance(partial(_apply_scaling_step, tokens, *margin))
            if min(checkpointer.state.agg(*max_errors).first()) < tolerance:
                break
    return checkpointer.state.select(
        *cells.columns, _clipped_probability_column().alias("probability")
    )


def join_levels(cells: DataFrame, levels: DataFrame, level: str) -> DataFrame:
    """Left join `cells` to `levels` on the `level` column, using null-safe equality."""
    join_key = temp_column_name()
    join_condition = F.col(level).eqNullSafe(F.col(join_key))
    return cells.join(
        levels.withColumnRenamed(level, join_key), join_condition, "left"
    ).drop(join_key)


def _compute_scaling_steps(
    tokens: np.ndarray, log_product: np.ndarray, level: np.ndarray, goal: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each level's scaling step and its residual from the target, both in log space.

    Clipped cells do not respond to their factor, so scaling by the residual would converge slowly
    for a small level that is almost fully sampled. Instead, unclipped cells absorb the whole residual,
    with downward steps limited so that clipped cells stay clipped. No step overshoots the target.
    """
    is_clipped = log_product > 0
    expected = tokens * _clipped_probability(log_product)
    fixed, free = (
        np.bincount(level, expected * mask, len(goal))
        for mask in (is_clipped, ~is_clipped)
    )
    slack = np.full(len(goal), np.inf)
    np.minimum.at(slack, level[is_clipped], log_product[is_clipped])
    is_scalable = (fixed + free > 0) & (goal > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        residuals = np.log(goal) - np.log(fixed + free)
        full_steps = np.where(
            (goal > fixed) & (free > 0), np.log(goal - fixed) - np.log(free), -np.inf
        )
    steps = np.maximum(full_steps, -slack)
    steps = np.where(
        residuals < 0, np.minimum(steps, residuals), np.maximum(steps, residuals)
    )
    return np.where(is_scalable, steps, 0), np.where(is_scalable, residuals, 0)


def _apply_scaling_step(
    tokens: str, level: str, goal: str, miss: str, cells: DataFrame
) -> DataFrame:
    """Scale one margin as in `_compute_scaling_steps`, storing absolute residuals in column `miss`."""
    is_clipped = F.col("log_product") > 0
    expected = F.col(tokens) * _clipped_probability_column()
    fixed, free = (
        F.sum(F.when(mask, expected).otherwise(0)) for mask in (is_clipped, ~is_clipped)
    )
    slack = F.min(F.when(is_clipped, F.col("log_product")))
    # The log of a non-positive value is null, which `least` and `greatest` ignore.
    residual = F.log(F.max(goal)) - F.log(fixed + free)
    step = F.greatest(F.log(F.max(goal) - fixed) - F.log(free), -slack)
    step = F.when(residual < 0, F.least(step, residual)).when(
        residual >= 0, F.greatest(step, residual)
    )
    steps = cells.groupBy(level).agg(
        F.zeroifnull(step).alias("step"), F.abs(residual).alias(miss)
    )
    joined = join_levels(cells.drop(miss), steps, level)
    return joined.withColumn("log_product", F.col("log_product") + F.col("step")).drop(
        "step"
    )


def _clipped_probability(log_product: np.ndarray) -> np.ndarray:
    return np.exp(np.minimum(log_product, 0))


def _clipped_probability_column() -> Column:
    return F.exp(F.least("log_product", F.lit(0.0)))
