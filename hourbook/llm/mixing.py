"""Sample a corpus so that its token distribution matches target weights on several margins.

Spark aggregates token counts per cell, such as a (source, language, topic) combination. Observed
cells are fitted to the targets by raking, and each document is sampled with its cell's probability.
Texts are shuffled only if the cell table is too large to broadcast. That case uses a regular join,
so adaptive query execution can split a skewed cell.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hourbook.llm.columns import temp_column_name
from hourbook.llm.raking import (
    join_levels,
    rake,
    rake_distributed,
    allocate_budget,
    allocate_budget_distributed,
)
from hourbook.sources.scratch import materialize, materialize_with_cleanup

log = logging.getLogger(__name__)

# Size limits for raking the cell table in memory and for broadcasting it.
# Larger tables get the same result through distributed joins.
GATHERED_BYTES = 128 * 1024**2
BROADCAST_BYTES = 32 * 1024**2
_DRAW_BITS = 53

# Weights by level. The None key pools null and all unlisted levels.
Weights = Mapping[Hashable, float]


@dataclass(frozen=True)
class TemperedWeights:
    """Weights that flatten a margin by raising each level's corpus token count to `exponent`.

    Every level, including null, is fitted to its own goal, regardless of cardinality.
    """

    exponent: float = 0.7


Targets = Mapping[str, Weights | TemperedWeights]


class LevelFit(NamedTuple):
    """A level's token counts: available in the corpus, targeted, and expected in the sample."""

    margin: str
    level: Hashable
    available: float
    goal: float
    expected: float


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling probabilities.

    `cells` has one row per observed cell, with its `tokens` and `probability`, plus `level_n` and
    that level's `goal_n` for the n-th margin.
    """

    targets: Targets
    cells: DataFrame
    is_broadcast: bool

    @property
    def probabilities(self) -> np.ndarray:
        """Collect all cell probabilities to the driver."""
        sorted_df = self.cells.orderBy(*_margin_column_names("level", self.targets))
        return sorted_df.select("probability").toArrow()[0].to_numpy()

    @property
    def fit(self) -> list[LevelFit]:
        """Collect fit statistics comparing each observed level with its goal."""
        return [
            self._named(m, row)
            for m in self.targets
            for row in self._fit_of(m).collect()
        ]

    def draw(
        self,
        docs_df: DataFrame,
        *,
        key: Sequence[str] = ("doc_id", "text"),
        seed: int = 0,
    ) -> DataFrame:
        """Add or replace `probability` and `sampled`. A cell that was not fitted has probability 0.

        Sampling uses a hash of the seed and the `key` columns, which may be null. It is therefore
        deterministic across retries and partitionings, and rows with equal keys share one draw.
        """
        cell_col = temp_column_name()
        probability_col = temp_column_name()
        # A struct join key makes the comparison of levels null-safe.
        join_key = F.struct(*_margin_column_names("level", self.targets))
        lookup_df = self.cells.select(join_key, "probability").toDF(
            cell_col, probability_col
        )
        hinted_df = (
            F.broadcast(lookup_df) if self.is_broadcast else lookup_df.hint("merge")
        )
        probability = F.coalesce(probability_col, F.lit(0.0))
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 64 - _DRAW_BITS)
        return (
            docs_df.join(
                hinted_df,
                F.struct(*_level_columns(self.targets)) == F.col(cell_col),
                "left",
            )
            .withColumns(
                {
                    "probability": probability,
                    "sampled": uniform < probability * 2**_DRAW_BITS,
                }
            )
            .drop(cell_col, probability_col)
        )

    def _fit_of(self, margin: str) -> DataFrame:
        margin_idx = list(self.targets).index(margin)
        return self.cells.groupBy(f"level_{margin_idx}").agg(
            F.sum("tokens").alias("available"),
            F.max(f"goal_{margin_idx}").alias("goal"),
            F.sum(F.col("tokens") * F.col("probability")).alias("expected"),
        )

    def _named(self, margin: str, row: Row) -> LevelFit:
        target = self.targets[margin]
        level = (
            row[0]
            if isinstance(target, TemperedWeights)
            else _level_names(target)[row[0]]
        )
        return LevelFit(margin, level, *row[1:])

    def _warn_of_misses(self) -> None:
        for margin in self.targets:
            off_target_df = self._fit_of(margin).filter(
                "abs(expected - goal) > 0.01 * goal"
            )
            if count := off_target_df.count():
                example = self._named(margin, off_target_df.first())
                log.warning(
                    "targets conflict: %d levels miss their goal, as %s", count, example
                )


def calibrate(
    docs_df: DataFrame,
    targets: Targets,
    *,
    tokens: str = "n_tokens",
    budget_share: float = 0.6,
) -> Mixture:
    """Fit probabilities that sample `budget_share` of all tokens and match each margin's target.

    `targets` maps each margin column to its relative weights. Sampling is without replacement: a
    level with too few tokens is included in full and its shortfall is redistributed to the others.
    If margins conflict, the first is matched most closely and a warning is logged.

    With explicit weights, null and unlisted levels are pooled and have weight 0 unless one is given
    for None. Null or negative token counts are treated as 0, and those rows still get their cell's
    probability. All rows are counted, including duplicates and very long documents. Empty input
    yields a mixture that samples nothing. Only the margin and token count columns are read. The
    mixture's cells are materialized in the shared directory.
    """
    if not targets or not 0 < budget_share <= 1:
        raise ValueError("a mixture needs a margin, and a budget above 0 and at most 1")
    for target in targets.values():
        if not isinstance(target, TemperedWeights) and not all(
            0 <= w < math.inf for w in target.values()
        ):
            raise ValueError(f"weights must be finite and not negative: {target}")
    spark = docs_df.sparkSession

    def fit_cells() -> DataFrame:
        token_count = F.greatest(F.col(tokens).cast("long"), F.lit(0)).alias("tokens")
        by_cell = docs_df.select(*_level_columns(targets), token_count).groupBy(
            *_margin_column_names("level", targets)
        )
        counts_df = materialize(
            by_cell.agg(F.sum("tokens").cast("double").alias("tokens")), "cells"
        )
        if _estimate_memory_bytes(counts_df, targets) > GATHERED_BYTES:
            return _fit_by_joins(counts_df, targets, budget_share)
        return spark.createDataFrame(
            _fit_in_memory(counts_df.toArrow(), targets, budget_share)
        )

    cells_df = materialize_with_cleanup(spark, fit_cells, "mixture")
    mixture = Mixture(
        dict(targets),
        cells_df,
        _estimate_memory_bytes(cells_df, targets) <= BROADCAST_BYTES,
    )
    mixture._warn_of_misses()
    return mixture


def _fit_in_memory(cells: pa.Table, targets: Targets, budget_share: float) -> pa.Table:
    """Rake the cells on the driver, adding a goal column per margin and `probability`."""
    level_cols = _margin_column_names("level", targets)
    cells = cells.sort_by([(level_col, "ascending") for level_col in level_cols])
    available_tokens = cells["tokens"].to_numpy()
    level_codes, weights = [], []
    for level_col, target in zip(level_cols, targets.values()):
        if isinstance(target, TemperedWeights):
            encoded = (
                cells[level_col]
                .combine_chunks()
                .dictionary_encode(null_encoding="encode")
            )
            level_codes.append(encoded.indices.to_numpy().astype(np.intp))
            weights.append(
                np.bincount(level_codes[-1], available_tokens, 1)
                ** float(target.exponent)
            )
        else:
            level_codes.append(cells[level_col].to_numpy())
            weights.append(np.array(_level_weights(target)))

    is_eligible = np.all(
        [w[codes] > 0 for w, codes in zip(weights, level_codes)], axis=0
    )
    usable_tokens = available_tokens * is_eligible
    budget = min(budget_share * available_tokens.sum(), usable_tokens.sum())
    goals = [
        allocate_budget(budget, w, np.bincount(codes, usable_tokens, len(w)))
        for w, codes in zip(weights, level_codes)
    ]
    for goal_col, goal, codes in zip(
        _margin_column_names("goal", targets), goals, level_codes
    ):
        cells = cells.append_column(goal_col, pa.array(goal[codes], pa.float64()))
    return cells.append_column(
        "probability", pa.array(rake(usable_tokens, level_codes, goals) * is_eligible)
    )


def _fit_by_joins(
    cells_df: DataFrame, targets: Targets, budget_share: float
) -> DataFrame:
    """Fit like `_fit_in_memory` for any number of cells and levels, collecting only totals."""
    level_cols, weight_cols, goal_cols = (
        _margin_column_names(kind, targets) for kind in ("level", "weight", "goal")
    )
    weighted_df = cells_df
    for level_col, weight_col, target in zip(level_cols, weight_cols, targets.values()):
        if isinstance(target, TemperedWeights):
            weight = F.pow(F.sum("tokens"), float(target.exponent))
        else:
            weight = F.lit(_level_weights(target))[F.col(level_col)]
        weighted_df = join_levels(
            weighted_df,
            cells_df.groupBy(level_col).agg(weight.alias(weight_col)),
            level_col,
        )

    is_eligible = F.array_min(F.array(*weight_cols)) > 0
    usable_tokens = F.when(is_eligible, F.col("tokens")).otherwise(0.0)
    with_goals_df = weighted_df = materialize(
        weighted_df.withColumn("usable", usable_tokens), "weighted-cells"
    )
    total, usable_total = weighted_df.agg(F.sum("tokens"), F.sum("usable")).first()
    budget = min(budget_share * total, usable_total)
    for level_col, weight_col, goal_col in zip(level_cols, weight_cols, goal_cols):
        agg_exprs = F.max(weight_col).alias("weight"), F.sum("usable").alias(
            "available"
        )
        levels_df = materialize(
            weighted_df.groupBy(level_col).agg(*agg_exprs), "levels"
        )
        allocation = allocate_budget_distributed(budget, levels_df).alias(goal_col)
        with_goals_df = join_levels(
            with_goals_df, levels_df.select(level_col, allocation), level_col
        )

    raked_df = rake_distributed(
        materialize(with_goals_df, "aimed-cells"), "usable", level_cols, goal_cols
    )
    probability = F.when(is_eligible, F.col("probability")).otherwise(0.0)
    return raked_df.select(
        *cells_df.columns, *goal_cols, probability.alias("probability")
    )


def _estimate_memory_bytes(cells_df: DataFrame, targets: Targets) -> int:
    """Estimate the fitted cells' in-memory size, which compressed file sizes do not reflect."""
    level_strings = (
        F.col(level_col).cast("string")
        for level_col in _margin_column_names("level", targets)
    )
    row_bytes = F.octet_length(F.concat_ws("", *level_strings)) + 16 * (
        len(targets) + 1
    )
    return cells_df.agg(F.sum(row_bytes)).first()[0] or 0


def _margin_column_names(kind: str, targets: Targets) -> list[str]:
    return [f"{kind}_{i}" for i in range(len(targets))]


def _level_names(weights: Weights) -> list[Hashable]:
    return [None, *(level for level in weights if level is not None)]


def _level_weights(weights: Weights) -> list[float]:
    return [float(weights.get(name, 0)) for name in _level_names(weights)]


def _level_columns(targets: Targets) -> list[Column]:
    """Build a level column per margin.

    The level is the raw value for tempered weights, or its index in `_level_names` for explicit
    weights.
    """
    levels = []
    for level_col, (margin, target) in zip(
        _margin_column_names("level", targets), targets.items()
    ):
        level = F.col(margin)
        if not isinstance(target, TemperedWeights):
            _, *named_levels = _level_names(target)
            level = (
                F.zeroifnull(F.array_position(F.lit(named_levels), level))
                if named_levels
                else F.lit(0)
            )
            level = level.cast("int")
        levels.append(level.alias(level_col))
    return levels
