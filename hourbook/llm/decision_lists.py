"""Learn an ordered list of threshold rules by sequential covering.

Each rule is grown on two thirds of the examples, adding one condition at a time by information
gain, then pruned to the prefix that scores best on the held-out third. Covered examples are removed
before the next rule is learned (Cohen, "Fast Effective Rule Induction", ICML 1995).
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """A predicate of the form `feature > threshold` or `feature <= threshold`."""

    feature: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold!r}"

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        """Evaluate the predicate on the feature's values."""
        return values > self.threshold if self.is_above else values <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with its true positive and false positive counts."""

    conditions: tuple[Condition, ...]
    hits: int
    false_alarms: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def holds(self) -> Column:
        """Build the rule's predicate over columns named after the features."""
        predicate = F.lit(True)
        for condition in self.conditions:
            predicate &= condition.holds(F.col(condition.feature))
        return predicate


@dataclass(frozen=True)
class DecisionList:
    """Rules that identify the positive class, in evaluation order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a CASE expression that returns the first matching rule as a string, or null."""
        if not self.rules:
            return F.lit(None).cast("string")
        first_rule, *remaining_rules = self.rules
        case_expr = F.when(first_rule.holds(), str(first_rule))
        for rule in remaining_rules:
            case_expr = case_expr.when(rule.holds(), str(rule))
        return case_expr

    def to_json(self) -> str:
        """Serialize the rules to JSON for review, storage and loading with `from_json`."""
        return json.dumps([asdict(rule) for rule in self.rules], indent=2)

    @classmethod
    def from_json(cls, text: str) -> DecisionList:
        """Deserialize a decision list written by `to_json`."""

        def parse_rule(conditions: list[dict], **counts: int) -> Rule:
            return Rule(
                tuple(Condition(**condition) for condition in conditions), **counts
            )

        return cls(tuple(parse_rule(**fields) for fields in json.loads(text)))


@dataclass(frozen=True)
class SequentialCoveringLearner:
    """A decision list learner with configurable stopping criteria.

    Attributes:
        max_rules: Maximum number of rules.
        max_conditions: Maximum number of conditions per rule.
        min_hits: Minimum number of positive examples that a rule must newly cover.
        min_precision: Minimum precision on newly covered examples. Learning stops at the first
            rule that falls below this threshold or `min_hits`.
    """

    max_rules: int = 20
    max_conditions: int = 4
    min_hits: int = 2
    min_precision: float = 0.8

    def learn(
        self, features: Sequence[str], values: np.ndarray, labels: np.ndarray
    ) -> DecisionList:
        """Learn rules for the positive class. `values[example, feature]` must be finite.

        The result is deterministic for the same examples in the same order, and is empty unless
        both classes are present.
        """
        rules = []
        while labels.any() and len(rules) < self.max_rules:
            is_held_out = (
                np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 0
            )
            unpruned = self._grow(features, values[~is_held_out], labels[~is_held_out])
            conditions = _prune_rule(
                unpruned, features, values[is_held_out], labels[is_held_out]
            )
            is_covered = _coverage_mask(conditions, features, values)
            n_positive = int(labels[is_covered].sum())
            n_covered = int(is_covered.sum())
            if not conditions or n_positive < max(
                self.min_hits, self.min_precision * n_covered
            ):
                break
            rules.append(Rule(tuple(conditions), n_positive, n_covered - n_positive))
            values = values[~is_covered]
            labels = labels[~is_covered]
        return DecisionList(tuple(rules))

    def _grow(
        self, features: Sequence[str], values: np.ndarray, labels: np.ndarray
    ) -> list[Condition]:
        conditions = []
        while not labels.all() and len(conditions) < self.max_conditions:
            splits = [
                _find_best_split(feature, column, labels)
                for feature, column in zip(features, values.T)
            ]
            (gain, _), condition = max(splits, key=lambda split: split[0])
            if gain <= 0:
                break
            conditions.append(condition)
            is_covered = _coverage_mask([condition], features, values)
            values, labels = values[is_covered], labels[is_covered]
        return conditions


def _find_best_split(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, float], Condition | None]:
    """Return `((gain, relative gap), condition)` for a feature's best split.

    The gap between the values on either side of the threshold breaks ties between features.
    """
    order = np.argsort(values, kind="stable")
    values, labels = values[order], labels[order]
    split_points = np.flatnonzero(np.diff(values)) + 1
    if not len(split_points):
        return (0, 0), None
    positives_below = np.cumsum(labels)[split_points - 1]
    n_positive = np.array([positives_below, labels.sum() - positives_below])
    n_covered = np.array([split_points, len(labels) - split_points])
    gains = n_positive * np.log2(np.maximum(n_positive, 1) / n_covered / labels.mean())

    side, best_idx = np.unravel_index(gains.argmax(), gains.shape)
    low = values[split_points[best_idx] - 1]
    high = values[split_points[best_idx]]
    score = (gains[side, best_idx], (high - low) / (values[-1] - values[0]))
    return score, Condition(feature, bool(side), _round_between(low, high))


def _round_between(low: float, high: float) -> float:
    """Pick a number with few significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    candidates = (
        x for x in rounded if abs(x - midpoint) <= (high - low) / 4 and x < high
    )
    return next(candidates, float(low))


def _prune_rule(
    conditions: list[Condition],
    features: Sequence[str],
    values: np.ndarray,
    labels: np.ndarray,
) -> list[Condition]:
    """Return the shortest prefix with the best smoothed holdout precision, or `[]` if below 0.5."""

    def score_prefix(prefix: list[Condition]) -> float:
        covered_labels = labels[_coverage_mask(prefix, features, values)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    best = max(
        (conditions[: i + 1] for i in range(len(conditions))),
        key=score_prefix,
        default=[],
    )
    return best if score_prefix(best) >= 0.5 else []


def _coverage_mask(
    conditions: list[Condition], features: Sequence[str], values: np.ndarray
) -> np.ndarray:
    is_covered = np.ones(len(values), bool)
    for condition in conditions:
        is_covered &= condition.holds(values[:, features.index(condition.feature)])
    return is_covered
