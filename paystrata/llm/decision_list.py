"""Ordered threshold rules, learned by sequential covering.

Rules are grown and pruned as in Cohen, "Fast effective rule induction" (1995). Each rule targets
bad examples, and the examples it covers are removed before the next rule is learned.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

FOLDS = 3
MAX_CONDITIONS = 4
# Minimum bad examples a rule must cover to avoid fitting noise: a count and a share of all examples.
MIN_SUPPORT, MIN_SUPPORT_SHARE = 3, 0.003


@dataclass(frozen=True)
class Condition:
    """The predicate ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the predicate on anything indexable by feature name: arrays or a struct column."""
        value = values[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def first_matching_rule(rules: Sequence[Rule], features: Column) -> Column:
    """Build a ``CASE`` that returns the text of the first rule matching a feature struct, or null."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(
            _covers(rule, features), " and ".join(map(str, rule))
        )
    return case_expr


def fit_decision_list(
    feature_names: Sequence[str], examples: Sequence[tuple[Sequence[float], int]]
) -> list[Rule]:
    """Learn rules that identify bad examples (label 0). Uncovered examples are classified as good."""
    columns = [*((name, float) for name in feature_names), ("_bad", bool)]
    rows = np.array([(*features, label == 0) for features, label in examples], columns)
    min_support = max(MIN_SUPPORT, MIN_SUPPORT_SHARE * len(rows))
    rules = []
    while rule := _learn_next_rule(rows, feature_names, min_support):
        rules.append(rule)
        rows = rows[~_covers(rule, rows)]
    return rules


def _covers(rule: Rule, values):
    return reduce(and_, (condition.holds(values) for condition in rule))


def _count_covered(rule: Rule, rows: np.ndarray) -> tuple[int, int]:
    """Return the number of bad and good rows that the rule covers."""
    is_bad = rows["_bad"][_covers(rule, rows)]
    return int(is_bad.sum()), int((~is_bad).sum())


def _learn_next_rule(
    rows: np.ndarray, feature_names: Sequence[str], min_support: float
) -> Rule:
    """Learn a rule with enough support and over 50% holdout precision, or return an empty rule."""
    for fold in range(FOLDS):
        is_holdout = np.arange(len(rows)) % FOLDS == fold
        if unpruned_rule := _grow_rule(rows[~is_holdout], feature_names):
            rule = _prune_rule(unpruned_rule, rows[is_holdout])
            (holdout_bad, holdout_good), (total_bad, total_good) = _count_covered(
                rule, rows[is_holdout]
            ), _count_covered(rule, rows)
            if holdout_bad > holdout_good and total_bad >= max(
                min_support, 2 * total_good
            ):
                return rule
    return ()


def _grow_rule(rows: np.ndarray, feature_names: Sequence[str]) -> Rule:
    """Add the highest-gain condition until no good row is covered, up to ``MAX_CONDITIONS``."""
    rule = ()
    while len(rule) < MAX_CONDITIONS and 0 < rows["_bad"].sum() < len(rows):
        splits = [
            split for name in feature_names for split in _find_best_splits(rows, name)
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule, rows = (*rule, condition), rows[condition.holds(rows)]
    return rule


def _find_best_splits(
    rows: np.ndarray, feature: str
) -> list[tuple[float, float, Condition]]:
    """Return a feature's best split in each direction as (FOIL gain, normalized gap, condition)."""
    values, value_idx, counts = np.unique(
        rows[feature], return_inverse=True, return_counts=True
    )
    if len(values) < 2:
        return []
    bad_below = np.cumsum(np.bincount(value_idx, rows["_bad"]))
    total_below = np.cumsum(counts)
    counts_by_side = {
        False: (bad_below, total_below),
        True: (bad_below[-1] - bad_below, total_below[-1] - total_below),
    }
    splits = []
    for above, (num_bad, num_covered) in counts_by_side.items():
        precision = np.maximum(num_bad[:-1], 1e-9) / num_covered[:-1]
        gains = num_bad[:-1] * np.log2(precision / rows["_bad"].mean())
        low, high = values[gains.argmax() :][:2]
        gap = (high - low) / rows[feature].std()
        splits.append(
            (gains.max(), gap, Condition(feature, above, float(low + high) / 2))
        )
    return splits


def _prune_rule(rule: Rule, rows: np.ndarray) -> Rule:
    """Return the rule prefix with the fewest errors, preferring the shortest on ties."""

    def score_prefix(prefix: Rule) -> int:
        num_bad, num_good = _count_covered(prefix, rows)
        return num_bad - num_good

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)
