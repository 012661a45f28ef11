"""Decision lists learned by sequential covering, based on Cohen's "Fast effective rule induction" (1995).

Each rule is grown on two thirds of the examples not covered by earlier rules, pruned on the other third, and kept
if it saves more bits in encoding the labels than it costs to encode the rule (minimum description length).
"""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: `>` if `above` is true, otherwise `<=`."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, values):
        """Evaluate the condition on arrays or Spark columns keyed by feature name."""
        return (
            values[self.feature] > self.threshold
            if self.above
            else values[self.feature] <= self.threshold
        )


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))

    def holds(self, values):
        """Evaluate the rule on arrays or Spark columns keyed by feature name."""
        return reduce(
            operator.and_, (condition.holds(values) for condition in self.conditions)
        )


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a single CASE expression that returns the first matching rule as a string, or null if none matches."""
    cases = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        cases = cases.when(rule.holds(features), str(rule))
    return cases


def learn_rules(examples: Examples, labels: np.ndarray) -> tuple[Rule, ...]:
    """Learn ordered rules that identify the examples with true `labels`. The examples should be shuffled."""
    rules = []
    remaining = np.ones(len(labels), bool)
    held_out = np.arange(len(labels)) % 3 == 2
    while conditions := _grow_rule(examples, labels, remaining & ~held_out):
        prefixes = (
            Rule(_drop_redundant_conditions(conditions[:length]))
            for length in range(1, len(conditions) + 1)
        )
        significant = [
            rule
            for rule in prefixes
            if _is_significant(rule, examples, labels, remaining)
        ]
        if not significant:
            break
        rules.append(_prune_rule(significant, examples, labels, remaining & held_out))
        remaining &= ~rules[-1].holds(examples)
    return tuple(rules)


def _grow_rule(
    examples: Examples, labels: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the highest-gain condition until no negative example is covered or no split has positive gain."""
    conditions = []
    while labels[covered].any() and not labels[covered].all():
        splits = [
            split
            for name in examples
            for split in _find_best_splits(
                name, examples[name][covered], labels[covered]
            )
        ]
        if not splits:
            break
        *_, best = max(splits, key=lambda split: split[:2])
        conditions.append(best)
        covered = covered & best.holds(examples)
    return conditions


def _find_best_splits(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best split in each direction as (information gain, relative gap at the threshold, condition)."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    rows_below = np.cumsum(np.bincount(inverse))[:-1]
    positives_below = np.cumsum(np.bincount(inverse, labels))[:-1]
    sides = {
        False: (positives_below, rows_below),
        True: (labels.sum() - positives_below, len(values) - rows_below),
    }
    splits = []
    for above, (positives, rows) in sides.items():
        gain = positives * (
            np.log2(np.maximum(positives, 1) / rows) - math.log2(labels.mean())
        )
        if gain.max(initial=0) > 1e-9:
            low, high = unique_values[gain.argmax() :][:2]
            gap = (high - low) / (abs(high) + abs(low))
            splits.append(
                (gain.max(), gap, Condition(feature, above, float(low + high) / 2))
            )
    return splits


def _drop_redundant_conditions(conditions: list[Condition]) -> tuple[Condition, ...]:
    """Keep only the last condition for each feature and direction, since it is the tightest bound."""
    return tuple(
        {
            (condition.feature, condition.above): condition for condition in conditions
        }.values()
    )


def _prune_rule(
    prefixes: list[Rule], examples: Examples, labels: np.ndarray, held_out: np.ndarray
) -> Rule:
    """Return the rule prefix with the highest accuracy on the held-out examples, preferring the shortest on ties."""

    def score_rule(rule: Rule) -> int:
        covered_labels = labels[held_out & rule.holds(examples)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return max(prefixes, key=score_rule)


def _is_significant(
    rule: Rule, examples: Examples, labels: np.ndarray, remaining: np.ndarray
) -> bool:
    """Check that a rule has over 50% precision and more gain than a search over all thresholds would find in noise."""
    covered = labels[remaining & rule.holds(examples)]
    uncovered = labels[remaining & ~rule.holds(examples)]
    cost = len(rule.conditions) * math.log2(2 * len(examples) * remaining.sum())
    return (
        2 * covered.sum() > len(covered)
        and _total_entropy(labels[remaining])
        - _total_entropy(covered)
        - _total_entropy(uncovered)
        > cost
    )


def _total_entropy(labels: np.ndarray) -> float:
    return sum(
        count * math.log2(len(labels) / count)
        for count in (labels.sum(), (~labels).sum())
        if count
    )
