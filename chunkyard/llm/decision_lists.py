"""Decision lists of threshold rules, learned by sequential covering.

Each rule is grown on two thirds of the remaining examples by greedily adding the threshold with the
highest FOIL gain, then pruned on the other third. The examples it covers are then removed
(Cohen, "Fast Effective Rule Induction", 1995). Because the first threshold strongly affects the
result, one candidate is grown per starting feature and the best is kept. The list is evaluated as
a single Spark CASE expression.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Example = dict[str, float]


@dataclass(frozen=True)
class Threshold:
    """The predicate ``statistic > limit`` if ``above`` is set, otherwise ``statistic <= limit``.

    ``margin`` is the relative gap, from 0 to 1, between the nearest values on each side of the limit.
    """

    statistic: str
    above: bool
    limit: float
    margin: float = 0.0

    def holds(self, example: Example) -> bool:
        """Return whether the example satisfies the predicate."""
        return (example[self.statistic] > self.limit) == self.above

    def column(self) -> Column:
        """Return the predicate as a boolean Spark column."""
        value = col(self.statistic)
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.limit:.4g}"


Rule = tuple[Threshold, ...]


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the description of the first matching rule, or null if none matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        condition = reduce(and_, (threshold.column() for threshold in rule))
        case_expr = case_expr.when(condition, " AND ".join(map(str, rule)))
    return case_expr


def learn_rules(
    examples: Sequence[Example],
    features: Sequence[str],
    min_precision: float = 0.8,
    min_support: float = 0.002,
) -> list[Rule]:
    """Learn rules that predict a true ``label``. The examples should already be shuffled.

    A rule's true positives must number at least two and at least a ``min_support`` fraction of all
    examples. It must also reach ``min_precision``, including on the held-out pruning set. Learning
    stops when no rule qualifies. Among rules with similar coverage, wider margins are preferred.
    """
    rules, remaining = [], list(examples)
    min_positives = max(2, min_support * len(examples))
    fp_cost = min_precision / max(1 - min_precision, 1e-9)

    def score_rule(rule: Rule, subset: Sequence[Example]) -> float:
        tp, fp = _count_coverage(rule, subset)
        return tp - fp_cost * fp

    while True:
        remaining.sort(key=lambda example: example["label"])
        grow_set, prune_set = remaining[0::3] + remaining[1::3], remaining[2::3]
        candidates = [
            _prune_rule(_grow_rule(grow_set, feature, features), prune_set)
            for feature in features
        ]
        scores = {
            _simplify_rule(rule): score_rule(rule, remaining)
            * (1 + min(threshold.margin for threshold in rule))
            for rule in candidates
            if rule
            and _count_coverage(rule, remaining)[0] >= min_positives
            and score_rule(rule, prune_set) >= 0
        }
        if max(scores.values(), default=-1) < 0:
            return rules
        rules.append(max(scores, key=scores.get))
        remaining = [
            example
            for example in remaining
            if not all(threshold.holds(example) for threshold in rules[-1])
        ]


def _count_coverage(rule: Rule, examples: Sequence[Example]) -> tuple[int, int]:
    """Return the rule's true positive and false positive counts."""
    for threshold in rule:
        examples = list(filter(threshold.holds, examples))
    tp = sum(example["label"] for example in examples)
    return tp, len(examples) - tp


def _grow_rule(
    examples: list[Example], first_feature: str, features: Sequence[str]
) -> Rule:
    rule = ()
    while len({example["label"] for example in examples}) == 2:
        feature_names = features if rule else [first_feature]
        splits = (
            split
            for name in feature_names
            for split in _score_thresholds(examples, name)
        )
        gain, margin, *threshold_fields = max(splits, default=(0, 0))
        if gain <= 0:
            break
        rule += (Threshold(*threshold_fields, margin),)
        examples = list(filter(rule[-1].holds, examples))
    return rule


def _score_thresholds(examples: list[Example], feature: str):
    """Yield FOIL gain, margin and threshold fields for both sides of each midpoint split."""
    sorted_pairs = sorted((example[feature], example["label"]) for example in examples)
    positives = sum(label for _, label in sorted_pairs)
    positives_below = 0
    for count, ((low, label), (high, _)) in enumerate(pairwise(sorted_pairs), 1):
        positives_below += label
        sides = (False, positives_below, count), (
            True,
            positives - positives_below,
            len(sorted_pairs) - count,
        )
        for above, tp, covered in sides:
            if tp and low < (limit := (low + high) / 2) < high:
                gain = tp * math.log2(tp * len(sorted_pairs) / (covered * positives))
                yield gain, (high - low) / (abs(high) + abs(low)), feature, above, limit


def _simplify_rule(rule: Rule) -> Rule:
    """Remove thresholds made redundant by a later one."""
    return tuple(
        {
            (threshold.statistic, threshold.above): threshold for threshold in rule
        }.values()
    )


def _prune_rule(rule: Rule, examples: Sequence[Example]) -> Rule:
    """Return the rule's best-scoring prefix, or the full rule if no prefix scores above zero."""

    def score_prefix(prefix: Rule) -> float:
        tp, fp = _count_coverage(prefix, examples)
        return (tp - fp) / (tp + fp + 2)

    best = max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=score_prefix,
        default=(),
    )
    return best if score_prefix(best) > 0 else rule
