"""Learn an ordered list of threshold rules by sequential covering.

Following Cohen's "Fast effective rule induction" (1995), each rule is grown one condition at a time
on two thirds of the examples and pruned on the remaining third. Covered examples are removed before
the next rule is learned. Examples stay in Spark: each step collects only a histogram whose size is
independent of the row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    floor,
    log2,
    pmod,
    posexplode,
    xxhash64,
)

MAX_RULES = 16
MAX_CONDITIONS = 4
MIN_COVERED = 2

_BINS_PER_DOUBLING = 8


@dataclass(frozen=True)
class DecisionList:
    """Ordered `rules`, each a SQL conjunction of threshold conditions. The first match applies."""

    rules: tuple[str, ...]

    def sql(self) -> str:
        """Build a CASE expression that returns the first matching rule's text, or null."""
        branches = "".join(f"\n  WHEN {rule} THEN '{rule}'" for rule in self.rules)
        return f"CASE{branches}\nEND" if self.rules else "CAST(NULL AS STRING)"

    def first_match(self) -> Column:
        """Return the `sql` expression as a Column."""
        return expr(self.sql())


class _Split(NamedTuple):
    """A candidate split.

    `gap` is the relative margin around the threshold, and `others` is the number of negative
    examples that `condition` covers.
    """

    gain: float
    gap: float
    condition: str
    others: int


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    max_rules: int = MAX_RULES,
    max_conditions: int = MAX_CONDITIONS,
    min_covered: int = MIN_COVERED,
) -> DecisionList:
    """Learn rules that predict the boolean `is_target` column.

    `examples` is scanned repeatedly, so persist it first. `features` must name non-negative numeric
    columns. Training stops at the first rule that covers fewer than `min_covered` positives or is
    mostly wrong on the pruning set. Empty or single-class input produces an empty list.
    """
    examples = examples.withColumn("prunes", pmod(xxhash64(*features), 3) == 0)
    rules: list[str] = []
    while len(rules) < max_rules:
        conditions = _grow_rule(examples.filter("NOT prunes"), features, max_conditions)
        rule = _prune_rule(examples, conditions, min_covered) if conditions else None
        if rule is None:
            break
        rules.append(rule)
        examples = examples.filter(f"({rule}) IS NOT TRUE")
    return DecisionList(tuple(rules))


def _grow_rule(
    examples: DataFrame, features: Sequence[str], max_conditions: int
) -> list[str]:
    """Greedily add conditions by information gain until the rule covers only positives."""
    conditions: list[str] = []
    while len(conditions) < max_conditions:
        best_split = max(_candidate_splits(examples, features), default=None)
        if best_split is None or best_split.gain <= 0:
            break
        conditions.append(best_split.condition)
        if not best_split.others:
            break
        examples = examples.filter(best_split.condition)
    return conditions


def _candidate_splits(examples: DataFrame, features: Sequence[str]) -> Iterator[_Split]:
    values = array(*(col(name).cast("double") for name in features))
    histogram = (
        examples.select("is_target", posexplode(values).alias("feature", "value"))
        .dropna()
        .groupBy("feature", floor(log2("value") * _BINS_PER_DOUBLING))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count_if("is_target").alias("targets"),
            count("*").alias("rows"),
        )
        .collect()
    )
    histogram.sort(key=lambda row: (row.feature, row.low))
    for feature_index, bins in groupby(histogram, lambda row: row.feature):
        yield from _feature_splits(features[feature_index], list(bins))


def _feature_splits(feature: str, bins: list[Row]) -> Iterator[_Split]:
    total_positives = sum(b.targets for b in bins)
    total_rows = sum(b.rows for b in bins)
    positives_below = rows_below = 0
    for lower_bin, upper_bin in pairwise(bins):
        positives_below = positives_below + lower_bin.targets
        rows_below = rows_below + lower_bin.rows
        threshold = _choose_threshold(lower_bin.high, upper_bin.low)
        gap = 1 - lower_bin.high / upper_bin.low
        for op, positives, rows in (
            ("<", positives_below, rows_below),
            (">", total_positives - positives_below, total_rows - rows_below),
        ):
            if positives:
                gain = positives * math.log2(
                    positives * total_rows / (rows * total_positives)
                )
                yield _Split(
                    gain, gap, f"{feature} {op} {threshold!r}", rows - positives
                )


def _choose_threshold(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 4
    )


def _prune_rule(
    examples: DataFrame, conditions: list[str], min_covered: int
) -> str | None:
    """Return the prefix of `conditions` that scores best on the pruning set.

    Returns None if that rule has too little precision or coverage.
    """
    rules = [
        " AND ".join(conditions[:length]) for length in range(1, len(conditions) + 1)
    ]
    rule_stats = (
        examples.select("is_target", "prunes", posexplode(array(*map(expr, rules))))
        .filter("col")
        .groupBy("pos")
        .agg(
            expr("count_if(is_target AND prunes) AS right"),
            expr("count_if(NOT is_target AND prunes) AS wrong"),
            expr("count_if(is_target) AS targets"),
            expr("count_if(NOT is_target) AS others"),
        )
        .collect()
    )
    best = max(
        rule_stats,
        key=lambda r: ((r.right + 1) / (r.right + r.wrong + 2), -r.others, -r.pos),
    )
    is_acceptable = best.right >= best.wrong and best.targets >= max(
        min_covered, best.others + 1
    )
    return rules[best.pos] if is_acceptable else None
