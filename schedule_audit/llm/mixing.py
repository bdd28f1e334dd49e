"""Resample a corpus to target domain weights, given soft domain assignments.

A document of `t` tokens sampled at `rate` contributes `rate * t * posterior[k]` tokens to domain
k. The rates are fitted by least squares on those totals, using accelerated projected gradient
descent (Beck and Teboulle, 2009). A document's gradient is the dot product of its posterior and the
domain residuals, so its rate can be recomputed from the residual history. Rates are never stored or
shuffled: each step is a single aggregation that returns a few numbers per domain.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    floor,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from schedule_audit.cluster import scratch_space, materialize
from schedule_audit.llm.corpus import apply_annotation_step, uniform
from schedule_audit.llm.domains import DomainClassifier

MAX_RATE = 4.0
MAX_STEPS = 60
TOLERANCE = 1e-4


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with target and expected token counts per domain.

    `targets` and `expected` differ when no rates between 0 and `max_rate` can meet the targets.
    Each entry in `steps` holds a momentum coefficient followed by one residual per domain.
    """

    classifier: DomainClassifier
    first_rate: float
    max_rate: float
    steps: tuple[list[float], ...] = ()
    targets: tuple[float, ...] = ()
    expected: tuple[float, ...] = ()

    def with_rates(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add `n_tokens`, `posterior`, `rate` and `copies` (the stochastically rounded rate).

        Rounding depends only on `seed`, id and text. Null texts and texts without words get rate 0.
        """

        def add_rates(df: DataFrame) -> DataFrame:
            rate = when(col("n_tokens") > 0, self._state()["rate"]).otherwise(0.0)
            copies = floor(col("rate") + uniform(lit(seed), "doc_id", "text"))
            rates_df = self.classifier.predict(df).withColumn("rate", rate)
            return rates_df.withColumn("copies", copies)

        return apply_annotation_step(
            docs, add_rates, ["n_tokens", "posterior", "rate", "copies"]
        )

    def resample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Repeat each row `copies` times."""

        def explode_copies(df: DataFrame) -> DataFrame:
            rates_df = self.with_rates(df, seed)
            return rates_df.withColumn(
                "copy", expr("explode(array_repeat(0, int(copies)))")
            )

        return apply_annotation_step(docs, explode_copies, [])

    def _state(self) -> Column:
        """Replay all steps to get a document's `rate` and its lookahead point, `ahead`."""

        def apply_step(state: Column, step: Column) -> Column:
            domain_indices = range(len(self.classifier.domains))
            gradient = sum(
                get("posterior", k) * get(step, k + 1) for k in domain_indices
            )
            rate = greatest(
                least(state["ahead"] - gradient, lit(self.max_rate)), lit(0.0)
            )
            lookahead = rate + get(step, 0) * (rate - state["rate"])
            return struct(rate.alias("rate"), lookahead.alias("ahead"))

        initial_rate = lit(self.first_rate)
        steps = from_json(lit(json.dumps(self.steps)), "array<array<double>>")
        return aggregate(
            steps,
            struct(initial_rate.alias("rate"), initial_rate.alias("ahead")),
            apply_step,
        )

    def _totals(self, posteriors_df: DataFrame) -> np.ndarray:
        """Return expected tokens per domain at the rates (row 0) and lookahead points (row 1)."""
        domain_indices = range(len(self.classifier.domains))
        # Sum as decimals so the result does not depend on task completion order.
        total_exprs = (
            expr(
                f"coalesce(sum(CAST({rate_col} * n_tokens * posterior[{k}] AS decimal(28, 9))), 0)"
            )
            for rate_col in ("rate", "ahead")
            for k in domain_indices
        )
        states_df = posteriors_df.select("*", inline(array(self._state())))
        return np.array(states_df.agg(*total_exprs).first(), float).reshape(2, -1)


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    budget: float | None = None,
    max_rate: float = MAX_RATE,
    max_steps: int = MAX_STEPS,
) -> Mixture:
    """Fit sampling rates that split `budget` tokens across domains in proportion to `weights`.

    `budget` defaults to the corpus token count, and domains missing from `weights` get weight 0.
    Squared errors are normalised by each domain's available tokens, which makes 1 a safe step size;
    domains with less than one token are ignored. The fit has converged once a step changes no total
    by more than `TOLERANCE * budget`.
    """
    domain_weights = np.array(
        [weights.get(domain, 0) for domain in classifier.domains], float
    )
    if (
        weights.keys() - set(classifier.domains)
        or domain_weights.min() < 0
        or not domain_weights.any()
    ):
        raise ValueError(
            "weights must be those of known domains, not negative and not all 0"
        )
    with scratch_space(docs.sparkSession):
        posteriors_df = materialize(
            classifier.predict(docs.select("text")).drop("text")
        )
        available_tokens = Mixture(classifier, 1.0, max_rate)._totals(posteriors_df)[0]
        budget = available_tokens.sum() if budget is None else budget
        targets = budget * domain_weights / domain_weights.sum()
        initial_rate = float(min(budget / max(available_tokens.sum(), 1), max_rate))
        mixture = Mixture(classifier, initial_rate, float(max_rate))
        totals = lookahead_totals = initial_rate * available_tokens
        for step in range(max_steps):
            residuals = np.where(
                available_tokens >= 1,
                (lookahead_totals - targets) / np.maximum(available_tokens, 1),
                0,
            )
            steps = (*mixture.steps, [step / (step + 3), *residuals.tolist()])
            mixture, previous_totals = replace(mixture, steps=steps), totals
            totals, lookahead_totals = mixture._totals(posteriors_df)
            if np.abs(totals - previous_totals).max() <= TOLERANCE * budget:
                break
    return replace(
        mixture, targets=tuple(targets.tolist()), expected=tuple(totals.tolist())
    )
