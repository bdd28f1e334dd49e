"""Naive Bayes classifier that predicts domain posteriors for documents from hashed words."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from schedule_audit.llm.arrays import to_list_array, segment_sums
from schedule_audit.llm.corpus import (
    Columns,
    apply_annotation_step,
    count_slot_frequencies,
    map_texts,
)
from schedule_audit.llm.words import TokenizedTexts

_SLOT_BITS = 16
# Weight of the background (all-domain) word distribution in each domain's distribution.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """Per-domain log-likelihoods by hash slot. `is_known` flags the domains seen in training."""

    domains: tuple[str, ...]
    is_known: np.ndarray
    log_likelihoods: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the word count `n_tokens` and a `posterior` array ordered like `domains`.

        The independence assumption makes naive Bayes overconfident on nearly every text, so the
        log-likelihood is divided by the square root of the word count. A text with no words gets a
        uniform posterior over the known domains.
        """
        broadcast_table = docs.sparkSession.sparkContext.broadcast(self.log_likelihoods)
        log_prior = np.where(self.is_known, 0, -np.inf)

        def predict_batch(texts: pa.Array) -> Columns:
            words, slots = _hash_words_to_slots(texts)
            log_likelihood = np.column_stack(
                [
                    segment_sums(row[slots], words.bounds)
                    for row in broadcast_table.value
                ]
            )
            scores = (
                log_prior
                + log_likelihood / np.sqrt(np.maximum(words.counts, 1))[:, None]
            )
            exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            probabilities = (exp_scores / exp_scores.sum(axis=1, keepdims=True)).ravel()
            posterior = to_list_array(
                probabilities, np.arange(len(texts) + 1) * len(log_prior)
            )
            return {"n_tokens": words.counts, "posterior": posterior}

        def classify(df: DataFrame) -> DataFrame:
            return map_texts(
                df, predict_batch, "n_tokens bigint, posterior array<double>"
            )

        return apply_annotation_step(docs, classify, ["n_tokens", "posterior"])


def fit_domain_classifier(
    examples: DataFrame, domains: Sequence[str]
) -> DomainClassifier:
    """Fit a classifier from the word counts of `examples`, which need `text` and `domain` columns.

    Rows whose domain is null or not in `domains` are ignored. A domain with no examples always gets
    zero probability, unless no domain has any, in which case the posterior is uniform.
    """
    domain_index = array_position(lit(list(domains)), col("domain").cast("string")) - 1

    def get_domain_slots(batch: pa.RecordBatch) -> np.ndarray:
        words, slots = _hash_words_to_slots(batch["text"])
        return np.repeat(batch["number"].to_numpy(), words.counts) << _SLOT_BITS | slots

    labeled = examples.select("text", domain_index.alias("number")).filter(
        "number >= 0"
    )
    counts = count_slot_frequencies(
        labeled, get_domain_slots, len(domains) << _SLOT_BITS
    )
    counts = counts.astype(float).reshape(len(domains), -1)
    totals = counts.sum(axis=1, keepdims=True)
    background = (counts.sum(axis=0) + 1) / (counts.sum() + counts.shape[1])
    likelihoods = (1 - _SMOOTHING) * counts / np.maximum(
        totals, 1
    ) + _SMOOTHING * background
    return DomainClassifier(
        tuple(domains), (totals.ravel() > 0) | ~totals.any(), np.log(likelihoods)
    )


def _hash_words_to_slots(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    return words, (words.hashes() >> 64 - _SLOT_BITS).view(np.int64)
