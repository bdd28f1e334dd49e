"""Weakly supervised quality classifier that needs no labelled documents.

Heuristic labelling functions vote on every document, and `label_model` combines their votes. Its
posteriors are the soft labels for a logistic regression over hashed word and word-shape features,
which can also score documents on which the labelling functions abstain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, xxhash64

from schedule_audit.llm.arrays import (
    sizes_to_offsets,
    unpack_list_array,
    to_list_array,
    segment_sums,
)
from schedule_audit.llm.corpus import (
    Columns,
    apply_annotation_step,
    sample_by_hash,
    map_texts,
)
from schedule_audit.llm.label_model import LabelingFunction, LabelModel, fit_label_model
from schedule_audit.llm.word_traits import (
    FEATURE_BITS,
    SIGNALS_SCHEMA,
    extract_hashed_features,
    signals,
)

MAX_EXAMPLES = 20_000
MIN_SCORE = 0.5

# Predicates over `SIGNALS_SCHEMA`. Ratios are noisy on short texts, hence the minimum word counts.
LABELING_FUNCTIONS = (
    LabelingFunction("symbols", "symbolic > 0.15", "n_words >= 10"),
    LabelingFunction("capitals", "shouted > 0.5", "n_words >= 10"),
    LabelingFunction("odd_words", "plain < 0.65", "n_words >= 10"),
    LabelingFunction("stutter", "stutters > 0.25", "n_words >= 10"),
    LabelingFunction("repeated_phrases", "repeats > 0.25", "n_words >= 20"),
    LabelingFunction(
        "small_vocabulary", "new < 1.2 * pow(n_words, -0.15)", "n_words >= 20"
    ),
    LabelingFunction(
        "word_length", "word_length NOT BETWEEN 3 AND 12", "n_words >= 20"
    ),
    LabelingFunction("no_short_words", "short < 0.08", "n_words >= 30"),
    LabelingFunction("no_sentences", "stops < 0.01", "n_words >= 100"),
    LabelingFunction("little_prose", "prose < 0.7", "n_words >= 10"),
)

_EXAMPLES_PER_MODEL = 2_500
_ITERATIONS = 150
_REGULARIZATION = 1e-4
# Below the inverse curvature of the loss, since feature vectors have a squared norm of about 2.
_LEARNING_RATE = 1.2
_INTERCEPT_INDEX = 2**FEATURE_BITS


@dataclass(frozen=True)
class QualityClassifier:
    """The fitted `label_model` and regression `weights`, by feature index with the intercept last."""

    label_model: LabelModel
    weights: np.ndarray

    def score(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Add `quality_score` (0 to 1) and `kept`, true if the score is at least `min_score`.

        Texts are scored without truncation. Null texts and texts without words score 0.
        """
        weights = self.weights

        def score_batch(texts: pa.Array) -> Columns:
            row_indices, feature_indices, values = extract_hashed_features(texts)
            logits = (
                np.bincount(row_indices, weights[feature_indices] * values, len(texts))
                + weights[_INTERCEPT_INDEX]
            )
            return {
                "quality_score": _sigmoid(logits)
                * (np.bincount(row_indices, None, len(texts)) > 0)
            }

        def add_scores(df: DataFrame) -> DataFrame:
            scored_df = map_texts(df, score_batch, "quality_score double")
            return scored_df.withColumn("kept", col("quality_score") >= min_score)

        return apply_annotation_step(docs, add_scores, ["quality_score", "kept"])

    def filter(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return the rows that score at least `min_score`, without adding columns."""
        return apply_annotation_step(
            docs, lambda df: self.score(df, min_score).filter("kept"), []
        )


def fit_quality_classifier(
    docs: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    max_examples: int = MAX_EXAMPLES,
) -> QualityClassifier:
    """Fit the label model on all `docs` and the regression on at most `max_examples` of them."""
    texts_df = docs.select("doc_id", "text")
    label_model = fit_label_model(
        map_texts(texts_df, signals, SIGNALS_SCHEMA), labeling_functions
    )

    def featurize(batch: pa.Array) -> Columns:
        row_indices, feature_indices, values = extract_hashed_features(batch)
        offsets = sizes_to_offsets(np.bincount(row_indices, minlength=len(batch)))
        feature_indices = feature_indices.astype(np.int32)
        values = values.astype(np.float32)
        return {
            **signals(batch),
            "slots": to_list_array(feature_indices, offsets),
            "values": to_list_array(values, offsets),
        }

    sample_df = sample_by_hash(texts_df, max_examples, "doc_id", "text")
    num_models = max(1, min(texts_df.count(), max_examples) // _EXAMPLES_PER_MODEL)
    examples = (
        map_texts(
            sample_df,
            featurize,
            f"{SIGNALS_SCHEMA}, slots array<int>, values array<float>",
        )
        .filter("n_words > 0")
        .withColumn("draw", xxhash64("doc_id", "text"))
        .select("draw", "slots", "values", label_model.posterior().alias("label"))
    )
    return QualityClassifier(label_model, _fit_averaged_weights(examples, num_models))


def _fit_averaged_weights(examples: DataFrame, num_models: int) -> np.ndarray:
    """Fit one model per hash partition of the examples and average them (Mann et al., 2009)."""
    totals = (
        examples.withColumn("model", pmod("draw", num_models))
        .groupBy("model")
        .applyInArrow(_fit_logistic, "slot bigint, weight double, examples bigint")
        .groupBy("slot")
        .agg(
            expr("double(sum(CAST(weight * examples AS decimal(28, 12)))) AS weight"),
            F.sum("examples").alias("examples"),
        )
        .toArrow()
    )
    weights = np.zeros(_INTERCEPT_INDEX + 1)
    weights[totals["slot"].to_numpy()] = totals["weight"].to_numpy()
    return weights / totals["examples"].to_numpy().max(initial=1)


def _fit_logistic(examples: pa.Table) -> pa.Table:
    """Minimise L2-regularised cross-entropy on soft labels by accelerated gradient descent."""
    examples = examples.sort_by("draw")
    (feature_indices, offsets), (values, _) = unpack_list_array(
        examples["slots"]
    ), unpack_list_array(examples["values"])
    labels = examples["label"].to_numpy()
    feature_indices = feature_indices.astype(np.intp)
    sizes = np.diff(offsets)
    weights = lookahead = np.zeros(_INTERCEPT_INDEX + 1)
    for iteration in range(_ITERATIONS):
        errors = (
            _sigmoid(
                segment_sums(lookahead[feature_indices] * values, offsets)
                + lookahead[_INTERCEPT_INDEX]
            )
            - labels
        )
        gradient = np.bincount(
            feature_indices, np.repeat(errors, sizes) * values, len(weights)
        )
        gradient[_INTERCEPT_INDEX] = errors.sum()
        new_weights = lookahead - _LEARNING_RATE * (
            gradient / len(labels) + _REGULARIZATION * lookahead
        )
        weights, lookahead = new_weights, new_weights + iteration / (iteration + 3) * (
            new_weights - weights
        )
    nonzero_indices = np.flatnonzero(weights)
    example_counts = np.full(len(nonzero_indices), len(labels))
    return pa.table(
        {
            "slot": nonzero_indices,
            "weight": weights[nonzero_indices],
            "examples": example_counts,
        }
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
