"""Interpretable quality rules learned from labelled documents. Runs no Python on executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from schedule_audit.cluster import scratch_space, materialize
from schedule_audit.llm.corpus import apply_annotation_step, sample_by_hash
from schedule_audit.llm.decision_lists import DecisionList, learn_decision_list
from schedule_audit.llm.text_statistics import COUNT_COLUMNS, with_statistics
from schedule_audit.operators.joins import sparse_join

MAX_EXAMPLES = 20_000

# Regardless of labels, reject documents that are too short or have over 20% repeated words.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Features available to the learned rules, as SQL expressions.
FEATURES = {
    "words": "n_words",
    "word_length": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "repeated_line_share": "try_divide(n_dup_lines, n_lines)",
    "repeated_word_share": "try_divide(n_repeat_words, n_words)",
    "distinct_word_share": "try_divide(n_distinct_words, n_words)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "digit_share": "try_divide(n_digits, word_chars)",
    "full_stops_per_word": "try_divide(n_full_stops, n_words)",
    "words_per_line": "try_divide(n_words, n_lines)",
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn rules over `FEATURES` to reject documents that pass the base rules but have `quality` 0.

    Samples at most `max_examples` labels by hash. Labels with a null id or quality are dropped, the
    rest are deduplicated, and a document with conflicting labels is an example of both classes.
    """
    doc_id = col("doc_id").cast("bigint")
    valid_labels = (
        labels.select(doc_id, (col("quality") == 0).alias("is_target"))
        .dropna()
        .distinct()
    )
    with scratch_space(docs.sparkSession):
        sampled_labels = sample_by_hash(
            materialize(valid_labels), max_examples, "doc_id"
        )
        features_df = _with_features(
            sparse_join(
                docs.select(doc_id, "text"), sampled_labels, ["doc_id"], "inner"
            )
        )
        examples = materialize(
            features_df.filter("NOT base_failed").select("is_target", *FEATURES)
        )
        return learn_decision_list(examples, list(FEATURES))


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the `COUNT_COLUMNS`, `base_failed`, `rule` (the first matching learned rule) and `kept`.

    Learned rules are skipped for documents that fail the base rules, including those with null text.
    """

    def evaluate_rules(df: DataFrame) -> DataFrame:
        return (
            _with_features(df)
            .withColumn("rule", when(~col("base_failed"), rules.first_match()))
            .withColumn("kept", expr("NOT base_failed AND rule IS NULL"))
        )

    return apply_annotation_step(
        docs, evaluate_rules, [*COUNT_COLUMNS, "base_failed", "rule", "kept"]
    )


def _with_features(docs: DataFrame) -> DataFrame:
    column_exprs = {**FEATURES, "base_failed": BASE_FAILURE_CONDITION}
    return with_statistics(docs).withColumns(
        {name: expr(sql) for name, sql in column_exprs.items()}
    )
