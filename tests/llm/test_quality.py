"""Tests for the weakly supervised quality classifier and the learned quality rules."""

from random import Random

import pytest
from pyspark.sql.functions import avg, col, isnotnull

from schedule_audit.cluster import create_small_df
from schedule_audit.llm.corpus import sample_by_hash
from schedule_audit.llm.decision_lists import DecisionList, learn_decision_list
from schedule_audit.llm.label_model import LabelingFunction, fit_label_model
from schedule_audit.llm.quality_classifier import fit_quality_classifier
from schedule_audit.llm.quality_rules import apply_quality_rules, learn_quality_rules
from schedule_audit.llm.queries import read_table
from tests.llm.brute_force import compute_base_statistics
from tests.llm.corpora import make_docs_df, make_edge_case_corpus, prose
from tests.support import get_executed_plan, to_sorted_tuples


def compute_retention_rates(predictions_df, labels_df):
    """Return the fraction of documents retained for each quality label."""
    retention_rate = avg(col("kept").cast("int"))
    return dict(
        predictions_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(retention_rate)
        .collect()
    )


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = Random(11)
    accuracies = [0.95, 0.85, 0.7, 0.55]

    def simulate_vote(is_bad, accuracy):
        return None if rng.random() < 0.2 else is_bad == (rng.random() < accuracy)

    true_labels = [rng.random() < 0.3 for _ in range(8000)]
    rows = [
        (is_bad, [simulate_vote(is_bad, accuracy) for accuracy in accuracies])
        for is_bad in true_labels
    ]
    votes_df = create_small_df(spark, rows, "is_bad boolean, votes array<boolean>")
    model = fit_label_model(
        votes_df, [LabelingFunction(str(i), f"votes[{i}]") for i in range(4)]
    )
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.on_good == pytest.approx(accuracies, abs=0.04)
    assert model.on_bad == pytest.approx(accuracies, abs=0.05)
    assert votes_df.where(
        (model.posterior() < 0.5) == col("is_bad")
    ).count() > 0.91 * len(rows)


def test_classifier_agrees_with_held_out_labels(spark, sample_folder):
    docs_df, labels_df = (
        read_table(spark, sample_folder, name) for name in ("documents", "labels")
    )
    classifier = fit_quality_classifier(
        docs_df.join(labels_df, "doc_id", "left_anti"), max_examples=500
    )
    retention_rates = compute_retention_rates(classifier.score(docs_df), labels_df)
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.1


def test_classifier_drops_only_blank_texts_from_clean_corpus(spark):
    rng = Random(12)
    texts = [" ".join(prose(rng, rng.randint(1, 150))) for _ in range(100)]
    docs_df = make_docs_df(spark, enumerate([*texts, None, "", " \n"]))
    assert to_sorted_tuples(fit_quality_classifier(docs_df).filter(docs_df)) == list(
        enumerate(texts)
    )


def test_hash_sample_is_independent_of_partitioning(spark):
    samples = [
        to_sorted_tuples(sample_by_hash(spark.range(0, 5000, 1, n), 100, "id"))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 100


def test_statistics_match_brute_force_without_python_udfs(spark):
    texts = [
        "a\nb\na\n\n \n \na\r\na\n",
        "<#> a|b $5 & 10% *",
        "a b c d e x a b c d e",
        "a " * 6,
    ]
    result_df = apply_quality_rules(
        make_docs_df(spark, [*make_edge_case_corpus(), *enumerate(texts)]),
        DecisionList(()),
    )
    for row in result_df.collect():
        assert row[2:7] == compute_base_statistics(row.text)
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept != row.base_failed
    assert not any(
        name in get_executed_plan(result_df) for name in ("Python", "Arrow", "Pandas")
    )


def test_sequential_covering_recovers_true_rules_despite_label_noise(spark):
    rng = Random(13)
    points = [
        (rng.random() * 10, rng.random(), rng.randrange(100)) for _ in range(4000)
    ]
    rows = [
        (x, y, z, x > 8 or (y < 0.25 and z >= 64), rng.random() < 0.02)
        for x, y, z in points
    ]
    df = create_small_df(
        spark, rows, "x double, y double, z int, truth boolean, noise boolean"
    )
    train_df = df.where("hash(x) < 0")
    test_df = df.where("hash(x) >= 0")
    model = learn_decision_list(
        train_df.selectExpr("*", "truth <> noise AS is_target"), "xyz"
    )
    assert model.rules[0].startswith("x > ") and " AND " in model.rules[1]
    assert len(model.rules) <= 4 and model.sql().startswith("CASE\n  WHEN x > ")
    assert test_df.where(isnotnull(model.first_match()) != col("truth")).count() < 20


def test_learned_rules_generalize_to_held_out_documents(spark, sample_folder):
    docs_df, labels_df = (
        read_table(spark, sample_folder, name) for name in ("documents", "labels")
    )
    invalid_labels_df = create_small_df(
        spark, [(None, 0, 0), (1, None, None), (-5, 0, 0)], labels_df.schema
    )
    train_df = labels_df.where("doc_id % 3 > 0")
    rules = learn_quality_rules(
        docs_df, train_df.union(train_df).union(invalid_labels_df)
    )
    predictions_df = apply_quality_rules(docs_df, rules).where("NOT base_failed")
    retention_rates = compute_retention_rates(
        predictions_df, labels_df.where("doc_id % 3 = 0")
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.15
    assert learn_quality_rules(docs_df, labels_df.where("quality = 1")).rules == ()
