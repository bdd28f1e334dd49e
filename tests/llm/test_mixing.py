from collections import Counter
from random import Random

import numpy as np
import pytest

from schedule_audit.cluster import create_small_df
from schedule_audit.llm.domains import fit_domain_classifier
from schedule_audit.llm.mixing import fit_mixture
from tests.llm.corpora import make_docs_df, prose

DOMAINS = ("en", "de", "fr")


@pytest.fixture(scope="module")
def classifier(spark):
    rng = Random(14)
    rows = [(" ".join(prose(rng, 300, lang)), lang) for lang in [*DOMAINS, "es"] * 50]
    examples = [*rows, (None, "en"), ("no domain", None)]
    return fit_domain_classifier(
        create_small_df(spark, examples, "text string, domain string"), DOMAINS
    )


@pytest.fixture(scope="module")
def docs(spark):
    """Build 300 English, 50 German, 50 French and 100 bilingual texts, plus a null and an empty one."""
    rng = Random(15)
    lang_pairs = [("en", "en")] * 300 + [
        ("de", "de"),
        ("fr", "fr"),
        ("en", "de"),
        ("de", "fr"),
    ] * 50
    texts = [
        " ".join(prose(rng, 10, lang_a) + prose(rng, 10, lang_b))
        for lang_a, lang_b in lang_pairs
    ]
    return make_docs_df(spark, enumerate([*texts, None, ""]))


def test_posteriors_are_confident_for_monolingual_texts_and_split_for_bilingual(
    classifier, docs
):
    posteriors = np.array(
        [row.posterior for row in classifier.predict(docs).sort("doc_id").collect()]
    )
    assert posteriors.sum(axis=1) == pytest.approx(1)
    assert posteriors[:300, 0].min() > 0.95 and posteriors[301:500:4, 2].min() > 0.95
    assert posteriors[302:500:4].mean(axis=0) == pytest.approx([0.5, 0.5, 0], abs=0.1)
    assert posteriors[500:] == pytest.approx(1 / 3)


def test_expected_token_counts_match_targets(classifier, docs):
    mixture = fit_mixture(docs, classifier, {"en": 1, "de": 1, "fr": 2}, budget=8000)
    rows = mixture.with_rates(docs).collect()
    totals = sum(row.rate * row.n_tokens * np.array(row.posterior) for row in rows)
    assert totals == pytest.approx([2000, 2000, 4000], rel=0.005)
    assert totals == pytest.approx(mixture.expected)
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(row.copies * row.n_tokens for row in rows) == pytest.approx(
        8000, rel=0.08
    )
    sample_counts = Counter(
        row.doc_id for row in mixture.resample(docs.repartition(5)).collect()
    )
    assert (
        sample_counts == Counter({row.doc_id: row.copies for row in rows})
        and 500 not in sample_counts
    )


def test_rates_stay_within_bounds_when_target_is_infeasible(classifier, docs):
    mixture = fit_mixture(docs, classifier, {"fr": 1}, max_rate=2, max_steps=8)
    rates = dict(mixture.with_rates(docs).select("doc_id", "rate").collect())
    assert (rates[0], rates[301]) == (pytest.approx(0, abs=0.01), 2) and min(
        rates.values()
    ) == 0
    assert mixture.expected[2] < mixture.targets[2]


@pytest.mark.parametrize("weights", [{}, {"en": -1, "de": 2}, {"it": 1}])
def test_rejects_invalid_weights(classifier, docs, weights):
    with pytest.raises(ValueError, match="weights"):
        fit_mixture(docs, classifier, weights)
