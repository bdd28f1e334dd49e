"""Tests for the corpus queries and pipeline, run against the sample tables."""

import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from schedule_audit.llm import queries
from schedule_audit.llm.jaccard_join import THRESHOLD
from tests.llm import brute_force
from tests.support import assert_same_rows, read_rows, to_sorted_tuples


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_folder):
    return {row["doc_id"]: row["text"] for row in read_rows(sample_folder, "documents")}


@pytest.fixture(scope="module")
def leaks(sample_folder, texts):
    """Map each document ID to its contaminated word positions and matching benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item in read_rows(sample_folder, "benchmark"):
        terms = brute_force.terms(item["text"])
        for ngram in brute_force.windows(terms, min(10, len(terms))):
            item_ids_by_ngram[ngram].add(str(item["item_id"]))
    matches = {doc_id: (set(), set()) for doc_id in texts}
    for length in {len(ngram) for ngram in item_ids_by_ngram}:
        for doc_id, text in texts.items():
            for start, ngram in enumerate(
                brute_force.windows(brute_force.terms(text), length)
            ):
                if ngram in item_ids_by_ngram:
                    matches[doc_id][0].update(range(start, start + length))
                    matches[doc_id][1].update(item_ids_by_ngram[ngram])
    return matches


@pytest.mark.parametrize("query", [queries.repeated_passages, queries.near_duplicates])
def test_queries_match_duckdb_sql(spark, sample_folder, query):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{sample_folder}/documents.parquet'"
        )
        expected = pa.table(conn.sql(queries.duckdb_sql(query.__name__)))
    assert_same_rows(query(spark, sample_folder), expected)


def test_secret_spans(spark, sample_folder, texts):
    def summarize(secrets):
        kind_counts = Counter(kind for kind, *_ in secrets)
        spans_text = ",".join(f"{kind}:{start}:{end}" for kind, start, end in secrets)
        return (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest(spans_text),
            spans_text,
        )

    actual = [
        row[:6] for row in to_sorted_tuples(queries.secret_spans(spark, sample_folder))
    ]
    secrets_by_doc = {
        doc_id: brute_force.find_known_secrets(text, whole_matches=True)
        for doc_id, text in texts.items()
    }
    assert actual == sorted(
        (doc_id, *summarize(secrets)) for doc_id, secrets in secrets_by_doc.items()
    )


def test_rule_verdicts(spark, sample_folder, texts):
    actual = [
        row[:6] for row in to_sorted_tuples(queries.rule_verdicts(spark, sample_folder))
    ]
    assert actual == sorted(
        (doc_id, *brute_force.compute_base_statistics(text))
        for doc_id, text in texts.items()
    )


def test_benchmark_overlap(spark, sample_folder, texts, leaks):
    def summarize(doc_id, positions, item_ids):
        n_words = len(brute_force.terms(texts[doc_id]))
        return (
            doc_id,
            n_words,
            len(positions),
            len(item_ids),
            digest(",".join(sorted(item_ids))),
            bool(positions),
        )

    actual = [
        row[:6]
        for row in to_sorted_tuples(queries.benchmark_overlap(spark, sample_folder))
    ]
    assert actual == sorted(summarize(doc_id, *leak) for doc_id, leak in leaks.items())


def test_repeated_bytes(spark, sample_folder, texts):
    def summarize(doc_id, data, removed_positions):
        deduped_hash = sha256(
            bytes(byte for i, byte in enumerate(data) if i not in removed_positions)
        ).hexdigest()
        return (
            doc_id,
            len(data),
            len(removed_positions),
            len(brute_force.spans(removed_positions)),
            deduped_hash,
        )

    encoded = [text.encode() for text in texts.values()]
    expected = map(
        summarize, texts, encoded, brute_force.find_repeated_positions(encoded, 200)
    )
    assert to_sorted_tuples(queries.repeated_bytes(spark, sample_folder)) == sorted(
        expected
    )


def test_shard_places(spark, sample_folder, texts):
    rows = queries.shard_places(spark, sample_folder).collect()
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}


def test_mixing_rates_achieve_target_weights_for_true_languages(spark, sample_folder):
    languages = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_folder, "documents")
    }
    token_counts = Counter()
    for row in queries.mixing_rates(spark, sample_folder).collect():
        token_counts[languages[row.doc_id]] += row.rate * row.n_tokens
    shares = {
        language: count / token_counts.total()
        for language, count in token_counts.items()
    }
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.005)


def test_pipeline_output_is_quality_filtered_deduplicated_and_decontaminated(
    spark, sample_folder, texts, leaks, tmp_path
):
    corpus_pipeline.main([sample_folder, str(tmp_path / "shards")])
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    output_ids = {row.doc_id for row in rows}
    high_quality_ids = {
        row.doc_id
        for row in queries.quality_scores(spark, sample_folder).collect()
        if row.kept
    }
    assert len(texts) / 2 < len(output_ids) and output_ids <= high_quality_ids
    assert all(row.text == texts[row.doc_id] for row in rows)
    assert not any(leaks[doc_id][0] for doc_id in output_ids)
    shingle_sets = [
        brute_force.build_shingles(texts[doc_id], 5) for doc_id in output_ids
    ]
    assert not brute_force.find_similar_pairs(shingle_sets, THRESHOLD)
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot)
        for shard, size in sorted(shard_sizes.items())
        for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
