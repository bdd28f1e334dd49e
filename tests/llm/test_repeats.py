"""Test substring and suffix-array deduplication against brute-force reference implementations."""

import re
from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from schedule_audit.llm import substring_dedup, super_kmers
from schedule_audit.llm.corpus import select_keyed_texts
from schedule_audit.llm.deep_shallow import sort_suffixes
from schedule_audit.llm.substring_dedup import remove_repeated_passages
from schedule_audit.llm.suffix_dedup import remove_repeated_bytes
from schedule_audit.llm.words import TokenizedTexts
from tests.llm import brute_force
from tests.llm.corpora import make_docs_df, make_edge_case_corpus, prose
from tests.support import get_executed_plan


def collect_row_counts(df):
    return Counter(
        (*row[:4], tuple(map(tuple, row[4])), row[5]) for row in df.collect()
    )


def expected(docs, tokens_per_doc, length, detokenize):
    removed_per_doc = brute_force.find_repeated_positions(tokens_per_doc, length)
    return Counter(
        (
            *doc,
            len(tokens),
            len(removed_positions),
            tuple(brute_force.spans(removed_positions)),
            detokenize(
                token for i, token in enumerate(tokens) if i not in removed_positions
            ),
        )
        for doc, tokens, removed_positions in zip(
            docs, tokens_per_doc, removed_per_doc, strict=True
        )
    )


def expected_words(docs, window):
    return expected(
        docs, [brute_force.words(text) for _, text in docs], window, " ".join
    )


def expected_bytes(docs, length):
    return expected(docs, [(text or "").encode() for _, text in docs], length, bytes)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é\0\t\n\x85", max_size=30)))
def test_tokenization_matches_reference_and_hashes_do_not_collide(texts):
    tokenized = TokenizedTexts.of(pa.array(["left out", *texts], pa.string())[1:])
    expected_tokens = [
        word.encode() for text in texts for word in brute_force.words(text)
    ]
    assert tokenized.to_arrow().to_pylist() == expected_tokens
    assert tokenized.counts.tolist() == [len(brute_force.words(text)) for text in texts]
    hashes = tokenized.hashes().tolist()
    assert (
        len(set(zip(expected_tokens, hashes)))
        == len(set(expected_tokens))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 20, b"a" * 45]),
        min_size=9,
        max_size=40,
    ),
    st.integers(1, 70),
    st.sampled_from([0, 8, 32]),
)
def test_deep_shallow_sort_builds_suffix_array_per_bucket(chunks, depth, shallow_depth):
    text = b"".join(chunks) + bytes(depth)
    buckets = [range(start, len(text) - depth + 1, 3) for start in range(3)]
    suffix_array, lcp_array = sort_suffixes(
        np.frombuffer(text, np.uint8),
        np.concatenate(buckets),
        np.array([len(bucket) for bucket in buckets]),
        depth,
        shallow_depth,
    )
    expected_buckets = [
        sorted(text[i : i + depth] for i in bucket) for bucket in buckets
    ]
    assert sorted(suffix_array) == list(range(len(text) - depth + 1))
    assert [text[i : i + depth] for i in suffix_array] == sum(expected_buckets, [])
    expected_lcp = [
        len(commonprefix(pair))
        for bucket in expected_buckets
        for pair in zip([b"", *bucket], bucket)
    ]
    assert lcp_array.tolist() == expected_lcp


@pytest.mark.parametrize(
    ("window", "bucket_size"), [(35, 1024), (35, 1), (1, 2), (8, 3)]
)
def test_repeated_passages(spark, window, bucket_size):
    docs = make_edge_case_corpus()
    result_df = remove_repeated_passages(make_docs_df(spark, docs), window, bucket_size)
    assert collect_row_counts(result_df) == expected_words(docs, window)


@pytest.mark.parametrize(("length", "bucket_size"), [(200, 1024), (200, 2), (7, 4)])
def test_repeated_bytes(spark, length, bucket_size):
    docs = make_edge_case_corpus()
    result_df = remove_repeated_bytes(make_docs_df(spark, docs), length, bucket_size)
    assert collect_row_counts(result_df) == expected_bytes(docs, length)


def test_finds_duplicates_across_chunk_boundary_in_long_text(spark):
    words = prose(Random(2), 270_000)
    # Input is chunked at 2 ** 18 words or bytes; the duplicates span that boundary in both cases.
    text = " ".join(words + words[262_100:262_200])
    docs = [(1, text), (2, text[262_000:262_400])]
    assert collect_row_counts(
        remove_repeated_passages(make_docs_df(spark, docs))
    ) == expected_words(docs, 35)
    assert collect_row_counts(
        remove_repeated_bytes(make_docs_df(spark, docs))
    ) == expected_bytes(docs, 200)


def test_boilerplate_and_duplicate_documents_do_not_skew_buckets(spark):
    rng = Random(3)
    boilerplate = prose(rng, 30)
    duplicate_text = " ".join(prose(rng, 60))
    texts = [
        " ".join(prose(rng, 20) + boilerplate + prose(rng, 20)) for _ in range(600)
    ]
    docs_df = select_keyed_texts(
        make_docs_df(spark, enumerate(texts + [duplicate_text] * 600))
    )
    config = super_kmers.WindowConfig(
        35, substring_dedup._split_into_words, classify=None
    )
    shuffle_plan = super_kmers._plan_shuffle(docs_df, config, 32)
    emitted = pa.Table.from_batches(
        super_kmers._emit_super_kmers(
            docs_df.toArrow().to_batches(), config, *shuffle_plan
        )
    )
    assert max(Counter(emitted["bucket"].drop_null().to_pylist()).values()) <= 100
    assert sum(emitted["windows"].to_pylist()) == 600 * 36 + 600 * 26


def test_shuffled_documents_are_sorted_for_deterministic_task_retries(spark):
    config = super_kmers.WindowConfig(
        35, substring_dedup._split_into_words, classify=None
    )
    plan = get_executed_plan(
        super_kmers.find_repeated_spans(
            make_docs_df(spark, [(1, "echo " * 35)] * 2), config
        )
    )
    assert re.search(r"MapInArrow .*packed.*\n.* Sort \[doc_id.*text_hash", plan)
