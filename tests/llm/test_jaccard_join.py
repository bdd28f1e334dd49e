from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from schedule_audit.llm.arrays import sizes_to_offsets
from schedule_audit.llm.jaccard_join import (
    SHINGLE_WORDS,
    THRESHOLD,
    drop_near_duplicates,
    jaccard_join,
    find_near_duplicate_groups,
)
from schedule_audit.llm.set_skipping import join_sets
from tests.brute_force import find_connected_components
from tests.llm.brute_force import build_shingles, find_similar_pairs
from tests.llm.corpora import (
    apply_random_edits,
    make_docs_df,
    make_edge_case_corpus,
    prose,
)
from tests.support import to_sorted_tuples


def expected_component_ids(docs, shingle_size, threshold):
    """Return the minimum document id in each row's connected component."""
    edges = find_similar_pairs(
        [build_shingles(text, shingle_size) for _, text in docs], threshold
    )
    min_id_by_row = {}
    for component in find_connected_components(range(len(docs)), edges):
        ids = [docs[row][0] for row in component if docs[row][0] is not None]
        min_id_by_row |= dict.fromkeys(component, min(ids, default=None))
    return [min_id_by_row[row] for row in range(len(docs))]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.integers(1, 24), st.frozensets(st.integers(1, 30), max_size=4)),
        min_size=1,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(9, 10), Fraction(1)]),
    st.booleans(),
)
def test_join_sets_matches_brute_force(set_specs, threshold, is_self_join):
    sets = [frozenset(range(size)) ^ changes for size, changes in set_specs]
    is_odd = np.arange(len(sets)) % 2 == 1
    tokens = np.concatenate([list(s) for s in sets])
    offsets = sizes_to_offsets([len(s) for s in sets])
    join_args = (
        tokens,
        offsets,
        is_odd | is_self_join,
        ~is_odd | is_self_join,
        threshold,
    )
    expected = {
        (a, b)
        for a, b in find_similar_pairs(sets, threshold)
        if is_self_join or (a + b) % 2
    }
    actual = sorted(
        (min(a, b), max(a, b), overlap) for a, b, overlap in join_sets(*join_args)
    )
    assert actual == sorted((a, b, len(sets[a] & sets[b])) for a, b in expected)
    forest = [
        (min(a, b), max(a, b)) for a, b, _ in join_sets(*join_args, spanning=True)
    ]
    assert set(forest) <= expected and len(forest) < len(sets)
    assert find_connected_components(
        range(len(sets)), forest
    ) == find_connected_components(range(len(sets)), expected)


@pytest.mark.parametrize(
    ("width", "threshold", "sets_per_cell"),
    [(3, Fraction(9, 10), 8), (1, Fraction(1, 2), 1024)],
)
def test_emits_each_similar_pair_of_distinct_sets_once(
    spark, width, threshold, sets_per_cell
):
    texts = [text for _, text in make_edge_case_corpus()]
    docs = make_docs_df(spark, enumerate(texts))
    result = jaccard_join(
        docs, width, threshold, sets_per_cell=sets_per_cell, rarity_bits=8
    )
    sets_by_id = {
        row.set_id: build_shingles(texts[row.doc_id], width)
        for row in result.members.collect()
    }
    distinct_sets = list({build_shingles(text, width) for text in texts})
    expected = [
        (distinct_sets[a], distinct_sets[b])
        for a, b in find_similar_pairs(distinct_sets, threshold)
    ]
    actual = Counter(
        (frozenset([sets_by_id[a], sets_by_id[b]]), n)
        for a, b, n in result.links.collect()
    )
    assert actual == Counter((frozenset([a, b]), len(a & b)) for a, b in expected)


@pytest.mark.parametrize("sets_per_cell", [4, 1024])
def test_groups_duplicates_transitive_matches_and_edge_cases(spark, sets_per_cell):
    rng = Random(5)
    chain = [prose(rng, 100)]
    boundary = [f"w{n}" for n in range(12)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    # Jaccard similarity is exactly at the threshold for 10 vs. 9 shingles, and below it for 9 vs. 8.
    docs = make_edge_case_corpus() + list(
        enumerate(map(" ".join, [*chain, boundary, boundary[:11], boundary[:10]]), 500)
    )
    groups = find_near_duplicate_groups(
        make_docs_df(spark, docs), 3, Fraction(9, 10), sets_per_cell
    )
    expected = zip(docs, expected_component_ids(docs, 3, Fraction(9, 10)), strict=True)
    assert Counter(
        to_sorted_tuples(groups, "doc_id", "n_shingles", "component_id")
    ) == Counter(
        (doc_id, len(build_shingles(text, 3)), component_id)
        for (doc_id, text), component_id in expected
    )


def test_spanning_join_connects_large_cluster_without_emitting_all_pairs(spark):
    base = " ".join(prose(Random(6), 150))
    docs = make_docs_df(spark, [(n, f"{base} copy{n}") for n in range(1500)])
    edges = to_sorted_tuples(
        jaccard_join(docs, spanning=True, sets_per_cell=50).links, "a", "b"
    )
    assert len(edges) < 2 * 1500
    nodes = {n for edge in edges for n in edge}
    assert [
        len(component) for component in find_connected_components(nodes, edges)
    ] == [1500]


def test_templated_texts_match_only_when_unique_suffix_is_short(spark):
    template = prose(Random(17), 120)
    suffixes = [[f"own{n}.{i}" for i in range(n % 45)] for n in range(90)]
    docs = list(enumerate(" ".join(template + suffix) for suffix in suffixes))
    groups = find_near_duplicate_groups(make_docs_df(spark, docs))
    expected = expected_component_ids(docs, SHINGLE_WORDS, THRESHOLD)
    assert to_sorted_tuples(groups, "doc_id", "component_id") == list(
        enumerate(expected)
    )
    assert (expected[29], expected[30]) == (0, 30)


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    text, other_text = (" ".join(prose(Random(seed), 100)) for seed in (7, 8))
    expected = [(1, text), (4, other_text), (5, None), (6, ""), (None, "no id")]
    near_duplicates = [(2, text.upper()), (3, f"{text} more"), (None, other_text)]
    duplicate_rows = [(1, text), (4, other_text), (5, None)]
    docs = make_docs_df(spark, near_duplicates + duplicate_rows + expected)
    assert Counter(to_sorted_tuples(drop_near_duplicates(docs))) == Counter(expected)
