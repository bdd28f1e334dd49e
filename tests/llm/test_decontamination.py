from collections import Counter
from random import Random

import pytest

from schedule_audit.cluster import create_small_df
from schedule_audit.llm.decontamination import measure_contamination, decontaminate
from schedule_audit.llm.positional_index import PositionalIndex
from tests.llm.brute_force import find_phrase_matches, terms
from tests.llm.corpora import make_docs_df
from tests.support import to_sorted_tuples

QUESTION = "one two three four five six seven eight nine ten eleven"
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, "Two, three!"),
    (10, "two three"),
    (None, "lost id"),
    (3, "?!"),
    (4, None),
]
DOCS = [
    (1, f"Say: {QUESTION.upper().replace(' ', '_')}."),
    (2, QUESTION.replace("two", "two and")),
    (3, "one two"),
    (4, QUESTION.removeprefix("one two")),
    (5, "a lost id"),
    (5, "a lost id"),
    (6, None),
    (7, ""),
    (None, "two three, so two three"),
]


@pytest.fixture
def benchmark(spark):
    return create_small_df(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


@pytest.mark.parametrize(("slop", "block_bytes"), [(0, 2**20), (2, 150)])
def test_phrase_and_proximity_matches(spark, tmp_path, slop, block_bytes):
    rng = Random(9)
    vocabulary = ["a", "a", "a", "B", "c", "é", "É", "7"]
    texts = [
        ",\n".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(40)
    ]
    phrases = {
        terms(" ".join(rng.choices(vocabulary, k=rng.randint(1, 6)))) for _ in range(40)
    }
    queries = [" ".join(phrase) for phrase in phrases] + ["a unheard", "", None]
    path = str(tmp_path / "index")
    PositionalIndex.build(
        make_docs_df(spark, enumerate(texts)), path, segment_bytes=500
    )
    index = PositionalIndex.load(spark, path)
    matches = index.search(
        create_small_df(spark, zip(queries), "phrase string"), slop, block_bytes
    )
    assert to_sorted_tuples(
        matches, "doc_id", "phrase", "start", "end", "gaps"
    ) == sorted(
        (doc_id, " ".join(phrase), start, end, end - start - len(phrase))
        for doc_id, text in enumerate(texts)
        for phrase in phrases
        for start, end in find_phrase_matches(terms(text), phrase, slop)
    )


def test_measure_contamination_handles_edge_cases(spark, benchmark):
    result = measure_contamination(
        PositionalIndex.build(make_docs_df(spark, DOCS, 1)), benchmark
    )
    assert to_sorted_tuples(result.drop("text_hash")) == [
        (None, 5, 4, [(0, 2), (3, 5)], ["10"], [], True),
        (1, 12, 11, [(1, 12)], ["10", "9"], [], True),
        (2, 12, 0, [], [], ["10", "9"], False),
        (3, 2, 0, [], [], [], False),
        (4, 9, 0, [], [], [], False),
        (5, 3, 2, [(1, 3)], [], [], True),
        (5, 3, 2, [(1, 3)], [], [], True),
        (6, 0, 0, [], [], [], False),
        (7, 0, 0, [], [], [], False),
    ]


def test_drops_only_contaminated_documents(spark, benchmark):
    docs = make_docs_df(spark, DOCS)
    assert to_sorted_tuples(decontaminate(docs, benchmark), "doc_id") == [
        (2,),
        (3,),
        (4,),
        (6,),
        (7,),
    ]
    assert to_sorted_tuples(decontaminate(docs, benchmark, slop=1), "doc_id") == [
        (3,),
        (4,),
        (6,),
        (7,),
    ]
    assert Counter(
        to_sorted_tuples(decontaminate(docs, benchmark.limit(0)))
    ) == Counter(DOCS)
