"""Test operators and pipeline stages on nulls, duplicates, column name conflicts and empty input."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import create_map, expr, lit

from corpus_pipeline import STAGES
from schedule_audit.llm import queries
from schedule_audit.llm.quality_classifier import fit_quality_classifier
from schedule_audit.llm.quality_rules import apply_quality_rules, learn_quality_rules
from schedule_audit.llm.secret_scan import scan_secrets
from schedule_audit.llm.substring_dedup import remove_repeated_passages
from schedule_audit.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import make_docs_df, make_edge_case_corpus, prose

# Internal and output column names used by the operators, plus some names that need quoting.
CONFLICTING_COLUMNS = """
    text_hash _id _hash _aside_0 spans count first kept N_Words rate copies copy draw slice size
    words rule owner found secrets leaks is_first posterior domain shard a.b `c`
""".split()

ANNOTATORS = {
    "secrets": lambda docs, labels: scan_secrets(docs),
    "scores": lambda docs, labels: fit_quality_classifier(docs).score(docs),
    "rates": lambda docs, labels: queries.fit_language_mixture(docs, labels).with_rates(
        docs
    ),
    "passages": lambda docs, labels: remove_repeated_passages(docs),
    "rules": lambda docs, labels: apply_quality_rules(
        docs, learn_quality_rules(docs, labels)
    ),
    "bytes": lambda docs, labels: remove_repeated_bytes(docs),
}


@pytest.fixture(scope="module")
def odd_docs(spark, tmp_path_factory):
    docs = make_docs_df(
        spark, [*make_edge_case_corpus(), (900, " ".join(prose(Random(16), 60_000)))]
    )
    metadata_cols = {
        "lang": expr("get(array('en', 'de', 'other', NULL), int(doc_id % 4))"),
        "source": expr("nullif(string(doc_id % 3), '0')"),
        "n_chars": lit(None).cast("bigint"),
    }
    conflicting_cols = {
        name: create_map(lit(name), "doc_id") for name in CONFLICTING_COLUMNS
    }
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    docs.withColumns(metadata_cols | conflicting_cols).write.parquet(path)
    return spark.read.parquet(path)


def collect_row_counts(df, columns):
    return Counter(repr([row[name] for name in columns]) for row in df.collect())


@pytest.mark.parametrize("name", ANNOTATORS)
def test_operators_preserve_all_rows_and_passthrough_columns(
    spark, odd_docs, sample_folder, name
):
    labels = queries.read_table(spark, sample_folder, "labels")
    result = ANNOTATORS[name](odd_docs, labels)
    passthrough_cols = [
        name for name, dtype in odd_docs.dtypes if (name, dtype) in result.dtypes
    ]
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert {column.lower() for column in result.columns} >= {
        name.lower() for name in CONFLICTING_COLUMNS
    }
    assert collect_row_counts(result, passthrough_cols) == collect_row_counts(
        odd_docs, passthrough_cols
    )
    empty_result = ANNOTATORS[name](odd_docs.limit(0), labels.limit(0))
    assert (empty_result.dtypes, empty_result.collect()) == (result.dtypes, [])


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stages_output_unmodified_input_rows(
    spark, odd_docs, sample_folder, name, stage
):
    result = stage(spark, odd_docs, sample_folder)
    assert result.dtypes == odd_docs.dtypes or name == STAGES[-1][0]
    columns = [column for column in odd_docs.columns if column != "shard"]
    assert (
        set()
        < set(collect_row_counts(result, columns))
        <= set(collect_row_counts(odd_docs, columns))
    )
    assert stage(spark, odd_docs.limit(0), sample_folder).collect() == []
