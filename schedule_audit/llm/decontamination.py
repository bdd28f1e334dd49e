"""Detect benchmark contamination in a training corpus using a positional index of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    get,
    isnotnull,
    lit,
    sort_array,
    when,
)

from schedule_audit.cluster import materialize, materialize_with_cleanup
from schedule_audit.llm.corpus import (
    DOCUMENT_KEY,
    apply_annotation_step,
    join_annotations,
    covered,
    merge_overlapping_spans,
)
from schedule_audit.llm.positional_index import PositionalIndex, with_terms
from schedule_audit.operators.joins import fan_out_join, lookup_join

WINDOW_WORDS = 10
SLOP = 2


def build_benchmark_windows(
    benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return one row per `item_id` and distinct `phrase` of `window_size` consecutive terms.

    An item whose `text` has fewer terms yields a single phrase. An item with no terms is skipped.
    """
    phrase = concat_ws(
        " ", *(get("terms", col("start") + i) for i in range(window_size))
    )
    return (
        with_terms(benchmark.select("item_id", "text"))
        .filter("size(terms) > 0")
        .withColumn(
            "start",
            expr(f"explode(sequence(0, greatest(size(terms) - {window_size}, 0)))"),
        )
        .select("item_id", phrase.alias("phrase"))
        .distinct()
    )


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Return the `DOCUMENT_KEY` and benchmark overlap metrics for every indexed row.

    `n_hit` counts how many of the `n_words` fall in exact matches of a benchmark window, `hits`
    holds their spans, and `contaminated` flags whether there are any. `items` lists the ids of items
    with an exact match, and `near_items` those that match only with up to `slop` inserted words.
    Both are deduplicated and sorted as strings. Items with a null id count toward the hits but are
    not listed.
    """
    windows = materialize(build_benchmark_windows(benchmark, window_size))
    matches = index.search(windows, slop)
    item_id = col("item_id").cast("string")
    best_matches = matches.groupBy(*DOCUMENT_KEY, "phrase").agg(
        F.min("gaps").alias("gaps")
    )
    matched_items = (
        fan_out_join(best_matches, windows, ["phrase"])
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(collect_set(when(col("gaps") == 0, item_id))).alias("items"),
            sort_array(collect_set(item_id)).alias("all_items"),
        )
    )
    return (
        index.documents.select(*DOCUMENT_KEY, "n_words")
        .transform(
            lookup_join,
            merge_overlapping_spans(matches.filter("gaps = 0")),
            DOCUMENT_KEY,
            match_nulls=True,
        )
        .transform(lookup_join, matched_items, DOCUMENT_KEY, match_nulls=True)
        .select(
            *DOCUMENT_KEY,
            "n_words",
            covered("spans").alias("n_hit"),
            coalesce("spans", array()).alias("hits"),
            coalesce("items", array()).alias("items"),
            coalesce(array_except("all_items", "items"), array()).alias("near_items"),
            isnotnull("spans").alias("contaminated"),
        )
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents that contain a benchmark window. Matching is exact unless `slop` is set."""

    def find_contaminated() -> DataFrame:
        matches = PositionalIndex.build(docs).search(
            build_benchmark_windows(benchmark, window_size), slop
        )
        return matches.select(*DOCUMENT_KEY, lit(True).alias("leaks")).distinct()

    contaminated = materialize_with_cleanup(docs.sparkSession, find_contaminated)
    return apply_annotation_step(
        docs, lambda df: join_annotations(df, contaminated).filter("leaks IS NULL"), []
    )
