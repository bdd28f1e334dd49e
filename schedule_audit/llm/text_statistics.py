"""Per-row text statistics, computed with built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 5

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
    "n_full_stops",
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the `COUNT_COLUMNS`, computed over the full `text`. All counts are 0 for null text.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. Lines are split
    on line feeds and blank ones are ignored; `n_dup_lines` counts duplicates of an earlier line.
    `n_repeat_words` counts the words covered by a 5-gram that occurs more than once in the text,
    including its first occurrence.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit("[#*$%&|<>]")),
            size(lines) - size(array_distinct(lines)),
            _evaluate_once(_sliding_windows(words), _count_words_in_repeats),
            size(lines),
            size(array_distinct(words)),
            regexp_count(text, lit(r"\p{Lu}")),
            regexp_count(text, lit("[0-9]")),
            regexp_count(text, lit(r"\.")),
        )
        named_counts = zip(COUNT_COLUMNS, counts, strict=True)
        return struct(
            *(value.cast("bigint").alias(name) for name, value in named_counts)
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    counts = zip_with(array(words), array(lines), compute_counts)
    return docs.select("*", inline(counts))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. In a lambda, Spark would recompute it per element."""
    return get(transform(array(value), lambda x: func(x)), 0)


def _sliding_windows(words: Column) -> Column:
    def build_window(first_word: Column, i: Column) -> Column:
        return concat_ws(
            " ", first_word, *(get(words, i + n) for n in range(1, REPEAT_WINDOW))
        )

    num_windows = greatest(size(words) - REPEAT_WINDOW + 1, lit(0))
    return transform(F.slice(words, 1, num_windows), build_window)


def _count_words_in_repeats(windows: Column) -> Column:
    def find_repeated_starts(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                *(get(sorted_entries, i + step)["window"] for step in (-1, 1))
            )

        return sort_array(F.filter(sorted_entries, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    entries = transform(
        windows, lambda w, i: struct(w.alias("window"), i.alias("start"))
    )
    covered_count = _evaluate_once(
        _evaluate_once(sort_array(entries), find_repeated_starts), count_covered_words
    )
    return when(size(array_distinct(windows)) < size(windows), covered_count).otherwise(
        0
    )
