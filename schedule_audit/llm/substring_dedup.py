"""Word-level exact substring deduplication using super-k-mer partitioning."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from schedule_audit.llm.arrays import (
    sizes_to_offsets,
    unpack_binary_array,
    to_list_array,
    outside_spans_mask,
    concat_ranges,
)
from schedule_audit.llm.corpus import (
    Columns,
    apply_annotation_step,
    join_annotations,
    covered,
    map_texts,
)
from schedule_audit.llm.super_kmers import (
    SUPER_KMERS_PER_BUCKET,
    TextUnits,
    WindowConfig,
    find_repeated_spans,
)
from schedule_audit.llm.words import TokenizedTexts

WINDOW_WORDS = 35


def remove_repeated_passages(
    docs: DataFrame,
    window_size: int = WINDOW_WORDS,
    super_kmers_per_bucket: int = SUPER_KMERS_PER_BUCKET,
) -> DataFrame:
    """Remove every sequence of `window_size` words that occurs more than once in the corpus.

    Repeats within a document or in duplicate rows count too, and all occurrences are removed. Words
    are split on ASCII whitespace and compared exactly. Adds `n_words`, `n_removed`, `removed`
    (sorted, end-exclusive spans of word positions) and `kept_text` (the remaining words, joined by
    single spaces). Null or blank texts have no words; texts shorter than a window keep all words.
    """
    config = WindowConfig(
        window_size, _split_into_words, partial(_rank_windows, length=window_size)
    )
    spans = find_repeated_spans(docs, config, super_kmers_per_bucket)

    def remove_spans(df: DataFrame) -> DataFrame:
        return (
            map_texts(
                join_annotations(df, spans),
                _remove_word_spans,
                "n_words bigint, kept binary",
                "spans",
            )
            .withColumn("n_removed", covered("spans"))
            .withColumn("removed", coalesce("spans", array()))
            .withColumn("kept_text", col("kept").cast("string"))
        )

    return apply_annotation_step(
        docs, remove_spans, ["n_words", "n_removed", "removed", "kept_text"]
    )


def _split_into_words(texts: pa.Array) -> TextUnits:
    """Split texts into words, normalising the whitespace after each word to a single space."""
    words = TokenizedTexts.of(texts)
    padded_words = pc.binary_join_element_wise(
        words.to_arrow().cast(pa.binary()), b"", b" "
    )
    return TextUnits(*unpack_binary_array(padded_words), words.hashes(), words.bounds)


def _rank_windows(texts: pa.Array, _buckets: np.ndarray, length: int) -> np.ndarray:
    """Dense-rank all windows by their word IDs, which are dictionary-encoded per call."""
    words = TokenizedTexts.of(texts)
    word_ids = words.to_arrow().dictionary_encode().indices.to_numpy()
    starts = concat_ranges(words.bounds[:-1], words.counts - length + 1)
    windows = sliding_window_view(word_ids, length)[starts]
    return np.unique(
        windows.view(f"V{windows.itemsize * length}").ravel(), return_inverse=True
    )[1]


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    words = TokenizedTexts.of(texts)
    keep_mask = outside_spans_mask(spans, words.bounds)
    kept_words = words.to_arrow().filter(keep_mask).cast(pa.binary())
    words_per_text = to_list_array(
        kept_words, sizes_to_offsets(keep_mask)[words.bounds]
    )
    return {"n_words": words.counts, "kept": pc.binary_join(words_per_text, b" ")}
