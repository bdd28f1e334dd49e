"""Byte-level exact substring deduplication using a bucketed suffix array.

Spark partitions the corpus so that suffixes with a long enough common prefix land in the same
bucket. Each bucket's suffix array is built by deep-shallow sorting, and repeats are detected from
the longest common prefix (LCP) of adjacent suffixes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, octet_length, zeroifnull

from schedule_audit.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    unpack_binary_array,
    run_start_mask,
    outside_spans_mask,
    concat_ranges,
    segment_sums,
)
from schedule_audit.llm.corpus import (
    Columns,
    apply_annotation_step,
    join_annotations,
    covered,
    map_texts,
)
from schedule_audit.llm.deep_shallow import sort_suffixes
from schedule_audit.llm.super_kmers import (
    SUPER_KMERS_PER_BUCKET,
    TextUnits,
    WindowConfig,
    find_repeated_spans,
)

MIN_REPEAT_BYTES = 200


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    super_kmers_per_bucket: int = SUPER_KMERS_PER_BUCKET,
) -> DataFrame:
    """Remove every substring of `length` UTF-8 bytes that occurs more than once in the corpus.

    Repeats within a document (overlapping or not) or in duplicate rows count too. All occurrences
    are removed, and matches never cross document boundaries. Adds `n_bytes`, `n_removed`, `removed`
    (sorted, maximal, end-exclusive spans of byte positions) and `kept_bytes`, which is binary
    because a span may end inside a multi-byte character. Null texts are treated as empty, and texts
    shorter than `length` are unchanged.
    """
    config = WindowConfig(
        length, _split_into_bytes, partial(_rank_suffixes, depth=length)
    )
    spans = find_repeated_spans(docs, config, super_kmers_per_bucket)

    def remove_spans(df: DataFrame) -> DataFrame:
        return (
            map_texts(
                join_annotations(df, spans),
                _remove_byte_spans,
                "kept_bytes binary",
                "spans",
            )
            .withColumn("n_bytes", zeroifnull(octet_length("text")).cast("bigint"))
            .withColumn("n_removed", covered("spans"))
            .withColumn("removed", coalesce("spans", array()))
        )

    return apply_annotation_step(
        docs, remove_spans, ["n_bytes", "n_removed", "removed", "kept_bytes"]
    )


def _split_into_bytes(texts: pa.Array) -> TextUnits:
    data, offsets = unpack_binary_array(texts)
    return TextUnits(data, np.arange(len(data) + 1, dtype=np.int32), data, offsets)


def _rank_suffixes(texts: pa.Array, buckets: np.ndarray, depth: int) -> np.ndarray:
    """Rank suffixes of at least `depth` bytes; those sharing a `depth`-byte prefix rank equally."""
    data, offsets = unpack_binary_array(texts)
    suffix_counts = np.diff(offsets) - depth + 1
    suffixes = concat_ranges(offsets[:-1], suffix_counts)
    bucket_sizes = np.add.reduceat(
        suffix_counts, np.flatnonzero(run_start_mask(buckets))
    )
    suffix_array, lcp = sort_suffixes(data, suffixes, bucket_sizes, depth)
    ranks = np.zeros(len(data), np.int64)
    ranks[suffix_array] = np.cumsum(lcp < depth)
    return ranks[suffixes]


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    data, offsets = unpack_binary_array(texts)
    keep_mask = outside_spans_mask(spans, offsets)
    return {
        "kept_bytes": to_binary_array(
            data[keep_mask], sizes_to_offsets(segment_sums(keep_mask, offsets))
        )
    }
