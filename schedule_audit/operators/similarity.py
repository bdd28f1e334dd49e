"""Exact trigram similarity self-join that avoids comparing all pairs of texts.

Three filters prune the candidate pairs, and none of them produces false negatives:

* Partition filter: similar sets differ in few trigrams. When hashed into more parts than there are
  differences, they match exactly on at least one part (Arasu, Ganti and Kaushik, "Efficient exact
  set-similarity joins", 2006).
* Prefix filter: when many texts match on a part, similar ones must also share one of their rarest
  trigrams (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins", 2006). If a
  bucket is still too large, the filter is repeated with the next rarest trigrams.
* Bitmap filter: each trigram flips one of 64 bits, so the bitmaps of similar sets differ in few
  bits (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bit_xor,
    ceil,
    col,
    explode,
    explode_outer,
    expr,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from schedule_audit.cluster import materialize
from schedule_audit.functions.text import trigrams
from schedule_audit.operators.duplicates import find_duplicate_keys
from schedule_audit.operators.joins import fan_out_join, lookup_join
from schedule_audit.operators.reshape import union_all, where_computed

MAX_TEXTS_PER_BUCKET = 32

# Each split multiplies a text's entries by a factor that grows with the number of trigrams a match
# may lack. A bucket is split only within these limits; if still oversized, it is salted in the join.
_MAX_SPLITS = 4
_MAX_ENTRIES_PER_PART = 64

# Part counts are rounded to powers of this base, so that texts of similar size share a part count.
_PART_COUNT_STEP = 1.2

# Above this part count, a text has too many prefix trigrams to combine with every part, so it is
# bucketed by prefix trigram alone.
_MAX_COMBINED_PARTS = 20

# `rarity` is the rank of the trigram by which the entry's bucket was last split.
_BUCKET_ENTRY_COLUMNS = ("id", "bits", "size", "parts", "bucket", "rarity")


def find_similar_text_pairs(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    threshold: Fraction,
    max_texts_per_bucket: int = MAX_TEXTS_PER_BUCKET,
) -> DataFrame:
    """Return pairs `text_a` < `text_b` with the same non-null keys and `similarity` >= `threshold`.

    `similarity` is the Jaccard index of the two trigram sets: intersection size over union size.
    """
    distinct_texts = df.select(*keys, col(text_col).alias("text")).dropna().distinct()
    texts = materialize(
        distinct_texts.filter("length(text) >= 3").withColumn(
            "id", monotonically_increasing_id()
        )
    )
    buckets = _build_candidate_buckets(texts, keys, threshold, max_texts_per_bucket)
    return (
        _generate_candidate_pairs(buckets)
        .transform(lookup_join, texts.toDF(*keys, "text_a", "id_a"), ["id_a"], "inner")
        .transform(
            lookup_join, texts.toDF(*keys, "text_b", "id_b"), [*keys, "id_b"], "inner"
        )
        .withColumns({"a": trigrams("text_a"), "b": trigrams("text_b")})
        .withColumn("in_both", F.size(array_intersect("a", "b")))
        .withColumn("similarity", expr("in_both / (size(a) + size(b) - in_both)"))
        .transform(where_computed, col("similarity") >= float(threshold))
        .withColumn("pair", sort_array(array("text_a", "text_b")))
        .selectExpr(*keys, "pair[0] AS text_a", "pair[1] AS text_b", "similarity")
    )


def _build_candidate_buckets(
    texts: DataFrame,
    keys: Sequence[str],
    threshold: Fraction,
    max_texts_per_bucket: int,
) -> DataFrame:
    """Bucket texts so that similar ones share a bucket, splitting oversized buckets iteratively."""
    entries = materialize(_build_part_buckets(texts, keys, threshold))
    final_entries = []
    prefix_trigrams = None
    for depth in count(1):
        should_split = (F.count("*") > max_texts_per_bucket) & _can_split(
            depth, threshold
        )
        shared_buckets = materialize(
            find_duplicate_keys(entries, ["bucket"], should_split.alias("is_crowded"))
        )
        final_entries.append(
            lookup_join(
                entries, shared_buckets.filter("NOT is_crowded"), ["bucket"], "inner"
            )
        )
        if shared_buckets.filter("is_crowded").isEmpty():
            return materialize(
                union_all(final_entries).select("id", "bits", "parts", "bucket")
            )
        entries_to_split = lookup_join(
            entries, shared_buckets.filter("is_crowded"), ["bucket"], "inner"
        )
        if prefix_trigrams is None:
            affected_texts = texts.join(entries_to_split, "id", "left_semi")
            prefix_trigrams = materialize(
                _get_prefix_trigrams(affected_texts, keys, threshold)
            )
        entries = materialize(_split_buckets(entries_to_split, prefix_trigrams, depth))


def _can_split(depth: int, threshold: Fraction) -> Column:
    """Return an aggregate expression that checks whether a bucket can be split at `depth`.

    Its similar texts must be guaranteed to share `depth` trigrams, and every split after the first
    must stay within the limits on depth and entry count.
    """
    max_missing = F.max("size") - _min_overlap(F.max("size"), threshold)
    combinations = math.prod(
        (max_missing + step) / step for step in range(1, depth + 1)
    )
    within_limits = (combinations <= _MAX_ENTRIES_PER_PART) & lit(depth <= _MAX_SPLITS)
    return (_min_overlap(F.min("size"), threshold) >= depth) & (
        within_limits | lit(depth == 1)
    )


def _build_part_buckets(
    texts: DataFrame, keys: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Emit one `bucket` per part of each text, for every part count a smaller match may use."""
    size = F.size("grams")
    match_sizes = sequence(_min_overlap(size, threshold), size)
    part_counts = array_distinct(
        transform(match_sizes, lambda n: _part_count(n, threshold))
    )
    # Negative indices add one padding token per part, so a part with no trigrams also gets a bucket.
    token_indices = sequence(-col("parts"), size - 1)
    return (
        texts.select(
            "id", xxhash64(*keys).alias("group"), trigrams("text").alias("grams")
        )
        .withColumn(
            "bits", expr("aggregate(grams, 0L, (bits, g) -> bits ^ (1L << hash(g)))")
        )
        .withColumn("parts", explode(part_counts))
        .withColumn("place", explode(token_indices))
        .withColumn("token", expr("if(place < 0, place, xxhash64(get(grams, place)))"))
        .groupBy(
            "id", "bits", size.alias("size"), "group", "parts", pmod("token", "parts")
        )
        .agg(xxhash64("group", "parts", bit_xor("token")).alias("bucket"))
        .withColumn("rarity", lit(0))
        .select(*_BUCKET_ENTRY_COLUMNS)
    )


def _get_prefix_trigrams(
    texts: DataFrame, keys: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return each text's rarest shared trigrams, with the first split `depth` at which each applies.

    A match lacks at most `max_missing` of a text's trigrams, so the n-th rarest trigram they share
    has a rank of at most n + `max_missing`.
    """
    text_trigrams = (
        texts.withColumn("grams", trigrams("text"))
        .withColumn("size", F.size("grams"))
        .select(*keys, "id", "size", explode_outer("grams").alias("gram"))
    )
    rarity_rank = row_number().over(Window.partitionBy("id").orderBy("count", "gram"))
    max_missing = col("size") - _min_overlap(col("size"), threshold)
    return (
        lookup_join(
            text_trigrams, text_trigrams.groupBy(*keys, "gram").count(), [*keys, "gram"]
        )
        .withColumn("rarity", rarity_rank)
        .withColumn("depth", col("rarity") - max_missing)
        .filter(f"depth <= {_MAX_SPLITS} AND count > 1")
        .select("id", "rarity", "depth", xxhash64(*keys, "gram").alias("rare"))
    )


def _split_buckets(
    entries: DataFrame, prefix_trigrams: DataFrame, depth: int
) -> DataFrame:
    """Split buckets by every prefix trigram that could be the next one shared with a match."""
    if depth == 1:
        parent_bucket = when(col("parts") <= _MAX_COMBINED_PARTS, col("bucket"))
        entries = entries.withColumn("bucket", parent_bucket).distinct()
    return (
        entries.withColumnRenamed("rarity", "used")
        .join(prefix_trigrams.filter(col("depth") <= depth), "id")
        .filter("rarity > used")
        .withColumn("bucket", xxhash64("bucket", "parts", "rare"))
        .select(*_BUCKET_ENTRY_COLUMNS)
    )


def _generate_candidate_pairs(entries: DataFrame) -> DataFrame:
    left, right = (
        entries.toDF(f"id_{side}", f"bits_{side}", "parts", "bucket") for side in "ab"
    )
    return (
        fan_out_join(left, right, ["parts", "bucket"])
        .filter("id_a < id_b AND bit_count(bits_a ^ bits_b) < parts")
        .select("id_a", "id_b")
        .distinct()
    )


def _min_overlap(size: Column, threshold: Fraction) -> Column:
    return ceil(size * threshold.numerator / threshold.denominator)


def _part_count(smaller_size: Column, threshold: Fraction) -> Column:
    """Return a part count exceeding the maximum difference between this set and a larger match."""
    max_difference_ratio = 1 / threshold - 1
    max_differences = floor(
        smaller_size * max_difference_ratio.numerator / max_difference_ratio.denominator
    )
    exponent = ceil(log(_PART_COUNT_STEP, max_differences + 1.5))
    return floor(F.pow(_PART_COUNT_STEP, exponent)).cast("int")
