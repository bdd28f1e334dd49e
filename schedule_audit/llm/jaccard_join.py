"""Exact Jaccard similarity join over word shingles, for near-duplicate detection.

1. Deduplicate identical shingle sets. Index a prefix of each set's rarest shingles, ranked by
   approximate frequency and long enough that similar sets must share much of their prefixes.
2. Use exact posting list lengths to prune each set from its longest lists, which removes most sets
   from the index. Group sets whose lists share the same head set, as near duplicates do.
3. Aggregate each posting list to one block per group and set size. Join blocks rather than sets,
   applying size and position filters, to get the candidate group pairs.
4. Split candidate groups into cells of bounded size and join each pair of cells (a tile) in one
   task with `set_skipping`. Only candidate texts are shuffled.

Shingles are compared by 63-bit hash. Grouping affects performance only, never the result.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from schedule_audit.cluster import materialize, materialize_with_cleanup
from schedule_audit.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    hash_ngrams,
    to_list_array,
    concat_ranges,
    chunk_texts,
)
from schedule_audit.llm.corpus import (
    DOCUMENT_KEY,
    Columns,
    apply_annotation_step,
    join_annotations,
    count_slot_frequencies,
    select_keyed_texts,
    map_texts,
)
from schedule_audit.llm.set_skipping import join_sets, min_required_overlap
from schedule_audit.llm.words import TokenizedTexts
from schedule_audit.operators.components import connected_components, with_component
from schedule_audit.operators.duplicates import find_duplicate_keys
from schedule_audit.operators.joins import fan_out_join, lookup_join, sparse_join
from schedule_audit.operators.reshape import union_all

SHINGLE_WORDS = 5
THRESHOLD = Fraction(4, 5)
SETS_PER_CELL = 1024
RARITY_BITS = 22

# Similar sets still share this many posting lists after pruning; unrelated sets rarely do.
_MIN_SHARED_LISTS = 4
# A set can be pruned from one posting list per this many shingles of required overlap.
_SHINGLES_PER_SPARE_LIST = 20
# Larger sets count proportionally more toward a cell's capacity.
_TYPICAL_SET_SIZE = 512
# A frequency level is the natural log of a count times this scale, stored in a token's top byte.
_GRADE_SCALE, _GRADE_SHIFT = 8, 56


class JaccardJoinResult(NamedTuple):
    """The set membership and similar pairs found by `jaccard_join`.

    `members` has the `DOCUMENT_KEY`, `n_shingles` and `set_id` of every input row. Rows with the
    same non-empty set share an id. `links` has one row per pair of distinct, similar sets, with
    their ids `a` and `b` and their intersection size `overlap`.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: Fraction = THRESHOLD,
    *,
    spanning: bool = False,
    sets_per_cell: int = SETS_PER_CELL,
    rarity_bits: int = RARITY_BITS,
) -> JaccardJoinResult:
    """Find pairs of `width`-word shingle sets with Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than `width`
    words is a single shingle; one with no words has an empty set and matches nothing. With
    `spanning`, links between already connected sets may be omitted, which avoids enumerating all
    near-duplicate pairs. Shingle frequencies are estimated with `2 ** rarity_bits` counters; use
    more for a larger corpus.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width positive"
        )
    prefixes = materialize(_build_prefixes(docs, width, threshold, rarity_bits))
    duplicates = find_duplicate_keys(
        prefixes.filter("size > 0"), ["digest"], F.min("row").alias("set_id")
    )
    doc_sets = sparse_join(prefixes, duplicates, ["digest"])
    doc_sets = doc_sets.withColumn("set_id", coalesce("set_id", "row"))
    # If one extra shingle would put a set below the threshold, it can only match identical sets.
    can_differ = (col("size") + 1) * threshold.numerator <= col(
        "size"
    ) * threshold.denominator
    distinct_sets = doc_sets.filter((col("set_id") == col("row")) & can_differ)
    postings = materialize(_build_pruned_postings(distinct_sets))

    set_sources = prefixes.select(*DOCUMENT_KEY, col("row").alias("set_id"))
    join_tiles = partial(_join_tiles, docs, set_sources, width, threshold, spanning)
    groups = materialize(_assign_groups(postings))
    links = []
    skewed_groups = _find_skewed_keys(groups, "group", sets_per_cell)
    if spanning and not skewed_groups.isEmpty():
        links.append(
            materialize(join_tiles(_assign_random_cells(groups, skewed_groups)))
        )
        groups = materialize(_regroup_large_components(groups, links[0], sets_per_cell))
        skewed_groups = _find_skewed_keys(groups, "group", sets_per_cell)
    links.append(
        join_tiles(
            _assign_tiles(
                groups,
                skewed_groups,
                _find_candidate_group_pairs(postings, groups, threshold),
            )
        )
    )
    members = doc_sets.select(*DOCUMENT_KEY, col("size").alias("n_shingles"), "set_id")
    return JaccardJoinResult(members, union_all(links))


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: Fraction = THRESHOLD,
    sets_per_cell: int = SETS_PER_CELL,
) -> DataFrame:
    """Return the `DOCUMENT_KEY`, `n_shingles`, `component_id` and `is_first` of every input row.

    `component_id` is the smallest `doc_id` in the row's connected component of `jaccard_join`
    links, and is null only if all its ids are null. `is_first` flags that document; if its id is
    duplicated, only one of its texts is flagged.
    """

    def label_components() -> DataFrame:
        result = jaccard_join(
            docs, width, threshold, spanning=True, sets_per_cell=sets_per_cell
        )
        members = materialize(
            with_component(result.members, "set_id", connected_components(result.links))
        )
        sort_key = struct(isnull("doc_id").alias("lacks_id"), *DOCUMENT_KEY)
        representatives = find_duplicate_keys(
            members, ["component"], F.min(sort_key).alias("first")
        )
        representative = coalesce("first", sort_key)
        return lookup_join(members, representatives, ["component"]).select(
            *DOCUMENT_KEY,
            "n_shingles",
            representative["doc_id"].alias("component_id"),
            (representative == sort_key).alias("is_first"),
        )

    return materialize_with_cleanup(docs.sparkSession, label_components)


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: Fraction = THRESHOLD
) -> DataFrame:
    """Keep the first document of each group from `find_near_duplicate_groups`.

    Texts with no words are all kept. Among rows with the same id and text, an arbitrary one is kept.
    """
    duplicate_flags = (
        find_near_duplicate_groups(docs, width, threshold)
        .groupBy(*DOCUMENT_KEY, "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        flagged = join_annotations(df, duplicate_flags)
        deduplicated = flagged.filter("is_first").dropDuplicates(["doc_id", "text"])
        return flagged.filter("is_first IS NULL").union(deduplicated)

    return apply_annotation_step(docs, deduplicate, [])


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct, non-negative shingle hashes as flat values and offsets."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    padded_offsets = words.bounds + (width - 1) * np.arange(len(words.bounds))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = (
        hash_ngrams(padded, width)[concat_ranges(padded_offsets[:-1], sizes)] >> 1
    ).view(np.int64)
    offsets = sizes_to_offsets(sizes)
    _sort_segments(hashes, offsets)
    is_run_start = run_start_mask(hashes)
    is_run_start[offsets[:-1][sizes > 0]] = True
    return hashes[is_run_start], sizes_to_offsets(is_run_start)[offsets]


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def _estimate_frequency_levels(
    docs: DataFrame, width: int, rarity_bits: int
) -> np.ndarray:
    """Return a one-byte, log-scaled frequency level for each shingle hash slot.

    In a large corpus many rare shingles collide in every slot, so the minimum count is subtracted.
    """

    def get_slots(batch: pa.RecordBatch) -> np.ndarray:
        return _hash_shingles(batch["text"], width)[0] >> 63 - rarity_bits

    counts = count_slot_frequencies(docs.select("text"), get_slots, 2**rarity_bits)
    counts -= counts.min()
    levels = np.log1p(counts, out=counts)
    levels *= _GRADE_SCALE
    return levels.clip(max=255, out=levels).astype(np.uint8)


def _build_prefixes(
    docs: DataFrame, width: int, threshold: Fraction, rarity_bits: int
) -> DataFrame:
    """Return each row's `DOCUMENT_KEY`, unique `row` id, and set `size`, `digest` and `prefix`.

    `unlisted` counts the shingles outside the prefix, and `spare` the extra prefix shingles that
    can be pruned later.
    """
    broadcast_levels = docs.sparkSession.sparkContext.broadcast(
        _estimate_frequency_levels(docs, width, rarity_bits)
    )

    def compute_prefixes(texts: pa.Array) -> Columns:
        hashes, offsets = _hash_shingles(texts, width)
        levels = broadcast_levels.value[hashes >> 63 - rarity_bits].astype(np.int64)
        tokens = levels << _GRADE_SHIFT | hashes & (2**_GRADE_SHIFT - 1)
        _sort_segments(tokens.view(np.uint64), offsets)
        sizes = np.diff(offsets)
        min_overlap = min_required_overlap(sizes, threshold)
        extension = _MIN_SHARED_LISTS + min_overlap // _SHINGLES_PER_SPARE_LIST
        prefix_lengths = np.minimum(sizes, sizes - min_overlap + extension)
        return {
            "size": sizes,
            "spare": min_overlap // _SHINGLES_PER_SPARE_LIST,
            "unlisted": sizes - prefix_lengths,
            "digest": [
                xxhash.xxh3_128_digest(hashes[a:b])
                for a, b in pairwise(offsets.tolist())
            ],
            "prefix": to_list_array(
                tokens[concat_ranges(offsets[:-1], prefix_lengths)],
                sizes_to_offsets(prefix_lengths),
            ),
        }

    schema = "size bigint, spare bigint, unlisted bigint, digest binary, prefix array<bigint>"
    prefixes = map_texts(select_keyed_texts(docs), compute_prefixes, schema)
    return prefixes.drop("text").withColumn("row", monotonically_increasing_id())


def _build_pruned_postings(sets: DataFrame) -> DataFrame:
    """Build prefix posting lists, pruning singleton lists and each set's `spare` longest ones.

    `position` ranks a set's lists from longest to shortest, and `head` is the smallest set id in a
    list. A set left in too few lists to match is dropped entirely, so it generates no candidates.
    """
    postings = sets.select(
        "set_id", "size", "spare", "unlisted", explode("prefix").alias("token")
    )
    shared_tokens = (
        postings.groupBy("token")
        .agg(count("*").alias("length"), F.min("set_id").alias("head"))
        .filter("length > 1")
    )
    set_window = Window.partitionBy("set_id")
    return (
        sparse_join(postings, shared_tokens, ["token"], "inner")
        .withColumn(
            "position", row_number().over(set_window.orderBy(desc("length"), "token"))
        )
        .withColumn("remaining", count("*").over(set_window) - col("spare"))
        .filter(
            f"position > spare AND (remaining >= {_MIN_SHARED_LISTS} OR unlisted = 0)"
        )
        .drop("spare", "length", "remaining")
    )


def _assign_groups(postings: DataFrame) -> DataFrame:
    """Assign each indexed set a `group`: its most frequent list head, falling back to its own id."""
    has_min_support = col("best.count") >= _MIN_SHARED_LISTS
    group = when(has_min_support, col("best.head")).otherwise(col("set_id"))
    return (
        postings.groupBy("set_id", "size", "head")
        .count()
        .groupBy("set_id", "size")
        .agg(F.max(struct("count", "head")).alias("best"))
        .select("set_id", "size", group.alias("group"))
    )


def _find_skewed_keys(sets: DataFrame, key: str, sets_per_cell: int) -> DataFrame:
    """Return each `key` whose sets exceed one cell, with the number of `cells` required."""
    load = F.sum(greatest("size", lit(_TYPICAL_SET_SIZE))) / (
        _TYPICAL_SET_SIZE * sets_per_cell
    )
    num_cells = least(ceil(load), count("*"))
    return materialize(
        sets.groupBy(key).agg(num_cells.alias("cells")).filter("cells > 1")
    )


def _assign_random_cells(groups: DataFrame, skewed_groups: DataFrame) -> DataFrame:
    """Hash-partition each skewed group into cells twice, with different salts, for self-joins.

    This connects a large group of near duplicates in linear time, whereas joining all pairs of
    cells would be quadratic.
    """
    return (
        lookup_join(groups, skewed_groups, ["group"], "inner")
        .withColumn("deal", explode(lit([0, 1])))
        .withColumn(
            "tile", array("group", "deal", pmod(xxhash64("deal", "set_id"), "cells"))
        )
        .withColumns({"is_left": lit(True), "is_right": lit(True)})
    )


def _regroup_large_components(
    groups: DataFrame, links: DataFrame, sets_per_cell: int
) -> DataFrame:
    """Move each connected component of `links` that exceeds one cell into its own group.

    These groups get negative ids to mark them as already connected, so their self-join is skipped.
    """
    labeled = with_component(groups, "set_id", connected_components(links))
    flagged = lookup_join(
        labeled, _find_skewed_keys(labeled, "component", sets_per_cell), ["component"]
    )
    return flagged.selectExpr(
        "set_id", "size", "nvl2(cells, -1 - component, group) AS group"
    )


def _find_candidate_group_pairs(
    postings: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs `group_a` <= `group_b` whose blocks share enough posting lists to match."""
    blocks = materialize(
        lookup_join(postings, groups.drop("size"), ["set_id"], "inner")
        .groupBy("token", "group", "size", "unlisted")
        .agg(F.max("position").alias("position"), count("*").alias("sets"))
    )
    left, right = (
        blocks.toDF("token", *(f"{name}_{side}" for name in blocks.columns[1:]))
        for side in "ab"
    )
    numerator, denominator = threshold.as_integer_ratio()
    has_distinct_sets = "size_a < size_b OR size_a = size_b AND sets_a > 1"
    return (
        fan_out_join(left, right, ["token"])
        .filter(
            f"group_a < group_b OR group_a = group_b AND group_a >= 0 AND ({has_distinct_sets})"
        )
        .withColumn(
            "needed",
            expr(f"ceil((size_a + size_b) * {numerator} / {numerator + denominator})"),
        )
        .filter("needed <= least(size_a, size_b)")
        # Position filter: matching prefixes share at least `listed` shingles, and all but the last
        # few of them are in longer posting lists than the ones kept here.
        .withColumn("listed", expr("needed - greatest(unlisted_a, unlisted_b)"))
        .filter(f"least(position_a, position_b) > listed - {_MIN_SHARED_LISTS}")
        .groupBy("group_a", "group_b")
        .agg(count_distinct("token").alias("meetings"), F.min("listed").alias("listed"))
        .filter(f"meetings >= least(listed, {_MIN_SHARED_LISTS})")
        .select("group_a", "group_b")
    )


def _assign_tiles(
    groups: DataFrame, skewed_groups: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Replicate each set to one `tile` for every cell that its own cell must be joined with."""
    symmetric_pairs = pairs.selectExpr(
        "explode(array_distinct(array(array(group_a, group_b), array(group_b, group_a)))) AS pair"
    ).selectExpr("pair[0] AS group", "pair[1] AS other")
    candidate_cells = lookup_join(
        symmetric_pairs, skewed_groups.toDF("other", "cells"), ["other"]
    ).selectExpr(
        "group", "other", "explode(sequence(0, coalesce(cells, 1) - 1)) AS other_cell"
    )
    own_cell = array("group", expr("pmod(xxhash64(set_id), coalesce(cells, 1))"))
    other_cell = array("other", "other_cell")
    return (
        fan_out_join(
            lookup_join(groups, skewed_groups, ["group"]),
            materialize(candidate_cells),
            ["group"],
        )
        .withColumn(
            "tile", concat(least(own_cell, other_cell), greatest(own_cell, other_cell))
        )
        .withColumns(
            {"is_left": own_cell <= other_cell, "is_right": own_cell >= other_cell}
        )
    )


def _join_tiles(
    docs: DataFrame,
    set_sources: DataFrame,
    width: int,
    threshold: Fraction,
    spanning: bool,
    assignments: DataFrame,
) -> DataFrame:
    """Look up one text per set via `set_sources`, shuffle it to its tiles, and join each tile."""

    def join_tile(tile: pa.Table) -> pa.Table:
        # Sort so that a retried task produces the same links.
        tile = tile.sort_by("set_id")
        texts = tile["text"].combine_chunks()
        set_ids = tile["set_id"].to_numpy()
        hashed_chunks = [
            _hash_shingles(texts[chunk], width) for chunk in chunk_texts(texts)
        ]
        tokens = np.concatenate([hashes for hashes, _ in hashed_chunks])
        sizes = np.concatenate([np.diff(offsets) for _, offsets in hashed_chunks])
        side_masks = np.asarray(tile["is_left"]), np.asarray(tile["is_right"])
        pairs = join_sets(
            tokens, sizes_to_offsets(sizes), *side_masks, threshold, spanning
        )
        if len(hashed_chunks) > 1:
            # The Python worker is reused and would otherwise retain the memory NumPy has freed.
            pa.system_memory_pool().release_unused()
        return pa.table(
            {
                "a": set_ids[pairs[:, 0]],
                "b": set_ids[pairs[:, 1]],
                "overlap": pairs[:, 2],
            }
        )

    assignments = materialize(
        assignments.select("set_id", "tile", "is_left", "is_right")
    )
    candidate_keys = set_sources.join(assignments, "set_id", "left_semi")
    texts = join_annotations(
        docs.select("doc_id", "text"), candidate_keys, "inner"
    ).drop("doc_id")
    tiles = texts.dropDuplicates(["set_id"]).join(assignments, "set_id").groupBy("tile")
    return tiles.applyInArrow(join_tile, "a bigint, b bigint, overlap bigint")
