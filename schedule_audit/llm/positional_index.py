"""Positional inverted index with exact phrase and proximity search.

The corpus is partitioned into segments of a few megabytes of whole documents, and each term has one
posting list per segment. This avoids skew from frequent terms and lets a search intersect posting
lists within each segment, without shuffling by term.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    octet_length,
    pmod,
    split,
    xxhash64,
)

from schedule_audit.cluster import materialize
from schedule_audit.llm.arrays import (
    sizes_to_offsets,
    unpack_list_array,
    to_list_array,
    parent_indices,
    chunk_by_size,
    concat_ranges,
    chunk_texts,
)
from schedule_audit.llm.corpus import (
    DOCUMENT_KEY,
    Columns,
    select_keyed_texts,
    map_arrow_batches,
    map_texts,
)
from schedule_audit.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts

# Segments never span Arrow batches, so they may be smaller than this.
SEGMENT_BYTES = 10 * 2**20
QUERY_BLOCK_BYTES = 2**24

_CANDIDATE_BATCH_SIZE = 2**19
_SENTINEL_POSITION = 2**31
_INDEX_SCHEMA = (
    "segment bigint, term binary, positions array<int>, "
    "doc_id bigint, text_hash bigint, first bigint, n_words bigint"
)
_MATCH_SCHEMA = "doc_id bigint, text_hash bigint, phrase binary, start bigint, end bigint, gaps bigint"


def with_terms(df: DataFrame) -> DataFrame:
    """Add a `terms` column by tokenizing `text` with the index's tokenizer."""

    def tokenize_batch(batch: pa.Array) -> Columns:
        tokens = _tokenize(batch)
        return {
            "terms": to_list_array(tokens.to_arrow().cast(pa.binary()), tokens.bounds)
        }

    tokenized_df = map_texts(df, tokenize_batch, "terms array<binary>")
    return tokenized_df.withColumn("terms", col("terms").cast("array<string>"))


@dataclass(frozen=True)
class PositionalIndex:
    """An index stored as one Parquet `table`, with a row per (segment, term) and per document.

    Positions are zero-based word offsets within a segment, and each document row records its range
    of positions. The same task writes both row types, so they stay consistent even if the task is
    retried with different input.
    """

    table: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PositionalIndex:
        """Index `docs`, writing to the new directory `path` or, by default, the shared one."""

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_ids = count(TaskContext.get().partitionId() << 32)
            for batch in batches:
                for chunk in chunk_texts(batch["text"], segment_bytes):
                    yield from _build_segment(
                        next(segment_ids), batch[chunk]
                    ).to_batches()

        return cls(
            materialize(
                map_arrow_batches(
                    select_keyed_texts(docs), build_segments, _INDEX_SCHEMA
                ),
                path,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load an existing index from `path`."""
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(path))

    @property
    def documents(self) -> DataFrame:
        """The `DOCUMENT_KEY`, `segment`, `first` position and `n_words` of each indexed row."""
        return self.table.filter("first IS NOT NULL").drop("term", "positions")

    @property
    def postings(self) -> DataFrame:
        """The posting lists: sorted `positions` for each `segment` and `term`."""
        return self.table.filter("term IS NOT NULL").select(
            "segment", "term", "positions"
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = QUERY_BLOCK_BYTES
    ) -> DataFrame:
        """Find all matches of each `phrase`, given as one or more terms joined by single spaces.

        A phrase matches wherever its terms appear in order within one document, with at most `slop`
        intervening words in total. Returns the `DOCUMENT_KEY` columns, `phrase`, the word positions
        `start` and `end` (exclusive, the earliest possible) and `gaps`, the number of intervening
        words (0 for an exact match). Phrases are broadcast in blocks of about `block_bytes`, and
        each block scans the index once.
        """
        distinct_phrases = materialize(
            phrases.select("phrase").filter("phrase <> ''").distinct()
        )
        num_blocks = (
            distinct_phrases.agg(F.sum(octet_length("phrase"))).first()[0] or 0
        ) // block_bytes + 1
        block_id = pmod(xxhash64("phrase"), num_blocks)
        match_dfs = [
            self._search_block(distinct_phrases.filter(block_id == i), slop)
            for i in range(num_blocks)
        ]
        return reduce(DataFrame.union, match_dfs).withColumn(
            "phrase", col("phrase").cast("string")
        )

    def _search_block(self, phrases: DataFrame, slop: int) -> DataFrame:
        broadcast_phrases = phrases.sparkSession.sparkContext.broadcast(
            _EncodedPhrases.of(phrases.toArrow()["phrase"].combine_chunks()).__dict__
        )
        terms = phrases.select(explode(split("phrase", " ")).alias("term")).distinct()
        query_terms = broadcast(terms.select(col("term").cast("binary")))

        def search_group(postings: pa.Table, documents: pa.Table) -> pa.Table:
            return _search_segment(
                postings, documents, _EncodedPhrases(**broadcast_phrases.value), slop
            )

        grouped_postings = self.postings.join(query_terms, "term", "left_semi").groupBy(
            "segment"
        )
        grouped_documents = self.documents.withColumnRenamed("segment", "home").groupBy(
            "home"
        )
        return materialize(
            grouped_postings.cogroup(grouped_documents).applyInArrow(
                search_group, _MATCH_SCHEMA
            )
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(pc.ascii_lower(texts), ALPHANUMERIC_TABLE)


def _dictionary_encode_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the concatenated, dictionary-encoded terms of all texts and the count per text."""
    term_arrays, term_counts = [], []
    for chunk in chunk_texts(texts):
        tokens = _tokenize(texts[chunk])
        term_arrays.append(tokens.to_arrow().cast(pa.binary()))
        term_counts.append(tokens.counts)
    return pa.concat_arrays(term_arrays).dictionary_encode(), np.concatenate(
        term_counts
    )


def _build_segment(segment_id: int, docs: pa.RecordBatch) -> pa.Table:
    terms, n_words = _dictionary_encode_terms(docs["text"])
    keys = terms.indices.to_numpy().astype(np.int64)
    offsets = sizes_to_offsets(np.bincount(keys))
    keys <<= 32
    keys |= np.arange(len(keys), dtype=np.int32)
    keys.sort()
    postings = {
        "term": terms.dictionary,
        "positions": to_list_array(keys.astype(np.int32), offsets),
    }
    documents = {key: docs[key] for key in DOCUMENT_KEY}
    documents |= {"first": sizes_to_offsets(n_words)[:-1], "n_words": n_words}
    table = pa.concat_tables(
        [pa.table(postings), pa.table(documents)], promote_options="default"
    )
    return table.add_column(0, "segment", pa.array(np.full(len(table), segment_id)))


@dataclass(frozen=True)
class _EncodedPhrases:
    """Dictionary-encoded phrases: `codes` index `vocabulary`, and `bounds` are phrase offsets."""

    texts: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _EncodedPhrases:
        tokens = TokenizedTexts.of(texts)
        terms = tokens.to_arrow().cast(pa.binary()).dictionary_encode()
        codes = terms.indices.to_numpy().astype(np.int64)
        return cls(texts.cast(pa.binary()), terms.dictionary, codes, tokens.bounds)


class _PostingLists:
    """A segment's posting lists for a vocabulary, as one sorted array of (term, position) keys."""

    def __init__(self, postings: pa.Table, vocabulary: pa.Array):
        codes = pc.index_in(postings["term"], vocabulary).to_numpy().astype(np.int64)
        positions, offsets = unpack_list_array(postings["positions"])
        keys = np.repeat(codes << 32, np.diff(offsets)) | positions
        self.keys = np.sort(np.append(keys, np.iinfo(np.int64).max))
        self.sizes = np.zeros(len(vocabulary), np.int64)
        self.sizes[codes] = np.diff(offsets)
        self.starts = sizes_to_offsets(self.sizes)

    def positions(self, terms: np.ndarray) -> np.ndarray:
        return (
            self.keys[concat_ranges(self.starts[terms], self.sizes[terms])] & 0xFFFFFFFF
        )

    def seek(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the corresponding position."""
        next_keys = self.keys[
            np.searchsorted(self.keys, terms << 32 | np.maximum(positions, 0))
        ]
        return np.minimum(next_keys - (terms << 32), _SENTINEL_POSITION)


def _search_segment(
    postings: pa.Table, documents: pa.Table, phrases: _EncodedPhrases, slop: int
) -> pa.Table:
    index = _PostingLists(postings, phrases.vocabulary)
    phrase_lengths = np.diff(phrases.bounds)
    match_arrays = [np.zeros((3, 0), np.int64)]
    for length in np.unique(phrase_lengths[phrase_lengths > 0]):
        phrase_ids = np.flatnonzero(phrase_lengths == length)
        terms = phrases.codes[phrases.bounds[phrase_ids, None] + np.arange(length)]
        for chunk in chunk_by_size(
            index.sizes[terms].min(axis=1), _CANDIDATE_BATCH_SIZE
        ):
            phrase_idx, start, end = _intersect_postings(index, terms[chunk], slop)
            match_arrays.append(np.stack([phrase_ids[chunk][phrase_idx], start, end]))
    phrase_idx, start, end = np.concatenate(match_arrays, axis=1)

    documents = documents.sort_by([("first", "ascending"), ("n_words", "ascending")])
    doc_starts = documents["first"].to_numpy()
    doc_lengths = documents["n_words"].to_numpy()
    doc_idx = np.searchsorted(doc_starts, start, "right") - 1
    start = start - doc_starts[doc_idx]
    end = end - doc_starts[doc_idx]
    matches = {key: documents[key].take(doc_idx) for key in DOCUMENT_KEY}
    matches |= {"phrase": phrases.texts.take(phrase_idx), "start": start, "end": end}
    matches["gaps"] = end - start - phrase_lengths[phrase_idx]
    return pa.table(matches).filter(end <= doc_lengths[doc_idx])


def _intersect_postings(
    index: _PostingLists, terms: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Match equal-length phrases, one per row of `terms`; return each match's row, start and end."""
    rarest_first = np.argsort(index.sizes[terms], axis=1)
    rarest_terms = terms[np.arange(len(terms)), rarest_first[:, 0]]
    phrase_idx = parent_indices(index.sizes[rarest_terms])
    start = index.positions(rarest_terms) - rarest_first[phrase_idx, 0]
    for offsets in rarest_first.T[1:]:
        expected = start + offsets[phrase_idx]
        within_slop = (
            index.seek(terms[phrase_idx, offsets[phrase_idx]], expected - slop)
            <= expected + slop
        )
        phrase_idx = phrase_idx[within_slop]
        start = start[within_slop]

    # Gaps before the rarest term can move the actual start up to `slop` positions earlier.
    shifted_starts = np.maximum(start[:, None] - np.arange(slop + 1), 0)
    candidates = np.unique(phrase_idx[:, None] << 32 | shifted_starts)
    phrase_idx = candidates >> 32
    start = candidates & 0xFFFFFFFF
    end = start + 1
    for next_terms in terms.T[1:]:
        end = index.seek(next_terms[phrase_idx], end) + 1
    is_match = (index.seek(terms[phrase_idx, 0], start) == start) & (
        end - start <= terms.shape[1] + slop
    )
    return phrase_idx[is_match], start[is_match], end[is_match]
