"""Co-locate identical windows while shuffling about 3x the corpus size instead of k times.

A window is k consecutive units (words or bytes). Its minimiser is the smallest hash of its m-grams,
so identical windows share a minimiser, as do most adjacent ones. A super-k-mer, a run of
consecutive windows with the same minimiser, is shuffled as one compressed string to that
minimiser's bucket (Li et al., "Memory efficient minimum substring partitioning", 2013). Hashes are
only used for bucketing; within a bucket, windows are compared exactly.

Two measures prevent bucket skew from duplicate documents and frequent lines:

* Identical super-k-mers are deduplicated before and after the shuffle, with a count in `copies`.
* The windows of a minimiser with too many distinct super-k-mers are split again with a larger m,
  up to m = k, where a bucket contains only identical windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, desc, xxhash64

from schedule_audit.llm.arrays import (
    CHUNK_BYTES,
    sizes_to_offsets,
    run_start_mask,
    coalesce_tables,
    hash_ngrams,
    parent_indices,
    chunk_by_size,
    concat_ranges,
    chunk_texts,
)
from schedule_audit.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    map_arrow_batches,
    merge_overlapping_spans,
    uniform,
)

SUPER_KMERS_PER_BUCKET = 1024

# Shuffle planning only affects bucketing and compression ratio, never the results.
_SAMPLES_PER_BUCKET = 32
_MAX_SKEWED_MINIMISERS = 2**21
_DICTIONARY_SAMPLES = 8192
_DICTIONARY_SAMPLE_BYTES = 320
_DICTIONARY_BYTES = 2**18
_PACKING_LEVEL = 5
_FRAME = zstandard.FORMAT_ZSTD1_MAGICLESS

_MERGE_BYTES = 2**22
_WINDOWS_PER_SORT = 2**15
_LOCATION_SCHEMA = "doc_id bigint, text_hash bigint, first int, windows int"


class TextUnits(NamedTuple):
    """Texts split into units. Unit `i` has hash `hashes[i]` and bytes `data[edges[i]:edges[i + 1]]`."""

    data: np.ndarray
    edges: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class WindowConfig:
    """The window `length`, plus functions to `split` texts into units and to compare windows.

    `classify(texts, buckets)` assigns a class ID to every window; identical windows share an ID.
    The texts are sorted by `buckets`, and identical windows are always in the same bucket.
    """

    length: int
    split: Callable[[pa.Array], TextUnits]
    classify: Callable[[pa.Array, np.ndarray], np.ndarray]

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError("a window has at least one unit")

    @property
    def minimiser_lengths(self) -> list[int]:
        """The values of m in the order they are tried."""
        return sorted({max(1, self.length * eighths // 8) for eighths in (1, 4, 7, 8)})


def find_repeated_spans(
    docs: DataFrame,
    config: WindowConfig,
    super_kmers_per_bucket: int = SUPER_KMERS_PER_BUCKET,
) -> DataFrame:
    """Return the `spans` covered by repeated windows, for each `DOCUMENT_KEY` that has any."""
    texts_df = select_keyed_texts(docs)
    plan = docs.sparkSession.sparkContext.broadcast(
        _plan_shuffle(texts_df, config, super_kmers_per_bucket)
    )
    # Map-side deduplication depends on row order, so sort to keep task retries deterministic.
    super_kmers_df = map_arrow_batches(
        texts_df.sortWithinPartitions(*DOCUMENT_KEY),
        lambda batches: _emit_super_kmers(batches, config, *plan.value),
        f"{_LOCATION_SCHEMA}, bucket bigint, packed binary, copies bigint",
    )
    partition_key = coalesce("bucket", xxhash64(*DOCUMENT_KEY, "first"))
    bucketed_df = super_kmers_df.repartition(partition_key).sortWithinPartitions(
        "bucket"
    )
    runs_df = map_arrow_batches(
        bucketed_df,
        lambda batches: _find_repeated_windows(batches, config, plan.value[1]),
        _LOCATION_SCHEMA,
    )
    end = col("first") + col("windows") + config.length - 1
    return merge_overlapping_spans(
        runs_df.withColumns({"start": col("first"), "end": end})
    )


def _plan_shuffle(
    texts_df: DataFrame, config: WindowConfig, capacity: int
) -> tuple[np.ndarray, bytes]:
    """Sample texts to find minimisers with over `capacity` super-k-mers and train a zstd dictionary."""
    sample_rate = min(1, _SAMPLES_PER_BUCKET / capacity)
    sample_df = texts_df.filter(uniform(*DOCUMENT_KEY) < sample_rate)

    def hash_super_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                units = config.split(batch["text"][chunk])
                for m in config.minimiser_lengths[:-1]:
                    super_kmers = _SuperKmers.of(units, config.length, m)
                    digests = np.fromiter(
                        map(xxhash.xxh3_64_intdigest, super_kmers.spelt()), np.uint64
                    )
                    yield pa.record_batch(
                        {
                            "bucket": super_kmers.bucket,
                            "stretch": digests.view(np.int64),
                        }
                    )

    skewed_df = (
        map_arrow_batches(sample_df, hash_super_kmers, "bucket bigint, stretch bigint")
        .groupBy("bucket")
        .agg(count_distinct("stretch").alias("stretches"))
        .filter(col("stretches") > capacity * sample_rate)
        .orderBy(desc("stretches"))
        .limit(_MAX_SKEWED_MINIMISERS)
    )
    size = _DICTIONARY_SAMPLE_BYTES
    training_df = (
        sample_df.selectExpr(
            "binary(text)", f"explode(sequence(0, octet_length(text), {size})) AS at"
        )
        .selectExpr(f"substring(text, at + 1, {size}) AS piece")
        .limit(_DICTIONARY_SAMPLES)
    )
    return np.sort(skewed_df.toArrow()["bucket"].to_numpy()), _train_zstd_dictionary(
        [r[0] for r in training_df.collect()]
    )


def _train_zstd_dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little text to train on, in which case compression hardly matters.
        return b""


@dataclass(frozen=True)
class _SuperKmers:
    """Super-k-mers as parallel arrays: `text` index, `start` unit, `windows` count and `bucket`."""

    units: TextUnits = field(repr=False)
    length: int
    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    bucket: np.ndarray

    @classmethod
    def of(cls, units: TextUnits, length: int, m: int) -> _SuperKmers:
        text_starts = units.bounds[:-1]
        window_stops = units.bounds[1:] - length + 1
        starts = [np.zeros(0, np.int64)]
        buckets = [np.zeros(0, np.uint64)]
        for offset in range(0, len(units.hashes) - length + 1, CHUNK_BYTES):
            chunk = units.hashes[offset : offset + CHUNK_BYTES + length - 1]
            local_starts, minimisers = _find_super_kmer_starts(
                hash_ngrams(chunk, m), length - m + 1, text_starts - offset
            )
            starts.append(offset + local_starts)
            buckets.append(minimisers)
        start = np.concatenate(starts)
        bucket = np.concatenate(buckets).view(np.int64)
        text_indices = np.searchsorted(text_starts, start, "right") - 1
        window_counts = (
            np.minimum(
                np.append(start, len(units.hashes))[1:], window_stops[text_indices]
            )
            - start
        )
        return cls(units, length, text_indices, start, window_counts, bucket)[
            window_counts > 0
        ]

    def __getitem__(self, index: np.ndarray | slice) -> _SuperKmers:
        names = ("text", "start", "windows", "bucket")
        return replace(self, **{name: getattr(self, name)[index] for name in names})

    def spelt(self) -> Iterator[memoryview]:
        data = memoryview(self.units.data)
        offsets = self.units.edges
        ends = self.start + self.windows + self.length - 1
        return (
            data[a:b]
            for a, b in zip(offsets[self.start].tolist(), offsets[ends].tolist())
        )


def _find_super_kmer_starts(
    ngram_hashes: np.ndarray, width: int, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and minimiser of each super-k-mer, for windows of `width` n-grams."""
    minimisers, current_width = ngram_hashes, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minimisers = np.minimum(minimisers[:-step], minimisers[step:])
        current_width = current_width + step
    is_start = run_start_mask(minimisers)
    is_start[text_starts[(text_starts >= 0) & (text_starts < len(minimisers))]] = True
    # If a minimiser leaves the window and another occurrence replaces it, the text is periodic.
    # Splitting there, once per `width`, keeps super-k-mers short and ensures that one with internal
    # repeats is never alone in its bucket.
    recurrences = (
        np.flatnonzero(
            (ngram_hashes[: len(minimisers) - 1] == minimisers[1:]) & ~is_start[1:]
        )
        + 1
    )
    starts = np.flatnonzero(is_start)
    run_starts = starts[np.searchsorted(starts, recurrences) - 1]
    starts = np.union1d(
        starts,
        recurrences[run_start_mask(run_starts + (recurrences - run_starts) // width)],
    )
    return starts, minimisers[starts]


def _emit_super_kmers(
    batches: Iterator[pa.RecordBatch],
    config: WindowConfig,
    skewed_buckets: np.ndarray,
    dictionary: bytes,
) -> Iterator[pa.RecordBatch]:
    """Split documents into compressed super-k-mers, deduplicating each buffered batch map-side."""
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        compression_params=zstandard.ZstdCompressionParameters.from_level(
            _PACKING_LEVEL,
            source_size=_DICTIONARY_SAMPLE_BYTES,
            dict_size=len(dictionary),
            format=_FRAME,
        ),
    )

    def split_texts(
        texts: pa.Array, locations: pa.Table, minimiser_lengths: list[int]
    ) -> Iterator[pa.Table]:
        for chunk in chunk_texts(texts):
            units = config.split(texts[chunk])
            super_kmers = _SuperKmers.of(units, config.length, minimiser_lengths[0])
            for subchunk in chunk_by_size(
                super_kmers.windows + config.length, 8 * CHUNK_BYTES
            ):
                yield from emit_or_resplit(
                    super_kmers[subchunk], locations[chunk], minimiser_lengths[1:]
                )

    def emit_or_resplit(
        super_kmers: _SuperKmers, origins: pa.Table, remaining_lengths: list[int]
    ) -> Iterator[pa.Table]:
        starts = (
            origins["first"].to_numpy()[super_kmers.text]
            + super_kmers.start
            - super_kmers.units.bounds[super_kmers.text]
        )
        locations = _build_locations(
            origins, super_kmers.text, starts, super_kmers.windows
        )
        is_skewed = skewed_buckets.searchsorted(
            super_kmers.bucket, "right"
        ) > skewed_buckets.searchsorted(super_kmers.bucket)
        needs_resplit = is_skewed & bool(remaining_lengths)
        ready = super_kmers[~needs_resplit]
        yield (
            locations.filter(~needs_resplit)
            .append_column("bucket", pa.array(ready.bucket))
            .append_column(
                "packed", pa.array(map(compressor.compress, ready.spelt()), pa.binary())
            )
            .append_column("copies", pa.array(np.ones_like(ready.bucket)))
        )
        if needs_resplit.any():
            # Copy to bytes: PyArrow never releases a memoryview, which would leak the underlying batch.
            texts = pa.array(
                map(bytes, super_kmers[needs_resplit].spelt()), pa.binary()
            )
            yield from split_texts(
                texts, locations.filter(needs_resplit), remaining_lengths
            )

    def split_documents() -> Iterator[pa.Table]:
        for batch in batches:
            origins = batch.select(DOCUMENT_KEY).append_column(
                "first", [0] * len(batch)
            )
            yield from split_texts(
                batch["text"], pa.table(origins), config.minimiser_lengths
            )

    for table in coalesce_tables(split_documents(), _MERGE_BYTES):
        distinct, duplicates = _deduplicate_super_kmers(table)
        yield from pa.concat_tables(
            [distinct, duplicates], promote_options="default"
        ).to_batches()


def _deduplicate_super_kmers(super_kmers: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the first occurrences with `copies` summed, and the locations of the duplicates."""
    codes = (
        super_kmers["packed"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    is_first = run_start_mask(np.maximum.accumulate(codes))
    copies = np.bincount(codes, super_kmers["copies"].to_numpy()).astype(np.int64)
    distinct = super_kmers.drop_columns("copies").filter(is_first).combine_chunks()
    return distinct.append_column("copies", pa.array(copies)), _select_location_columns(
        super_kmers
    ).filter(~is_first)


def _find_repeated_windows(
    batches: Iterator[pa.RecordBatch], config: WindowConfig, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    """Yield the location of each run of repeated windows. The input must be sorted by bucket."""
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary), format=_FRAME
    )

    def find_repeats(table: pa.Table) -> Iterator[pa.RecordBatch]:
        bucket_sizes = np.unique(table["bucket"].to_numpy(), return_counts=True)[1]
        is_singleton = np.repeat(bucket_sizes == 1, bucket_sizes)
        yield from _select_location_columns(table).filter(
            is_singleton & (table["copies"].to_numpy() > 1)
        ).to_batches()
        candidates = table.filter(~is_singleton)
        offsets = sizes_to_offsets(bucket_sizes[bucket_sizes > 1])
        windows_per_bucket = np.diff(
            sizes_to_offsets(candidates["windows"].to_numpy())[offsets]
        )
        for chunk in chunk_by_size(windows_per_bucket, _WINDOWS_PER_SORT):
            super_kmers = candidates[offsets[chunk.start] : offsets[chunk.stop]]
            texts = pa.array(
                map(decompressor.decompress, super_kmers["packed"].to_pylist()),
                pa.binary(),
            )
            class_ids = config.classify(texts, super_kmers["bucket"].to_numpy())
            yield from _find_repeated_runs(super_kmers, class_ids).to_batches()

    pending: list[pa.Table] = []
    for batch in batches:
        is_duplicate = batch["bucket"].is_null()
        yield _select_location_columns(batch).filter(is_duplicate)
        incoming = pa.table(batch.filter(pc.invert(is_duplicate)))
        if len(incoming):
            super_kmers, duplicates = _deduplicate_super_kmers(
                pa.concat_tables([*pending, incoming])
            )
            buckets = super_kmers["bucket"].to_numpy()
            last_bucket_start = np.searchsorted(buckets, buckets[-1])
            yield from duplicates.to_batches()
            yield from find_repeats(super_kmers[:last_bucket_start])
            pending = [super_kmers[last_bucket_start:]]
    for super_kmers in pending:
        yield from find_repeats(super_kmers)


def _find_repeated_runs(super_kmers: pa.Table, class_ids: np.ndarray) -> pa.Table:
    window_counts = super_kmers["windows"].to_numpy()
    row_indices = parent_indices(window_counts)
    positions = concat_ranges(super_kmers["first"].to_numpy(), window_counts)
    occurrences = np.bincount(class_ids, super_kmers["copies"].to_numpy()[row_indices])[
        class_ids
    ]
    run_starts = np.flatnonzero(run_start_mask(2 * row_indices + (occurrences > 1)))
    run_lengths = np.diff(run_starts, append=len(row_indices))
    is_repeated = occurrences[run_starts] > 1
    return _build_locations(
        super_kmers,
        row_indices[run_starts][is_repeated],
        positions[run_starts][is_repeated],
        run_lengths[is_repeated],
    )


def _build_locations(
    origins: pa.Table,
    row_indices: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
) -> pa.Table:
    return (
        origins.select(DOCUMENT_KEY)
        .take(row_indices)
        .append_column("first", pa.array(starts, pa.int32()))
        .append_column("windows", pa.array(window_counts, pa.int32()))
    )


def _select_location_columns(
    super_kmers: pa.Table | pa.RecordBatch,
) -> pa.Table | pa.RecordBatch:
    return super_kmers.select([*DOCUMENT_KEY, "first", "windows"])
