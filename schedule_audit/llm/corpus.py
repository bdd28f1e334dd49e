"""What the operators share: adding results to documents, sampling examples, summing vectors."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    expr,
    inline,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from schedule_audit.cluster import limit_arrow_batch_size
from schedule_audit.llm.arrays import CHUNK_BYTES, chunk_texts
from schedule_audit.operators.joins import sparse_join

# Rows that agree in both get the same results, so this identifies a document even if ids repeat.
DOCUMENT_KEY = ("doc_id", "text_hash")

_COUNTERS_PER_ROW = 2**10

Columns = Mapping[str, np.ndarray | pa.Array | list]


def apply_annotation_step(
    docs: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    results: Sequence[str],
    reads: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """The columns of `docs` and then the `results` that `step` adds to them.

    `step` sees only the columns that it `reads` under their names, so the others cannot clash with
    those that it works with.
    """
    inner = [
        name if name in reads else f"_aside_{at}"
        for at, name in enumerate(docs.columns)
    ]
    replaced = {name.lower() for name in results}
    restored = [
        col(hidden).alias(name)
        for hidden, name in zip(inner, docs.columns, strict=True)
        if name.lower() not in replaced
    ]
    return step(docs.toDF(*inner)).select(*restored, *results)


def with_text_hash(docs: DataFrame) -> DataFrame:
    """Add `text_hash`, which completes the `DOCUMENT` key."""
    return docs.withColumn("text_hash", xxhash64("text"))


def select_keyed_texts(docs: DataFrame, *others: Column) -> DataFrame:
    """Just the `DOCUMENT` key and the text."""
    return with_text_hash(docs.select(col("doc_id").cast("bigint"), "text", *others))


def join_annotations(
    docs: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `findings`, one row per `DOCUMENT` at most. Texts without any are not shuffled."""
    rows = with_text_hash(docs).withColumn("_id", col("doc_id").cast("bigint"))
    findings = findings.withColumnRenamed("doc_id", "_id")
    joined = sparse_join(
        rows, findings, ["_id", "text_hash"], how, match_nulls=True, sift_by=["_id"]
    )
    return joined.drop("_id", "text_hash")


def map_arrow_batches(
    rows: DataFrame,
    convert: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """`mapInArrow` under `limit_batches`, which hands freed memory back as it goes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in convert(batches):
            yield batch
            if batch.nbytes > CHUNK_BYTES:
                pa.default_memory_pool().release_unused()
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def map_texts(
    docs: DataFrame, compute: Callable[..., Columns], schema: str, *others: str
) -> DataFrame:
    """Add the columns of `schema`, which `compute` makes from Arrow arrays of `text` and `others`.

    It is given a portion of bounded size at a time. The remaining columns never enter Python.
    """
    limit_arrow_batch_size(docs.sparkSession)
    fields = StructType.fromDDL(schema)
    record = to_arrow_type(fields)

    def run(*columns: pa.Array) -> pa.Array:
        parts = [pa.array([], record)]
        for portion in chunk_texts(columns[0]):
            found = compute(*(column[portion] for column in columns))
            parts.append(
                pa.record_batch(dict(found), pa.schema(record)).to_struct_array()
            )
        return pa.concat_arrays(parts)

    # Unpacking through a generator keeps a later filter from running the function a second time.
    return docs.select("*", inline(array(arrow_udf(run, fields)("text", *others))))


def sample_by_hash(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """At most `size` rows, chosen by the hash of their `keys` whatever the partitioning."""
    total = rows.count()
    if total <= size:
        return rows
    draw = uniform(lit("sample"), *keys)
    likely = rows.select(draw.alias("draw")).where(col("draw") < 2 * size / total)
    first_left_out = likely.orderBy("draw").offset(size).first()
    return rows.where(
        draw < (first_left_out.draw if first_left_out else 2 * size / total)
    )


def uniform(*keys: Column | str) -> Column:
    """A number strictly between 0 and 1 that looks random but depends only on `keys`."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(2**52)


def count_slot_frequencies(
    rows: DataFrame, slots_of: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """How often each number below `size` is among the `slots_of` the rows, which have a `text`.

    Each task counts into one array, and the arrays are added up in pieces across the cluster. Only
    the `size` totals are collected, in single precision.
    """
    shape = (-(-size // _COUNTERS_PER_ROW), _COUNTERS_PER_ROW)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.uint32)
        for batch in batches:
            for portion in chunk_texts(batch["text"]):
                np.add.at(counts.ravel(), slots_of(batch[portion]), np.uint32(1))
        filled = np.flatnonzero(counts.any(axis=1))
        packed = pa.array([counts[piece].tobytes() for piece in filled], pa.binary())
        yield pa.record_batch({"piece": filled, "counts": packed})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_COUNTERS_PER_ROW, np.int64))
        for batch in batches:
            for piece, counts in zip(*batch.to_pydict().values(), strict=True):
                totals[piece] += np.frombuffer(counts, np.uint32)
        if totals:
            packed = [total.astype(np.float32).tobytes() for total in totals.values()]
            yield pa.record_batch({"piece": list(totals), "counts": packed})

    schema = "piece bigint, counts binary"
    result = np.zeros(shape, np.float32)
    pieces = map_arrow_batches(rows, count, schema).repartition("piece")
    for piece, counts in map_arrow_batches(pieces, add_up, schema).collect():
        result[piece] = np.frombuffer(counts, np.float32)
    return result.ravel()[:size]


def merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Per `DOCUMENT`, the union of its ranges from `start` up to `end`, as ordered `spans`."""
    earlier = "PARTITION BY doc_id, text_hash ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING"
    return (
        spans.select(*DOCUMENT_KEY, "start", "end")
        .distinct()
        .withColumn("reach", expr(f"max(end) OVER ({earlier} AND 1 PRECEDING)"))
        .withColumn(
            "span", expr(f"count_if(start > reach) OVER ({earlier} AND CURRENT ROW)")
        )
        .groupBy(*DOCUMENT_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def covered(spans: str) -> Column:
    """The total length of `merged_spans`; 0 for null."""
    return zeroifnull(
        expr(f"aggregate({spans}, 0L, (n, span) -> n + span.end - span.start)")
    )
