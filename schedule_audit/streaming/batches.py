"""Persist streaming results as plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from schedule_audit.cluster import glob_paths, escape_glob, create_small_df
from schedule_audit.operators.ranking import first_row_per_group
from schedule_audit.sinks.versioned import get_last_committed_number


class StreamJob(Protocol):
    """A streaming job and the output table it maintains."""

    def writer(self) -> DataStreamWriter:
        """Return a writer for the caller to trigger and start. It resumes from its checkpoint."""

    def read(self) -> DataFrame:
        """Read the current contents of the output table."""


@dataclass(frozen=True)
class BatchLog:
    """A log with one `batch=<number>` partition per micro-batch. A retried batch overwrites it."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to its partition."""
        df.write.parquet(f"{self.path}/batch={batch_id}", mode="overwrite")

    def last_complete(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return get_last_committed_number(self.spark, self.path, "batch", default=-1)

    def read(self) -> DataFrame:
        """Read all batches, including the `batch` partition column."""
        schema = StructType([*self.schema, StructField("batch", LongType())])
        if not glob_paths(self.spark, self.path, "batch=*"):
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(escape_glob(self.path))


class StreamingAggregate:
    """A streaming aggregate grouped by `keys` and stored in `folder` as a merge-on-read table.

    Each batch writes only the keys it changed, and readers take the latest row per key, so write
    cost depends on the new rows rather than the table size. A full snapshot is also written
    periodically so that readers can skip earlier updates.
    """

    batches_per_snapshot = 100

    def __init__(self, aggregate: DataFrame, keys: Sequence[str], folder: str) -> None:
        self.aggregate = aggregate
        self.keys = keys
        self.folder = folder
        self.updates = BatchLog(
            aggregate.sparkSession, f"{folder}/updates", aggregate.schema
        )
        self.snapshots = BatchLog(
            aggregate.sparkSession, f"{folder}/snapshots", aggregate.schema
        )

    def writer(self) -> DataStreamWriter:
        return (
            self.aggregate.writeStream.outputMode("update")
            .foreachBatch(self._store)
            .option("checkpointLocation", f"{self.folder}/progress")
        )

    def read(self) -> DataFrame:
        batch_col = col("batch")
        snapshot_id = self.snapshots.last_complete()
        versions_df = self.snapshots.read().filter(batch_col == snapshot_id)
        versions_df = versions_df.union(
            self.updates.read().filter(batch_col > snapshot_id)
        )
        return first_row_per_group(versions_df, self.keys, [batch_col.desc()]).drop(
            "batch"
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.updates.write(batch_df, batch_id)
        if batch_id - self.snapshots.last_complete() >= self.batches_per_snapshot:
            self.snapshots.write(self.read(), batch_id)
