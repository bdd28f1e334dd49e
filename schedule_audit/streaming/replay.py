"""Replay archived rows through a streaming job, for backfills and testing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx, unix_micros

from schedule_audit.cluster import new_scratch_path
from schedule_audit.streaming.batches import StreamJob


def process_available_data(job: StreamJob) -> None:
    """Start a job from its checkpoint, process all available data, then stop."""
    job.writer().trigger(availableNow=True).start().awaitTermination()


class Replay:
    """Replays tables in two halves, split by arrival time, restarting the job in between."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = new_scratch_path(spark, "replay")
        self._later_halves: dict[str, DataFrame] = {}

    def stream(
        self, df: DataFrame, arrival_col: str, columns: Sequence[str]
    ) -> DataFrame:
        """Return a file stream of `columns`, initially containing the earlier half of `df`."""
        source_dir = f"{self.folder}/inbox-{len(self._later_halves)}"
        arrival_micros = unix_micros(arrival_col)
        (median,) = df.select(percentile_approx(arrival_micros, 0.5, 100)).first()
        first_half = df.filter(arrival_micros <= median).select(*columns)
        first_half.write.parquet(source_dir)
        self._later_halves[source_dir] = df.filter(arrival_micros > median).select(
            *columns
        )
        return self.spark.readStream.schema(first_half.schema).parquet(source_dir)

    def run(self, job: StreamJob) -> DataFrame:
        """Run a job over both halves of this replay's streams and return its result."""
        process_available_data(job)
        for source_dir, second_half in self._later_halves.items():
            second_half.write.parquet(source_dir, mode="append")
        process_available_data(job)
        return job.read()
