"""Streaming ingestion that parses export files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from schedule_audit.catalog import query
from schedule_audit.cluster import map_concurrently, create_small_df
from schedule_audit.lines import EXPORT_NAMES, LINES, Line, union_across_lines
from schedule_audit.operators.joins import lookup_join
from schedule_audit.sources.exports import (
    FILE,
    LANDING_ORDER,
    current_files,
    export_rows,
)
from schedule_audit.sources.tables import Tables
from schedule_audit.streaming.batches import BatchLog
from schedule_audit.streaming.replay import Replay


class StreamingExportsJob:
    """Parses a stream of landed export files and stores their rows in `folder`.

    Each file is parsed once and its rows are never rewritten. The latest version of a file is
    resolved at read time from the landings log. Each micro-batch writes that log last, so a new
    version replaces the previous one atomically, and a late-arriving older version has no effect.
    """

    def __init__(self, files: DataFrame, folder: str) -> None:
        spark = files.sparkSession
        self.exports = files.filter(col("file_name").isin(EXPORT_NAMES))
        self.folder = folder
        self.landings = BatchLog(spark, f"{folder}/landings", files.drop("html").schema)
        empty_df = create_small_df(spark, [], files.schema)
        self.parsed = {
            line: BatchLog(
                spark, f"{folder}/{line.asset}_rows", export_rows(empty_df, line).schema
            )
            for line in LINES
        }

    def writer(self) -> DataStreamWriter:
        writer = self.exports.writeStream.foreachBatch(self._store)
        return writer.option("checkpointLocation", f"{self.folder}/progress")

    def rows(self, line: Line) -> DataFrame:
        """Return the parsed rows of the latest exports for a coverage line."""
        latest_ids = current_files(self.landings.read()).select("file_id")
        return lookup_join(
            self.parsed[line].read(), latest_ids, ["file_id"], "inner"
        ).drop("batch")

    def read(self) -> DataFrame:
        """Return the latest landing per download and file name, with its row and member counts."""
        latest_files = (
            self.landings.read()
            .groupBy(*FILE)
            .agg(
                max_by("file_id", struct(*LANDING_ORDER)).alias("file_id"),
                count("*").alias("landings"),
            )
        )
        file_counts = (
            union_across_lines(
                lambda line: self.parsed[line].read().select("file_id", "member_id")
            )
            .groupBy("file_id")
            .agg(
                count("*").alias("row_count"),
                count_distinct("member_id").alias("members"),
            )
        )
        summary = latest_files.join(file_counts, "file_id", "left").fillna(
            0, ["row_count", "members"]
        )
        return summary.select(*FILE, "file_id", "landings", "row_count", "members")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        map_concurrently(
            batch_df.sparkSession,
            lambda line: self.parsed[line].write(export_rows(batch_df, line), batch_id),
            LINES,
        )
        self.landings.write(batch_df.drop("html"), batch_id)


@query
def stream_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest exports as a stream and summarize the latest version of each file."""
    archive = Tables(spark, folder).export_files()
    replay = Replay(spark)
    files = replay.stream(archive, "landed_at", archive.columns)
    return replay.run(StreamingExportsJob(files, replay.folder))
