"""Registry of streaming jobs, each of which watches a data folder for new files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from schedule_audit.lines import AUTO, PROPERTY
from schedule_audit.sources.tables import Tables
from schedule_audit.streaming import monitors
from schedule_audit.streaming.batches import StreamJob
from schedule_audit.streaming.errors import StreamingErrorsJob
from schedule_audit.streaming.ingest import StreamingExportsJob


@dataclass(frozen=True)
class StreamingTables(Tables):
    """Reads the tables of a data folder as streaming file sources.

    Runs before `since` are treated as closed: their rows are filtered out, so they use no state.
    """

    since: date | None = None

    def _read(self, name: str, schema: str) -> DataFrame:
        # Use a glob pattern so the path can match either a single file or a directory.
        df = self.spark.readStream.schema(schema).parquet(
            f"{self.folder}/{{{name}}}.parquet"
        )
        return df.filter(col("as_of") >= self.since) if self.since else df


STREAM_JOBS: dict[str, Callable[[StreamingTables, str], StreamJob]] = {
    "exports": lambda tables, out_dir: StreamingExportsJob(
        tables.export_files(), out_dir
    ),
    "building-errors": lambda tables, out_dir: StreamingErrorsJob(
        tables.buildings(), PROPERTY.rules, out_dir
    ),
    "vehicle-errors": lambda tables, out_dir: StreamingErrorsJob(
        tables.vehicles(), AUTO.rules, out_dir
    ),
    "vehicle-ids": lambda tables, out_dir: monitors.track_duplicate_vehicle_ids(
        tables.archived_rows(AUTO), out_dir
    ),
    "vehicle-counts": lambda tables, out_dir: monitors.track_vehicle_count_variance(
        tables.archived_rows(AUTO), tables.summary_pages(), out_dir
    ),
    "landings": lambda tables, out_dir: monitors.track_hourly_landings(
        tables.archived_rows(PROPERTY), out_dir
    ),
    "members": lambda tables, out_dir: monitors.StreamingCoverageJob(
        tables.archived_rows(PROPERTY),
        Tables(tables.spark, tables.folder).roster(PROPERTY),
        out_dir,
    ),
}
