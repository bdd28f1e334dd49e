"""Parquet tables partitioned by run date."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from schedule_audit.cluster import (
    glob_paths,
    create_marker_file,
    escape_glob,
    create_small_df,
)
from schedule_audit.operators.reshape import select_columns, union_all, union_labelled
from schedule_audit.sinks.partitions import replace_partitions

# Prefix of an empty marker file named with the row count. Overwriting the partition deletes it.
_COMPLETION_MARKER = "/_FINISHED_"


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table with one `as_of=<date>` partition per run, including runs with no rows.

    With `resume`, each fully written partition gets a completion marker and is not rewritten.
    """

    spark: SparkSession
    path: str
    resume: bool = False

    def replace(self, rows: DataFrame, runs: Sequence[date]) -> dict[date, int]:
        """Overwrite the partitions for `runs` and return the row count of each."""
        if not self.resume:
            return replace_partitions(rows, self.path, "as_of", runs)
        row_counts = self._marked()
        pending_runs = [run for run in runs if run not in row_counts]
        row_counts |= replace_partitions(rows, self.path, "as_of", pending_runs)
        for run in pending_runs:
            create_marker_file(
                self.spark,
                f"{self.path}/as_of={run}{_COMPLETION_MARKER}{row_counts[run]}",
            )
        return {run: row_counts[run] for run in runs}

    def runs(self) -> list[date]:
        """Return the run dates that have a partition, oldest first."""
        partition_dirs = glob_paths(self.spark, self.path, "as_of=*")
        return [date.fromisoformat(path.rpartition("=")[2]) for path in partition_dirs]

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all partitions.

        With a `schema`, return only its columns, or an empty DataFrame if no partition exists yet.
        """
        path = escape_glob(self.path)
        if schema is None:
            return self.spark.read.parquet(path)
        read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not self.runs():
            return create_small_df(self.spark, [], read_schema)
        return select_columns(
            self.spark.read.schema(read_schema).parquet(path), read_schema.names
        )

    def _marked(self) -> dict[date, int]:
        markers = glob_paths(self.spark, self.path, f"as_of=*{_COMPLETION_MARKER}*")
        entries = (
            marker.rpartition("=")[2].split(_COMPLETION_MARKER) for marker in markers
        )
        return {date.fromisoformat(run): int(count) for run, count in entries}


def count_stored_rows(
    tables: Mapping[str, DatePartitionedTable], label_col: str
) -> DataFrame:
    """Return each partition's `row_count`, even if zero, with its table name in `label_col`."""
    spark = next(iter(tables.values())).spark
    partitions = [(name, run) for name, table in tables.items() for run in table.runs()]
    rows = union_labelled(
        label_col, {name: table.read("as_of date") for name, table in tables.items()}
    )
    return (
        union_all(
            [
                rows.withColumn("is_row", lit(True)),
                create_small_df(spark, partitions, f"{label_col} string, as_of date"),
            ]
        )
        .groupBy("as_of", label_col)
        .agg(F.count("is_row").alias("row_count"))
    )
