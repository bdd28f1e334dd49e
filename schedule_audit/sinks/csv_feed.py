"""CSV sink for the feed consumed by the warehouse load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from schedule_audit.cluster import (
    glob_paths,
    create_marker_file,
    escape_glob,
    create_small_df,
)
from schedule_audit.sinks.partitions import replace_partitions

# Use a header row, escape quotes by doubling them, and preserve whitespace. With its defaults, the
# reader would normalize line breaks inside values and treat NUL as an escape character.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class LatestCsvFeed:
    """The latest feed, stored as CSV part files that each have a header row."""

    spark: SparkSession
    path: str

    @property
    def folder(self) -> str:
        """The output directory. Using a partition keeps the old feed until the new one commits."""
        return f"{self.path}/copy=current"

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the feed with `rows` and return the number of rows written."""
        output_df = rows.withColumn("copy", lit("current"))
        row_counts = replace_partitions(
            output_df,
            self.path,
            "copy",
            ["current"],
            "csv",
            emptyValue="",
            **_CSV_OPTIONS,
        )
        return row_counts["current"]

    def replace_once(self, rows: DataFrame, write_id: str) -> None:
        """Overwrite the feed unless it already has a completion marker for `write_id`."""
        if not glob_paths(self.spark, self.folder, f"_FINISHED_{write_id}"):
            self.replace(rows)
            create_marker_file(self.spark, f"{self.folder}/_FINISHED_{write_id}")

    def read(self, schema: StructType) -> DataFrame:
        """Read the feed, or return an empty DataFrame if it does not exist.

        Empty strings are read as null. Reading fails if a file's header does not match `schema`.
        """
        if not glob_paths(self.spark, self.path, "copy=current"):
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).options(**_CSV_OPTIONS)
        return reader.csv(escape_glob(self.folder), multiLine=True, enforceSchema=False)
