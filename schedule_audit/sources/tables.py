"""Read the seven input tables in a data directory with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from schedule_audit.lines import AUTO, LINES, PROPERTY, Line
from schedule_audit.operators.cleaning import clean_rows
from schedule_audit.operators.reshape import union_all
from schedule_audit.operators.runs import filter_to_runs_of, get_run_dates

EXPORT_FILES_SCHEMA = (
    "file_id bigint, as_of date, download_id bigint, file_name string, landed_at timestamp, "
    "html string"
)
SUMMARY_PAGES_SCHEMA = (
    "page_id bigint, as_of date, download_id bigint, saved_at timestamp, html string, "
    "count_label string"
)
ROSTER_SCHEMA = "member_id string, as_of date, contract_no string"
TERRITORY_SCHEMA = "member_id string, county string, wind_territory string"


def build_archive_schema(line: Line) -> str:
    """Build the DDL for a coverage line's archive: lineage columns, then raw export columns."""
    lineage_ddl = "row_id bigint, as_of date, download_id bigint, landed_at timestamp"
    return f"{lineage_ddl}, {line.layout.uncleaned_schema}"


@dataclass(frozen=True)
class Tables:
    """Reader for input tables, each stored in `folder` as a `<table>.parquet` file or directory."""

    spark: SparkSession
    folder: str

    def archived_rows(self, line: Line) -> DataFrame:
        """Read the raw `building_rows` or `vehicle_rows` table."""
        return self._read(f"{line.asset}_rows", build_archive_schema(line))

    def both_archives(self) -> tuple[DataFrame, DataFrame]:
        """Read the raw `building_rows` and `vehicle_rows` tables."""
        return self.archived_rows(PROPERTY), self.archived_rows(AUTO)

    def archived_runs(self) -> list[date]:
        """Return the run dates present in either archive, oldest first."""
        return get_run_dates(
            union_all(df.select("as_of") for df in self.both_archives())
        )

    def schedule(self, line: Line) -> DataFrame:
        """Return a coverage line's archived rows with identifiers cleaned and dates parsed."""
        return clean_rows(self.archived_rows(line), line.layout)

    def schedules(self) -> dict[Line, DataFrame]:
        """Return the cleaned schedule for each coverage line."""
        return {line: self.schedule(line) for line in LINES}

    def buildings(self) -> DataFrame:
        """Return the cleaned property schedule."""
        return self.schedule(PROPERTY)

    def vehicles(self) -> DataFrame:
        """Return the cleaned auto schedule."""
        return self.schedule(AUTO)

    def roster(self, line: Line) -> DataFrame:
        """Read the members with this line's coverage in force for each run."""
        return self._read(f"{line.name}_roster", ROSTER_SCHEMA)

    def archived_roster(self, line: Line) -> DataFrame:
        """Return the roster filtered to the runs present in the line's archive."""
        return filter_to_runs_of(self.roster(line), self.archived_rows(line))

    def rosters(self, *, keep_undeclared: bool = False) -> dict[Line, DataFrame]:
        """Read each line's roster. With `keep_undeclared`, include columns not in the schema."""
        if keep_undeclared:
            paths = {
                line: f"{self.folder}/{line.name}_roster.parquet" for line in LINES
            }
            return {line: self.spark.read.parquet(path) for line, path in paths.items()}
        return {line: self.roster(line) for line in LINES}

    def territory(self) -> DataFrame:
        """Read each member's county and wind territory. Members may be missing or duplicated."""
        return self._read("territory", TERRITORY_SCHEMA)

    def export_files(self) -> DataFrame:
        """Read the export files, one row per file arrival, with their full content."""
        return self._read("export_files", EXPORT_FILES_SCHEMA)

    def summary_pages(self) -> DataFrame:
        """Read all saved summary pages, which hold the publisher's control totals per download."""
        return self._read("summary_pages", SUMMARY_PAGES_SCHEMA)

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
