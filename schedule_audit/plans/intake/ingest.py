"""Ingestion of landed exports into tables, so that their HTML is parsed only once."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from schedule_audit.catalog import query
from schedule_audit.cluster import new_scratch_path
from schedule_audit.layouts import ALARM_COLUMNS, Layout, load_header_map
from schedule_audit.lines import AUTO, EXPORT_NAMES, PROPERTY, Line, union_across_lines
from schedule_audit.operators.reshape import pack_columns_into_array
from schedule_audit.operators.runs import filter_to_runs, get_run_dates
from schedule_audit.sinks.dated import DatePartitionedTable
from schedule_audit.sources.exports import (
    COMMON_HEADERS_FILE,
    current_files,
    export_rows,
    is_export_of,
    line_name,
    unreadable_cells,
)
from schedule_audit.sources.html_tables import (
    OTHER_COLUMNS,
    extract_table_cells,
    extract_table_records,
)
from schedule_audit.sources.summary_pages import extract_control_totals
from schedule_audit.sources.tables import Tables

log = logging.getLogger(__name__)


def ingest_exports(
    files: DataFrame,
    line: Line,
    out: str,
    runs: Sequence[date],
    *,
    strict: bool = False,
    header_map: Layout | None = None,
    keep_undeclared: bool = False,
) -> DataFrame:
    """Parse the line's current exports, overwrite each run's partition and return the stored rows.

    Rows are written to `<out>/<asset>_rows`. Unparseable numbers and dates are stored as null, and
    their raw text is quarantined in `<out>/<asset>_rejected_cells`. With `strict`, any such cell
    raises `ValueError`. `header_map` overrides the built-in headers for the columns it names.
    """
    spark = files.sparkSession
    layout = header_map and line.layout.under(header_map)
    exports = current_files(filter_to_runs(files, runs).filter(is_export_of(line)))
    parsed = export_rows(exports, line, layout, keep_undeclared=keep_undeclared)
    table = DatePartitionedTable(spark, f"{out}/{line.asset}_rows")
    table.replace(parsed, runs)
    stored = filter_to_runs(table.read(parsed.schema), runs)

    quarantine = DatePartitionedTable(spark, f"{out}/{line.asset}_rejected_cells")
    rejected_count = sum(quarantine.replace(unreadable_cells(stored), runs).values())
    if rejected_count:
        message = f"{rejected_count} unreadable numbers and dates are listed in {quarantine.path}"
        if strict:
            raise ValueError(message)
        log.warning(message)
    return stored.drop("unreadable")


def _ingest_all_runs(spark: SparkSession, folder: str, line: Line) -> DataFrame:
    files = Tables(spark, folder).export_files()
    return ingest_exports(
        files, line, new_scratch_path(spark, "ingest"), get_run_dates(files)
    )


@query
def ingest_building_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the current building exports as typed, cleaned rows with lineage."""
    return pack_columns_into_array(
        _ingest_all_runs(spark, folder, PROPERTY), ALARM_COLUMNS, "alarms"
    )


@query
def ingest_vehicle_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the current vehicle exports as typed, cleaned rows with lineage."""
    return _ingest_all_runs(spark, folder, AUTO)


@query
def header_map_ingest(
    spark: SparkSession, folder: str, map_file: Path | Traversable = COMMON_HEADERS_FILE
) -> DataFrame:
    """Parse both lines' current exports using a header map, keeping the unmapped columns."""
    layout = load_header_map(map_file)
    files = Tables(spark, folder).export_files()
    exports = current_files(files.filter(col("file_name").isin(EXPORT_NAMES)))
    documents = exports.select("file_id", line_name().alias("line"), "as_of", "html")
    records = extract_table_records(documents, layout)
    return records.select(
        "file_id", "src_row", "line", "as_of", *layout.names, *OTHER_COLUMNS
    )


@query
def rejected_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the current exports' unparseable numbers and dates with their source locations."""
    files = Tables(spark, folder).export_files()
    exports = current_files(files)
    cells = union_across_lines(
        lambda line: unreadable_cells(export_rows(exports, line))
    ).select(
        "file_id", "src_row", "column_name", "line", "as_of", "download_id", "cell_text"
    )
    quarantine = DatePartitionedTable(spark, new_scratch_path(spark, "rejected-cells"))
    quarantine.replace(cells, get_run_dates(files))
    return quarantine.read(cells.schema)


@query
def html_table_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the text at each grid position of every HTML table in the landed files."""
    return extract_table_cells(
        Tables(spark, folder).export_files().select("file_id", "html")
    )


@query
def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the control totals that the publisher reports for each download."""
    return extract_control_totals(Tables(spark, folder).summary_pages())
