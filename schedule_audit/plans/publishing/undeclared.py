"""Propagate a publisher's undeclared columns to the error lists, mismatch lists and feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, from_json

from schedule_audit.catalog import query
from schedule_audit.cluster import map_concurrently, new_scratch_path
from schedule_audit.layouts import EXPORT_ORDER, UNDECLARED_COLUMN
from schedule_audit.lines import LINES, Line, union_across_lines
from schedule_audit.operators.reshape import union_labelled
from schedule_audit.operators.runs import get_run_dates
from schedule_audit.plans.intake.ingest import ingest_exports
from schedule_audit.plans.publishing.feeds import build_feeds
from schedule_audit.plans.reconciliation.coverage import (
    find_assets_without_coverage,
    compute_member_coverage,
)
from schedule_audit.plans.validation.errors import build_error_records
from schedule_audit.sinks.dated import DatePartitionedTable
from schedule_audit.sources.tables import Tables


def extract_undeclared_cells(df: DataFrame, line: Line) -> DataFrame:
    """Return one row per non-empty undeclared cell: `as_of`, `record_id`, `header`, `cell_text`."""
    exploded_cells = explode(from_json(UNDECLARED_COLUMN, "map<string, string>")).alias(
        "header", "cell_text"
    )
    return df.select("as_of", col(line.id_column).alias("record_id"), exploded_cells)


@query
def carry_undeclared_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Write errors, uncovered records and feeds with their undeclared cells, then count the cells."""
    tables = Tables(spark, folder)
    out = new_scratch_path(spark, "undeclared")
    files = tables.export_files()
    runs = get_run_dates(files)
    schedules = map_concurrently(
        spark,
        lambda line: ingest_exports(files, line, out, runs, keep_undeclared=True),
        LINES,
    )
    feeds = build_feeds(schedules, tables.territory())

    def write_outputs_and_extract_cells(line: Line) -> DataFrame:
        schedule_df = schedules[line]
        coverage_df = compute_member_coverage(schedule_df, tables.roster(line))
        outputs = {
            "errors": build_error_records(schedule_df, line, line.rules, EXPORT_ORDER),
            "uncovered": find_assets_without_coverage(schedule_df, coverage_df, line),
            "feed": feeds[line],
        }

        def write_and_read(name: str) -> DataFrame:
            table = DatePartitionedTable(spark, f"{out}/{line.asset}_{name}")
            table.replace(outputs[name], runs)
            return extract_undeclared_cells(table.read(outputs[name].schema), line)

        return union_labelled(
            "output", map_concurrently(spark, write_and_read, outputs)
        )

    cells_df = union_across_lines(
        map_concurrently(spark, write_outputs_and_extract_cells, LINES).get
    )
    return cells_df.groupBy(*cells_df.columns).agg(count("*").alias("row_count"))
