"""The seven-section error report that is reviewed before a run's feeds are loaded."""

from __future__ import annotations

import operator
from collections import ChainMap
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from schedule_audit.catalog import query
from schedule_audit.cluster import map_concurrently, new_scratch_path
from schedule_audit.layouts import ARCHIVE_ORDER
from schedule_audit.lines import AUTO, BUILT_IN_RULES, LINES, PROPERTY, Line, RuleSets
from schedule_audit.operators.runs import filter_to_runs, filter_to_runs_of
from schedule_audit.plans.reconciliation.coverage import (
    find_assets_without_coverage,
    find_members_without_assets,
    find_mismatched_members,
)
from schedule_audit.plans.reconciliation.gate import BlockPolicy
from schedule_audit.plans.reconciliation.totals import compute_variance_by_run
from schedule_audit.plans.validation.errors import build_error_records
from schedule_audit.sinks.dated import DatePartitionedTable, count_stored_rows
from schedule_audit.sources.tables import Tables

# Section names and order match what the report's readers expect.
SECTIONS = (
    "compare",
    "Vehicle Errors",
    "Property Errors",
    "property_in_download",
    "property_in_force",
    "vehicle_in_force",
    "vehicle_in_download",
)
ERROR_SECTIONS = {PROPERTY: "Property Errors", AUTO: "Vehicle Errors"}
_MISSING_SECTIONS = {PROPERTY: "property_in_force", AUTO: "vehicle_in_force"}
_UNCOVERED_SECTIONS = {PROPERTY: "property_in_download", AUTO: "vehicle_in_download"}

SectionSizes = Mapping[str, Mapping[date, int]]


class Report:
    """The error report, stored as one date-partitioned table per section in `<out>/report`."""

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        rules: RuleSets = BUILT_IN_RULES,
        resume: bool = False,
    ) -> None:
        self.spark, self.rules = spark, rules
        self.sections = {
            name: DatePartitionedTable(spark, f"{out}/report/{name}", resume)
            for name in SECTIONS
        }

    def write(
        self,
        schedules: Mapping[Line, DataFrame],
        rosters: Mapping[Line, DataFrame],
        summary_pages: DataFrame,
        runs: Sequence[date],
        order_by: Sequence[str] = ARCHIVE_ORDER,
    ) -> SectionSizes:
        """Overwrite every section for `runs`, including empty ones, and return their row counts.

        `order_by` lists the columns that sort the cleaned `schedules` into source file order.
        """
        schedule_dfs = {line: filter_to_runs(schedules[line], runs) for line in LINES}
        roster_dfs = {line: filter_to_runs(rosters[line], runs) for line in LINES}

        def write_sections(section_dfs: Mapping[str, DataFrame]) -> SectionSizes:
            return map_concurrently(
                self.spark,
                lambda name: self.sections[name].replace(section_dfs[name], runs),
                section_dfs,
            )

        def write_variances() -> SectionSizes:
            return write_sections(
                {
                    "compare": compute_variance_by_run(
                        *schedule_dfs.values(), filter_to_runs(summary_pages, runs)
                    )
                }
            )

        def write_errors(line: Line) -> SectionSizes:
            return write_sections(
                {
                    ERROR_SECTIONS[line]: build_error_records(
                        schedule_dfs[line], line, self.rules[line], order_by
                    )
                }
            )

        def write_mismatches(line: Line) -> SectionSizes:
            mismatches_df = find_mismatched_members(
                schedule_dfs[line],
                filter_to_runs_of(roster_dfs[line], schedule_dfs[line]),
            )
            missing_df = find_members_without_assets(roster_dfs[line], mismatches_df)
            uncovered_df = find_assets_without_coverage(
                schedule_dfs[line], mismatches_df, line
            )
            return write_sections(
                {
                    _MISSING_SECTIONS[line]: missing_df,
                    _UNCOVERED_SECTIONS[line]: uncovered_df,
                }
            )

        jobs = [
            write_variances,
            *(
                partial(job, line)
                for job in (write_errors, write_mismatches)
                for line in LINES
            ),
        ]
        section_sizes = ChainMap(
            *map_concurrently(self.spark, operator.call, jobs).values()
        )
        return {name: section_sizes[name] for name in SECTIONS}


def get_blocked_status_by_run(
    section_sizes: SectionSizes, line: Line, runs: Sequence[date], policy: BlockPolicy
) -> dict[date, bool]:
    """Return whether each run is blocked, using the written report's counts so the two agree."""
    missing_counts = section_sizes[_MISSING_SECTIONS[line]]
    uncovered_counts = section_sizes[_UNCOVERED_SECTIONS[line]]
    return {
        run: policy.blocks(missing_counts[run] > 0, uncovered_counts[run] > 0)
        for run in runs
    }


def write_archive_report(tables: Tables, out: str) -> Report:
    """Write the report for every archived run."""
    report = Report(tables.spark, out)
    runs = tables.archived_runs()
    report.write(tables.schedules(), tables.rosters(), tables.summary_pages(), runs)
    return report


@query
def error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the error report for every archived run, and return row counts per run and section."""
    report = write_archive_report(
        Tables(spark, folder), new_scratch_path(spark, "report")
    )
    section_no = array_position(lit(list(SECTIONS)), col("section")).cast("int")
    return count_stored_rows(report.sections, "section").select(
        "as_of", section_no.alias("section_no"), "section", "row_count"
    )
