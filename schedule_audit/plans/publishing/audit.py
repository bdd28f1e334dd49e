"""End-to-end audit job: turn landed exports into an error report and two gated feeds."""

from __future__ import annotations

import logging
import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from schedule_audit.catalog import query
from schedule_audit.cluster import (
    map_concurrently,
    new_scratch_path,
    scratch_space,
    create_small_df,
    materialize,
)
from schedule_audit.layouts import EXPORT_ORDER, TOTAL_TYPE, Layout
from schedule_audit.lines import (
    BUILT_IN_RULES,
    LINES,
    PROPERTY,
    Line,
    RuleSets,
    union_across_lines,
)
from schedule_audit.operators.reshape import union_all, union_labelled
from schedule_audit.operators.runs import filter_to_runs, get_run_dates
from schedule_audit.plans.intake.arrivals import export_availability
from schedule_audit.plans.intake.ingest import ingest_exports
from schedule_audit.plans.publishing.feeds import build_feeds
from schedule_audit.plans.publishing.publisher import Publisher
from schedule_audit.plans.publishing.report import (
    ERROR_SECTIONS,
    Report,
    SectionSizes,
    get_blocked_status_by_run,
)
from schedule_audit.plans.reconciliation.gate import BlockPolicy
from schedule_audit.sinks.dated import DatePartitionedTable
from schedule_audit.sources.landing import store_landing_area
from schedule_audit.sources.tables import Tables

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = (
    "as_of date, output string, row_count bigint, written boolean, note string"
)
DECISION_SCHEMA = f"""
    as_of date, line string, failed_downloads bigint, export_rows bigint, error_rows bigint,
    count_variance bigint, value_variance {TOTAL_TYPE}, decision string, csv_as_of date, csv_rows bigint,
    reason string
"""


@dataclass(frozen=True)
class AuditInputs:
    """Audit input DataFrames from any source, with the schemas of the same-named tables.

    A line's entry in `header_maps` overrides the built-in headers for the columns it lists.
    """

    export_files: DataFrame
    summary_pages: DataFrame
    rosters: Mapping[Line, DataFrame]
    territory: DataFrame
    header_maps: Mapping[Line, Layout] = field(default_factory=dict)


class AuditResult(NamedTuple):
    """The `manifest` (one row per run and output) and `decisions` (one row per run and line)."""

    manifest: DataFrame
    decisions: DataFrame


class _IngestStats(NamedTuple):
    """Ingestion counts for one coverage line in one run."""

    readable_exports: int
    failed_downloads: int
    rows: int
    roster_rows: int


class _PublishDecision(NamedTuple):
    decision: str = "published"
    reason: str | None = None


def audit(
    inputs: AuditInputs,
    out: str,
    runs: Iterable[date] | None = None,
    *,
    policy: BlockPolicy = BlockPolicy.BOTH,
    rules: RuleSets = BUILT_IN_RULES,
    strict: bool = False,
    whole_runs_only: bool = False,
    keep_undeclared: bool = False,
) -> AuditResult:
    """Audit `runs` (default: all landed runs) and publish each feed that passes the gate.

    The report is written first, regardless of the gate. A line with no readable export is always
    blocked. `whole_runs_only` also blocks a line with any failed download. `strict` implies
    `whole_runs_only` and fails the job before the report if a number or date cannot be parsed.
    `keep_undeclared` propagates values under unknown headers to the errors, mismatches and feeds.

    The result is also written to `<out>/manifest` and `<out>/decisions`. Re-auditing a run
    overwrites its outputs without affecting other runs.
    """
    spark = inputs.export_files.sparkSession
    run_dates = _resolve_run_dates(inputs.export_files, runs)
    with scratch_space(spark):
        schedules, ingest_stats = _ingest_inputs(
            inputs, out, run_dates, strict, keep_undeclared
        )
        report = Report(spark, out, rules)
        section_sizes = report.write(
            schedules, inputs.rosters, inputs.summary_pages, run_dates, EXPORT_ORDER
        )
        feeds = build_feeds(schedules, inputs.territory)

        def publish_line(line: Line) -> _LinePublisher:
            blocked_by_run = get_blocked_status_by_run(
                section_sizes, line, run_dates, policy
            )
            decide = partial(
                _decide_publication,
                policy=policy,
                whole_runs_only=strict or whole_runs_only,
            )
            decisions = {
                run: decide(ingest_stats[line.name, run], blocked_by_run[run])
                for run in run_dates
            }
            return _LinePublisher(Publisher(feeds[line], line, out), decisions)

        line_publishers = map_concurrently(spark, publish_line, LINES)

    manifest_rows = [
        (run, name, section_sizes[name][run], True, None)
        for run in run_dates
        for name in section_sizes
    ]
    manifest_rows += [
        row
        for line_publisher in line_publishers.values()
        for row in line_publisher.manifest()
    ]
    result = AuditResult(
        create_small_df(
            spark, sorted(manifest_rows, key=lambda row: row[0]), MANIFEST_SCHEMA
        ),
        create_small_df(
            spark,
            _build_decision_rows(report, section_sizes, ingest_stats, line_publishers),
            DECISION_SCHEMA,
        ),
    )

    def write_result_table(name: str) -> None:
        DatePartitionedTable(spark, f"{out}/{name}").replace(
            getattr(result, name).coalesce(1), run_dates
        )

    map_concurrently(spark, write_result_table, result._fields)
    return result


def snapshot_landed_documents(
    spark: SparkSession, landing_area: str, runs: Sequence[date] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Snapshot the exports and summary pages in a landing area, since its contents keep changing."""
    return store_landing_area(spark, landing_area, runs)


def _resolve_run_dates(
    files: DataFrame, requested_runs: Iterable[date] | None
) -> list[date]:
    """Return the run dates to audit. Raise if a date has no files, as it is likely a mistake."""
    landed_runs = get_run_dates(files)
    runs = landed_runs if requested_runs is None else sorted(set(requested_runs))
    missing_runs = [run.isoformat() for run in runs if run not in landed_runs]
    if missing_runs:
        raise ValueError(f"no files have landed for {', '.join(missing_runs)}")
    return runs


def _ingest_inputs(
    inputs: AuditInputs, out: str, runs: list[date], strict: bool, keep_undeclared: bool
) -> tuple[dict[Line, DataFrame], dict[tuple[str, date], _IngestStats]]:
    """Ingest both lines and record failed downloads; return the schedules and ingestion stats."""
    spark = inputs.export_files.sparkSession
    files = inputs.export_files
    ingest_dir = f"{out}/ingested"

    def ingest_line(line: Line) -> DataFrame:
        options = {
            "header_map": inputs.header_maps.get(line),
            "keep_undeclared": keep_undeclared,
        }
        return ingest_exports(files, line, ingest_dir, runs, strict=strict, **options)

    def check_downloads() -> DataFrame:
        availability_df = materialize(
            export_availability(filter_to_runs(files, runs), inputs.summary_pages)
        )
        failed_df = availability_df.filter("status <> 'present'")
        DatePartitionedTable(spark, f"{ingest_dir}/failed_downloads").replace(
            failed_df, runs
        )
        return availability_df

    jobs = [check_downloads, *(partial(ingest_line, line) for line in LINES)]
    availability_df, *schedule_dfs = map_concurrently(
        spark, operator.call, jobs
    ).values()
    schedules = dict(zip(LINES, schedule_dfs, strict=True))
    assets_df, members_df = [
        union_across_lines(
            lambda line: filter_to_runs(dfs_by_line[line], runs).select("as_of")
        )
        for dfs_by_line in (schedules, inputs.rosters)
    ]
    labelled_df = union_labelled("status", {"row": assets_df, "member": members_df})
    status_groups = (["present"], ["absent", "no_table"], ["row"], ["member"])
    count_exprs = (count_if(col("status").isin(statuses)) for statuses in status_groups)
    stats_rows = (
        union_all([availability_df, labelled_df])
        .groupBy("line", "as_of")
        .agg(*count_exprs)
        .collect()
    )
    return schedules, {
        (line, run): _IngestStats(*counts) for line, run, *counts in stats_rows
    }


def _decide_publication(
    stats: _IngestStats,
    blocked_by_mismatch: bool,
    policy: BlockPolicy,
    whole_runs_only: bool,
) -> _PublishDecision:
    if whole_runs_only and stats.failed_downloads:
        return _PublishDecision(
            "failed_download", "some downloads lack a readable export"
        )
    if not stats.readable_exports:
        return _PublishDecision("blocked", "no export holds a table")
    if blocked_by_mismatch:
        return _PublishDecision("blocked", "the schedule and the roster disagree")
    # For a run with no rows, the report lists no missing members even though all are missing.
    if policy.blocks(stats.roster_rows > 0 and not stats.rows, False):
        return _PublishDecision(
            "blocked", "members are in force but the exports have no rows"
        )
    return _PublishDecision()


class _LinePublisher:
    """Publishes one line's unblocked runs. The CSV is written once, for the latest of them."""

    def __init__(
        self, publisher: Publisher, decisions: Mapping[date, _PublishDecision]
    ) -> None:
        self.publisher = publisher
        self.verdicts = decisions
        self.newest_before = max(publisher.snapshots.runs(), default=None)
        self.counts = publisher.publish(
            [run for run in decisions if not decisions[run].reason]
        )
        for run in sorted(decisions.keys() - self.counts):
            log.warning(
                "%s of %s is held back: %s",
                publisher.csv_name,
                run,
                decisions[run].reason,
            )

    def csv_after(self, run: date) -> tuple[date | None, int | None]:
        """Return the run date and row count that the CSV represents after `run` is processed."""
        snapshot_dates = [
            self.newest_before,
            *(published_run for published_run in self.counts if published_run <= run),
        ]
        latest_run = max(filter(None, snapshot_dates), default=None)
        if latest_run is None or latest_run in self.counts:
            return latest_run, self.counts.get(latest_run)
        return (
            latest_run,
            filter_to_runs(self.publisher.read_archive(), [latest_run]).count(),
        )

    def manifest(self) -> Iterator[tuple]:
        for run, (_, reason) in self.verdicts.items():
            row_count = self.counts.get(run, 0)
            yield run, self.publisher.snapshot_name, row_count, not reason, reason
            latest_run = max(self.counts, default=run)
            if not reason and latest_run < (self.newest_before or latest_run):
                row_count = 0
                reason = f"the CSV of {self.newest_before} is newer"
            note = reason or (
                f"superseded by {latest_run}" if run < latest_run else None
            )
            yield run, self.publisher.csv_name, row_count, not reason, note


def _build_decision_rows(
    report: Report,
    section_sizes: SectionSizes,
    ingest_stats: Mapping[tuple[str, date], _IngestStats],
    line_publishers: Mapping[Line, _LinePublisher],
) -> Iterator[tuple]:
    schema = f"as_of date, total_count bigint, total_insurable_value {TOTAL_TYPE}, vehicle_count bigint"
    variances = {
        run: metrics
        for run, *metrics in report.sections["compare"].read(schema).collect()
    }
    for line, line_publisher in line_publishers.items():
        for run, (decision, reason) in line_publisher.verdicts.items():
            stats = ingest_stats[line.name, run]
            csv_state = line_publisher.csv_after(run)
            counts = (
                stats.failed_downloads,
                stats.rows,
                section_sizes[ERROR_SECTIONS[line]][run],
            )
            building_variance, value_variance, vehicle_variance = variances.get(
                run, (None, None, None)
            )
            line_variances = (
                (building_variance, value_variance)
                if line is PROPERTY
                else (vehicle_variance, None)
            )
            yield run, line.name, *counts, *line_variances, decision, *csv_state, reason


@query
def audit_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Audit every landed run, publish the unblocked feeds, and return the output manifest."""
    tables = Tables(spark, folder)
    inputs = AuditInputs(
        tables.export_files(),
        tables.summary_pages(),
        tables.rosters(),
        tables.territory(),
    )
    return audit(inputs, new_scratch_path(spark, "audit")).manifest.drop("note")
