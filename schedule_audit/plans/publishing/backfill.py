"""Resumable backfill that audits and publishes archived runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, current_timestamp, lit

from schedule_audit.catalog import query
from schedule_audit.cluster import map_concurrently, new_scratch_path, create_small_df
from schedule_audit.lines import BUILT_IN_RULES, LINES, Line, RuleSets
from schedule_audit.operators.reshape import union_all
from schedule_audit.operators.runs import get_run_dates
from schedule_audit.plans.publishing.feeds import build_feeds
from schedule_audit.plans.publishing.publisher import Publisher, get_unblocked_runs
from schedule_audit.plans.publishing.report import (
    Report,
    SectionSizes,
    get_blocked_status_by_run,
)
from schedule_audit.plans.reconciliation.gate import BlockPolicy
from schedule_audit.sinks.dated import DatePartitionedTable, count_stored_rows
from schedule_audit.sources.tables import Tables


class Backfill:
    """Writes the report and feeds for every archived run not yet listed in `<out>/finished`.

    Each output of a run gets a completion marker once fully written, and the run is listed once all
    its outputs are complete. After an interruption at any point, a rerun writes only the outputs
    without a marker and produces the same result as an uninterrupted job.
    """

    def __init__(
        self,
        tables: Tables,
        out: str,
        *,
        policy: BlockPolicy = BlockPolicy.BOTH,
        rules: RuleSets = BUILT_IN_RULES,
    ) -> None:
        self.spark = tables.spark
        self.tables = tables
        self.policy = policy
        self.schedules = tables.schedules()
        self.report = Report(self.spark, out, rules, resume=True)
        self.finished = DatePartitionedTable(self.spark, f"{out}/finished")
        feeds = build_feeds(self.schedules, tables.territory())
        self.publishers = {
            line: Publisher(feeds[line], line, out, resume=True) for line in LINES
        }

    def run(
        self, *, stop_at: date | None = None, runs_per_step: int = 12
    ) -> list[date]:
        """Process the unfinished runs, oldest first, and return the dates completed.

        Runs in the same batch share table scans. With `stop_at`, the job stops after writing that
        run's report and before publishing its feeds, so the report can be reviewed.
        """
        runs_by_line = map_concurrently(
            self.spark, lambda line: get_run_dates(self.schedules[line]), LINES
        )
        unfinished_runs = sorted(
            set().union(*runs_by_line.values()) - set(self.finished.runs())
        )
        runs_to_process = [
            run for run in unfinished_runs if stop_at is None or run <= stop_at
        ]
        for batch in batched(runs_to_process, runs_per_step):
            section_sizes = self.report.write(
                self.schedules,
                self.tables.rosters(),
                self.tables.summary_pages(),
                batch,
            )
            ready_runs = [run for run in batch if run != stop_at]
            self._publish(
                {
                    line: sorted(set(ready_runs) & set(runs_by_line[line]))
                    for line in LINES
                },
                section_sizes,
            )
            self._mark_finished(ready_runs)
        return [run for run in runs_to_process if run != stop_at]

    def stored_outputs(self) -> DataFrame:
        """Read back every stored output and return its `as_of`, `output` and `row_count`."""
        partitioned_tables = dict(self.report.sections)
        csv_count_dfs = []
        for publisher in self.publishers.values():
            partitioned_tables[publisher.snapshot_name] = publisher.snapshots
            for latest_run in publisher.snapshots.runs()[-1:]:
                count_df = publisher.read_current().agg(count("*").alias("row_count"))
                labels = {"as_of": lit(latest_run), "output": lit(publisher.csv_name)}
                csv_count_dfs.append(count_df.withColumns(labels))
        return union_all(
            [count_stored_rows(partitioned_tables, "output"), *csv_count_dfs]
        )

    def _publish(
        self, runs_by_line: dict[Line, list[date]], section_sizes: SectionSizes
    ) -> None:
        def publish_line(line: Line) -> None:
            blocked_by_run = get_blocked_status_by_run(
                section_sizes, line, runs_by_line[line], self.policy
            )
            self.publishers[line].publish(get_unblocked_runs(line, blocked_by_run))

        map_concurrently(self.spark, publish_line, LINES)

    def _mark_finished(self, runs: Sequence[date]) -> None:
        runs_df = create_small_df(self.spark, [(run,) for run in runs], "as_of date")
        self.finished.replace(
            runs_df.withColumn("finished_at", current_timestamp()), runs
        )


@query
def audit_backfill_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the archive, stopping between the middle run's report and its feeds.

    A second job then resumes using only the persisted state. Returns the stored outputs.
    """
    tables = Tables(spark, folder)
    out = new_scratch_path(spark, "backfill")
    runs = tables.archived_runs()
    if runs:
        Backfill(tables, out).run(stop_at=runs[len(runs) // 2])
    resumed_backfill = Backfill(tables, out)
    resumed_backfill.run()
    return resumed_backfill.stored_outputs()
