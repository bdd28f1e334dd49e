"""Straight-through processing: load each member's schedule without review if it passes all checks.

The gate passes or blocks an entire feed. Here a failed check blocks only the affected member, whose
last valid schedule stays in the warehouse until a corrected one arrives.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, max_by, size, when

from schedule_audit.catalog import query
from schedule_audit.cluster import (
    map_concurrently,
    new_scratch_path,
    scratch_space,
    materialize,
)
from schedule_audit.functions.numbers import total
from schedule_audit.layouts import (
    DOWNLOAD_KEY,
    MEMBER_KEY,
    SUMMARY_TABLE_LAYOUT,
    VALUE_COLUMNS,
)
from schedule_audit.lines import AUTO, LINES, PROPERTY, Line, union_across_lines
from schedule_audit.operators.joins import (
    flag_matches,
    lookup_join,
    find_unmatched_rows,
)
from schedule_audit.operators.reshape import union_all
from schedule_audit.operators.runs import filter_to_runs, get_run_dates
from schedule_audit.operators.validation import with_failed_rules
from schedule_audit.plans.reconciliation.totals import compute_variance_by_download
from schedule_audit.sinks.dated import DatePartitionedTable
from schedule_audit.sinks.versioned import VersionedTable
from schedule_audit.sources.tables import Tables

_METRICS = {PROPERTY: SUMMARY_TABLE_LAYOUT.names, AUTO: ["vehicle_count"]}
_VALUE_COLUMNS_BY_LINE = {PROPERTY: VALUE_COLUMNS, AUTO: ["purchase_price"]}
_VERDICT_SCHEMA = "as_of date, member_id string, verdict string"


def compute_schedule_verdicts(
    rows: DataFrame, roster: DataFrame, variances: DataFrame, line: Line
) -> DataFrame:
    """Return the first matching `verdict` for each run and member.

    `uncovered`: the member is not in force. `totals`: `variances` does not confirm that all its
    downloads match the publisher's totals. `errors`: a row fails validation. Otherwise `loaded`.
    """
    reconciled_df = variances.filter(
        " AND ".join(f"{metric} = 0" for metric in _METRICS[line])
    )
    verdict = (
        when(~col("covered"), "uncovered")
        .when(~col("agrees"), "totals")
        .when(col("fails"), "errors")
        .otherwise("loaded")
    )
    return (
        with_failed_rules(rows, line.rules)
        .groupBy(*MEMBER_KEY, "download_id")
        .agg(bool_or(size("failed_rules") > 0).alias("fails"))
        .transform(flag_matches, reconciled_df, DOWNLOAD_KEY, "agrees")
        .groupBy(*MEMBER_KEY)
        .agg(bool_or("fails").alias("fails"), bool_and("agrees").alias("agrees"))
        .transform(flag_matches, roster, MEMBER_KEY, "covered")
        .select(*MEMBER_KEY, verdict.alias("verdict"))
    )


class MemberWarehouse:
    """Stores each member's latest valid schedule for one line in `<out>/<asset>_schedules`.

    All verdicts are stored in `<out>/<asset>_verdicts`. Rejected rows are quarantined with their
    verdict in `<out>/<asset>_review`.
    """

    def __init__(self, rows: DataFrame, line: Line, out: str) -> None:
        self.spark = rows.sparkSession
        self.rows = rows
        self.line = line
        self.records = rows.select("as_of", *line.layout.names)
        path_prefix = f"{out}/{line.asset}"
        self.table = VersionedTable(
            self.spark, f"{path_prefix}_schedules", self.records.schema
        )
        self.review = DatePartitionedTable(self.spark, f"{path_prefix}_review")
        self.verdicts = DatePartitionedTable(self.spark, f"{path_prefix}_verdicts")

    def load(self, roster: DataFrame, variances: DataFrame) -> list[date]:
        """Validate and load runs newer than the last processed run, oldest first; return their dates.

        Verdicts are written last, so the next call retries a failed load with the same result.
        """
        last_processed_run = max(self.verdicts.runs(), default=date.min)
        runs = [run for run in get_run_dates(self.rows) if run > last_processed_run]
        with scratch_space(self.spark):
            incremental_df = filter_to_runs(self.rows, runs)
            verdicts_df = materialize(
                compute_schedule_verdicts(incremental_df, roster, variances, self.line)
            )
            staging_table = DatePartitionedTable(
                self.spark, new_scratch_path(self.spark, "judged")
            )
            labelled_df = lookup_join(
                self.records, verdicts_df, MEMBER_KEY, "inner", match_nulls=True
            )
            staging_table.replace(labelled_df, runs)
            self.review.replace(
                staging_table.read(labelled_df.schema).filter("verdict <> 'loaded'"),
                runs,
            )
            for run in runs:
                valid_df = filter_to_runs(
                    staging_table.read(labelled_df.schema), [run]
                ).filter("verdict = 'loaded'")
                valid_members_df = filter_to_runs(verdicts_df, [run]).filter(
                    "verdict = 'loaded'"
                )
                unchanged_df = find_unmatched_rows(
                    self.table.read(), valid_members_df, ["member_id"]
                )
                self.table.write(unchanged_df.unionByName(valid_df.drop("verdict")))
                self.table.prune()
            self.verdicts.replace(verdicts_df, runs)
        return runs

    def standing(self) -> DataFrame:
        """Return each member's latest verdict and its loaded run date, row count and total value."""
        loaded_df = self.table.read().withColumnRenamed("as_of", "loaded_as_of")
        return (
            union_all([self.verdicts.read(_VERDICT_SCHEMA), loaded_df])
            .groupBy("member_id")
            .agg(
                F.max("as_of").alias("latest_as_of"),
                max_by("verdict", "as_of").alias("verdict"),
                F.max("loaded_as_of").alias("loaded_as_of"),
                count("loaded_as_of").alias("loaded_rows"),
                total(*_VALUE_COLUMNS_BY_LINE[self.line]).alias("loaded_value"),
            )
        )


def load_members(tables: Tables, out: str) -> DataFrame:
    """Incrementally load both lines' member warehouses in `out`, and return each member's status."""
    variances = materialize(
        compute_variance_by_download(*tables.both_archives(), tables.summary_pages())
    )

    def load_line(line: Line) -> DataFrame:
        warehouse = MemberWarehouse(tables.schedule(line), line, out)
        warehouse.load(tables.roster(line), variances)
        return warehouse.standing()

    return union_across_lines(map_concurrently(tables.spark, load_line, LINES).get)


@query
def straight_through_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every valid schedule in run order, and return each member's load status."""
    return load_members(Tables(spark, folder), new_scratch_path(spark, "members"))
