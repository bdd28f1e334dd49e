"""Quality gate that decides whether a run's feed can be published.

Only coverage mismatches can block a feed. Rule failures and variances are left for manual review,
so a feed that passes the gate still includes rows that failed validation.
"""

from __future__ import annotations

from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if

from schedule_audit.catalog import query
from schedule_audit.cluster import map_concurrently
from schedule_audit.layouts import MEMBER_KEY
from schedule_audit.lines import LINES, Line, union_across_lines
from schedule_audit.operators.duplicates import record_digest
from schedule_audit.operators.reshape import union_labelled
from schedule_audit.plans.reconciliation.coverage import (
    compute_member_coverage,
    find_members_without_assets,
    find_mismatched_members,
    uncovered_rows,
)
from schedule_audit.sources.tables import Tables


class BlockPolicy(StrEnum):
    """Whether blocking a feed requires both mismatch types or either one."""

    BOTH = "both"
    EITHER = "either"

    def blocks[Flag: (bool, Column)](
        self, has_missing: Flag, has_uncovered: Flag
    ) -> Flag:
        """Return whether the feed is blocked, given the missing-member and uncovered-asset flags."""
        return (
            has_missing & has_uncovered
            if self is BlockPolicy.BOTH
            else has_missing | has_uncovered
        )


def compute_gate_decisions(
    schedule: DataFrame, roster: DataFrame, policy: BlockPolicy
) -> dict[date, bool]:
    """Map each run in `schedule` to whether it is blocked, oldest first. Reads only key columns."""
    decisions_df = (
        compute_member_coverage(schedule, roster)
        .groupBy("as_of")
        .agg(
            policy.blocks(bool_or("missing"), bool_or("uncovered")).alias("blocked"),
            F.sum("asset_rows").alias("asset_rows"),
        )
        .filter("asset_rows > 0")
    )
    return dict(sorted((row.as_of, row.blocked) for row in decisions_df.collect()))


def build_gate_report(schedule: DataFrame, roster: DataFrame, line: Line) -> DataFrame:
    """Return both mismatch counts and the decision under each policy for every run in `schedule`.

    Records are deduplicated by digest to avoid shuffling full rows just to count them.
    """
    mismatched_members = find_mismatched_members(schedule, roster)
    digests = schedule.select(
        *MEMBER_KEY, record_digest(line.layout.names).alias("digest")
    )
    dfs_by_label = {
        "asset": schedule.select("as_of"),
        "missing": find_members_without_assets(roster, mismatched_members).select(
            "as_of"
        ),
        "uncovered": uncovered_rows(digests, mismatched_members)
        .distinct()
        .select("as_of"),
    }
    mismatch_flags = col("missing_rows") > 0, col("uncovered_rows") > 0
    return (
        union_labelled("part", dfs_by_label)
        .groupBy("as_of")
        .agg(
            *(
                count_if(col("part") == label).alias(f"{label}_rows")
                for label in dfs_by_label
            )
        )
        .filter("asset_rows > 0")
        .drop("asset_rows")
        .withColumn("blocked", BlockPolicy.BOTH.blocks(*mismatch_flags))
        .withColumn("blocked_strict", BlockPolicy.EITHER.blocks(*mismatch_flags))
    )


@query
def publish_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each line's feed can be published in each run, with its mismatch counts."""
    tables = Tables(spark, folder)

    def build_line_report(line: Line) -> DataFrame:
        return build_gate_report(tables.schedule(line), tables.roster(line), line)

    return union_across_lines(map_concurrently(spark, build_line_report, LINES).get)
