"""Measure how long coverage mismatches last and identify those caused by member id typos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, levenshtein, struct

from schedule_audit.catalog import query
from schedule_audit.cluster import materialize
from schedule_audit.functions.text import loose_identifier
from schedule_audit.layouts import MEMBER_KEY
from schedule_audit.lines import union_across_lines
from schedule_audit.operators.joins import fan_out_join, lookup_join
from schedule_audit.operators.runs import stretches, with_run_calendar
from schedule_audit.plans.reconciliation.coverage import compute_member_coverage
from schedule_audit.sources.tables import Tables


def find_coverage_gap_streaks(schedule: DataFrame, roster: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive runs in which a member was `uncovered` or `missing`."""
    gaps = (
        compute_member_coverage(schedule, roster)
        .filter("member_id <> '' AND (uncovered OR missing)")
        .withColumn("gap", expr("if(uncovered, 'uncovered', 'missing')"))
    )
    peak_rows = F.max("asset_rows").alias("peak_rows")
    return stretches(
        with_run_calendar(gaps, schedule), ["member_id", "gap"], peak_rows
    ).selectExpr(
        "member_id",
        "first_as_of",
        "last_as_of",
        "gap",
        "run_count",
        "peak_rows",
        "next_run IS NULL AS still_open",
    )


def suggest_member_ids(schedule: DataFrame, roster: DataFrame) -> DataFrame:
    """Fuzzy-match each uncovered member id to roster ids that differ only by typos.

    Returns the candidate count and, as `suggested_id`, the candidate with the smallest Levenshtein
    distance. `loose_identifier` is the blocking key, and distances are computed between distinct
    ids rather than between rows.
    """
    blocking_key = loose_identifier("member_id").alias("loose_id")
    gaps = compute_member_coverage(schedule, roster).filter(
        "uncovered AND member_id <> ''"
    )
    uncovered = materialize(gaps.select(*MEMBER_KEY, "asset_rows", blocking_key))
    roster_keys = roster.select(*MEMBER_KEY).distinct()
    candidates = roster_keys.select(
        "as_of", blocking_key, col("member_id").alias("candidate")
    )
    best_match = F.min(struct(levenshtein("member_id", "candidate"), "candidate"))
    suggestions = (
        fan_out_join(uncovered, candidates, ["as_of", "loose_id"])
        .groupBy(*MEMBER_KEY)
        .agg(
            count("candidate").alias("candidates"),
            best_match["candidate"].alias("suggested_id"),
        )
    )
    return lookup_join(uncovered.drop("loose_id"), suggestions, MEMBER_KEY).fillna(
        {"candidates": 0}
    )


@query
def coverage_gap_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Count the consecutive runs in which each member had assets without coverage, or vice versa."""
    tables = Tables(spark, folder)
    return union_across_lines(
        lambda line: find_coverage_gap_streaks(
            tables.schedule(line), tables.roster(line)
        )
    )


@query
def member_id_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the most likely roster id for each member id with no coverage in force."""
    tables = Tables(spark, folder)
    return union_across_lines(
        lambda line: suggest_member_ids(tables.schedule(line), tables.roster(line))
    )
