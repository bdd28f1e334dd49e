"""Failure summaries for triage: per-rule trends, member scorecards and review samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lag,
    least,
    lit,
    map_from_entries,
    size,
    struct,
    when,
    xxhash64,
)

from schedule_audit.catalog import query
from schedule_audit.cluster import materialize
from schedule_audit.functions.numbers import insurable_value, total
from schedule_audit.layouts import MEMBER_KEY
from schedule_audit.lines import AUTO, PROPERTY, Line, union_across_lines
from schedule_audit.operators.ranking import with_rank, top_k_per_group
from schedule_audit.operators.reshape import union_all
from schedule_audit.operators.validation import tag_violations, with_failed_rules
from schedule_audit.rules.checks import Rule
from schedule_audit.sources.tables import Tables

SAMPLE_SIZE = 25
FREQUENT_SHARE = 0.005

_ALL_ROWS_RULE_NO = 0


def compute_failure_trend(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count checked rows, failed rows and failed members per run and rule, including zeros."""
    # Also count every row under a sentinel rule number, so one pass yields totals and failures.
    exploded_df = with_failed_rules(df, rules).withColumn(
        "rule_no", explode(array_append("failed_rules", _ALL_ROWS_RULE_NO))
    )
    failing_member = when(col("rule_no") != _ALL_ROWS_RULE_NO, col("member_id"))
    counts = struct(
        count("*").alias("rows"), count_distinct(failing_member).alias("members")
    )
    run_counts_df = (
        exploded_df.groupBy("as_of", "rule_no")
        .agg(counts.alias("counts"))
        .groupBy("as_of")
        .agg(
            map_from_entries(collect_list(struct("rule_no", "counts"))).alias("by_rule")
        )
    )
    prev_failed_rows = lag("failed_rows").over(
        Window.partitionBy("rule_no").orderBy("as_of")
    )
    return (
        run_counts_df.withColumn(
            "rule_no", explode(lit([rule.number for rule in rules]))
        )
        .selectExpr(
            "as_of",
            "rule_no",
            f"by_rule[{_ALL_ROWS_RULE_NO}].rows AS checked_rows",
            "zeroifnull(by_rule[rule_no].rows) AS failed_rows",
            "zeroifnull(by_rule[rule_no].members) AS failed_members",
        )
        .withColumn("failure_rate", col("failed_rows") / col("checked_rows"))
        .withColumn("change_in_failed", col("failed_rows") - prev_failed_rows)
    )


def build_member_scorecard(
    schedules: Mapping[Line, DataFrame], rosters: Mapping[Line, DataFrame]
) -> DataFrame:
    """Return one row per run and member with assets, ranked by the value of failing buildings.

    The four inputs are unioned and aggregated once rather than joined.
    """
    buildings_df = with_failed_rules(schedules[PROPERTY], PROPERTY.rules)
    vehicles_df = with_failed_rules(schedules[AUTO], AUTO.rules)
    has_failures = size("failed_rules") > 0
    is_listed = isnotnull("member_id")
    value = insurable_value().alias("value")
    facts_df = union_all(
        [
            buildings_df.select(
                *MEMBER_KEY, has_failures.alias("building_fails"), value
            ),
            vehicles_df.select(*MEMBER_KEY, has_failures.alias("vehicle_fails")),
            rosters[PROPERTY].select(*MEMBER_KEY, is_listed.alias("property_listed")),
            rosters[AUTO].select(*MEMBER_KEY, is_listed.alias("auto_listed")),
        ]
    )
    members_df = facts_df.groupBy(*MEMBER_KEY).agg(
        count("building_fails").alias("buildings"),
        count("vehicle_fails").alias("vehicles"),
        count_if("building_fails").alias("failing_buildings"),
        count_if("vehicle_fails").alias("failing_vehicles"),
        total("value").alias("insurable_value"),
        total(when(col("building_fails"), col("value"))).alias("failing_value"),
        (count_if("property_listed") > 0).alias("property_in_force"),
        (count_if("auto_listed") > 0).alias("auto_in_force"),
    )
    members_with_assets_df = members_df.filter("buildings + vehicles > 0")
    return with_rank(
        members_with_assets_df,
        ["as_of"],
        "failing_value",
        "member_id",
        "follow_up_rank",
    )


def sample_failures(
    failures_df: DataFrame,
    group_cols: Sequence[str],
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return a stratified sample of up to `sample_size` failures per group.

    `weight` is the number of failures each sampled row represents. Rows are selected by a hash of
    the row id, so the sample is unbiased and independent of input order.
    """
    candidates_df = materialize(failures_df.select(*group_cols, "row_id"))
    sample_hash = xxhash64(lit(seed), *group_cols, "row_id")
    sample_df = top_k_per_group(
        candidates_df, group_cols, [sample_hash, "row_id"], sample_size, "pick_no"
    )
    counts_df = candidates_df.groupBy(*group_cols).agg(count("*").alias("failed_rows"))
    weight = col("failed_rows") / least("failed_rows", lit(sample_size))
    return sample_df.join(counts_df, list(group_cols)).select(
        *group_cols, "pick_no", "row_id", "failed_rows", weight.alias("weight")
    )


def find_frequent_failures(
    failures_df: DataFrame, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Return the (member, rule) pairs that account for at least `min_share` of all failures.

    Partial aggregation already reduces the failures to one row per pair before the shuffle, so the
    counts can be exact rather than estimated with a sketch.
    """
    counts_df = materialize(
        failures_df.groupBy("member_id", "rule_no").agg(
            count("*").alias("estimated_failures")
        )
    )
    total_failures = counts_df.select(F.sum("estimated_failures")).scalar()
    return counts_df.withColumn("total_failures", total_failures).filter(
        col("estimated_failures") / col("total_failures") >= min_share
    )


@query
def rule_failure_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rule's failure rate and number of affected members per run."""
    tables = Tables(spark, folder)
    return union_across_lines(
        lambda line: compute_failure_trend(tables.schedule(line), line.rules)
    )


@query
def member_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize assets, value, failures and coverage per member and run, ranked for follow-up."""
    tables = Tables(spark, folder)
    return build_member_scorecard(tables.schedules(), tables.rosters())


@query
def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a small, unbiased sample of failures per rule and run for review before a load."""
    tables = Tables(spark, folder)

    def get_failures(line: Line) -> DataFrame:
        failures_df = tag_violations(tables.schedule(line), line.rules)
        return failures_df.select("as_of", "rule_no", "row_id")

    return sample_failures(
        union_across_lines(get_failures), ["line", "as_of", "rule_no"]
    )


@query
def approx_frequent_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the (member, rule) pairs with the most building failures, to prioritize fixes."""
    return find_frequent_failures(
        tag_violations(Tables(spark, folder).buildings(), PROPERTY.rules)
    )
