"""Changes to assets and their values between consecutive runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from schedule_audit.catalog import query
from schedule_audit.cluster import materialize
from schedule_audit.functions.numbers import insurable_value, total
from schedule_audit.layouts import MEMBER_KEY, VALUE_COLUMNS
from schedule_audit.lines import AUTO, PROPERTY, Line
from schedule_audit.operators.runs import stretches
from schedule_audit.plans.history.timeline import (
    build_asset_timeline,
    build_asset_transitions,
)
from schedule_audit.sources.tables import Tables


def detect_record_changes(df: DataFrame, line: Line) -> DataFrame:
    """Return the assets added, removed or changed in each run, with the changed column names."""
    columns = line.layout.names
    column_diffs_sql = ", ".join(
        f"if(before.{name} <=> after.{name}, NULL, '{name}')" for name in columns
    )
    change_type = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .otherwise("changed")
    )
    return (
        build_asset_transitions(
            df.withColumn("asset_id", col(line.id_column)), *columns
        )
        .filter("NOT before <=> after")
        .withColumn("change_type", change_type)
        .selectExpr(
            "as_of",
            f"asset_id AS {line.id_column}",
            "change_type",
            "coalesce(after, before).member_id AS member_id",
            f"""if(change_type = 'changed', array_compact(array({column_diffs_sql})), array())
                AS changed_columns""",
        )
    )


def build_value_history(buildings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each asset's member and values.

    Each row covers consecutive runs in which they were unchanged. `valid_to` is exclusive: it is
    the first run after that range, or null for the current version.
    """
    tracked_columns = ["member_id", *VALUE_COLUMNS]
    versions = stretches(
        build_asset_timeline(buildings), ["asset_id", *tracked_columns]
    )
    return versions.selectExpr(
        "asset_id",
        "first_as_of AS valid_from",
        "next_run AS valid_to",
        *tracked_columns,
    )


def build_value_rollforward(buildings: DataFrame) -> DataFrame:
    """Reconcile each member's opening and closing insurable value between consecutive runs.

    As in a ledger, each asset posts its old value to its old member and its new value to its new
    member.
    """
    postings = (
        build_asset_transitions(
            buildings, "member_id", insurable_value().alias("value")
        )
        .selectExpr(
            "as_of",
            "before IS NOT NULL AND after IS NOT NULL AS in_both",
            "before.member_id <=> after.member_id AS same_member",
            "stack(2, false, before, true, after) AS (is_new, posting)",
        )
        .filter("posting IS NOT NULL")
        .select("*", "posting.*")
    )
    value = col("value")
    is_new = col("is_new")
    in_both = col("in_both")
    is_retained = in_both & col("same_member")
    is_transferred = in_both & ~col("same_member")
    return postings.groupBy(*MEMBER_KEY).agg(
        total(when(~is_new, value)).alias("opening_value"),
        total(when(is_new & ~in_both, value)).alias("added_value"),
        total(when(~is_new & ~in_both, value)).alias("removed_value"),
        total(when(is_new & is_transferred, value)).alias("transferred_in"),
        total(when(~is_new & is_transferred, value)).alias("transferred_out"),
        total(when(is_retained & is_new, value).when(is_retained, -value)).alias(
            "revalued_by"
        ),
        total(when(is_new, value)).alias("closing_value"),
    )


@query
def building_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the buildings added, removed or changed between runs, with the changed columns."""
    return detect_record_changes(Tables(spark, folder).buildings(), PROPERTY)


@query
def vehicle_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vehicles added, removed or changed between runs, with the changed columns."""
    return detect_record_changes(Tables(spark, folder).vehicles(), AUTO)


@query
def building_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the snapshots as an SCD Type 2 history of each building's member and values."""
    return materialize(build_value_history(Tables(spark, folder).buildings()))


@query
def member_value_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """Split each member's change in value into additions, removals, transfers and revaluations."""
    return build_value_rollforward(Tables(spark, folder).buildings())
