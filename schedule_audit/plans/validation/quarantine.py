"""Split rows into valid records ready to load and quarantined records that need review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, size, when

from schedule_audit.catalog import query
from schedule_audit.cluster import escape_glob, new_scratch_path
from schedule_audit.layouts import MEMBER_KEY
from schedule_audit.lines import PROPERTY
from schedule_audit.operators.joins import sparse_join
from schedule_audit.operators.validation import with_failed_rules
from schedule_audit.plans.reconciliation.coverage import compute_member_coverage
from schedule_audit.rules.checks import Rule
from schedule_audit.sinks.partitions import replace_partitions
from schedule_audit.sources.tables import Tables

ACCEPTED, QUARANTINE = "accepted", "quarantine"


def split_schedule(
    schedule_df: DataFrame,
    roster_df: DataFrame,
    rules: Sequence[Rule],
    output_path: str,
) -> DataFrame:
    """Write rows to `<output_path>/destination=accepted` or `=quarantine` and read both back.

    A row is accepted if its member is `covered` and its `failed_rules` array is empty. Both
    partitions are written in a single pass, so each row ends up in exactly one of them.
    """
    uncovered_df = (
        compute_member_coverage(schedule_df, roster_df)
        .filter("uncovered")
        .select(*MEMBER_KEY, "uncovered")
    )
    validated_df = (
        with_failed_rules(schedule_df, rules)
        .transform(sparse_join, uncovered_df, MEMBER_KEY)
        .withColumn("covered", isnotnull("member_id") & isnull("uncovered"))
        .drop("uncovered")
    )
    is_valid = col("covered") & (size("failed_rules") == 0)
    routed_df = validated_df.withColumn(
        "destination", when(is_valid, ACCEPTED).otherwise(QUARANTINE)
    )
    replace_partitions(routed_df, output_path, "destination", [ACCEPTED, QUARANTINE])
    return schedule_df.sparkSession.read.schema(routed_df.schema).parquet(
        escape_glob(output_path)
    )


@query
def quarantine_split(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or quarantine each building and return its destination and validation results."""
    tables = Tables(spark, folder)
    buildings_df = tables.buildings().select("row_id", "as_of", *PROPERTY.layout.names)
    output_path = new_scratch_path(spark, "quarantine")
    routed_df = split_schedule(
        buildings_df, tables.roster(PROPERTY), PROPERTY.rules, output_path
    )
    return routed_df.select("row_id", "as_of", "destination", "failed_rules", "covered")
