"""Building rule failures tracked across runs: start, duration and outcome."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnull, max_by, when

from schedule_audit.catalog import query
from schedule_audit.lines import PROPERTY
from schedule_audit.operators.runs import stretches
from schedule_audit.operators.validation import with_failed_rules
from schedule_audit.plans.history.timeline import (
    build_asset_timeline,
    is_missing_in_next_run,
)
from schedule_audit.rules.checks import Rule, get_row_level_rules
from schedule_audit.sources.tables import Tables


def find_failure_streaks(buildings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per maximal streak of consecutive runs in which an asset fails a rule.

    `outcome` is `open` if the streak includes the latest run, `gone` if the asset is missing from
    the next run, and `fixed` otherwise.
    """
    failures = (
        build_asset_timeline(with_failed_rules(buildings, rules))
        .select("asset_id", "member_id", "as_of", "run_no", "next_run", "failed_rules")
        .withColumn("leaves", is_missing_in_next_run())
        .withColumn("rule_no", explode("failed_rules"))
    )
    outcome = (
        when(isnull("next_run"), "open").when(col("leaves"), "gone").otherwise("fixed")
    )
    return stretches(
        failures,
        ["asset_id", "rule_no"],
        max_by(outcome, "as_of").alias("outcome"),
        max_by("member_id", "as_of").alias("member_id"),
    ).drop("next_run")


@query
def error_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Track building rule failures across runs to show which are fixed and which persist."""
    return find_failure_streaks(
        Tables(spark, folder).buildings(), get_row_level_rules(PROPERTY.rules)
    )
