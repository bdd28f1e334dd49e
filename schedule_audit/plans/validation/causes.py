"""Root cause analysis: find building segments with unusually high rule failure rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_get,
    broadcast,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    when,
)

from schedule_audit.catalog import query
from schedule_audit.cluster import materialize
from schedule_audit.lines import PROPERTY
from schedule_audit.operators.joins import flag_matches
from schedule_audit.operators.validation import with_failed_rules
from schedule_audit.rules.checks import Rule
from schedule_audit.sources.tables import Tables

SEGMENT_COLUMNS = (
    "scope",
    "occupancy",
    "ownership",
    "valuation_basis",
    "appraiser_code",
    "region_code",
)
MIN_FAILURES = 10
MIN_LIFT = 3


def find_high_lift_segments(
    df: DataFrame,
    rules: Sequence[Rule],
    dimensions: Sequence[str] = SEGMENT_COLUMNS,
    min_failures: int = MIN_FAILURES,
    min_lift: int = MIN_LIFT,
) -> DataFrame:
    """Return the broadest segments with a lift of at least `min_lift`, per run and rule.

    Lift is the segment's failure rate divided by the run's. A segment fixes values for a subset of
    the string columns in `dimensions` and is null in the rest. It must have at least `min_failures`
    failures, and is excluded if a parent segment (one with a subset of its values) also qualifies.
    """
    segment_counts_df = materialize(_count_by_segment(df, rules, dimensions))
    rule_counts_df = segment_counts_df.select(
        "*", posexplode("failed").alias("rule", "failed_rows")
    )
    # The all-null segment is the run's grand total, so this has one row per run and rule.
    baseline_df = rule_counts_df.filter("size(array_compact(segment)) = 0").selectExpr(
        "as_of", "rule", "segment_rows AS run_rows", "failed_rows AS run_failures"
    )
    observed = col("failed_rows").cast("decimal(18,0)") * col("run_rows")
    expected = col("segment_rows").cast("decimal(18,0)") * col("run_failures")
    lift = expr("try_divide(failed_rows / segment_rows, run_failures / run_rows)")
    high_lift_df = materialize(
        rule_counts_df.filter(col("failed_rows") >= min_failures)
        .join(broadcast(baseline_df), ["as_of", "rule"])
        .filter(observed >= min_lift * expected)
        .select(
            "as_of",
            "rule",
            "segment",
            "segment_rows",
            "failed_rows",
            lift.alias("lift"),
        )
    )
    return (
        _explode_parent_segments(
            high_lift_df.withColumn("own", col("segment")), len(dimensions)
        )
        .transform(
            flag_matches, high_lift_df, ["as_of", "rule", "segment"], "stands_out"
        )
        .groupBy("as_of", "rule", "own", "segment_rows", "failed_rows", "lift")
        .agg(count_if("stands_out").alias("with_itself"))
        .filter("with_itself = 1")
        .select(
            "as_of",
            get(lit([rule.number for rule in rules]), "rule").alias("rule_no"),
            *(get("own", i).alias(name) for i, name in enumerate(dimensions)),
            "segment_rows",
            "failed_rows",
            "lift",
        )
    )


def _count_by_segment(
    df: DataFrame, rules: Sequence[Rule], dimensions: Sequence[str]
) -> DataFrame:
    """Count rows and failures per segment, pre-aggregating at the finest grain before rollup."""
    failure_counts = (
        count_if(array_contains("failed_rules", rule.number)) for rule in rules
    )
    leaf_counts_df = (
        with_failed_rules(df, rules)
        .groupBy("as_of", array(*dimensions).alias("segment"))
        .agg(count("*").alias("segment_rows"), array(*failure_counts).alias("failed"))
    )
    failure_totals = array(*(F.sum(get("failed", i)) for i in range(len(rules))))
    return (
        _explode_parent_segments(leaf_counts_df, len(dimensions))
        .groupBy("as_of", "segment")
        .agg(
            F.sum("segment_rows").alias("segment_rows"), failure_totals.alias("failed")
        )
    )


def _explode_parent_segments(df: DataFrame, num_dimensions: int) -> DataFrame:
    """Emit one row per subset of the non-null `segment` values, including empty and full."""
    values = [get("segment", i) for i in range(num_dimensions)]
    null_bitmask = sum(
        value.isNull().cast("int") * 2**i for i, value in enumerate(values)
    )
    masked_values = (
        when(bit_get("subset", lit(i)) == 1, value) for i, value in enumerate(values)
    )
    return (
        df.withColumn("subset", expr(f"explode(sequence(0, {2**num_dimensions - 1}))"))
        .filter(col("subset").bitwiseAND(null_bitmask) == 0)
        .withColumn("segment", array(*masked_values))
    )


@query
def failure_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the segments (occupancy, appraiser, region, etc.) driving building rule failures."""
    return find_high_lift_segments(Tables(spark, folder).buildings(), PROPERTY.rules)
