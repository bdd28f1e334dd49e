"""Suggest validation rules that nearly all historical rows satisfy, for manual review.

Rules are inferred with the latest run held out and then evaluated on it, which shows the impact of
adopting each one. An approved rule can be pasted unchanged into a rule file for `rules.config`.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import ROUND_CEILING, ROUND_FLOOR, Context
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    percentile_approx,
    sort_array,
)

from schedule_audit.catalog import query
from schedule_audit.cluster import map_concurrently, create_small_df, materialize
from schedule_audit.lines import LINES, Line, union_across_lines
from schedule_audit.operators.runs import filter_to_runs, get_run_dates
from schedule_audit.plans.quality.profile import count_column_values
from schedule_audit.rules.config import parse_rules
from schedule_audit.sources.tables import Tables

log = logging.getLogger(__name__)

# Maximum fraction of historical rows that may fail a suggested rule.
TOLERANCE = 0.01

_SIGNIFICANT_DIGITS = 2
_SCHEMA = """
    column_name string, kind string, rule string,
    past_rows bigint, past_failures bigint, latest_rows bigint, latest_failures bigint
"""

RuleConfig = dict[str, Any]


@dataclass(frozen=True)
class AllowlistLimits:
    """Thresholds for suggesting an allowlist rule.

    A value is included if it appears in at least `least_count` rows and `least_share` of the
    non-null rows; rarer values are treated as typos. A column with more than `max_values` such
    values is treated as free text, logged and skipped. If `max_values` is None, an allowlist can
    have up to 1 / `least_share` values.
    """

    max_values: int | None = 20
    least_count: int = 10
    least_share: float = 0.001


def suggest_rules(
    df: DataFrame, line: Line, limits: AllowlistLimits = AllowlistLimits()
) -> DataFrame:
    """Suggest up to two rules for each column that the line's existing rules do not check.

    The `rule` column holds the rule config as JSON. If there is only one run, it is used for both
    inference and evaluation.
    """
    runs = get_run_dates(df)
    past_df = filter_to_runs(df, runs[:-1] or runs)
    latest_df = filter_to_runs(df, runs[-1:])
    checked_cols = {name for rule in line.rules for name in rule.check.columns}
    fields = [field for field in line.layout.fields if field.name not in checked_cols]
    string_cols = [
        field.name for field in fields if field.type == "string" and not field.wrapped
    ]
    candidates = [
        *(
            {"name": f"{f.name}_missing", "kind": "required", "columns": [f.name]}
            for f in fields
        ),
        *_suggest_allowlist_rules(past_df, string_cols, limits),
        *_suggest_range_rules(
            past_df, [f.name for f in fields if f.name in line.layout.numbers]
        ),
    ]
    checks = [rule.check for rule in parse_rules(candidates)]
    counts = array(count("*"), *(count_if(check.failure()) for check in checks))
    past_rows, *past_failures = past_df.select(counts).first()[0]
    latest_rows, *latest_failures = latest_df.select(counts).first()[0]
    suggestions = [
        (
            check.columns[0],
            config["kind"],
            json.dumps(config),
            past_rows,
            past_failed,
            latest_rows,
            latest_failed,
        )
        for check, config, past_failed, latest_failed in zip(
            checks, candidates, past_failures, latest_failures
        )
        if past_rows and past_failed <= TOLERANCE * past_rows
    ]
    return create_small_df(df.sparkSession, suggestions, _SCHEMA)


def _suggest_allowlist_rules(
    df: DataFrame, columns: Sequence[str], limits: AllowlistLimits
) -> Iterator[RuleConfig]:
    value_counts = materialize(
        count_column_values(df, columns).filter("value IS NOT NULL")
    )
    # One row per column, so this is always small enough to broadcast.
    non_null_counts = value_counts.groupBy("column_name").agg(
        F.sum("count").alias("filled")
    )
    allowlists = (
        value_counts.join(broadcast(non_null_counts), "column_name")
        .filter(
            f"count >= greatest({limits.least_count}, {limits.least_share} * filled)"
        )
        .groupBy("column_name")
        .agg(sort_array(collect_list("value")).alias("common"))
    )
    for name, common_values in sorted(allowlists.collect()):
        if limits.max_values is None or len(common_values) <= limits.max_values:
            yield {
                "name": f"{name}_unknown",
                "kind": "one_of",
                "column": name,
                "values": common_values,
            }
        else:
            log.info(
                "no list is proposed for %s, which has %d common values",
                name,
                len(common_values),
            )


def _suggest_range_rules(df: DataFrame, columns: Sequence[str]) -> list[RuleConfig]:
    def round_bound(bound: float, rounding: str) -> float:
        return float(Context(_SIGNIFICANT_DIGITS, rounding).create_decimal(str(bound)))

    tail_quantiles = [TOLERANCE / 4, 1 - TOLERANCE / 4]
    bounds_df = df.select(
        [percentile_approx(col(c).cast("double"), tail_quantiles) for c in columns]
    )
    return [
        {
            "name": f"{name}_range",
            "kind": "in_range",
            "column": name,
            "low": round_bound(bounds[0], ROUND_FLOOR),
            "high": round_bound(bounds[1], ROUND_CEILING),
        }
        for name, bounds in zip(columns, bounds_df.first())
        if bounds
    ]


@query
def rule_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest new required-field, allowlist and range rules based on historical runs."""
    schedules = Tables(spark, folder).schedules()
    suggestions_by_line = map_concurrently(
        spark, lambda line: suggest_rules(schedules[line], line), LINES
    )
    return union_across_lines(suggestions_by_line.get)
