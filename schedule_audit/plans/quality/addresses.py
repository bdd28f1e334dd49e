"""Suggest corrections for invalid addresses by plurality vote among rows that pass the same rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from schedule_audit.catalog import query
from schedule_audit.cluster import materialize
from schedule_audit.layouts import SITE_KEY
from schedule_audit.operators.joins import lookup_join, sparse_join
from schedule_audit.rules.buildings import ADDRESS_RULES
from schedule_audit.rules.checks import Rule
from schedule_audit.sources.tables import Tables


def suggest_repairs(
    buildings: DataFrame, rules: Sequence[Rule] = ADDRESS_RULES
) -> DataFrame:
    """Return a `suggested_value` and its `source` for each failure of the single-column `rules`.

    Values are imputed from `donors`: passing rows from the same `site` and run or, as a fallback,
    from the same asset in the latest earlier run that has any (`history`). The most frequent value
    is chosen, with ties broken by the smallest value, and `votes` is its frequency. Donors are
    aggregated before the join to the failures, which avoids a many-to-many join on large sites.
    """

    def build_rule_result(rule: Rule) -> Column:
        (column_name,) = rule.check.columns
        return struct(
            lit(rule.number).alias("rule_no"),
            lit(column_name).alias("column_name"),
            col(column_name).alias("value"),
            rule.check.failure().eqNullSafe(True).alias("fails"),
        )

    results = buildings.select(
        "row_id", *SITE_KEY, "asset_id", inline(array(*map(build_rule_result, rules)))
    )
    failures = materialize(results.filter("fails"))
    donors = results.filter("NOT fails")
    site_keys = [*SITE_KEY, "rule_no"]
    asset_keys = ["asset_id", "rule_no"]
    site_modes = _select_by_vote(
        donors.filter("member_id <> '' AND site_id <> ''"), failures, site_keys
    )
    # The collected list is bounded: an asset has at most one entry per run.
    asset_history = (
        _select_by_vote(donors, failures, asset_keys, "as_of")
        .groupBy(*asset_keys)
        .agg(collect_list(struct("as_of", "winner")).alias("runs"))
    )
    prior_mode = array_max(F.filter("runs", lambda run: run["as_of"] < col("as_of")))[
        "winner"
    ]
    source = when(isnotnull("winner"), "site").when(prior_mode.isNotNull(), "history")
    return (
        lookup_join(
            lookup_join(failures, site_modes, site_keys), asset_history, asset_keys
        )
        .withColumns(
            {
                "source": source.otherwise("none"),
                "winner": coalesce("winner", prior_mode),
            }
        )
        .selectExpr(
            "row_id",
            "rule_no",
            "as_of",
            "column_name",
            "value AS bad_value",
            "source",
            "winner.value AS suggested_value",
            "zeroifnull(winner.donors) AS donors",
            "zeroifnull(winner.votes) AS votes",
        )
    )


def _select_by_vote(
    donors: DataFrame, failures: DataFrame, keys: Sequence[str], *extra_keys: str
) -> DataFrame:
    """Return the most frequent donor value and its counts as `winner`, for keys that have a failure."""
    matched_donors = sparse_join(
        donors, failures.select(*keys).distinct(), keys, "inner"
    )
    winner = struct(
        F.min(struct(-col("count"), "value"))["value"].alias("value"),
        F.sum("count").alias("donors"),
        F.max("count").alias("votes"),
    )
    value_counts = matched_donors.groupBy(*keys, *extra_keys, "value").count()
    return value_counts.groupBy(*keys, *extra_keys).agg(winner.alias("winner"))


@query
def address_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a correction for each invalid street, city, state or ZIP code from site or asset history."""
    return suggest_repairs(Tables(spark, folder).buildings())
