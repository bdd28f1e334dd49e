"""Insured value by wind territory.

Unlike the feed, these reports count every building exactly once, so they reconcile with the
audited totals even if the territory lookup has duplicate or missing keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, desc, grouping, when

from schedule_audit.catalog import query
from schedule_audit.cluster import materialize
from schedule_audit.functions.numbers import total
from schedule_audit.layouts import AREA_COLUMNS, MEMBER_KEY, VALUE_COLUMNS
from schedule_audit.operators.joins import lookup_join
from schedule_audit.operators.ranking import top_k_per_group
from schedule_audit.plans.reconciliation.lookup import deduplicate_territory_lookup
from schedule_audit.sources.tables import Tables

TOP_SITE_COUNT = 10


def with_first_territory(df: DataFrame, territory: DataFrame) -> DataFrame:
    """Add `wind_territory` and `county` from the member's first lookup row, or nulls if unmatched."""
    return lookup_join(df, deduplicate_territory_lookup(territory), ["member_id"])


def build_territory_rollup(buildings: DataFrame, territory: DataFrame) -> DataFrame:
    """Roll up totals to county, territory and run `level`, each with its share of the run's value.

    Each member belongs to one county, so pre-aggregating by member makes member counts additive.
    """
    member_totals = buildings.groupBy(*MEMBER_KEY).agg(
        count("*").alias("buildings"),
        total(*VALUE_COLUMNS).alias("insurable_value"),
        total(*AREA_COLUMNS).alias("sq_ft"),
    )
    level = (
        when(grouping("wind_territory") == 1, "run")
        .when(grouping("county") == 1, "territory")
        .otherwise("county")
    )
    rollup_keys = ["as_of", "wind_territory", "county"]
    totals = materialize(
        with_first_territory(member_totals, territory)
        .groupingSets([rollup_keys, rollup_keys[:2], rollup_keys[:1]], *rollup_keys)
        .agg(
            level.alias("level"),
            F.sum("buildings").alias("buildings"),
            count("member_id").alias("members"),
            total("insurable_value").alias("insurable_value"),
            total("sq_ft").alias("sq_ft"),
        )
    )
    # One row per run, so this is always small enough to broadcast.
    run_totals = totals.filter("level = 'run'").selectExpr(
        "as_of", "insurable_value AS run_value"
    )
    return totals.join(broadcast(run_totals), "as_of").selectExpr(
        "as_of",
        "level",
        "wind_territory",
        "county",
        "buildings",
        "members",
        "insurable_value",
        "sq_ft",
        "try_divide(double(insurable_value), double(run_value)) AS value_share",
    )


def get_top_sites(
    buildings: DataFrame, territory: DataFrame, k: int = TOP_SITE_COUNT
) -> DataFrame:
    """Return the top `k` sites by insurable value for each run and wind territory."""
    site_totals = (
        buildings.filter("member_id <> '' AND site_id <> ''")
        .groupBy(*MEMBER_KEY, "site_id")
        .agg(
            count("*").alias("buildings"),
            total(*VALUE_COLUMNS).alias("insurable_value"),
        )
    )
    group_keys = ["as_of", "wind_territory"]
    order_by = [desc("insurable_value"), "member_id", "site_id"]
    ranked = top_k_per_group(
        with_first_territory(site_totals, territory),
        group_keys,
        order_by,
        k,
        "site_rank",
    )
    return ranked.select(*group_keys, "site_rank", *site_totals.drop("as_of").columns)


@query
def wind_exposure_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return insurable value and floor area by county and wind territory, with subtotals."""
    tables = Tables(spark, folder)
    return build_territory_rollup(tables.buildings(), tables.territory())


@query
def top_sites_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most valuable sites in each wind territory and run."""
    tables = Tables(spark, folder)
    return get_top_sites(tables.buildings(), tables.territory())
