"""Measure the effect of the territory lookup join on the building feed.

The feed is inner-joined to the lookup after the totals are checked. Buildings are dropped if their
member is missing from the lookup, and duplicated if their member has multiple lookup rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    struct,
    when,
)

from schedule_audit.catalog import query
from schedule_audit.functions.numbers import total
from schedule_audit.layouts import MEMBER_KEY, VALUE_COLUMNS
from schedule_audit.operators.ranking import first_row_per_group
from schedule_audit.sources.tables import Tables


def deduplicate_territory_lookup(territory: DataFrame) -> DataFrame:
    """Keep each member's first row by wind territory and county, for jobs that need a unique key."""
    order_by = [asc_nulls_last("wind_territory"), asc_nulls_last("county")]
    return first_row_per_group(territory, ["member_id"], order_by)


def build_value_bridge(buildings: DataFrame, territory: DataFrame) -> DataFrame:
    """Reconcile row counts and values per run: audited - dropped + extra = published."""
    match_count = col("lookup_rows")
    multipliers = {
        "audited": lit(1),
        "dropped": (match_count == 0).cast("int"),
        "extra": greatest(match_count - 1, lit(0)),
        "published": match_count,
    }
    row_count = col("buildings")
    value = col("insurable_value")
    return (
        _members_with_lookup_counts(buildings, territory)
        .groupBy("as_of")
        .agg(
            *(
                F.sum(row_count * factor).alias(f"{step}_rows")
                for step, factor in multipliers.items()
            ),
            *(
                total(value * factor).alias(f"{step}_value")
                for step, factor in multipliers.items()
            ),
        )
    )


def find_lookup_issues(buildings: DataFrame, territory: DataFrame) -> DataFrame:
    """Return members with zero or multiple lookup rows per run, with the buildings and value affected."""
    issue_type = (
        when(col("lookup_rows") == 0, "missing")
        .when(col("variants") == 1, "repeated")
        .otherwise("conflicting")
    )
    return (
        _members_with_lookup_counts(buildings, territory)
        .filter("lookup_rows <> 1")
        .withColumn("fault", issue_type)
        .select(
            *MEMBER_KEY,
            "fault",
            "lookup_rows",
            "variants",
            "buildings",
            "insurable_value",
        )
    )


def _members_with_lookup_counts(
    buildings: DataFrame, territory: DataFrame
) -> DataFrame:
    """Join member totals to lookup counts, pre-aggregating both sides to avoid fan-out and skew."""
    member_totals = buildings.groupBy(*MEMBER_KEY).agg(
        count("*").alias("buildings"), total(*VALUE_COLUMNS).alias("insurable_value")
    )
    lookup_counts = territory.groupBy("member_id").agg(
        count("*").alias("lookup_rows"),
        count_distinct(struct("county", "wind_territory")).alias("variants"),
    )
    return member_totals.join(lookup_counts, "member_id", "left").fillna(
        0, ["lookup_rows", "variants"]
    )


@query
def feed_value_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each run's audited building totals to the published totals."""
    tables = Tables(spark, folder)
    return build_value_bridge(tables.buildings(), tables.territory())


@query
def territory_lookup_faults(spark: SparkSession, folder: str) -> DataFrame:
    """List members whose lookup rows are missing, duplicated or conflicting."""
    tables = Tables(spark, folder)
    return find_lookup_issues(tables.buildings(), tables.territory())
