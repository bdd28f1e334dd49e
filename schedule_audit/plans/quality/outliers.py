"""Detect outliers within peer groups, such as values entered with the wrong order of magnitude."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from schedule_audit.catalog import query
from schedule_audit.functions.numbers import unit_cost
from schedule_audit.operators.joins import lookup_join, with_accurate_size
from schedule_audit.operators.ranking import compute_group_medians
from schedule_audit.sources.tables import Tables

OUTLIER_FACTOR = 3

_PEER_GROUP_KEYS = ("as_of", "occupancy")


def find_cost_outliers(
    buildings: DataFrame, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Return buildings whose unit cost is more than `factor` times above or below the peer median.

    Peers are buildings with the same run and occupancy.
    """
    costs = buildings.select(
        "row_id", *_PEER_GROUP_KEYS, unit_cost().alias("unit_cost")
    ).dropna(subset=["unit_cost"])
    medians = compute_group_medians(costs, _PEER_GROUP_KEYS, "unit_cost")
    cost, median = col("unit_cost"), col("median")
    direction = when(cost > median * factor, "high").when(cost < median / factor, "low")
    return (
        lookup_join(
            costs, with_accurate_size(medians), _PEER_GROUP_KEYS, match_nulls=True
        )
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
        .selectExpr(
            *costs.columns, "median AS peer_median", "size AS peers", "direction"
        )
    )


@query
def unit_cost_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find buildings whose value per square foot is an outlier for their occupancy."""
    return find_cost_outliers(Tables(spark, folder).buildings())
