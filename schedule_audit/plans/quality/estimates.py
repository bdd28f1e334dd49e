"""Approximate distinct counts and quantiles. Only fixed-size sketches are shuffled."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
    xxhash64,
)

from schedule_audit.catalog import query
from schedule_audit.cluster import new_scratch_path
from schedule_audit.layouts import AMOUNT_TYPE
from schedule_audit.lines import union_across_lines
from schedule_audit.sinks.dated import DatePartitionedTable
from schedule_audit.sources.tables import Tables

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# These sizes give a 0.7% standard error on counts and a rank error within 0.1% of the group size.
_HLL_LG_CONFIG_K = 14
_KLL_SIZE = 4096


class AssetSketchStore:
    """Persists a HyperLogLog sketch of each run's ids so that older runs need not be rescanned."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.sketches = DatePartitionedTable(spark, path)

    def add(self, ids_df: DataFrame, runs: Sequence[date]) -> None:
        """Build sketches from `line`, `as_of` and `id`, overwriting the partitions for `runs`."""
        # Hash the ids first, because the sketch ignores empty strings.
        id_hash = when(isnotnull("id"), xxhash64("id"))
        run_sketches = ids_df.groupBy("line", "as_of").agg(
            count("id").alias("id_rows"),
            hll_sketch_agg(id_hash, _HLL_LG_CONFIG_K).alias("sketch"),
        )
        self.sketches.replace(run_sketches, runs)

    def estimates(self) -> DataFrame:
        """Return the estimated per-run and cumulative distinct id counts for each line."""
        cumulative_sketch = hll_union_agg("sketch").over(
            Window.partitionBy("line").orderBy("as_of")
        )
        return self.sketches.read(
            "line string, as_of date, id_rows bigint, sketch binary"
        ).select(
            "line",
            "as_of",
            "id_rows",
            hll_sketch_estimate("sketch").alias("run_assets"),
            hll_sketch_estimate(cumulative_sketch).alias("assets_to_date"),
        )


def estimate_amount_quantiles(
    df: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Return the count, min, max and approximate `QUANTILES` of each group's positive amounts.

    Amounts are sketched as integer cents, so every estimate is an actual input value, with no
    precision loss on large amounts.
    """
    cents = (col(amount_col) * 100).cast("bigint")
    ranks = lit(list(QUANTILES.values()))
    group_stats = (
        df.filter(col(amount_col) > 0)
        .groupBy(*keys)
        .agg(
            count("*").alias("valued_rows"),
            F.min(amount_col).alias("min_value"),
            kll_sketch_agg_bigint(cents, _KLL_SIZE).alias("sketch"),
            F.max(amount_col).alias("max_value"),
        )
        .withColumn("cents", kll_sketch_get_quantile_bigint("sketch", ranks))
    )
    quantile_cols = (
        (col("cents")[i].cast("decimal(20,0)") / 100).cast(AMOUNT_TYPE).alias(name)
        for i, name in enumerate(QUANTILES)
    )
    return group_stats.select(
        *keys, "valued_rows", "min_value", *quantile_cols, "max_value"
    )


@query
def approx_distinct_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct assets in each run and cumulatively through that run."""
    tables = Tables(spark, folder)
    ids_df = union_across_lines(
        lambda line: tables.archived_rows(line).select(
            "as_of", col(line.id_column).alias("id")
        )
    )
    sketch_store = AssetSketchStore(spark, new_scratch_path(spark, "asset-sketches"))
    sketch_store.add(ids_df, tables.archived_runs())
    return sketch_store.estimates()


@query
def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate building value quantiles by run and occupancy, to help set plausibility limits."""
    buildings = Tables(spark, folder).buildings()
    return estimate_amount_quantiles(
        buildings, ["as_of", "occupancy"], "building_value"
    )
