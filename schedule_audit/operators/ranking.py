"""Skew-safe ranking and medians within groups.

A window partitioned by a key sorts each group in a single task. With a skewed key such as a run, a
large member or a placeholder id, that task would process a large share of the table. These
operators never send a whole group to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    percentile_approx,
    spark_partition_id,
    when,
    zeroifnull,
)

from schedule_audit.cluster import materialize
from schedule_audit.operators.joins import lookup_join, with_accurate_size

SortOrder = Sequence[Column | str]

_SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 3 / _SKETCH_ACCURACY


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int, output_col: str
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in `output_col`.

    For `k` below 1000, Spark applies the row number limit both before and after the shuffle, so
    each input partition sends at most `k` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= k)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, keys, order_by, 1, "_position").drop("_position")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group as `output_col`. `order_by` must have no ties."""
    return _number_partitioned_rows(
        _range_partition(df, keys, order_by), keys, order_by, output_col
    ).drop("_slice")


def with_rank(
    df: DataFrame, keys: Sequence[str], score_col: str, row_key: str, output_col: str
) -> DataFrame:
    """Rank each group's rows by descending `score_col`; equal scores share a rank.

    `row_key` uniquely identifies rows within a group, so that large ties also spread across tasks.
    """
    order_by = [desc(score_col), row_key]
    numbered_in_group = _number_partitioned_rows(
        _range_partition(df, keys, order_by), keys, order_by, "_in_group"
    )
    numbered_in_tie = _number_partitioned_rows(
        numbered_in_group, [*keys, score_col], order_by, "_in_tie"
    )
    rank = col("_in_group") - col("_in_tie") + 1
    return numbered_in_tie.withColumn(output_col, rank).drop(
        "_slice", "_in_group", "_in_tie"
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Split the table into range partitions of similar size, regardless of group boundaries."""
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    # Range boundaries vary between evaluations, so materialize to keep the partition ids stable.
    return materialize(partitioned)


def _number_partitioned_rows(
    partitioned: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Number a group's rows within each partition, offset by its row count in earlier partitions."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .count()
        .select(*keys, "_slice", F.sum("count").over(preceding_window).alias("_offset"))
        .filter("_offset > 0")
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    )
    # Only groups spanning a partition boundary have an offset: at most one row per partition.
    return (
        lookup_join(
            partitioned, broadcast(offsets), [*keys, "_slice"], match_nulls=True
        )
        .withColumn(output_col, zeroifnull("_offset") + local_row_number)
        .drop("_offset")
    )


def compute_group_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the `size` and exact `median` of each group, over its non-null, finite doubles.

    A quantile sketch first bounds the median. Values outside the bounds only need to be counted,
    which leaves less than 0.1% of a group's values to shuffle and sort.
    """
    values = df.select(*keys, value_col).dropna(subset=[value_col])
    quantiles = [0.5 - _BRACKET_MARGIN, 0.5 + _BRACKET_MARGIN]
    median_bounds = values.groupBy(*keys).agg(
        percentile_approx(value_col, quantiles, _SKETCH_ACCURACY).alias("_bracket")
    )
    clipped = (
        when(col(value_col) < col("_bracket")[0], float("-inf"))
        .when(col(value_col) > col("_bracket")[1], float("inf"))
        .otherwise(col(value_col))
    )
    histogram = (
        lookup_join(values, with_accurate_size(median_bounds), keys, match_nulls=True)
        .groupBy(*keys, clipped.alias(value_col))
        .count()
    )
    return (
        histogram.withColumn("_is_middle", is_median_bin(keys, value_col, "count"))
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("size"),
            avg(when(col("_is_middle"), col(value_col))).alias("median"),
        )
    )


def is_median_bin(keys: Sequence[str], value_col: str, count_col: str) -> Column:
    """Flag each group's one or two median bins in a histogram with one row per group and value."""
    window = Window.partitionBy(*keys)
    total = F.sum(count_col).over(window)
    running_total = F.sum(count_col).over(window.orderBy(value_col))
    return total.between(2 * (running_total - col(count_col)), 2 * running_total)
