"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    equal_null,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from schedule_audit.cluster import (
    get_broadcast_threshold,
    can_broadcast,
    get_shuffle_partitions,
    materialize,
)
from schedule_audit.operators.bloom import bloom_might_contain

# Target number of rows from each side in one tile (a pair of salt buckets) of a skewed key.
ROWS_PER_TILE = 512


def with_accurate_size(lookup: DataFrame) -> DataFrame:
    """Give Spark accurate size statistics for a lookup derived from a large table.

    Spark estimates such a lookup (a few duplicate ids, for example) to be as large as its source,
    and has already shuffled the other side by the time runtime statistics arrive. Materializing it
    eagerly lets Spark broadcast it up to `spark.sql.autoBroadcastJoinThreshold` and shuffle it
    above that.
    """
    skip_materialize = get_broadcast_threshold(
        lookup.sparkSession
    ) < 0 or can_broadcast(lookup)
    return lookup if skip_materialize else materialize(lookup)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner"] = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join the non-key columns of `lookup` onto `rows`. Key types must match on both sides.

    Spark broadcasts the lookup if it is small enough. Otherwise both sides are shuffled, and
    adaptive query execution (AQE) splits skewed partitions across tasks. AQE does this only if
    each side comes directly from a shuffle and no later step reuses the partitioning, which rules
    out the common join against an aggregate on the same keys. Adding a hash of the keys to the join
    condition forces dedicated shuffles and also provides a cheap leading sort key.
    """
    if not match_nulls:
        lookup = lookup.dropna(subset=list(keys))
    # With `=` in an inner join, Spark would infer null filters that evaluate each key twice.
    equal = equal_null if match_nulls or how == "inner" else operator.eq
    key_hash = xxhash64(*keys)
    key_aliases = {key: f"_lookup_{key}" for key in ("_hash", *keys)}
    condition = [equal(col(key), col(alias)) for key, alias in key_aliases.items()]
    return (
        rows.withColumn("_hash", key_hash)
        .join(
            lookup.withColumn("_hash", key_hash).withColumnsRenamed(key_aliases),
            condition,
            how,
        )
        .drop("_hash", *key_aliases.values())
    )


def sparse_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner"] = "left",
    *,
    match_nulls: bool = False,
    sift_by: Sequence[str] | None = None,
) -> DataFrame:
    """Run a `lookup_join` optimized for wide `rows` with few matches in `lookup`.

    A lookup that may be too large to broadcast is materialized eagerly. If it is still too large, a
    Bloom filter on its keys selects the candidate rows, and only those are shuffled. A left join
    reads the remaining rows in a second scan. `sift_by` restricts the Bloom filter to a subset of
    the keys, to skip those that are expensive to compute.
    """
    has_keys = lit(True) if match_nulls else reduce(operator.and_, map(isnotnull, keys))
    if not can_broadcast(lookup):
        lookup = materialize(lookup.filter(has_keys))
    if can_broadcast(lookup):
        return lookup_join(rows, lookup, keys, how, match_nulls=match_nulls)
    is_candidate = has_keys & bloom_might_contain(lookup, sift_by or keys)
    joined = lookup_join(
        rows.filter(is_candidate), lookup, keys, how, match_nulls=match_nulls
    )
    if how == "inner":
        return joined
    return joined.unionByName(rows.filter(~is_candidate), allowMissingColumns=True)


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Run a salted many-to-many inner join. Each side is scanned twice.

    AQE detects skew from a join's input size, so it would leave a hot key's much larger output to
    one task. Instead, each side of a key is salted into a number of buckets proportional to its row
    count, and each pair of buckets is joined separately. Rows of unskewed keys are not replicated.
    """
    left_keys = left.select(*keys, lit(True).alias("_is_left"))
    right_keys = right.select(*keys, lit(False).alias("_is_left"))
    skewed_keys = materialize(
        left_keys.union(right_keys)
        .groupBy(*keys)
        .agg(
            ceil(count_if("_is_left") / rows_per_tile).alias("_left_parts"),
            ceil(count_if(~col("_is_left")) / rows_per_tile).alias("_right_parts"),
        )
        .filter("_left_parts * _right_parts > 1")
    )
    salted_keys = [*keys, "_left", "_right"]

    def add_salt(rows: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salt = pmod(xxhash64(*rows.columns), expr(f"coalesce({salt_col}_parts, 1)"))
        return (
            lookup_join(rows, skewed_keys, keys)
            .withColumn(salt_col, salt)
            .withColumn(
                other_salt_col,
                expr(f"explode(sequence(0, coalesce({other_salt_col}_parts, 1) - 1))"),
            )
            .drop("_left_parts", "_right_parts")
            .repartition(get_shuffle_partitions(rows.sparkSession), *salted_keys)
        )

    salted_right = add_salt(right, "_right", "_left").hint("merge")
    return (
        add_salt(left, "_left", "_right")
        .join(salted_right, salted_keys)
        .drop("_left", "_right")
    )


def flag_matches(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add the boolean column `name`, true if the row's keys exist in `others`. Nulls never match."""
    other_keys = others.select(*keys).distinct().withColumn(name, lit(True))
    return lookup_join(rows, other_keys, keys).withColumn(name, isnotnull(name))


def find_unmatched_rows(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in `others`, including rows with a null key.

    This avoids an anti join, which Spark would push below the projection that cleans the keys,
    re-evaluating that cleaning for every comparison in the join's sort.
    """
    return (
        flag_matches(rows, others, keys, "_matched")
        .filter("NOT _matched")
        .drop("_matched")
    )
