"""Duplicate detection and deduplication by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, sha2, struct, to_json, unhex

from schedule_audit.cluster import materialize
from schedule_audit.operators.joins import lookup_join, sparse_join
from schedule_audit.operators.ranking import with_row_number
from schedule_audit.operators.reshape import select_columns


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `columns`, treating nulls as equal."""
    return select_columns(df, columns).distinct()


def record_digest(columns: Sequence[str]) -> Column:
    """Return a SHA-256 digest of `columns` for compact, null-safe row comparison."""
    return unhex(sha2(to_json(struct(*columns)), 256))


def to_sort_key(order_by: Sequence[str]) -> Column:
    """Combine the `order_by` columns into one sort key.

    A single column is not wrapped in a struct, which makes it much cheaper to aggregate.
    """
    return col(order_by[0]) if len(order_by) == 1 else struct(*order_by)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], aggregate: Column
) -> DataFrame:
    """Return each key that occurs more than once, with `aggregate` computed over its rows."""
    key_counts = df.groupBy(*keys).agg(aggregate, count("*").alias("_rows"))
    return key_counts.filter("_rows > 1").drop("_rows")


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by `order_by`, which must have no ties. Null keys compare equal.

    Intended for wide rows with few duplicates: it looks up only duplicate keys and avoids a sort.
    """
    return _deduplicate(df, keys, to_sort_key(order_by), F.min)


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key. See `deduplicate_keep_first` for details."""
    return _deduplicate(df, keys, to_sort_key(order_by), F.max)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    duplicate_keys = find_duplicate_keys(df, keys, agg_fn(sort_key).alias("_chosen"))
    flagged = sparse_join(df, duplicate_keys, keys, match_nulls=True)
    return flagged.filter(isnull("_chosen") | (col("_chosen") == sort_key)).drop(
        "_chosen"
    )


def number_occurrences(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `occurrence`, the 1-based row number within each key."""
    return with_row_number(df, keys, order_by, "occurrence")


def find_duplicate_rows(
    df: DataFrame,
    keys: Sequence[str],
    row_id_col: str,
    compare_cols: Sequence[str],
    extra_cols: Sequence[str],
) -> DataFrame:
    """Return every row after the first per key, compared with the first. Null keys compare equal.

    The output has `row_id_col`, `keys` and `extra_cols`, plus `occurrence`, `first_row_id` and
    `same_record`, which is true if the two rows match on all `compare_cols`. These are compared by
    digest to avoid shuffling full records.
    """
    duplicates = sparse_join(
        df.select(
            row_id_col, *keys, *extra_cols, record_digest(compare_cols).alias("_digest")
        ),
        find_duplicate_keys(df, keys, F.min(row_id_col).alias("first_row_id")),
        keys,
        "inner",
        match_nulls=True,
    )
    numbered = number_occurrences(
        materialize(duplicates), ["first_row_id"], [row_id_col]
    )
    is_first = col(row_id_col) == col("first_row_id")
    first_digests = numbered.filter(is_first).selectExpr(
        "first_row_id", "_digest AS _first_digest"
    )
    return (
        lookup_join(numbered.filter(~is_first), first_digests, ["first_row_id"])
        .withColumn("same_record", col("_digest") == col("_first_digest"))
        .drop("_digest", "_first_digest")
    )
