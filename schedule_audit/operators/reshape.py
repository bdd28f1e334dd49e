"""Operators that select, rename, reorder and combine columns and tables.

Spark silently ignores a missing column in a drop or rename. Feeds are read by position, so that
would shift every later column unnoticed. These operators raise an error instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, date_format, explode, lit, when


def require_columns(rows: DataFrame, columns: Iterable[str]) -> None:
    """Raise `ValueError` unless `rows` has all of `columns`."""
    missing = sorted(set(columns) - set(rows.columns))
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def select_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly `columns`, in that order. Names may contain spaces and dots."""
    require_columns(rows, columns)
    return rows.selectExpr(*("`" + name.replace("`", "``") + "`" for name in columns))


def drop_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop `columns`, all of which must exist."""
    require_columns(rows, columns)
    return rows.drop(*columns)


def rename_columns(rows: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns using a `mapping` of old to new names, preserving column order."""
    require_columns(rows, mapping)
    return rows.toDF(*(mapping.get(name, name) for name in rows.columns))


def add_constants(rows: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Append a literal column for each entry in `values`."""
    return rows.withColumns({name: lit(value) for name, value in values.items()})


def place_column(rows: DataFrame, name: str, position: int) -> DataFrame:
    """Move a column to the 0-based index `position`."""
    other_columns = [column for column in rows.columns if column != name]
    if not 0 <= position <= len(other_columns):
        raise ValueError(f"no position {position} among {len(rows.columns)} columns")
    return select_columns(
        rows, [*other_columns[:position], name, *other_columns[position:]]
    )


def stamp_as_of(rows: DataFrame, as_of: Column | str = "as_of") -> DataFrame:
    """Prepend `asof_date`, the run date formatted as a string such as `01/31/2024`."""
    return rows.select(date_format(as_of, "MM/dd/yyyy").alias("asof_date"), "*")


def pack_columns_into_array(
    rows: DataFrame, columns: Sequence[str], name: str
) -> DataFrame:
    """Replace `columns` with one array column at the position of the first, preserving nulls."""
    first, *rest = columns
    return (
        rows.withColumn(first, array(*columns))
        .withColumnRenamed(first, name)
        .drop(*rest)
    )


def where_computed(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without triggering predicate pushdown.

    Spark pushes a plain filter below the projection, then evaluates a column once per reference in
    the condition and again for the output. A generator is not pushed down, which avoids this.
    """
    return rows.withColumn("_kept", explode(when(condition, lit([True])))).drop("_kept")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(name: str, dfs_by_label: Mapping[Any, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column `name` that holds the label of each input."""
    return union_all(
        df.select(lit(label).alias(name), "*") for label, df in dfs_by_label.items()
    )
