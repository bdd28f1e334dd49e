"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tests.records import TABLE_SCHEMAS

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def read_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(statement))


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df` as sorted tuples with nulls first, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def assert_same_rows(
    actual: DataFrame, expected: pa.Table | DataFrame | Iterable[dict]
) -> None:
    """Assert that the rows are equal as multisets.

    If `expected` is an Arrow table or DataFrame, column names, order and types must also match.
    """
    actual_table = actual.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    if isinstance(expected, pa.Table):
        assert _get_column_types(actual_table) == _get_column_types(expected)
        expected = expected.to_pylist()
    actual_rows = _to_multiset(actual_table.to_pylist())
    expected_rows = _to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {extra[:2]}; {len(missing)} lacking, such as "
        f"{missing[:2]}"
    )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration within a `with` block."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute `df` and count the shuffle records written by exchanges that include `column`."""

    def count_records(node: JavaObject) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_records(node.plan())
        child_total = sum(
            count_records(node.children().apply(i))
            for i in range(node.children().size())
        )
        if name == "Exchange" and column in node.schema().fieldNames():
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    df.collect()
    return count_records(df._jdf.queryExecution().executedPlan())


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _to_multiset(rows: Iterable[dict]) -> Counter:
    return Counter(
        tuple((name, _normalize_value(row[name])) for name in sorted(row))
        for row in rows
    )


def _normalize_value(value: object) -> object:
    match value:
        case float():
            return float(f"{value:.12g}")
        case list():
            return tuple(value)
        case datetime() if value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
    return value
