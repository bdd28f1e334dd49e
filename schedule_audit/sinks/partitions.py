"""Overwrite selected partitions of a table, leaving the others unchanged."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, col, count_if

from schedule_audit.cluster import map_concurrently


def replace_partitions[Value: (date, str)](
    rows: DataFrame,
    path: str,
    column: str,
    values: Sequence[Value],
    file_format: str = "parquet",
    **options: str | bool,
) -> dict[Value, int]:
    """Overwrite `<path>/<column>=<value>` for each value and return the row count per partition.

    All partitions are written in one pass. Spark stages them and commits only after every task
    has succeeded, so a failed write preserves the existing data. Dynamic partition overwrite
    skips values with no rows, so those partitions are then overwritten with a schema-only file.
    """
    if not values:
        return {}
    partition_col = col(column)
    observation = Observation()
    observed_df = rows.filter(partition_col.isin(*values)).observe(
        observation,
        array(*(count_if(partition_col == value) for value in values)).alias("rows"),
    )
    writer = observed_df.write.partitionBy(column).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.save(path, file_format, "overwrite", **options)
    row_counts = dict(zip(values, observation.get["rows"]))

    def write_empty_partition(value: Value) -> None:
        empty_df = rows.drop(column).limit(0)
        empty_df.write.save(
            f"{path}/{column}={value}", file_format, "overwrite", **options
        )

    map_concurrently(
        rows.sparkSession,
        write_empty_partition,
        [v for v in values if not row_counts[v]],
    )
    return row_counts
