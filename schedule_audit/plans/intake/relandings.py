"""Diffs of redelivered exports. The latest landing supersedes earlier ones, even if it is worse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, max_by, min_by, struct

from schedule_audit.catalog import query
from schedule_audit.lines import EXPORT_NAMES, Line, union_across_lines
from schedule_audit.operators.duplicates import record_digest, find_duplicate_keys
from schedule_audit.operators.joins import lookup_join, with_accurate_size, sparse_join
from schedule_audit.sources.exports import FILE, LANDING_ORDER, export_rows
from schedule_audit.sources.tables import Tables

_DIFF_COUNT_EXPRS = {
    "kept_rows": "least(before, after)",
    "lost_rows": "greatest(before - after, 0)",
    "gained_rows": "greatest(after - before, 0)",
}


def compare_landings(files: DataFrame) -> DataFrame:
    """Count records kept, lost and gained between each redelivered export's first and last landing.

    A modified record counts as one lost and one gained. Only those two landings are parsed.
    """
    exports = files.filter(col("file_name").isin(EXPORT_NAMES))
    sort_key = struct(*LANDING_ORDER)
    first_last_ids = array(
        min_by("file_id", sort_key), max_by("file_id", sort_key)
    ).alias("ends")
    landing_pairs = find_duplicate_keys(exports, FILE, first_last_ids)
    files_to_compare = with_accurate_size(
        landing_pairs.select("ends", explode("ends").alias("file_id"))
    )
    documents = sparse_join(exports, files_to_compare, ["file_id"], "inner")

    def compute_digests(line: Line) -> DataFrame:
        digest = record_digest(line.layout.names).alias("digest")
        return export_rows(documents, line).select("file_id", digest)

    diff_counts = (
        lookup_join(union_across_lines(compute_digests), files_to_compare, ["file_id"])
        .groupBy("ends", "digest")
        .agg(
            F.expr("count_if(file_id = ends[0]) AS before"),
            F.expr("count_if(file_id = ends[1]) AS after"),
        )
        .groupBy("ends")
        .agg(
            *(
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in _DIFF_COUNT_EXPRS.items()
            )
        )
    )
    return (
        landing_pairs.join(diff_counts, "ends", "left")
        .fillna(0, list(_DIFF_COUNT_EXPRS))
        .selectExpr(
            *FILE, "ends[0] AS first_file_id", "ends[1] AS file_id", *_DIFF_COUNT_EXPRS
        )
    )


@query
def relanded_export_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows each redelivered export kept, lost and gained, to tell fixes from regressions."""
    return compare_landings(Tables(spark, folder).export_files())
