"""Detect malformed VINs and vehicles that are insured twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    length,
    lit,
    when,
)

from schedule_audit.catalog import query
from schedule_audit.functions.text import ascii_upper
from schedule_audit.functions.vin import VIN_LENGTH, vin_status
from schedule_audit.operators.joins import lookup_join, with_accurate_size
from schedule_audit.sources.tables import Tables


def check_vins(vehicles: DataFrame) -> DataFrame:
    """Return each row's VIN, its `status`, and the number of rows and members listing it in the run.

    Counts are reported only for full-length VINs, since other values may be placeholders.
    """
    vins_df = vehicles.select(
        "row_id", "as_of", "member_id", ascii_upper("vin").alias("vin")
    )
    is_full_length = length("vin") == VIN_LENGTH
    duplicate_vins = (
        vins_df.groupBy("as_of", "vin")
        .agg(count("*").alias("listings"), count_distinct("member_id").alias("members"))
        .filter("listings > 1")
    )
    default_member_count = isnotnull("member_id").cast("bigint")
    return lookup_join(
        vins_df, with_accurate_size(duplicate_vins), ["as_of", "vin"]
    ).select(
        "row_id",
        "as_of",
        "vin",
        vin_status(col("vin")).alias("status"),
        when(is_full_length, coalesce("listings", lit(1))).alias("listings"),
        when(is_full_length, coalesce("members", default_member_count)).alias(
            "members"
        ),
    )


@query
def vin_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each VIN's length, characters and check digit, and count duplicate listings."""
    return check_vins(Tables(spark, folder).vehicles())
