"""Fleet summaries by member and vehicle class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    regexp_substr,
    when,
    year,
)

from schedule_audit.catalog import query
from schedule_audit.functions.numbers import total
from schedule_audit.layouts import MEMBER_KEY
from schedule_audit.operators.ranking import is_median_bin
from schedule_audit.rules.checks import build_phrase_regex
from schedule_audit.rules.vehicles import CLASS_CODES, PLAUSIBLE_MODEL_YEAR
from schedule_audit.sources.tables import Tables

_FLEET_KEYS = (*MEMBER_KEY, "vehicle_class")


def extract_class_code(column: str) -> Column:
    """Extract the leftmost class code from a string column, or null if there is no match."""
    return regexp_substr(column, lit(build_phrase_regex(CLASS_CODES)))


def build_fleet_profiles(vehicles: DataFrame) -> DataFrame:
    """Aggregate vehicle count, price, class conflicts and median age by run, member and class.

    A class conflict is a vehicle whose description names a different class. Plausible ages have
    low cardinality, so the median is computed from a histogram, which scales to any fleet size.
    """
    age = when(~PLAUSIBLE_MODEL_YEAR.failure(), year("as_of") - col("model_year"))
    histogram = (
        vehicles.withColumns(
            {"vehicle_class": extract_class_code("vehicle_type"), "age": age}
        )
        .groupBy(*_FLEET_KEYS, "age")
        .agg(
            count("*").alias("vehicles"),
            count("age").alias("aged"),
            F.sum("purchase_price").alias("price"),
            count_if(extract_class_code("description") != col("vehicle_class")).alias(
                "conflicts"
            ),
        )
    )
    return (
        histogram.withColumn("is_middle", is_median_bin(_FLEET_KEYS, "age", "aged"))
        .groupBy(*_FLEET_KEYS)
        .agg(
            F.sum("vehicles").alias("vehicles"),
            total("price").alias("total_purchase_price"),
            F.sum("conflicts").alias("class_conflicts"),
            avg(when(col("is_middle"), col("age"))).alias("median_age"),
        )
    )


@query
def fleet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the size, age and purchase price of each member's fleet by vehicle class."""
    return build_fleet_profiles(Tables(spark, folder).vehicles())
