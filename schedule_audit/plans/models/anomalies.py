"""Anomaly detection for buildings that pass every rule but have unusual field combinations.

Each feature is scored against buildings in the same run with the same context: for example, a cost
of $2,000 per square foot among gymnasiums, or a wood frame among fire-resistive buildings. Its
surprisal, in bits, is log2 of how many times rarer the value is than the mode in that context.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    expr,
    greatest,
    lit,
    posexplode,
    size,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from schedule_audit.catalog import query
from schedule_audit.cluster import materialize
from schedule_audit.functions.numbers import floor_area, unit_cost
from schedule_audit.lines import PROPERTY
from schedule_audit.operators.joins import lookup_join
from schedule_audit.operators.ranking import with_row_number
from schedule_audit.operators.reshape import where_computed
from schedule_audit.operators.validation import with_failed_rules
from schedule_audit.plans.models.examples import log_scale_bucket
from schedule_audit.sources.tables import Tables

# Maps each feature to the context column it is conditioned on.
FEATURE_CONTEXTS = {
    "unit_cost_band": "occupancy",
    "area_band": "occupancy",
    "contents_percent_band": "occupancy",
    "stories": "occupancy",
    "iso_class": "occupancy",
    "elevators": "stories",
    "frame_type": "iso_class",
    "wall_type": "iso_class",
    "roof_material": "iso_class",
}

_ID_COLUMNS = ("row_id", "as_of", "member_id", "asset_id")
_CONTEXT_KEYS = ("as_of", "trait_no", "context")


def score_anomalies(buildings: DataFrame) -> DataFrame:
    """Rank each run's buildings by `anomaly_score`, with the highest-surprisal feature as `reason`.

    The score is the L2 norm of the surprisals, so one extreme feature outweighs several mildly
    unusual ones. Nulls score zero because the validation rules already cover them.
    """
    features = materialize(_extract_features(buildings))
    surprisals = materialize(_compute_surprisal(features))
    scored = features
    for feature_index, (feature, context) in enumerate(FEATURE_CONTEXTS.items()):
        lookup = surprisals.filter(col("trait_no") == feature_index).selectExpr(
            "as_of",
            f"context AS {context}",
            f"value AS {feature}",
            f"bits AS {feature}_bits",
        )
        scored = lookup_join(scored, lookup, ["as_of", context, feature])

    feature_bits = {
        feature: zeroifnull(f"{feature}_bits") for feature in FEATURE_CONTEXTS
    }
    reasons = (
        when(
            feature_bits[feature] == col("most_bits"),
            concat(
                lit(f"{feature} is "), feature, lit(f" where {context} is "), context
            ),
        )
        for feature, context in FEATURE_CONTEXTS.items()
    )
    scores = scored.withColumn("most_bits", greatest(*feature_bits.values())).select(
        *_ID_COLUMNS,
        sqrt(sum(bits * bits for bits in feature_bits.values())).alias("anomaly_score"),
        when(col("most_bits") > 0, coalesce(*reasons)).alias("reason"),
    )
    order_by = [desc("anomaly_score"), "row_id"]
    return with_row_number(materialize(scores), ["as_of"], order_by, "anomaly_rank")


def _extract_features(buildings: DataFrame) -> DataFrame:
    buckets = {
        "unit_cost_band": log_scale_bucket(unit_cost()),
        "area_band": log_scale_bucket(floor_area()),
        "contents_percent_band": log_scale_bucket(
            expr("try_divide(100D * contents_value, building_value)")
        ),
    }
    string_casts = (
        f"string({name}) AS {name}"
        for name in sorted({*FEATURE_CONTEXTS, *FEATURE_CONTEXTS.values()})
    )
    return buildings.withColumns(buckets).selectExpr(*_ID_COLUMNS, *string_casts)


def _compute_surprisal(features: DataFrame) -> DataFrame:
    context_value_pairs = (
        struct(col(context).alias("context"), col(feature).alias("value"))
        for feature, context in FEATURE_CONTEXTS.items()
    )
    counts = (
        features.select(
            "as_of", posexplode(array(*context_value_pairs)).alias("trait_no", "pair")
        )
        .select("as_of", "trait_no", "pair.*")
        .dropna()
        .groupBy(*_CONTEXT_KEYS, "value")
        .count()
    )
    mode_counts = counts.groupBy(*_CONTEXT_KEYS).agg(F.max("count").alias("usual"))
    return lookup_join(counts, mode_counts, _CONTEXT_KEYS).withColumn(
        "bits", expr("log2(usual / count)")
    )


@query
def building_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the buildings that pass every rule by how unusual their combination of fields is."""
    validated = with_failed_rules(Tables(spark, folder).buildings(), PROPERTY.rules)
    return score_anomalies(where_computed(validated, size("failed_rules") == 0))
