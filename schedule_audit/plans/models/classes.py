"""Naive Bayes classifiers that suggest a class for records with a missing or unreliable label."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count_if,
    explode,
    get,
    lit,
    lower,
    regexp_replace,
    trim,
    zeroifnull,
)

from schedule_audit.catalog import query
from schedule_audit.cluster import materialize
from schedule_audit.operators.joins import lookup_join
from schedule_audit.plans.models.examples import (
    log_scale_bucket,
    get_latest_records,
    traits,
)
from schedule_audit.rules.vehicles import CLASS_CODES
from schedule_audit.sources.tables import Tables

log = logging.getLogger(__name__)

ISO_CLASSES = ("1", "2", "3", "4", "5", "6")
CONSTRUCTION_PREDICTORS = (
    "frame_type",
    "wall_type",
    "roof_material",
    "roof_pitch",
    "foundation",
    "occupancy",
)

_SMOOTHING = 0.1


def classify(
    df: DataFrame,
    id_column: str,
    label_column: str,
    classes: Sequence[str],
    predictors: Mapping[str, Column],
) -> DataFrame:
    """Return each asset's `predicted` class and `confidence`, or nulls if there is no training data.

    Trains naive Bayes on the assets that have one of `classes` in `label_column` and are not held
    out, and logs the holdout accuracy. The model is a table with one row per feature that is joined
    to the assets, so it scales to any number of features.
    """
    passthrough_columns = [id_column, "row_id", "held_out", label_column]
    examples = materialize(
        get_latest_records(df, id_column).select(
            *passthrough_columns, traits(predictors)
        )
    )
    training_set = examples.filter(col(label_column).isin(*classes) & ~col("held_out"))
    class_counts = dict(sorted(training_set.groupBy(label_column).count().collect()))
    if not class_counts:
        return examples.selectExpr(
            *passthrough_columns,
            "string(NULL) AS predicted",
            "double(NULL) AS confidence",
        )

    log_likelihoods = _compute_log_likelihoods(
        training_set, label_column, list(class_counts)
    )
    scores = (
        math.log(class_count) + zeroifnull(F.sum(get("evidence", i)))
        for i, class_count in enumerate(class_counts.values())
    )
    predictions = materialize(
        lookup_join(
            examples.select(*passthrough_columns, explode("traits").alias("trait")),
            log_likelihoods,
            ["trait"],
        )
        .groupBy(*passthrough_columns)
        .agg(array(*scores).alias("scores"))
        .withColumns({"classes": lit(list(class_counts)), "best": array_max("scores")})
        .selectExpr(
            *passthrough_columns,
            "classes[int(array_position(scores, best)) - 1] AS predicted",
            "1 / aggregate(scores, 0D, (odds, score) -> odds + exp(score - best)) AS confidence",
        )
    )
    metrics = compute_holdout_accuracy(predictions, label_column, classes)
    log.info(
        "%s: accuracy %s on %d held-out assets",
        label_column,
        metrics.accuracy,
        metrics.assets,
    )
    return predictions


def _compute_log_likelihoods(
    training_set: DataFrame, label_column: str, classes: Sequence[str]
) -> DataFrame:
    """Return each feature (`trait`) with its per-class log-likelihoods (`evidence`).

    The values are cast to decimal so that their sums are deterministic.
    """
    counts = materialize(
        training_set.select(label_column, explode("traits").alias("trait"))
        .groupBy("trait")
        .agg(
            array(*(count_if(col(label_column) == name) for name in classes)).alias(
                "counts"
            )
        )
    )
    smoothed_counts = [get("counts", i) + _SMOOTHING for i in range(len(classes))]
    totals = counts.agg(*map(F.sum, smoothed_counts)).first()
    log_likelihoods = array(
        *(
            F.log(count / total)
            for count, total in zip(smoothed_counts, totals, strict=True)
        )
    )
    return counts.select(
        "trait", log_likelihoods.cast("array<decimal(14,9)>").alias("evidence")
    )


def compute_holdout_accuracy(
    predictions: DataFrame, label_column: str, classes: Sequence[str]
) -> Row:
    """Return the number of labelled holdout `assets` and the `accuracy` of `classify` on them."""
    holdout_set = predictions.filter(col(label_column).isin(*classes) & col("held_out"))
    is_correct = (col(label_column) == col("predicted")).cast("int")
    return holdout_set.agg(
        F.count("*").alias("assets"), avg(is_correct).alias("accuracy")
    ).first()


def build_vehicle_predictors() -> dict[str, Column]:
    """Build the make, model family and price predictors.

    `family` is the normalised model name without digits, so `Cargo 600` becomes `cargo`.
    """
    make = lower(trim("make"))
    model = lower(trim("model"))
    family = trim(regexp_replace(model, "[0-9]+", ""))
    return {
        "make": make,
        "family": family,
        "price": log_scale_bucket(col("purchase_price"), per_doubling=2),
    }


@query
def iso_class_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each building's ISO construction class from its materials and occupancy."""
    predictors = {name: col(name) for name in CONSTRUCTION_PREDICTORS}
    buildings = Tables(spark, folder).buildings()
    predictions = classify(buildings, "asset_id", "iso_class", ISO_CLASSES, predictors)
    return predictions.withColumnRenamed("predicted", "predicted_class")


@query
def vehicle_type_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each vehicle's type code from its make, model and price."""
    vehicles = Tables(spark, folder).vehicles()
    predictions = classify(
        vehicles, "vehicle_id", "vehicle_type", CLASS_CODES, build_vehicle_predictors()
    )
    return predictions.withColumnRenamed("predicted", "predicted_type")
