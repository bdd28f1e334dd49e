"""Predict building values to impute missing ones and detect undervalued records."""

from __future__ import annotations

import logging

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from schedule_audit.catalog import query
from schedule_audit.cluster import materialize
from schedule_audit.functions.numbers import floor_area, unit_cost
from schedule_audit.plans.models.examples import (
    log_scale_bucket,
    floor_to_decade,
    get_latest_records,
    build_feature_vectorizer,
    traits,
)
from schedule_audit.sources.tables import Tables

log = logging.getLogger(__name__)

_RIDGE_PENALTY = 1e-3
_TOLERANCE = 1e-4

# A record with this log-scale residual in the first fit gets half weight in the second fit.
_HALF_WEIGHT_RESIDUAL = 0.5


def predict_values(buildings: DataFrame) -> DataFrame:
    """Compute `predicted_value` for each building with an area; null if there is no training data.

    Regresses log cost per square foot on occupancy, construction class, age and size, so each acts
    as a multiplicative factor. The model is fitted twice; the second fit downweights outliers that
    are off by an order of magnitude. The holdout error is logged.
    """
    predictors = {
        "occupancy": col("occupancy"),
        "iso_class": col("iso_class"),
        "built": floor_to_decade("year_built"),
        "size": log_scale_bucket(floor_area()),
    }
    passthrough_columns = ["asset_id", "row_id", "held_out", "building_value"]
    examples_df = materialize(
        get_latest_records(buildings, "asset_id")
        .withColumns({"area": floor_area().cast("double"), "label": F.log(unit_cost())})
        .filter("area > 0")
        .select(*passthrough_columns, "area", "label", traits(predictors))
    )
    train_df = examples_df.filter("label IS NOT NULL AND NOT held_out")
    if train_df.isEmpty():
        return examples_df.selectExpr(
            *passthrough_columns, "double(NULL) AS predicted_value"
        )

    vectorizer = build_feature_vectorizer().fit(train_df)
    features_df = vectorizer.transform(train_df)
    regression = LinearRegression(
        regParam=_RIDGE_PENALTY, solver="l-bfgs", tol=_TOLERANCE
    )
    scaled_residual = (col("label") - col("prediction")) / _HALF_WEIGHT_RESIDUAL
    weighted_df = (
        regression.fit(features_df)
        .transform(features_df)
        .withColumn("weight", 1 / (1 + scaled_residual**4))
    )
    model = regression.setWeightCol("weight").fit(weighted_df.drop("prediction"))

    predictions = model.transform(vectorizer.transform(examples_df)).selectExpr(
        *passthrough_columns, "area * exp(prediction) AS predicted_value"
    )
    metrics = compute_holdout_error(predictions)
    log.info(
        "building_value: median error %s on %d held-out assets",
        metrics.error,
        metrics.assets,
    )
    return predictions


def compute_holdout_error(predictions: DataFrame) -> Row:
    """Return the count of holdout `assets` with a positive value and their median relative `error`."""
    holdout_df = predictions.filter("held_out AND building_value > 0")
    return holdout_df.selectExpr(
        "count(*) AS assets",
        "percentile_approx(abs(predicted_value / building_value - 1), 0.5) AS error",
    ).first()


@query
def building_value_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each building's value from its size, occupancy, construction class and age."""
    return predict_values(Tables(spark, folder).buildings())
