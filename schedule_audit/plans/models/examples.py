"""Training examples: one record per asset, described by categorical features."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, desc, floor, lit, log2, right

from schedule_audit.operators.ranking import first_row_per_group

# The largest vocabulary size Spark accepts; the default would drop rare feature values.
_MAX_VOCAB_SIZE = 2**31 - 1


def get_latest_records(df: DataFrame, id_column: str) -> DataFrame:
    """Return the latest record for each asset with a non-null ID.

    IDs ending in 0 or 5 are flagged `held_out`, so the train/holdout split is stable across runs.
    """
    latest_df = first_row_per_group(
        df.dropna(subset=[id_column]), [id_column], [desc("as_of"), "row_id"]
    )
    return latest_df.withColumn("held_out", right(id_column, lit(1)).isin("0", "5"))


def traits(predictors: Mapping[str, Column]) -> Column:
    """Build the `traits` array of tokens like `occupancy=Library`. A null yields only the name."""
    tokens = (concat_ws("=", lit(name), value) for name, value in predictors.items())
    return array(*tokens).alias("traits")


def build_feature_vectorizer() -> CountVectorizer:
    """Build a vectorizer that encodes `traits` as `features`, ignoring tokens unseen in training."""
    return CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
    )


def log_scale_bucket(amount: Column, per_doubling: int = 1) -> Column:
    """Return the floored lower bound of the amount's log-scale bucket, or null if not positive."""
    return floor(F.pow(2, floor(log2(amount) * per_doubling) / per_doubling))


def floor_to_decade(year_column: str) -> Column:
    """Round a year down to the start of its decade."""
    return floor(col(year_column) / 10) * 10
