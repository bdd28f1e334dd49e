"""Fuzzy matching to detect buildings that a member may have entered twice under different ids."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, greatest, least, xxhash64

from schedule_audit.catalog import query
from schedule_audit.cluster import materialize
from schedule_audit.functions.text import normalize_alphanumeric
from schedule_audit.layouts import MEMBER_KEY
from schedule_audit.operators.joins import fan_out_join, lookup_join, with_accurate_size
from schedule_audit.operators.reshape import where_computed
from schedule_audit.operators.similarity import find_similar_text_pairs
from schedule_audit.sources.tables import Tables

SIMILARITY_THRESHOLD = Fraction(9, 10)

_TEXT_KEYS = ("member_id", "text")


def find_near_duplicate_pairs(
    buildings: DataFrame, threshold: Fraction = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return row pairs within a member and run that have a near-identical name and street address.

    Pairs with the same asset id are excluded, since the duplicate rule reports those. Similarity is
    computed once across all runs. Rows are joined to distinct assets before expanding to those
    assets' rows, so duplicates of a single asset are never joined to each other.
    """
    df = _with_match_text(buildings)
    asset_hash = xxhash64("asset")
    distinct_texts = materialize(
        df.groupBy(*_TEXT_KEYS).agg(
            (F.min(asset_hash) < F.max(asset_hash)).alias("is_shared")
        )
    )
    exact_pairs = distinct_texts.filter("is_shared").selectExpr(
        "member_id", "text AS text_a", "text AS text_b", "1D AS similarity"
    )
    text_pairs = materialize(
        find_similar_text_pairs(distinct_texts, ["member_id"], "text", threshold).union(
            exact_pairs
        )
    )

    paired_texts = text_pairs.selectExpr(
        "member_id", "explode(array(text_a, text_b)) AS text"
    )
    df = materialize(
        lookup_join(
            df, with_accurate_size(paired_texts.distinct()), _TEXT_KEYS, "inner"
        )
    )
    assets = df.drop("row_id").distinct()
    row_text_pairs = materialize(
        fan_out_join(_add_column_suffix(df, "a"), text_pairs, ["member_id", "text_a"])
    )
    row_asset_pairs = materialize(
        fan_out_join(
            row_text_pairs, _add_column_suffix(assets, "b"), [*MEMBER_KEY, "text_b"]
        ).filter("asset_a < asset_b OR (asset_a > asset_b AND text_a <> text_b)")
    )
    return fan_out_join(
        row_asset_pairs, _add_column_suffix(df, "b"), [*MEMBER_KEY, "text_b", "asset_b"]
    ).select(
        least("row_id_a", "row_id_b").alias("row_id_a"),
        greatest("row_id_a", "row_id_b").alias("row_id_b"),
        *MEMBER_KEY,
        "similarity",
    )


def _with_match_text(buildings: DataFrame) -> DataFrame:
    df = buildings.filter("building_name IS NOT NULL").select(
        "row_id",
        *MEMBER_KEY,
        normalize_alphanumeric(concat_ws("", "building_name", "address1")).alias(
            "text"
        ),
        # Treat each row with a null asset id as a separate asset.
        expr("nvl2(asset_id, 'id ' || asset_id, 'row ' || row_id) AS asset"),
    )
    return where_computed(df, expr("member_id <> '' AND length(text) >= 3"))


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(
        *(name if name in MEMBER_KEY else f"{name}_{suffix}" for name in df.columns)
    )


@query
def similar_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate buildings with different ids, which the duplicate-id rule cannot detect."""
    return find_near_duplicate_pairs(Tables(spark, folder).buildings())
