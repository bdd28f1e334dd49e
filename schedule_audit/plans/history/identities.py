"""Entity resolution: matching an asset across runs when any one of its identifiers may change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, length, lit, when

from schedule_audit.catalog import query
from schedule_audit.cluster import materialize
from schedule_audit.functions.text import ascii_upper, null_if_empty
from schedule_audit.functions.vin import VIN_LENGTH
from schedule_audit.layouts import LOCATION_COLUMNS
from schedule_audit.lines import PROPERTY, Line, union_across_lines
from schedule_audit.operators.components import connected_components, with_component
from schedule_audit.operators.duplicates import find_duplicate_keys
from schedule_audit.operators.joins import lookup_join
from schedule_audit.sources.tables import Tables

_ALIAS_KEYS = ("line", "listed_id", "natural_key")


def natural_key(line: Line) -> Column:
    """Return an asset's natural key: a building's location or a vehicle's full-length VIN."""
    if line is PROPERTY:
        # Cleaned identifiers contain no whitespace, so a space is a safe delimiter.
        return concat(
            *(concat(null_if_empty(name), lit(" ")) for name in LOCATION_COLUMNS)
        )
    return when(length("vin") == VIN_LENGTH, ascii_upper("vin"))


def resolve_identities(df: DataFrame) -> DataFrame:
    """Group the rows of each `line` that are transitively linked by `listed_id` or `natural_key`.

    `identity_id` is the smallest row id in the group. Rows are first aggregated into aliases
    (distinct pairs of the two keys), and only aliases that share a key with another alias are
    included in the connected components graph.
    """
    aliases = materialize(
        df.groupBy(*_ALIAS_KEYS).agg(
            F.min("row_id").alias("a"),
            count("*").alias("rows"),
            F.min("as_of").alias("first_as_of"),
            F.max("as_of").alias("last_as_of"),
        )
    ).filter("listed_id IS NOT NULL OR natural_key IS NOT NULL")
    identifiers = aliases.unpivot(
        ["line", "a"], ["listed_id", "natural_key"], "kind", "key"
    )
    join_keys = ["line", "kind", "key"]
    edges = lookup_join(
        identifiers,
        find_duplicate_keys(identifiers, join_keys, F.min("a").alias("b")),
        join_keys,
        "inner",
    )

    alias_components = with_component(
        aliases, "a", connected_components(edges, ["line"]), ["line"]
    )
    identities = alias_components.groupBy("line", "component").agg(
        F.min("a").alias("identity_id"),
        F.sum("rows").alias("identity_rows"),
        F.min("first_as_of").alias("first_as_of"),
        F.max("last_as_of").alias("last_as_of"),
    )
    identity_lookup = lookup_join(
        alias_components.select(*_ALIAS_KEYS, "component"),
        identities,
        ["line", "component"],
    )
    return lookup_join(df, identity_lookup, _ALIAS_KEYS, match_nulls=True).selectExpr(
        "line",
        "row_id",
        "coalesce(identity_id, row_id) AS identity_id",
        "coalesce(identity_rows, 1) AS identity_rows",
        "coalesce(first_as_of, as_of) AS first_as_of",
        "coalesce(last_as_of, as_of) AS last_as_of",
    )


@query
def asset_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each row an identity that is stable across renumbering, transfers and VIN corrections."""
    tables = Tables(spark, folder)

    def select_keys(line: Line) -> DataFrame:
        return tables.schedule(line).select(
            "row_id",
            "as_of",
            null_if_empty(line.id_column).alias("listed_id"),
            natural_key(line).alias("natural_key"),
        )

    return resolve_identities(union_across_lines(select_keys))
