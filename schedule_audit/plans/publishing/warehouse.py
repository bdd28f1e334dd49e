"""Warehouse table holding the current record for every building ever published."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit, struct

from schedule_audit.catalog import query
from schedule_audit.cluster import new_scratch_path
from schedule_audit.layouts import AMOUNT_TYPE, ARCHIVE_ORDER, VALUE_COLUMNS
from schedule_audit.lines import PROPERTY
from schedule_audit.operators.ranking import first_row_per_group
from schedule_audit.operators.runs import filter_to_runs
from schedule_audit.plans.publishing.feeds import join_territory
from schedule_audit.plans.publishing.publisher import get_unblocked_runs
from schedule_audit.plans.reconciliation.gate import BlockPolicy, compute_gate_decisions
from schedule_audit.plans.reconciliation.lookup import deduplicate_territory_lookup
from schedule_audit.sinks.dated import DatePartitionedTable
from schedule_audit.sinks.versioned import VersionedTable
from schedule_audit.sources.tables import Tables

_ATTRIBUTES = ("member_id", "building_name", "county", "wind_territory", *VALUE_COLUMNS)
_SCHEMA = f"""
    asset_id string, member_id string, building_name string, county string, wind_territory string,
    building_value {AMOUNT_TYPE}, contents_value {AMOUNT_TYPE}, land_improvement_value {AMOUNT_TYPE},
    first_as_of date, last_as_of date, active boolean
"""


class BuildingWarehouse:
    """The `<out>/buildings` table, loaded from archived buildings joined to the territory lookup."""

    def __init__(self, tables: Tables, out: str) -> None:
        self.tables = tables
        self.feed = join_territory(
            tables.buildings(), deduplicate_territory_lookup(tables.territory())
        )
        self.table = VersionedTable(tables.spark, f"{out}/buildings", _SCHEMA)
        self.unidentified = DatePartitionedTable(
            tables.spark, f"{out}/buildings_without_id"
        )

    def load(self, policy: BlockPolicy = BlockPolicy.BOTH) -> list[date]:
        """Merge unblocked runs newer than the last merged run, oldest first, and return their dates.

        Rows with a null asset id have no merge key and are quarantined in a separate table.
        """
        (last_merged_run,) = self.table.read().select(F.max("last_as_of")).first()
        is_new = col("as_of") > last_merged_run if last_merged_run else lit(True)
        buildings = self.tables.buildings()
        roster = self.tables.roster(PROPERTY)
        decisions = compute_gate_decisions(
            buildings.filter(is_new), roster.filter(is_new), policy
        )
        runs = get_unblocked_runs(PROPERTY, decisions)
        null_id_df = self.feed.filter("asset_id IS NULL").select(
            "row_id", "as_of", *_ATTRIBUTES
        )
        self.unidentified.replace(null_id_df, runs)
        for run in runs:
            self.merge(run)
            self.table.prune()
        return runs

    def merge(self, run: date) -> None:
        """Upsert the run's assets and mark assets absent from the run as inactive.

        Re-merging the latest run is idempotent. Merging an earlier run raises an error.
        """
        keyed_df = filter_to_runs(self.feed, [run]).filter("asset_id IS NOT NULL")
        updates_df = first_row_per_group(keyed_df, ["asset_id"], ARCHIVE_ORDER).select(
            "asset_id", struct("as_of", *_ATTRIBUTES).alias("new")
        )
        order_check = assert_true(
            col("last_as_of") <= run, f"a run after {run} is merged already"
        )
        merged_df = (
            self.table.read()
            .filter(order_check.isNull())
            .join(updates_df, "asset_id", "full")
        )
        self.table.write(
            merged_df.selectExpr(
                "asset_id",
                *(
                    f"if(new IS NULL, {name}, new.{name}) AS {name}"
                    for name in _ATTRIBUTES
                ),
                "coalesce(first_as_of, new.as_of) AS first_as_of",
                "coalesce(new.as_of, last_as_of) AS last_as_of",
                "new IS NOT NULL AS active",
            )
        )


@query
def warehouse_building_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every unblocked run's buildings into an empty warehouse table and return the result.

    The latest run is merged twice to simulate a retried load.
    """
    warehouse = BuildingWarehouse(
        Tables(spark, folder), new_scratch_path(spark, "warehouse")
    )
    runs = warehouse.load()
    if runs:
        warehouse.merge(runs[-1])
    return warehouse.table.read()
