"""Sharding by weighted rendezvous hashing over a hierarchy of regions, racks and shards.

At each level, every child is scored by hashing its name with the document ID and scaling by its
weight, and the highest score is selected (Weil et al., "CRUSH", 2006). A child's score does not
depend on its siblings, so a layout change only moves rows into or out of the subtrees whose weight
changed.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    count,
    from_json,
    get,
    lit,
    ln,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from schedule_audit.cluster import materialize
from schedule_audit.llm.corpus import apply_annotation_step, uniform

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2

_TREE_LEVEL_TYPE = "array<array<struct<name: string, weight: double, number: int>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the hierarchy. It receives rows in proportion to `weight`, and none at weight 0."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int,
    shards_per_rack: int = SHARDS_PER_RACK,
    racks_per_region: int = RACKS_PER_REGION,
) -> list[Shard]:
    """Build a layout of equally weighted shards, filling racks and regions in order.

    If all regions are full, an added shard gets its own subtree and rows move only to that shard.
    Otherwise its rack and region gain weight, so their other shards also gain and lose some rows.
    """
    racks = [shard_number // shards_per_rack for shard_number in range(num_shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", shard_number)
        for shard_number, rack in enumerate(racks)
    ]


def shard_for_key(key: Column | str, layout: Sequence[Shard]) -> Column:
    """Return the shard number for an integer `key`. Null is treated as a regular key."""
    weights = {(s.region, s.rack, s.number): s.weight for s in layout if s.weight > 0}
    if not weights or len({shard.number for shard in layout}) < len(layout):
        raise ValueError(
            "a layout needs a shard with a positive weight, and no number twice"
        )
    key = (col(key) if isinstance(key, str) else key).cast("bigint")

    def score_child(child: Column) -> Column:
        score = ln(uniform(child["name"], key)) / child["weight"]
        return struct(score, child["number"].alias("number"))

    parents, node = [()], lit(0)
    for depth in (1, 2, 3):
        subtree_weights = Counter()
        for path, weight in weights.items():
            subtree_weights[path[:depth]] += weight
        children = {parent: [] for parent in parents}
        for i, (path, weight) in enumerate(subtree_weights.items()):
            name = json.dumps(path)
            number = path[-1] if depth == 3 else i
            children[path[:-1]].append(
                {"name": name, "weight": weight, "number": number}
            )
        level = from_json(lit(json.dumps(list(children.values()))), _TREE_LEVEL_TYPE)
        parents, node = (
            list(subtree_weights),
            array_max(transform(get(level, node), score_child))["number"],
        )
    return node


def assign_shards(docs: DataFrame, layout: Sequence[Shard]) -> DataFrame:
    """Add each row's `shard`, determined by `doc_id` alone, and its `slot` within that shard.

    Slots are consecutive from 0, in a pseudorandom order determined by the IDs. Rows with the same
    ID, or a null ID, share a shard and get adjacent slots in unspecified order. The `text` column
    is not required.
    """

    def assign_slots(df: DataFrame) -> DataFrame:
        # The source partition is the last sort key so that a skewed ID can span range partitions.
        keyed_df = df.withColumns(
            {
                "shard": shard_for_key("doc_id", layout),
                "draw": xxhash64("doc_id"),
                "origin": spark_partition_id(),
            }
        )
        sort_keys = ["shard", "draw", "doc_id", "origin"]
        partitioned_df = materialize(
            keyed_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn("slice", spark_partition_id())
            .withColumn("serial", monotonically_increasing_id())
            .drop("draw", "origin")
        )
        running_count = F.sum("rows").over(Window.partitionBy("shard").orderBy("slice"))
        # Safe to broadcast: range partitioning yields at most one row per shard plus one per partition.
        offsets_df = (
            partitioned_df.groupBy("shard", "slice")
            .agg(count("*").alias("rows"), F.max("serial").alias("last"))
            .select("shard", "slice", (running_count - 1 - col("last")).alias("shift"))
        )
        joined_df = partitioned_df.join(broadcast(offsets_df), ["shard", "slice"])
        return joined_df.withColumn("slot", col("serial") + col("shift"))

    return apply_annotation_step(
        docs, assign_slots, ["shard", "slot"], reads=["doc_id"]
    )


def write_shards(docs: DataFrame, layout: Sequence[Shard], path: str) -> None:
    """Write `docs` to a new Parquet directory, partitioned by `shard` with files sorted by `slot`."""
    sharded_df = assign_shards(docs, layout).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(path)
