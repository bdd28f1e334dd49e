from collections import Counter
from dataclasses import replace

import pytest

from schedule_audit.llm.sharding import (
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)
from tests.brute_force import group
from tests.support import settings, to_sorted_tuples


def count_shard_moves(spark, old_layout, new_layout):
    """Count how many of 20,000 keys are reassigned, per (old shard, new shard) pair."""
    assignments_df = spark.range(20_000).select(
        shard_for_key("id", old_layout), shard_for_key("id", new_layout)
    )
    return Counter((old, new) for old, new in assignments_df.collect() if old != new)


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = [
        replace(shard, weight=shard.number % 3)
        for shard in build_uniform_layout(12, 2, 2)
    ]
    counts = dict(
        spark.range(48_000).groupBy(shard_for_key("id", layout)).count().collect()
    )
    expected = {shard.number: 4000 * shard.weight for shard in layout if shard.weight}
    assert counts == pytest.approx(expected, rel=0.06)


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    moves = count_shard_moves(spark, build_uniform_layout(16), build_uniform_layout(17))
    assert {new for _, new in moves} == {16}
    assert moves.total() == pytest.approx(20_000 / 17, rel=0.1)


def test_rows_move_only_where_weights_change(spark):
    layout = build_uniform_layout(16)
    rack_reweighted_layout = [
        replace(layout[0], weight=1.5),
        replace(layout[1], weight=0.5),
        *layout[2:],
    ]
    assert {
        shard
        for move in count_shard_moves(spark, layout, rack_reweighted_layout)
        for shard in move
    } == {0, 1, 2, 3}
    for old, new in count_shard_moves(
        spark, layout, [replace(layout[0], weight=2), *layout[1:]]
    ):
        assert new < (1 if old < 4 else 4 if old < 8 else 8)
    assert not count_shard_moves(spark, layout, layout[::-1])


def test_slots_are_contiguous_with_many_null_ids(spark):
    docs_df = spark.range(0, 3000, 1, 6).selectExpr(
        "if(id % 3 = 0, NULL, id DIV 2) AS doc_id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assignments = to_sorted_tuples(assign_shards(docs_df, build_uniform_layout(5)))
    assert len(assignments) == 3000
    assert assignments == to_sorted_tuples(
        assign_shards(docs_df.coalesce(1), build_uniform_layout(5))
    )
    for rows in group(assignments, lambda row: row[1]).values():
        assert sorted(slot for *_, slot in rows) == list(range(len(rows)))


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs_df = spark.range(200).selectExpr("id AS doc_id", "string(id) AS text")
    write_shards(docs_df, build_uniform_layout(4), str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "text"
    ) == to_sorted_tuples(docs_df)


@pytest.mark.parametrize("layout", [[], build_uniform_layout(2) * 2])
def test_rejects_empty_layout_or_duplicate_shard_numbers(spark, layout):
    with pytest.raises(ValueError, match="layout"):
        shard_for_key("id", layout)
