import statistics
from datetime import date
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from schedule_audit.cluster import (
    glob_paths,
    map_concurrently,
    scratch_space,
    get_checkpoint_dir,
    create_small_df,
    materialize,
    materialize_with_cleanup,
)
from schedule_audit.operators import reshape
from schedule_audit.operators.bloom import bloom_might_contain
from schedule_audit.operators.duplicates import deduplicate_keep_first
from schedule_audit.operators.joins import (
    fan_out_join,
    flag_matches,
    lookup_join,
    with_accurate_size,
    sparse_join,
    find_unmatched_rows,
)
from schedule_audit.operators.ranking import (
    compute_group_medians,
    with_row_number,
    with_rank,
)
from schedule_audit.operators.runs import stretches, with_run_calendar
from tests.brute_force import group
from tests.support import (
    NO_BROADCAST_CONF,
    get_executed_plan,
    count_shuffled_rows,
    settings,
    to_sorted_tuples,
)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that groups span multiple tasks."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def scores():
    """Return (id, key, score) rows in which about half the keys are null and half the scores tie."""
    rng = Random(1)
    return [
        (
            row_id,
            rng.choice([None, str(rng.randrange(300))]),
            rng.choice([0.0, rng.random()]),
        )
        for row_id in rng.sample(range(-(2**62), 2**62 - 1, 2), 2000)
    ]


def test_null_join_keys_match_only_with_match_nulls(spark):
    df = create_small_df(spark, [("a",), ("b",), (None,)], "key string")
    lookup_df = create_small_df(
        spark, [("a", 1), ("a", 2), (None, 3)], "key string, value int"
    )
    joined_df = lookup_join(df, lookup_df, ["key"])
    assert to_sorted_tuples(joined_df) == [
        (None, None),
        ("a", 1),
        ("a", 2),
        ("b", None),
    ]
    matched_df = lookup_join(df, lookup_df, ["key"], "inner", match_nulls=True)
    assert to_sorted_tuples(matched_df) == [(None, 3), ("a", 1), ("a", 2)]
    assert to_sorted_tuples(find_unmatched_rows(df, lookup_df, ["key"])) == [
        (None,),
        ("b",),
    ]
    flagged_df = flag_matches(df, lookup_df, ["key"], "known")
    assert to_sorted_tuples(flagged_df) == [(None, False), ("a", True), ("b", False)]


def test_skewed_key_is_split_when_joined_with_own_aggregate(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id < 40000, 0, id) AS key"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            lookup_join(df, df.groupBy("key").count(), ["key"])
        )


@pytest.mark.parametrize(("listed", "broadcast"), [(3, True), (50_000, False)])
def test_lookup_is_broadcast_only_when_actual_size_is_below_threshold(
    spark, listed, broadcast
):
    df = spark.range(50_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        lookup_df = with_accurate_size(
            df.groupBy("id").count().filter(col("id") < listed)
        )
        plan = get_executed_plan(lookup_join(df, lookup_df, ["id"]))
    assert ("BroadcastHashJoin" in plan, "hashpartitioning" in plan) == (
        broadcast,
        not broadcast,
    )


def test_fan_out_join_spreads_single_key_across_partitions(spark):
    df = spark.range(200).selectExpr("id DIV 1000 AS key", "id")
    pairs_df = fan_out_join(df, df.withColumnRenamed("id", "partner"), ["key"], 30)
    actual = to_sorted_tuples(pairs_df.select("id", "partner", spark_partition_id()))
    assert [pair[:2] for pair in actual] == list(product(range(200), repeat=2))
    assert len({partition_id for *_, partition_id in actual}) >= min(
        2, spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_sparse_join_shuffles_few_unmatched_rows(spark, how, match_nulls):
    df = spark.range(20_000).selectExpr(
        "id", "nullif(id, 0) AS key", "repeat(id, 20) AS wide"
    )
    lookup_df = df.filter("id % 100 = 0").selectExpr("key", "-id AS note")
    expected = to_sorted_tuples(
        lookup_join(df, lookup_df, ["key"], how, match_nulls=match_nulls)
    )
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = sparse_join(df, lookup_df, ["key"], how, match_nulls=match_nulls)
        assert to_sorted_tuples(joined_df) == expected
        assert 199 <= count_shuffled_rows(joined_df, "wide") < 600


def test_saturated_bloom_filter_has_no_false_negatives(spark):
    keys_df = spark.range(0, 3000, 3)
    assert (
        keys_df.filter(bloom_might_contain(keys_df, ["id"], max_bytes=64)).count()
        == 1000
    )
    assert (
        spark.range(100).filter(bloom_might_contain(keys_df.limit(0), ["id"])).count()
        == 0
    )


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    existing_df = materialize(spark.range(3))
    paths_before = glob_paths(spark, get_checkpoint_dir(spark), "*")
    with scratch_space(spark):
        tables = map_concurrently(
            spark, lambda size: materialize(spark.range(size)), [1, 2]
        )
        assert [table.count() for table in tables.values()] == [1, 2]
    assert glob_paths(spark, get_checkpoint_dir(spark), "*") == paths_before
    result_df = materialize_with_cleanup(
        spark, lambda: materialize(materialize(existing_df))
    )
    assert (
        len(glob_paths(spark, get_checkpoint_dir(spark), "*")) == len(paths_before) + 1
    )
    assert result_df.count() == existing_df.count() == 3


def test_row_numbers_are_consecutive_across_partitions(spark, many_tasks, scores):
    df = create_small_df(spark, scores, "id bigint, key string, score double")
    expected = {
        row[0]: row_number
        for group_rows in group(scores, lambda row: row[1]).values()
        for row_number, row in enumerate(sorted(group_rows), start=1)
    }
    assert (
        dict(to_sorted_tuples(with_row_number(df, ["key"], ["id"], "n"), "id", "n"))
        == expected
    )
    first_ids = to_sorted_tuples(deduplicate_keep_first(df, ["key"], ["id"]), "id")
    assert first_ids == sorted(
        (row_id,) for row_id, row_number in expected.items() if row_number == 1
    )


def test_ties_share_rank_across_partitions(spark, many_tasks, scores):
    df = create_small_df(spark, scores, "id bigint, key string, score double")
    expected = {
        row_id: 1 + sum(other[2] > score for other in group_rows)
        for group_rows in group(scores, lambda row: row[1]).values()
        for row_id, _, score in group_rows
    }
    assert (
        dict(
            to_sorted_tuples(
                with_rank(df, ["key"], "score", "id", "rank"), "id", "rank"
            )
        )
        == expected
    )


def test_medians_are_exact_for_groups_larger_than_quantile_sketch(spark, scores):
    rng = Random(2)
    scores += [
        (0, str(size), rng.random()) for size in (60_000, 60_001) for _ in range(size)
    ]
    df = create_small_df(
        spark, [*scores, (0, "1", None)], "id bigint, key string, score double"
    )
    actual = {
        key: stats
        for key, *stats in compute_group_medians(df, ["key"], "score").collect()
    }
    assert actual == {
        key: [len(group_rows), statistics.median(row[2] for row in group_rows)]
        for key, group_rows in group(scores, lambda row: row[1]).items()
    }


def test_missed_run_ends_consecutive_run_streak(spark):
    run_dates = [date(2024, 1, day) for day in (1, 2, 9, 20)]
    df = create_small_df(spark, zip(run_dates, "aaba"), "as_of date, key string")
    assert to_sorted_tuples(stretches(with_run_calendar(df, df), ["key"])) == [
        ("a", run_dates[0], run_dates[1], 2, run_dates[2]),
        ("a", run_dates[3], run_dates[3], 1, None),
        ("b", run_dates[2], run_dates[2], 1, run_dates[3]),
    ]


def test_reshape_supports_column_names_with_spaces_and_dots(spark):
    df = create_small_df(spark, [(1, 2, date(2024, 1, 5))], "a int, b int, as_of date")
    reshaped_df = (
        reshape.stamp_as_of(df)
        .transform(reshape.rename_columns, {"a": "Total Sq.Ft."})
        .transform(reshape.add_constants, {"filler": "None"})
        .transform(reshape.drop_columns, ["as_of"])
        .transform(reshape.place_column, "Total Sq.Ft.", 3)
    )
    assert reshaped_df.columns == ["asof_date", "b", "filler", "Total Sq.Ft."]
    assert to_sorted_tuples(reshaped_df) == [("01/05/2024", 2, "None", 1)]


@pytest.mark.parametrize(
    "step",
    [
        lambda df: reshape.drop_columns(df, ["absent"]),
        lambda df: reshape.rename_columns(df, {"absent": "b"}),
        lambda df: reshape.place_column(df, "absent", 0),
        lambda df: reshape.place_column(df, "id", 2),
    ],
)
def test_reshape_rejects_missing_columns_and_invalid_positions(spark, step):
    with pytest.raises(ValueError, match="missing columns|no position"):
        step(spark.range(1).withColumn("a", lit(1)))
