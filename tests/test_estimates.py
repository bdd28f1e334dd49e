"""Test sketch-based estimates and samples against exact results."""

from collections import Counter
from decimal import Decimal

from pyspark.sql.functions import col, desc, lit

from schedule_audit.catalog import duckdb_sql
from schedule_audit.lines import LINES
from schedule_audit.plans.quality.estimates import (
    QUANTILES,
    AssetSketchStore,
    estimate_amount_quantiles,
    approx_distinct_assets,
    approx_value_quantiles,
)
from schedule_audit.plans.validation.triage import (
    SAMPLE_SIZE,
    review_sample,
    sample_failures,
)
from tests.brute_force import group
from tests.records import JUNE, MAY
from tests.support import read_rows, run_sql, to_sorted_tuples


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (
        exact > 0 or estimate == 0
    )


def test_approx_distinct_assets_is_close_to_exact_count(spark, folder):
    estimates = {
        (row.line, row.as_of): row
        for row in approx_distinct_assets(spark, folder).collect()
    }
    for line in LINES:
        rows_by_run, seen_ids = (
            group(read_rows(folder, f"{line.asset}_rows"), lambda row: row["as_of"]),
            set(),
        )
        for run in sorted(rows_by_run):
            ids = [
                row[line.id_column]
                for row in rows_by_run[run]
                if row[line.id_column] is not None
            ]
            seen_ids.update(ids)
            estimate = estimates.pop((line.name, run))
            assert estimate.id_rows == len(ids)
            assert is_close(estimate.run_assets, len(set(ids)))
            assert is_close(estimate.assets_to_date, len(seen_ids))
    assert not estimates


def test_sketch_store_adds_runs_incrementally(spark, tmp_path):
    for run, start in [(MAY, 0), (JUNE, 100_000)]:
        ids_df = spark.range(start, start + 300_000).selectExpr(
            "'auto' AS line", "string(id) id"
        )
        AssetSketchStore(spark, str(tmp_path)).add(
            ids_df.withColumn("as_of", lit(run)), [run]
        )
    june_estimate = (
        AssetSketchStore(spark, str(tmp_path))
        .estimates()
        .filter(col("as_of") == JUNE)
        .first()
    )
    assert is_close(june_estimate.run_assets, 300_000)
    assert is_close(june_estimate.assets_to_date, 400_000)


def test_approx_value_quantiles_are_within_rank_tolerance(spark, folder):
    valued_rows = (
        row
        for row in read_rows(folder, "building_rows")
        if (row["building_value"] or 0) > 0
    )
    groups = group(valued_rows, lambda row: (row["as_of"], row["occupancy"]))
    for actual in approx_value_quantiles(spark, folder).collect():
        values = sorted(
            row["building_value"]
            for row in groups.pop((actual.as_of, actual.occupancy))
        )
        row_count = len(values)
        assert actual.valued_rows == row_count
        assert (actual.min_value, actual.max_value) == (values[0], values[-1])
        for name, quantile in QUANTILES.items():
            ranks = [
                rank for rank, value in enumerate(values, 1) if value == actual[name]
            ]
            assert any(
                abs(rank - quantile * row_count) <= 0.005 * row_count + 1
                for rank in ranks
            )
    assert not groups


def test_quantiles_of_large_group_preserve_decimals_beyond_double_precision(spark):
    row_count = 1_000_000
    base_amount = Decimal(9 * 10**15)
    amounts_df = spark.range(0, row_count, numPartitions=16).select(
        (base_amount + col("id") * Decimal("0.07"))
        .cast("decimal(18,2)")
        .alias("amount")
    )
    actual = estimate_amount_quantiles(amounts_df, [], "amount").first()
    for name, quantile in QUANTILES.items():
        rank, remainder = divmod(actual[name] - base_amount, Decimal("0.07"))
        assert remainder == 0
        assert abs(int(rank) - quantile * row_count) <= 0.005 * row_count


def test_review_sample_draws_failing_rows_for_every_failed_rule(spark, folder):
    failures = run_sql(folder, duckdb_sql("failures_of_both_lines")).to_pylist()

    def group_by_rule(rows):
        return group(rows, lambda row: (row["line"], row["as_of"], row["rule_no"]))

    samples = group_by_rule(review_sample(spark, folder).collect())
    populations = group_by_rule(failures)
    assert samples.keys() == populations.keys()
    for key, sample in samples.items():
        failed_ids = {row["row_id"] for row in populations[key]}
        sample_size = min(SAMPLE_SIZE, len(failed_ids))
        assert sorted(row.pick_no for row in sample) == list(range(1, sample_size + 1))
        assert len({row.row_id for row in sample} & failed_ids) == sample_size
        assert {(row.failed_rows, row.weight) for row in sample} == {
            (len(failed_ids), len(failed_ids) / sample_size)
        }


def test_sampling_is_uniform_and_independent_of_input_order(spark):
    failures_df = spark.range(40_000).selectExpr("id DIV 100 AS rule", "id AS row_id")
    sample = to_sorted_tuples(
        sample_failures(failures_df, ["rule"]), "rule", "pick_no", "row_id"
    )
    shuffled_df = failures_df.orderBy(desc("row_id")).repartition(5)
    assert (
        to_sorted_tuples(
            sample_failures(shuffled_df, ["rule"]), "rule", "pick_no", "row_id"
        )
        == sample
    )
    decile_counts = Counter(row_id % 100 // 10 for *_, row_id in sample)
    assert all(900 < decile_counts[decile] < 1100 for decile in range(10))
