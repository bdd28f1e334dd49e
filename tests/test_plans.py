"""Tests for physical plan properties that only affect performance on large tables."""

import re
from collections import Counter

import pytest

from schedule_audit.catalog import all_queries
from schedule_audit.lines import LINES
from tests.brute_force import clean_identifier
from tests.support import (
    NO_BROADCAST_CONF,
    get_executed_plan,
    read_rows,
    count_shuffled_rows,
    settings,
)

QUERIES = all_queries()


def get_scan_columns(plan):
    """Return the column list of each Parquet scan. Spark truncates long lists in the plan."""
    return re.findall(r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+L?", "", plan))


@pytest.mark.parametrize(
    "name",
    ["clean_identifiers", "parse_dates", "building_survey_errors", "vehicle_feed"],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, sample_folder, name):
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(QUERIES[name](spark, sample_folder))
    )


@pytest.mark.parametrize("name", ["building_errors", "vehicle_errors"])
def test_all_rules_share_single_table_scan(spark, sample_folder, name):
    plan = get_executed_plan(QUERIES[name](spark, sample_folder))
    assert sum("member_id" in columns for columns in get_scan_columns(plan)) == 1
    assert not re.search("Python|Arrow|Window", plan)


def test_single_rule_query_prunes_unused_columns(spark, sample_folder):
    plan = get_executed_plan(QUERIES["building_zip_invalid"](spark, sample_folder))
    assert get_scan_columns(plan) == ["row_id,as_of,member_id,zip"]


def test_top_n_limit_is_applied_before_shuffle(spark, sample_folder):
    plan = get_executed_plan(QUERIES["top_sites_by_value"](spark, sample_folder))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize("line", LINES, ids=lambda line: line.name)
def test_only_candidate_rows_are_shuffled_when_broadcast_is_disabled(
    spark, sample_folder, line
):
    def count_shuffled(name):
        with settings(spark, NO_BROADCAST_CONF):
            return count_shuffled_rows(QUERIES[name](spark, sample_folder), "remarks")

    rows = read_rows(sample_folder, f"{line.asset}_rows")
    id_counts = Counter((row["as_of"], row[line.id_column]) for row in rows)
    roster = read_rows(sample_folder, f"{line.name}_roster")
    in_force_keys = {
        (row["as_of"], row["member_id"])
        for row in roster
        if row["member_id"] is not None
    }
    duplicate_count = sum(count for count in id_counts.values() if count > 1)
    uncovered_count = sum(
        (row["as_of"], clean_identifier(row["member_id"])) not in in_force_keys
        for row in rows
    )
    false_positive_margin = 0.03 * len(rows)
    assert (
        0
        < count_shuffled(f"{line.asset}_errors")
        <= duplicate_count + false_positive_margin
    )
    assert (
        0
        < count_shuffled(f"{line.asset}s_without_coverage")
        <= uncovered_count + false_positive_margin
    )
    assert count_shuffled("publish_gate") == 0
