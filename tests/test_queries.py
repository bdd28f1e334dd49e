"""Compare each named query with its independent DuckDB SQL reference implementation."""

import pytest

from schedule_audit.catalog import all_queries, duckdb_sql
from schedule_audit.lines import LINES
from tests.support import assert_same_rows, run_sql, settings

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if duckdb_sql(name)]

# Force the shuffle joins used on large tables, and use a session time zone far from UTC.
ALTERNATE_SESSION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_folder, name):
    expected = run_sql(sample_folder, duckdb_sql(name))
    assert expected.num_rows
    assert_same_rows(QUERIES[name](spark, sample_folder), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_cases(spark, odd_folder, name):
    expected = run_sql(odd_folder, duckdb_sql(name))
    assert expected.num_rows
    with settings(spark, ALTERNATE_SESSION_CONF):
        assert_same_rows(QUERIES[name](spark, odd_folder), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_folder, name):
    assert QUERIES[name](spark, empty_folder).collect() == []


@pytest.mark.parametrize("line", LINES, ids=lambda line: line.name)
def test_single_rule_queries_match_failures_filtered_by_rule(spark, folder, line):
    failures_sql = duckdb_sql(
        {"property": "building_failures", "auto": "vehicle_errors"}[line.name]
    )
    for rule in line.rules:
        columns = ", ".join(
            ["row_id, rule_no, as_of, member_id, error_type", *rule.check.columns]
        )
        expected_sql = (
            f"SELECT {columns} FROM ({failures_sql}) WHERE rule_no = {rule.number}"
        )
        assert_same_rows(
            QUERIES[rule.name](spark, folder), run_sql(folder, expected_sql)
        )
