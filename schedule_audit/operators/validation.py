"""Apply validation rules to a table.

All row-level rules are evaluated in a single projection. Only a `Unique` check needs more work: it
aggregates its key columns and joins the duplicate keys back to just the candidate rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    isnull,
    lit,
    sort_array,
    when,
)

from schedule_audit.layouts import ARCHIVE_ORDER
from schedule_audit.operators.duplicates import to_sort_key, find_duplicate_keys
from schedule_audit.operators.joins import sparse_join
from schedule_audit.rules.checks import (
    FailsWhen,
    InRange,
    Rule,
    Unique,
    sort_rules_by_number,
    get_row_level_rules,
)

_PASSED_RULE_NO = 0


def tag_violations(
    df: DataFrame, rules: Sequence[Rule], order_by: Sequence[str] = ARCHIVE_ORDER
) -> DataFrame:
    """Return one row per input row and failed rule, with `rule_no`, `rule_name` and `error_type`.

    `order_by` is the file order within a run, which determines the first row of a duplicate key.
    """
    return (
        with_failed_rules(df, rules, order_by)
        # With a plain `explode`, Spark would add a filter that evaluates every rule a second time.
        .withColumn("rule_no", explode_outer("failed_rules"))
        .filter("rule_no IS NOT NULL")
        .drop("failed_rules")
        .withColumns(
            {
                "rule_name": get_failed_rule_value(rules, lambda rule: rule.name).cast(
                    "string"
                ),
                "error_type": get_failed_rule_value(
                    rules, lambda rule: rule.label
                ).cast("string"),
            }
        )
    )


def with_failed_rules(
    df: DataFrame, rules: Sequence[Rule], order_by: Sequence[str] = ARCHIVE_ORDER
) -> DataFrame:
    """Add `failed_rules`, a sorted array of the rule numbers the row fails (empty if none)."""
    _validate_rule_definitions(df, rules)
    rule_results = (
        when(rule.check.failure() & _rule_condition(rule), rule.number).otherwise(
            _PASSED_RULE_NO
        )
        for rule in sort_rules_by_number(*get_row_level_rules(rules))
    )
    rule_numbers = array(*rule_results).cast("array<int>")
    checked_df = df.withColumn(
        "failed_rules", array_remove(rule_numbers, _PASSED_RULE_NO)
    )
    for rule in rules:
        if isinstance(rule.check, Unique):
            checked_df = _check_unique(checked_df, df, rule, to_sort_key(order_by))
    return checked_df


def get_failed_rule_value(
    rules: Sequence[Rule], value_fn: Callable[[Rule], Column | str]
) -> Column:
    """Return `value_fn(rule)` for the failed rule of each row from `tag_violations`."""
    rule_no = col("rule_no")
    return coalesce(
        *(when(rule_no == rule.number, value_fn(rule)) for rule in rules), lit(None)
    )


def tested_value(rule: Rule) -> Column:
    """Return the column checked by a single-column rule."""
    return col(rule.check.columns[0])


def null_fields(rule: Rule) -> Column:
    """Return an array of the names of the rule's columns that are null."""
    return array_compact(
        array(*(when(isnull(name), name) for name in rule.check.columns))
    )


def _check_unique(
    checked_df: DataFrame, source_df: DataFrame, rule: Rule, sort_key: Column
) -> DataFrame:
    """Apply a `Unique` rule and record its violations in `failed_rules`.

    This runs after the row-level rules, so that columns only they read are never shuffled.
    """
    keys = ["as_of", *rule.check.columns]
    failed_rules = col("failed_rules")
    duplicate_keys = find_duplicate_keys(
        source_df.filter(_rule_condition(rule)), keys, F.min(sort_key).alias("_first")
    )
    is_violation = rule.check.failure(sort_key > col("_first")) & _rule_condition(rule)
    updated_failed_rules = sort_array(concat(failed_rules, lit([rule.number])))
    match_nulls = rule.check.nulls == "match"
    return (
        sparse_join(checked_df, duplicate_keys, keys, match_nulls=match_nulls)
        .withColumn(
            "failed_rules",
            when(is_violation, updated_failed_rules).otherwise(failed_rules),
        )
        .drop("_first")
    )


def _rule_condition(rule: Rule) -> Column:
    return expr(rule.when or "true")


def _validate_rule_definitions(df: DataFrame, rules: Sequence[Rule]) -> None:
    if (
        not len(rules)
        == len({rule.number for rule in rules})
        == len({rule.name for rule in rules})
    ):
        raise ValueError("every rule needs a number and a name of its own")
    for rule in rules:
        if rule.number <= _PASSED_RULE_NO:
            raise ValueError(f"rule {rule.name!r} needs a positive number")
        unknown_columns = sorted(set(rule.check.columns) - set(df.columns))
        if unknown_columns:
            raise ValueError(
                f"rule {rule.name!r} names unknown columns: {', '.join(unknown_columns)}"
            )
        try:
            for expression in _get_custom_expressions(rule):
                df.select(expression)
        except AnalysisException as error:
            raise ValueError(
                f"rule {rule.name!r} does not fit: {error.getMessage()}"
            ) from error


def _get_custom_expressions(rule: Rule) -> Iterator[Column]:
    """Yield the rule's expressions that may contain arbitrary SQL and reference other columns."""
    if rule.when:
        yield expr(rule.when)
    if isinstance(rule.check, InRange | FailsWhen):
        yield rule.check.failure()
