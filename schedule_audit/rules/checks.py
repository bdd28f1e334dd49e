"""The `Rule` definition and the supported check types.

A row fails a check only when its `failure` expression is true, so nulls pass unless the check
specifies otherwise.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Literal, get_args

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, isnull, lit

Value = str | int | float | date
NullPolicy = Literal["pass", "fail", "match"]


@dataclass(frozen=True)
class Required:
    """Check that none of the columns is null. Empty strings pass."""

    columns: Sequence[str]

    def failure(self) -> Column:
        return any_null(self.columns)


@dataclass(frozen=True)
class _SingleColumnCheck:
    column: str

    @property
    def columns(self) -> Sequence[str]:
        return (self.column,)


@dataclass(frozen=True)
class InRange(_SingleColumnCheck):
    """Check that the value is between `low` and `high` inclusive, or is an `exempt` sentinel.

    Strings are parsed as SQL expressions, so a bound can depend on the run: `"year(as_of) + 2"`.
    """

    low: Value
    high: Value
    exempt: Sequence[Value] = ()

    def failure(self) -> Column:
        low, high, *exempt = (
            expr(bound) if isinstance(bound, str) else lit(bound)
            for bound in (self.low, self.high, *self.exempt)
        )
        value = col(self.column)
        return ~(value.between(low, high) | value.isin(exempt))


@dataclass(frozen=True)
class OneOf(_SingleColumnCheck):
    """Check that the value equals one of `values`."""

    values: Sequence[Value]
    null_fails: bool = False

    def failure(self) -> Column:
        return coalesce(~col(self.column).isin(*self.values), lit(self.null_fails))


@dataclass(frozen=True)
class Matches(_SingleColumnCheck):
    """Check that the regex `pattern` matches somewhere in the string."""

    pattern: str
    null_fails: bool = False

    def failure(self) -> Column:
        return coalesce(~_regex_search(self.column, self.pattern), lit(self.null_fails))


@dataclass(frozen=True)
class ContainsAny(_SingleColumnCheck):
    """Check that the string contains at least one of the literal `phrases`."""

    phrases: Sequence[str]
    null_fails: bool = False

    def failure(self) -> Column:
        return Matches(
            self.column, build_phrase_regex(self.phrases), self.null_fails
        ).failure()


@dataclass(frozen=True)
class NotMatches(_SingleColumnCheck):
    """Check that the regex `pattern` does not match anywhere in the string."""

    pattern: str

    def failure(self) -> Column:
        return _regex_search(self.column, self.pattern)


@dataclass(frozen=True)
class FailsWhen:
    """A custom row-level failure condition, given as a boolean column or SQL expression."""

    condition: Column | str
    columns: Sequence[str] = ()

    def failure(self) -> Column:
        return (
            expr(self.condition) if isinstance(self.condition, str) else self.condition
        )


@dataclass(frozen=True)
class Unique:
    """Check that no earlier row in the same run has the same key.

    Keys containing a null always `pass`, always `fail`, or `match` using null-safe equality.
    This is the only cross-row check; `operators.validation` performs the duplicate lookup.
    """

    columns: Sequence[str]
    nulls: NullPolicy = "pass"

    def __post_init__(self) -> None:
        if self.nulls not in get_args(NullPolicy):
            raise ValueError(
                f"nulls must be one of {get_args(NullPolicy)}, not {self.nulls!r}"
            )

    def failure(self, is_duplicate: Column) -> Column:
        if self.nulls == "fail":
            return is_duplicate | any_null(self.columns)
        return is_duplicate


Check = (
    Required | InRange | OneOf | Matches | ContainsAny | NotMatches | FailsWhen | Unique
)


@dataclass(frozen=True)
class Rule:
    """A numbered check with the label shown in reports.

    `when` is an optional SQL predicate that restricts the rule to matching rows.
    """

    number: int
    name: str
    label: str
    check: Check
    when: str | None = None


def get_row_level_rules(rules: Iterable[Rule]) -> tuple[Rule, ...]:
    """Return the rules that can be evaluated on a single row, and therefore also on a stream."""
    return tuple(rule for rule in rules if not isinstance(rule.check, Unique))


def sort_rules_by_number(*rules: Rule) -> tuple[Rule, ...]:
    """Return the rules sorted by ascending rule number."""
    return tuple(sorted(rules, key=lambda rule: rule.number))


def any_null(columns: Iterable[str]) -> Column:
    """Return a boolean column that is true when any of the columns is null."""
    return reduce(operator.or_, map(isnull, columns))


def build_phrase_regex(phrases: Iterable[str]) -> str:
    """Build a regex that matches any of the literal phrases."""
    return "|".join(map(re.escape, phrases))


def _regex_search(column: str, pattern: str) -> Column:
    # (?d) enables Java's UNIX_LINES mode, where a dot matches everything except a line feed.
    return col(column).rlike(f"(?d){pattern}")
