"""Named queries: functions of a session and a data folder that can be run by name."""

from __future__ import annotations

import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("schedule_audit.plans", "schedule_audit.streaming")
_queries: dict[str, Query] = {}


def query(function: Query) -> Query:
    """List a function in the catalog under its own name."""
    _queries[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Every named query."""
    for package in map(import_module, _QUERY_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            import_module(module.name)
    return dict(sorted(_queries.items()))


def duckdb_sql(name: str) -> str | None:
    """The DuckDB statement in `<name>.sql`, or None if SQL cannot state that result.

    Within a file, `{{other}}` stands for the statement in `other.sql` as a subquery.
    """
    return _expand_sql(name) if name in _find_sql_files() else None


def _expand_sql(name: str) -> str:
    text = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda other: f"(\n{_expand_sql(other[1])})", text)


@cache
def _find_sql_files() -> dict[str, Path]:
    folders = (
        Path(import_module(package).__file__).parent for package in _QUERY_PACKAGES
    )
    return {path.stem: path for folder in folders for path in folder.rglob("*.sql")}
