"""The two coverage lines, property and auto, and their line-specific configuration."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from schedule_audit.layouts import (
    BUILDING_EXPORT_LAYOUT,
    UNDECLARED_COLUMN,
    VEHICLE_EXPORT_LAYOUT,
    Layout,
)
from schedule_audit.operators.reshape import union_labelled
from schedule_audit.rules.buildings import BUILDING_RULES
from schedule_audit.rules.checks import Rule
from schedule_audit.rules.vehicles import VEHICLE_RULES


@dataclass(frozen=True, eq=False)
class Line:
    """A line of coverage: its asset type, export file, layout and validation rules."""

    name: str
    asset: str
    export_name: str
    id_column: str
    layout: Layout
    rules: tuple[Rule, ...]

    def record_columns(self, df: DataFrame) -> list[str]:
        """Return the export's column names, plus `UNDECLARED_COLUMN` if `df` has it."""
        return [*self.layout.names, *({UNDECLARED_COLUMN} & set(df.columns))]


PROPERTY = Line(
    "property",
    "building",
    "Buildings.xls",
    "asset_id",
    BUILDING_EXPORT_LAYOUT,
    BUILDING_RULES,
)
AUTO = Line(
    "auto",
    "vehicle",
    "VehiclesList.xls",
    "vehicle_id",
    VEHICLE_EXPORT_LAYOUT,
    VEHICLE_RULES,
)
LINES = (PROPERTY, AUTO)
EXPORT_NAMES = [line.export_name for line in LINES]

RuleSets = Mapping[Line, Sequence[Rule]]
BUILT_IN_RULES: RuleSets = {line: line.rules for line in LINES}


def union_across_lines(build_df: Callable[[Line], DataFrame]) -> DataFrame:
    """Union the results of `build_df` for both lines, adding a leading `line` column."""
    return union_labelled("line", {line.name: build_df(line) for line in LINES})
