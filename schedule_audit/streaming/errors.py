"""Validate rows as they arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from schedule_audit.catalog import query
from schedule_audit.layouts import MEMBER_KEY
from schedule_audit.lines import PROPERTY
from schedule_audit.operators.cleaning import clean_rows
from schedule_audit.plans.validation.errors import build_error_details
from schedule_audit.rules.buildings import CONDITION_COLUMNS
from schedule_audit.rules.checks import Rule, get_row_level_rules
from schedule_audit.sources.tables import Tables
from schedule_audit.streaming.replay import Replay


class StreamingErrorsJob:
    """Validates a stream of cleaned rows and appends failures to `<folder>/errors` exactly once.

    Only row-level rules are applied. Cross-row rules are skipped because the first of two rows
    cannot be determined until all rows have arrived.
    """

    def __init__(self, rows: DataFrame, rules: Sequence[Rule], folder: str) -> None:
        self.failures = build_error_details(rows, get_row_level_rules(rules))
        self.folder = folder

    def writer(self) -> DataStreamWriter:
        return self.failures.writeStream.format("parquet").options(
            path=f"{self.folder}/errors", checkpointLocation=f"{self.folder}/progress"
        )

    def read(self) -> DataFrame:
        reader = self.failures.sparkSession.read.schema(self.failures.schema)
        return reader.parquet(f"{self.folder}/errors")


@query
def stream_building_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the building archive as a stream, validate it and return the error table."""
    archive = Tables(spark, folder).archived_rows(PROPERTY)
    replay = Replay(spark)
    validated_cols = {
        name
        for rule in get_row_level_rules(PROPERTY.rules)
        for name in rule.check.columns
    }
    columns = ["row_id", *MEMBER_KEY, *CONDITION_COLUMNS, *sorted(validated_cols)]
    buildings = clean_rows(
        replay.stream(archive, "landed_at", columns), PROPERTY.layout
    )
    return replay.run(StreamingErrorsJob(buildings, PROPERTY.rules, replay.folder))
