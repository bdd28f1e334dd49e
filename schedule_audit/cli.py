"""Validate, reconcile and publish insurance asset schedules."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from schedule_audit.catalog import all_queries
from schedule_audit.cluster import scratch_space, materialize
from schedule_audit.layouts import load_header_map
from schedule_audit.lines import AUTO, BUILT_IN_RULES, LINES, PROPERTY, Line
from schedule_audit.operators.validation import tag_violations
from schedule_audit.plans.publishing.audit import (
    AuditInputs,
    audit,
    snapshot_landed_documents,
)
from schedule_audit.plans.publishing.backfill import Backfill
from schedule_audit.plans.publishing.straight_through import load_members
from schedule_audit.plans.publishing.warehouse import BuildingWarehouse
from schedule_audit.plans.reconciliation.gate import BlockPolicy
from schedule_audit.rules.config import load_rules
from schedule_audit.session import build_session
from schedule_audit.sources.database import (
    ROSTER_QUERIES,
    Database,
    read_roster,
    read_territory,
)
from schedule_audit.sources.tables import Tables
from schedule_audit.streaming.jobs import STREAM_JOBS, StreamingTables
from schedule_audit.streaming.replay import process_available_data

_LINES_BY_NAME = {line.name: line for line in LINES}

Command = Callable[[Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in `argv`, which defaults to the process's command-line arguments.

    Intermediate data written outside the `--out` directory is deleted when the command exits.
    """
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with nullcontext() if options.command is _list else scratch_space(build_session()):
        options.command(options)


def _audit(options: Namespace) -> None:
    """Audit landed exports, write the error report and publish the feeds that pass the gate."""
    if not (options.data or options.landing_area and options.database):
        raise SystemExit("audit needs --data, or both --landing-area and --database")
    spark = build_session()
    keep_undeclared = options.keep_undeclared
    tables = Tables(spark, options.data)
    if options.landing_area:
        documents = snapshot_landed_documents(spark, options.landing_area, options.runs)
    else:
        documents = tables.export_files(), tables.summary_pages()
    if options.database:
        members = _fetch_members(spark, options.database, keep_undeclared)
    else:
        members = tables.rosters(keep_undeclared=keep_undeclared), tables.territory()
    paths = {PROPERTY: options.building_headers, AUTO: options.vehicle_headers}
    header_maps = {line: load_header_map(path) for line, path in paths.items() if path}
    audit_result = audit(
        AuditInputs(*documents, *members, header_maps),
        options.out,
        options.runs,
        strict=options.strict,
        whole_runs_only=options.whole_runs_only,
        keep_undeclared=keep_undeclared,
        **_get_publish_options(options),
    )
    for summary_df in audit_result:
        _show_all_rows(summary_df)


def _backfill(options: Namespace) -> None:
    """Write reports and publish feeds for all unfinished archived runs."""
    job = Backfill(
        Tables(build_session(), options.data),
        options.out,
        **_get_publish_options(options),
    )
    job.run(stop_at=options.stop_at)
    _show_all_rows(materialize(job.stored_outputs()).orderBy("as_of", "output"))


def _load(options: Namespace) -> None:
    """Merge new archived runs that pass the gate into the warehouse buildings table."""
    warehouse = BuildingWarehouse(Tables(build_session(), options.data), options.out)
    for run in warehouse.load(options.block_on):
        print(f"merged {run}")


def _load_members(options: Namespace) -> None:
    """Load each member's new error-free schedules and quarantine the rest for review."""
    status_df = load_members(Tables(build_session(), options.data), options.out)
    _show_all_rows(
        materialize(status_df.groupBy("line", "verdict").count()).orderBy(
            "line", "verdict"
        )
    )


def _follow(options: Namespace) -> None:
    """Run a streaming job on the files in the data directory, either once or continuously."""
    streaming_tables = StreamingTables(build_session(), options.data, options.since)
    job = STREAM_JOBS[options.job](streaming_tables, options.out)
    if options.every:
        job.writer().trigger(processingTime=options.every).start().awaitTermination()
    else:
        process_available_data(job)
        _write_or_show(job.read(), None, options.show)


def _check(options: Namespace) -> None:
    """Validate a coverage line's archived rows against a custom rule file."""
    schedule_df = Tables(build_session(), options.data).schedule(
        _LINES_BY_NAME[options.line]
    )
    violations_df = tag_violations(schedule_df, load_rules(options.rules))
    report_df = violations_df.select(
        "row_id", "as_of", "member_id", "rule_name", "error_type"
    )
    _write_or_show(report_df, options.out, options.show)


def _query(options: Namespace) -> None:
    """Run a named query."""
    result_df = all_queries()[options.name](build_session(), options.data)
    _write_or_show(result_df, options.out, options.show)


def _list(options: Namespace) -> None:
    """List the named queries."""
    entries = (
        f"{name:30} {func.__doc__.splitlines()[0]}"
        for name, func in all_queries().items()
    )
    print("\n".join(entries))


def _get_publish_options(options: Namespace) -> dict[str, Any]:
    """Return the gate policy and rule sets for a publishing command as keyword arguments."""
    paths = {PROPERTY: options.building_rules, AUTO: options.vehicle_rules}
    extended = {
        line: load_rules(path, after=line.rules) for line, path in paths.items() if path
    }
    return {"policy": options.block_on, "rules": {**BUILT_IN_RULES, **extended}}


def _fetch_members(
    spark: SparkSession, config_path: Path, keep_undeclared: bool
) -> tuple[dict[Line, DataFrame], DataFrame]:
    """Read the rosters and the territory lookup from the database.

    The database can change mid-job, so they are materialized to give all steps the same snapshot.
    """
    config = json.loads(config_path.read_text(encoding="utf-8"))
    db_kwargs = {key: config[key] for key in config.keys() & {"options", "connections"}}
    database = Database(spark, config["url"], **db_kwargs)
    sql_dir = (
        config_path.parent / config["queries"]
        if "queries" in config
        else ROSTER_QUERIES
    )

    def fetch_roster(line: Line) -> DataFrame:
        return read_roster(
            database, sql_dir / f"{line.name}.sql", keep_undeclared=keep_undeclared
        )

    territory_df = read_territory(database, config["territory_table"])
    return {line: materialize(fetch_roster(line)) for line in LINES}, materialize(
        territory_df
    )


def _write_or_show(df: DataFrame, output_path: str | None, num_rows: int) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(num_rows, truncate=60)


def _show_all_rows(summary_df: DataFrame) -> None:
    """Print a summary in full. Intended for DataFrames with only a few rows per run."""
    summary_df.show(summary_df.count(), truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="schedule-audit", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, func: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(command=func)
        return subparser

    data_opt = _build_shared_option(
        "--data", required=True, help="the folder with the input tables"
    )
    out_opt = _build_shared_option(
        "--out", required=True, help="the job's own folder, the same for every run"
    )
    result_opt = _build_shared_option(
        "--out", help="a new Parquet folder for the result; else its start is shown"
    )
    show_opt = _build_shared_option(
        "--show", type=int, default=100, metavar="ROWS", help="how many rows to show"
    )
    gate_opt = _build_shared_option(
        "--block-on",
        type=BlockPolicy,
        choices=list(BlockPolicy),
        default=BlockPolicy.BOTH,
        help="which kinds of coverage mismatch block a feed (default: both together)",
    )
    rule_opts = [
        _build_shared_option(
            f"--{line.asset}-rules",
            type=Path,
            help="a JSON file of further rules to report",
        )
        for line in LINES
    ]

    audit_parser = add_command("audit", _audit, out_opt, gate_opt, *rule_opts)
    audit_parser.add_argument(
        "--data", help="the folder with the tables that no other option supplies"
    )
    audit_parser.add_argument(
        "--runs",
        nargs="+",
        type=date.fromisoformat,
        help="the dates to audit (default: all)",
    )
    for flag, help_text in {
        "--whole-runs-only": "hold back a feed of which any download failed",
        "--strict": "likewise, and stop on any unreadable cell",
        "--keep-undeclared": "carry unknown export and roster columns into the outputs",
    }.items():
        audit_parser.add_argument(flag, action="store_true", help=help_text)
    for line in LINES:
        audit_parser.add_argument(
            f"--{line.asset}-headers", type=Path, help="a JSON header map"
        )
    audit_parser.add_argument(
        "--landing-area", help="take exports and summary pages from this folder"
    )
    audit_parser.add_argument(
        "--database",
        type=Path,
        help="take rosters and lookup from the database in this JSON file",
    )

    backfill_parser = add_command(
        "backfill", _backfill, data_opt, out_opt, gate_opt, *rule_opts
    )
    backfill_parser.add_argument(
        "--stop-at",
        type=date.fromisoformat,
        help="end after this run's report, before its feeds",
    )

    add_command("load", _load, data_opt, out_opt, gate_opt)
    add_command("load-members", _load_members, data_opt, out_opt)

    follow_parser = add_command("follow", _follow, data_opt, out_opt, show_opt)
    follow_parser.add_argument("job", choices=STREAM_JOBS)
    follow_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    follow_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="pass over the closed runs before this date",
    )

    check_parser = add_command("check", _check, data_opt, result_opt, show_opt)
    check_parser.add_argument("line", choices=_LINES_BY_NAME)
    check_parser.add_argument("rules", type=Path, help="a JSON file of rules")

    query_parser = add_command("query", _query, data_opt, result_opt, show_opt)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="as `list` shows it"
    )

    add_command("list", _list)
    return parser


def _build_shared_option(flag: str, **kwargs: Any) -> ArgumentParser:
    """Build a parent parser for an option shared by several commands."""
    parent_parser = ArgumentParser(add_help=False)
    parent_parser.add_argument(flag, **kwargs)
    return parent_parser
