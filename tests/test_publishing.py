import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from schedule_audit.catalog import duckdb_sql
from schedule_audit.lines import AUTO, LINES, PROPERTY
from schedule_audit.plans.publishing.audit import AuditInputs, audit, audit_and_publish
from schedule_audit.plans.publishing.backfill import Backfill
from schedule_audit.plans.publishing.feeds import build_building_feed
from schedule_audit.plans.publishing.publisher import Publisher, snapshot_same_day_rerun
from schedule_audit.plans.publishing.report import SECTIONS
from schedule_audit.plans.publishing.straight_through import load_members
from schedule_audit.plans.publishing.undeclared import carry_undeclared_columns
from schedule_audit.plans.publishing.warehouse import BuildingWarehouse
from schedule_audit.plans.reconciliation.gate import BlockPolicy, compute_gate_decisions
from schedule_audit.sinks.csv_feed import LatestCsvFeed
from schedule_audit.sinks.dated import DatePartitionedTable
from schedule_audit.sources.tables import Tables
from tests import brute_force
from tests.odd_tables import RUNS
from tests.records import (
    APRIL,
    JUNE,
    MAY,
    building,
    make_export_file,
    render_html_table,
    roster,
    make_summary_page,
    vehicle,
    write_tables,
)
from tests.support import assert_same_rows, read_rows, run_sql, to_sorted_tuples

TERRITORY = [{"member_id": "001", "county": "Bell", "wind_territory": "2"}]
SIGN_IN_PAGE = {
    "file_name": AUTO.export_name,
    "html": "<form>Sign in</form>",
    "download_id": 2,
}


def get_file_mtimes(folder):
    """Map each data file to its modification time, to detect whether an output was rewritten."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def read_csv_records(folder):
    return [
        record
        for part_file in Path(folder).rglob("*.csv")
        for record in csv.DictReader(part_file.read_text(encoding="utf-8").splitlines())
    ]


def build_audit_inputs(tables):
    documents = tables.export_files(), tables.summary_pages()
    return AuditInputs(*documents, tables.rosters(), tables.territory())


@pytest.fixture
def audit_vehicles(tables_of, tmp_path):
    """Provide a function that audits May and June vehicle exports and returns the feed's manifest rows."""

    def run_audit(june_members, in_force_members, **options):
        tables = tables_of(
            export_files=[
                make_export_file(AUTO, [vehicle()], as_of=MAY),
                make_export_file(
                    AUTO, [vehicle(member_id=member) for member in june_members]
                ),
            ],
            auto_roster=roster("001", as_of=MAY) + roster(*in_force_members),
        )
        inputs = build_audit_inputs(tables)
        manifest_df = audit(inputs, str(tmp_path), **options).manifest.filter(
            "output = 'vehicle_csv'"
        )
        return to_sorted_tuples(manifest_df, "as_of", "row_count", "written")

    return run_audit


@pytest.mark.parametrize(
    ("exported", "in_force", "both", "either"),
    [
        (["1"], ["1", "1"], False, False),
        (["1"], ["1", "2"], False, True),
        (["1", "3"], ["1"], False, True),
        (["1", "3"], ["1", "2"], True, True),
        (["1", None], ["1", None], True, True),
    ],
)
def test_gate_policies(tables_of, exported, in_force, both, either):
    tables = tables_of(
        vehicle_rows=[vehicle(member_id=member) for member in exported],
        auto_roster=roster(*in_force) + roster("9", as_of=MAY),
    )
    for policy, blocked in {BlockPolicy.BOTH: both, BlockPolicy.EITHER: either}.items():
        assert compute_gate_decisions(
            tables.vehicles(), tables.roster(AUTO), policy
        ) == {JUNE: blocked}


def test_audit_of_export_files_matches_audit_of_parsed_rows(spark, folder, tmp_path):
    files = brute_force.get_current_landings(read_rows(folder, "export_files"))
    other_table_names = ("summary_pages", "property_roster", "auto_roster", "territory")
    tables = {name: read_rows(folder, name) for name in other_table_names}
    for line in LINES:
        (date_col,) = line.layout.dates
        rows = brute_force.export_rows(files, line)
        rows.sort(key=lambda row: (row["download_id"], row["src_row"]))
        tables[f"{line.asset}_rows"] = [
            row | {date_col: row[date_col] and str(row[date_col])} for row in rows
        ]
    sql_result = run_sql(
        write_tables(tmp_path, **tables), duckdb_sql("audit_backfill_restart")
    )
    row_counts = {
        (row["as_of"], row["output"]): row["row_count"]
        for row in sql_result.to_pylist()
    }

    feeds = [f"{line.asset}_{kind}" for line in LINES for kind in ("snapshot", "csv")]
    expected = []
    for run_date in {file["as_of"] for file in files}:
        for output in [*SECTIONS, *feeds]:
            key = run_date, output.replace("_csv", "_snapshot")
            expected.append(
                (run_date, output, row_counts.get(key, 0), key in row_counts)
            )
    assert {written for *_, written in expected} == {True, False}
    assert to_sorted_tuples(audit_and_publish(spark, folder)) == sorted(expected)


def test_audit_is_idempotent(audit_vehicles, tmp_path):
    for _ in range(2):
        assert audit_vehicles(["1", "1"], ["1"]) == [(MAY, 1, True), (JUNE, 2, True)]
        as_of_dates = [
            row["AsofDate"] for row in read_csv_records(tmp_path / "vehicle_csv")
        ]
        assert as_of_dates == 2 * ["06/30/2024"]
        assert pq.read_table(tmp_path / "vehicle_snapshot").num_rows == 3
        assert pq.read_table(tmp_path / "report" / "Vehicle Errors").num_rows == 1


def test_blocked_run_is_reported_and_leaves_feed_unchanged(audit_vehicles, tmp_path):
    audit_vehicles(["1"], ["1"], runs=[MAY])
    mtimes_before = get_file_mtimes(tmp_path / "vehicle_csv") | get_file_mtimes(
        tmp_path / "vehicle_snapshot"
    )
    assert audit_vehicles(["1"], ["2"], runs=[JUNE]) == [(JUNE, 0, False)]
    assert audit_vehicles(["1"], [], runs=[JUNE], policy=BlockPolicy.EITHER) == [
        (JUNE, 0, False)
    ]
    assert (
        get_file_mtimes(tmp_path / "vehicle_csv")
        | get_file_mtimes(tmp_path / "vehicle_snapshot")
        == mtimes_before
    )
    assert pq.read_table(tmp_path / "report" / "vehicle_in_download").num_rows == 1


def test_reprocessing_older_run_does_not_overwrite_newer_csv(audit_vehicles, tmp_path):
    audit_vehicles(["1"], ["1"])
    assert audit_vehicles(["1"], ["1"], runs=[MAY]) == [(MAY, 0, False)]
    assert (
        "the CSV of 2024-06-30 is newer"
        in pq.read_table(tmp_path / "manifest")["note"].to_pylist()
    )
    assert [row["AsofDate"] for row in read_csv_records(tmp_path / "vehicle_csv")] == [
        "06/30/2024"
    ]


@pytest.mark.parametrize(
    ("june_files", "options", "reason"),
    [
        ([SIGN_IN_PAGE], {}, "no export holds a table"),
        (
            [make_export_file(AUTO, [])],
            {"policy": BlockPolicy.EITHER},
            "the exports have no rows",
        ),
        (
            [SIGN_IN_PAGE, make_export_file(AUTO, [vehicle()])],
            {"strict": True},
            "lack a readable export",
        ),
    ],
)
def test_failed_download_keeps_previous_csv_and_logs_reason(
    tables_of, tmp_path, caplog, june_files, options, reason
):
    tables = tables_of(
        export_files=[make_export_file(AUTO, [vehicle()], as_of=MAY), *june_files],
        auto_roster=roster("001", as_of=MAY) + roster("001"),
    )
    decisions_df = audit(build_audit_inputs(tables), str(tmp_path), **options).decisions
    (june_decision,) = decisions_df.filter(
        f"line = 'auto' AND as_of = '{JUNE}'"
    ).collect()
    assert reason in june_decision.reason and reason in caplog.text
    assert (june_decision.csv_as_of, june_decision.csv_rows) == (MAY, 1)
    assert [row["AsofDate"] for row in read_csv_records(tmp_path / "vehicle_csv")] == [
        "05/31/2024"
    ]


def test_multi_run_audit_stores_full_manifest_and_writes_csv_once(
    tables_of, tmp_path, monkeypatch
):
    files = [
        make_export_file(AUTO, [vehicle()], as_of=JUNE.replace(day=day))
        for day in range(1, 13)
    ]
    written_feeds = []
    original_replace = LatestCsvFeed.replace

    def spy_replace(self, df):
        written_feeds.append(Path(self.path).name)
        return original_replace(self, df)

    monkeypatch.setattr(LatestCsvFeed, "replace", spy_replace)
    audit(build_audit_inputs(tables_of(export_files=files)), str(tmp_path))
    assert pq.read_table(tmp_path / "manifest").num_rows == 12 * 11
    assert pq.read_table(tmp_path / "decisions").num_rows == 12 * 2
    assert written_feeds == ["vehicle_csv"]


def test_audit_rejects_run_date_without_files(audit_vehicles, tmp_path):
    with pytest.raises(ValueError, match="2024-04-30"):
        audit_vehicles(["1"], ["1"], runs=[APRIL, JUNE])
    assert not get_file_mtimes(tmp_path)


def test_building_outputs_match_warehouse_schema(tables_of, tmp_path):
    tables = tables_of(building_rows=[building(address_id="77")], territory=TERRITORY)
    feed_df = build_building_feed(tables.buildings(), tables.territory())
    Publisher(feed_df, PROPERTY, str(tmp_path)).publish([JUNE])
    (record,) = read_csv_records(tmp_path / "building_csv")
    fields = list(record.items())
    assert fields[:2] == [("AsofDate", "06/30/2024"), ("MemberID", "001")]
    assert fields[55:] == [
        ("County", "Bell"),
        ("Original_ID", "0"),
        ("Wind Territory", "2"),
        ("Previous_CRN", "999999"),
        ("Schedule_Date", "1/1/1900"),
        ("Campus_Type", "None"),
        ("Address_ID", "77"),
    ]
    assert {"Expr1", "Expr2", "Expr3", "Latitude", "Longitude", "AutoSprinkler"} <= set(
        record
    )
    assert pq.read_table(tmp_path / "building_snapshot").column_names == [
        *record,
        "as_of",
    ]


def test_building_feed_rejects_schedule_with_missing_column(tables_of):
    tables = tables_of()
    with pytest.raises(ValueError, match="missing columns: roof_age"):
        build_building_feed(tables.buildings().drop("roof_age"), tables.territory())


def test_rerun_overwrites_only_latest_partition(spark, folder):
    files = [
        f
        for f in read_rows(folder, "export_files")
        if f["file_name"] == AUTO.export_name
    ]
    latest_date = max(file["as_of"] for file in files)
    expected_files = [
        file
        for file in brute_force.get_current_landings(files, min)
        if file["as_of"] < latest_date
    ]
    expected_files += [
        file
        for file in brute_force.get_current_landings(files)
        if file["as_of"] == latest_date
    ]
    rows_by_run_and_member = brute_force.group(
        brute_force.export_rows(expected_files, AUTO),
        lambda row: (row["as_of"], row["member_id"]),
    )
    expected = [
        {
            "as_of": run_date,
            "member_id": member_id,
            "row_count": len(rows),
            "total_purchase_price": sum(row["purchase_price"] or 0 for row in rows),
        }
        for (run_date, member_id), rows in rows_by_run_and_member.items()
    ]
    assert_same_rows(snapshot_same_day_rerun(spark, folder), expected)


@pytest.mark.parametrize(
    ("sink", "output"),
    [
        (DatePartitionedTable, "Property Errors"),
        (LatestCsvFeed, "building_csv"),
        (DatePartitionedTable, "finished"),
    ],
)
def test_backfill_resumes_after_crash_without_rewriting_completed_outputs(
    spark, odd_folder, tmp_path, monkeypatch, sink, output
):
    tables = Tables(spark, odd_folder)
    original_replace = sink.replace
    assert Backfill(tables, str(tmp_path)).run(stop_at=RUNS[1]) == RUNS[:1]
    first_run_mtimes = get_file_mtimes(
        tmp_path / "report" / "Property Errors" / f"as_of={RUNS[0]}"
    )

    def crash_at_output(self, *args):
        if self.path.endswith(output):
            raise ConnectionError
        return original_replace(self, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(sink, "replace", crash_at_output)
        Backfill(tables, str(tmp_path)).run()

    completed_mtimes = get_file_mtimes(tmp_path / "report") | get_file_mtimes(
        tmp_path / "building_snapshot"
    )
    resumed_backfill = Backfill(tables, str(tmp_path))
    assert resumed_backfill.run(runs_per_step=3) == tables.archived_runs()[1:]
    assert resumed_backfill.run() == []
    assert (
        get_file_mtimes(tmp_path / "report" / "Property Errors" / f"as_of={RUNS[0]}")
        == first_run_mtimes
    )
    assert completed_mtimes.items() <= get_file_mtimes(tmp_path).items()
    expected = run_sql(odd_folder, duckdb_sql("audit_backfill_restart"))
    assert_same_rows(resumed_backfill.stored_outputs(), expected)


def test_warehouse_upsert_overwrites_with_nulls_and_soft_deletes(tables_of, tmp_path):
    tables = tables_of(
        building_rows=[
            building(asset_id="kept", as_of=MAY),
            building(asset_id="sold", as_of=MAY),
            building(asset_id="kept", building_value=None),
            building(asset_id=None),
        ],
        territory=TERRITORY,
    )
    warehouse = BuildingWarehouse(tables, str(tmp_path))
    warehouse.merge(MAY)
    assert warehouse.load() == [JUNE]
    assert warehouse.load() == []
    with pytest.raises(Exception, match="a run after 2024-05-31 is merged already"):
        warehouse.merge(MAY)
    columns = "asset_id", "building_value", "first_as_of", "last_as_of", "active"
    assert to_sorted_tuples(warehouse.table.read(), *columns) == [
        ("kept", None, MAY, JUNE, True),
        ("sold", 100, MAY, MAY, False),
    ]
    assert to_sorted_tuples(warehouse.unidentified.read(), "row_id", "as_of") == [
        (4, JUNE)
    ]


def test_warehouse_load_removes_its_intermediate_versions(tables_of, tmp_path):
    rows = [building(as_of=run_date) for run_date in (APRIL, MAY, JUNE)]
    tables = tables_of(building_rows=rows, territory=TERRITORY)
    BuildingWarehouse(tables, str(tmp_path)).merge(APRIL)
    assert BuildingWarehouse(tables, str(tmp_path)).load() == [MAY, JUNE]
    assert {path.name for path in (tmp_path / "buildings").iterdir()} == {
        "version=1",
        "version=3",
    }


def test_invalid_schedule_is_quarantined_and_last_valid_one_is_kept(
    tables_of, tmp_path
):
    tables = tables_of(
        vehicle_rows=[vehicle(as_of=MAY, purchase_price=5), vehicle(model_year=1900)],
        auto_roster=roster("001", as_of=MAY) + roster("001"),
        summary_pages=[
            make_summary_page(vehicles=1, as_of=run_date) for run_date in (MAY, JUNE)
        ],
    )
    for _ in range(2):
        status_df = load_members(tables, str(tmp_path))
        assert to_sorted_tuples(status_df) == [
            ("auto", "001", JUNE, "errors", MAY, 1, 5)
        ]
    (quarantined_row,) = pq.read_table(tmp_path / "vehicle_review").to_pylist()
    assert (quarantined_row["model_year"], quarantined_row["verdict"]) == (
        1900,
        "errors",
    )


def test_undeclared_columns_propagate_to_errors_mismatches_and_feeds(spark, tables_of):
    vehicles = [
        ["Vehicle ID", "Colour", "Member ID", "REMARKS", "Colour", None, "Vehicle ID"],
        *[["V1", "red", "001", None, "second", "unnamed", "declared"]] * 2,
        ["V1", "red", "001", 'a "b"'],
    ]
    buildings = [["MemberID", "a.b"], ["001", "x"]]
    files = [
        {"file_name": line.export_name, "html": render_html_table(rows)}
        for line, rows in {AUTO: vehicles, PROPERTY: buildings}.items()
    ]
    tables = tables_of(
        export_files=files, property_roster=roster("001"), territory=2 * TERRITORY
    )
    assert to_sorted_tuples(
        carry_undeclared_columns(spark, tables.folder).drop("as_of")
    ) == [
        ("auto", "errors", "V1", "Colour", "red", 5),
        ("auto", "errors", "V1", "REMARKS", 'a "b"', 2),
        ("auto", "feed", "V1", "Colour", "red", 3),
        ("auto", "feed", "V1", "REMARKS", 'a "b"', 1),
        ("auto", "uncovered", "V1", "Colour", "red", 2),
        ("auto", "uncovered", "V1", "REMARKS", 'a "b"', 1),
        ("property", "errors", None, "a.b", "x", 6),
        ("property", "feed", None, "a.b", "x", 2),
    ]
