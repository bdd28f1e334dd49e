import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from schedule_audit.catalog import all_queries
from schedule_audit.cli import main
from schedule_audit.cluster import glob_paths, get_checkpoint_dir
from schedule_audit.lines import AUTO
from schedule_audit.streaming.jobs import STREAM_JOBS
from tests.odd_tables import RUNS
from tests.records import JUNE, MAY, building, make_export_file, roster, vehicle


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries())


def test_query_does_not_overwrite_existing_output(tables_of, tmp_path):
    data_dir = tables_of(vehicle_rows=[vehicle(model_year=1900)]).folder
    command = [
        "query",
        "vehicle_errors",
        "--data",
        data_dir,
        "--out",
        f"{tmp_path}/errors",
    ]
    main(command)
    assert pq.read_table(tmp_path / "errors")["rule_no"].to_pylist() == [2]
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)


def test_check_loads_custom_rules_from_file(tables_of, tmp_path, capsys):
    rules = [{"name": "make_missing", "kind": "required", "columns": ["make"]}]
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    data_dir = tables_of(vehicle_rows=[vehicle()]).folder
    main(["check", "auto", f"{tmp_path}/rules.json", "--data", data_dir])
    assert "make_missing" in capsys.readouterr().out


def test_audit_appends_custom_rules_after_built_in_rules(tables_of, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps([{"name": "no_make", "kind": "required", "columns": ["make"]}])
    )
    data_dir = tables_of(
        export_files=[make_export_file(AUTO, [vehicle(model_year=1900)])]
    ).folder
    main(
        [
            "audit",
            "--data",
            data_dir,
            "--out",
            str(tmp_path),
            "--vehicle-rules",
            str(rules_path),
        ]
    )
    failures = pq.read_table(tmp_path / "report/Vehicle Errors").sort_by("rule_no")
    assert failures["rule_no"].to_pylist() == [2, 6]
    assert failures["error_type"].to_pylist() == ["Vehicle- Year Error", "no_make"]


def test_strict_audit_fails_on_unparseable_cell(tables_of, tmp_path):
    data_dir = tables_of(
        export_files=[make_export_file(AUTO, [vehicle(model_year="TBD")])]
    ).folder
    with pytest.raises(ValueError, match="1 unreadable"):
        main(["audit", "--data", data_dir, "--out", str(tmp_path), "--strict"])
    assert [path.name for path in tmp_path.iterdir()] == ["ingested"]


def test_backfill_pauses_for_report_review_and_resumes(tables_of, tmp_path, capsys):
    data_dir = tables_of(vehicle_rows=[vehicle()], auto_roster=roster("001")).folder
    command = ["backfill", "--data", data_dir, "--out", str(tmp_path)]
    main([*command, "--stop-at", "2024-06-30"])
    assert "vehicle_csv" not in capsys.readouterr().out
    main(command)
    assert "vehicle_csv" in capsys.readouterr().out


def test_load_writes_only_runs_that_pass_publish_gate(tables_of, tmp_path):
    data_dir = tables_of(
        building_rows=[building()], territory=[{"member_id": "001"}]
    ).folder
    command = ["load", "--data", data_dir, "--out", str(tmp_path)]
    main([*command, "--block-on", "either"])
    assert not list(tmp_path.iterdir())
    main(command)
    assert pq.read_table(tmp_path / "buildings")["asset_id"].to_pylist() == ["A1"]


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_follow_runs_every_streaming_job(spark, odd_folder, tmp_path, capsys, job):
    main(["follow", job, "--data", odd_folder, "--out", str(tmp_path)])
    stdout = capsys.readouterr().out
    assert any(f"|{run_date}|" in stdout for run_date in [*RUNS, JUNE])


def test_follow_picks_up_new_files_on_restart(spark, tables_of, tmp_path):
    batch_df = tables_of(vehicle_rows=[vehicle(model_year=1900)]).archived_rows(AUTO)
    for n_batches in (1, 2):
        batch_df.write.parquet(f"{tmp_path}/vehicle_rows.parquet", mode="append")
        main(
            [
                "follow",
                "vehicle-errors",
                "--data",
                str(tmp_path),
                "--out",
                f"{tmp_path}/out",
            ]
        )
        assert spark.read.parquet(f"{tmp_path}/out/errors").count() == n_batches


def test_follow_keeps_no_state_for_runs_before_since_date(spark, tables_of, tmp_path):
    data_dir = tables_of(vehicle_rows=[vehicle(as_of=MAY), vehicle(as_of=JUNE)]).folder
    main(
        [
            "follow",
            "vehicle-counts",
            "--data",
            data_dir,
            "--out",
            str(tmp_path),
            "--since",
            str(JUNE),
        ]
    )
    state_df = spark.read.format("statestore").load(f"{tmp_path}/progress")
    assert [row.key.as_of for row in state_df.collect()] == [JUNE]


def test_follow_members_reports_coverage_status(tables_of, tmp_path, capsys):
    data_dir = tables_of(
        building_rows=[building()], property_roster=roster("002")
    ).folder
    main(["follow", "members", "--data", data_dir, "--out", str(tmp_path)])
    stdout = capsys.readouterr().out
    assert "001|uncovered|" in stdout and "002|  missing|" in stdout


def test_command_cleans_up_intermediate_checkpoints(spark, odd_folder, tmp_path):
    paths_before = glob_paths(spark, get_checkpoint_dir(spark), "*")
    main(["query", "publish_gate", "--data", odd_folder, "--out", f"{tmp_path}/gate"])
    assert pq.read_table(tmp_path / "gate").num_rows
    assert glob_paths(spark, get_checkpoint_dir(spark), "*") == paths_before
