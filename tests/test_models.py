"""Models by their quality on held-out assets, and proposals by the planted faults they find."""

import json
import math
from collections import Counter
from itertools import product
from statistics import median

import pytest

from schedule_audit.catalog import duckdb_sql
from schedule_audit.lines import AUTO, LINES, PROPERTY
from schedule_audit.operators.validation import tag_violations
from schedule_audit.plans.models.anomalies import building_anomaly_scores
from schedule_audit.plans.models.classes import (
    ISO_CLASSES,
    iso_class_model,
    vehicle_type_model,
)
from schedule_audit.plans.models.valuation import building_value_model
from schedule_audit.plans.quality.suggestions import (
    TOLERANCE,
    AllowlistLimits,
    rule_suggestions,
    suggest_rules,
)
from schedule_audit.rules.config import parse_rules
from schedule_audit.rules.vehicles import CLASS_CODES
from schedule_audit.sources.tables import Tables
from tests.brute_force import group
from tests.records import MAY, building, vehicle
from tests.support import read_rows, run_sql, to_sorted_tuples

CLASSIFIERS = {
    "iso_class": (iso_class_model, PROPERTY, "predicted_class", ISO_CLASSES),
    "vehicle_type": (vehicle_type_model, AUTO, "predicted_type", CLASS_CODES),
}


def get_latest_assets(folder, line):
    rows = read_rows(folder, f"{line.asset}_rows")
    rows.sort(key=lambda row: (row["as_of"], -row["row_id"]))
    return {row[line.id_column]: row for row in rows if row[line.id_column] is not None}


def area(row):
    return float((row["sqft_above"] or 0) + (row["sqft_below"] or 0))


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_classifier_predicts_a_training_class_for_every_asset(spark, folder, label):
    model, line, prediction_column, classes = CLASSIFIERS[label]
    predictions_df = model(spark, folder)
    assert to_sorted_tuples(
        predictions_df, line.id_column, "row_id", "held_out", label
    ) == [
        (asset_id, row["row_id"], asset_id.endswith(("0", "5")), row[label])
        for asset_id, row in sorted(get_latest_assets(folder, line).items())
    ]
    rows = predictions_df.collect()
    training_classes = {row[label] for row in rows if not row.held_out} & set(classes)
    assert all(
        row[prediction_column] in training_classes and 0 <= row.confidence <= 1
        for row in rows
    )


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_classifier_outperforms_majority_class_baseline(
    spark, sample_folder, label, caplog
):
    model, _, prediction_column, classes = CLASSIFIERS[label]
    caplog.set_level("INFO", "schedule_audit")
    labelled_rows = [
        row for row in model(spark, sample_folder).collect() if row[label] in classes
    ]
    ((majority_class, _),) = Counter(
        row[label] for row in labelled_rows if not row.held_out
    ).most_common(1)
    held_out_rows = [row for row in labelled_rows if row.held_out]
    gain = sum(
        (row[label] == row[prediction_column]) - (row[label] == majority_class)
        for row in held_out_rows
    )
    assert gain / len(held_out_rows) >= 0.5
    assert f"on {len(held_out_rows)} held-out assets" in caplog.text


def test_vehicle_classifier_handles_high_cardinality_model_names(spark, tables_of):
    model_names = [
        "".join(letters) for letters in product("abcdefghijklmnopqr", repeat=3)
    ][:5000]
    rows = [
        vehicle(
            vehicle_id=f"{name}{copy_no}", model=name, vehicle_type=CLASS_CODES[i % 8]
        )
        for i, name in enumerate(model_names)
        for copy_no in range(3)
    ]
    held_out_df = vehicle_type_model(spark, tables_of(vehicle_rows=rows).folder).filter(
        "held_out"
    )
    assert held_out_df.filter("predicted_type = vehicle_type").count() == 5000


def test_allowlist_size_limit_can_be_disabled(tables_of, caplog):
    caplog.set_level("INFO", "schedule_audit")
    vehicles_df = tables_of(
        vehicle_rows=[vehicle(make=f"Make {n % 30}") for n in range(300)]
    ).vehicles()
    for limits, expected_count in {
        AllowlistLimits(): 0,
        AllowlistLimits(max_values=None): 1,
    }.items():
        allowlists_df = suggest_rules(vehicles_df, AUTO, limits).filter(
            "column_name = 'make' AND kind = 'one_of'"
        )
        assert allowlists_df.count() == expected_count
    assert "make, which has 30 common values" in caplog.text


def test_value_model_predicts_for_every_building_with_positive_area(spark, folder):
    predictions_df = building_value_model(spark, folder)
    assert to_sorted_tuples(predictions_df, "asset_id", "row_id", "building_value") == [
        (asset_id, row["row_id"], row["building_value"])
        for asset_id, row in sorted(get_latest_assets(folder, PROPERTY).items())
        if area(row) > 0
    ]
    assert all(
        0 < value < math.inf
        for (value,) in to_sorted_tuples(predictions_df, "predicted_value")
    )


def test_value_model_outperforms_flat_rate_baseline(spark, sample_folder):
    assets = get_latest_assets(sample_folder, PROPERTY)
    valued_rows = (
        building_value_model(spark, sample_folder)
        .filter("building_value > 0")
        .collect()
    )
    unit_costs = {
        row: float(row.building_value) / area(assets[row.asset_id])
        for row in valued_rows
    }
    flat_rate = median(cost for row, cost in unit_costs.items() if not row.held_out)
    held_out_rows = [row for row in valued_rows if row.held_out]
    baseline_error = median(
        abs(flat_rate / unit_costs[row] - 1) for row in held_out_rows
    )
    model_error = median(
        abs(row.predicted_value / float(row.building_value) - 1)
        for row in held_out_rows
    )
    assert model_error <= baseline_error / 3


def test_held_out_assets_are_excluded_from_training(spark, tables_of):
    held_out_rows = [
        building(asset_id=f"{n}5", iso_class="6", sqft_above=1) for n in range(9)
    ]
    held_out_folder = tables_of(building_rows=held_out_rows).folder
    predictions = to_sorted_tuples(
        iso_class_model(spark, held_out_folder), "predicted_class", "confidence"
    )
    assert set(predictions) == {(None, None)}
    assert set(
        to_sorted_tuples(
            building_value_model(spark, held_out_folder), "predicted_value"
        )
    ) == {(None,)}

    mixed_folder = tables_of(
        building_rows=[*held_out_rows, building(building_value=7, sqft_above=1)]
    ).folder
    assert set(
        to_sorted_tuples(iso_class_model(spark, mixed_folder), "predicted_class")
    ) == {("2",)}
    predicted_values = [
        row.predicted_value
        for row in building_value_model(spark, mixed_folder).collect()
    ]
    assert predicted_values == pytest.approx([7] * 10)


def test_all_and_only_valid_buildings_are_ranked_by_anomaly_score(spark, folder):
    failures_sql = duckdb_sql("building_errors")
    valid_ids_sql = (
        f"SELECT row_id FROM building_rows ANTI JOIN ({failures_sql}) USING (row_id)"
    )
    scored_rows = building_anomaly_scores(spark, folder).collect()
    assert sorted(row.row_id for row in scored_rows) == sorted(
        run_sql(folder, valid_ids_sql)[0].to_pylist()
    )
    for run_rows in group(scored_rows, lambda row: row.as_of).values():
        run_rows.sort(key=lambda row: (-row.anomaly_score, row.row_id))
        assert [row.anomaly_rank for row in run_rows] == list(
            range(1, len(run_rows) + 1)
        )


def test_rare_combinations_of_common_values_rank_first(spark, tables_of):
    shed = {
        "occupancy": "Shed",
        "iso_class": "1",
        "frame_type": "Wood",
        "building_value": 3_000,
    }
    hall = {
        "occupancy": "Hall",
        "iso_class": "6",
        "frame_type": "Steel",
        "building_value": 30_000,
    }
    anomalies = [
        shed | {"building_value": 30_000},
        *2 * [hall | {"frame_type": "Wood"}],
    ]
    rows = [
        building(asset_id=str(i), sqft_above=100, **overrides)
        for i, overrides in enumerate(anomalies + 40 * [shed, hall])
    ]
    scores_df = building_anomaly_scores(spark, tables_of(building_rows=rows).folder)
    assert to_sorted_tuples(
        scores_df.filter("anomaly_score > 0"), "anomaly_rank", "row_id", "reason"
    ) == [
        (1, 1, "unit_cost_band is 256 where occupancy is Shed"),
        (2, 2, "frame_type is Wood where iso_class is 6"),
        (3, 3, "frame_type is Wood where iso_class is 6"),
    ]


def test_suggested_rules_parse_and_match_reported_failure_counts(spark, folder):
    suggestions_by_line = group(
        rule_suggestions(spark, folder).collect(), lambda row: row.line
    )
    for line in LINES:
        suggestions, schedule_df = suggestions_by_line[line.name], Tables(
            spark, folder
        ).schedule(line)
        rules = parse_rules(json.loads(suggestion.rule) for suggestion in suggestions)
        failure_counts = Counter(
            rule_no
            for (rule_no,) in to_sorted_tuples(
                tag_violations(schedule_df, rules), "rule_no"
            )
        )
        for rule, suggestion in zip(rules, suggestions):
            assert (
                suggestion.past_failures + suggestion.latest_failures
                == failure_counts[rule.number]
            )
            assert suggestion.past_failures <= TOLERANCE * suggestion.past_rows


def test_rules_suggested_from_past_runs_detect_drift_in_latest_run(tables_of):
    past_rows = [
        vehicle(as_of=MAY, make="AB"[i % 2], model=str(i), purchase_price=1234 + i)
        for i in range(100)
    ]
    vehicles_df = tables_of(
        vehicle_rows=[*past_rows, vehicle(make="C", purchase_price=99_000)]
    ).vehicles()
    violated_rules_df = suggest_rules(vehicles_df, AUTO).filter(
        "latest_failures = 1 AND past_failures = 0"
    )
    assert [
        json.loads(rule) for (rule,) in to_sorted_tuples(violated_rules_df, "rule")
    ] == [
        {
            "name": "make_unknown",
            "kind": "one_of",
            "column": "make",
            "values": ["A", "B"],
        },
        {"name": "model_missing", "kind": "required", "columns": ["model"]},
        {
            "name": "purchase_price_range",
            "kind": "in_range",
            "column": "purchase_price",
            "low": 1200,
            "high": 1400,
        },
    ]
