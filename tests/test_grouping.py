"""Test connected components, proximity and text similarity against brute-force results."""

from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest

from schedule_audit.catalog import duckdb_sql
from schedule_audit.cluster import create_small_df
from schedule_audit.layouts import LOCATION_COLUMNS
from schedule_audit.operators import similarity
from schedule_audit.operators.components import connected_components
from schedule_audit.operators.proximity import (
    cluster_by_distance,
    aggregate_within_radius,
    with_cartesian_position,
)
from schedule_audit.operators.similarity import find_similar_text_pairs
from schedule_audit.plans.exposure.concentration import fire_zones
from schedule_audit.plans.history.identities import asset_identities
from tests.brute_force import (
    clean_identifier,
    find_connected_components,
    group,
    great_circle_metres,
)
from tests.support import assert_same_rows, read_rows, run_sql, to_sorted_tuples


def partition(pairs):
    """Group (item, label) pairs by label and return the resulting sets of items."""
    return {
        frozenset(item for item, _ in members)
        for members in group(pairs, lambda pair: pair[1]).values()
    }


def test_connected_components_of_chain_hub_and_random_graphs(spark):
    rng = Random(3)
    graphs = {
        "chain": list(pairwise(range(150))),
        "hub": [(-1, leaf) for leaf in range(300)],
        "random": [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] * 2,
    }
    edge_rows = [
        (name, a, b)
        for name, graph_edges in graphs.items()
        for a, b in [*graph_edges, (7, 7)]
    ]
    component_rows = connected_components(
        create_small_df(spark, edge_rows, "graph string, a bigint, b bigint"), ["graph"]
    ).collect()
    edges = [((name, a), (name, b)) for name, a, b in edge_rows if a != b]
    nodes = {node for edge in edges for node in edge}
    assert len(component_rows) == len(nodes)
    actual = partition(
        ((row.graph, row.node), (row.graph, row.component)) for row in component_rows
    )
    assert actual == find_connected_components(nodes, edges)


@pytest.fixture(scope="module")
def places():
    """Return (id, position, owner, amount) tuples.

    Covers a dense cluster, a heavily duplicated point, the North Pole and the antimeridian.
    """
    rng = Random(4)
    positions = [
        (30 + rng.gauss(0, 0.0015), -97 + rng.gauss(0, 0.0015)) for _ in range(350)
    ]
    positions += [(30, -97)] * 150
    positions += [
        (90 - rng.random() * 0.002, rng.uniform(-180, 180)) for _ in range(30)
    ]
    positions += [
        (90, 0),
        (90, 77),
        (0, 180),
        (0, -180),
        (0, 179.9997),
        (0.0003, -179.9999),
    ]
    return [
        (
            point_id,
            position,
            rng.choice([None, "big", str(rng.randrange(150))]),
            rng.randrange(99),
        )
        for point_id, position in enumerate(positions)
    ]


@pytest.fixture
def located(spark, places):
    rows = [
        (point_id, "run", *position, owner, amount)
        for point_id, position, owner, amount in places
    ]
    rows += [(-1, "other run", 30, -97, "big", 5), (-2, "run", None, -97, "big", 5)]
    schema = "id int, run string, lat double, lon double, owner string, amount int"
    return with_cartesian_position(create_small_df(spark, rows, schema), "lat", "lon")


@pytest.mark.parametrize("max_points_in_cell", [4, 1000])
def test_aggregate_within_radius_matches_brute_force(
    located, places, max_points_in_cell
):
    expected = [(-1, 1, 5, 1)]
    for point_id, position, *_ in places:
        neighbours = [
            other for other in places if great_circle_metres(position, other[1]) <= 200
        ]
        owners = {other[2] for other in neighbours} - {None}
        expected.append(
            (
                point_id,
                len(neighbours),
                sum(other[3] for other in neighbours),
                len(owners),
            )
        )
    actual_df = aggregate_within_radius(
        located, ["run"], 200, "amount", "owner", max_points_in_cell
    )
    assert (
        to_sorted_tuples(
            actual_df, "id", "nearby_rows", "nearby_amount", "nearby_owners"
        )
        == expected
    )


@pytest.mark.parametrize("max_points_in_cell", [2, 1000])
def test_cluster_by_distance_links_points_transitively(
    located, places, max_points_in_cell
):
    edges = [
        (a[0], b[0])
        for a, b in combinations(places, 2)
        if great_circle_metres(a[1], b[1]) <= 50
    ]
    actual_rows = cluster_by_distance(
        located, ["run"], 50, max_points_in_cell
    ).collect()
    assert len(actual_rows) == len(places) + 1
    clusters = partition((row.id, (row.run, row.component)) for row in actual_rows)
    assert clusters == find_connected_components(range(-1, len(places)), edges)


@pytest.mark.parametrize("max_texts_in_bucket", [1, 1000])
@pytest.mark.parametrize("threshold", [Fraction(9, 10), Fraction(2, 3)])
def test_finds_all_pairs_meeting_similarity_threshold(
    spark, threshold, max_texts_in_bucket
):
    rng, texts = Random(5), {"ab", "aaa", "aaaa", "abab", "baba"}
    for length in [*range(3, 90, 2), 400, 3000]:
        text = "".join(rng.choices("abcdefghij0123", k=length))
        edit_index = rng.randrange(length)
        texts |= {
            text,
            text + "x",
            "xy" + text,
            text[:-2],
            f"{text[:edit_index]}z{text[edit_index + 1 :]}",
        }
        texts.add(text + "".join(rng.choices("klmnopqrstuvw", k=(length - 2) // 9)))
    trigrams = {text: {text[i : i + 3] for i in range(len(text) - 2)} for text in texts}
    jaccard_scores = {
        (a, b): Fraction(
            len(trigrams[a] & trigrams[b]), len(trigrams[a] | trigrams[b]) or 1
        )
        for a, b in combinations(sorted(texts), 2)
    }
    rows = [("m", text) for text in 2 * list(texts)] + [("other", "aaaaa"), ("m", None)]
    names_df = create_small_df(spark, rows, "member string, name string")
    actual_df = find_similar_text_pairs(
        names_df, ["member"], "name", threshold, max_texts_in_bucket
    )
    assert threshold in jaccard_scores.values()
    assert to_sorted_tuples(actual_df, "text_a", "text_b", "similarity") == [
        (*pair, float(score))
        for pair, score in jaccard_scores.items()
        if score >= threshold
    ]


def test_fire_zones_match_brute_force(spark, folder):
    rows = run_sql(
        folder,
        f"""SELECT row_id, as_of, member_id, worth, [lat_degrees, lon_degrees] AS position
            FROM ({duckdb_sql("valued_buildings")})
            JOIN ({duckdb_sql("coordinate_degrees")}) USING (row_id, as_of)
            WHERE in_bounds IS NOT NULL""",
    ).to_pylist()
    rows_by_id = {row["row_id"]: row for row in rows}
    edges = [
        (a["row_id"], b["row_id"])
        for run_rows in group(rows, lambda row: row["as_of"]).values()
        for a, b in combinations(run_rows, 2)
        if abs(a["position"][0] - b["position"][0]) < 0.001
        and great_circle_metres(a["position"], b["position"]) <= 50
    ]
    expected = [
        {
            "zone_id": min(zone),
            "as_of": rows_by_id[min(zone)]["as_of"],
            "buildings": len(zone),
            "members": len(
                {rows_by_id[row_id]["member_id"] for row_id in zone} - {None}
            ),
            "insurable_value": sum(rows_by_id[row_id]["worth"] for row_id in zone),
        }
        for zone in find_connected_components(rows_by_id, edges)
    ]
    assert_same_rows(fire_zones(spark, folder), expected)


def test_asset_identities_match_brute_force(spark, folder):
    def get_building_keys(row):
        location_key = tuple(clean_identifier(row[name]) for name in LOCATION_COLUMNS)
        return row["asset_id"], all(location_key) and location_key

    def get_vehicle_keys(row):
        vin = clean_identifier(row["vin"]) or ""
        return row["vehicle_id"], len(vin) == 17 and vin.encode().upper()

    expected = []
    for line, table, get_keys in [
        ("property", "building_rows", get_building_keys),
        ("auto", "vehicle_rows", get_vehicle_keys),
    ]:
        rows = read_rows(folder, table)
        as_of_by_row_id, first_row_id_by_key = {
            row["row_id"]: row["as_of"] for row in rows
        }, {}
        edges = [
            (row["row_id"], first_row_id_by_key.setdefault(key, row["row_id"]))
            for row in rows
            for key in filter(None, get_keys(row))
        ]
        for component in find_connected_components(as_of_by_row_id, edges):
            identity_fields = {
                "line": line,
                "identity_id": min(component),
                "identity_rows": len(component),
                "first_as_of": min(map(as_of_by_row_id.get, component)),
                "last_as_of": max(map(as_of_by_row_id.get, component)),
            }
            expected += [{"row_id": row_id, **identity_fields} for row_id in component]
    assert_same_rows(asset_identities(spark, folder), expected)


def test_candidate_pairs_for_numbered_names_scale_near_linearly(spark):
    def count_candidate_pairs(row_count):
        name_expr = "'portableclassroom' || (id * 7919 % 1000003) || '100mainstreet'"
        texts_df = spark.range(row_count).selectExpr(
            "id", "1 AS member", f"{name_expr} AS text"
        )
        max_bucket_size = similarity.MAX_TEXTS_PER_BUCKET
        buckets_df = similarity._build_candidate_buckets(
            texts_df, ["member"], Fraction(9, 10), max_bucket_size
        )
        return (
            buckets_df.groupBy("bucket")
            .count()
            .selectExpr("sum(count * count)")
            .first()[0]
        )

    assert count_candidate_pairs(40_000) < 7 * count_candidate_pairs(10_000)
