"""Exact geospatial radius queries that avoid an all-pairs join in dense areas.

Positions are earth-centred `x`, `y` and `z` coordinates in metres, so the poles and the date line
need no special handling. Each distinct position is a query *point*. The rows at a position are
aggregated into *sources*, which contribute to every point within the radius.

Space is partitioned into a grid of cubic cells, and a source is joined only to points in the cells
within its radius. Dense cells are subdivided first. Sources that cover an entire subcell are merged
there, so only those near the boundary of the radius are still processed individually.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    max_by,
    radians,
    sequence,
    sin,
    sqrt,
    when,
)

from schedule_audit.cluster import materialize
from schedule_audit.functions.coordinates import EARTH_RADIUS
from schedule_audit.operators.components import connected_components, with_component
from schedule_audit.operators.joins import (
    flag_matches,
    lookup_join,
    find_unmatched_rows,
)
from schedule_audit.operators.reshape import union_all, where_computed

POSITION_COLUMNS = ("x", "y", "z")
MAX_POINTS_PER_CELL = 512

_POINT_COLUMNS = ("px", "py", "pz")
_CELL_COLUMNS = ("cx", "cy", "cz")
_INITIAL_CELL_SIZE_IN_RADII = 8
_SUBDIVISIONS_PER_AXIS = 4
_MIN_CELL_SIZE = 1e-3
_FLOAT_TOLERANCE = 1e-6

MergeFn = Callable[[DataFrame, Sequence[str]], DataFrame]


def with_cartesian_position(
    df: DataFrame, latitude_col: str, longitude_col: str
) -> DataFrame:
    """Replace latitude and longitude in degrees with `x`, `y` and `z`, dropping rows missing either.

    The result is materialized eagerly, because positions are used as join keys and trigonometric
    results can differ in the last bit between machines.
    """
    lat_rad = radians(latitude_col)
    lon_rad = radians(longitude_col)
    position = {
        "x": EARTH_RADIUS * cos(lat_rad) * cos(lon_rad),
        "y": EARTH_RADIUS * cos(lat_rad) * sin(lon_rad),
        "z": EARTH_RADIUS * sin(lat_rad),
    }
    geocoded = where_computed(df, isnotnull(latitude_col) & isnotnull(longitude_col))
    return materialize(geocoded.withColumns(position).drop(latitude_col, longitude_col))


def aggregate_within_radius(
    df: DataFrame,
    keys: Sequence[str],
    radius_metres: float,
    amount_col: str,
    owner_col: str,
    max_points_per_cell: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Add totals over the rows with the same keys within `radius_metres`, including the row itself.

    Adds `nearby_rows`, `nearby_amount` and `nearby_owners` (the count of distinct non-null owners).
    """
    sources = df.groupBy(*keys, *POSITION_COLUMNS, col(owner_col).alias("owner")).agg(
        count("*").alias("rows"),
        F.sum(amount_col).alias("amount"),
        lit(0).cast("bigint").alias("counted_owners"),
    )
    totals = (
        _find_pairs_within_radius(
            sources,
            keys,
            _chord_length(radius_metres),
            _merge_totals,
            max_points_per_cell,
        )
        .groupBy(*keys, *_POINT_COLUMNS)
        .agg(
            F.sum("rows").alias("nearby_rows"),
            F.sum("amount").alias("nearby_amount"),
            (count_distinct("owner") + F.sum("counted_owners")).alias("nearby_owners"),
        )
        .withColumnsRenamed(dict(zip(_POINT_COLUMNS, POSITION_COLUMNS)))
    )
    return lookup_join(df, totals, [*keys, *POSITION_COLUMNS])


def cluster_by_distance(
    df: DataFrame,
    keys: Sequence[str],
    radius_metres: float,
    max_points_per_cell: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Add `component`, a single-linkage cluster id within each group of `keys`.

    Rows share a cluster if they are connected by hops of at most `radius_metres`. All points in a
    small enough cube are within that radius of each other, so the graph uses cubes as its nodes.
    """
    radius = _chord_length(radius_metres)
    sources = (
        df.select(*keys, *POSITION_COLUMNS)
        .distinct()
        .withColumn("a", _cube_id(POSITION_COLUMNS, radius))
    )
    pairs = _find_pairs_within_radius(
        sources, keys, radius, _deduplicate_sources, max_points_per_cell
    )
    edges = pairs.withColumn("b", _cube_id(_POINT_COLUMNS, radius)).filter("a < b")
    with_cube_id = df.withColumn("_cube", _cube_id(POSITION_COLUMNS, radius))
    return with_component(
        with_cube_id, "_cube", connected_components(edges, keys), keys
    ).drop("_cube")


def _find_pairs_within_radius(
    sources: DataFrame,
    keys: Sequence[str],
    radius: float,
    merge_fn: MergeFn,
    max_points_per_cell: int,
) -> DataFrame:
    """Pair each distinct source position, as `_POINT_COLUMNS`, with every source within `radius`.

    Sources in dense cells may be combined by `merge_fn`.
    """
    sources = materialize(sources)
    cell_size, cell = _INITIAL_CELL_SIZE_IN_RADII * radius, [*keys, *_CELL_COLUMNS]
    points = (
        sources.select(*keys, *POSITION_COLUMNS).toDF(*keys, *_POINT_COLUMNS).distinct()
    )
    points = points.withColumns(_cell_indices(cell_size))
    for axis, index_col in zip(POSITION_COLUMNS, _CELL_COLUMNS):
        min_index, max_index = (
            floor((col(axis) + sign * radius) / cell_size) for sign in (-1, 1)
        )
        sources = sources.withColumn(index_col, explode(sequence(min_index, max_index)))

    candidates = []
    while cell_size > _MIN_CELL_SIZE:
        point_counts = points.groupBy(*cell).count()
        dense_cells = point_counts.filter(col("count") > max_points_per_cell).drop(
            "count"
        )
        if dense_cells.isEmpty():
            break
        candidates.append(
            lookup_join(
                sources, find_unmatched_rows(points, dense_cells, cell), cell, "inner"
            )
        )
        cell_size /= _SUBDIVISIONS_PER_AXIS
        points = materialize(lookup_join(points, dense_cells, cell, "inner"))
        sources = materialize(
            merge_fn(
                _propagate_to_subcells(sources, points, keys, cell_size, radius), cell
            )
        )
        points = points.withColumns(_cell_indices(cell_size))
    candidates.append(lookup_join(sources, points, cell, "inner"))
    return union_all(candidates).filter(_distance_to_point() <= radius)


def _propagate_to_subcells(
    sources: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    cell_size: float,
    radius: float,
) -> DataFrame:
    """Assign each source to the subcells that may contain `points` within `radius` of it.

    A source that `covers` all points of a subcell is snapped to the centre of their bounding box,
    from where it still covers them.
    """
    subcell_indices = {
        f"finer_{index_col}": value
        for index_col, value in _cell_indices(cell_size).items()
    }
    extents = [F.max(axis) - F.min(axis) for axis in _POINT_COLUMNS]
    subcell_bounds = (
        points.withColumns(subcell_indices)
        .groupBy(*keys, *_CELL_COLUMNS, *subcell_indices)
        .agg(
            *(((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in _POINT_COLUMNS),
            (_vector_norm(extents) / 2 + _FLOAT_TOLERANCE).alias("radius"),
        )
    )
    snapped_position = {
        axis: expr(f"if(covers, {centre}, {axis})")
        for axis, centre in zip(POSITION_COLUMNS, _POINT_COLUMNS)
    }
    return (
        lookup_join(sources, subcell_bounds, [*keys, *_CELL_COLUMNS], "inner")
        .filter(_distance_to_point() <= radius + col("radius"))
        .withColumn("covers", _distance_to_point() <= radius - col("radius"))
        .withColumns(snapped_position)
        .drop(*_CELL_COLUMNS, *_POINT_COLUMNS, "radius")
        .withColumnsRenamed(dict(zip(subcell_indices, _CELL_COLUMNS)))
    )


def _merge_totals(sources: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Aggregate sources by cell and position.

    If one source determines which points in the cell an owner is near, because it covers the cell
    or is the owner's only source there, the owner is pre-counted at that source. Its id is then no
    longer needed for the distinct count.
    """
    counted_owners = (
        sources.filter("owner IS NOT NULL")
        .groupBy(*cell, "owner")
        .agg(
            *(max_by(axis, "covers").alias(axis) for axis in POSITION_COLUMNS),
            expr("bigint(any(covers) OR count(*) = 1) AS counted_owners"),
        )
        .filter("counted_owners = 1")
    )
    masked_sources = flag_matches(
        sources, counted_owners, [*cell, "owner"], "is_counted"
    ).withColumn("owner", when(~col("is_counted"), col("owner")))
    sums = (F.sum(name).alias(name) for name in ("rows", "amount", "counted_owners"))
    combined = union_all([masked_sources, counted_owners.drop("owner")])
    return combined.groupBy(*cell, *POSITION_COLUMNS, "owner").agg(*sums)


def _deduplicate_sources(sources: DataFrame, cell: Sequence[str]) -> DataFrame:
    return sources.select(*cell, *POSITION_COLUMNS, "a").distinct()


def _chord_length(arc_metres: float) -> float:
    """Convert a great-circle distance in metres to the straight-line (chord) distance."""
    return 2 * EARTH_RADIUS * math.sin(arc_metres / (2 * EARTH_RADIUS))


def _distance_to_point() -> Column:
    return _vector_norm(
        [
            col(source) - col(point)
            for source, point in zip(POSITION_COLUMNS, _POINT_COLUMNS)
        ]
    )


def _vector_norm(vector: Sequence[Column]) -> Column:
    dx, dy, dz = vector
    return sqrt(dx * dx + dy * dy + dz * dz)


def _cell_indices(cell_size: float) -> dict[str, Column]:
    return {
        index_col: floor(col(axis) / cell_size)
        for index_col, axis in zip(_CELL_COLUMNS, _POINT_COLUMNS)
    }


def _cube_id(axes: Sequence[str], radius: float) -> Column:
    """Return the id of the grid cube containing a position. Its diagonal is just under `radius`."""
    cube_size = (radius - _FLOAT_TOLERANCE) / math.sqrt(3)
    cubes_per_axis = 2 * math.ceil(EARTH_RADIUS / cube_size) + 3
    if not 0 < cubes_per_axis**3 < 2**63:
        raise ValueError(
            "the distance is too short to number its cubes; use 11 metres or more"
        )
    i, j, k = (floor(col(axis) / cube_size) for axis in axes)
    return (i * cubes_per_axis + j) * cubes_per_axis + k
