"""Exact geospatial nearest-neighbour join with no distance limit and no cross join.

Coordinates are mapped to the unit sphere, where Euclidean distance ranks the same as great-circle distance and the
poles and antimeridian need no special handling. Places are indexed in a hierarchical grid of cubic cells. At each level
a point is joined to the children of its candidate cells, pruning any whose bounding box is farther than a known place.
Cells with few places are not subdivided; their places are compared with the point directly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    count,
    expr,
    floor,
    get,
    least,
    lit,
    radians,
    shiftright,
    sin,
    sqrt,
    struct,
)

from lotledger.operators.joins import join_null_safe, first_per_group, union_all
from lotledger.sinks.scratch import Scratch

EARTH_RADIUS_KM = 6371.0

_POSITION_COLUMNS = ("kind", "latitude", "longitude")
_AXES = ("x", "y", "z")
# Each level divides the cell edge length by four. On a global grid, the finest cells are about 0.01 mm wide.
_BITS_PER_LEVEL, _LEVELS = 2, 20
# In Earth radii. Larger than floating-point error, so that equidistant places are never pruned.
_TOLERANCE = 1e-9


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are in range. Zero is treated as a missing coordinate."""
    return expr(
        "coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180 AND latitude <> 0 AND longitude <> 0, false)"
    )


def great_circle_km(
    latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column
) -> Column:
    """Compute the great-circle distance in km using the haversine formula, which is accurate at short distances."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(latitude)) * cos(radians(to_latitude))
    hav_central_angle = haversine(to_latitude - latitude) + cos_lat_product * haversine(
        to_longitude - longitude
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(hav_central_angle, lit(1.0))))


def join_nearest_places(
    points: DataFrame,
    places: DataFrame,
    precedence: Sequence[str],
    scratch: Scratch,
    places_per_cell: int = 48,
) -> DataFrame:
    """Join each point to the nearest place of the same ``kind``, adding the place's attributes and ``distance_km``.

    Both sides must have ``kind``, ``latitude`` and ``longitude``. Ties go to the first place in ``precedence`` order.
    The added columns are null if the point fails ``has_valid_coordinates`` or no place of its kind passes it. Each
    distinct position is processed only once.
    """
    attribute_cols = [name for name in places.columns if name not in _POSITION_COLUMNS]
    unique_places = scratch.keep(
        _with_cartesian_coordinates(
            first_per_group(
                places.filter(has_valid_coordinates()), _POSITION_COLUMNS, precedence
            )
        )
    )
    indexed_places = unique_places.withColumn("spot", _finest_cell(unique_places))
    query_points = _with_cartesian_coordinates(
        points.filter(has_valid_coordinates()).select(*_POSITION_COLUMNS).distinct()
    )
    frontier = query_points.withColumn("parent", expr("array(0L, 0L, 0L)"))
    candidates = []
    for level in range(1, _LEVELS + 1):
        place_cells = indexed_places.withColumns(
            {"parent": _cell(level - 1), "cell": _cell(level)}
        )
        candidate_cells = scratch.keep(_find_candidate_cells(frontier, place_cells))
        should_subdivide = (col("places") > places_per_cell) & lit(level < _LEVELS)
        place_lookup = place_cells.select(
            "kind",
            "cell",
            struct("latitude", "longitude", *attribute_cols).alias("place"),
        )
        candidates.append(
            join_null_safe(
                candidate_cells.filter(~should_subdivide),
                place_lookup,
                ["kind", "cell"],
            )
        )
        frontier = candidate_cells.filter(should_subdivide).select(
            *_POSITION_COLUMNS, *_AXES, col("cell").alias("parent")
        )
        if frontier.isEmpty():
            break
    distance = great_circle_km(
        *map(col, ("latitude", "longitude", "place.latitude", "place.longitude"))
    )
    distances_df = union_all(candidates).select(
        *_POSITION_COLUMNS,
        *(col("place")[name].alias(name) for name in attribute_cols),
        distance.alias("distance_km"),
    )
    return join_null_safe(
        points,
        first_per_group(distances_df, _POSITION_COLUMNS, ["distance_km", *precedence]),
        _POSITION_COLUMNS,
    )


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    lat = radians("latitude")
    lon = radians("longitude")
    return df.withColumns(
        {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}
    )


def _finest_cell(places: DataFrame) -> Column:
    """Return each place's cell at the finest level. The level 0 cell is a slightly padded bounding cube of all places."""
    bbox = places.agg(
        *(F.min(axis) for axis in _AXES), *(F.max(axis) - F.min(axis) for axis in _AXES)
    ).first()
    origin = bbox[: len(_AXES)]
    edge_length = 1.01 * max(extent or _TOLERANCE for extent in bbox[len(_AXES) :])
    cells_per_axis = 2 ** (_BITS_PER_LEVEL * _LEVELS)
    return array(
        *(
            floor((col(axis) - lit(axis_min or 0.0)) / edge_length * cells_per_axis)
            for axis, axis_min in zip(_AXES, origin)
        )
    )


def _cell(level: int) -> Column:
    shift = _BITS_PER_LEVEL * (_LEVELS - level)
    return array(
        *(
            shiftright(get("spot", axis_index), shift)
            for axis_index in range(len(_AXES))
        )
    )


def _find_candidate_cells(frontier: DataFrame, place_cells: DataFrame) -> DataFrame:
    """Return the children of each point's ``parent`` cells that may contain its nearest place, with place counts."""
    cells = place_cells.groupBy("kind", "parent", "cell").agg(
        count("*").alias("places"),
        F.min(struct(*_AXES)).alias("sample"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )

    def euclidean_norm(axis_template: str) -> Column:
        return sqrt(sum(F.pow(expr(axis_template.format(axis)), 2) for axis in _AXES))

    distance_bounds = join_null_safe(
        frontier, cells, ["kind", "parent"], "inner"
    ).select(
        *(*_POSITION_COLUMNS, *_AXES, "cell", "places"),
        euclidean_norm("greatest(low_{0} - {0}, {0} - high_{0}, 0)").alias("to_box"),
        euclidean_norm("sample.{0} - {0}").alias("to_sample"),
    )
    is_candidate = (
        col("to_box")
        <= F.min("to_sample").over(Window.partitionBy(*_POSITION_COLUMNS)) + _TOLERANCE
    )
    return (
        distance_bounds.withColumn("in_reach", is_candidate)
        .filter("in_reach")
        .select(*_POSITION_COLUMNS, *_AXES, "cell", "places")
    )
