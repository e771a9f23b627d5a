"""Test the nearest-neighbor join against a brute-force search."""

import math
from random import Random

import pytest

from lotledger.operators.nearest import EARTH_RADIUS_KM, join_nearest_places
from lotledger.sinks.scratch import Scratch
from tests.builders import table, values

POSITION_SCHEMA = "kind string, latitude double, longitude double"


def great_circle_distance_km(origin: tuple, destination: tuple) -> float:
    def to_unit_vector(latitude: float, longitude: float) -> tuple:
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(
            min(math.dist(to_unit_vector(*origin), to_unit_vector(*destination)) / 2, 1)
        )
    )


def joined(
    spark, scratch, points: list[tuple], places: list[tuple], **options
) -> list[tuple]:
    input_dfs = (
        table(
            spark,
            f"{id_column} int, {POSITION_SCHEMA}",
            [(row_id, *row) for row_id, row in enumerate(rows)],
        )
        for id_column, rows in (("point_id", points), ("place_id", places))
    )
    nearest_df = join_nearest_places(*input_dfs, ["place_id"], scratch, **options)
    return [
        row[1:] for row in values(nearest_df, "point_id", "place_id", "distance_km")
    ]


def test_matches_brute_force_for_clusters_poles_and_antimeridian(spark, scratch):
    rng = Random(1)

    def sample_near(
        latitude: float, longitude: float, spread: float, count: int
    ) -> list[tuple]:
        offsets = [
            (rng.uniform(-spread, spread), rng.uniform(-spread, spread))
            for _ in range(count)
        ]
        return [
            ("a", min(latitude + dlat, 90), (longitude + 2 * dlon + 180) % 360 - 180)
            for dlat, dlon in offsets
        ]

    places = (
        sample_near(10, 106, 0.01, 300)
        + sample_near(89.5, 20, 1, 50)
        + sample_near(-30, 180, 2, 50)
        + sample_near(1, 1, 89, 10)
    )
    points = (
        sample_near(10, 106, 0.02, 60)
        + sample_near(89, -160, 1, 20)
        + sample_near(-30, 180, 3, 30)
        + sample_near(1, 1, 89, 90)
    )
    expected = [
        min(
            (great_circle_distance_km(point[1:], place[1:]), idx)
            for idx, place in enumerate(places)
        )
        for point in points
    ]
    actual = joined(spark, scratch, points, places, places_per_cell=8)
    assert [distance for _, distance in actual] == pytest.approx(
        [distance for distance, _ in expected], abs=1e-7
    )
    assert all(
        idx == best_idx or places[idx][1] == 90
        for (idx, _), (_, best_idx) in zip(actual, expected, strict=True)
    )


def test_handles_ties_invalid_coordinates_and_kinds_without_places(spark, scratch):
    invalid_rows = [
        ("a", 0.0, 5.0),
        ("a", 5.0, None),
        ("a", 91.0, 5.0),
        ("a", 5.0, -181.0),
        ("a", math.nan, 5.0),
    ]
    places = [
        ("a", 5.0, 6.0),
        ("a", 5.0, 4.0),
        ("a", 5.0, 6.0),
        ("far", -5.0, -175.0),
        ("b", 0.0, 0.0),
        *invalid_rows,
    ]
    points = [
        ("a", 5.0, 5.0),
        ("a", 5.0, 5.0),
        ("a", 5.0, 4.0),
        ("far", 5.0, 5.0),
        ("b", 5.0, 5.0),
        *invalid_rows,
    ]
    one_degree_km = pytest.approx(110.77, abs=0.01)
    antipodal_km = pytest.approx(math.pi * EARTH_RADIUS_KM)
    expected = [
        (0, one_degree_km),
        (0, one_degree_km),
        (1, 0.0),
        (3, antipodal_km),
        *[(None, None)] * 6,
    ]
    assert joined(spark, scratch, points, places) == expected
    assert joined(spark, scratch, points[:1], []) == [(None, None)]


def test_candidate_cells_stay_bounded_for_points_far_from_dense_cluster(
    spark, scratch, monkeypatch
):
    def make_positions_df(id_column: str, count: int, min_latitude: int):
        return spark.range(count).selectExpr(
            f"id AS {id_column}",
            "'a' AS kind",
            f"{min_latitude} + rand(1) AS latitude",
            "100 + rand(200) AS longitude",
        )

    staged_dfs, original_keep = [], Scratch.keep
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda self, df: staged_dfs.append(original_keep(self, df)) or staged_dfs[-1],
    )
    join_nearest_places(
        make_positions_df("point_id", 500, 40),
        make_positions_df("place_id", 50_000, 10),
        ["place_id"],
        scratch,
    )
    assert max(cells_df.count() for cells_df in staged_dfs[1:]) < 500 * 60
