"""Test fuzzy and spatial matching against brute-force pairwise comparison."""

import math
import random
from itertools import product

import pytest

from farelake.functions.text import WHITE_SPACE
from farelake.operators.fuzzy import near_matches
from farelake.operators.spatial import with_nearest_place
from farelake.queries import quality
from farelake.queries import shared_sql as sql
from farelake.session import create_local_dataframe
from tests.brute_force import edit_distance
from tests.compare import collect_sorted_rows, sql_rows


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_near_matches_returns_all_pairs_within_edit_distance(spark, max_distance):
    rng = random.Random(max_distance)
    texts, words = (
        {
            "".join(rng.choices("abé😀", [5, 5, 1, 1], k=rng.randrange(10)))
            for _ in range(250)
        }
        for _ in range(2)
    )
    matches = near_matches(
        create_local_dataframe(spark, zip(texts), "text string"),
        create_local_dataframe(spark, zip(words), "word string"),
        max_distance,
    )
    pairs = [(*pair, edit_distance(*pair)) for pair in product(texts, words)]
    assert collect_sorted_rows(matches) == sorted(
        pair for pair in pairs if pair[2] <= max_distance
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_shelter_name_suggestions_are_closest_known_names(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    known_names = [
        name
        for (name,) in sql_rows(f"WITH {sql.LISTED_SHELTERS} FROM listed", data_dir)
    ]
    name_counts = sql_rows(
        "SELECT shelter_name_var, count(*) FROM shelter_taps GROUP BY 1", data_dir
    )

    def normalize(name):
        return name.strip(WHITE_SPACE).encode().lower().decode()

    expected = []
    for name, tap_count in name_counts:
        if name is not None and name not in known_names:
            distance, closest = min(
                (edit_distance(normalize(name), normalize(known)), known)
                for known in known_names
            )
            expected.append(
                (
                    name,
                    tap_count,
                    *((closest, distance) if distance <= 2 else (None, None)),
                )
            )
    assert (
        collect_sorted_rows(quality.shelter_name_suggestions(spark, data_dir))
        == expected
    )


def test_nearest_place_handles_poles_and_antimeridian(spark):
    rng = random.Random(4)

    def generate_points(count):
        for point_id in range(count):
            lat, lon, spread = rng.choice(
                [(-14.2, 97.6, 0.01), (89.99, 0, 180), (60, 180, 0.02)]
            )
            wrapped_lon = (lon + rng.uniform(-spread, spread) + 180) % 360 - 180
            yield point_id, lat + rng.uniform(-0.01, 0.01), wrapped_lon

    def to_unit_vector(position):
        lat, lon = map(math.radians, position)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    def great_circle_km(*endpoints):
        return 2 * 6371 * math.asin(math.dist(*map(to_unit_vector, endpoints)) / 2)

    points = list(generate_points(600))
    places = list(generate_points(60))
    matches = with_nearest_place(
        create_local_dataframe(spark, points, "id int, lat double, lon double"),
        create_local_dataframe(spark, places, "place int, lat double, lon double"),
        "place",
        ("lat", "lon"),
        radius_km=0.3,
    )
    for point, row in zip(points, collect_sorted_rows(matches), strict=True):
        distance, place_id = min(
            (great_circle_km(point[1:], place[1:]), place[0]) for place in places
        )
        assert row[3:] == (
            (place_id, pytest.approx(distance)) if distance <= 0.3 else (None, None)
        )
