"""Nearest neighbours against a DuckDB statement and a plain loop over all pairs."""

import math
import random

import pytest

from ratingscope.operators.places import nearest_in_groups
from ratingscope.plans.analytics import run_nearby_competitors
from ratingscope.plans.statements import statement
from tests.helpers import assert_same_rows, duck_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nearby_competitors(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(run_nearby_competitors(spark, data_dir), duck_rows(data_dir, statement("nearby_competitors")))


def apart(a: tuple, b: tuple) -> float:
    """Distance in km from the chord between two points in space."""
    def point(p):
        lat, lon = map(math.radians, p)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
    return 2 * 6371 * math.asin(min(1, math.dist(point(a), point(b)) / 2))


def test_neighbours_at_poles_date_line_and_crowded_points(spark):
    dice = random.Random(3)
    where = {}

    def spread(size: float) -> float:
        return dice.uniform(-size, size)

    for i in range(60):
        where[f"line{i}"] = (10 + spread(0.04), (180 + spread(0.04) + 180) % 360 - 180)
        where[f"pole{i}"] = (90 - abs(spread(0.04)), spread(180))
        where[f"town{i}"] = (45 + spread(0.003), 7 + spread(0.003))
        where[f"same{i}"] = (45.01, 7.01)
    where["far"] = (-45.0, 100.0)
    groups = {i: dice.sample(["a", "b", "rare"], counts=[20, 20, 1], k=2) for i in where}
    rows = [(i, g, *where[i]) for i in where for g in set(groups[i])]
    got = nearest_in_groups(spark.createDataFrame(rows, "id string, group string, latitude double, longitude double"), 3, 5.0)
    lists = {}
    for r in got.orderBy("id", "rank").collect():
        lists.setdefault(r.id, []).append((r.neighbour_id, r.distance_km))
    for i in where:
        near = sorted((0.0 if where[i] == where[j] else apart(where[i], where[j]), j) for j in where
                      if j != i and set(groups[i]) & set(groups[j]))
        want = [(j, d) for d, j in near if d <= 5][:3]
        assert [j for j, _ in lists.get(i, [])] == [j for j, _ in want], i
        assert [d for _, d in lists.get(i, [])] == pytest.approx([d for _, d in want], abs=1e-6)
    assert "far" not in lists


def test_no_places(spark):
    assert nearest_in_groups(spark.createDataFrame([], "id string, group string, latitude double, longitude double"), 3, 5.0).count() == 0
