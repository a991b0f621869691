"""Nearest neighbours on the globe within groups.

Points lie on a sphere in space and are found through cubes of space, so that
poles and the 180th meridian are places like all others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.operators.ranking import top_n_per_group
from ratingscope.session import cut_lineage

EARTH_KM = 6371
AXES = ["x", "y", "z"]


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two points in degrees, exactly 0 for equal coordinates."""
    half = (F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
            + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _in_space(places: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return places.withColumns({"x": EARTH_KM * F.cos(lat) * F.cos(lon), "y": EARTH_KM * F.cos(lat) * F.sin(lon),
                               "z": EARTH_KM * F.sin(lat)})


def nearest_in_groups(places: DataFrame, n: int, radius_km: float, steps: int = 4) -> DataFrame:
    """For each id the `n` nearest other ids that share a group with it, at most `radius_km` away.

    `places` has id, group, latitude and longitude, one row for each id and group,
    with the same valid coordinates in all rows of an id. Returns id, rank,
    neighbour_id and distance_km. Ties go to the smaller id.

    The search starts with a small circle, four times as wide at each step. Only ids that
    have fewer than `n` neighbours of a group in a circle go on to the next, so in
    a crowded place nobody is compared with a whole city. Of many ids on the same
    point, only the first n + 1 can be anybody's neighbours.
    """
    points = cut_lineage(_in_space(places))
    targets = top_n_per_group(points, ["group", "latitude", "longitude"], [F.col("id").asc()], n + 1).drop("rank")
    targets = cut_lineage(targets.select("group", F.col("id").alias("neighbour_id"), F.col("latitude").alias("to_lat"),
                                         F.col("longitude").alias("to_lon"), *AXES))
    searching, found = points, []
    for step in reversed(range(steps)):
        reach = radius_km / 4 ** step
        # Cubes are twice the reach wide: on each axis a circle touches two of them. The margin covers rounding.
        edge, margin = 2 * reach, reach * (1 + 1e-6)
        asked = reduce(lambda df, a: df.withColumn(a, F.explode(F.sequence(
            F.floor((F.col(a) - margin) / edge), F.floor((F.col(a) + margin) / edge)))), AXES, searching)
        cubes = targets.withColumns({a: F.floor(F.col(a) / edge) for a in AXES})
        near = (asked.join(cubes, ["group", *AXES]).where("id != neighbour_id")
                .withColumn("distance_km", distance_km(F.col("latitude"), F.col("longitude"), F.col("to_lat"), F.col("to_lon")))
                .where(F.col("distance_km") <= reach))
        best = top_n_per_group(near, ["id", "group"], [F.col("distance_km").asc(), F.col("neighbour_id").asc()], n)
        best = cut_lineage(best.select("id", "group", "rank", "neighbour_id", "distance_km"))
        # A wider circle finds the same neighbours again, which the last step below removes.
        found.append(best.select("id", "neighbour_id", "distance_km"))
        searching = searching.join(best.where(F.col("rank") == n), ["id", "group"], "left_anti")
    every = reduce(DataFrame.unionByName, found).distinct()
    return (top_n_per_group(every, ["id"], [F.col("distance_km").asc(), F.col("neighbour_id").asc()], n)
            .select("id", "rank", "neighbour_id", "distance_km"))
