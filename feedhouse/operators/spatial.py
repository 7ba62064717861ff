"""Pairs of places within a distance, without comparing all places.

Places are points on a sphere in three dimensions, and space is cut into cubes twice as wide as the distance. What
lies within the distance of a place is then in at most eight cubes, so an equi-join on cubes finds all
pairs. Unlike a grid of latitudes and longitudes, cubes need no special cases at the poles or where the
longitude jumps from 180 to -180 degrees.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
AXES = ("_x", "_y", "_z")


def on_sphere(latitude: Column, longitude: Column, radius: float = EARTH_KM) -> list[Column]:
    """The point's three coordinates, from its centre, in the unit of ``radius``."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [radius * F.cos(lat) * F.cos(lon), radius * F.cos(lat) * F.sin(lon), radius * F.sin(lat)]


def pairs_within(places: DataFrame, key: str, tags: str, km: float, reach: str | None = None) -> DataFrame:
    """(``key``, other, km) for all ordered pairs of places that share a tag and lie at most ``km`` apart.

    ``places`` has a unique ``key``, ``latitude``, ``longitude`` and the array ``tags`` of distinct values; places without
    tags or coordinates have no pairs. A pair that shares several tags is found once, under the smallest. With the
    column ``reach``, a place is paired only with those at most that many km away. The copies of a place are many more
    bytes than Spark expects, so neither side may be broadcast; a crowded cube can be split over many tasks.
    """
    own = F.col(reach) if reach else F.lit(km)
    points = places.select(F.col(key), F.col(tags).alias("_tags"), own.alias("_reach"),
                           *[c.alias(a) for a, c in zip(AXES, on_sphere(F.col("latitude"), F.col("longitude")))])
    width, margin = 2.002 * km, 1.001 * km  # a little wide, so that rounding loses no pair
    cube = [F.floor(F.col(a) / width) for a in AXES]
    lowest = [F.floor((F.col(a) - margin) / width) for a in AXES]
    near = F.array(*[F.array(*[c + F.lit(step) for c, step in zip(lowest, steps)]) for steps in product((0, 1), repeat=3)])
    here = points.select("*", F.array(*cube).alias("_cube")).select("*", F.explode("_tags").alias("_tag"))
    there = points.select(F.col(key).alias("other"), *[F.col(c).alias(f"{c}2") for c in ("_tags", *AXES)],
                          F.explode(near).alias("_cube")).select("*", F.explode("_tags2").alias("_tag"))
    chord = F.sqrt(sum((F.col(a) - F.col(f"{a}2")) ** 2 for a in AXES))
    apart = 2 * EARTH_KM * F.asin(F.least(chord / (2 * EARTH_KM), F.lit(1.0)))
    return (here.join(there.hint("merge"), ["_cube", "_tag"])
            .where((F.col(key) != F.col("other")) & (chord <= km) & (apart <= F.least("_reach", F.lit(km))))
            .where(F.array_min(F.array_intersect("_tags", "_tags2")) == F.col("_tag"))
            .select(key, "other", apart.alias("km")))
