"""Pairs of businesses against all-pairs versions in plain Python."""

import math
import random
from itertools import combinations

import pytest
from feedhouse.operators.spatial import pairs_within

RECORD = "business_id string, latitude double, longitude double, categories string, is_open long"


def distance(a, b):
    """Great-circle distance by the haversine formula."""
    (y1, x1), (y2, x2) = [(math.radians(p[1]), math.radians(p[2])) for p in (a, b)]
    h = math.sin((y1 - y2) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x1 - x2) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_copies_of_places_are_never_broadcast(spark):
    places = spark.createDataFrame([("a", 1.0, 1.0, ["x"]), ("b", 1.0, 1.0, ["x"])], "id string, latitude double, longitude double, tags array<string>")
    pairs = pairs_within(places, "id", "tags", 5.0)
    assert sorted(r[:2] for r in pairs.collect()) == [("a", "b"), ("b", "a")]
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def reviewers(spark):
    rng = random.Random(5)
    rows = [(f"u{rng.randint(0, 30)}", f"b{rng.randint(0, 39)}") for _ in range(300)]
    rows += [("busy", f"b{i}") for i in range(40)] + [(None, "b1"), ("u1", None), ("alone", "only")]
    return rows, spark.createDataFrame(rows, "user_table_pk string, business_table_pk string")
