"""Current records, their lists, the friend graph and estimates, on rows made up for the tests."""

import random

from feedhouse import schemas
from feedhouse.operators.graph import connected_components, undirected_degree
from feedhouse.operators.sampling import approx_distinct, hash_sample, heavy_hitters
from feedhouse.plans import records


def found(df):
    return {tuple(row) for row in df.collect()}


def test_open_across_midnight(spark):
    hours = [("late", "friday", "18:00:00", "02:00:00"), ("late", "saturday", "20:00:00", "00:00:00"),
             ("day", "saturday", "09:00:00", "17:00:00"), ("half", "saturday", "09:00:00", None)]
    df = spark.createDataFrame(hours, "business_id string, weekday string, open_time string, close_time string")
    assert found(records.open_at(df, "Saturday", "01:30:00")) == {("late", "18:00:00", "02:00:00")}
    assert found(records.open_at(df, "Saturday", "22:30:00")) == {("late", "20:00:00", "00:00:00")}
    assert found(records.open_at(df, "Saturday", "17:00:00")) == set()


def test_latest_user_record_and_its_lists(spark):
    rows = [dict(user_id="u1", review_count=5, elite="2018", friends="u9", batch_id=1),
            dict(user_id="u1", review_count=6, elite="2019, 2020,20x,2020", friends="u2, u1, u2,", batch_id=2),
            dict(user_id="u2", review_count=1, elite=None, friends="", batch_id=1)]
    latest = records.latest_user_records(spark.createDataFrame(rows, schemas.struct_of(schemas.feed_ddl("user"))))
    assert found(latest.select("user_id", "review_count")) == {("u1", 6), ("u2", 1)}
    assert found(records.user_elite_years(latest)) == {("u1", 2019), ("u1", 2020)}
    assert found(records.user_friend_edges(latest)) == {("u1", "u2")}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    names = [f"v{i:03d}" for i in range(300)]
    edges = [tuple(rng.sample(names, 2)) for _ in range(150)] + list(zip(names[200:], names[201:]))
    edges += [(names[7], v) for v in names[:60]] + [edges[0], edges[0][::-1]]
    parent = {v: v for v in names}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    linked = {v for a, b in edges if a != b for v in (a, b)}
    df = spark.createDataFrame(edges, "x string, y string")
    assert found(connected_components(df, "x", "y")) == {(v, root(v)) for v in linked}
    neighbours = {v: {b for e in edges for a, b in (e, e[::-1]) if a == v != b} for v in linked}
    assert found(undirected_degree(df, "x", "y")) == {(v, len(n)) for v, n in neighbours.items()}


def test_estimates(spark):
    rows = spark.range(60000).selectExpr("if(id < 50000, 'big', concat('b', id % 1000)) AS b", "cast(id % 20000 AS string) AS u")
    estimates = dict(found(approx_distinct(rows, ["b"], "u")))
    assert len(estimates) == 1001
    assert abs(estimates.pop("big") - 20000) < 1000
    assert set(estimates.values()) == {10}
    assert found(heavy_hitters(rows, "b", 0.01, 0.005)) == {("big", 50000)}
    sample = found(hash_sample(rows.select("u").distinct(), "u", 0.1, seed=7))
    assert 1700 < len(sample) < 2300
    assert sample == found(hash_sample(rows.select("u").distinct().repartition(3), "u", 0.1, seed=7))
