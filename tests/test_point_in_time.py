import random
from datetime import datetime, timedelta

from feedhouse.operators.asof import asof_join
from feedhouse.plans.point_in_time import review_facts_point_in_time
from feedhouse.plans.staging import stage_user
from feedhouse.sources.feeds import Feeds


def test_last_version_before_each_row(spark):
    rng = random.Random(8)
    versions = [(k, t, f"{k}{t}") for k in "abc" for t in rng.sample(range(20), 6)]
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", "d", None]), rng.choice([*range(20), None])) for i in range(200)]
    found = asof_join(spark.createDataFrame(rows, "id long, k string, t long"),
                      spark.createDataFrame(versions, "k string, t long, value string"), ["k"], "t")
    known = lambda k, t: max(((b, v) for a, b, v in versions if t is not None and a == k and b <= t), default=(0, None))[1]
    assert sorted(map(tuple, found.collect())) == sorted((i, k, t, known(k, t)) for i, k, t in rows)


def test_reviews_know_nothing_of_later_loads(spark, small):
    """Records of a user and a business in loads 1, 3 and 3 again, made up from rows of the feeds."""
    at = lambda load: datetime(2026, 3, 1, 2) + timedelta(days=load)
    feeds = Feeds(spark, small)
    record = lambda feed, changes: feed.limit(1).select(*[changes.get(c, feed[c]).alias(c) if c in changes else c for c in feed.columns])
    from pyspark.sql.functions import lit

    users, businesses = None, None
    for load, count in ((1, 10), (3, 30), (3, 31)):
        u = record(feeds.user, {"user_id": lit("u"), "batch_id": lit(load).cast("long"), "review_count": lit(count).cast("long")})
        b = record(feeds.business, {"business_id": lit("b"), "batch_id": lit(load).cast("long"), "review_count": lit(count).cast("long")})
        users, businesses = (u, b) if users is None else (users.unionByName(u), businesses.unionByName(b))
    rows = [("r1", "u", "b", 5, at(1)), ("r2", "u", None, 4, at(2)), ("r3", "u", "b", 3, at(3)), ("r4", "U", "later", 1, at(9)), ("r5", None, "b", 1, at(9))]
    reviews = spark.createDataFrame(rows, "review_table_pk string, user_table_pk string, business_table_pk string, stars smallint, created_ts timestamp")
    found = {r.review_table_pk: (r.user_version_start, r.user_review_count, r.business_review_count)
             for r in review_facts_point_in_time(reviews, stage_user(users), businesses).collect()}
    assert found == {"r1": (at(1), 10, 10), "r2": (at(1), 10, None), "r3": (at(3), 31, 31), "r4": (None, None, None), "r5": (None, None, 31)}
