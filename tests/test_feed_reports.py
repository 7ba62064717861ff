"""File round trips of a feed, and feed health reports on rows made up for the tests."""

from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.plans import files, quality
from feedhouse.sources.feeds import Feeds
from tests.helpers import as_multiset, spark_rows

ROWS = {
    "review": [dict(review_id="r0", date="2012-01-01 10:00:00", batch_id=1),
               dict(review_id="r1", date="2026-03-02 23:00:00", batch_id=2),
               dict(review_id="r2", date="2026-02-20 10:00:00", batch_id=2),
               dict(review_id="r2", date="2026-02-20 10:00:00", batch_id=2),
               dict(review_id="r3", date="2026-13-01 10:00:00", batch_id=2)],
    "tip": [dict(user_id="u1", date=None, batch_id=2)],
    "checkin": [dict(business_id="b1", date="2026-03-01 10:00:00, bad", batch_id=2), dict(business_id="b2", date="", batch_id=3)],
    "user": [dict(user_id="u1", member_since=" 2020-01-01 00:00:00", batch_id=1)],
    "business": [dict(business_id=None, attributes={"a": "1"}, batch_id=1), dict(business_id=None, attributes={"a": "1"}, batch_id=1)],
}


class MadeUpFeeds(Feeds):
    def raw(self, feed):
        return self.spark.createDataFrame(ROWS[feed], schemas.struct_of(schemas.feed_ddl(feed)))


def found(df):
    return {tuple(row) for row in df.collect()}


def test_feed_health(spark):
    feeds = MadeUpFeeds(spark, "")
    assert found(quality.late_arrivals(feeds)) == {("review", 2, 3, 2, 11)}
    assert found(quality.feed_quality_report(feeds)) == {
        ("business", 1, 2, 1, 2), ("user", 1, 1, 0, 0), ("review", 1, 1, 0, 0), ("review", 2, 4, 1, 0),
        ("tip", 2, 1, 0, 1), ("checkin", 2, 1, 0, 0), ("checkin", 3, 1, 0, 0)}
    assert found(quality.time_parse_errors(feeds)) == {
        ("user", 1, 1, 0, 0), ("review", 1, 1, 0, 0), ("review", 2, 4, 0, 1), ("tip", 2, 1, 1, 0),
        ("checkin", 2, 2, 0, 1), ("checkin", 3, 0, 0, 0)}


def test_json_arrays_give_the_records_back(spark, data_root):
    folder = f"{data_root}/odd"
    raw = Feeds(spark, folder).business
    back = files.json_array_roundtrip_job(spark, folder)

    def comparable(df):
        return as_multiset(spark_rows(df.select(raw.columns).withColumn("attributes", F.to_json("attributes"))))

    assert comparable(back) == comparable(raw)


def test_chunks_hold_every_record(spark, small):
    sizes = [row[-1] for row in files.rechunk_user_dump_job(spark, small, max_records=50).collect()]
    assert sum(sizes) == Feeds(spark, small).user.count()
    assert 0 < min(sizes) and max(sizes) <= 50
