"""The log of shown ratings equals the published reviews after every load."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from feedhouse.functions.time import DEFAULT_CLOCK
from feedhouse.plans.ratings import StarRatings
from feedhouse.plans.serving import serve_reviews_fact
from feedhouse.plans.staging import STAGERS
from feedhouse.session import run_folder
from feedhouse.sources.feeds import Feeds
from feedhouse.streaming import loads as streams


def shown_after(raw, load):
    """{business: (shown stars, reviews)} from all reviews published after ``load``."""
    stars = defaultdict(list)
    for r in serve_reviews_fact(STAGERS["review"](raw.where(F.col("batch_id") <= load), DEFAULT_CLOCK)).collect():
        if r.business_table_pk is not None:
            stars[r.business_table_pk].append(r.stars)
    return {b: (math.floor(2 * sum(s) / len(s) + 0.5) / 2, len(s)) for b, s in stars.items()}


def test_log_follows_every_load(spark, small):
    feed = Feeds(spark, small).review.where("batch_id <= 3")
    # Made-up edits: some reviews of the first load later name another business or none, with other stars;
    # others are sent again with an older time, which must change nothing.
    part = F.pmod(F.xxhash64("review_id"), F.lit(6))
    other = F.when(part == 0, F.lit("a business of its own")).when(part == 1, F.lit(None))
    moved = feed.where((F.col("batch_id") == 1) & (part < 2)).withColumns(
        {"business_id": other, "stars": F.lit(1.0), "date": F.lit("2026-03-02 10:00:00"), "batch_id": F.lit(2).cast("long")})
    stale = feed.where((F.col("batch_id") == 1) & (part == 2)).withColumns(
        {"stars": F.lit(1.0), "date": F.lit("2001-01-01 10:00:00"), "batch_id": F.lit(3).cast("long")})
    raw = feed.unionByName(moved).unionByName(stale).checkpoint()
    expected, before = set(), {}
    for load in (1, 2, 3):
        after = shown_after(raw, load)
        for b in before.keys() | after.keys():
            (old, _), (new, n) = before.get(b, (None, 0)), after.get(b, (None, 0))
            if old != new:
                expected.add((b, load, old, new, n))
        before = after
    root = run_folder(spark, "test-ratings")
    for load in (1, 2, 3):
        folder = f"{root}/landing/load/{load:05d}"
        raw.where(F.col("batch_id") == load).repartition(3).write.parquet(folder)
        streams.announce_load(spark, f"{root}/landing", load, folder)
        streams.star_ratings_stream(streams.read_arrivals(spark, f"{root}/landing"), StarRatings(spark, f"{root}/tables"),
                                    f"{root}/_checkpoint").awaitTermination()
    ratings = StarRatings(spark, f"{root}/tables")
    ratings.apply_load(raw.where("batch_id = 2"), 2)  # delivered again
    found = [tuple(r) for r in ratings.changes().collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert any(r[3] is None for r in found) and any(r[2] and r[3] for r in found)
    assert {r.business_id: (r.shown, r.reviews) for r in ratings.ratings.read().collect()} == before


def test_no_loads(spark):
    assert StarRatings(spark, run_folder(spark, "test-ratings")).changes().count() == 0


def test_a_load_stores_only_the_reviews_it_changes(spark, small, tmp_path):
    feed = Feeds(spark, small).review
    ratings = StarRatings(spark, str(tmp_path))
    for load in (1, 2):
        ratings.apply_load(feed.where(F.col("batch_id") == load), load)
    sent = feed.where("batch_id = 2").select("review_id").distinct().count()
    assert 0 < spark.read.parquet(f"{tmp_path}/rated_reviews/v000000002-*").count() <= sent
