"""Reports on small tables made up for the tests; expected rows are worked out by hand."""

import datetime as dt

import pytest

from feedhouse import schemas
from feedhouse.plans import reports

REVIEWS = "review_table_pk string, user_table_pk string, business_table_pk string, stars smallint, review_date date"
TIPS = "user_table_pk string, business_table_pk string, compliment_count int"


def found(df):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in df.collect()}


def day(*ymd):
    return dt.date(*ymd)


def load_time(b):
    return dt.datetime(2026, 3, 1, 2) + dt.timedelta(days=b)


@pytest.fixture(scope="module")
def reviews(spark):
    return spark.createDataFrame([
        ("r1", "u1", "b1", 5, day(2024, 1, 5)), ("r2", "u1", "b1", 2, day(2024, 1, 20)),
        ("r3", "u2", "b1", 3, day(2024, 2, 1)), ("r4", "u2", "b2", 4, None),
        ("r5", None, None, 1, day(2024, 2, 2)), ("r6", "u1", "b2", 4, day(2024, 2, 10))], REVIEWS)


@pytest.fixture(scope="module")
def stage(spark):
    """Loads 1 to 5 of three businesses; one record has no business id."""
    rows = [(1, "b1", "Food", 3.0, "Reno"), (2, None, "Food", 1.0, "Reno"), (3, "b1", "Food", 4.0, "Reno"),
            (3, "b2", "Bars", None, "Reno"), (4, "b1", "Food", 4.0, "Elko"), (5, "b2", "Bars", 2.0, "Reno"),
            (5, "b3", "Bars", 5.0, None)]
    return spark.createDataFrame(
        [dict(batch_id=b, business_id=i, category=c, star_rating=s, city=city, upd_ts=load_time(b))
         for b, i, c, s, city in rows], schemas.struct_of(f"batch_id bigint, {schemas.STAGE_BUSINESS}"))


@pytest.fixture(scope="module")
def versions(spark):
    """Two versions of one user, the first closed by load 3."""
    rows = [dict(user_id="u1", average_stars_rating=3.0, elite=["2019"], fans_count=1, upd_ts=load_time(3),
                 scd_start_date=load_time(1), scd_end_date=load_time(3), scd_active=0),
            dict(user_id="u1", average_stars_rating=4.0, elite=["2019", "2020"], fans_count=1, upd_ts=load_time(3),
                 scd_start_date=load_time(3), scd_active=1)]
    return spark.createDataFrame(rows, schemas.struct_of(schemas.USER_DIM_FINAL))


def test_ratings_by_month_and_category(spark, reviews):
    assert found(reports.business_rating_by_month(reviews)) == {
        ("b1", 2024, 1, 2, 3.5), ("b1", 2024, 2, 1, 3.0), ("b2", 2024, 2, 1, 4.0)}
    dim = spark.createDataFrame([("b1", "Food", 1), ("b1", "Bars", 1), ("b2", "Food", 0), ("b3", "Spas", 1)],
                                "business_table_pk string, category string, open_ind smallint")
    assert found(reports.category_rating_summary(dim, reviews)) == {
        ("Food", 2, 1, 5, 3.6), ("Bars", 1, 1, 3, 10 / 3), ("Spas", 1, 1, 0, None)}


def test_drift_of_reported_counts(spark, reviews):
    latest = spark.createDataFrame([("b1", 5), ("b3", 0), ("b4", None)], "business_id string, review_count bigint")
    assert found(reports.review_count_drift(latest, reviews)) == {
        ("b1", 5, 3, 2), ("b3", 0, 0, 0), ("b4", None, 0, None)}


def test_users_and_months(spark, reviews):
    tips = spark.createDataFrame([("u1", "b1", 2), ("u3", "b1", 1), ("u3", "b1", 0), (None, None, 9)], TIPS)
    users = spark.createDataFrame([("u1", 9, day(2019, 5, 1)), ("u2", None, day(2020, 2, 1)), ("u3", 0, day(2021, 1, 1)),
                                   ("u4", 0, None)], "user_table_pk string, reviews_count int, joined_date date")
    assert found(reports.user_activity_summary(reviews, tips, users)) == {
        ("u1", 3, 1, 11 / 3, day(2024, 1, 5), day(2024, 2, 10), 9),
        ("u2", 2, 0, 3.5, day(2024, 2, 1), day(2024, 2, 1), None),
        ("u3", 0, 2, None, None, None, 0)}
    assert found(reports.monthly_active_reviewers(reviews)) == {(2024, 1, 1, 1, 2), (2024, 2, 2, 1, 2)}
    assert found(reports.tip_compliments_by_business(tips)) == {("b1", 3, 2, 3)}
    elite = spark.createDataFrame([("u1", 2020), ("u2", 2020), ("u1", 2021)], "user_id string, year int")
    assert found(reports.elite_share_by_year(elite, users)) == {(2020, 2, 2, 1.0), (2021, 1, 3, 1 / 3)}


def test_checkin_hours(spark):
    times = [dt.datetime(2024, 1, 1, 10, 5), dt.datetime(2024, 1, 1, 10, 50), dt.datetime(2024, 1, 7, 23)]
    rows = spark.createDataFrame([("b1", t) for t in times], "business_table_pk string, checkin_time timestamp")
    assert found(reports.checkin_hour_of_week(rows)) == {("b1", 1, 10, 2), ("b1", 7, 23, 1)}


def test_snapshot_rankings_and_cities(spark):
    rows = [("b2", 4.5, 30, 1, "reno "), ("b1", 4.5, 30, 1, "Reno"), ("b3", 5.0, 19, 1, None), ("b4", 5.0, 30, 0, "Reno"),
            ("b5", 4.0, 99, 1, "Elko"), (None, 5.0, 99, 1, "Reno")]
    snapshot = spark.createDataFrame(
        [dict(business_id=i, category="Food", star_rating=s, review_count=n, open_ind=o, city=c) for i, s, n, o, c in rows],
        schemas.struct_of(schemas.STAGE_BUSINESS))
    assert found(reports.top_businesses_per_category(snapshot, n=2)) == {
        ("Food", 1, "b1", 4.5, 30), ("Food", 2, "b2", 4.5, 30)}
    assert found(reports.city_category_counts(snapshot)) == {("reno", "Food", 2), ("elko", "Food", 1)}


def test_edited_reviews(spark):
    rows = [("r1", 3.0, "2024-01-01 10:00:00"), ("r1", 5.0, "2024-01-01 10:03:10"), ("r1", 5.0, "2024-01-01 10:03:10"),
            ("r2", 4.0, "2024-01-01 10:00:00"), ("r2", 1.0, "2024-13-01 10:00:00"),
            ("r3", 2.0, "2024-01-01 23:59:30"), ("r3", 1.0, "2024-01-02 00:00:29")]
    feed = spark.createDataFrame([dict(review_id=i, stars=s, date=t, batch_id=1) for i, s, t in rows],
                                 schemas.struct_of(schemas.feed_ddl("review")))
    assert found(reports.review_edit_stats(feed)) == {("r1", 2, 3.0, 5.0, 3, False), ("r3", 2, 2.0, 1.0, 0, True)}


def test_snapshot_on_a_date(stage):
    def rows(as_of):
        return found(reports.snapshot_as_of(stage, as_of, 5).select("business_id", "star_rating", "city", "snapshot_date"))

    on = day(2026, 3, 4)
    assert rows("2026-03-04") == {("b1", 4.0, "Reno", on), ("b2", None, "Reno", on), (None, 1.0, "Reno", on)}
    assert rows("2026-03-01") == set()
    assert {r[-1] for r in rows("2027-01-01")} == {day(2026, 3, 6)}


def test_changes_between_snapshots(stage):
    assert found(reports.snapshot_diff(stage, "2026-03-03", "2026-03-05")) == {
        ("b1", "Food", "changed", ("city", "star_rating")), ("b2", "Bars", "added", ())}
    assert found(reports.snapshot_diff(stage, "2026-03-05", "2026-03-05")) == set()
    assert found(reports.star_changes(stage)) == {
        ("b1", "Food", day(2026, 3, 4), 3.0, 4.0), ("b2", "Bars", day(2026, 3, 6), None, 2.0)}
    assert found(reports.business_upsert_branches(stage, 5)) == {
        ("b1", "Food", "untouched"), ("b2", "Bars", "replaced"), ("b3", "Bars", "new")}


def test_user_versions(versions):
    assert found(reports.closed_versions(versions)) == {("u1", load_time(1), load_time(3), 3)}
    assert found(reports.current_users(versions).select("average_stars_rating")) == {(4.0,)}
    for at, rating in (("2026-03-02 02:00:00", 3.0), ("2026-03-04 01:59:59", 3.0), ("2026-03-04 02:00:00", 4.0)):
        assert found(reports.dimension_as_of(versions, at).select("average_stars_rating")) == {(rating,)}
    assert reports.dimension_as_of(versions, "2026-03-02 01:59:59").isEmpty()
    assert found(reports.rating_trajectory(versions)) == {("u1", 2, 3.0, 4.0, 3.0, 4.0)}
    assert found(reports.version_changes(versions)) == {("u1", load_time(3), ("elite", "average_stars_rating"))}
