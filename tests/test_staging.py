import datetime as dt

from feedhouse import schemas
from feedhouse.plans.staging import stage_business, stage_checkin, stage_review, stage_user

HOURS = {d: None for d in schemas.WEEKDAYS}


def business(spark, rows):
    return spark.createDataFrame(rows, schemas.feed_ddl("business"))


def row(bid, count, is_open=1, cats="Food, Bars", hours=None, batch=1, name="N"):
    return (bid, name, "1 Main St", "City", "ST", "00001", 1.0, 2.0, 4.5, count, is_open, None,
            cats, hours, batch)


def test_business_dedup_keeps_highest_count_and_breaks_ties(spark):
    h = dict(HOURS, Monday="0:0-0:0", Tuesday="8:0-18:30")
    df = business(spark, [row("b1", 28, hours=h), row("b1", 35, hours=h),
                          row("b2", 5, 0), row("b2", 5, 1), row("b3", 1, cats=None)])
    out = {(r.business_id, r.category): r for r in stage_business(df).collect()}
    assert set(out) == {("b1", "Food"), ("b1", "Bars"), ("b2", "Food"), ("b2", "Bars")}
    assert out[("b1", "Food")].review_count == 35
    assert out[("b2", "Bars")].open_ind == 1
    r = out[("b1", "Food")]
    assert (r.monday_open_time, r.monday_close_time) == ("00:00:00", "00:00:00")
    assert (r.tuesday_open_time, r.tuesday_close_time) == ("08:00:00", "18:30:00")
    assert r.wednesday_open_time is None
    assert r.upd_ts == dt.datetime(2026, 3, 2, 2, 0, 0)


def test_business_options(spark):
    df = business(spark, [row("b1", 28), row("b1", 35), row("b2", None, cats="Food"), row("b2", 5, cats="Food"),
                          row("b3", 1, cats=None), row("b4", 1, cats="")])

    def staged(**options):
        return {(r.business_id, r.category, r.review_count) for r in stage_business(df, **options).collect()}

    assert staged(keep="lowest") == {("b1", "Food", 28), ("b1", "Bars", 28), ("b2", "Food", None)}
    assert staged(clean=False) == {("b1", "Food", 35), ("b1", " Bars", 35), ("b2", "Food", 5), ("b4", "", 1)}
    assert staged(keep_empty=True) == {("b1", "Food", 35), ("b1", "Bars", 35), ("b2", "Food", 5), ("b3", None, 1), ("b4", None, 1)}


def test_review_keeps_last_edit_per_day(spark):
    # Invented review records: an edit three minutes later, and one across midnight.
    raw = spark.createDataFrame([
        ("r1", "u", "b", 3.0, 0, 0, 0, "first", "2024-01-01 10:00:00", 1),
        ("r1", "u", "b", 4.0, 0, 0, 0, "edit", "2024-01-01 10:03:00", 1),
        ("r1", "u", "b", 5.0, 0, 0, 0, "next day", "2024-01-02 00:01:00", 1),
        ("r1", "u", "b", 5.0, 0, 0, 0, "next day", "2024-01-02 00:01:00", 1),
        ("r2", "u", "b", 2.0, 0, 0, 0, "bad time", "2024-13-01 00:00:00", 1),
    ], schemas.feed_ddl("review"))
    out = sorted((r.review_id, r.stars, r.review_day) for r in stage_review(raw).collect())
    assert out == [("r1", 4.0, 1), ("r1", 5.0, 2), ("r2", 2.0, None)]


def test_user_and_checkin_staging(spark):
    user_row = ("u1", "Ann", 3, " 2020-01-01 00:00:00", 1, 2, 3, 4, "2019, 2020,", "x, y", 4.5,
                *([0] * 11), 1)
    users = spark.createDataFrame([user_row, user_row[:2] + (5,) + user_row[3:]],
                                  schemas.feed_ddl("user"))
    u = stage_user(users).collect()
    assert len(u) == 1 and u[0].review_count == 5 and u[0].elite == ["2019", "2020"]
    assert stage_user(users, clean=False).first().elite == ["2019", " 2020", ""]
    assert u[0].joined_date == dt.datetime(2020, 1, 1)
    checkins = spark.createDataFrame([("b1", "2024-01-01 10:00:00, 2024-01-01 10:00:00,bad", 2),
                                      ("b2", "", 2), ("b3", None, 2)], schemas.feed_ddl("checkin"))
    c = stage_checkin(checkins).collect()
    assert len(c) == 3 and sum(r.checkin_time_stamp is None for r in c) == 1
