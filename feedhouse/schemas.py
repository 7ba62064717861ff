"""Declared schemas of the raw feeds, stage tables, final tables and serving tables.

Every reader takes one of these; nothing is inferred. DDL strings keep column order, which
the tie-breaking rules of the dedup steps depend on.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

HOURS_DDL = ("struct<Monday:string,Tuesday:string,Wednesday:string,Thursday:string,"
             "Friday:string,Saturday:string,Sunday:string>")

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Raw feed records as they come off the queue (without the load id).
RAW_BUSINESS = (
    "business_id string, name string, address string, city string, state string, "
    "postal_code string, latitude double, longitude double, stars double, review_count bigint, "
    f"is_open bigint, attributes map<string,string>, categories string, hours {HOURS_DDL}")

COMPLIMENTS = ["hot", "more", "profile", "cute", "list", "note", "plain", "cool", "funny",
               "writer", "photos"]

RAW_USER = (
    "user_id string, name string, review_count bigint, member_since string, useful bigint, "
    "funny bigint, cool bigint, fans bigint, elite string, friends string, average_stars double, "
    + ", ".join(f"compliment_{c} bigint" for c in COMPLIMENTS))

RAW_REVIEW = (
    "review_id string, user_id string, business_id string, stars double, useful bigint, "
    "funny bigint, cool bigint, text string, date string")

RAW_TIP = "user_id string, business_id string, text string, date string, compliment_count bigint"

RAW_CHECKIN = "business_id string, date string"

RAW_FEEDS = {
    "business": RAW_BUSINESS,
    "user": RAW_USER,
    "review": RAW_REVIEW,
    "tip": RAW_TIP,
    "checkin": RAW_CHECKIN,
}

# The landed feed tables carry the daily load they arrived in.
LOAD_ID = "batch_id bigint"


def feed_ddl(feed: str) -> str:
    return f"{RAW_FEEDS[feed]}, {LOAD_ID}"


FEED_MESSAGES = ("topic string, kafka_partition int, kafka_offset bigint, message_key string, "
                 "value string, landed_at timestamp_ntz")

HOUR_COLUMNS = [f"{d.lower()}_{side}_time" for d in WEEKDAYS for side in ("open", "close")]

STAGE_BUSINESS = (
    "business_id string, business_name string, category string, address string, city string, "
    "state string, zip_code string, latitude float, longitude float, star_rating float, "
    "review_count int, open_ind smallint, "
    + ", ".join(f"{c} string" for c in HOUR_COLUMNS) + ", upd_ts timestamp")

STAGE_USER = (
    "user_id string, name string, review_count int, joined_date timestamp, "
    "useful_votes_count int, funny_votes_count int, cool_votes_count int, fans_count int, "
    "elite array<string>, average_stars_rating double, "
    + ", ".join(f"{c}_compliment_count int" for c in COMPLIMENTS) + ", upd_ts timestamp")

STAGE_REVIEW = (
    "review_id string, user_id string, business_id string, stars float, review_text string, "
    "useful_votes_count int, funny_votes_count int, cool_votes_count int, "
    "review_timestamp timestamp, review_month int, review_year int, review_day int, "
    "upd_ts timestamp")

STAGE_TIP = ("business_id string, user_id string, compliment_count int, tip_timestamp timestamp, "
             "text string, upd_ts timestamp")

STAGE_CHECKIN = ("business_id string, checkin_time_stamp timestamp, checkin_year int, "
                 "checkin_month int, checkin_day int, upd_ts timestamp")

SCD_COLUMNS = "scd_start_date timestamp, scd_end_date timestamp, scd_active int"

USER_DIM_FINAL = f"{STAGE_USER}, {SCD_COLUMNS}"

STAGE_TABLES = {
    "business": STAGE_BUSINESS,
    "user": STAGE_USER,
    "review": STAGE_REVIEW,
    "tip": STAGE_TIP,
    "checkin": STAGE_CHECKIN,
}


def struct_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def names(ddl: str) -> list[str]:
    """Column names of a DDL column list, in order (usable before a session exists)."""
    out, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            out.append(ddl[start:i].strip().split()[0])
            start = i + 1
    return out
