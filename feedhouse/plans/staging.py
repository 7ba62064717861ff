"""Raw feed records to stage rows.

Each function stages any number of loads at once: deduplication keys include ``batch_id``, so
staging loads 1..n together in one plan equals staging each load alone and taking the union.
``upd_ts`` is the load's run time from the :class:`LoadClock`, so a replay reproduces it.

Staging of tips and check-ins is row-local (no shuffle). Business, user and review staging
shuffle once, on their dedup key, after a map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.functions.text import clean_tokens, clock_text, split_range
from feedhouse.functions.time import DEFAULT_CLOCK, LoadClock, parse_time
from feedhouse.operators.dedup import keep_max
from feedhouse.session import run_folder
from feedhouse.sources import storage
from feedhouse.sources.feeds import Feeds

LOAD = "batch_id"


def _conform(df: DataFrame, ddl: str) -> DataFrame:
    """Cast to a stage schema by name and put the load id first."""
    fields = schemas.struct_of(ddl).fields
    return df.select(F.col(LOAD).cast("bigint").alias(LOAD),
                     *[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def flatten_hours(hours: F.Column) -> list[F.Column]:
    """Weekly hours struct to 14 ``<day>_open_time`` / ``<day>_close_time`` clock texts.

    Each day reads its own field; the range splits at the first dash and each side becomes
    ``HH:mm:ss`` when it reads as ``H:m``. A missing dash leaves the close time null.
    """
    out = []
    for day in schemas.WEEKDAYS:
        open_side, close_side = split_range(hours.getField(day))
        out.append(clock_text(open_side).alias(f"{day.lower()}_open_time"))
        out.append(clock_text(close_side).alias(f"{day.lower()}_close_time"))
    return out


def stage_business(raw: DataFrame, clock: LoadClock = DEFAULT_CLOCK, clean: bool = True,
                   keep: str = "highest", keep_empty: bool = False) -> DataFrame:
    """One row per (load, business, category token), the highest ``review_count`` winning.

    Categories are comma-split, trimmed, emptied tokens dropped, repeats within a record
    kept once; case is kept. Records without categories give no row. Ties go to the larger
    values of the other output columns in schema order. ``attributes`` is dropped.

    ``clean=False`` splits at the commas only, so spaces and empty tokens stay. ``keep="lowest"``
    lets the lowest ``review_count`` win, a null one first. With ``keep_empty`` a record without
    categories gives one row with a null category.
    """
    tokens = clean_tokens("categories", distinct=True) if clean else F.split("categories", ",")
    count = F.col("review_count")
    order = {"highest": ["review_count"], "lowest": [count.isNull(), -count]}[keep]
    rows = raw.select(
        LOAD, "business_id",
        F.col("name").alias("business_name"),
        (F.explode_outer if keep_empty else F.explode)(tokens).alias("category"),
        "address", "city", "state",
        F.col("postal_code").alias("zip_code"),
        "latitude", "longitude",
        F.col("stars").alias("star_rating"),
        "review_count",
        F.col("is_open").alias("open_ind"),
        *flatten_hours(F.col("hours")),
        clock.load_time(F.col(LOAD)).alias("upd_ts"))
    staged = _conform(rows, schemas.STAGE_BUSINESS)
    return keep_max(staged, [LOAD, "business_id", "category"], order)


def stage_user(raw: DataFrame, clock: LoadClock = DEFAULT_CLOCK, clean: bool = True) -> DataFrame:
    """One row per (load, user), the highest ``review_count`` winning, ties broken by the other
    output columns. ``member_since`` is parsed strictly; ``elite`` becomes a list of years,
    split at the commas only with ``clean=False``; ``friends`` is dropped (see ``plans.friends`` for the graph)."""
    rows = raw.select(
        LOAD, "user_id", "name", "review_count",
        parse_time("member_since").alias("joined_date"),
        F.col("useful").alias("useful_votes_count"),
        F.col("funny").alias("funny_votes_count"),
        F.col("cool").alias("cool_votes_count"),
        F.col("fans").alias("fans_count"),
        (clean_tokens("elite") if clean else F.split("elite", ",")).alias("elite"),
        F.col("average_stars").alias("average_stars_rating"),
        *[F.col(f"compliment_{c}").alias(f"{c}_compliment_count") for c in schemas.COMPLIMENTS],
        clock.load_time(F.col(LOAD)).alias("upd_ts"))
    staged = _conform(rows, schemas.STAGE_USER)
    return keep_max(staged, [LOAD, "user_id"], ["review_count"])


def stage_review(raw: DataFrame, clock: LoadClock = DEFAULT_CLOCK, every_edit: bool = False) -> DataFrame:
    """Each review's last edit per calendar day within a load, with calendar parts.

    A review edited on two days keeps a row for each day; an unparseable time forms its own
    (null) day. Ties on the time go to the larger values of the other output columns. With ``every_edit`` all
    records stay: a publication picks the latest version itself, by the same order, and so moves the texts only once.
    """
    ts = parse_time("date")
    rows = raw.select(
        LOAD, "review_id", "user_id", "business_id", "stars",
        F.col("text").alias("review_text"),
        F.col("useful").alias("useful_votes_count"),
        F.col("funny").alias("funny_votes_count"),
        F.col("cool").alias("cool_votes_count"),
        ts.alias("review_timestamp"),
        F.month(ts).alias("review_month"),
        F.year(ts).alias("review_year"),
        F.dayofmonth(ts).alias("review_day"),
        clock.load_time(F.col(LOAD)).alias("upd_ts"))
    staged = _conform(rows, schemas.STAGE_REVIEW)
    if every_edit:
        return staged
    kept = keep_max(staged.withColumn("_day", F.to_date("review_timestamp")), [LOAD, "review_id", "_day"], ["review_timestamp"])
    return kept.drop("_day")


def stage_tip(raw: DataFrame, clock: LoadClock = DEFAULT_CLOCK) -> DataFrame:
    """Tips with parsed times; one row per input row (duplicates stay)."""
    rows = raw.select(
        LOAD, "business_id", "user_id", "compliment_count",
        parse_time("date").alias("tip_timestamp"),
        "text",
        clock.load_time(F.col(LOAD)).alias("upd_ts"))
    return _conform(rows, schemas.STAGE_TIP)


def stage_checkin(raw: DataFrame, clock: LoadClock = DEFAULT_CLOCK) -> DataFrame:
    """One row per listed check-in token, parsed strictly, with calendar parts.

    Unparseable tokens keep their row with a null time; repeats and copied records stay.
    """
    exploded = raw.select(LOAD, "business_id",
                          F.explode(clean_tokens("date")).alias("_token"))
    ts = parse_time("_token")
    rows = exploded.select(
        LOAD, "business_id",
        ts.alias("checkin_time_stamp"),
        F.year(ts).alias("checkin_year"),
        F.month(ts).alias("checkin_month"),
        F.dayofmonth(ts).alias("checkin_day"),
        clock.load_time(F.col(LOAD)).alias("upd_ts"))
    return _conform(rows, schemas.STAGE_CHECKIN)


STAGERS = {
    "business": stage_business,
    "user": stage_user,
    "review": stage_review,
    "tip": stage_tip,
    "checkin": stage_checkin,
}


def staged(feeds: Feeds, feed: str, clock: LoadClock = DEFAULT_CLOCK) -> DataFrame:
    return STAGERS[feed](feeds.raw(feed), clock)


def business_stage_differences(raw: DataFrame, clock: LoadClock = DEFAULT_CLOCK) -> DataFrame:
    """Where business rows staged without cleaning, lowest ``review_count`` first, differ from the cleaned ones.

    For users who move tables over that an older job staged that way. One row per (load, business, category) that only
    one staging has, or whose ``review_count`` differs; the count is null where that staging lacks the key.
    """
    keys = [LOAD, "business_id", "category"]
    old = stage_business(raw, clock, clean=False, keep="lowest").select(*keys, F.col("review_count").alias("old"), F.lit(None).cast("int").alias("new"))
    new = stage_business(raw, clock).select(*keys, F.lit(None).cast("int").alias("old"), F.col("review_count").alias("new"))
    both = old.withColumn("side", F.lit(1)).unionByName(new.withColumn("side", F.lit(2)))  # grouping matches null ids, too
    merged = both.groupBy(*keys).agg(F.max("old").alias("old_review_count"), F.max("new").alias("new_review_count"), F.sum("side").alias("sides"))
    same = (F.col("sides") == 3) & F.col("old_review_count").eqNullSafe(F.col("new_review_count"))
    return merged.where(~same).drop("sides")


def business_stage_migration_diff_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return business_stage_differences(Feeds(spark, feed_dir).business)


# Jobs over a feed folder: every load staged, tagged with its batch_id, and stored.

def _stage_job(spark: SparkSession, feed_dir: str, feed: str) -> DataFrame:
    rows = staged(Feeds(spark, feed_dir), feed)
    return storage.replace_table(rows, f"{run_folder(spark, 'stage')}/{feed}", rows.schema)


def stage_business_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _stage_job(spark, feed_dir, "business")


def stage_user_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _stage_job(spark, feed_dir, "user")


def stage_review_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _stage_job(spark, feed_dir, "review")


def stage_tip_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _stage_job(spark, feed_dir, "tip")


def stage_checkin_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _stage_job(spark, feed_dir, "checkin")
