"""Loads that arrive in several files give the tables that batch runs give."""

import datetime as dt

from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.plans.warehouse import SNAPSHOT_COLUMNS, USER_DIM_COLUMNS, Warehouse
from feedhouse.session import run_folder
from feedhouse.sources.feeds import Feeds
from feedhouse.streaming import loads as streams
from feedhouse.streaming import messages
from tests.helpers import as_multiset, spark_rows


def _stream(spark, feeds, feed, loads, start):
    """Land the loads in three files each; stop after every load and start again."""
    root = run_folder(spark, f"test-{feed}")
    wh = Warehouse(spark, f"{root}/warehouse")
    for load in loads:
        folder = f"{root}/landing/load/{load:05d}"
        feeds.raw(feed).where(F.col("batch_id") == load).repartition(3).write.parquet(folder)
        streams.announce_load(spark, f"{root}/landing", load, folder)
        start(streams.read_arrivals(spark, f"{root}/landing"), wh, f"{root}/_checkpoint").awaitTermination()
    return wh


def test_facts_keep_all_files_of_a_load(spark, small):
    feeds = Feeds(spark, small)
    wh = _stream(spark, feeds, "tip", [1, 2],
                 lambda s, wh, c: streams.append_facts_stream(s, wh, "tip", c))
    batch = Warehouse(spark, run_folder(spark, "test-batch")).append_facts(feeds, "tip", 0, 2)
    assert as_multiset(spark_rows(wh.read_fact("tip"))) == as_multiset(spark_rows(batch))


def test_snapshot_and_dimension_keep_all_files_of_a_load(spark, small):
    feeds = Feeds(spark, small)
    batch = Warehouse(spark, run_folder(spark, "test-batch"))
    for feed, start, table, columns, through in (
            ("business", streams.merge_business_stream, "business_snapshot", SNAPSHOT_COLUMNS, batch.load_business_through),
            ("user", streams.merge_user_stream, "user_dim", USER_DIM_COLUMNS, batch.load_users_through)):
        wh = _stream(spark, feeds, feed, [1, 2], start)
        through(feeds, 2)
        found, expected = (getattr(w, table).read().select(*columns) for w in (wh, batch))
        assert found.count() == expected.count() > 0
        assert found.exceptAll(expected).isEmpty()


def _in_two_runs(spark, first, second, run):
    """Queue the first messages, run a stream to its end, queue the others and start it again."""
    root = run_folder(spark, "test-queue")
    for n, rows in enumerate((first, second)):
        spark.createDataFrame(rows, schemas.FEED_MESSAGES).repartition(2).write.parquet(f"{root}/queue/{n}")
        run(messages.read_queue(spark, f"{root}/queue/*"), f"{root}/out", f"{root}/_checkpoint").awaitTermination()
    return f"{root}/out"


# Made-up messages: an exact replay, redeliveries in the same run and in the next one, odd values.
NOON = dt.datetime(2026, 3, 1, 12)
FIRST = [("tip", 0, 2, "k", '{"a":1}', NOON), ("tip", 0, 1, "k", '{"a":1}', NOON), ("tip", 0, 1, "k", '{"a":1}', NOON),
         ("user", 0, 1, None, '{"a":1}', NOON), ("tip", 1, 1, "k", " \n", NOON)]
SECOND = [("tip", 0, 1, "k", '{"a":1}', NOON), ("tip", 0, 9, "k", '{"a":1}', NOON + dt.timedelta(hours=1)),
          ("tip", 0, 10, "k", '{"a": 1}\té"', NOON + dt.timedelta(hours=1)), ("tip", 0, 11, "k", "", NOON)]


def test_first_delivery_of_each_payload(spark):
    out = _in_two_runs(spark, FIRST, SECOND, messages.dedup_to_table)
    found = messages.read_first_deliveries(spark, out).collect()
    assert sorted(map(tuple, found)) == sorted([FIRST[1], SECOND[2]]) + [FIRST[3]]


def test_landed_messages_keep_their_text(spark):
    out = _in_two_runs(spark, FIRST, SECOND, messages.land_messages)
    found = messages.read_landed(spark, out).collect()
    assert sorted(map(tuple, found)) == sorted({(t, p, o, v) for t, p, o, _, v, _ in FIRST + SECOND})
