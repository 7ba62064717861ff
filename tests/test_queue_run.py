"""The queue's way into the warehouse; all messages are made up for the test."""

import json
from datetime import datetime, timedelta

import pytest

from feedhouse.plans.queue_run import QueueRun
from feedhouse.session import run_folder

LAST = 4


@pytest.fixture(scope="module")
def messages(spark):
    at = lambda day, hour=1: datetime(2026, 3, 1 + day, hour)
    review = lambda i, stars=3: json.dumps({"review_id": f"r{i}", "stars": stars, "date": "2026-03-01 10:00:00"})
    business = json.dumps({"business_id": "b", "categories": "Food, Bars", "review_count": 1})
    rows = [("review", 0, 1, review(1), at(0)), ("review", 0, 2, review(2), at(1)), ("review", 0, 2, review(2), at(1)),
            ("review", 1, 1, review(1), at(1, 1)), ("review", 1, 2, '{"cut', at(1, 2)), ("business", 0, 1, business, at(1, 2)),
            ("review", 0, 3, review(2), at(2, 2)), ("review", 0, 4, review(3), at(2, 3)), ("review", 1, 3, review(3), at(2, 3)),
            ("review", 0, 5, review(1, "x"), at(4)), ("user", 0, 1, '{"user_id": "u"}', at(4)), ("user", 0, 2, '{"user_id": "u", "fans": 1}', at(4)),
            ("checkin", 0, 1, '{"business_id": "b", "date": "2026-03-01 10:00:00, no time"}', at(3, 5))]
    return spark.createDataFrame([(*r[:3], None, *r[3:]) for r in rows], "topic string, kafka_partition int, kafka_offset long, "
                                 "message_key string, value string, landed_at timestamp_ntz")


# (load, topic): messages, quarantined, redelivered, accepted, staged rows, rows of the final table. Loads run at 2 o'clock.
EXPECTED = {(1, "review"): (4, 1, 1, 2, 2, 2), (1, "business"): (1, 0, 0, 1, 2, 2), (2, "review"): (1, 0, 1, 0, 0, 2),
            (3, "review"): (2, 0, 1, 1, 1, 3), (4, "review"): (1, 1, 0, 0, 0, 3), (4, "user"): (2, 0, 0, 2, 1, 1), (4, "checkin"): (1, 0, 0, 1, 2, 2)}


def counts(queue):
    return {tuple(r[:2]): tuple(r[2:]) for r in queue.counts().collect()}


def test_counts_reconcile_after_a_crash_between_two_tables(spark, messages, monkeypatch):
    queue = QueueRun(spark, run_folder(spark, "t-queue"))
    queue.load_through(messages, 2)
    assert counts(queue) == {k: v for k, v in EXPECTED.items() if k[0] <= 2}

    def crash(*args, **more):
        raise OSError("no space left")

    with monkeypatch.context() as broken:
        broken.setattr(queue.run.warehouse, "load_users_through", crash)
        with pytest.raises(OSError):
            queue.load_through(messages, LAST)
    again = QueueRun(spark, queue.root)
    again.load_through(messages, LAST)
    again.load_through(messages, LAST)
    assert counts(again) == EXPECTED
    bad = again.judged().where("fate = 'quarantined'").select("reason", "value").collect()
    assert {tuple(r) for r in bad} == {("malformed", '{"cut'), ("bad_type", '{"review_id": "r1", "stars": "x", "date": "2026-03-01 10:00:00"}')}
