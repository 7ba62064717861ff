"""Validation and decoding of single messages; all values are made up for the test."""

import json
from collections import Counter
from datetime import datetime

from feedhouse.sources.messages import decode_messages, field_inventory, validate_messages

CASES = {
    '{"review_id":"r","useful":5}': (None, 5),
    ' {"review_id":"r","useful":5.0} ': (None, 5),
    '{"review_id":"r","useful":9223372036854775808}': (None, None),
    '{"review_id":"r","other":[1]}': (None, None),
    '{"review_id":"r"} junk': ("malformed", None),
    '{"review_id":"r"}{"review_id":"s"}': ("malformed", None),
    '{"review_id":"r"},{"review_id":"s"}': ("malformed", None),
    '{"review_id":"r"}]': ("malformed", None),
    '{"review_id":"r"},0] junk': ("malformed", None),
    '{"review_id":"r"},0]': ("malformed", None),
    '[{"review_id":"r"}]': ("malformed", None),
    '{"review_id":"r"': ("malformed", None),
    '{"review_id":null}': ("missing_id", None),
    '{"review_id":"r","useful":5.5}': ("bad_type", None),
    '{"review_id":"r","stars":"four"}': ("bad_type", None),
    " \n": ("empty", None),
}


def test_each_kind_of_message(spark):
    rows = [("review", 0, i, value) for i, value in enumerate(CASES)]
    messages = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, value string")
    checked = validate_messages(messages).collect()
    assert {r.value: r.reason for r in checked} == {value: reason for value, (reason, _) in CASES.items()}
    decoded = {r.kafka_offset: r.useful for r in decode_messages(validate_messages(messages), "review").collect()}
    assert decoded == {i: useful for i, (reason, useful) in enumerate(CASES.values()) if reason is None}


def test_fields_that_messages_really_carry(spark):
    values = ['{"review_id": "r", "text": null, "new": [1], "fl\\u00e4che": 1.5}', '{"review_id": 7, "text": "null", "fläche": -3, "New": true}',
              '{"business_id": "b", "hours": {"Monday": "9:0-5:0"}, "": 12345678901234567890123}', "{}", "[1]", '{"cut": ', "", "3"]
    rows = [("review", 0, i, v, datetime(2026, 3, 1 + i)) for i, v in enumerate(values)]
    rows += [rows[0], ("unknown", 0, 0, values[0], datetime(2026, 3, 1))]
    kinds = {str: "string", type(None): "null", list: "array", dict: "object", bool: "boolean", int: "number", float: "number"}
    expected = Counter((k, kinds[type(v)]) for text in values[:4] for k, v in json.loads(text).items())
    messages = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, value string, landed_at timestamp_ntz")
    found = field_inventory(messages).collect()
    assert {(r.field, r.kind): r.messages for r in found} == expected and {r.topic for r in found} == {"review"}
    assert {r.field for r in found if r.in_schema} == {"review_id", "text", "business_id"}
    assert {(r.first_landed.day, r.last_landed.day) for r in found if r.field == "fläche"} == {(1, 2)}
