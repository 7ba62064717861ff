from pyspark.sql import functions as F

from feedhouse.functions.text import clean_tokens, clock_text, split_range
from feedhouse.functions.time import parse_time


def test_clean_tokens(spark):
    df = spark.createDataFrame([("Food, Bars,,  Food ,",), ("",), (None,), ("a,A",)], "s string")
    got = [r[0] for r in df.select(clean_tokens("s", distinct=True)).collect()]
    assert got == [["Food", "Bars"], [], None, ["a", "A"]]


def test_clock_text_and_ranges(spark):
    df = spark.createDataFrame([("9:0-17:30",), ("0:0-0:0",), (" 10:0 - 21:0 ",), ("24:0-2:0",),
                                ("9:0",), ("9:60-10:5",), (None,)], "r string")
    o, c = split_range(F.col("r"))
    got = [tuple(r) for r in df.select(clock_text(o), clock_text(c)).collect()]
    assert got == [("09:00:00", "17:30:00"), ("00:00:00", "00:00:00"), ("10:00:00", "21:00:00"),
                   (None, "02:00:00"), ("09:00:00", None), (None, "10:05:00"), (None, None)]


def test_parse_time_is_strict(spark):
    rows = [("2024-02-29 10:00:00",), (" 2024-01-05 03:04:05",), ("2023-02-29 10:00:00",),
            ("2024-13-01 00:00:00",), ("2024-01-05T03:04:05Z",), ("05/01/2024 03:04",),
            ("2024-1-5 3:4:5",), ("",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] is not None for r in df.select(parse_time("t")).collect()]
    assert got == [True, True, False, False, False, False, False, False, False]
