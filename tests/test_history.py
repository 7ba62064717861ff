import random
from datetime import date, timedelta
from itertools import groupby

from feedhouse.operators.history import expand_stretches, stretches

START = date(2026, 3, 1)


def test_stretches_hold_the_whole_history(spark):
    rng = random.Random(9)
    rows = [(k, c, rng.choice(["x", "x", "x", None]), rng.choice([1.5, 1.5, None]), START + timedelta(days=d))
            for k in "ab" for c in ("Food", "food", None) for d in range(rng.randint(0, 3), 25) if (k, d) != ("b", 10)]
    history = spark.createDataFrame(rows, "id string, category string, name string, stars float, day date")
    found = stretches(history, ["id", "category"], "day")
    assert sorted(map(repr, expand_stretches(found, "day").collect())) == sorted(map(repr, history.collect()))
    # A run: neighbouring days of one key with equal values.
    runs = 0
    for _, of_key in groupby(rows, key=lambda r: r[:2]):
        before = None
        for r in of_key:
            runs += before is None or before[:4] != r[:4] or before[4] != r[4] - timedelta(days=1)
            before = r
    assert found.count() == runs
