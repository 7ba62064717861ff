import math
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from feedhouse.plans.insights import adjusted_business_ratings, business_key_terms, friend_led_reviews

FACT = "user_table_pk string, business_table_pk string, stars smallint, review_date date, review_text string"


@pytest.fixture(scope="module")
def rows():
    """Made-up reviews: one very busy business, repeated visits, nulls, ids that differ in case."""
    rng = np.random.default_rng(3)
    words = ["pizza", "the", "Über", "noël", "slow", "Slow", "wine", "taco", "it's", "42"]
    found = []
    for _ in range(400):
        user = f"u{rng.integers(40)}" if rng.random() < 0.9 else "U1"
        business = "busy" if rng.random() < 0.3 else f"b{rng.integers(25)}"
        text = "the " + " ".join(rng.choice(words, rng.integers(1, 5)))
        found.append((user, business, int(rng.integers(1, 6)), date(2026, 1, 1) + timedelta(int(rng.integers(20))), text))
    return found + [(None, "b1", 5, date(2026, 1, 1), "the end"), ("u1", None, 1, None, None), ("u2", "b2", 3, None, None),
                    ("u3", "once", 5, date(2026, 1, 2), "")]


def test_adjusted_ratings_solve_the_regression(spark, rows):
    used = [r for r in rows if r[0] and r[1]]
    users, places = (sorted({r[k] for r in used}) for k in (0, 1))
    x = np.zeros((len(used), len(users) + len(places)))
    for k, r in enumerate(used):
        x[k, users.index(r[0])] = x[k, len(users) + places.index(r[1])] = 1
    stars = np.array([r[2] for r in used], float)
    effects = np.linalg.solve(x.T @ x + 5 * np.eye(x.shape[1]), x.T @ (stars - stars.mean()))
    found = {r.business_id: r for r in adjusted_business_ratings(spark.createDataFrame(rows, FACT)).collect()}
    assert sorted(found) == places
    for k, b in enumerate(places):
        own = [r[2] for r in used if r[1] == b]
        assert found[b].reviews == len(own) and found[b].avg_stars == pytest.approx(np.mean(own))
        assert found[b].adjusted_stars == pytest.approx(stars.mean() + effects[len(users) + k], abs=2e-4)


def test_friend_led_reviews_equal_a_search_of_all_pairs(spark, rows):
    edges = sorted({(f"u{i}", f"u{(i * j + 1) % 40}") for i in range(30) for j in (1, 3, 7)} | {("u5", "U1"), ("u5", "unknown")})
    edges = [e for e in edges if e[0] != e[1]]
    used = [r for r in rows if r[0] and r[1] and r[3]]
    expected = {}
    for b in {r[1] for r in used}:
        own = [r for r in used if r[1] == b]
        leads = [{o[0] for o in own if o[3] < r[3] and (r[0], o[0]) in edges} for r in own]
        led = sum(map(bool, leads))
        expected[b] = (len(own), led, led / len(own), len(set().union(*leads)))
    found = friend_led_reviews(spark.createDataFrame(rows, FACT), spark.createDataFrame(edges, "user_id string, friend_id string"))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    assert expected["once"] == (1, 0, 0.0, 0) and any(e[1] for e in expected.values())


def test_key_terms_equal_a_plain_count(spark, rows):
    mentions = defaultdict(Counter)
    for _, b, _, _, text in rows:
        if b and text:
            mentions[b].update(set(re.findall("[^\\W\\d_](?:[^\\W\\d_]|̈)*", text.lower())))
    spread = Counter(t for terms in mentions.values() for t in terms)
    expected = set()
    for b, terms in mentions.items():
        scored = [(-round(m * math.log(len(mentions) / spread[t]), 6), t, m) for t, m in terms.items() if m >= 2 and spread[t] < len(mentions)]
        expected |= {(b, k, t, m, -s) for k, (s, t, m) in enumerate(sorted(scored)[:10], 1)}
    found = {tuple(r) for r in business_key_terms(spark.createDataFrame(rows, FACT)).collect()}
    assert {r[:4] for r in found} == {r[:4] for r in expected} and len(found) > 20
    assert sum(r[4] for r in found) == pytest.approx(sum(r[4] for r in expected), abs=1e-3)
    assert "the" not in {r[2] for r in found} and "noël" in {r[2] for r in found}


def test_no_reviews(spark):
    none = spark.createDataFrame([], FACT)
    assert adjusted_business_ratings(none).count() == business_key_terms(none).count() == 0
    assert friend_led_reviews(none, spark.createDataFrame([("a", "b")], "user_id string, friend_id string")).count() == 0
