from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedhouse.operators.set_join import candidates, commonness, rarest
from feedhouse.plans.partners import find_review_campaigns, import_partner_reviews, repeated_reviews
from feedhouse.session import shared_root

FACT = "review_table_pk string, user_table_pk string, business_table_pk string, review_date date, review_text string"


def shingles(text, least=5):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= least else set()


def similarity(a, b):
    return len(a & b) / len(a | b) if a and b else 0.0


def made_up(rng, site, n, texts):
    """Made-up reviews: known texts with up to three changed words, other case and spacing, and unrelated ones."""
    rows = []
    for k in range(n):
        words = list(texts[rng.integers(len(texts))])
        for _ in range(rng.integers(4)):
            words[rng.integers(len(words))] = f"x{rng.integers(3)}"
        text = [" ", "  ", "\n", " "][rng.integers(4)].join(words)
        text = text.upper() if rng.random() < 0.2 else text
        business = f"b{rng.integers(4)}" if rng.random() < 0.95 else None
        rows.append((f"{site}{k:03}", f"u{rng.integers(30)}", business, date(2026, 1, 1 + k % 28), text))
    return rows + [(f"{site}-null", "u1", "b1", None, None), (f"{site}-short", "u1", "b1", None, "too short to tell"),
                   (f"{site}-five", "u1", "b1", None, "just as long as needed"), (f"{site}-empty", None, "b1", None, "")]


@pytest.fixture(scope="module")
def reviews():
    rng = np.random.default_rng(11)
    opening = ["we", "went", "there", "for", "dinner", "and"]
    texts = [opening + [f"w{v}" for v in rng.integers(0, 500, rng.integers(12, 60))] for _ in range(25)]
    return made_up(rng, "own", 150, texts), made_up(rng, "partner", 150, texts)


def test_repeats_equal_a_search_of_all_pairs(spark, reviews, tmp_path):
    own, partner = reviews
    expected = {}
    for r in partner:
        found = [(-similarity(shingles(r[4]), shingles(o[4])), o[0]) for o in own if r[2] and o[2] == r[2]]
        score, match = min(found, default=(0.0, None))
        expected[r[0]] = (r[2], True, match, -score) if score <= -0.8 else (r[2], False, None, None)
    judged = import_partner_reviews(spark.createDataFrame(own, FACT), spark.createDataFrame(partner, FACT), str(tmp_path))
    assert {r[0]: tuple(r[1:]) for r in judged.collect()} == expected
    repeats = {k for k, v in expected.items() if v[1]}
    assert 20 < len(repeats) < 140 and "partner-five" in repeats
    merged = spark.read.parquet(f"{tmp_path}/reviews_fact")
    assert {(r.source, r.review_table_pk) for r in merged.collect()} == (
        {("own", r[0]) for r in own} | {("partner", r[0]) for r in partner if r[0] not in repeats})
    assert {r.review_table_pk for r in spark.read.parquet(f"{tmp_path}/repeated_reviews").collect()} == repeats


def test_campaigns_equal_a_search_of_all_pairs(spark, reviews):
    rows = [r for r in reviews[0] + reviews[1]]
    sets = {r[0]: shingles(r[4], 20) for r in rows}
    group = {r: r for r in sets if sets[r]}
    for a in group:
        for b in group:
            if a < b and group[a] != group[b] and similarity(sets[a], sets[b]) >= 0.8:
                low, high = sorted((group[a], group[b]))
                group = {r: low if g == high else g for r, g in group.items()}
    expected = set()
    for name in set(group.values()):
        own = [r for r in rows if group.get(r[0]) == name]
        businesses = {r[2] for r in own} - {None}
        if len(businesses) >= 3:
            expected.add((name, len(own), len({r[1] for r in own}), len(businesses), min(r[3] for r in own), max(r[3] for r in own)))
    found = find_review_campaigns(spark.createDataFrame(rows, FACT))
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 5


def test_empty_sites(spark, reviews, tmp_path):
    none, some = spark.createDataFrame([], FACT), spark.createDataFrame(reviews[1][:5], FACT)
    assert find_review_campaigns(none).count() == 0
    assert import_partner_reviews(none, some, str(tmp_path)).where("not is_repeat").count() == 5


def test_own_texts_store_few_shingles(spark, tmp_path):
    """Only the rarest fifth of an own review's shingles is stored to find its repeats."""
    def stored():
        root = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
        return sum(f.stat().st_size for f in root.rglob("*") if f.is_file())

    # Made-up reviews of 2,000 words that only their own author uses.
    own = [(f"own{k:02}", "u1", "b1", None, " ".join(f"w{k}x{i}" for i in range(2000))) for k in range(60)]
    partner = [("partner0", "u1", "b1", None, own[7][4].upper()), ("partner1", "u1", "b1", None, "nothing that anybody else has said")]
    own, partner = spark.createDataFrame(own, FACT), spark.createDataFrame(partner, FACT)
    shared_root(spark)
    before = stored()
    assert [tuple(r) for r in repeated_reviews(own, partner).collect()] == [("partner0", "own07", 1.0)]
    assert 0 < stored() - before < 60 * 2000 * 8 // 2


def test_common_phrases_bring_no_sets_together(spark):
    """Tokens that many sets have are the last ones to be compared, wherever their hashes stand in the order."""
    rng = np.random.default_rng(5)
    phrases = list(range(20))
    left, right = ([(k, phrases + [int(t) for t in rng.integers(1 << 40, 1 << 62, 30)]) for k in range(first, first + 100)] for first in (0, 1000))
    right[3] = (1003, left[5][1][:-2] + [7 << 40])
    left, right = (spark.createDataFrame(rows, "set long, tokens array<long>") for rows in (left, right))
    first = rarest(80, commonness(right)).alias("first")
    found = candidates(*(side.select("set", F.size("tokens").alias("size"), first) for side in (left, right)), 80)
    assert [tuple(r) for r in found.collect()] == [(5, 1003)]
