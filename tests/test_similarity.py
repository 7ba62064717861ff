import itertools
import random

from feedhouse.operators.similarity import candidate_pairs, minhash_bands, near_duplicates, shingle_sets


def _jaccard(a, b, k=5):
    def sh(t):
        w = t.lower().split()
        return {" ".join(w[i:i + k]) for i in range(len(w) - k + 1)}
    x, y = sh(a), sh(b)
    return len(x & y) / len(x | y)


def test_near_duplicates_match_brute_force(spark):
    base = " ".join(f"w{i}" for i in range(80))
    texts = {
        "a": base, "b": base + " tail", "c": base.replace("w40", "zz"),
        "d": " ".join(f"q{i}" for i in range(80)), "e": base, "f": "too short to count",
        "g": " ".join(f"w{i}" for i in range(40)) + " " + " ".join(f"v{i}" for i in range(40)),
    }
    docs = spark.createDataFrame(list(texts.items()), "id string, t string")
    got = {(r.a, r.b): r.similarity for r in
           near_duplicates(shingle_sets(docs, "id", "t", 5, 20), 0.8).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(texts), 2):
        if len(texts[a].split()) >= 20 and len(texts[b].split()) >= 20:
            j = _jaccard(texts[a], texts[b])
            if j >= 0.8:
                want[(a, b)] = j
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9


def _candidates(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    return {(r.a, r.b) for r in candidate_pairs(shingle_sets(docs, "id", "t")).collect()}


def test_one_common_phrase_makes_few_candidates(spark):
    rng = random.Random(1)
    texts = [" ".join([f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(15, 35))] + ["all", "in", "all", "very", "good"])
             for _ in range(600)]
    assert len(_candidates(spark, texts)) < 0.01 * 600 * 599 / 2


def test_short_near_copies_are_found(spark):
    """Texts of 20 to 40 words and a copy of each with one more word."""
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(20, 41))) for _ in range(300)]
    pairs = _candidates(spark, texts + [t + " indeed" for t in texts])
    assert sum((i, i + 300) in pairs for i in range(300)) >= 270


def test_signatures_are_made_row_by_row(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(25)))], "id int, t string")
    bands = minhash_bands(shingle_sets(docs, "id", "t"))
    assert "Exchange" not in bands._jdf.queryExecution().executedPlan().toString() and bands.count() == 20


def test_equal_texts_are_all_paired(spark):
    text = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(i, text) for i in "dbca"] + [("e", text + " x")], "id string, t string")
    pairs = near_duplicates(shingle_sets(docs, "id", "t"), 0.8).collect()
    assert {(r.a, r.b) for r in pairs} == set(itertools.combinations("abcde", 2)) and len(pairs) == 10
    assert {r.similarity for r in pairs if r.b != "e"} == {1.0}
