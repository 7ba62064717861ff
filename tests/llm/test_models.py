import random

import numpy as np

from corpus_pipeline import keep_known_languages
from feedhouse.llm import language, quality
from feedhouse.llm.language import fit_languages, identify_languages, marginals
from feedhouse.llm.quality import fit_quality, score_quality

ENGLISH = "the and with that this from have they which there would about".split()
FRENCH = "les des une est pour dans qui avec sont leur très même".split()
GERMAN = "der und nicht eine ist auch werden über für können schön zwischen".split()


def sentences(seed, n, kind):
    rng = random.Random(seed)
    return [" ".join(rng.choices(kind, k=20)) for _ in range(n)]


def test_marginals_equal_those_over_all_paths():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(5, 2)), rng.normal(size=(2, 2))
    starts = np.array([True, False, False, True, False])
    expected = np.zeros((5, 2))
    for first, end in ((0, 3), (3, 5)):
        total = 0.0
        for path in np.ndindex(*[2] * (end - first)):
            weight = np.exp(sum(scores[first + i, k] for i, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            total += weight
            for i, k in enumerate(path):
                expected[first + i, k] += weight
        expected[first:end] /= total
    assert np.allclose(marginals(scores, starts, moves), expected)


def test_marginals_do_not_depend_on_the_runs(monkeypatch):
    rng = np.random.default_rng(2)
    scores, moves, starts = rng.normal(size=(500, 3)), rng.normal(size=(3, 3)), rng.random(500) < 0.02
    starts[0] = True
    long_runs = marginals(scores, starts, moves)
    monkeypatch.setattr(language, "STEPS", 7)
    assert np.allclose(marginals(scores, starts, moves), long_runs)


def test_languages_of_unseen_and_mixed_texts(spark):
    rows = [(i, t, lang) for lang, kind in (("en", ENGLISH), ("de", GERMAN)) for i, t in enumerate(sentences(1, 40, kind))]
    model = fit_languages(spark.createDataFrame(rows + [(1, None, "en"), (2, "text", None)], "key long, text string, lang string"))
    odd = [(1, sentences(5, 1, ENGLISH)[0], 0.0), (2, sentences(6, 1, GERMAN)[0] * 500, 0.0), (3, None, 0.0), (4, "", 0.0), (5, "12 !?", 0.0), (None, "the and", 0.0)]
    found = identify_languages(spark.createDataFrame(odd, "doc_id long, text string, score double"), model)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", None: "en"}
    assert all(0 <= r.score <= 1 for r in found.collect())
    _, p = model.label_words([" ".join(ENGLISH + GERMAN)])
    assert [model.languages[k] for k in p.argmax(axis=1)] == ["en"] * len(ENGLISH) + ["de"] * len(GERMAN)


def test_a_rare_language_in_a_large_table_is_learned(spark):
    rare = spark.createDataFrame([(i, t, "de") for i, t in enumerate(sentences(1, 8, GERMAN))], "key long, text string, lang string")
    common = spark.range(100, 100_000).selectExpr("id key", f"'{' '.join(ENGLISH)}' text", "'en' lang")
    model = fit_languages(common.unionByName(rare))
    assert model.identify([sentences(5, 1, GERMAN)[0], sentences(5, 1, ENGLISH)[0]])[0] == ["de", "en"]


def test_texts_in_several_languages_stay(spark):
    kinds = {"de": GERMAN, "en": ENGLISH, "fr": FRENCH}
    rows = [(i, t, lang) for lang, kind in kinds.items() for i, t in enumerate(sentences(1, 40, kind), 100)]
    mixed = " ".join(ENGLISH[:10] + GERMAN[:10] + FRENCH[:11])
    odd = [(1, mixed, None), (2, mixed, "en"), (3, "погода сегодня хорошая", None), (4, "12 !?", None), (5, None, "en")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    kept = keep_known_languages(spark, docs, "").where("doc_id < 100").collect()
    assert {r.doc_id: r.lang for r in kept} == {1: "fr", 2: "en"}


def test_no_labelled_text_means_no_language(spark):
    model = fit_languages(spark.createDataFrame([], "key long, text string, lang string"))
    assert model.identify(["some text"])[0] == ["und"]


def test_quality_of_held_out_texts(spark):
    good, bad = sentences(1, 200, ENGLISH), [" ".join([w] * 20) for w in ENGLISH * 6]
    rows = [(i, t, int(i < 200)) for i, t in enumerate(good + bad)]
    labelled = spark.createDataFrame(rows, "key long, text string, label int")
    model = fit_quality(labelled.where("key % 5 != 0"))
    docs = labelled.where("key % 5 = 0").selectExpr("key doc_id", "text", "label")
    found = score_quality(docs, model).join(docs, "doc_id").collect()
    assert np.mean([r.predicted == r.label for r in found]) > 0.95
    odd = spark.createDataFrame([(None, None), (1, ""), (2, "x" * 100_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())


def test_labelled_texts_are_bounded(spark):
    docs = spark.range(5000).selectExpr("id doc_id", "'text' text")
    labels = spark.range(0, 5000, 2).selectExpr("id doc_id", "1 label")
    assert quality.labelled_texts(docs, labels).count() == 2500
    assert 400 < quality.labelled_texts(docs, labels, rows=500).count() < 600


def test_quality_without_labels(spark):
    model = fit_quality(spark.createDataFrame([(1, "a", None)], "key long, text string, label int"))
    assert model.score(["anything"])[0] == 0.5


def test_ngrams_of_a_repeated_word_are_shared():
    _, a = quality.ngrams(["der der der der"])
    _, b = quality.ngrams(["the the the the"])
    assert len(set(a) & set(b)) >= 2
