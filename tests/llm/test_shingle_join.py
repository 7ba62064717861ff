import random

import numpy as np
import pytest

from feedhouse.llm import shingle_join
from feedhouse.llm.shingle_join import drop_near_duplicates, near_duplicate_groups

SCHEMA = "doc_id long, text string, size string"


def expected_groups(rows, n_words, percent):
    """Smallest linked doc_id of every row, from all pairs of sets."""
    sets = {}
    for doc_id, text, _ in rows:
        w = (text or "").lower().split()
        sets[doc_id] = {tuple(w[i:i + n_words]) for i in range(max(1, len(w) - n_words + 1))} if w else set()
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return {d: (len(sets[d]), group[d]) for d in sets}


def edited_corpus(seed):
    """Made-up texts: unrelated ones, chains of edits, a shared passage, copies and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows, passage = [(0, None, "x"), (1, "", "x"), (2, " \n", "x"), (3, "One", "x"), (4, "one", "x"), (5, "one two", "x")], rng.choices(vocabulary, k=30)
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.choice([8, 25, 60, 150]))
        for _ in range(rng.choice([1, 2, 8])):
            rows.append((len(rows), " ".join(words), "x"))
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((len(rows), " ".join(passage + words[:12]), "x"))
    return rows + [(len(rows), "long " * 5000 + "end", "x"), (len(rows) + 1, "long " * 5001 + "end", "x")]


@pytest.mark.parametrize(("n_words", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, n_words, percent):
    rows = edited_corpus(n_words)
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), n_words, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected_groups(rows, n_words, percent)


def test_tree_alone_finds_all_links(spark, monkeypatch):
    """With one pivot for each set and tiny leaves, most links are left to the R-tree."""
    monkeypatch.setattr(shingle_join, "PIVOTS", 1)
    rows = edited_corpus(7)
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), 3, 90)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected_groups(rows, 3, 90)


def test_one_document_of_each_group_stays(spark):
    text = "a b c d e f g h i j"
    rows = [(5, text, "x"), (3, text.upper(), "y"), (3, text.upper(), "y"), (None, text, "z"),
            (7, "quite another text with other words", None), (8, None, "x"), (9, "", "x"), (None, "no id here at all", "x")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "size"]
    assert {(r.doc_id, r.text) for r in kept.collect()} == {
        (3, text.upper()), (7, rows[4][1]), (8, None), (9, ""), (None, "no id here at all")}


def test_no_rows(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bound_never_rules_out_a_link():
    a, b = np.array([3, 0, 2]), np.array([2, 1, 2])
    assert shingle_join.may_link(a, b, 5, 5, 60) and not shingle_join.may_link(a, b, 5, 5, 90)


def test_a_large_group_is_not_compared_pair_by_pair(spark, monkeypatch):
    """Made-up copies of one text with up to nine changed words: some are linked to the others, some to none."""
    compared = []
    tree_pairs = shingle_join._tree_pairs

    def counted(*args):
        pairs = tree_pairs(*args).checkpoint()
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(shingle_join, "_tree_pairs", counted)
    rng = random.Random(3)
    text, rows = [f"w{i}" for i in range(200)], []
    for doc_id in range(200):
        words = list(text)
        for place in rng.sample(range(200), doc_id % 10):
            words[place] = f"x{doc_id}-{place}"
        rows.append((doc_id, " ".join(words), "x"))
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), 5, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected_groups(rows, 5, 80)
    assert sum(compared) < len(rows)
