import random
from unittest.mock import patch

from feedhouse.llm import contamination
from feedhouse.llm.contamination import ItemSearch, closest, drop_contaminated, find_items

ITEM = "What is the boiling point of water at sea level, measured in degrees Celsius and rounded to a whole number?"


def edit_table(pattern, text):
    """Fewest edits of the pattern against any part of the text, by the usual table."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, c in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != c), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_closest_part_has_the_fewest_edits():
    rng = random.Random(3)
    for _ in range(300):
        pattern = "".join(rng.choices("abc", k=rng.randint(1, 70)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 90)))
        edits, first, last = closest(pattern, text)
        assert edits == edit_table(pattern, text) and 0 <= first <= last <= len(text)


def test_items_are_found_with_a_few_edits(spark):
    changed = ITEM.replace("boiling", "boilng").replace("sea level", "see level").upper().replace(" ", "\n")
    rows = [(1, "Before. " + ITEM + " After.", 0), (2, "é" * 50 + changed, 0), (3, ITEM[:60], 0), (4, None, 0), (5, "", 0),
            (None, ITEM, 0), (6, "x" * 200_000 + ITEM, 0), (7, "Water boils at sea level too.", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(9, ITEM), (9, ITEM), (10, None), (11, " ")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.edits, r["first"], r["last"]) for r in find_items(docs, items).collect()}
    assert found == {1: (9, 0, 8, 8 + len(ITEM)), 2: (9, 2, 50, 50 + len(ITEM) - 1), None: (9, 0, 0, len(ITEM)),
                     6: (9, 0, 200_000, 200_000 + len(ITEM))}
    assert {r.doc_id for r in drop_contaminated(docs, items).collect()} == {3, 4, 5, 7}
    assert find_items(docs, items.limit(0)).count() == 0 and drop_contaminated(docs, items.limit(0)).count() == len(rows)


def test_items_cut_at_the_start_of_a_document_are_found(spark):
    docs = spark.createDataFrame([(n, ITEM[n:] + " After.") for n in (1, 3, 8, 9)], "doc_id long, text string")
    items = spark.createDataFrame([(9, ITEM)], "item_id long, text string")
    found = {r.doc_id: (r.edits, r["first"], r["last"]) for r in find_items(docs, items).collect()}
    assert found == {n: (n, 0, len(ITEM) - n) for n in (1, 3, 8)}
    assert [r.doc_id for r in drop_contaminated(docs, items).collect()] == [9]


def test_search_finds_what_the_usual_table_finds():
    rng = random.Random(5)
    for _ in range(500):
        item = "".join(rng.choices("abcdefgh", k=rng.randint(20, 60)))
        copy = list(item[rng.randint(0, 4):len(item) - rng.randint(0, 3)])
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = rng.choice(["", "a", "bc"])
        text = "x" * rng.choice([0, 0, 1, 30]) + "".join(copy) + "y" * rng.choice([0, 1, 30])
        fewest, allowed = edit_table(item, text), int(len(item) * 0.1)
        found = ItemSearch.build([(1, item)], 0.1).matches(text)
        assert [m[1] for m in found] == ([fewest] if fewest <= allowed else [])


def test_items_without_an_id_are_found(spark):
    other = "Name the largest moon of Saturn and the year in which it was first seen."
    docs = spark.createDataFrame([(1, "Before. " + ITEM), (2, other), (3, "Neither.")], "doc_id long, text string")
    items = spark.createDataFrame([(None, ITEM), (None, other), (4, other), (None, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_items(docs, items).collect()} == {(1, None), (2, None), (2, 4)}
    assert [r.doc_id for r in drop_contaminated(docs, items).collect()] == [3]


def made_up_items(n, seed):
    """Invented questions that all begin and end with the same phrases."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(3, 9))) for _ in range(3000)]
    return [(i, f"Which of the following statements about {' '.join(rng.choices(words, k=12))} is true?") for i in range(n)]


def test_a_phrase_of_many_items_is_not_tried_for_each():
    items = made_up_items(2000, 1)
    search = ItemSearch.build(items, 0.08)
    text = "Which of the following statements about the weather is true? It rains. " * 15
    with patch.object(contamination, "closest", wraps=closest) as whole, patch.object(
            contamination, "_scan", wraps=contamination._scan) as parts:
        assert search.matches(text) == []
    assert whole.call_count < 100 and parts.call_count < 2000  # 2000 items, and 15 times the phrase
    changed = items[7][1].replace("following", "folowing").replace(" is true", " is  tru")
    assert [(m[0], m[1]) for m in search.matches(text + changed)] == [(7, 3)]


def test_items_with_common_phrases_are_found_as_by_the_usual_table():
    rng = random.Random(11)
    items = made_up_items(120, 2)
    search = ItemSearch.build(items, 0.08)
    for item_id, item in rng.sample(items, 60):
        copy = list(item)
        for _ in range(rng.randint(0, 12)):
            copy[rng.randrange(len(copy))] = rng.choice(["", "a", "bc"])
        text = "Before. " + "".join(copy) + " After."
        fewest = edit_table(item.lower(), text.lower())
        assert [m[1] for m in search.matches(text) if m[0] == item_id] == ([fewest] if fewest <= int(len(item) * 0.08) else [])
