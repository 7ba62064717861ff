import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from feedhouse.llm.chat_format import canonical_turns, conversation_digests, escape, format_turns, read_turns, unescape
from feedhouse.llm.line_dedup import LineIndex, count_lines, remove_common_lines
from feedhouse.llm.simhash import distance, fingerprints, within_radius
from feedhouse.llm.url_rules import filter_urls


def test_records_of_every_layout_become_turns(spark):
    # Made-up records in the layouts of common chat and instruction sets.
    records = ['{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}],"id":7}',
               '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}',
               '{"instruction":"q","output":"a"}', '{"instruction":"q","input":"x","output":"a"}',
               '{"prompt":"q","completion":"a"}', '{"prompt":"q","response":"a","system":"s"}',
               '{"unknown":1}', "broken", None, "{}"]
    rows = spark.createDataFrame([(i, r, "old") for i, r in enumerate(records)], "n int, record string, turns string")
    found = {r.n: r.turns and [tuple(t) for t in r.turns] for r in canonical_turns(rows).collect()}
    plain = [("user", "q"), ("assistant", "a")]
    assert found == {0: plain, 1: plain, 2: plain, 3: [("user", "q\n\nx"), plain[1]], 4: plain,
                     5: [("system", "s"), *plain], 6: None, 7: None, 8: None, 9: None}


def test_texts_with_marks_come_back(spark):
    # Made-up texts from the pieces of control strings.
    rng, parts = random.Random(2), ["<", "|", "\\", "/", "s>", "INST]", "[", "im_end|>", "<|im_sep|>", "\n", "é", "$1"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(400)]
    rows = spark.createDataFrame([(t, [(texts[-i], t), ("assistant", t)]) for i, t in enumerate(texts)],
                                 "text string, turns array<struct<role string, text string>>")
    back = format_turns(rows).select("text", "turns", unescape(escape(F.col("text"))).alias("same"), escape(F.col("text")).alias("safe"),
                                     read_turns(F.col("formatted")).alias("read"))
    for r in back.collect():
        assert r.same == r.text and r.read == r.turns
        assert not any(mark in r.safe for mark in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))


def test_digests_of_odd_conversations(spark):
    rows = [(1, 1, "assistant", None), (1, 0, "user", "hi"), (1, 2, "assistant", "yes"), (None, 0, None, "x")]
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found[1].turns_sha256 == hashlib.sha256(b"user\nhi\nassistant\n\nassistant\nyes\n").hexdigest()
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (3, 3, hashlib.sha256(b"yes").hexdigest())
    assert found[None].n_turns == 1 and found[None].loss_chars == 0


def test_very_long_turns_are_kept(spark):
    record = F.concat(F.lit('{"prompt": "Go on.", "completion": "'), F.repeat(F.lit("a"), 21_000_000), F.lit('"}'))
    turns = canonical_turns(spark.range(1).select(record.alias("record"))).select(F.transform("turns", lambda t: F.length(t["text"])))
    assert turns.first()[0] == [6, 21_000_000]


def test_common_lines_go_from_every_document(spark):
    rng = random.Random(4)
    lines = [" Menu ", "menu", "", "  ", "Contact\r", "é", *[f"line {i}" for i in range(60)]]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 15))) for _ in range(80)] + [None, "", "\n", "menu"]
    rows = spark.createDataFrame([(1, t, "x") for t in texts], "doc_id long, text string, kept string")
    def key(x):
        return x.strip(" \t\n\v\f\r").lower()
    seen = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} - {""})
    expected = Counter()
    for t in texts:
        all_lines = (t or "").split("\n")
        kept = [x for x in all_lines if seen[key(x)] < 10]
        expected[t, "\n".join(kept), len(all_lines), len(all_lines) - len(kept)] += 1
    found = Counter((r.text, r.kept, r.n_lines, r.n_dropped) for r in remove_common_lines(rows).collect())
    assert found == expected


def test_runs_are_compacted_and_keep_their_counts(spark):
    index = LineIndex(spark, fanout=2)
    for _ in range(5):
        index.add(count_lines(spark.createDataFrame([("a\nb",), ("a",)], "text string"), ))
    assert [len(level) for level in index.levels] == [1, 0, 1]
    assert index.common(10).count() == 1 and index.common(5).count() == 2


def test_settled_lines_are_not_added_again(spark):
    index = LineIndex(spark, fanout=3)
    for docs in (4, 6, 3, 9, 1):
        index.add(spark.createDataFrame([(b"often", 10), (b"adds up", docs), (b"rare", 1)], "line binary, docs long"), 10)
    runs = index.runs([p for level in index.levels for p in level])
    counts = {bytes(r.line): r.docs for r in runs.collect()}
    assert counts == {b"often": 10, b"adds up": 13, b"rare": 5}
    assert {bytes(r.line) for r in index.common(10).collect()} == {b"often", b"adds up"}


def test_fingerprints_equal_a_plain_vote(spark):
    texts = ["one two three four five six", "one", "", None, "a b " * 3000]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    found = {r.k: r.fingerprint for r in fingerprints(rows, ["k"]).collect()}
    for k, text in enumerate(texts):
        w = (text or "").split()
        pairs = list(zip(w, w[1:])) if len(w) > 1 else [(x, "") for x in w]
        hashes = {p: None for p in pairs}
        if pairs:
            table = spark.createDataFrame(list(hashes), "a string, b string").select("a", "b", F.xxhash64("a", "b").alias("h"))
            hashes = {(r.a, r.b): r.h for r in table.collect()}
        votes = [sum(min(len(a) + len(b), 15) * (1 if hashes[a, b] >> bit & 1 else -1) for a, b in pairs) for bit in range(64)]
        value = sum(1 << bit for bit, v in enumerate(votes) if v > 0)
        assert found[k] == value - (1 << 64 if value >> 63 else 0)


def test_search_finds_all_within_the_radius(spark):
    rng = random.Random(6)
    base = [rng.getrandbits(63) for _ in range(20)]
    near = [b ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(0, 6))) for b in base for _ in range(10)]
    queries, index = (spark.createDataFrame([(x,) for x in v] + [(None,)], "fingerprint long") for v in (base, near))
    expected = {(a, b, (a ^ b).bit_count()) for a in base for b in near if (a ^ b).bit_count() <= 3}
    assert {tuple(r) for r in within_radius(queries, index).collect()} == expected
    assert queries.select(distance(F.lit(-1), F.lit(0)).alias("d")).first().d == 64


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame([("example.com", "/", "block"), ("Example.com", "/ok", "allow"), ("a.example.com", "/", "allow"),
                                   ("tie.org", "/x", "block"), ("tie.org", "/x", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    urls = ["http://example.com/a", "https://B.EXAMPLE.com/okay?x=/", "http://a.example.com/z#f", "http://notexample.com/", "http://example.com",
            "tie.org/x", "http://tie.org/xyz", None, "", "http://" + "s." * 50 + "example.com/" + "p/" * 500]
    rows = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "n int, url string, rule string")
    found = {r.n: (r.rule, r.verdict) for r in filter_urls(rows, rules).collect()}
    assert found == {0: ("example.com/", "block"), 1: ("example.com/ok", "allow"), 2: ("a.example.com/", "allow"), 3: (None, "allow"),
                     4: (None, "allow"), 5: (None, "allow"), 6: ("tie.org/x", "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: ("example.com/", "block")}
    assert filter_urls(rows, rules.limit(0), "block").where("verdict = 'block' and rule is null").count() == len(urls)
