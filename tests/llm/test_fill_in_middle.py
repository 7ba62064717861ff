import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from feedhouse.llm.fill_in_middle import fill_in_middle, restore


def expected(doc_id, text):
    """The rule in plain Python, unit by unit."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, plain, spm = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    first, second = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or plain % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    form = "spm" if spm % 100 < 20 else "psm"
    start = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return len(units), form, len(prefix), len(middle), f"{start}<M>{middle}"


def test_texts_are_cut_and_restored(spark):
    odd = [None, "", "a", "$1 \\1 $0", "line\nline\r\n end\n", "größer 😀😀 é", "<P> in the text", "a <", "S><P", "<<S",
           "x" * 300_000, "a-" * 100_000, "\n" * 50, "Same text.", "Same text."]
    texts = odd + [f"Text number {i}, with <angle> brackets." for i in range(60)]
    rows = [(i, t, i, "x") for i, t in enumerate(texts)] + [(None, "no id", 0, None), (3, "id twice", 0, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long, form string")
    found = fill_in_middle(docs).withColumn("text", restore(F.col("output"), F.col("form"))).collect()
    assert Counter(map(tuple, found)) == Counter((i, *expected(i, t), t or "") for i, t, *_ in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
