"""Test items that occur in documents, exactly or with a bounded number of edits.

An item that occurs with at most k edits leaves at least one of its k + 1 pieces unchanged
(pigeonhole). An Aho-Corasick automaton finds all exact pieces in one pass over each document.
For the same reason, one of the unchanged pieces lies in a pair of neighbouring pieces with at
most one edit, which is cheap to test; where it holds, the text around the hit is compared with
the whole item by Myers' bit-parallel edit distance (JACM 1999). Pieces may have any length, so a
phrase that many items share is put into one piece with rarer text. Documents never move between
tasks; the items are read in groups of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.common import read
from feedhouse.llm.tokens import mix, slices

GROUP_CHARS = 8_000_000
GRAM = 6  # characters
RARE = 50  # a gram found at most this often in a group of items is rare in any case
GRAM_BUCKETS = 1 << 22
ERROR_SHARE = 0.08
FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))


def fold(text: str | None) -> str:
    """``text`` with A-Z lower-cased and every kind of white space as a space; same length."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).decode("utf-8", "surrogatepass")


def _scan(masks: dict[str, int], size: int, text: str) -> tuple[int, int]:
    """(distance, end) of the best match of a pattern that may start anywhere in ``text``."""
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score = full, 0, size
    best, at = size, 0
    for i, c in enumerate(text, 1):
        eq = masks.get(c, 0)
        cross = eq | minus
        along = (((eq & plus) + plus) ^ plus) | eq
        up = minus | ~(along | plus) & full
        down = plus & along
        if up & top:
            score += 1
        elif down & top:
            score -= 1
        up, down = up << 1 & full, down << 1 & full
        plus = down | ~(cross | up) & full
        minus = up & cross
        if score < best:
            best, at = score, i
    return best, at


def _masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def closest(pattern: str, text: str) -> tuple[int, int, int]:
    """(edits, first, last) of the part of ``text`` closest to ``pattern``; the first to end, if tied."""
    edits, last = _scan(_masks(pattern), len(pattern), text)
    _, back = _scan(_masks(pattern[::-1]), len(pattern), text[:last][::-1])
    return edits, last - back, last


def _gram_counts(texts: list[str]) -> list[np.ndarray]:
    """For each text, how often the gram that starts at each character occurs in all ``texts``."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    value = np.zeros(max(len(codes) - GRAM + 1, 0), np.uint64)
    for i in range(GRAM):
        value = mix(value * np.uint64(31) + codes[i:i + len(value)] + np.uint64(1))
    bucket = (value % np.uint64(GRAM_BUCKETS)).astype(np.int64)
    counts = np.bincount(bucket, minlength=GRAM_BUCKETS)[bucket]
    ends = np.cumsum([len(t) for t in texts])
    return [counts[end - len(t):max(end - GRAM + 1, end - len(t))] for t, end in zip(texts, ends)]


def cut_points(length: int, pieces: int, counts: np.ndarray) -> list[int]:
    """Where to cut an item into ``pieces``: evenly, but so that each piece has a rare gram.

    ``counts`` tells how often the gram at each character occurs. What counts as rare is raised until
    enough such grams fit side by side; if all of them are rare then, the cuts are even.
    """
    limit = RARE
    while not (rare := counts <= limit).all():
        room = [0] * (length + GRAM + 1)  # how many rare grams fit side by side from here on
        following = [length] * (length + 1)  # the next rare gram
        for i in range(len(rare) - 1, -1, -1):
            room[i] = max(room[i + 1], 1 + room[i + GRAM] if rare[i] else 0)
            following[i] = i if rare[i] else following[i + 1]
        if room[0] >= pieces:
            cuts = [0]
            for left in range(pieces - 1, 0, -1):
                end = max(cuts[-1] + (length - cuts[-1]) // (left + 1), following[cuts[-1]] + GRAM)
                while room[end] < left:
                    end -= 1
                cuts.append(end)
            return [*cuts, length]
        limit *= 4
    return [length * i // pieces for i in range(pieces + 1)]


@dataclass(frozen=True)
class ItemSearch:
    """A group of folded items with the automaton of their pieces."""

    items: list[tuple[int | None, str, int]]  # item_id, text, allowed edits
    pieces: ahocorasick.Automaton

    @classmethod
    def build(cls, rows: list[tuple[int | None, str]], error_share: float) -> ItemSearch:
        items, pieces = [], {}
        known = [(item_id, folded) for item_id, text in rows if (folded := fold(text).strip())]
        for (item_id, folded), counts in zip(known, _gram_counts([text for _, text in known])):
            edits = int(len(folded) * error_share)
            cuts = cut_points(len(folded), edits + 1, counts)
            for pair in range(0, edits + 1, 2):
                low, high = cuts[pair], cuts[min(pair + 2, edits + 1)]
                for a, b in zip(cuts[pair:pair + 2], cuts[pair + 1:pair + 3]):
                    # Items with equal pairs are tested together.
                    pairs = pieces.setdefault(folded[a:b], {})
                    pairs.setdefault((folded[low:high], b - low), []).append((len(items), low))
            items.append((item_id, folded, edits))
        found = ahocorasick.Automaton()
        for piece, pairs in pieces.items():
            found.add_word(piece, [(_masks(pair), len(pair), offset, places) for (pair, offset), places in pairs.items()])
        found.make_automaton()
        return cls(items, found)

    def matches(self, text: str | None) -> list[tuple[int | None, int, int, int]]:
        """(item_id, edits, first, last) of the best match of every item that ``text`` holds."""
        if not self.items or not text:
            return []
        folded, near = fold(text), {}
        for end, pairs in self.pieces.iter(folded):
            for masks, size, offset, places in pairs:
                first = end + 1 - offset
                if _scan(masks, size, folded[max(first - 1, 0):first + size + 1])[0] <= 1:
                    for item, low in places:
                        near.setdefault(item, set()).add(first - low)
        found = []
        for item, starts in near.items():
            item_id, pattern, edits = self.items[item]
            if (exact := folded.find(pattern)) >= 0:
                found.append((item_id, 0, exact, exact + len(pattern)))
                continue
            best, until = None, -len(pattern)  # an item cut at the start of the text begins before it
            for start in sorted(starts):
                if start > until:  # a window covers the starts that lie within the allowed edits
                    until = start + edits
                    low = max(start - edits, 0)
                    cost, first, last = closest(pattern, folded[low:until + len(pattern) + edits])
                    if cost <= edits and (best is None or cost < best[1]):
                        best = (item_id, cost, low + first, low + last)
            if best:
                found.append(best)
        return found


def _groups(items: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The distinct items that have a text, with or without an id, in groups of bounded size."""
    known = items.select("item_id", "text").dropna(subset=["text"]).distinct()
    size = known.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = size // GROUP_CHARS + 1
    for g in range(groups):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == g).collect()
        yield sorted(map(tuple, rows), key=lambda r: (r[0] is None, r))


def find_items(docs: DataFrame, items: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """(doc_id, item_id, edits, first, last): the best place of each item in each document.

    An item counts as found with edits up to ``error_share`` of its length. Case and the kind of
    white space don't matter. An item too short for an edit is found wherever its characters occur, so one
    of a single letter matches every text with that letter. ``first`` and ``last`` are code points, the last one excluded. Null
    and blank texts match nothing. Rows with equal texts each get their matches. An item without
    an id is searched for like any other; its matches have a null ``item_id``.
    """
    found = []
    for rows in _groups(items):
        def search(batches, rows=rows):
            finder = ItemSearch.build(rows, error_share)
            for part in slices(batches):
                hits = [(n, *m) for n, t in enumerate(part.column("text").to_pylist()) for m in finder.matches(t)]
                if hits:
                    n, *columns = map(list, zip(*hits))
                    yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id").take(pa.array(n)), **{
                        k: pa.array(c, pa.int64()) for k, c in zip(("item_id", "edits", "first", "last"), columns)}})

        found.append(docs.select("doc_id", "text").mapInArrow(
            search, "doc_id long, item_id long, edits long, first long, last long"))
    return reduce(DataFrame.unionByName, found)


def drop_contaminated(docs: DataFrame, items: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """``docs`` without the documents that hold a test item; documents without an id are judged too."""
    def keep(rows):
        def run(batches):
            finder = ItemSearch.build(rows, error_share)
            for part in slices(batches):
                yield part.filter(pa.array([not finder.matches(t) for t in part.column("text").to_pylist()]))
        return run

    for rows in _groups(items):
        docs = docs.mapInArrow(keep(rows), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and number of edits."""
    return find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
