"""Language identification with a linear-chain conditional random field over words.

Each word gets a score for each language from its affixes, inner n-grams and identity; learned
transition weights let the language change inside a text, at a cost. The forward-backward
algorithm gives every word's probability for every language, also in code-switched text, and the
document's language is the one that most of its words are expected to have. The field is fitted on
a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.common import read
from feedhouse.llm.tokens import Words, mix, slices, split_words, with_columns

BUCKETS = 1 << 16
SAMPLE = 400
LEAST_ROWS = 40  # of each language, or all it has
STEPS = 128
UNKNOWN = "und"
# Words are runs of ASCII letters and of bytes beyond ASCII.
NOT_LETTERS = np.array([not (97 <= b <= 122 or b >= 128) for b in range(256)])


def word_features(w: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word number, feature) for words ``which``: identity, affixes of 1 to 3 bytes, 2- and 3-grams."""
    first, last = w.first[which], w.last[which]
    size, number = last - first, np.arange(len(which))
    owner, found = [number], [w.hash[which]]

    def gram(at, n):
        code = np.zeros(len(at), np.uint64)
        for i in range(n):
            code = code * np.uint64(256) + w.data[at + i]
        return code

    for n in (1, 2, 3):
        long_enough = size >= n
        for kind, at in ((1, first[long_enough]), (2, last[long_enough] - n)):
            owner.append(number[long_enough])
            found.append(mix(gram(at, n) * np.uint64(16) + np.uint64(4 * n + kind)))
        if n > 1:
            grams = np.maximum(size - n + 1, 0)
            inner = np.repeat(number, grams)
            at = np.arange(len(inner)) - np.repeat(np.cumsum(grams) - grams, grams) + first[inner]
            owner.append(inner)
            found.append(mix(gram(at, n) * np.uint64(16) + np.uint64(4 * n)))
    return np.concatenate(owner), (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64)


def marginals(scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Each word's probability for each language, by forward-backward over many chains at once.

    ``scores`` are log weights (words, languages), ``starts`` marks the first word of each chain.
    The words are cut into runs of ``STEPS``, whatever the chains' lengths. The product of a run's
    transfer matrices carries the messages from run to run; a chain's first word passes nothing on.
    """
    n, k = scores.shape
    runs = -(-n // STEPS)
    e = np.ones((runs * STEPS, k))
    e[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    s = np.ones(runs * STEPS, bool)
    s[:n] = starts
    e, s = e.reshape(runs, STEPS, k), s.reshape(runs, STEPS, 1)
    t = np.exp(transitions)
    product = np.broadcast_to(np.eye(k), (runs, k, k)).copy()
    for i in range(STEPS):
        moved = np.where(s[:, i, :, None], product.sum(axis=2, keepdims=True), product @ t) * e[:, i, None, :]
        product = moved / moved.sum(axis=(1, 2), keepdims=True)
    ahead, behind = np.ones((runs, k)) / k, np.ones((runs, k)) / k
    for r in range(1, runs):
        a = ahead[r - 1] @ product[r - 1]
        ahead[r] = a / a.sum()
        b = product[runs - r] @ behind[runs - r]
        behind[runs - r - 1] = b / b.sum()
    forward = np.empty_like(e)
    for i in range(STEPS):
        a = np.where(s[:, i], 1.0, ahead @ t) * e[:, i]
        forward[:, i] = ahead = a / a.sum(axis=1, keepdims=True)
    for i in reversed(range(STEPS)):
        forward[:, i] *= behind
        weighted = e[:, i] * behind
        b = np.where(s[:, i], weighted.sum(axis=1, keepdims=True), weighted @ t.T)
        behind = b / b.sum(axis=1, keepdims=True)
    out = forward.reshape(-1, k)[:n]
    return out / out.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (features, languages)
    transitions: np.ndarray

    def label_words(self, texts: list[str | None]) -> tuple[Words, np.ndarray]:
        """The words of the texts and each word's probability for each language."""
        w = split_words([t.lower() if t else t for t in texts], NOT_LETTERS)
        if not len(w.hash):
            return w, np.empty((0, len(self.languages)))
        _, some, inverse = np.unique(w.hash, return_index=True, return_inverse=True)
        owner, feature = word_features(w, some)
        scores = np.stack([np.bincount(owner, self.weights[feature, k], len(some))
                           for k in range(len(self.languages))], axis=1)
        starts = np.concatenate([[True], w.text[1:] != w.text[:-1]])
        return w, marginals(scores[inverse], starts, self.transitions)

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score (its expected share of the words) and certainty of each text.

        The certainty is the mean probability of each word's own best language: high in a text that
        mixes known languages, low where the words fit none. Null texts and texts without a letter
        are ``und`` with score and certainty 0.
        """
        w, p = self.label_words(texts)
        n = np.maximum(np.bincount(w.text, minlength=len(texts)), 1)
        share = np.stack([np.bincount(w.text, p[:, k], len(texts)) / n for k in range(len(self.languages))], axis=1)
        certainty = np.bincount(w.text, p.max(axis=1), len(texts)) / n
        best = share.argmax(axis=1)
        known = share.sum(axis=1) > 0
        known &= [bool(t) and (t.isalpha() or any(map(str.isalpha, t))) for t in texts]
        return ([self.languages[b] if ok else UNKNOWN for b, ok in zip(best, known)],
                np.where(known, np.clip(share.max(axis=1), 0, 1), 0.0), np.where(known, np.clip(certainty, 0, 1), 0.0))


def fit_languages(labelled: DataFrame, sample: int = SAMPLE, rounds: int = 30) -> LanguageModel:
    """Fit on about ``sample`` rows of ``labelled`` (key, text, lang), picked by a hash.

    A language with fewer than ``LEAST_ROWS`` rows among them gets about that many, or all its
    rows if it has no more, so that every labelled language is learned from a table of any size.
    Lines of different documents are put one after another in a mixed order, so that the chains
    change language now and then and the transitions can be learned. Rows without a language are
    ignored. Without any labelled row every text is ``und``.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {lang: n for lang, n in known.groupBy("lang").agg(F.count("*")).collect()}
    even = sample / max(sum(sizes.values()), 1)
    limits = [F.lit(x) for lang, n in sizes.items() for x in (lang, int((1 << 30) * min(1.0, max(even, LEAST_ROWS / n))))]
    part = F.pmod(F.xxhash64("key", "text", F.lit("language")), F.lit(1 << 30)).alias("part")
    rows = known.select(part, "text", "lang").where(F.col("part") < F.create_map(*limits).cast("map<string,int>")[F.col("lang")]).toPandas()
    languages = sorted(rows["lang"].unique())
    k = len(languages)
    if not k:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1)), np.zeros((1, 1)))
    rows = rows.sort_values(["part", "text"])
    lines = [(line, lang) for text, lang in zip(rows["text"], rows["lang"]) for line in text.lower().split("\n")]
    order = np.random.default_rng(3).permutation(len(lines))
    w = split_words([lines[i][0] for i in order], NOT_LETTERS)
    model = LanguageModel(languages, np.zeros((BUCKETS, k)), np.zeros((k, k)))
    if not len(w.hash):
        return model
    truth = np.searchsorted(languages, [lines[i][1] for i in order])[w.text]
    _, some, inverse = np.unique(w.hash, return_index=True, return_inverse=True)
    owner, feature = word_features(w, some)
    exact, starts = np.eye(k)[truth], np.arange(len(truth)) % (4 * STEPS) == 0
    within = ~starts[1:]
    moves = np.zeros((k, k))
    np.add.at(moves, (truth[:-1][within], truth[1:][within]), 1)
    params, slope = [model.weights, model.transitions], [0.0, 0.0]
    for _ in range(rounds):
        scores = np.stack([np.bincount(owner, params[0][feature, j], len(some)) for j in range(k)], axis=1)[inverse]
        p = marginals(scores, starts, params[1])
        gap = exact - p
        by_word = np.stack([np.bincount(inverse, gap[:, j], len(some)) for j in range(k)], axis=1)
        up = np.stack([np.bincount(feature, by_word[owner, j], BUCKETS) for j in range(k)], axis=1)
        expected = _expected_moves(p, scores, within, params[1])
        for i, g in enumerate((up / len(truth) - 1e-7 * params[0], (moves - expected) / len(truth) - 1e-5 * params[1])):
            slope[i] = slope[i] + g * g
            params[i] = params[i] + 0.5 * g / (np.sqrt(slope[i]) + 1e-9)
    return LanguageModel(languages, *params)


def _expected_moves(p: np.ndarray, scores: np.ndarray, within: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Expected number of changes between each two languages, from the neighbours' marginals.

    The joint probability of two neighbouring words is taken as the transition weights scaled to
    agree with both words' marginals (iterative proportional fitting), which in a chain is exact.
    """
    a, b = p[:-1][within], p[1:][within]
    joint = a[:, :, None] * b[:, None, :] * np.exp(transitions)
    for _ in range(4):
        joint *= (a / np.maximum(joint.sum(axis=2), 1e-300))[:, :, None]
        joint *= (b / np.maximum(joint.sum(axis=1), 1e-300))[:, None, :]
    return joint.sum(axis=0)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` plus ``lang_pred``, ``score`` and ``certainty``; columns with these names are replaced."""
    kept = docs.drop("lang_pred", "score", "certainty")

    def identify(batches):
        for part in slices(batches):
            languages, score, certainty = model.identify(part.column("text").to_pylist())
            yield with_columns(part, {"lang_pred": languages, "score": score, "certainty": certainty})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(identify, f"{schema}, lang_pred string, score double, certainty double")


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that aren't held out."""
    docs = read(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out()).select(F.col("doc_id").alias("key"), "text", "lang"))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
