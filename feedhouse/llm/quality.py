"""A quality score for texts: a support vector machine on naive Bayes features.

After Wang and Manning ("Baselines and Bigrams", ACL 2012): the features of a text are indicators
of hashed word n-grams, each scaled by the log ratio of its frequency in good and bad texts. A
linear hinge-loss model on these is fitted by dual coordinate descent (Hsieh et al., ICML 2008)
and its margin is turned into a probability. Spark counts the frequencies; the machine itself is fitted on
a bounded sample. On a large corpus the labelled rows are themselves a sample of ``LABELLED`` rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.common import read
from feedhouse.llm.tokens import bounds, mix, slices, split_words

BUCKETS = 1 << 17
LABELLED = 12_000
SAMPLE = 6000


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) for the distinct features of each text.

    Features are words, pairs of neighbouring words and the last two characters' bytes of words,
    case kept. A word that repeats the one before it is written as a repeat, so that runs of any
    word share their pairs.
    """
    w = split_words(texts, lower=False)
    same_text = np.concatenate([[False], w.text[1:] == w.text[:-1]]) if len(w.text) else np.empty(0, bool)
    ahead = np.concatenate([w.hash[:1], w.hash[:-1]])
    token = np.where(same_text & (ahead == w.hash), np.uint64(1), w.hash)
    pair = mix(np.concatenate([token[:1], token[:-1]]) * np.uint64(3) + token)
    ending = w.data[w.last - 1].astype(np.uint64) * np.uint64(256) + w.data[np.maximum(w.last - 2, w.first)]
    each = np.concatenate([token, pair[same_text], mix(ending + np.uint64(7))]) % np.uint64(BUCKETS)
    owner = np.concatenate([w.text, w.text[same_text], w.text])
    found = np.unique(owner * BUCKETS + each.astype(np.int64))
    return found // BUCKETS, found % BUCKETS


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability of a good text; null and empty texts get that of no features."""
        text, feature = ngrams(texts)
        size = np.bincount(text, minlength=len(texts))
        margin = np.bincount(text, self.weights[feature], len(texts)) / np.sqrt(np.maximum(size, 1)) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def count_ratios(labelled: DataFrame) -> np.ndarray:
    """The log ratio of each feature's frequency in rows of label 1 and label 0, add-one smoothed."""
    def count(batches):
        seen = np.zeros((2, BUCKETS), np.int64)
        for part in slices(batches):
            text, feature = ngrams(part.column("text").to_pylist())
            label = part.column("label").to_numpy()[text]
            for k in (0, 1):
                seen[k] += np.bincount(feature[label == k], minlength=BUCKETS)
        used = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_pydict({"feature": used, "bad": seen[0][used], "good": seen[1][used]})

    total = (labelled.select("text", "label").mapInArrow(count, "feature long, bad long, good long")
             .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas())
    counts = np.ones((2, BUCKETS))
    counts[:, total["feature"].to_numpy(np.int64)] += total[["bad", "good"]].to_numpy().T
    share = counts / counts.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def descend(rows: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, size: int,
            cost: float = 1.0, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Weights of the linear hinge-loss model, by dual coordinate descent over the rows.

    Labels are -1 and 1. The rarer class costs more, so that both weigh the same in total.
    """
    rng, weights, dual = np.random.default_rng(seed), np.zeros(size), np.zeros(len(rows))
    norm = np.array([v @ v for v in values])
    limit = np.where(labels > 0, cost * len(rows) / (2 * max((labels > 0).sum(), 1)),
                     cost * len(rows) / (2 * max((labels < 0).sum(), 1)))
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            if norm[i]:
                gradient = labels[i] * (weights[rows[i]] @ values[i]) - 1
                new = min(max(dual[i] - gradient / norm[i], 0.0), limit[i])
                weights[rows[i]] += (new - dual[i]) * labels[i] * values[i]
                dual[i] = new
    return weights


def _calibrate(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through margins and labels (Platt), by Newton steps."""
    x, w = np.stack([margin, np.ones(len(margin))], axis=1), np.zeros(2)
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w -= np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * w)
    return float(w[0]), float(w[1])


def fit_quality(labelled: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on ``labelled`` (key, text, label 0 or 1), its margin on about ``sample`` rows.

    The sample is picked by a hash of the key. A fifth of it is left out of the descent and
    sets the probabilities. Null labels are ignored. Without rows of both labels every text gets
    the share of good rows, or 0.5 if there are none.
    """
    known = labelled.where(F.col("label").isin(0, 1))
    n = known.count()
    if not n:
        return QualityModel(np.zeros(BUCKETS), 0.0, 0.0, 0.0)
    ratios = count_ratios(known)
    part = F.pmod(F.xxhash64("key", F.lit("quality")), F.lit(1 << 30))

    def features(batches):
        for piece in slices(batches):
            text, feature = ngrams(piece.column("text").to_pylist())
            lists = pa.ListArray.from_arrays(bounds(text, len(piece)).astype(np.int32), feature.astype(np.int32))
            yield pa.RecordBatch.from_pydict({"part": piece.column("part"), "label": piece.column("label"), "features": lists})

    rows = (known.withColumn("part", part).where(F.col("part") < int((1 << 30) * min(1.0, sample / n)))
            .select("part", "text", "label").mapInArrow(features, "part long, label int, features array<int>")
            .toPandas().sort_values("part", kind="stable"))
    good = rows["label"].to_numpy() == 1
    if good.all() or not good.any():
        share = (good.sum() + 0.5) / (len(good) + 1)
        return QualityModel(np.zeros(BUCKETS), 0.0, 0.0, float(np.log(share / (1 - share))))
    # The last feature number stands for the bias.
    index = [np.append(np.asarray(f, np.int64), BUCKETS) for f in rows["features"]]
    scale = np.append(ratios, 1.0)
    values = [scale[i] / np.append(np.full(len(i) - 1, np.sqrt(max(len(i) - 1, 1))), 1.0) for i in index]
    check = rows["part"].to_numpy() % 5 == 0 if len(rows) >= 50 else np.ones(len(rows), bool)
    fit = ~check if len(rows) >= 50 else check
    weights = descend([index[i] for i in np.flatnonzero(fit)], [values[i] for i in np.flatnonzero(fit)],
                      np.where(good, 1, -1)[fit], BUCKETS + 1)
    margin = np.array([weights[index[i]] @ values[i] for i in np.flatnonzero(check)])
    return QualityModel(weights[:-1] * ratios, float(weights[-1]), *_calibrate(margin, good[check]))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs``; predicted is 1 from ``threshold`` on."""
    def score(batches):
        for part in slices(batches):
            s = model.score(part.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "score": s, "predicted": (s >= threshold).astype(np.int32)})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int = LABELLED) -> DataFrame:
    """(key, text, label) of about ``rows`` documents with a label, or of all if there are fewer.

    They are picked by a hash of doc_id in both tables before the join, so that what it moves doesn't grow with the corpus.
    """
    share = min(1.0, rows / max(labels.count(), 1))
    picked = F.pmod(F.xxhash64("doc_id", F.lit("labelled")), F.lit(1 << 30)) < int((1 << 30) * share)
    return docs.where(picked).join(labels.where(picked), "doc_id").select(F.col("doc_id").alias("key"), "text", "label")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labelled rows that aren't held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").cast("int").alias("label"))
    model = fit_quality(labelled_texts(docs, labels))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
