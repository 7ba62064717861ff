"""Whitening of embeddings: uncorrelated components of unit variance.

The components are the right singular vectors of the centred table of vectors X, found by Golub-Kahan-Lanczos
bidiagonalisation in blocks (Golub, Luk and Overton, 1981). Each step makes one pass over the rows: every task
multiplies its rows by the newest right vectors (Xv), less what earlier left vectors hold of them, multiplies
back (Xᵀu), and Spark adds up the tasks' sums. Left vectors are as long as the table and never stored. Each
is X times a short vector kept on the driver, so tasks make their parts again where they need them, and a
lost executor costs nothing. Both sides are orthogonalised fully. The steps end when the right vectors span
the whole space, as only then no component of a repeated variance can be missing: d dimensions take
d / width steps. The singular values of the small (block) bidiagonal matrix give the deviations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.common import read

#: A variance below this share of the largest one is a rounding error of zero.
NOTHING = 1e-13


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` vectors. Sums of whole numbers are exact."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # a column for each, by falling variance
    variances: np.ndarray
    total_variance: float

    def centre(self, x: np.ndarray) -> np.ndarray:
        """Rows less the mean. Of whole numbers the whole part of the mean goes first, so that no digits are lost."""
        if x.dtype.kind == "i":
            return (x - self.sums // self.n) - (self.sums % self.n) / self.n
        return x - self.sums / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centre(x) @ self.components / np.sqrt(self.variances)


def _rows(column: pa.Array) -> np.ndarray:
    """A batch of equally long lists as a matrix."""
    rows = column.flatten().to_numpy().reshape(len(column), -1)
    if not (column.value_lengths().to_numpy() == rows.shape[1]).all():
        raise ValueError("the vectors differ in length")
    return rows


def usable(vector: Column) -> Column:
    """Whether a vector is there, isn't empty and holds finite numbers only."""
    wrong = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~wrong, F.lit(False))


def _sum(vectors: DataFrame, of_rows, whole: bool = False) -> np.ndarray:
    """The sum over all rows of ``vectors`` of what ``of_rows`` makes of each batch of them.

    Each task sends one sum, as rows of place and value, which Spark adds up by place.
    """
    kind = "long" if whole else "double"

    def part(batches):
        total = sum(of_rows(_rows(b.column("vector"))) for b in batches if len(b))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    found = (vectors.select("vector").mapInArrow(part, f"place int, value {kind}")
             .groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place"))
    return found["value"].to_numpy()


def fit_whitening(vectors: DataFrame, components: int = 32, width: int = 16, seed: int = 11) -> Whitening:
    """Learn up to ``components`` components from the column ``vector`` (arrays of long or double, of one length).

    Unusable vectors must be gone before; vectors of different lengths are an error. Directions without variance are no components, so equal vectors
    give none; an empty table neither. Repeated rows count as often as they occur.
    """
    whole = dict(vectors.dtypes)["vector"] == "array<bigint>"
    vectors = vectors.select("vector").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = vectors.count()
        if not n:
            return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
        sums = _sum(vectors, lambda x: x.sum(axis=0), whole)
        table = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
        right, small = _bidiagonalise(vectors, table, width, np.random.default_rng(seed))
    finally:
        vectors.unpersist()
    _, deviations, turns = np.linalg.svd(small)
    variances = deviations ** 2 / n
    used = np.flatnonzero(variances > variances.max(initial=0) * NOTHING)[:components]
    return Whitening(n, sums, (right @ turns.T)[:, used], variances[used], float(variances.sum()))


def _directions(wanted: np.ndarray, others: np.ndarray, width: int, rng: np.random.Generator) -> np.ndarray:
    """Up to ``width`` orthonormal vectors at right angles to ``others`` that hold ``wanted``.

    Random ones fill up what is missing, as when the vectors so far are a space of their own.
    """
    size, there = others.shape
    wanted = wanted - others @ (others.T @ wanted)
    basis, length, _ = np.linalg.svd(wanted, full_matrices=False)
    basis = basis[:, length > length.max(initial=0) * NOTHING ** 0.5]
    basis = np.hstack([basis, rng.normal(size=(size, width))])[:, :min(width, size - there)]
    for _ in range(2):  # the second time takes what rounding left
        basis = np.linalg.qr(basis - others @ (others.T @ basis))[0]
    return basis


def _bidiagonalise(vectors: DataFrame, table: Whitening, width: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal right vectors V and the small matrix B with X V = U B, for the centred rows X.

    ``short`` holds the vectors a with u = X a, and ``back`` the products Xᵀu, a column for each left vector u.
    """
    size, largest = len(table.sums), 0.0
    right, short, back = (np.zeros((size, 0)) for _ in range(3))
    newest = _directions(back, right, width, rng)
    while newest.shape[1]:
        rest = newest - short @ (back.T @ newest)

        def products(x, rest=rest, short=short):
            x = table.centre(x)
            w = x @ rest
            return np.concatenate([x.T @ w, (x @ short).T @ w, w.T @ w])

        back_w, overlap, square = np.split(_sum(vectors, products).reshape(-1, newest.shape[1]), [size, size + short.shape[1]])
        # What rounding left of earlier left vectors is taken off w and, as all is linear, off the products.
        square, turn = np.linalg.eigh(square - overlap.T @ overlap)
        largest = max(largest, square.max())
        turn = turn[:, square > largest * NOTHING] / np.sqrt(square[square > largest * NOTHING])
        right, added = np.hstack([right, newest]), (back_w - back @ overlap) @ turn
        short, back = np.hstack([short, (rest - short @ overlap) @ turn]), np.hstack([back, added])
        newest = _directions(added, right, width, rng)
    return right, back.T @ right


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry, by size, of the whitened vectors' covariance less the identity."""
    count = len(model.variances)
    if not count:
        return 0.0

    def moments(x):
        w = model.whiten(x)
        return np.concatenate([w.sum(axis=0), (w.T @ w).ravel()]) / model.n

    found = _sum(vectors, moments)
    mean, products = found[:count], found[count:].reshape(count, count)
    return float(abs(products - np.outer(mean, mean) - np.eye(count)).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, whitened, distance) for every row of ``vectors`` (vec_id, vector).

    ``distance`` is the exact squared distance from the mean, times n², of whole numbers; null for
    other vectors and where a long can't hold it.
    """
    def apply(batches):
        for b in batches:
            if len(b):
                x = _rows(b.column("vector"))
                w = np.ascontiguousarray(model.whiten(x))
                ends = np.arange(len(b) + 1, dtype=np.int32) * w.shape[1]
                yield pa.RecordBatch.from_pydict({
                    "vec_id": b.column("vec_id"), "whitened": pa.ListArray.from_arrays(ends, w.ravel()),
                    "distance": _distance(x, model)})

    return vectors.select(F.col("vec_id").cast("long"), "vector").mapInArrow(
        apply, "vec_id long, whitened array<double>, distance long")


def _distance(x: np.ndarray, model: Whitening) -> pa.Array:
    if x.dtype.kind != "i":
        return pa.nulls(len(x), pa.int64())
    apart = (x - model.sums // model.n) * model.n - model.sums % model.n
    fits = (model.centre(x) ** 2).sum(axis=1) * float(model.n) ** 2 < 2.0 ** 63 * 0.999
    return pa.array((apart ** 2).sum(axis=1), mask=~fits)


def embedding_components(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """Every usable embedding's whitened components, one row for each, with the share of variance they explain.

    Entries are first put on a grid of 1/64, as whole numbers, so that sums and distances are exact.
    """
    vectors = read(spark, folder, "embeddings").where(usable(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("vector"))
    model = fit_whitening(vectors, components)
    error = identity_error(vectors, model)
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return (whiten(vectors, model).select("vec_id", "distance", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    F.col("distance").alias("deviation"), "whitened", F.get(shares, "place").alias("explained"),
                    F.lit(error).alias("identity_error")))
