import numpy as np
import pytest
from pyspark.sql import functions as F

from feedhouse.llm.whitening import fit_whitening, identity_error, usable, whiten

RNG = np.random.default_rng(3)


def table(spark, x, kind="double"):
    rows = [(i, v.tolist(), 0.0) for i, v in enumerate(x)]
    return spark.createDataFrame(rows, f"vec_id long, vector array<{kind}>, whitened double")


def expected(x, components):
    variance, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(variance)[::-1][:components]
    return variance[order], (x - x.mean(axis=0)) @ axes[:, order] / np.sqrt(variance[order])


def test_components_equal_those_of_the_covariance(spark):
    x = np.floor(RNG.normal(size=(300, 12)) * np.arange(1, 13) * 10).astype(int) + 1_000_000
    vectors = table(spark, x, "long")
    model = fit_whitening(vectors, components=5, width=5)
    variance, scores = expected(x.astype(float), 5)
    assert np.allclose(model.variances, variance, rtol=1e-12)
    found = whiten(vectors, model).orderBy("vec_id").toPandas()
    w = np.stack(found["whitened"])
    assert np.allclose(w * np.sign((w * scores).sum(axis=0)), scores, atol=1e-9)
    assert found["distance"].tolist() == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert identity_error(vectors, model) < 1e-12


def test_repeated_variances_and_flat_directions(spark):
    corners = np.vstack([np.eye(6) * s for s in (3, -3)])
    corners[:, 5] = 0.5
    vectors = table(spark, np.vstack([corners, corners]))
    model = fit_whitening(vectors, width=2)
    variance, _ = expected(corners, 5)
    assert np.allclose(model.variances, variance) and identity_error(vectors, model) < 1e-12


@pytest.mark.parametrize("rows", [0, 1, 4])
def test_without_any_variance(spark, rows):
    vectors = table(spark, np.ones((rows, 3)))
    model = fit_whitening(vectors)
    assert model.components.shape[1] == 0 and identity_error(vectors, model) == 0
    assert [r.whitened for r in whiten(vectors, model).collect()] == [[]] * rows


def test_unusable_vectors(spark):
    rows = [(1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("-inf"), 1.0]), (5, []), (6, [0.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    assert [r.vec_id for r in df.where(usable(F.col("vector"))).collect()] == [6]


def test_vectors_of_different_lengths_are_an_error(spark):
    rows = [(1, [1.0]), (2, [1.0, 2.0, 3.0])]
    with pytest.raises(Exception, match="differ in length"):
        fit_whitening(spark.createDataFrame(rows, "vec_id long, vector array<double>").coalesce(1))
