"""Whitened vectors against numpy's eigenvectors and exact sums."""

import numpy as np
from pyspark.sql import functions as F

from nearscore.llm import whitening

SCHEMA = "vec_id long, embedding array<float>"


def random_vectors(n, dims, rank, seed=0):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, rank)) @ rng.normal(size=(rank, dims)) * 0.3).astype(np.float32)


def frame(spark, vectors):
    return spark.createDataFrame([(k, [float(c) for c in v]) for k, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_components_equal_a_direct_eigendecomposition(spark):
    vectors = random_vectors(300, 40, 40)
    x = np.floor(64 * vectors.astype(float)) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:32], axes[:, ::-1][:, :32]
    expected = centred @ axes / np.sqrt(values)
    rows = whitening.whiten(frame(spark, vectors)).toPandas().sort_values(["vec_id", "component"])
    assert len(rows) == 300 * 32 and (rows["n"] == 300).all()
    found = rows["whitened"].to_numpy().reshape(300, 32)
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(rows["explained"][:32], values / centred.var(axis=0).sum(), rtol=1e-9)
    assert rows["identity_error"].nunique() == 1 and rows["identity_error"].iloc[0] < 1e-9
    exact = [sum((300 * int(c) - int(s)) ** 2 for c, s in zip(v, x.sum(axis=0))) for v in x]
    assert rows["deviation"].to_numpy().reshape(300, 32)[:, 0].tolist() == exact


def test_directions_without_variance_have_no_component(spark):
    flat = np.zeros((50, 6), np.float32)
    flat[:, 1] = np.arange(50)
    flat[:, 4] = np.arange(50) % 7
    rows = whitening.whiten(frame(spark, flat)).toPandas()
    assert sorted(rows["component"].unique()) == [1, 2] and rows["identity_error"].max() < 1e-9
    assert whitening.whiten(frame(spark, flat[:1])).count() == 0
    assert whitening.whiten(frame(spark, flat[[3] * 5])).count() == 0


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(1, None), (2, []), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [1.0, 2.0, 3.0]), (7, [3e38, 0.0])]
    good = [(10, [0.5, 1.0]), (11, [1.5, -1.0]), (11, [1.5, -1.0]), (None, [0.0, 7.0])]
    clashing = [F.lit("x").alias(c) for c in ("n", "component", "place", "total")]
    vectors = spark.createDataFrame(odd + good, SCHEMA).select("*", *clashing)
    rows = whitening.whiten(vectors).collect()
    assert sorted((r["vec_id"] or 0, r["component"]) for r in rows) == [(0, 1), (0, 2), (10, 1), (10, 2), *[(11, k) for k in (1, 1, 2, 2)]]
    assert {r["n"] for r in rows} == {4}
    assert whitening.whiten(vectors.where("false")).count() == 0


def test_deviations_beyond_a_long_are_null():
    means = whitening.Means(4, [0, 0])
    x = np.array([[2**30, 0], [2**29, 1]], np.int64)
    assert means.deviations(x).to_pylist() == [None, (4 * 2**29) ** 2 + 16]
