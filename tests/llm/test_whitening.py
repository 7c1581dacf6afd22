"""Whitening against numpy's own eigenvectors (all vectors are made up for the tests)."""

from __future__ import annotations

import numpy as np
import pytest

from reptier.llm.whitening import jacobi, pivoted_cholesky, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_factor_and_rotations():
    rng = np.random.default_rng(1)
    for size, rank in ((1, 1), (7, 7), (12, 5), (40, 40)):
        points = rng.normal(size=(200, rank)) @ rng.normal(size=(rank, size)) * 10.0 ** rng.integers(-3, 4)
        covariance = np.cov(points.T, bias=True).reshape(size, size)
        factor = pivoted_cholesky(covariance)
        assert factor.shape == (size, rank)
        assert factor @ factor.T == pytest.approx(covariance, rel=1e-9, abs=1e-9 * covariance.max())
        values, vectors = jacobi(factor)
        assert values == pytest.approx(np.linalg.eigvalsh(covariance)[::-1][:rank], rel=1e-9)
        assert vectors.T @ vectors == pytest.approx(np.eye(rank), abs=1e-12)
        assert covariance @ vectors == pytest.approx(vectors * values, abs=1e-9 * covariance.max())


def test_whitened_values(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(150, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    vectors[5] = vectors[4]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [(900, None, ""), (901, [1.0, None] + [0.0] * 4, ""), (902, [float("nan")] * 6, ""), (903, [float("-inf")] + [0.0] * 5, "")]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), components=4).toPandas()
    x = np.floor(64 * vectors.astype(float)) + 1_000_000
    covariance = np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    for component, group in got.groupby("component"):
        group = group.sort_values("vec_id")
        assert group["vec_id"].tolist() == list(range(150))
        expected = (x - x.mean(0)) @ directions[:, -component] / np.sqrt(values[-component])
        sign = np.sign(expected[0] * group["whitened"].iloc[0])
        assert group["whitened"].to_numpy() == pytest.approx(sign * expected, abs=1e-7)
        assert group["explained"].to_numpy() == pytest.approx(values[-component] / values.sum())
        exact = [sum((150 * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(0))) for row in x]
        assert group["deviation"].tolist() == exact
    assert set(got["component"]) == {1, 2, 3, 4} and set(got["n"]) == {150}
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9


def test_few_dimensions_and_none(spark):
    flat = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0], "") for i in range(9)], SCHEMA)
    assert set(whiten(flat).toPandas()["component"]) == {1}
    for rows in ([(1, [1.0, 2.0], "")], [(1, [1.0], ""), (2, [1.0], "")], [(1, [], "")], [(1, None, "")]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
    uneven = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0], ""), (3, [], "")], SCHEMA)
    padded = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 0.0], ""), (3, [0.0, 0.0], "")], SCHEMA)
    assert whiten(uneven).orderBy("vec_id", "component").collect() == whiten(padded).orderBy("vec_id", "component").collect()
