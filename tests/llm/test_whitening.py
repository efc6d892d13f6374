"""Whitening against a dense eigenvalue solution of small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lawsift.llm import whitening


def frame(spark, rows):
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    return vectors.select("vec_id", whitening.grid_vector(F.col("embedding")).alias("x")).where("x is not null")


def test_matches_dense_solution(spark, scratch):
    random = np.random.default_rng(3)
    made = (random.standard_normal((400, 60)) * np.linspace(9, 1, 60)).astype(np.float32)
    rows = [*made.tolist(), made[0].tolist(), made[0].tolist(), None, [None] * 60, [float("nan")] * 60, [float("inf")] * 60, [1.0]]
    vectors = frame(spark, rows)
    fit = whitening.fit_whitening(vectors, scratch + "/w", components=5)
    x = np.unique(np.floor(made.astype(float) * 64).astype(int) + 1_000_000, axis=0)
    assert fit.n == len(x) and fit.sums == x.sum(0).tolist()
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    signs = np.sign((fit.components * directions).sum(0))
    assert np.allclose(fit.components * signs, directions, atol=1e-9)
    assert np.allclose(fit.variances, values, rtol=1e-12) and fit.identity_error < 1e-10
    got = {r["vec_id"]: r for r in whitening.whiten(vectors, fit).collect()}
    assert sorted(got) == list(range(402))
    mean = x.mean(0)
    for i in (0, 7, 401):
        one = np.floor(np.float64(made[i if i < 400 else 0]) * 64) + 1_000_000
        assert np.allclose(got[i]["whitened"], (one - mean) @ directions / np.sqrt(values) * signs, atol=1e-8)
        assert got[i]["deviation"] == sum((fit.n * int(a) - s) ** 2 for a, s in zip(one, fit.sums, strict=True))


@pytest.mark.parametrize("rank", [1, 3, 80])
def test_few_directions_and_flat_spectra(rank):
    """Ranks below the wanted number, and a spectrum without any gap."""
    made = np.random.default_rng(5).standard_normal((90, 80))
    made[:, rank:] = 0
    covariance = made.T @ made if rank < 80 else np.eye(80)
    found = whitening.leading_components(lambda block: covariance @ block, 80, np.trace(covariance) / 80, 16)
    values = np.diag(found.T @ covariance @ found)
    assert np.allclose(found.T @ found, np.eye(16), atol=1e-12)
    assert np.allclose(values, np.linalg.eigvalsh(covariance)[::-1][:16], atol=1e-9)


def test_nothing_to_fit(spark, scratch):
    assert whitening.fit_whitening(frame(spark, [None]), scratch + "/none") is None
    same = frame(spark, [[1.0, 2.0]] * 3)
    fit = whitening.fit_whitening(same, scratch + "/same")
    assert fit.n == 1 and fit.components.shape == (2, 0)
    assert [(r["deviation"], r["whitened"]) for r in whitening.whiten(same, fit).collect()] == [(0, [])] * 3
