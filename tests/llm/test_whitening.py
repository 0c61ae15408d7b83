"""Whitened embeddings against numpy on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from searchcredit.llm import whitening
from searchcredit.llm.queries import whitened_embeddings


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 9, 40),
        np.r_[5 + 1e-9 * np.arange(10), 1 + 1e-12 * np.arange(10), np.ones(5), 1e-7 * np.arange(1, 6)],
        np.zeros(6),
        np.r_[np.full(3, 1e40), 1e-3],
    ],
)
def test_eigenvectors_in_double_precision(values):
    q = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values), len(values))))[0]
    a = q * values @ q.T
    a = (a + a.T) / 2
    found, x = whitening.eigenvectors(a)
    scale = np.abs(values).max() or 1
    assert np.abs(x.T @ x - np.eye(len(a))).max() < 1e-14
    assert np.abs(a @ x - x * found).max() < 1e-14 * scale
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14 * scale and (np.diff(found) <= 0).all()


def test_near_equal_eigenvalues_keep_their_own_vectors():
    """Eigenvalues closer than float32 can tell still give their own vectors."""
    q = np.linalg.qr(np.random.default_rng(4).normal(size=(12, 12)))[0]
    values = np.r_[2 + 1e-8 * np.arange(6)[::-1], np.arange(6)[::-1] / 7]
    a = q * values @ q.T
    x = whitening.eigenvectors((a + a.T) / 2)[1]
    assert np.abs(np.abs(np.sum(x * q, axis=0)) - 1).max() < 1e-12


def test_whitened_vectors(spark, scratch_dir):
    rng = np.random.default_rng(5)
    vectors = [(i, v.tolist(), "x") for i, v in enumerate(rng.normal(size=(300, 40)) @ rng.normal(size=(40, 40)) / 9)]
    odd = [(900, None, "x"), (901, [1.0] * 39 + [None], "x"), (902, [math.nan] * 40, "x"), (903, [math.inf] + [0.0] * 39, "x"), (904, [1.0], "x"), (905, [], "x")]
    rows = vectors + [vectors[7]] + odd + [(None, vectors[8][1], "x")]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").repartition(4).write.parquet(f"{scratch_dir}/embeddings.parquet")
    got = whitened_embeddings(spark, scratch_dir).toPandas()

    whole = [r for r in rows if r not in odd]
    x = np.floor(64 * np.array([r[1] for r in whole], np.float32).astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 32 * n and set(got.n) == {n} and got.identity_error.max() < 1e-9
    one = got[got.vec_id == 3].sort_values("component")
    expected = (centred[3] @ axes / np.sqrt(values))[::-1][:32]
    assert np.allclose(np.abs(one.whitened), np.abs(expected), atol=1e-9)
    assert np.allclose(one.explained, (values / values.sum())[::-1][:32])
    assert set(one.deviation) == {int(((n * x[3] - sums) ** 2).sum())}
    assert (got.vec_id == 7).sum() == 64 and got.vec_id.isna().sum() == 32


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 0.25])], [(1, [0.5]), (2, [0.5])]])
def test_tables_without_variance_have_no_components(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    model = whitening.fit(vectors)
    found = whitening.whiten(vectors, model, keep=["vec_id"]).collect()
    assert [r.whitened for r in found] == [[] for r in rows if r[1]]


def test_a_deviation_beyond_a_long_is_null(spark):
    vectors = spark.createDataFrame([(1, [1e15]), (2, [-1e15]), (3, [0.0])], "vec_id long, embedding array<double>")
    found = whitening.whiten(vectors, whitening.fit(vectors), keep=["vec_id"]).collect()
    assert [r.deviation for r in sorted(found)] == [None, None, 0]
