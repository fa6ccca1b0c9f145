"""Whitening against numpy's eigenvectors, and its exact distances against Python's whole numbers."""

from __future__ import annotations

import numpy as np
import pytest

from pricewise.llm import queries
from pricewise.llm.whitening import complete_vectors, fit_whitening, principal_components, whiten, whitening_error

SCHEMA = "vec_id bigint, vector array<double>"


@pytest.mark.parametrize("n", [1, 2, 3, 17, 64])
@pytest.mark.parametrize("eigenvalues", [lambda n: np.arange(1.0, n + 1), np.ones, np.zeros, lambda n: np.arange(n) // 2 * 1.0, lambda n: 10.0 ** -np.arange(n)])
def test_components_of_matrices_with_known_eigenvalues(n, eigenvalues):
    values = eigenvalues(n)
    q = np.linalg.qr(np.random.default_rng(n).normal(size=(n, n)))[0]
    matrix = q * values @ q.T
    found, vectors = principal_components((matrix + matrix.T) / 2)
    scale = max(values.max(), 1e-300)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-13 * scale, rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(n), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * scale, rtol=0)


def test_whitened_rows_have_the_identity_as_covariance(spark):
    rng = np.random.default_rng(4)
    own = rng.normal(size=(700, 5)) @ rng.normal(size=(5, 5)) + 1e5
    rows = spark.createDataFrame([(i, v.tolist(), "kept") for i, v in enumerate(own)], SCHEMA + ", whitened string")
    model = fit_whitening(rows)
    assert np.allclose(model.variances, np.linalg.eigvalsh(np.cov(own.T, bias=True))[::-1], rtol=1e-9)
    found = whiten(rows, model, 9).orderBy("vec_id").toPandas()
    assert np.allclose(np.cov(np.stack(found.whitened_).T, bias=True), np.eye(5), atol=1e-8)
    assert whitening_error(rows, model, 9) < 1e-8 and set(found.whitened) == {"kept"}


def test_odd_rows(spark):
    rows = [(1, [0.0, 3.0, 1.0]), (2, [2.0, 3.0, 1.0]), (2, [2.0, 3.0, 1.0]), (None, [0.0, 3.0, 1.0])]
    odd = [(3, None), (4, [1.0, None, 1.0]), (5, [1.0]), (6, [])]
    kept = complete_vectors(spark.createDataFrame(rows + odd, SCHEMA))
    model = fit_whitening(kept)
    assert model.rows == 4 and model.explained()[0] == 1.0
    found = {(r.vec_id, *r.whitened) for r in whiten(kept, model, 2).collect()}
    assert found == {(1, -1.0, None), (2, 1.0, None), (None, -1.0, None)}


def test_rows_without_variance_or_without_rows(spark):
    alike = spark.createDataFrame([(1, [2.0, 2.0]), (2, [2.0, 2.0])], SCHEMA)
    model = fit_whitening(alike)
    assert [r.whitened for r in whiten(alike, model, 8).collect()] == [[None, None]] * 2
    assert whitening_error(alike, model, 8) is None and model.explained() == [None, None]
    assert fit_whitening(complete_vectors(spark.createDataFrame([], SCHEMA))) is None


def test_embeddings(spark, sf_dir):
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding").toPandas()
    x = np.floor(1024 * np.stack(table.embedding).astype(np.float64)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = queries.whitened_vectors(spark, sf_dir).toPandas().sort_values(["vec_id", "component"])
    assert list(found.columns) == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert len(found) == 8 * n and set(found.n) == {n} and (found.identity_error < 1e-9).all()
    order = np.argsort(table.vec_id.to_numpy())
    white = found.whitened.to_numpy().reshape(n, 8)
    assert np.allclose(white * np.sign((white * expected[order]).sum(axis=0)), expected[order], atol=1e-8)
    assert np.allclose(found.explained[:8], values[::-1][:8] / values.sum(), rtol=1e-9)
    assert found.deviation.to_numpy().reshape(n, 8)[:, 0].tolist() == [sum(int(d) ** 2 for d in n * x[i] - sums) for i in order]
