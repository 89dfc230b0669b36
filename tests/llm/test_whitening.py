import math
import random

import numpy as np
import pytest

from pantry.llm import whitening
from pantry.llm.spectrum import count_above, leading_eigenvectors


def matrices():
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    spread = rng.standard_normal((300, 25)) * np.linspace(1, 3, 25)
    return {
        "ordinary": np.cov(spread.T),
        "one value": np.eye(12) * 3,
        "two clusters": turn @ np.diag([5.0] * 15 + [1.0] * 25) @ turn.T,
        "falling fast": turn @ np.diag(10.0 ** -np.arange(40)) @ turn.T,
        "one far above a crowd": turn @ np.diag([200.0, *np.linspace(16.2, 15.9, 39)]) @ turn.T,
        "low rank": spread[:2].T @ spread[:2],
        "single": np.array([[2.5]]),
    }


@pytest.mark.parametrize("name", matrices())
@pytest.mark.parametrize("most", [1, 8, 30])
def test_leading_eigenvectors(name, most):
    matrix = matrices()[name]
    matrix = (matrix + matrix.T) / 2
    expected = np.linalg.eigvalsh(matrix)[::-1]
    values, vectors = leading_eigenvectors(matrix, most)
    assert len(values) == min(most, int((expected > 1e-12 * expected[0]).sum())) or name == "falling fast"
    assert np.allclose(values, expected[: len(values)], rtol=0, atol=1e-13 * expected[0])
    assert np.allclose(matrix @ vectors, vectors * values, rtol=0, atol=1e-13 * expected[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), rtol=0, atol=1e-13)


def test_no_variance_has_no_eigenvectors():
    assert leading_eigenvectors(np.zeros((4, 4)), 8)[1].shape == (4, 0)


def test_inertia_counts_eigenvalues():
    rng = np.random.default_rng(5)
    for n in (1, 2, 9, 30):
        matrix = rng.standard_normal((n, n))
        matrix += matrix.T
        values = np.linalg.eigvalsh(matrix)
        for value in (-1.0, 0.0, 0.5, float(values.mean())):
            assert count_above(matrix, value) == (values > value).sum()


def test_embeddings_match_a_plain_version(spark, tmp_path):
    """Repeated, short and unusable vectors, beside a column named like a result."""
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0, 0.1) * (k + 1) for k in range(10)], 0.5) for i in range(400)]
    rows += [(400, rows[7][1], None), (400, rows[8][1][:6], 1.0)]
    bad = [(500, None, 0.0), (501, [math.nan] * 10, 0.0), (502, [None] + [0.1] * 9, 0.0), (503, [math.inf] * 10, 0.0)]
    schema = "vec_id long, embedding array<float>, whitened double"
    spark.createDataFrame(rows + bad, schema).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, str(tmp_path)).collect()

    x = np.array([[math.floor(1024 * float(np.float32(c))) + 100000 for c in v + [0.0] * (10 - len(v))] for _, v, _ in rows])
    n, centred = len(x), x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    expected = centred @ axes[:, :8] / np.sqrt(values[:8])
    deviations = ((n * x - x.sum(0)) ** 2).sum(1)
    assert len(got) == 8 * n and {r.n for r in got} == {n}
    assert {r.identity_error for r in got}.pop() < 1e-9
    for k in range(8):
        mine = {(r.vec_id, r.deviation): r for r in got if r.component == k + 1}
        assert set(mine) == set(zip((r[0] for r in rows), deviations.tolist()))
        found = np.array([mine[key].whitened for key in zip((r[0] for r in rows), deviations.tolist())])
        assert min(np.abs(found - expected[:, k]).max(), np.abs(found + expected[:, k]).max()) < 1e-9
        assert {r.explained for r in mine.values()}.pop() == pytest.approx(values[k] / values.sum())


def test_columns_stay_and_empty_tables_work(spark):
    """Whole vectors of one value have no variance and so no components."""
    rows = spark.createDataFrame([([1.0, 2.0], "a"), ([1.0, 2.0], "b")], "v array<double>, `a.b` string")
    fitted = whitening.fit_whitening(rows, "v")
    done = whitening.whiten(rows, "v", fitted)
    assert sorted(r["a.b"] for r in done.collect()) == ["a", "b"] and done.first().whitened == []
    assert whitening.identity_error(done, fitted) == 0
    fitted = whitening.fit_whitening(rows.limit(0), "v")
    assert whitening.whiten(rows.limit(0), "v", fitted).count() == 0
    apart = spark.createDataFrame([([1.0, 2.0],), ([3.0, 2.0],), ([5.0],)], "v array<double>")
    found = whitening.whiten(apart, "v", whitening.fit_whitening(apart, "v")).collect()
    assert [len(r.whitened) for r in found] == [2, 2, 2]
