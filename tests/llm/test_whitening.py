"""Whitening against a dense eigenvalue decomposition."""

import numpy as np
import pytest

from paddock.llm.whitening import whiten


def table(spark, rows):
    data = [(i, None if x is None else [None if y is None else float(y) for y in x]) for i, x in enumerate(rows)]
    return spark.createDataFrame(data, "vec_id long, vector array<double>").repartition(3)


def result(df, n):
    rows = df.orderBy("vec_id", "component").collect()
    return np.array([x.whitened for x in rows]).reshape(n, -1), rows


def test_components_equal_a_dense_decomposition(spark):
    random = np.random.default_rng(3)
    x = np.floor(random.standard_normal((300, 12)) @ np.diag(range(20, 140, 10)) + 1_000_000)
    whitened, rows = result(whiten(table(spark, x), 5), len(x))
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    expected = centred @ axes[:, :5] / np.sqrt(values[:5])
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-8)
    assert np.allclose([r.explained for r in rows[:5]], values[:5] / values.sum())
    whole = x.astype(int)
    assert [int(r.deviation) for r in rows[::5]] == ((len(x) * whole - whole.sum(0)) ** 2).sum(1).tolist()
    assert rows[0].identity_error < 1e-9


def test_equal_variances_are_all_found(spark):
    """Two opposite rows for each of eight axes: every direction has the same variance."""
    x = np.vstack([np.eye(8), -np.eye(8)]) * 5
    whitened, rows = result(whiten(table(spark, x), 6), len(x))
    assert whitened.shape[1] == 6
    assert np.allclose(whitened.T @ whitened / len(x), np.eye(6), atol=1e-9)


def test_few_components_of_falling_variance_need_few_steps(spark):
    random = np.random.default_rng(5)
    x = np.floor(random.standard_normal((200, 30)) * 10.0 ** np.linspace(6, 0, 30))
    whitened, rows = result(whiten(table(spark, x), 2), len(x))
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose([r.explained for r in rows[:2]], values[:2] / values.sum(), rtol=1e-9)


def test_unusable_vectors_are_left_out(spark):
    nan, infinite = float("nan"), float("inf")
    df = whiten(table(spark, [[1, 2], None, [3, 5], [nan, 1], [1, -infinite], [None, 1], [], [9, 2], [9, 2]]), 32)
    assert {x.vec_id for x in df.collect()} == {0, 2, 7, 8}
    assert {x.n for x in df.collect()} == {4}


def test_directions_without_variance_are_left_out(spark):
    whitened, rows = result(whiten(table(spark, [[1, 1, 7], [2, 2, 7], [4, 4, 7]]), 32), 3)
    assert whitened.shape[1] == 1 and rows[0].explained == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [None], [[3, 4]], [[3, 4], [3, 4]]])
def test_tables_without_variance_give_no_rows(spark, rows):
    assert whiten(table(spark, rows)).count() == 0


def test_exact_deviations_beyond_64_bits(spark):
    x = [[0, 1 << 50], [1 << 50, 3], [5, 5]]
    got = {r.vec_id: int(r.deviation) for r in whiten(table(spark, x), 1).collect()}
    sums = [sum(c) for c in zip(*x)]
    assert got == {i: sum((3 * a - s) ** 2 for a, s in zip(v, sums)) for i, v in enumerate(x)}


def test_vectors_of_different_lengths_fail(spark):
    with pytest.raises(Exception, match="differ in length"):
        whiten(table(spark, [[1, 2], [1, 2, 3]])).count()
