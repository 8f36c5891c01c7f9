"""Whitening against exact sums and a plain eigenvalue solver. All vectors are made up for the tests."""

import numpy as np
import pytest

from claimflow.llm.whitening import RESULT, eigen_by_refinement, whiten, whole_entries


def symmetric(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("values", [np.linspace(1, 9, 40), [5.0, 5, 5, 2, 2, 1], [3 + 1e-9, 3, 3 - 2e-9, 1, 1e-6, 0], [7.0]])
def test_refined_eigenvectors_solve_the_problem_to_double_precision(values):
    matrix = symmetric(values)
    matrix = (matrix + matrix.T) / 2
    found, axes = eigen_by_refinement(matrix)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-13)
    assert np.abs(axes.T @ axes - np.eye(len(found))).max() < 4e-16 * len(found)
    assert np.abs(matrix @ axes - axes * found).max() < 2e-15 * max(values)


def test_neighbouring_eigenvalues_get_their_own_vectors():
    # With 1e-7 between eigenvalues, single precision alone can't tell these vectors apart.
    turn = np.linalg.qr(np.random.default_rng(3).integers(-3, 4, (5, 5)).astype(float))[0]
    found, axes = eigen_by_refinement(turn @ np.diag([2 + 1e-7, 2, 1, 0.5, 0.1]) @ turn.T)
    assert np.abs(np.abs(axes.T @ turn) - np.eye(5)).max() < 1e-8


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    table = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + [50, 0, 0, -3, 0, 0]
    rows = [(i, [float(c) for c in row], "x") for i, row in enumerate(table)]
    odd = [(900, None, "x"), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (902, [float("nan")] * 6, "x"), (903, [float("inf")] * 6, "x"), (904, [], "x"), (905, [1.0, 2.0], "x")]
    return spark.createDataFrame(rows + rows[:3] + [(None, rows[5][1], "x")] + odd, "vec_id long, embedding array<double>, n string").repartition(5)


def test_whitened_components_equal_a_plain_computation(vectors):
    kept = [r for r in vectors.collect() if r.embedding and len(r.embedding) == 6 and all(c is not None and abs(c) < 1e300 for c in r.embedding)]
    x = np.floor(1024 * np.array([r.embedding for r in kept])).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    got = whiten(whole_entries(vectors), 4).toPandas()
    assert len(got) == 4 * n and n == 304
    assert (got["n"] == n).all() and got["identity_error"].nunique() == 1 and got["identity_error"].max() < 1e-12
    for component in range(1, 5):
        part = got[got.component == component]
        assert np.allclose(part["explained"], values[-component] / values.sum(), rtol=1e-10)
        expected = centred @ axes[:, -component] / np.sqrt(values[-component])
        by_id = {r.vec_id: (float(w), int(((n * row - sums) ** 2).sum())) for r, w, row in zip(kept, expected, x)}
        sign = np.sign(part["whitened"].iloc[0] * by_id[None if np.isnan(part["vec_id"].iloc[0]) else int(part["vec_id"].iloc[0])][0])
        for vec_id, white, deviation in zip(part["vec_id"], part["whitened"], part["deviation"]):
            exact = by_id[None if np.isnan(vec_id) else int(vec_id)]
            assert abs(sign * white - exact[0]) < 1e-9 and int(deviation) == exact[1]


def test_tables_without_variance_or_rows(spark):
    schema = "vec_id long, embedding array<float>"
    same = whiten(whole_entries(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], schema))).collect()
    assert [(r.component, r.deviation, r.whitened, r.explained, r.identity_error) for r in same] == [(1, 0, None, None, None), (2, 0, None, None, None)] * 2
    line = whiten(whole_entries(spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 1.0])], schema))).collect()
    assert sorted((r.vec_id, r.component, r.whitened and abs(r.whitened), r.explained) for r in line) == [(1, 1, 1.0, 1.0), (1, 2, None, 0.0), (2, 1, 1.0, 1.0), (2, 2, None, 0.0)]
    none = whiten(whole_entries(spark.createDataFrame([(1, None)], schema)))
    assert none.count() == 0 and none.schema.simpleString() == spark.createDataFrame([], RESULT).schema.simpleString()


def test_sizes_beyond_whole_number_arithmetic_stay_exact(spark):
    rows = [(i, [float(i) * 2**36, 1.0]) for i in range(5)]
    got = whiten(whole_entries(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), 1).collect()
    x = [int(r[1][0]) * 1024 for r in rows]
    assert {r.vec_id: int(r.deviation) for r in got} == {i: (5 * v - sum(x)) ** 2 for i, v in enumerate(x)}
