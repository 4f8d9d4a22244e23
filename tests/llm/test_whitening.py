"""Whitened vectors, against numpy's eigenvectors and exact fractions."""

from fractions import Fraction

import numpy as np
import pytest

from claimbench.llm import whitening


def rows_of(spark, vectors, folder, k=16):
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in vectors], "vec_id long, x array<long>, n string, component int").repartition(3)
    return whitening.whiten(table, str(folder), k).collect()


def test_components_match_numpy(spark, tmp_path):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(200, 20)) @ rng.normal(size=(20, 20)) * 40).astype(int) + 1_000_000
    vectors = [(i, v.tolist()) for i, v in enumerate(x)]
    # A repeated vector counts once; nulls and shorter vectors are left out.
    odd = [(500, x[0].tolist()), (None, x[1].tolist()), (501, None), (502, [None] * 20), (503, [1, 2]), (504, [])]
    found = rows_of(spark, vectors + odd, tmp_path / "out")
    assert len(found) == 202 * 16 and {r["vec_id"] for r in found} == {*range(200), 500, None}

    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 200)
    wanted = centred @ directions[:, ::-1] / np.sqrt(values[::-1])
    got = np.zeros((200, 16))
    for r in found:
        if r["vec_id"] is not None and r["vec_id"] < 200:
            got[r["vec_id"], r["component"] - 1] = r["whitened"]
            assert r["deviation"] == sum((200 * int(a) - int(s)) ** 2 for a, s in zip(x[r["vec_id"]], x.sum(axis=0))) and r["n"] == 200
            assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum(), rel=1e-9)
    signs = np.sign((got * wanted[:, :16]).sum(axis=0))
    assert np.abs(got * signs - wanted[:, :16]).max() < 1e-7
    assert len({r["identity_error"] for r in found}) == 1 and found[0]["identity_error"] < 1e-9


def test_equal_and_missing_spread(spark, tmp_path):
    # Two equal eigenvalues, and a dimension that never changes.
    found = rows_of(spark, [(0, [1, 1, 7]), (1, [1, -1, 7]), (2, [-1, 1, 7]), (3, [-1, -1, 7])], tmp_path / "square")
    assert {r["component"] for r in found} == {1, 2} and found[0]["identity_error"] < 1e-12
    assert all(r["explained"] == pytest.approx(0.5) for r in found)


@pytest.mark.parametrize("vectors", [[], [(1, [3, 4])], [(1, [3, 4]), (2, [3, 4])], [(1, None)], [(1, [])]])
def test_nothing_to_project_on(spark, tmp_path, vectors):
    assert rows_of(spark, vectors, tmp_path / "out") == []


def test_numbers_beyond_64_bits(spark, tmp_path):
    found = rows_of(spark, [(0, [1 << 40, 0]), (1, [-(1 << 40), 3]), (2, [5, 1 << 39])], tmp_path / "out")
    assert found[0]["identity_error"] < 1e-9 and {r["deviation"] for r in found} == {None}


def test_polynomial_and_roots(spark):
    # (x - 2)^2 (x - 9) x, in another basis.
    basis = np.array([[1, 2, 0, 1], [0, 1, 3, 0], [0, 0, 1, 4], [0, 0, 0, 1]], object)
    inverse = np.array([[Fraction(int(round(v))) for v in row] for row in np.linalg.inv(basis.astype(float))], object)
    matrix = np.array([[int(v) for v in row] for row in basis @ np.diag([2, 9, 2, 0]) @ inverse], object)
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == [0, -36, 40, -13, 1]
    roots, shift = whitening.largest_roots(polynomial, 16)
    assert [r / 2**shift for r in roots] == pytest.approx([9, 2, 2])
    assert whitening.roots_above(polynomial, 1) == 3 and whitening.roots_above(polynomial, 2) == 1
