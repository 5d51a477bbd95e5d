"""Whitened vectors against the same steps in NumPy over all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabfit.llm.whitening import Whitening, whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, whitened int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], SCHEMA).repartition(4)


@pytest.mark.parametrize("by_count", [True, False])
def test_equals_numpy_with_many_copies(spark, by_count):
    r = np.random.default_rng(1)
    plain = (r.normal(size=(300, 6)) @ r.normal(size=(6, 6))).astype(np.float32)
    vectors = [*plain.tolist(), *[plain[0].tolist()] * 200, None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [], [1.0]]
    got = {x.vec_id: x for x in whiten_vectors(table(spark, vectors), components=4, by_count=by_count).collect()}
    assert sorted(got) == list(range(500))
    codes = np.floor(64 * np.array(vectors[:500], float)).astype(np.int64) + 1_000_000
    fit = codes if by_count else np.unique(codes, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    expected = (codes - sums / n) @ vectors / np.sqrt(values)
    white = np.array([got[i].whitened for i in range(500)])
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-8)
    # The sign of a component is the same for all rows.
    assert np.allclose(white * np.sign(white[1]), expected * np.sign(expected[1]), atol=1e-8)
    assert [got[i].deviation for i in range(500)] == [sum(int(y) ** 2 for y in n * x - sums) for x in codes]
    assert all(x.n == n and x.identity_error < 1e-10 for x in got.values())
    assert np.allclose(got[0].explained, values / np.trace(centred.T @ centred / n))


def test_directions_without_variance_have_no_component(spark):
    got = whiten_vectors(table(spark, [[float(i), 2.0 * i, 5.0] for i in range(9)])).collect()
    assert {len(x.whitened) for x in got} == {1} and got[0].explained == pytest.approx([1])
    alike = whiten_vectors(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(x.whitened, x.deviation) for x in alike] == [([], 0)] * 3


def test_no_usable_vector(spark):
    got = whiten_vectors(table(spark, [None, []]))
    assert got.count() == 0
    assert got.columns == ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"]
    assert whiten_vectors(table(spark, [[1.0]]).where(F.lit(False))).count() == 0


def test_large_deviations_stay_exact():
    model = Whitening(3, np.array([3 * 10 ** 9, 0]))
    assert model.deviations(np.array([[0, 10 ** 9]])) == [2 * (3 * 10 ** 9) ** 2]
