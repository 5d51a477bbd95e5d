"""Running totals, medians and ranking quality against NumPy and pandas, with
ties, nulls and hot groups over several ranges."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from numeric import table
from tabfit.operators.ranks import area_under_curve, distribution_distances, exact_medians, running_total


@pytest.fixture
def rows():
    r = np.random.default_rng(3)
    groups = r.choice(["hot", "a", "b", None], 3000, p=[0.6, 0.2, 0.1, 0.1])
    values = [None if x < 0.05 else math.nan if x < 0.1 else round(x * 40) / 4 for x in r.random(3000)]
    return [(g, v, int(y)) for g, v, y in zip(groups.tolist(), values, r.random(3000) < 0.3)] + [("none", None, 1)]


def test_running_total_over_ranges(spark):
    df = spark.createDataFrame([("g" if i % 3 else None, float(i), i % 5) for i in range(500)], "g string, x double, n long")
    got = {(r.g, r.x): r.total for r in running_total(df, ["g"], "x", "n").collect()}
    for g in ("g", None):
        total = 0
        for i in range(500):
            if ("g" if i % 3 else None) == g:
                total += i % 5
                assert got[g, float(i)] == total


def test_medians_equal_numpy(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double, y int").repartition(5)
    known = {}
    for g, v, _ in rows:
        if v is not None and not math.isnan(v):
            known.setdefault(g, []).append(v)
    assert {r.g: r["median"] for r in exact_medians(df, ["g"], "v").collect()} == {g: np.median(v) for g, v in known.items()}
    assert [r["median"] for r in exact_medians(df, [], "v").collect()] == [np.median(sum(known.values(), []))]
    assert exact_medians(df.where(F.lit(False)), [], "v").count() == 0


def test_auc_counts_all_pairs(spark, rows):
    df = spark.createDataFrame([r for r in rows if r[1] is not None and not math.isnan(r[1])] + [("one", 0.5, 1)], "g string, p double, label int")
    got = {r.g: r.auc for r in area_under_curve(df, ["g"], score="p").collect()}
    assert got.pop("one") is None
    data = df.collect()
    for g, auc in got.items():
        ones, zeros = (np.array([r.p for r in data if r.g == g and r.label == y]) for y in (1, 0))
        pairs = ones[:, None] - zeros[None, :]
        assert auc == pytest.approx(((pairs > 0) + 0.5 * (pairs == 0)).mean(), abs=1e-12)


def _distance(a, b):
    if not len(a) or not len(b):
        return None
    at = np.concatenate([a, b])
    below = lambda x: np.searchsorted(np.sort(x), at, side="right") / len(x)
    return np.abs(below(a) - below(b)).max()


def test_distances_of_distributions(spark, rows):
    data = [(g, v, i % 3) for i, (g, v, _) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, v double, s int")
    got = {(r.g, r.sample): r.distance for r in distribution_distances(df, ["g"], "v", "s", 3).collect()}
    known = lambda g, s: np.array([v for h, v, t in data if h == g and t == s and v is not None and not math.isnan(v)])
    assert set(got) == {(g, s) for g in ("hot", "a", "b", None) for s in (1, 2, 3)}
    for (g, s), distance in got.items():
        assert distance == (None if s == 3 else pytest.approx(_distance(known(g, s), known(g, 0)), abs=1e-12))
