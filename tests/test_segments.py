"""Segments of a visit stream against k-means over all visits at once."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from conftest import SF
from numeric import table
from tabfit.streaming.segments import SEGMENT_FEATURES, current_segments, merge_cells, summarise_visit_stream, visit_cells


def _least_cost(x, k=3, starts=20):
    r, best = np.random.default_rng(0), np.inf
    for _ in range(starts):
        c = x[r.choice(len(x), k, replace=False)]
        for _ in range(100):
            near = ((x[:, None] - c) ** 2).sum(axis=2).argmin(axis=1)
            new = np.array([x[near == i].mean(axis=0) if (near == i).any() else c[i] for i in range(k)])
            if np.allclose(new, c):
                break
            c = new
        best = min(best, ((x[:, None] - c) ** 2).sum(axis=2).min(axis=1).sum())
    return best


def _check(segments, visits):
    x = visits.sort_values("ingested_at", kind="stable").drop_duplicates("visit_id")[SEGMENT_FEATURES].dropna().to_numpy(float)
    got = segments.toPandas()
    std = x.std(axis=0, ddof=1)
    centers = got.pivot(index="cluster", columns="feature", values="center")[SEGMENT_FEATURES].to_numpy()
    sizes = got.groupby("cluster")["size"].first().to_numpy()
    d = ((x[:, None] / std - centers / std) ** 2).sum(axis=2)
    assert sizes.sum() == len(x)
    assert np.abs(np.bincount(d.argmin(axis=1), minlength=3) - sizes).max() <= 0.05 * len(x)
    assert d.min(axis=1).sum() <= 1.1 * _least_cost(x / std)
    assert list(centers[:, 0]) == sorted(centers[:, 0])


def test_segments_follow_the_stream_and_survive_a_stop(spark, tmp_path):
    visits = table(SF, "ad_visits")
    frame = spark.read.parquet(f"{SF}/ad_visits.parquet")
    # A first slice of a few visits, then larger ones.
    cuts = [visits["ingested_at"].min(), *visits["ingested_at"].quantile([0.001, 0.4, 1])]
    at = F.col("ingested_at")
    run = lambda hook=None: summarise_visit_stream(
        spark, f"{tmp_path}/landing/*", f"{tmp_path}/visits", f"{tmp_path}/summary", f"{tmp_path}/checkpoint", after_write=hook)

    def stop(batch):
        raise RuntimeError("stopped for the test")

    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        after = at > F.lit(low.to_pydatetime()) if i else F.lit(True)
        frame.where(after & (at <= F.lit(high.to_pydatetime()))).coalesce(1).write.parquet(f"{tmp_path}/landing/{i}")
        if i == 1:  # visits are written, the summary isn't
            with pytest.raises(StreamingQueryException):
                run(stop)
        run()
        _check(current_segments(spark, f"{tmp_path}/summary"), visits[visits["ingested_at"] <= high])


def test_cells_merge_without_losing_a_visit(spark):
    r = np.random.default_rng(2)
    x = r.normal(0, [1, 1000], (5000, 2))
    cells = visit_cells(spark.createDataFrame([*x.tolist(), [None, 1.0], [float("nan"), 1.0]], "a double, b double"), ["a", "b"])
    few = merge_cells(cells, 2, limit=300).toPandas()
    assert 50 < len(few) <= 310 and few["n"].sum() == 5000
    assert np.allclose(np.stack(few["sums"]).sum(axis=0), x.sum(axis=0))
    assert np.allclose(np.stack(few["squares"]).sum(axis=0), (x ** 2).sum(axis=0))
    assert merge_cells(cells, 2).count() == 5000


def test_no_visits_no_segments(spark, tmp_path):
    assert current_segments(spark, f"{tmp_path}/none").count() == 0
