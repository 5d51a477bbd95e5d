"""Operators on small frames built here, including awkward rows: nulls,
NaN, empty strings, ties, repeats, zero vectors, times after 2038."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from numeric import bucket, logistic_newton
from tabfit.functions.columns import (with_dense_array, epoch_seconds, keyed_bucket, l1_normalize,
                                      ntz_epoch_seconds, ntz_hour, utc_hour)
from tabfit.operators.evaluate import confusion_counts, regression_metrics
from tabfit.operators.features import category_index, fit_categories, one_hot_columns, one_hot_table
from tabfit.operators.models import fit_kmeans, fit_logistic_by_group
from tabfit.operators.prepare import (drop_nulls, drop_rename, first_delivery, keyed_split,
                                      newest_snapshot, random_split, record_view)
from tabfit.operators.tuning import param_grid, pick_best, Candidate
from tabfit.operators.upsert import merge_newest, read_current
from tabfit.sources.files import read_csv, read_libsvm, read_ragged_csv
from tabfit.sources.lines import csv_from_lines, libsvm_from_lines, ragged_csv_from_lines


def test_drop_nulls_drops_null_and_nan_but_keeps_empty_text(spark):
    df = spark.createDataFrame(
        [(1, "a", 1.0), (2, None, 1.0), (3, "", 2.0), (4, "b", float("nan")), (5, "c", None),
         (3, "", 2.0)],
        "id int, s string, x double")
    assert sorted(r.id for r in drop_nulls(df).collect()) == [1, 3, 3]


def test_drop_rename_ignores_missing_names(spark):
    df = spark.createDataFrame([(1, 2.0, "x")], "id int, price double, address string")
    out = drop_rename(df, drop=["address", "nope"], rename={"price": "label", "zip": "postcode"})
    assert out.columns == ["id", "label"]


def test_record_view_keeps_nulls_and_handles_empty_tables(spark):
    df = spark.createDataFrame([(7, None, 1.5, ""), (7, None, 1.5, "")],
                               "id bigint, a int, b double, c string")
    rows = record_view(df, "id").collect()
    assert len(rows) == 6
    assert {(r.position, r.column_name, r.value) for r in rows} == {
        (1, "a", None), (2, "b", "1.5"), (3, "c", "")}
    assert record_view(df.limit(0), "id").count() == 0


def test_keyed_split_is_stable_and_matches_python_md5(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "k")
    a = {r.k: (r.bucket, r.side) for r in keyed_split(df, "k").collect()}
    b = {r.k: (r.bucket, r.side) for r in keyed_split(df.repartition(7), "k").collect()}
    assert a == b
    assert all(a[k][0] == bucket("12345", k) for k in range(0, 2000, 97))
    train = sum(1 for v in a.values() if v[1] == "train")
    assert 1250 < train < 1550
    # A null key gets a null bucket and lands on the test side.
    nulls = spark.createDataFrame([(None,)], "k bigint")
    assert keyed_split(nulls, "k").first().side == "test"


def test_random_split_covers_every_row_once(spark):
    df = spark.range(0, 5000)
    out = random_split(df, (0.7, 0.3), seed=12345)
    counts = {r.side: r["count"] for r in out.groupBy("side").count().collect()}
    assert counts["train"] + counts["test"] == 5000
    n, p = 5000, 0.7
    assert abs(counts["train"] - n * p) <= 4 * (n * p * (1 - p)) ** 0.5


def test_first_delivery_and_newest_snapshot(spark):
    t = dt.datetime
    df = spark.createDataFrame(
        [(1, t(2025, 1, 2), "late"), (1, t(2025, 1, 1), "first"), (2, t(2025, 1, 1), "only"),
         (2, t(2025, 1, 1), "only")],
        "visit_id bigint, ingested_at timestamp, v string")
    assert sorted((r.visit_id, r.v) for r in first_delivery(df).collect()) == [(1, "first"), (2, "only")]
    snaps = df.withColumnRenamed("visit_id", "customer_id").withColumnRenamed("ingested_at", "updated_at")
    assert sorted((r.customer_id, r.v) for r in newest_snapshot(snaps).collect()) == [(1, "late"), (2, "only")]


def test_category_index_ties_are_alphabetical_and_empty_string_counts(spark):
    df = spark.createDataFrame([("b",), ("a",), ("",), ("a",), ("b",), (None,), ("",), ("é",)],
                               "c string")
    rows = {r.category: (r.frequency, r.category_index)
            for r in category_index(df, ["c"]).collect()}
    assert rows == {"": (2, 0), "a": (2, 1), "b": (2, 2), "é": (1, 3)}


def test_one_hot_drops_the_last_category_and_single_category_is_empty(spark):
    df = spark.createDataFrame([("x",), ("y",), ("x",)], "c string")
    table = {r.category: r.indicator for r in one_hot_table(category_index(df, ["c"])).collect()}
    assert table == {"x": [1.0], "y": [0.0]}
    single = spark.createDataFrame([("only",)], "c string")
    assert one_hot_table(category_index(single, ["c"])).first().indicator == []


def test_unseen_category_fails(spark):
    train = spark.createDataFrame([("a",), ("b",)], "c string")
    test = spark.createDataFrame([("a",), ("z",)], "c string")
    cats = fit_categories(train, ["c"])
    enc, names = one_hot_columns(test, cats)
    with pytest.raises(Exception, match="unseen category"):
        enc.collect()


def test_dense_from_sparse_and_l1(spark):
    df = spark.createDataFrame(
        [([1, 3], [2.0, 0.0], 4), ([], [], 4), ([4], [-1.0], 4)],
        "i array<int>, v array<double>, n int")
    dense = [r.d for r in with_dense_array(df, "d", "i", "v", "n").collect()]
    assert dense == [[2.0, 0.0, 0.0, 0.0], [0.0] * 4, [0.0, 0.0, 0.0, -1.0]]
    # Unsorted, repeated and out-of-range indices.
    odd = spark.createDataFrame([([3, 1, 3, 9, 0], [5.0, 1.0, 6.0, 7.0, 8.0], 4)],
                                "i array<int>, v array<double>, n int")
    assert with_dense_array(odd, "d", "i", "v", "n").first().d == [1.0, 0.0, 5.0, 0.0]
    arr = spark.createDataFrame([([0.0, 0.0],), ([1.0, -3.0],)], "a array<double>")
    assert [r.s for r in arr.select(l1_normalize("a").alias("s")).collect()] == [[0.0, 0.0], [0.25, -0.75]]


def test_time_features_ignore_the_session_zone_and_2038(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    utc = dt.timezone.utc
    df = spark.createDataFrame(
        [(dt.datetime(2041, 6, 1, 23, 30, 5, 900000, tzinfo=utc),),
         (dt.datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=utc),)], "t timestamp")
    got = df.select(utc_hour("t").alias("h"), epoch_seconds("t").alias("s")).collect()
    assert [(r.h, r.s) for r in got] == [(23, 2253742205), (23, -1)]
    ntz = spark.createDataFrame([(dt.datetime(2041, 6, 1, 23, 30, 5, 900000),)], "t timestamp_ntz")
    r = ntz.select(ntz_hour("t").alias("h"), ntz_epoch_seconds("t").alias("s")).first()
    assert (r.h, r.s) == (23, 2253742205)


def test_confusion_counts_include_zero_cells(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (0, 1)], "label int, prediction int")
    got = [(r.label, r.prediction, r.n) for r in confusion_counts(df).collect()]
    assert got == [(0, 0, 0), (0, 1, 1), (1, 0, 0), (1, 1, 2)]


def test_regression_metrics_constant_label(spark):
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "label double, prediction double")
    m = regression_metrics(df)
    assert m["mse"] == 1.0 and m["n_rows"] == 2.0 and np.isnan(m["r2"])


def test_grid_and_tie_rule():
    assert param_grid() == [{}]
    grid = param_grid(a=[1, 2], b=[True, False])
    assert grid[1] == {"a": 1, "b": False}
    cands = [Candidate(1, {}, 2.0), Candidate(2, {}, 1.0), Candidate(3, {}, 1.0)]
    assert pick_best(cands, larger_is_better=False).number == 2
    cands = [Candidate(1, {}, float("nan")), Candidate(2, {}, 0.5)]
    assert pick_best(cands, larger_is_better=True).number == 2


def test_kmeans_recovers_planted_groups(spark):
    rng = np.random.default_rng(3)
    pts = np.vstack([rng.normal(c, 0.1, size=(50, 2)) for c in (0.0, 10.0, 20.0)])
    df = spark.createDataFrame([(p.tolist(),) for p in pts], "x array<double>")
    res = fit_kmeans(df, "x", 3)
    assert np.allclose(res.centers, [pts[i * 50:(i + 1) * 50].mean(axis=0) for i in range(3)])
    assert list(res.sizes) == [50, 50, 50]


def test_per_group_logistic_matches_newton_and_nulls_separable_groups(spark):
    rng = np.random.default_rng(7)
    rows = []
    truth = {}
    for g, n in ((1, 3000), (2, 400)):
        x = rng.normal(size=(n, 2)) * [1.0, 5.0] + [0.0, 20.0]
        p = 1 / (1 + np.exp(-(0.5 + x @ [1.0, -0.2] + 4.0)))
        y = (rng.random(n) < p).astype(float)
        rows += [(g, float(a), float(b), float(c)) for (a, b), c in zip(x, y)]
        truth[g] = logistic_newton(x, y)
    # Group 3 is perfectly separated by its first feature: no finite optimum.
    x = rng.normal(size=(300, 2))
    rows += [(3, float(a), float(b), float(a > 0)) for a, b in x]
    df = spark.createDataFrame(rows, "grp bigint, a double, b double, label double")
    fits = fit_logistic_by_group(df, "grp", ["a", "b"]).collect()
    got = {}
    for r in fits:
        got.setdefault(r.grp, {})[r.term_index] = r.coefficient
    for g, (b0, w) in truth.items():
        assert got[g][0] == pytest.approx(b0, rel=1e-6)
        assert got[g][1] == pytest.approx(w[0], rel=1e-6)
        assert got[g][2] == pytest.approx(w[1], rel=1e-6)
    assert all(v is None for v in got[3].values())


def test_upsert_is_idempotent_and_order_free(spark):
    t = dt.datetime
    snaps = spark.createDataFrame(
        [(1, "old", t(2025, 1, 1)), (1, "new", t(2025, 2, 1)), (2, "x", t(2025, 1, 1)),
         (2, "x", t(2025, 1, 1)), (3, "y", t(2025, 3, 1))],
        "customer_id bigint, v string, updated_at timestamp")
    base = tempfile.mkdtemp(prefix="upsert-")
    a, b = os.path.join(base, "a"), os.path.join(base, "b")
    merge_newest(spark, a, snaps, "customer_id", "updated_at")
    first = sorted(map(tuple, read_current(spark, a).collect()))
    merge_newest(spark, a, snaps, "customer_id", "updated_at")
    assert sorted(map(tuple, read_current(spark, a).collect())) == first
    # Newest batch first, then the older ones: same table.
    newer = snaps.where(F.col("updated_at") >= t(2025, 2, 1))
    older = snaps.where(F.col("updated_at") < t(2025, 2, 1))
    merge_newest(spark, b, newer, "customer_id", "updated_at")
    merge_newest(spark, b, older, "customer_id", "updated_at")
    assert sorted(map(tuple, read_current(spark, b).collect())) == first
    assert [r.v for r in read_current(spark, b).where("customer_id = 1").collect()] == ["new"]
    # A merge rewrites only the buckets its keys fall in.
    one = spark.createDataFrame([(3, "z", t(2025, 4, 1))], "customer_id bigint, v string, updated_at timestamp")
    before = set(os.listdir(os.path.join(b, "data")))
    merge_newest(spark, b, one, "customer_id", "updated_at")
    (attempt,) = set(os.listdir(os.path.join(b, "data"))) - before
    written = [d for d in os.listdir(os.path.join(b, "data", attempt)) if d.startswith("bucket=")]
    assert len(written) == 1
    assert sorted(map(tuple, read_current(spark, b).collect())) == sorted(
        [r if r[0] != 3 else (3, "z", t(2025, 4, 1)) for r in first])


def test_line_parsers(spark):
    # Made-up export lines for the parsers.
    lines = spark.createDataFrame([
        ("d/a.csv", 1, "Fresh,Channel,Detergents Paper\r"),
        ("d/a.csv", 2, "10,1,7\r"),
        ("d/a.csv", 3, "x,2,\r"),
        ("d/m", 1, "mean radius,mean texture"),
        ("d/m", 2, "0,1.5,2.5"),
        ("d/m", 3, "1,3.5,4.5"),
        ("d/p.libsvm", 1, "1.0 1:0.5 3:2"),
        ("d/p.libsvm", 2, "0 2:0"),
        ("d/p.libsvm", 3, "2"),
    ], "file_name string, line_no int, text string")
    csv = csv_from_lines(lines.where("file_name = 'd/a.csv'"),
                         {"channel": "int", "fresh": "bigint", "detergents_paper": "bigint"})
    assert sorted(map(tuple, csv.collect())) == [("d/a.csv", 2, 1, 10, 7), ("d/a.csv", 3, 2, None, None)]
    rag = ragged_csv_from_lines(lines.where("file_name = 'd/m'"),
                                {"mean_radius": "double", "mean_texture": "double"})
    assert sorted(map(tuple, rag.collect())) == [("d/m", 0, 1.5, 2.5), ("d/m", 1, 3.5, 4.5)]
    svm = libsvm_from_lines(lines.where("file_name LIKE '%.libsvm'"))
    got = sorted((r.line_no, r.label, r.width, r.indices, r["values"]) for r in svm.collect())
    assert got == [(1, 1.0, 3, [0, 2], [0.5, 2.0]), (2, 0.0, 3, [1], [0.0]), (3, 2.0, 3, [], [])]


def test_file_sources(spark):
    base = tempfile.mkdtemp(prefix="files-")
    with open(os.path.join(base, "spend.csv"), "w", newline="") as f:
        f.write("Channel,Fresh Milk\r\n1,2.5\r\n2,3\r\n")
    df = read_csv(spark, os.path.join(base, "spend.csv"))
    assert df.columns == ["channel", "fresh_milk"]
    assert sorted(map(tuple, df.collect())) == [(1, 2.5), (2, 3.0)]
    with open(os.path.join(base, "measures"), "w") as f:
        f.write("mean radius,mean texture\n0,1.5,2.5\n1,3.5,4.5\n")
    rag = read_ragged_csv(spark, os.path.join(base, "measures"))
    assert rag.columns == ["row_no", "mean_radius", "mean_texture"]
    assert sorted(map(tuple, rag.collect())) == [(0, 1.5, 2.5), (1, 3.5, 4.5)]
    with open(os.path.join(base, "points.libsvm"), "w") as f:
        f.write("0 1:0.1 3:0.2\n1 2:9\n")
    svm = read_libsvm(spark, os.path.join(base, "points.libsvm"))
    got = sorted((r.label, r.features.toArray().tolist()) for r in svm.collect())
    assert got == [(0.0, [0.1, 0.0, 0.2]), (1.0, [0.0, 9.0, 0.0])]


def test_keyed_bucket_column_matches_python(spark):
    df = spark.createDataFrame([(123,), (4567890123,)], "k bigint")
    got = [r.b for r in df.select(keyed_bucket("k", "54321").alias("b")).collect()]
    assert got == [bucket("54321", 123), bucket("54321", 4567890123)]


def test_command_line_runner_writes_a_job_result(spark, tmp_path):
    from conftest import SF
    from tabfit.__main__ import main
    out = str(tmp_path / "blobs")
    main(["blob_clustering", SF, "--out", out])
    rows = spark.read.parquet(out).collect()
    assert sorted(r.cluster for r in rows) == [0, 1, 2]


def test_confusion_counts_cover_every_class(spark):
    from tabfit.operators.evaluate import confusion_counts
    df = spark.createDataFrame([(0, 2), (2, 2), (2, 2), (1, 0), (None, 1)], "label int, prediction int")
    got = {(r.label, r.prediction): r.n for r in confusion_counts(df).collect()}
    assert len(got) == 9 and sum(got.values()) == 4 and got[2, 2] == 2


def test_merge_after_a_failed_one_and_with_other_buckets(spark, tmp_path):
    from tabfit.operators.upsert import merge_newest
    target = str(tmp_path / "table")
    rows = spark.range(50).selectExpr("id AS k", "1 AS v")
    assert merge_newest(spark, target, rows.limit(0), "k", "v").count() == 0
    merge_newest(spark, target, rows, "k", "v", buckets=8)
    rows.write.parquet(f"{target}/data/v000000002-left")  # what a merge that died leaves behind
    assert merge_newest(spark, target, rows, "k", "v", buckets=5).count() == 50


def test_unseen_category_raises_without_indicators(spark):
    from tabfit.operators.features import one_hot_columns
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "c string, x double")
    with pytest.raises(Exception, match="unseen category"):
        one_hot_columns(df, {"c": ["a"]})[0].select("x").collect()
