"""Numbering, joining and encoding of very many categories."""

import pytest
from pyspark.sql import functions as F

from tabfit.operators.features import category_index, join_category_index, sparse_indicators
from tabfit.operators.models import fit_logistic


def test_a_million_categories_are_numbered_by_frequency(spark):
    n = 1_000_000
    # The categories below 1000 occur twice.
    df = spark.range(n).union(spark.range(1000)).select(F.format_string("c%07d", "id").alias("c"))
    index = category_index(df, ["c"])
    # With equal widths, text order is number order.
    wrong = index.where(F.col("category_index") != F.substring("category", 2, 7).cast("int"))
    assert (index.count(), wrong.count()) == (n, 0)
    placed = join_category_index(df, index, "c", "i")
    assert placed.where(F.col("i") == F.substring("c", 2, 7).cast("int")).count() == n + 1000


def test_sparse_indicators_feed_a_fit(spark):
    rows = [("a", 1.0)] * 3 + [("a", 0.0)] + [("b", 1.0), ("b", 0.0), ("b", 0.0)] + [("", 1.0), ("", 0.0)]
    df = spark.createDataFrame(rows, "c string, label double")
    index = category_index(df, ["c"])
    out = sparse_indicators(join_category_index(df, index, "c", "i"), "i", 3, "features")
    assert {r.c: (r.i, r.features.toArray().tolist()) for r in out.collect()} == {"a": (0, [1, 0]), "b": (1, [0, 1]), "": (2, [0, 0])}
    model = fit_logistic(out.select("label", "features"))
    chances = {r.c: r.probability[1] for r in model.transform(out).collect()}
    assert chances == pytest.approx({"a": 3 / 4, "b": 1 / 3, "": 1 / 2}, abs=1e-6)


def test_unseen_categories(spark):
    index = category_index(spark.createDataFrame([("a",), ("b",)], "c string"), ["c"])
    new = spark.createDataFrame([("a",), ("z",), (None,)], "c string")
    kept = join_category_index(new, index, "c", "i", handle_invalid="keep")
    assert {r.c: r.i for r in kept.collect()} == {"a": 0, "z": 2, None: 2}
    assert [r.v.toArray().tolist() for r in sparse_indicators(kept, "i", 2, "v").where("c = 'z'").collect()] == [[0]]
    with pytest.raises(Exception, match="unseen category in c"):
        join_category_index(new, index, "c", "i").collect()
