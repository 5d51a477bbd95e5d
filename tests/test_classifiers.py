"""Passenger and visit classifiers, their stored form and their measures over
time, against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest
from conftest import ODD, SF
from numeric import bucket, logistic_newton, table
from pyspark.sql import functions as F

from tabfit.operators.models import fit_classes
from tabfit.operators.prepare import feature_leakage, refuse_leaks, select_label
from tabfit.operators.ranks import impute_medians
from tabfit.operators.table_model import MEDIAN, TableModel, fit_table_model
from tabfit.plans import orders, passengers, shop, wholesale
from tabfit.sources.tables import SCHEMAS
from tabfit.streaming.scoring import read_scores, score_arriving_rows

RELATIVES = ["age", "sibsp", "parch", "fare"]


def sides(frame, key):
    train = np.array([bucket("12345", k) < 7000 for k in frame[key]])
    return frame[train], frame[~train]


def design(train, rows, penalised=None):
    """Inputs of the survival model for ``rows``, numbered by ``train``."""
    columns = []
    for c in passengers.FEATURES:
        if c in passengers.CATEGORICAL:
            counts = train[c].value_counts()
            columns += [(rows[c] == x).to_numpy(float) for x in sorted(counts.index, key=lambda v: (-counts[v], v))[:-1]]
        else:
            columns.append(rows[c].to_numpy(float))
    return np.column_stack(columns)


def ridge(x, y, penalty):
    """Logistic regression with a penalty on weights times deviations."""
    mean, sd = x.mean(axis=0), x.std(axis=0, ddof=1)
    sd[sd == 0] = np.inf
    z = np.column_stack([np.ones(len(y)), (x - mean) / sd])
    w, cost = np.zeros(z.shape[1]), np.diag([0.0, *[penalty] * x.shape[1]])
    for _ in range(100):
        p = 1 / (1 + np.exp(-z @ w))
        w += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z / len(y) + cost, z.T @ (y - p) / len(y) - cost @ w)
    return w[0] - (w[1:] * mean / sd).sum(), w[1:] / sd


def test_survival_scores_and_counts(spark):
    p = table(SF, "passengers").dropna(subset=passengers.MODEL_COLUMNS)
    train, test = sides(p, "passenger_id")
    b, w = logistic_newton(design(train, train), train["survived"].to_numpy(float))
    expected = dict(zip(test["passenger_id"], 1 / (1 + np.exp(-(b + design(train, test) @ w)))))
    got = passengers.survival_probabilities(spark, SF).collect()
    assert len(got) == len(test)
    assert all(r.probability == pytest.approx(expected[r.passenger_id], abs=1e-4) for r in got)
    counts = {(r.label, r.prediction): r.n for r in passengers.survival_classifier(spark, SF).collect()}
    assert counts == {(a, c): sum(r.label == a and (r.probability > 0.5) == c for r in got) for a in (0, 1) for c in (0, 1)}


def test_ridge_makes_survival_weights_unique(spark):
    train, _ = sides(table(SF, "passengers").dropna(subset=passengers.MODEL_COLUMNS), "passenger_id")
    b, w = ridge(design(train, train), train["survived"].to_numpy(float), 1e-4)
    got = [r.coefficient for r in passengers.survival_coefficients_ridge(spark, SF).collect()]
    assert np.allclose(got, [b, *w], rtol=1e-3, atol=1e-5)


def test_a_stored_model_scores_arriving_rows_once(spark, tmp_path):
    path = passengers.store_gap_filling_model(spark, ODD)
    p = table(ODD, "passengers")
    train, test = sides(p, "passenger_id")
    fills = {c: train[c].median() for c in ("age", "fare")} | {"embarked": ""}
    train, filled = train.fillna(fills), test.fillna(fills)
    b, w = ridge(design(train, train), train["survived"].to_numpy(float), 1e-4)
    expected = sorted(zip(test["passenger_id"], 1 / (1 + np.exp(-(b + design(train, filled) @ w)))))
    stored = spark.read.parquet(f"{ODD}/passengers.parquet").where(F.col("passenger_id").isin(test["passenger_id"].tolist()))
    for part in range(2):
        stored.where(F.col("pclass") % 2 == part).repartition(2).write.parquet(f"{tmp_path}/in/{part}")
        for _ in range(2):  # the second run finds nothing new
            score_arriving_rows(spark, f"{tmp_path}/in/*", SCHEMAS["passengers"], path, f"{tmp_path}/out", f"{tmp_path}/log",
                                ["passenger_id"], max_files_per_trigger=1)
    got = sorted(map(tuple, read_scores(spark, f"{tmp_path}/out").collect()))
    assert [g[0] for g in got] == [e[0] for e in expected]
    assert np.allclose([g[1] for g in got], [e[1] for e in expected], atol=1e-5)


def test_model_of_any_table_survives_storing(spark, tmp_path):
    # Made-up rows with a gap in every column.
    rows = [(float(i % 2), None if i % 7 == 0 else float(i % 5), ["x", "", None, "y"][i % 4]) for i in range(60)]
    df = spark.createDataFrame(rows, "label double, size double, kind string")
    model = fit_table_model(df, ["kind", "size"], ["kind"], fills={"size": MEDIAN, "kind": "none"}, reg_param=0.1, unseen_fails=False)
    model.save(spark, f"{tmp_path}/m")
    assert TableModel.load(spark, f"{tmp_path}/m") == model
    assert model.fills == {"size": 2.0, "kind": "none"} and set(model.categories["kind"]) == {"x", "", "none", "y"}
    new = spark.createDataFrame([("never seen", None)], "kind string, size double")
    assert 0 < model.transform(new).first().probability < 1
    strict = fit_table_model(df.dropna(), ["kind"], ["kind"], reg_param=0.1)
    with pytest.raises(Exception, match="unseen category in kind"):
        strict.transform(new).collect()
    alike = fit_table_model(df.withColumn("label", F.lit(1.0)), ["size"], [], fills={"size": MEDIAN})
    alike.save(spark, f"{tmp_path}/alike")
    assert TableModel.load(spark, f"{tmp_path}/alike").transform(new).first().probability is None


@pytest.mark.parametrize("base", [SF, ODD])
def test_ages_are_filled_by_exact_medians(spark, base):
    p = table(base, "passengers")
    medians = p.groupby(["pclass", "sex"])["age"].transform("median").fillna(p["age"].median())
    expected = sorted(zip(p["passenger_id"], p["age"].fillna(medians), p["age"].isna()))
    assert sorted(map(tuple, passengers.passenger_age_imputation(spark, base).collect())) == expected


def test_filling_twice_changes_nothing(spark):
    nan = float("nan")
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", None), ("b", nan), (None, None), (None, 9.0)], "g string, v double")
    once = impute_medians(df, "v", ["g"])
    assert sorted(map(str, once.collect())) == sorted(map(str, [
        r for r in spark.createDataFrame([("a", 1.0, False), ("a", 2.0, False), ("a", 1.5, True), ("b", 2.0, True), (None, 9.0, True),
                                          (None, 9.0, False)], "g string, v double, imputed boolean").collect()]))
    again = impute_medians(once.drop("imputed"), "v", ["g"])
    assert again.where("imputed").count() == 0 and again.drop("imputed").exceptAll(once.drop("imputed")).count() == 0
    unknown = impute_medians(df.where("v is null"), "v", ["g"]).collect()
    assert [(r.v, r.imputed) for r in unknown] == [(None, False)] * 2


def test_classes_are_predicted_at_the_optimum(spark):
    p = table(SF, "passengers").dropna(subset=RELATIVES)
    train, test = sides(p, "passenger_id")
    mean, sd = train[RELATIVES].mean(), train[RELATIVES].std()
    inputs = lambda rows: np.column_stack([np.ones(len(rows)), (rows[RELATIVES] - mean) / sd])
    z, y = inputs(train), np.eye(3)[train["pclass"] - 1]
    w = np.zeros((5, 3))
    for _ in range(100):  # Newton's method over all weights; the shared direction is flat
        e = np.exp(z @ w)
        q = e / e.sum(axis=1, keepdims=True)
        h = np.einsum("ni,nj,nab->iajb", z, z, q[:, :, None] * (np.eye(3) - q[:, None, :])).reshape(15, 15)
        w += np.linalg.lstsq(h, (z.T @ (y - q)).ravel(), rcond=None)[0].reshape(5, 3)
    guess = (inputs(test) @ w).argmax(axis=1) + 1
    got = {(r.label, r.prediction): r.n for r in passengers.passenger_class_classifier(spark, SF).collect()}
    assert got == {(a, b): int(((test["pclass"] == a) & (guess == b)).sum()) for a in (1, 2, 3) for b in (1, 2, 3)}


def test_classes_may_be_any_integers(spark):
    rows = [(c, [float(i % 9 + c)]) for i in range(90) for c in (-5, 40, 7)]
    from pyspark.ml.functions import array_to_vector
    df = spark.createDataFrame(rows, "label int, x array<double>").select("label", array_to_vector("x").alias("features"))
    model = fit_classes(df)
    assert model.classes == [-5, 7, 40]
    assert {r.prediction for r in model.predict(df).collect()} == {-5, 7, 40}
    assert fit_classes(df.where("label = 7")).predict(df).select("prediction").distinct().collect() == [(7,)]
    assert fit_classes(df.limit(0)).predict(df).first().prediction is None


def test_leaking_features_are_found_and_refused(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1.0, 1.0, 2.0, 5.0, None), (2.0, 2.0, 4.0, 5.0, 1.0), (3.0, None, 6.0, 5.0, nan), (nan, 7.0, 8.0, 5.0, 1.0)],
                               "y double, same double, twice double, fixed double, rare double")
    got = {r.feature: (r.n, r.correlation and round(r.correlation, 9), r.leaks)
           for r in feature_leakage(df, "y", ["same", "twice", "fixed", "rare"]).collect()}
    assert got == {"same": (2, 1.0, True), "twice": (3, 1.0, False), "fixed": (3, None, False), "rare": (1, None, False)}
    with pytest.raises(ValueError, match="same"):
        refuse_leaks(df, "y", ["twice", "same"])
    refuse_leaks(df, "y", ["twice", "fixed"])
    with pytest.raises(ValueError, match="listed as a feature"):
        select_label(df, "y", ["y"])
    assert select_label(df, "y", ["twice"], keep=["same"]).columns == ["same", "label", "twice"]


@pytest.mark.parametrize("base", [SF, ODD])
def test_screened_columns_of_the_regressions(spark, base):
    got = {(r.model, r.feature): r for r in shop.feature_leakage_check(spark, base).collect()}
    newest = table(base, "shop_customers").sort_values("updated_at").drop_duplicates("customer_id", keep="last")
    frames = {"spend": (newest, shop.LABEL), "price": (table(base, "housing_areas"), "price")}
    for (model, feature), r in got.items():
        rows, label = frames[model]
        rows = rows[[feature, label]].dropna() if feature != label else rows[[label]].dropna()
        assert (r.n, r.leaks) == (len(rows), feature == label)
        assert r.correlation == pytest.approx(rows[feature].corr(rows[label]), abs=1e-9)


def test_stored_centres_are_scored_as_given(spark):
    x = table(ODD, "wholesale_spend")[wholesale.SPEND].to_numpy(float)
    apart = ((x[:, None] - np.array([*wholesale.STORED_CENTERS, [1e9] * 6])) ** 2).sum(axis=2)
    near = apart.argmin(axis=1)
    got = sorted(map(tuple, wholesale.kmeans_cost_check(spark, ODD, [*wholesale.STORED_CENTERS, [1e9] * 6]).collect()))
    total = apart.min(axis=1).sum()
    assert got == [(c, int((near == c).sum()), pytest.approx(apart[near == c, c].sum()), pytest.approx(total)) for c in range(4)]


def test_a_price_that_is_no_number_leaves_the_order_out(spark):
    lines = spark.createDataFrame([(1, float("nan")), (1, 5.0), (2, None), (2, 0.1), (2, 0.2), (3, None)], "l_orderkey long, l_extendedprice double")
    rows = orders.order_frame(lines.select("*", *[F.lit(1.0).alias(c) for c in ("l_quantity", "l_discount", "l_tax")])).collect()
    assert {r.id: str(r.label) for r in rows} == {1: "nan", 2: "0.3", 3: "None"}
