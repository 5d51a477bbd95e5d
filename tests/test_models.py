"""Fitted models checked against independent NumPy fits and against the
defining conditions of their results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import ODD, SF
from numeric import bucket, elastic_net, logistic_newton, ols, table
from tabfit.plans import housing, orders, passengers, sparse, tumor, wholesale
from tabfit.sources.tables import TUMOR_FEATURES


def as_dict(df, key="name", value="value"):
    return {r[key]: r[value] for r in df.collect()}


@pytest.mark.parametrize("base", [SF, ODD], ids=["sf0.01", "odd"])
def test_price_regression_is_least_squares(spark, base):
    got = housing.price_regression(spark, base).collect()
    coef = {r["name"]: r["value"] for r in got if r["section"] == "coefficient"}
    metric = {r["name"]: r["value"] for r in got if r["section"] == "metric"}
    h = table(base, "housing_areas")
    cols = housing.FEATURES + ["price"]
    h = h.dropna(subset=cols)
    b, w = ols(h[housing.FEATURES].to_numpy(), h["price"].to_numpy())
    assert coef["intercept"] == pytest.approx(b, rel=1e-6)
    for name, wi in zip(housing.FEATURES, w):
        assert coef[name] == pytest.approx(wi, rel=1e-6, abs=1e-9)
    resid = h["price"].to_numpy() - (b + h[housing.FEATURES].to_numpy() @ w)
    mse = np.mean(resid ** 2)
    assert metric["n_rows"] == len(h)
    assert metric["mse"] == pytest.approx(mse, rel=1e-6)
    assert metric["rmse"] == pytest.approx(np.sqrt(mse), rel=1e-6)
    assert metric["r2"] == pytest.approx(1 - mse / h["price"].var(ddof=0), rel=1e-9)


def test_price_residuals_sum_to_zero(spark):
    res = housing.price_residuals(spark, SF).toPandas()
    assert abs(res["residual"].sum()) < 1e-6 * res["label"].abs().sum()
    assert np.allclose(res["label"] - res["prediction"], res["residual"])


def test_order_revenue_regression_matches_numpy(spark):
    coef = {r["name"]: r["value"] for r in orders.order_revenue_regression(spark, SF).collect()
            if r["section"] == "coefficient"}
    li = table(SF, "lineitem")
    g = li.groupby("l_orderkey").agg(
        label=("l_extendedprice", "sum"), n_lines=("l_quantity", "size"),
        total_qty=("l_quantity", "sum"), max_qty=("l_quantity", "max"),
        avg_discount=("l_discount", "mean"), avg_tax=("l_tax", "mean"))
    b, w = ols(g[orders.ORDER_FEATURES].to_numpy(float), g["label"].to_numpy())
    assert coef["intercept"] == pytest.approx(b, rel=1e-6)
    for name, wi in zip(orders.ORDER_FEATURES, w):
        assert coef[name] == pytest.approx(wi, rel=1e-5)


def test_survival_coefficients_maximise_likelihood(spark):
    got = as_dict(passengers.survival_coefficients(spark, SF), "term", "coefficient")
    p = table(SF, "passengers")
    p = p.dropna(subset=["survived", "pclass", "name", "sex", "age", "sibsp", "parch",
                         "fare", "embarked"])
    p = p[[bucket("12345", k) < 7000 for k in p["passenger_id"]]]
    cols, names = [p["pclass"].to_numpy(float)], ["pclass"]

    def cats(c):
        counts = p[c].value_counts()
        return sorted(counts.index, key=lambda v: (-counts[v], v))
    for c in ["sex"]:
        for cat in cats(c)[:-1]:
            cols.append((p[c] == cat).to_numpy(float))
            names.append(f"{c}={cat}")
    for c in ["age", "sibsp", "parch", "fare"]:
        cols.append(p[c].to_numpy(float))
        names.append(c)
    for cat in cats("embarked")[:-1]:
        cols.append((p["embarked"] == cat).to_numpy(float))
        names.append(f"embarked={cat}")
    b, w = logistic_newton(np.column_stack(cols), p["survived"].to_numpy(float))
    assert set(got) == {"intercept", *names}
    # At this scale the only training row with an empty port died, so the
    # likelihood keeps rising as the intercept falls and the port weights
    # rise together; only log-odds of the other rows have a finite optimum.
    x = np.column_stack(cols)
    ours = got["intercept"] + x @ np.array([got[n] for n in names])
    seen = (p["embarked"] != "").to_numpy()
    assert np.allclose(ours[seen], (b + x @ w)[seen], atol=1e-3)


def _scaled_tumors():
    t = table(SF, "tumor_measurements")
    x = t[TUMOR_FEATURES].to_numpy(float)
    sd = x.std(axis=0, ddof=1)
    return x / np.where(sd == 0, 1, sd) * (sd != 0)


def _canonical(vecs):
    out = vecs.copy()
    for j in range(out.shape[1]):
        i = np.argmax(np.abs(out[:, j]))
        if out[i, j] < 0:
            out[:, j] = -out[:, j]
    return out


def test_pca_loadings_and_variance_match_eigh(spark):
    x = _scaled_tumors()
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], _canonical(vecs[:, order])
    load = spark.createDataFrame(tumor.pca_loadings(spark, SF).collect()).toPandas()
    for j in range(4):
        got = load[load.component == j].set_index("feature").loc[TUMOR_FEATURES, "loading"]
        assert np.allclose(got.to_numpy(), vecs[:, j], atol=1e-6)
    ev = tumor.pca_explained_variance(spark, SF).toPandas().sort_values("component")
    assert np.allclose(ev["eigenvalue"], vals, rtol=1e-6, atol=1e-9)
    assert ev["cumulative_share"].iloc[-1] == pytest.approx(1.0)
    proj = tumor.scaled_pca(spark, SF).toPandas()
    t = table(SF, "tumor_measurements")
    first = proj[proj.component == 0].set_index("sample_id")["value"]
    expect = dict(zip(t["sample_id"], x @ vecs[:, 0]))
    assert np.allclose(first.to_numpy(), [expect[s] for s in first.index], atol=1e-6)


def _valid_partition(x, centers, assign):
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), assign]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-9) + 1e-9)
    for c in range(len(centers)):
        assert (assign == c).any()
        assert np.allclose(x[assign == c].mean(axis=0), centers[c], rtol=1e-9, atol=1e-9)


def test_customer_segments_are_a_valid_kmeans_result(spark):
    seg = wholesale.customer_segments(spark, SF).toPandas()
    centers = np.array([seg[seg.cluster == c].set_index("feature").loc[wholesale.SPEND, "center"]
                        for c in range(3)])
    assert list(centers[:, 0]) == sorted(centers[:, 0])
    assign = wholesale.segment_assign(spark, SF).toPandas()
    w = table(SF, "wholesale_spend")
    assert len(assign) == len(w)
    # Repeated rows are exact copies, so they share a cluster.
    cluster = assign.drop_duplicates("customer_id").set_index("customer_id")["cluster"]
    x = w[wholesale.SPEND].to_numpy(float)
    _valid_partition(x, centers, cluster.loc[w["customer_id"]].to_numpy())
    assert assign["distance_sq"].sum() == pytest.approx(seg["cost"].iloc[0], rel=1e-9)
    sizes = seg.groupby("cluster")["size"].first()
    assert sizes.sum() == len(w)
    prof = wholesale.segment_profile(spark, SF).toPandas()
    assert prof["n"].sum() == len(w)
    assert np.allclose(prof.groupby("cluster")["share"].sum(), 1.0)


def test_k_sweep_results_are_valid(spark):
    sweep = wholesale.segment_k_sweep(spark, SF).toPandas().sort_values("k")
    x = table(SF, "wholesale_spend")[wholesale.SPEND].to_numpy(float)
    single = ((x - x.mean(axis=0)) ** 2).sum()
    assert list(sweep["k"]) == list(range(2, 11))
    assert (sweep["smallest_cluster"] >= 1).all()
    assert (sweep["cost"] <= single * (1 + 1e-12)).all()


def test_tuned_candidates_match_coordinate_descent(spark):
    got = orders.order_tuned_regression(spark, SF).toPandas().sort_values("candidate")
    li = table(SF, "lineitem")
    g = li.groupby("l_orderkey").agg(
        label=("l_extendedprice", "sum"), n_lines=("l_quantity", "size"),
        total_qty=("l_quantity", "sum"), max_qty=("l_quantity", "max"),
        avg_discount=("l_discount", "mean"), avg_tax=("l_tax", "mean")).reset_index()
    outer = np.array([bucket("12345", k) for k in g["l_orderkey"]])
    inner = np.array([bucket("54321", k) for k in g["l_orderkey"]])
    fit = g[(outer < 9000) & (inner < 8000)]
    val = g[(outer < 9000) & (inner >= 8000)]
    x, y = fit[orders.ORDER_FEATURES].to_numpy(float), fit["label"].to_numpy()
    xv, yv = val[orders.ORDER_FEATURES].to_numpy(float), val["label"].to_numpy()
    rmses = []
    for lam in (10000.0, 0.1):
        for icpt in (True, False):
            for alpha in (0.0, 0.5, 1.0):
                b, w = elastic_net(x, y, lam, alpha, icpt)
                rmses.append(np.sqrt(np.mean((yv - b - xv @ w) ** 2)))
    assert np.allclose(got["validation_rmse"], rmses, rtol=1e-6)
    assert got["is_best"].sum() == 1


def test_sparse_best_model_matches_coordinate_descent(spark):
    cands = sparse.tuned_sparse_regression(spark, SF).toPandas()
    best = cands[cands.is_best].iloc[0]
    got = as_dict(sparse.sparse_best_model_coefficients(spark, SF), "term", "coefficient")
    s = table(SF, "sparse_examples")
    width = int(s["num_features"].max())
    x = np.zeros((len(s), width))
    for r, (idx, val) in enumerate(zip(s["feat_idx"], s["feat_val"])):
        x[r, np.asarray(idx, dtype=int) - 1] = val
    keep = np.array([bucket("12345", k) < 9000 for k in s["example_id"]])
    b, w = elastic_net(x[keep], s["label"].to_numpy()[keep], best["reg_param"],
                       best["elastic_net_param"], bool(best["fit_intercept"]))
    assert got["intercept"] == pytest.approx(b, rel=1e-4, abs=1e-7)
    ours = np.array([got[f"f{i}"] for i in range(width)])
    assert np.all(np.abs(ours - w) <= np.maximum(1e-4 * np.abs(w), 1e-7) + 1e-6)


@pytest.mark.parametrize("bound", [100_000, 0])
def test_group_fit_with_few_positives_is_finite(spark, bound):
    """A rare positive class has a finite optimum; separable classes have none."""
    from tabfit.operators.models import fit_logistic_by_group
    rng = np.random.default_rng(8)
    x = rng.normal(size=(600, 2))
    y = np.zeros(600)
    y[[3, 77, 400]] = 1
    rows = [(1, float(a), float(b), float(t)) for (a, b), t in zip(x, y)]
    rows += [(2, float(a), float(b), float(a > 0)) for a, b in x]
    out = fit_logistic_by_group(spark.createDataFrame(rows, "g long, a double, b double, label double"),
                                "g", ["a", "b"], broadcast_groups=bound).collect()
    w = np.array([r.coefficient for r in sorted(out, key=lambda r: r.term_index) if r.grp == 1], dtype=float)
    z = np.column_stack([np.ones(600), x])
    assert np.abs(z.T @ (y - 1 / (1 + np.exp(-z @ w)))).max() < 1e-4
    assert all(r.coefficient is None for r in out if r.grp == 2)


def test_newton_sums_of_overlapping_groups(spark):
    """Both ways to sum agree, and neither sorts the rows by group."""
    from tabfit.operators.models import _joined_sums, _partial_sums, _sum_names
    rng = np.random.default_rng(9)
    x, y = rng.normal(size=(500, 2)), rng.integers(0, 2, 500).astype(float)
    member = [[g for g in (3, 5, 8) if i % g] for i in range(500)]
    weights = {3: [0.1, 1.0, -2.0], 8: [0.0, -500.0, 900.0]}  # group 5 is finished
    rows = spark.createDataFrame([(g, t, *map(float, z)) for g, t, z in zip(member, y.tolist(), x)],
                                 "grp array<bigint>, y double, z0 double, z1 double")
    names, groups, w = _sum_names(3), np.array([3, 8]), np.array([*weights.values()])
    spread = rows.mapInArrow(lambda it: _partial_sums(it, groups, w), f"grp bigint, {', '.join(f'{c} double' for c in names)}")
    joined = _joined_sums(rows.withColumn("grp", F.explode("grp")), spark.createDataFrame([*weights.items()], "grp bigint, w array<double>"), 3)
    assert "SortAggregate" not in joined._jdf.queryExecution().toString()
    for sums in (spread.groupBy("grp").agg(*[F.sum(c).alias(c) for c in names]), joined):
        got = {r.grp: r for r in sums.collect()}
        assert set(got) == {3, 8}
        for g, b in weights.items():
            inside = [g in m for m in member]
            z, t = np.column_stack([np.ones(500), x])[inside], y[inside]
            m = z @ b
            p = 1 / (1 + np.exp(-np.clip(m, -700, 700)))
            h = z.T @ (z * (p * (1 - p))[:, None])
            expected = [(t * m - np.logaddexp(0, m)).sum(), *(z.T @ (t - p)), *h[np.triu_indices(3)]]
            assert np.allclose([got[g][c] for c in names], expected, atol=1e-9)
