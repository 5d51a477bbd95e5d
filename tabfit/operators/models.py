"""Model fitting with Spark MLlib, and results as tables.

* Linear regression (ordinary least squares, ridge, lasso, elastic net)
  through MLlib's normal-equation solver: one distributed aggregate of the
  d x d Gram matrix, then a small solve.
* Logistic regression through MLlib (L-BFGS / OWL-QN over distributed
  gradient aggregates).
* K-means through MLlib (k-means|| initialisation, Lloyd iterations), then
  checked and, if needed, finished with DataFrame Lloyd steps so that every
  row is nearest its own centre and every centre is the mean of its rows.
* Many small logistic models at once (one per group) by Newton's method,
  each step a single grouped aggregate over all groups together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tabfit.functions.columns import sigmoid, squared_distance
from tabfit.operators.features import assemble_vector
from tabfit.session import run_dir, spread, write_table


# ------------------------------------------------------------------ linear

def fit_linear(df: DataFrame, features: Sequence[str] | None = None, label: str = "label",
               reg_param: float = 0.0, elastic_net_param: float = 0.0,
               fit_intercept: bool = True, features_col: str = "features",
               tol: float = 1e-12, max_iter: int = 1000) -> LinearRegressionModel:
    """Least squares with optional elastic-net penalty.

    Minimises (1/2n) sum((y - b - w.x)/sy)^2 + (l/sy)(a sum|w_j s_j|/sy
    + (1-a) sum (w_j s_j/sy)^2 / 2) with population standard deviations,
    which is MLlib's standardised objective. ``features`` are assembled
    into ``features_col`` first when given.
    """
    if features is not None:
        df = assemble_vector(df, features, features_col)
    df = spread(df)
    lr = LinearRegression(featuresCol=features_col, labelCol=label, regParam=reg_param,
                          elasticNetParam=elastic_net_param, fitIntercept=fit_intercept,
                          standardization=True, solver="normal", tol=tol, maxIter=max_iter)
    return lr.fit(df)


def coefficient_rows(spark: SparkSession, names: Sequence[str], weights: Sequence[float],
                     intercept: float | None, section: str | None = None) -> DataFrame:
    """(term, coefficient) rows, or (section, name, value) when ``section``
    is given; the intercept comes first."""
    rows = []
    if intercept is not None:
        rows.append(("intercept", float(intercept)))
    rows += [(n, float(w)) for n, w in zip(names, weights)]
    if section is None:
        return spark.createDataFrame(rows, "term string, coefficient double")
    return spark.createDataFrame([(section, n, v) for n, v in rows],
                                 "section string, name string, value double")


def linear_prediction(weights: Sequence[float], intercept: float,
                      features: Sequence[str]) -> Column:
    """b + w.x as a column expression over the feature columns."""
    out = F.lit(float(intercept))
    for c, w in zip(features, weights):
        out = out + F.col(c).cast("double") * F.lit(float(w))
    return out


# ---------------------------------------------------------------- logistic

def fit_logistic(df: DataFrame, features: Sequence[str] | None = None, label: str = "label",
                 reg_param: float = 0.0, elastic_net_param: float = 0.0,
                 features_col: str = "features", tol: float = 1e-10,
                 max_iter: int = 1000, threshold: float = 0.5) -> LogisticRegressionModel:
    """Binary logistic regression with intercept (MLlib). With reg_param 0
    the result is the maximum-likelihood fit; otherwise the penalty is
    reg_param * (a * L1 + (1 - a) * L2 / 2) on standardised weights."""
    if features is not None:
        df = assemble_vector(df, features, features_col)
    df = spread(df)
    lr = LogisticRegression(featuresCol=features_col, labelCol=label, regParam=reg_param,
                            elasticNetParam=elastic_net_param, standardization=True,
                            family="binomial", tol=tol, maxIter=max_iter, threshold=threshold)
    return lr.fit(df)


def logistic_scores(weights: Sequence[float], intercept: float, features: Sequence[str],
                    threshold: float = 0.5) -> tuple[Column, Column]:
    """(probability, prediction) column expressions for a fitted model.
    A null or NaN feature gives null for both."""
    margin = linear_prediction(weights, intercept, features)
    bad = F.lit(False)
    for c in features:
        bad = bad | F.col(c).isNull() | F.isnan(F.col(c).cast("double"))
    prob = F.when(bad, F.lit(None).cast("double")).otherwise(sigmoid(margin))
    pred = F.when(prob.isNull(), F.lit(None).cast("int")).otherwise(
        F.when(prob > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)))
    return prob, pred


@dataclass
class ClassModel:
    """A multinomial logistic model whose classes are any integers."""
    classes: list[int]          # classes with training rows, ascending
    model: LogisticRegressionModel | None  # None when training has fewer than two classes
    features_col: str = "features"

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """``df`` with the class of highest probability, ties to the lower one;
        null if there was no training row."""
        if self.model is None:
            return df.withColumn(out, F.lit(self.classes[0] if self.classes else None).cast("int"))
        scored = self.model.transform(df)
        names = F.array(*[F.lit(c) for c in self.classes])
        return scored.select(*df.columns, F.element_at(names, F.col(self.model.getPredictionCol()).cast("int") + 1).alias(out))


def fit_classes(df: DataFrame, features_col: str = "features", label: str = "label", reg_param: float = 0.0,
                tol: float = 1e-10, max_iter: int = 1000) -> ClassModel:
    """Multinomial logistic regression with intercepts (MLlib). The classes are
    the integers that ``label`` takes, whatever they are; the driver holds a
    weight vector per class, as the model itself does."""
    classes = sorted(r[0] for r in df.select(F.col(label).cast("int")).distinct().collect())
    if len(classes) < 2:
        return ClassModel(classes, None, features_col)
    number = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label).cast("int")) - 1
    lr = LogisticRegression(featuresCol=features_col, labelCol="_class", predictionCol="_predicted", rawPredictionCol="_raw",
                            probabilityCol="_probability", regParam=reg_param, family="multinomial", tol=tol, maxIter=max_iter)
    return ClassModel(classes, lr.fit(df.select(features_col, number.cast("double").alias("_class"))), features_col)


# ------------------------------------------------------------------ k-means

@dataclass
class KMeansResult:
    centers: np.ndarray        # k x d, numbered as reported
    sizes: np.ndarray          # rows per cluster
    cost: float                # sum of squared distances to own centre
    iterations: int            # extra DataFrame Lloyd steps that were needed


def _values(d: int, arr: str) -> list[Column]:
    return [F.col(arr)[i] for i in range(d)]


def nearest_center(values: Sequence[Column], centers: np.ndarray) -> tuple[Column, Column]:
    """(cluster, squared distance) of the nearest centre, ties to the lower
    number. Centres are literals (k x d), so this is a plain projection."""
    cands = [F.struct(squared_distance(values, c).alias("d"), F.lit(i).alias("c"))
             for i, c in enumerate(centers)]
    best = F.least(*cands) if len(cands) > 1 else cands[0]
    return best["c"].cast("int"), best["d"]


def _lloyd_step(df: DataFrame, arr: str, centers: np.ndarray):
    d = centers.shape[1]
    cluster, dist = nearest_center(_values(d, arr), centers)
    stats = (df.select(cluster.alias("c"), dist.alias("d"), F.col(arr).alias("x"))
               .groupBy("c")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("d").alias("cost"),
                    *[F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(d)])
               .collect())
    k = centers.shape[0]
    sizes = np.zeros(k, dtype=np.int64)
    means = centers.copy()
    cost = 0.0
    for r in stats:
        sizes[r["c"]] = r["n"]
        cost += r["cost"]
        means[r["c"]] = [r[f"m{i}"] for i in range(d)]
    return sizes, means, cost


def fit_kmeans(df: DataFrame, arr: str, k: int, seed: int = 1, max_iter: int = 300,
               order_by: int = 0, max_refine: int = 100) -> KMeansResult:
    """Euclidean k-means on an array<double> column.

    MLlib runs k-means|| and Lloyd's iterations until no centre moves. The
    result is then verified with one aggregate: every cluster non-empty and
    every centre the mean of the rows nearest to it. Should that fail, more
    Lloyd steps run as DataFrame aggregates; an empty cluster restarts with
    the next seed. Clusters are numbered by ascending coordinate
    ``order_by`` of their centre. Only k x d numbers reach the driver.
    Rows whose array is null or holds a null or NaN are left out.
    """
    values = F.col(arr).cast("array<double>")
    usable = values.isNotNull() & ~F.exists(values, lambda v: v.isNull() | F.isnan(v))
    data = spread(df.select(values.alias(arr)).where(usable)).persist()
    try:
        for attempt in range(10):
            km = KMeans(k=k, seed=seed + attempt, maxIter=max_iter, tol=0.0,
                        featuresCol="_v", initMode="k-means||")
            model = km.fit(data.select(array_to_vector(F.col(arr)).alias("_v")))
            centers = np.array([np.asarray(c, dtype=float) for c in model.clusterCenters()])
            if centers.shape[0] < k:
                continue
            steps = 0
            while True:
                sizes, means, cost = _lloyd_step(data, arr, centers)
                if (sizes == 0).any():
                    break
                # Sums in another order differ by about eps * sqrt(rows).
                scale = np.maximum(np.abs(centers).max(), 1.0) * (1e-12 + 1e-15 * sizes.sum() ** 0.5)
                if np.abs(means - centers).max() <= scale:
                    break
                if steps >= max_refine:
                    raise RuntimeError(f"k-means centres still move after {max_refine} more steps")
                centers = means
                steps += 1
            if (sizes == 0).any():
                continue
            order = np.argsort(centers[:, order_by], kind="stable")
            centers, sizes = centers[order], sizes[order]
            return KMeansResult(centers=centers, sizes=sizes, cost=float(cost), iterations=steps)
        raise RuntimeError(f"k-means could not find {k} non-empty clusters")
    finally:
        data.unpersist()


def kmeans_center_rows(spark: SparkSession, result: KMeansResult,
                       names: Sequence[str], name_col: str = "feature") -> DataFrame:
    """(cluster, <name_col>, center, size, cost) rows, one per cluster and feature."""
    rows = []
    for c, center in enumerate(result.centers):
        for name, v in zip(names, center):
            rows.append((c, name, float(v), int(result.sizes[c]), float(result.cost)))
    schema = (f"cluster int, {name_col} {'int' if name_col == 'position' else 'string'}, "
              "center double, size bigint, cost double")
    if name_col == "position":
        rows = [(c, int(n), v, s, cost) for c, n, v, s, cost in rows]
    return spark.createDataFrame(rows, schema)


def assign_clusters(df: DataFrame, arr: str, centers: np.ndarray) -> DataFrame:
    """Add ``cluster`` (nearest centre, ties to the lower number) and
    ``distance_sq``."""
    cluster, dist = nearest_center(_values(centers.shape[1], arr), centers)
    return df.withColumn("cluster", cluster).withColumn("distance_sq", dist)


# ------------------------------------------------- one logistic model per group

# Newton state of a group: weights ``w`` to try, the best weights so far
# (``base``) with their log-likelihood, the size of the last step, and whether
# the likelihood is curved in every direction, as it is at a finite optimum.
_STATE = "grp bigint, w array<double>, base array<double>, fit double, step double, curved boolean"


def _newton_step(pdf_iter, d: int):
    """The next weights of each group: a Newton step from ``w`` if it fits at
    least as well as ``base``, else half the way back to ``base``."""
    for pdf in pdf_iter:
        out = []
        for row in pdf.itertuples(index=False):
            w, base = np.asarray(row.w, dtype=float), np.asarray(row.base, dtype=float)
            if row.now < row.fit - 1e-9 * max(1.0, abs(row.fit)):
                out.append((row.grp, ((w + base) / 2).tolist(), base.tolist(), row.fit,
                            float(np.abs(w - base).max()) / 2, False))
                continue
            h = np.asarray(row.h, dtype=float).reshape(d, d)
            delta = np.linalg.lstsq(h, np.asarray(row.g, dtype=float), rcond=None)[0]
            curved = bool(np.linalg.eigvalsh(h)[0] > 1e-6)
            # Unless the classes can be separated, some row is on the wrong
            # side and costs log 2 alone. Such a group, or a flat likelihood,
            # has no finite optimum: it is finished.
            ended = row.now > -np.log(2) or not curved
            out.append((row.grp, (w + delta).tolist(), w.tolist(), row.now,
                        0.0 if ended else float(np.abs(delta).max()), not ended))
        yield pd.DataFrame(out, columns=["grp", "w", "base", "fit", "step", "curved"])


def _sum_names(d: int) -> list[str]:
    """Log-likelihood, gradient and upper half of the Hessian."""
    return ["now", *[f"g{j}" for j in range(d)], *[f"h{j}_{k}" for j in range(d) for k in range(j, d)]]


def _partial_sums(batches: Iterator[pa.RecordBatch], groups: np.ndarray, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The sums of :func:`_sum_names` over a task's rows (grp, y, features) for
    each of the ascending ``groups`` under its row of ``weights``."""
    d, size = weights.shape[1], len(groups)
    total, seen = np.zeros((len(_sum_names(d)), size)), np.zeros(size, dtype=bool)
    for batch in batches:
        grp, y, *features = batch.columns
        row = np.arange(len(y))
        if pa.types.is_list(grp.type):
            row, grp = np.repeat(row, grp.value_lengths().to_numpy()), grp.flatten()
        grp = grp.to_numpy()
        place = np.minimum(np.searchsorted(groups, grp), size - 1)
        known = groups[place] == grp
        place, row = place[known], row[known]
        y, z = y.to_numpy()[row], [np.ones(len(row)), *[c.to_numpy()[row] for c in features]]
        m = sum(zj * weights[place, j] for j, zj in enumerate(z))
        # exp of a number that is not above 0 can't overflow
        small = np.exp(-np.abs(m))
        p = np.where(m >= 0, 1.0, small) / (1 + small)
        r, v = y - p, p * (1 - p)
        terms = chain([y * m - np.maximum(m, 0) - np.log1p(small)], (r * zj for zj in z),
                      (vz * zk for j in range(d) for vz in [v * z[j]] for zk in z[j:]))
        for i, term in enumerate(terms):
            total[i] += np.bincount(place, term, size)
        seen[place] = True
    yield pa.RecordBatch.from_arrays([pa.array(groups[seen]), *[pa.array(c[seen]) for c in total]], ["grp", *_sum_names(d)])


SALTS = 32


def _joined_sums(data: DataFrame, weights: DataFrame, d: int) -> DataFrame:
    """The sums of :func:`_sum_names` for each group, for any number of groups.
    Salted keys keep a hot group out of one task. Only numbers are summed: an
    array among them would have all rows sorted by group."""
    term = [F.lit(1.0)] + [F.col(f"z{i}") for i in range(d - 1)]
    salts = F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint"))
    joined = data.withColumn("salt", F.pmod(F.xxhash64("y", *term[1:]), F.lit(SALTS))).join(
        weights.withColumn("salt", F.explode(salts)), ["grp", "salt"])
    margin = sum((F.col("w")[j] * term[j] for j in range(1, d)), F.col("w")[0])
    scored = joined.select("grp", "y", *term[1:], margin.alias("margin"), sigmoid(margin).alias("p"))
    r = F.col("y") - F.col("p")
    v = F.col("p") * (F.lit(1.0) - F.col("p"))
    # log-likelihood: y m - log(1 + exp(m)), written so that exp can't overflow
    m = F.col("margin")
    now = F.col("y") * m - F.greatest(m, F.lit(0.0)) - F.log1p(F.exp(-F.abs(m)))
    terms = [now, *[r * t for t in term], *[v * term[j] * term[k] for j in range(d) for k in range(j, d)]]
    return scored.groupBy("grp").agg(*[F.sum(t).alias(name) for t, name in zip(terms, _sum_names(d))])


def fit_logistic_by_group(df: DataFrame, group: str, features: Sequence[str],
                          label: str = "label", max_iter: int = 50, tol: float = 1e-6,
                          broadcast_groups: int = 100_000) -> DataFrame:
    """Unpenalised logistic regression with intercept for every group at once.

    Features are standardised with global statistics, then each Newton step
    is one pass: every task sums gradient and Hessian of its rows per group
    under the current weights (a group with a third of all rows costs no more
    than spreading them), and each group's (d+1) x (d+1) system is solved on
    the executors. Up to ``broadcast_groups`` groups, the tasks get all weights;
    beyond, rows and weights are joined. A step that lowers the
    likelihood is halved, and finished groups leave the passes. Groups whose
    classes can be separated have no finite optimum: the likelihood flattens
    out or the steps never end, and they get null coefficients.

    ``group`` may be a column of arrays: the row then counts in each of these
    groups, as in overlapping windows of time, and is stored only once.

    Returns (grp, term_index, coefficient, converged) with term 0 the
    intercept and term j the j-th feature, in original units. Each step's
    weights are written under a fresh run folder (see tabfit.session).
    """
    spark = df.sparkSession
    steps_dir = run_dir(spark, "group_newton")
    d = len(features) + 1
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)],
                   *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(features)]).first()
    means = [float(stats[f"m{i}"] or 0.0) for i in range(len(features))]
    stds = [float(stats[f"s{i}"] or 0.0) or 1.0 for i in range(len(features))]
    z = [(F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, m, s in zip(features, means, stds)]
    several = isinstance(df.schema[group].dataType, ArrayType)
    rows = (spread(df).select(F.col(group).cast("array<bigint>" if several else "bigint").alias("grp"),
                      F.col(label).cast("double").alias("y"),
                      *[c.alias(f"z{i}") for i, c in enumerate(z)])
              .dropna().persist())
    data = rows.withColumn("grp", F.explode("grp")) if several else rows
    # Start from each group's base rate: intercept logit(mean y), weights 0.
    rate = F.least(F.greatest(F.avg("y"), F.lit(1e-6)), F.lit(1 - 1e-6))
    start = F.log(rate / (F.lit(1.0) - rate))
    weights = write_table(
        data.groupBy("grp").agg(start.alias("b0"))
            .select("grp", F.concat(F.array("b0"), F.array_repeat(F.lit(0.0), d - 1)).alias("w"))
            .select("grp", "w", F.col("w").alias("base"), F.lit(float("-inf")).alias("fit"),
                    F.lit(float("inf")).alias("step"), F.lit(False).alias("curved")),
        f"{steps_dir}/step=0")
    # One small row per group. Below the bound every task gets them, so no
    # step shuffles the data; above it they are joined by key.
    n_groups = weights.count()
    small = n_groups <= broadcast_groups
    try:
        for step in range(1, max_iter + 1):
            moving = weights.where(F.col("step") >= tol)
            if small:
                tried = moving.select("grp", "w").toPandas().sort_values("grp")
                if tried.empty:
                    break
                groups, w = tried["grp"].to_numpy(), np.stack(tried["w"].to_numpy())
                parts = rows.mapInArrow(lambda it, groups=groups, w=w: _partial_sums(it, groups, w),
                                        f"grp bigint, {', '.join(f'{c} double' for c in _sum_names(d))}")
                sums = parts.groupBy("grp").agg(*[F.sum(c).alias(c) for c in _sum_names(d)])
            else:
                sums = _joined_sums(data, moving.select("grp", "w"), d)
            h_full = [F.col(f"h{min(j, k)}_{max(j, k)}") for j in range(d) for k in range(d)]
            packed = sums.join(F.broadcast(moving) if small else moving, "grp").select(
                "grp", "w", "base", "fit", "now",
                F.array(*[F.col(f"g{j}") for j in range(d)]).alias("g"), F.array(*h_full).alias("h"))
            stepped = packed.mapInPandas(lambda it: _newton_step(it, d),
                                         _STATE).union(weights.where(F.col("step") < tol))
            # Each step's weights are written and read back: one job, and
            # the next step starts from stored rows, not a growing lineage.
            # Few files, but groups are summed by as many tasks as they need.
            weights = write_table(stepped.hint("rebalance"), f"{steps_dir}/step={step}")
            biggest = weights.agg(F.max("step")).first()[0]
            if biggest is None or biggest < tol:
                break
        # Back to original units: w_j / s_j, intercept b - sum w_j m_j / s_j.
        orig = [F.col("w")[0] - sum((F.col("w")[j + 1] * F.lit(m / s)
                                     for j, (m, s) in enumerate(zip(means, stds))), F.lit(0.0))]
        orig += [F.col("w")[j + 1] / F.lit(s) for j, s in enumerate(stds)]
        ok = F.col("curved") & (F.col("step") < F.lit(tol))
        out = weights.select(
            "grp",
            F.posexplode(F.array(*orig)).alias("term_index", "coefficient"),
            ok.alias("converged"),
        )
        return out.withColumn(
            "coefficient",
            F.when(F.col("converged"), F.col("coefficient")).otherwise(F.lit(None).cast("double")),
        ).select(F.col("grp"), F.col("term_index").cast("int"), "coefficient", "converged")
    finally:
        rows.unpersist()
