"""Jobs over ``sparse_examples`` (LIBSVM-style rows already split into index
and value lists): dense feature arrays, PCA of the 400-wide vectors, an
elastic-net logistic classifier, and a 12-candidate penalised regression
search with refit and held-out scoring."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.columns import keyed_bucket, with_dense_array
from tabfit.operators.features import compressed_vector, fit_pca, project_vectors
from tabfit.operators.models import fit_linear, fit_logistic
from tabfit.operators.tuning import param_grid, search_linear
from tabfit.session import read_parquet_if_present, run_dir, store_path, write_table
from tabfit.sources.tables import read_table

REG_PARAMS = (0.1, 0.01)


def _examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sparse_examples")


def _dense(df: DataFrame) -> DataFrame:
    return with_dense_array(df, "features", "feat_idx", "feat_val", "num_features")


def _width(df: DataFrame) -> int:
    """Declared width shared by the examples (one scalar aggregate)."""
    return int(df.agg(F.max("num_features")).first()[0] or 0)


def vector_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """(example_id, label, label_class, features): dense arrays of the
    declared width, 0.0 where no index is listed."""
    return _dense(_examples(spark, base_dir)).select("example_id", "label", "label_class",
                                                     "features")


def vector_pca(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Projection of every example on the top three principal directions of
    the feature covariance, rows not centred; one row per component."""
    dense = compressed_vector(_dense(_examples(spark, base_dir)), "features", "v").select(
        "example_id", "v").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pca = fit_pca(dense.select("v"), "v", k)
        projected = project_vectors(dense, "v", pca, "p").select("example_id", "p")
        out = run_dir(spark, "vector_pca")
        result = write_table(
            projected.select("example_id", F.posexplode("p").alias("component", "value"))
                     .select("example_id", F.col("component").cast("int"), "value"),
            f"{out}/projections")
    finally:
        dense.unpersist()
    return result


def _term_rows(spark: SparkSession, weights, intercept: float) -> DataFrame:
    rows = [("intercept", float(intercept))] + [(f"f{i}", float(w)) for i, w in enumerate(weights)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def sparse_penalized_classifier(spark: SparkSession, base_dir: str,
                                reg_param: float = 0.3, elastic_net_param: float = 0.8) -> DataFrame:
    """Elastic-net logistic regression on all examples, fitted to
    convergence; one coefficient row per feature position plus the
    intercept. The coefficient table is written as well."""
    dense = _dense(_examples(spark, base_dir)).select(
        F.col("label_class").cast("double").alias("label"), F.col("features").alias("x"))
    data = compressed_vector(dense, "x", "features").drop("x").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_logistic(data, None, reg_param=reg_param, elastic_net_param=elastic_net_param,
                             tol=1e-12, max_iter=2000)
    finally:
        data.unpersist()
    out = run_dir(spark, "sparse_penalized_classifier")
    return write_table(_term_rows(spark, model.coefficients.toArray(), model.intercept),
                       f"{out}/coefficients")


def _search(spark: SparkSession, df: DataFrame, key: str, reg_params):
    """Keyed outer 90/10 and inner 80/20 splits, 12 candidates by RMSE."""
    outer = keyed_bucket(key, "12345")
    inner = keyed_bucket(key, "54321")
    train = df.where(outer < 9000)
    fit_rows = train.where(inner < 8000)
    val_rows = train.where(inner >= 8000)
    grid = param_grid(reg_param=list(reg_params), fit_intercept=[True, False],
                      elastic_net_param=[0.0, 0.5, 1.0])
    cands = search_linear(fit_rows, val_rows, grid, metric="rmse")
    return cands, train, df.where(outer >= 9000)


def candidate_rows(spark: SparkSession, cands) -> DataFrame:
    return spark.createDataFrame(
        [(c.number, float(c.params["reg_param"]), bool(c.params["fit_intercept"]),
          float(c.params["elastic_net_param"]), float(c.metric), c.is_best) for c in cands],
        "candidate int, reg_param double, fit_intercept boolean, elastic_net_param double, "
        "validation_rmse double, is_best boolean")


def _prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    dense = _dense(_examples(spark, base_dir)).select("example_id", "label", "features")
    return compressed_vector(dense.withColumnRenamed("features", "x"), "x", "features").drop("x")


def _candidates_from(df: DataFrame):
    from tabfit.operators.tuning import Candidate
    return [Candidate(number=r.candidate,
                      params={"reg_param": r.reg_param, "fit_intercept": r.fit_intercept,
                              "elastic_net_param": r.elastic_net_param},
                      metric=r.validation_rmse, is_best=r.is_best)
            for r in sorted(df.collect(), key=lambda r: r.candidate)]


def _tuned(spark: SparkSession, base_dir: str):
    """The search result of ``base_dir`` (stored once, then reused, so the
    refit and the reported winner always agree) and the refitted winner."""
    data = _prepared(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    path = store_path(spark, "sparse_search", f"{base_dir}/sparse_examples.parquet")
    stored = read_parquet_if_present(spark, path)
    outer = keyed_bucket("example_id", "12345")
    train, test = data.where(outer < 9000), data.where(outer >= 9000)
    if stored is not None:
        cands = _candidates_from(stored)
    else:
        cands, train, test = _search(spark, data, "example_id", REG_PARAMS)
        try:
            candidate_rows(spark, cands).coalesce(1).write.mode("errorifexists").parquet(path)
        except Exception:
            cands = _candidates_from(spark.read.parquet(path))  # stored meanwhile
    best = next(c for c in cands if c.is_best)
    model = fit_linear(train, None, **best.params)
    return data, cands, model, test


def tuned_sparse_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per candidate with its validation RMSE and the winner marked;
    the winner is refitted on the 90% side and its test predictions written."""
    data, cands, model, test = _tuned(spark, base_dir)
    try:
        out = run_dir(spark, "tuned_sparse_regression")
        model.transform(test).select("example_id", "label", "prediction") \
             .write.parquet(f"{out}/test_predictions")
    finally:
        data.unpersist()
    return candidate_rows(spark, cands)


def sparse_best_model_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the refitted winning candidate: the intercept (0 when
    it fits none) and one row per feature position."""
    data, _, model, _ = _tuned(spark, base_dir)
    data.unpersist()
    return _term_rows(spark, model.coefficients.toArray(), model.intercept)


# ------------------------------------------------------- reference SQL (DuckDB)

# Dense feature list of every example, 0.0 where no index is listed.
DENSE_EXAMPLES_SQL = """
SELECT example_id, label, label_class,
       list_transform(range(1, num_features + 1),
                      lambda i: coalesce(feat_val[list_position(feat_idx, i)], 0.0))::DOUBLE[] AS features
FROM sparse_examples
"""
