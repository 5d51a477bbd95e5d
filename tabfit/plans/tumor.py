"""Tumour measurement jobs over ``tumor_measurements``: scaling statistics,
principal components of the standard-deviation-scaled measurements
(projections, loadings, explained variance), an L1-normalised side output,
and two-cluster k-means on the leading components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.operators.features import (PCAResult, assemble_array, fit_pca, l1_normalize_array,
                                       project, scaler_statistics as scaler_statistics_op,
                                       to_vector)
from tabfit.operators.models import assign_clusters, fit_kmeans
from tabfit.plans.wholesale import scaled_by_std
from tabfit.session import run_dir, write_table
from tabfit.sources.tables import TUMOR_FEATURES, read_table

K_COMPONENTS = 4


def _tumors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tumor_measurements")


def scaler_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """(position, feature, mean, std) of the thirty measurements."""
    return scaler_statistics_op(_tumors(spark, base_dir), TUMOR_FEATURES)


def _scaled(spark: SparkSession, base_dir: str) -> DataFrame:
    return scaled_by_std(_tumors(spark, base_dir), TUMOR_FEATURES, "x")


def _pca(scaled: DataFrame, k: int) -> PCAResult:
    return fit_pca(scaled.select(to_vector("x").alias("v")), "v", k)


def _long(df: DataFrame, id_col: str, arr: str) -> DataFrame:
    return df.select(id_col, F.posexplode(arr).alias("component", "value")).select(
        id_col, F.col("component").cast("int"), "value")


def scaled_pca(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled measurements projected on the four leading components, one row
    per (sample_id, component). The L1-normalised unscaled vectors are
    written beside it as a separate branch."""
    out = run_dir(spark, "scaled_pca")
    raw = _tumors(spark, base_dir)
    raw.select("sample_id", l1_normalize_array(assemble_array(TUMOR_FEATURES)).alias("normalized")) \
       .write.parquet(f"{out}/l1_normalized")
    scaled = scaled_by_std(raw, TUMOR_FEATURES, "x")
    pca = _pca(scaled, K_COMPONENTS)
    return _long(scaled.select("sample_id", project("x", pca.loadings).alias("p")), "sample_id", "p")


def pca_loadings(spark: SparkSession, base_dir: str) -> DataFrame:
    """(component, feature, loading) of the four leading components."""
    pca = _pca(_scaled(spark, base_dir), K_COMPONENTS)
    rows = [(j, f, float(pca.loadings[i, j]))
            for j in range(pca.loadings.shape[1]) for i, f in enumerate(TUMOR_FEATURES)]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


def pca_explained_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eigenvalue, share and cumulative share of every component."""
    pca = _pca(_scaled(spark, base_dir), len(TUMOR_FEATURES))
    total = float(pca.eigenvalues.sum())
    rows, cum = [], 0.0
    for j, ev in enumerate(pca.eigenvalues):
        share = float(ev) / total if total > 0 else 0.0
        cum += share
        rows.append((j, float(ev), share, cum))
    return spark.createDataFrame(rows, "component int, eigenvalue double, share double, "
                                       "cumulative_share double")


def tumor_pca_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two k-means clusters on the four leading projections; cluster 0 has
    the smaller first-component centre."""
    scaled = _scaled(spark, base_dir)
    pca = _pca(scaled, K_COMPONENTS)
    projected = scaled.select("sample_id", project("x", pca.loadings).alias("p")).persist()
    try:
        res = fit_kmeans(projected, "p", 2, seed=1, order_by=0)
        return write_table(
            assign_clusters(projected, "p", res.centers).select("sample_id", "cluster", "distance_sq"),
            f"{run_dir(spark, 'tumor_pca_clusters')}/assignments")
    finally:
        projected.unpersist()


# ------------------------------------------------------- reference SQL (DuckDB)

# Mean and sample standard deviation of each measurement column.
MEASUREMENT_STATISTICS_SQL = "\nUNION ALL\n".join(
    f"SELECT {i}::INTEGER AS position, '{c}' AS feature, avg({c}) AS mean, "
    f"stddev_samp({c}) AS std FROM tumor_measurements"
    for i, c in enumerate(TUMOR_FEATURES))
