"""Wholesale customer segmentation over ``wholesale_spend``: k-means on raw,
scaled and L1-normalised spend, a sweep over k, assignment of every
customer to the fitted centres, and a channel/region profile of segments.

The raw-spend centres are stored once per input folder, so the assignment
and profile jobs use exactly the segments that were reported."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabfit.operators.features import assemble_array, l1_normalize_array
from tabfit.operators.models import (KMeansResult, assign_clusters, fit_kmeans,
                                     kmeans_center_rows, nearest_center)
from tabfit.session import read_parquet_if_present, run_dir, store_path, write_table
from tabfit.sources.tables import read_table

SPEND = ["fresh", "milk", "grocery", "frozen", "detergents_paper", "delicassen"]
K = 3


def _spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wholesale_spend")


def _raw(df: DataFrame) -> DataFrame:
    return df.select("customer_id", "channel", "region", assemble_array(SPEND).alias("x"))


def scaled_by_std(df: DataFrame, columns, out: str = "x") -> DataFrame:
    """Add ``out``: each column divided by its sample standard deviation
    (n-1), not centred; a constant column becomes 0. One aggregate pass."""
    stds = df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in columns]).first()
    parts = []
    for c in columns:
        s = stds[c]
        parts.append(F.lit(0.0) if not s else F.col(c).cast("double") / F.lit(float(s)))
    return df.withColumn(out, F.array(*parts))


# ------------------------------------------------------------ raw segments

def _save_centers(spark: SparkSession, path: str, res: KMeansResult) -> None:
    rows = [(i, [float(v) for v in c], int(res.sizes[i]), float(res.cost))
            for i, c in enumerate(res.centers)]
    spark.createDataFrame(rows, "cluster int, center array<double>, size bigint, cost double") \
         .coalesce(1).write.mode("errorifexists").parquet(path)


def _load_centers(df: DataFrame) -> KMeansResult:
    rows = sorted(df.collect(), key=lambda r: r["cluster"])
    return KMeansResult(centers=np.array([r["center"] for r in rows], dtype=float),
                        sizes=np.array([r["size"] for r in rows]), cost=float(rows[0]["cost"]),
                        iterations=0)


def raw_segments(spark: SparkSession, base_dir: str, refit: bool = False) -> KMeansResult:
    """k = 3 raw-spend segments of ``base_dir``; fitted once and stored."""
    path = store_path(spark, "wholesale_segments", f"{base_dir}/wholesale_spend.parquet")
    stored = None if refit else read_parquet_if_present(spark, path)
    if stored is not None:
        return _load_centers(stored)
    res = fit_kmeans(_raw(_spend(spark, base_dir)), "x", K, seed=1, order_by=0)
    try:
        _save_centers(spark, path, res)
    except Exception:
        stored = read_parquet_if_present(spark, path)  # another job stored it first
        if stored is not None:
            return _load_centers(stored)
        raise
    return res


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three segments on unscaled spend: centre, size and cost per (cluster,
    feature). Each customer's cluster is written with customer_id."""
    out = run_dir(spark, "customer_segments")
    res = raw_segments(spark, base_dir)
    assigned = assign_clusters(_raw(_spend(spark, base_dir)), "x", res.centers)
    assigned.select("customer_id", "cluster").write.parquet(f"{out}/assignments")
    return kmeans_center_rows(spark, res, SPEND)


def segment_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """(customer_id, cluster, distance_sq) under the stored segment centres."""
    res = raw_segments(spark, base_dir)
    return assign_clusters(_raw(_spend(spark, base_dir)), "x", res.centers).select(
        "customer_id", "cluster", "distance_sq")


# Centres of an earlier segmentation, in the order of SPEND.
STORED_CENTERS = [[8000, 18511, 27574, 1997, 12407, 2252], [8253, 3825, 5280, 2573, 1773, 1137],
                  [35941, 6044, 6289, 6714, 1040, 3049]]


def kmeans_cost_check(spark: SparkSession, base_dir: str, centers: Sequence[Sequence[float]] = STORED_CENTERS) -> DataFrame:
    """How well stored segment centres fit the current customers: rows nearest
    to each centre and their summed squared distance, with the total. The
    centres stay as they are, so parts of the table add up."""
    centers = np.array(centers, dtype=float)
    cluster, cost = nearest_center([F.col(c).cast("double") for c in SPEND], centers)
    found = _spend(spark, base_dir).select(cluster.alias("cluster"), cost.alias("cost")).groupBy("cluster").agg(
        F.count("*").alias("size"), F.sum("cost").alias("cost"))
    every = spark.range(len(centers)).select(F.col("id").cast("int").alias("cluster"))
    rows = every.join(found, "cluster", "left").fillna(0, ["size", "cost"])
    # One row per centre.
    return rows.withColumn("total_cost", F.sum("cost").over(Window.partitionBy()))


def segment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel and region make-up of each segment: rows per (cluster,
    channel, region) and their share of the cluster."""
    res = raw_segments(spark, base_dir)
    assigned = assign_clusters(_raw(_spend(spark, base_dir)), "x", res.centers)
    cells = assigned.groupBy("cluster", "channel", "region").agg(F.count(F.lit(1)).alias("n"))
    size = F.sum("n").over(Window.partitionBy("cluster"))
    return cells.withColumn("share", F.col("n") / size).select(
        "cluster", "channel", "region", "n", "share")


def segment_k_sweep(spark: SparkSession, base_dir: str, ks=range(2, 11),
                    parallelism: int = 9) -> DataFrame:
    """Cost and smallest cluster of a valid k-means result for each k. The
    fits are small and independent, so they run as concurrent Spark jobs."""
    data = _raw(_spend(spark, base_dir)).select("x").persist()
    try:
        def run(k):
            res = fit_kmeans(data, "x", k, seed=1)
            return (int(k), float(res.cost), int(res.sizes.min()))
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            rows = list(pool.map(run, list(ks)))
    finally:
        data.unpersist()
    return spark.createDataFrame(rows, "k int, cost double, smallest_cluster bigint")


# ---------------------------------------------------- scaled and mix segments

def scaled_customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three segments after dividing each spend column by its sample std."""
    df = scaled_by_std(_spend(spark, base_dir), SPEND)
    res = fit_kmeans(df, "x", K, seed=1, order_by=0)
    return kmeans_center_rows(spark, res, SPEND)


def spend_mix_l1(spark: SparkSession, base_dir: str) -> DataFrame:
    """(customer_id, shares): spend as shares of the row's total spend."""
    return _spend(spark, base_dir).select(
        "customer_id", l1_normalize_array(assemble_array(SPEND)).alias("shares"))


def spend_mix_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three segments on L1-normalised spend shares."""
    df = _spend(spark, base_dir).select(l1_normalize_array(assemble_array(SPEND)).alias("x"))
    res = fit_kmeans(df, "x", K, seed=1, order_by=0)
    return kmeans_center_rows(spark, res, SPEND)



# ------------------------------------------------------- reference SQL (DuckDB)

# Each customer's spend as shares of the row's total spend.
SPEND_SHARES_SQL = """
SELECT customer_id,
       CASE WHEN s = 0 THEN [fresh, milk, grocery, frozen, detergents_paper, delicassen]::DOUBLE[]
            ELSE [fresh / s, milk / s, grocery / s, frozen / s, detergents_paper / s,
                  delicassen / s]::DOUBLE[] END AS shares
FROM (SELECT *, (abs(fresh) + abs(milk) + abs(grocery) + abs(frozen) + abs(detergents_paper)
                 + abs(delicassen))::DOUBLE AS s FROM wholesale_spend)
"""
