"""Evaluation aggregates: residuals, regression metrics, confusion counts
and k-means cost. Each is one aggregate with partial (map-side) combining,
so its cost grows with the rows but its shuffle stays a few numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def residuals(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Add ``residual`` = label - prediction; every other column is kept."""
    return df.withColumn("residual", F.col(label) - F.col(prediction))


def regression_metrics(df: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> dict[str, float]:
    """n, SSE/n (mse), its root (rmse) and R2 = 1 - SSE/SST around the mean
    label, from one aggregate. R2 is NaN when the label is constant."""
    err = F.col(label) - F.col(prediction)
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"),
               F.var_pop(F.col(label)).alias("vp")).first()
    n = int(r["n"] or 0)
    if n == 0:
        return {"n_rows": 0.0, "mse": float("nan"), "rmse": float("nan"), "r2": float("nan")}
    sse = float(r["sse"])
    sst = float(r["vp"]) * n
    mse = sse / n
    r2 = 1.0 - sse / sst if sst > 0 else float("nan")
    return {"n_rows": float(n), "mse": mse, "rmse": mse ** 0.5, "r2": r2}


def metric_rows(spark: SparkSession, metrics: dict[str, float],
                names: Sequence[str], section: str = "metric") -> DataFrame:
    return spark.createDataFrame([(section, n, float(metrics[n])) for n in names],
                                 "section string, name string, value double")


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     classes: Sequence[int] = (0, 1)) -> DataFrame:
    """(label, prediction, n) for every pair of classes, zero cells included,
    in ascending class order. The classes are ``classes`` and all others that
    occur. One grouped aggregate counts; only its |classes|^2 cells reach the
    driver. Rows without a label or a prediction are left out."""
    found = (df.select(F.col(label).cast("int").alias("label"), F.col(prediction).cast("int").alias("prediction"))
               .dropna().groupBy("label", "prediction").count().collect())
    counts = {(r["label"], r["prediction"]): r["count"] for r in found}
    every = sorted({*classes, *(c for pair in counts for c in pair)})
    return df.sparkSession.createDataFrame(
        [(a, b, counts.get((a, b), 0)) for a in every for b in every],
        "label int, prediction int, n bigint").coalesce(1)
