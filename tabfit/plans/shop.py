"""Online-shop jobs over ``shop_customers`` (profile snapshots): the
current-state table built by an idempotent keyed upsert, and a
least-squares model of yearly spend on each customer's newest snapshot."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.columns import complete_rows
from tabfit.operators.evaluate import metric_rows, regression_metrics
from tabfit.operators.features import assemble_vector
from tabfit.operators.models import coefficient_rows, fit_linear
from tabfit.operators.prepare import feature_leakage, newest_snapshot, refuse_leaks, select_label
from tabfit.operators.upsert import merge_newest
from tabfit.plans import housing
from tabfit.session import run_dir, write_table
from tabfit.sources.tables import read_table

LABEL = "yearly_amount_spent"
FEATURES = ["avg_session_length", "time_on_app", "time_on_website", "length_of_membership"]


def _snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shop_customers")


def customer_snapshot_upsert(spark: SparkSession, base_dir: str,
                             target: str | None = None) -> DataFrame:
    """Merge the snapshots into the current-state table keyed by customer_id
    (a new table under the run folder unless ``target`` names an existing
    one). Merging the same snapshots again changes nothing."""
    target = target or f"{run_dir(spark, 'customer_snapshot_upsert')}/customers"
    return merge_newest(spark, target, _snapshots(spark, base_dir), "customer_id", "updated_at")


def spend_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares yearly spend on four usage features over each
    customer's newest snapshot; coefficient and metric rows. Per-customer
    predictions and the summary are written as tables."""
    out = run_dir(spark, "spend_regression")
    current = newest_snapshot(_snapshots(spark, base_dir))
    cols = FEATURES + [LABEL]
    rows = select_label(current.where(complete_rows(cols, cols)), LABEL, FEATURES, keep=["customer_id"])
    data = assemble_vector(rows, FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        refuse_leaks(data, "label", FEATURES)
        model = fit_linear(data)
        scored = model.transform(data).select(
            "customer_id", "label", "prediction",
            (F.col("label") - F.col("prediction")).alias("residual"))
        predictions = write_table(scored, f"{out}/predictions")
    finally:
        data.unpersist()
    metrics = regression_metrics(predictions)
    summary = coefficient_rows(spark, FEATURES, model.coefficients.toArray(), model.intercept,
                               section="coefficient").unionByName(
        metric_rows(spark, metrics, ["r2", "mse", "rmse", "n_rows"]))
    return write_table(summary, f"{out}/summary")


def feature_leakage_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Screen every numeric column that the spend and the price regression could
    use, the targets included, for those that give the target away. Rows
    (model, feature, n, correlation, leaks); the regressions refuse such a
    feature."""
    spend = feature_leakage(newest_snapshot(_snapshots(spark, base_dir)), LABEL, FEATURES + [LABEL])
    price = feature_leakage(read_table(spark, base_dir, "housing_areas"), housing.LABEL, housing.MEASURED)
    return spend.select(F.lit("spend").alias("model"), "*").union(price.select(F.lit("price").alias("model"), "*"))


# ------------------------------------------------------- reference SQL (DuckDB)

# Each customer's newest snapshot, all columns unchanged.
NEWEST_SNAPSHOTS_SQL = """
SELECT customer_id, email, address, avatar, avg_session_length, time_on_app, time_on_website,
       length_of_membership, yearly_amount_spent, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
      FROM shop_customers)
WHERE rn = 1
"""
