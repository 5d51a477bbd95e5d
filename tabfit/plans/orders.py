"""Model jobs over the order tables (``lineitem``, ``orders``, ``customer``,
``part``) and over ``events`` and ``embeddings``.

Raw order lines carry almost no signal, so the jobs first aggregate them
into per-order and per-customer frames. Aggregations are placed before
joins wherever the result allows it: a join then matches one row per
order or customer instead of one row per line.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.columns import complete_rows, keyed_bucket, ntz_epoch_seconds, ntz_hour
from tabfit.operators.evaluate import confusion_counts, metric_rows, regression_metrics
from tabfit.operators.features import (assemble_array, assemble_vector, fit_categories,
                                       fit_pca, one_hot_columns, project, to_vector)
from tabfit.operators.models import (coefficient_rows, fit_kmeans, fit_linear, fit_logistic,
                                     kmeans_center_rows)
from tabfit.operators.prepare import drop_nulls
from tabfit.plans.sparse import candidate_rows, _search
from tabfit.plans.wholesale import scaled_by_std
from tabfit.session import run_dir, write_table
from tabfit.sources.tables import read_table

ORDER_FEATURES = ["n_lines", "total_qty", "max_qty", "avg_discount", "avg_tax"]
CUSTOMER_FEATURES = ["n_orders", "n_open", "tenure_years", "c_acctbal"]
PART_TYPES = ["ECONOMY", "LARGE", "MEDIUM", "PROMO", "SMALL", "STANDARD"]
SEGMENT_FEATURES = [f"q_{t.lower()}" for t in PART_TYPES]


def _exact_sum(c: str):
    """Sum of money values in exact cents, returned as a double; NaN if any
    value is, as an amount that isn't a number can't be left out of a sum."""
    total = F.sum(F.when(~F.isnan(c), F.col(c)).cast("decimal(18,2)")).cast("double")
    return F.when(F.count_if(F.isnan(c)) > 0, F.lit(float("nan"))).otherwise(total)


# ------------------------------------------------------------------ frames

def order_frame(lineitem: DataFrame) -> DataFrame:
    """One row per order over all its lines: id, label (revenue in exact
    cents), n_lines, total_qty, max_qty, avg_discount, avg_tax."""
    return lineitem.groupBy(F.col("l_orderkey").alias("id")).agg(
        _exact_sum("l_extendedprice").alias("label"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("l_quantity").alias("total_qty"),
        F.max("l_quantity").alias("max_qty"),
        F.avg("l_discount").alias("avg_discount"),
        F.avg("l_tax").alias("avg_tax"),
    )


def customer_frame(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per customer with at least one order: id, label (total order
    value in exact cents), n_orders, n_open, tenure_years, c_acctbal.

    Orders are aggregated per customer before the join, so the join sees
    one row per customer on each side."""
    per_customer = orders.groupBy("o_custkey").agg(
        _exact_sum("o_totalprice").alias("label"),
        F.count(F.lit(1)).alias("n_orders"),
        F.count(F.when(F.col("o_orderstatus") == "O", 1)).alias("n_open"),
        (F.max(F.year("o_orderdate")) - F.min(F.year("o_orderdate"))).alias("tenure_years"),
    )
    return customer.select("c_custkey", "c_acctbal").join(
        per_customer, F.col("c_custkey") == F.col("o_custkey")
    ).select(F.col("c_custkey").alias("id"), "label", "n_orders", "n_open", "tenure_years",
             "c_acctbal")


def mixed_frame(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Per-order frame with planted gaps for the large-order classifier:
    label = revenue > 200000; priority is null when the key is divisible by
    97, total_qty when it is divisible by 5."""
    f = order_frame(lineitem)
    o = orders.select("o_orderkey", "o_orderstatus", "o_orderpriority")
    return f.join(o, F.col("id") == F.col("o_orderkey")).select(
        "id",
        F.when(F.col("label") > 200000, 1).otherwise(0).alias("label"),
        "o_orderstatus",
        F.when(F.col("id") % 97 != 0, F.col("o_orderpriority")).alias("priority"),
        F.when(F.col("id") % 5 != 0, F.col("total_qty")).alias("total_qty"),
        "n_lines", "avg_discount",
    )


def event_frame(events: DataFrame) -> DataFrame:
    """Events with a planted label: 1 when 10 * hour + value + 15 * (id mod 7)
    exceeds 200; the hour is that of the zone-less time as written."""
    hour = ntz_hour("ts")
    return events.select(
        F.col("event_id").alias("id"), "ts", "value", hour.alias("hour_of_day"),
        F.when(F.lit(10) * hour + F.col("value") + F.lit(15) * (F.col("event_id") % 7) > 200, 1)
         .otherwise(0).alias("label"),
    )


def spend_frame(lineitem: DataFrame, orders: DataFrame, part: DataFrame) -> DataFrame:
    """Quantity bought per part type by each customer (o_custkey).

    Lines are joined to their part's type and summed per order first, so
    the join with orders matches one row per order, not per line."""
    typed = lineitem.select("l_orderkey", "l_partkey", "l_quantity").join(
        part.select("p_partkey", "p_type"), F.col("l_partkey") == F.col("p_partkey"))
    per_order = typed.groupBy("l_orderkey").agg(*[
        F.sum(F.when(F.col("p_type") == t, F.col("l_quantity")).otherwise(F.lit(0.0))).alias(name)
        for t, name in zip(PART_TYPES, SEGMENT_FEATURES)
    ])
    joined = per_order.join(orders.select("o_orderkey", "o_custkey"),
                            F.col("l_orderkey") == F.col("o_orderkey"))
    return joined.groupBy(F.col("o_custkey").alias("id")).agg(
        *[F.sum(c).alias(c) for c in SEGMENT_FEATURES])


def blob_frame(embeddings: DataFrame) -> DataFrame:
    """Three planted groups g = vec_id mod 3, 10 apart in x."""
    g = F.col("vec_id") % 3
    return embeddings.select(
        F.col("vec_id").alias("id"), g.alias("g"),
        (F.col("embedding")[0].cast("double") + F.lit(10) * g).alias("x"),
        F.col("embedding")[1].cast("double").alias("y"))


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# ----------------------------------------------------------- regressions

def ols_summary(spark: SparkSession, frame: DataFrame, features) -> DataFrame:
    """Least squares with intercept of label on ``features``: coefficient
    rows and training r2, mse, rmse and n_rows. Rows with a null or NaN
    label or feature cannot be fitted and are left out."""
    cols = ["label", *features]
    frame = frame.select(*cols).where(complete_rows(cols, cols))
    data = assemble_vector(frame, features).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_linear(data)
        metrics = regression_metrics(model.transform(data))
    finally:
        data.unpersist()
    return coefficient_rows(spark, features, model.coefficients.toArray(), model.intercept,
                            section="coefficient").unionByName(
        metric_rows(spark, metrics, ["r2", "mse", "rmse", "n_rows"]))


def order_revenue_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order revenue on line count, quantities, discount and tax."""
    return ols_summary(spark, order_frame(_t(spark, base_dir, "lineitem")), ORDER_FEATURES)


def customer_spend_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer order value on order counts, tenure and account balance."""
    frame = customer_frame(_t(spark, base_dir, "customer"), _t(spark, base_dir, "orders"))
    return ols_summary(spark, frame, CUSTOMER_FEATURES)


def order_tuned_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """12 penalised revenue regressions chosen by validation RMSE, with
    penalties on the label's scale (10000 and 0.1)."""
    cols = ["label", *ORDER_FEATURES]
    frame = order_frame(_t(spark, base_dir, "lineitem")).where(complete_rows(cols, cols))
    data = assemble_vector(frame, ORDER_FEATURES).select("id", "label", "features").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        cands, _, _ = _search(spark, data, "id", (10000.0, 0.1))
    finally:
        data.unpersist()
    return candidate_rows(spark, cands)


# ------------------------------------------------------------ classifiers

def _logistic_confusion(train: DataFrame, test: DataFrame, features) -> DataFrame:
    model = fit_logistic(train.withColumn("label", F.col("label").cast("double")), features)
    scored = model.transform(assemble_vector(test, features))
    return confusion_counts(scored)


def _collected(df: DataFrame) -> DataFrame:
    """A tiny result (a few rows) as a local table, so the caller's frames
    can be released without invalidating it."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def order_priority_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Large-order classifier from status, priority, quantity, line count and
    discount; categories and weights learned on the keyed 70% side."""
    frame = drop_nulls(mixed_frame(_t(spark, base_dir, "lineitem"), _t(spark, base_dir, "orders")))
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        b = keyed_bucket("id", "12345")
        train, test = frame.where(b < 7000), frame.where(b >= 7000)
        cats = fit_categories(train, ["o_orderstatus", "priority"])
        train_enc, names = one_hot_columns(train, cats)
        test_enc, _ = one_hot_columns(test, cats)
        features = (names["o_orderstatus"] + names["priority"]
                    + ["total_qty", "n_lines", "avg_discount"])
        return _collected(_logistic_confusion(train_enc, test_enc, features))
    finally:
        frame.unpersist()


def event_label_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planted event label from value and hour of day, keyed 70/30 split."""
    frame = drop_nulls(event_frame(_t(spark, base_dir, "events")),
                       ["id", "value", "hour_of_day", "label"])
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        b = keyed_bucket("id", "12345")
        return _collected(_logistic_confusion(frame.where(b < 7000), frame.where(b >= 7000),
                                              ["value", "hour_of_day"]))
    finally:
        frame.unpersist()


def event_time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour of day and epoch seconds of zone-less event times read as UTC;
    no session time zone is involved."""
    return _t(spark, base_dir, "events").select(
        "event_id", ntz_hour("ts").alias("hour_of_day"),
        ntz_epoch_seconds("ts").alias("epoch_seconds"))


# -------------------------------------------------------- clusters and PCA

def part_type_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three customer segments by quantity bought per part type."""
    frame = spend_frame(_t(spark, base_dir, "lineitem"), _t(spark, base_dir, "orders"),
                        _t(spark, base_dir, "part"))
    res = fit_kmeans(frame.select(assemble_array(SEGMENT_FEATURES).alias("x")), "x", 3,
                     seed=1, order_by=0)
    return kmeans_center_rows(spark, res, SEGMENT_FEATURES)


def blob_clustering(spark: SparkSession, base_dir: str) -> DataFrame:
    """k-means with k = 3 on the planted two-dimensional groups."""
    frame = blob_frame(_t(spark, base_dir, "embeddings")).where(complete_rows(["x", "y"], ["x", "y"]))
    res = fit_kmeans(frame.select(F.array("x", "y").alias("p")), "p", 3, seed=1, order_by=0)
    rows = [(i, float(c[0]), float(c[1]), int(res.sizes[i]), float(res.cost))
            for i, c in enumerate(res.centers)]
    return spark.createDataFrame(rows, "cluster int, center_x double, center_y double, "
                                       "size bigint, cost double")


def order_feature_pca(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Per-order features scaled by their sample std and projected on the
    two leading principal components, rows not centred; written as a table."""
    frame = order_frame(_t(spark, base_dir, "lineitem")) \
        .where(complete_rows(ORDER_FEATURES, ORDER_FEATURES))
    scaled = scaled_by_std(frame, ORDER_FEATURES, "x") \
        .select("id", "x").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pca = fit_pca(scaled.select(to_vector("x").alias("v")), "v", k)
        projected = (scaled.select("id", F.posexplode(project("x", pca.loadings))
                                           .alias("component", "value"))
                           .select("id", F.col("component").cast("int"), "value"))
        return write_table(projected, f"{run_dir(spark, 'order_feature_pca')}/projections")
    finally:
        scaled.unpersist()


# ------------------------------------------------------- reference SQL (DuckDB)

# Hour and whole epoch seconds of zone-less event times read as UTC.
EVENT_TIME_FEATURES_SQL = """
SELECT event_id, hour(ts)::INTEGER AS hour_of_day,
       floor(epoch_us(ts) / 1000000.0)::BIGINT AS epoch_seconds
FROM events
"""

# The planted groups of the embedding points with both coordinates: their
# means, sizes and the total squared deviation.
PLANTED_GROUPS_SQL = """
WITH p AS (
  SELECT vec_id % 3 AS g, embedding[1]::DOUBLE + 10 * (vec_id % 3) AS x,
         embedding[2]::DOUBLE AS y FROM embeddings),
b AS (
  SELECT * FROM p
  WHERE x IS NOT NULL AND y IS NOT NULL
    AND x::VARCHAR NOT IN ('nan', '-nan') AND y::VARCHAR NOT IN ('nan', '-nan')),
c AS (SELECT g, avg(x) AS cx, avg(y) AS cy, count(*) AS size FROM b GROUP BY g)
SELECT g::INTEGER AS cluster, cx AS center_x, cy AS center_y, size::BIGINT AS size,
       (SELECT sum((x - cx) * (x - cx) + (y - cy) * (y - cy)) FROM b JOIN c USING (g)) AS cost
FROM c
"""
