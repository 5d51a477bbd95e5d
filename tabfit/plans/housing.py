"""Housing price jobs over ``housing_areas``: validation and quarantine,
column preparation, least-squares price models, keyed and random splits,
and a small regularisation search.

Each public ``name(spark, base_dir)`` function is a complete job: it reads
the table from ``base_dir``, writes its side outputs under a fresh run
folder (see :mod:`tabfit.session`) and returns its result DataFrame.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.columns import complete_rows
from tabfit.operators.evaluate import metric_rows, regression_metrics
from tabfit.operators.features import assemble_array, assemble_vector
from tabfit.operators.models import coefficient_rows, fit_linear
from tabfit.operators.prepare import drop_rename as drop_rename_op
from tabfit.functions.columns import keyed_bucket
from tabfit.operators.prepare import random_split, refuse_leaks, select_label
from tabfit.operators.tuning import param_grid, pick_best, search_linear
from tabfit.session import run_dir, write_table
from tabfit.sources.tables import read_table

LABEL = "price"
FEATURES = [
    "avg_area_income", "avg_area_house_age", "avg_area_number_of_rooms",
    "avg_area_number_of_bedrooms", "area_population",
]
# The validated model leaves the bedroom count out.
VALIDATED_FEATURES = [
    "avg_area_income", "avg_area_house_age", "avg_area_number_of_rooms", "area_population",
]
MEASURED = FEATURES + [LABEL]


def _housing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "housing_areas")


def usable_rows(df: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """Rows with no null or NaN in the label or a feature; repeats kept."""
    cols = list(features) + [label]
    return df.where(complete_rows(cols, cols))


# ------------------------------------------------------------ preparation

def drop_rename(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop the address (and an absent street_name), rename price to label
    (and an absent zip to postcode); absent names are no-ops."""
    df = _housing(spark, base_dir)
    return drop_rename_op(df, drop=["address", "street_name"],
                          rename={"price": "label", "zip": "postcode"})


def assemble(spark: SparkSession, base_dir: str) -> DataFrame:
    """(area_id, label, features) for every complete row, the five features
    in model order. The number of rows left out is written beside it."""
    df = _housing(spark, base_dir)
    out = run_dir(spark, "assemble")
    ok = complete_rows(MEASURED, MEASURED)
    df.agg(F.count(F.lit(1)).alias("rows"),
           F.sum(F.when(ok, 0).otherwise(1)).alias("left_out")
           ).write.parquet(f"{out}/left_out")
    return df.where(ok).select("area_id", F.col(LABEL).alias("label"),
                               assemble_array(FEATURES).alias("features"))


def housing_validate_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split rows into clean and quarantined ones, one reason per null or NaN
    measured column, and count rows per reason plus 'good' and 'bad'.

    The clean and quarantine tables are written once from a persisted
    tagged frame; the counts are then read from the quarantine table."""
    df = _housing(spark, base_dir)
    out = run_dir(spark, "housing_validate_quarantine")
    reasons = F.filter(F.array(*[
        F.when(F.col(c).isNull(), F.lit(f"{c} null"))
         .when(F.isnan(F.col(c)), F.lit(f"{c} NaN"))
        for c in MEASURED
    ]), lambda r: r.isNotNull())
    tagged = df.withColumn("reasons", reasons).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = write_table(tagged.where(F.size("reasons") == 0).drop("reasons"), f"{out}/clean")
        bad = write_table(tagged.where(F.size("reasons") > 0), f"{out}/quarantine")
    finally:
        tagged.unpersist()
    by_reason = (bad.select(F.explode("reasons").alias("reason"))
                    .groupBy("reason").agg(F.count(F.lit(1)).alias("n")))
    totals = (good.agg(F.count(F.lit(1)).alias("n")).select(F.lit("good").alias("reason"), "n")
              .unionByName(bad.agg(F.count(F.lit(1)).alias("n"))
                           .select(F.lit("bad").alias("reason"), "n")))
    return by_reason.unionByName(totals).select("reason", F.col("n").cast("bigint"))


# ------------------------------------------------------------ least squares

def _price_model(spark: SparkSession, base_dir: str, out: str):
    rows = select_label(usable_rows(_housing(spark, base_dir)), LABEL, FEATURES, keep=["area_id"])
    data = assemble_vector(rows, FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    refuse_leaks(data, "label", FEATURES)
    model = fit_linear(data)
    scored = (model.transform(data)
                   .select("area_id", "label", "prediction",
                           (F.col("label") - F.col("prediction")).alias("residual")))
    predictions = write_table(scored, f"{out}/predictions")
    data.unpersist()
    return model, predictions


def price_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares price on the five area features over all complete rows.

    Writes per-row prediction and residual and the summary table; returns
    (section, name, value) rows: coefficients and training r2, mse, rmse,
    n_rows."""
    out = run_dir(spark, "price_regression")
    model, predictions = _price_model(spark, base_dir, out)
    metrics = regression_metrics(predictions)
    summary = coefficient_rows(spark, FEATURES, model.coefficients.toArray(), model.intercept,
                               section="coefficient").unionByName(
        metric_rows(spark, metrics, ["r2", "mse", "rmse", "n_rows"]))
    return write_table(summary, f"{out}/summary")


def price_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """(area_id, label, prediction, residual) of every row used by the
    least-squares price model, repeats included."""
    out = run_dir(spark, "price_residuals")
    _, predictions = _price_model(spark, base_dir, out)
    return predictions


# ------------------------------------------------------------------ splits

def train_test_split_random(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random 70/30 split seeded with 12345: writes each row's side with
    area_id and returns the side sizes."""
    out = run_dir(spark, "train_test_split_random")
    sides = write_table(random_split(_housing(spark, base_dir).select("area_id"),
                                     (0.7, 0.3), seed=12345), f"{out}/sides")
    return sides.groupBy("side").agg(F.count(F.lit(1)).alias("n"))


def _outer_inner(df: DataFrame, key: str = "area_id"):
    outer = keyed_bucket(key, "12345")
    inner = keyed_bucket(key, "54321")
    train = df.where(outer < 7000)
    test = df.where(outer >= 7000)
    return train, train.where(inner < 8000), train.where(inner >= 8000), test


def validated_price_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the default least-squares model on an 80/20 split of the 70%
    outer-train areas, refit on all outer-train rows and score the 30% test
    areas. Returns coefficient and metric rows; writes test predictions."""
    out = run_dir(spark, "validated_price_regression")
    rows = usable_rows(_housing(spark, base_dir), VALIDATED_FEATURES)
    data = assemble_vector(select_label(rows, LABEL, VALIDATED_FEATURES, keep=["area_id"]),
                           VALIDATED_FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, fit_rows, val_rows, test = _outer_inner(data)
        cands = search_linear(fit_rows, val_rows, param_grid(), metric="r2")
        counts = data.select(
            F.sum(F.when(keyed_bucket("area_id", "12345") < 7000,
                         F.when(keyed_bucket("area_id", "54321") < 8000, 1).otherwise(0))
                  .otherwise(0)).alias("n_fit"),
            F.sum(F.when(keyed_bucket("area_id", "12345") < 7000,
                         F.when(keyed_bucket("area_id", "54321") >= 8000, 1).otherwise(0))
                  .otherwise(0)).alias("n_validation"),
            F.sum(F.when(keyed_bucket("area_id", "12345") >= 7000, 1).otherwise(0)).alias("n_test"),
        ).first()
        model = fit_linear(train, **pick_best(cands, True).params)
        predictions = write_table(model.transform(test).select("area_id", "label", "prediction"),
                                  f"{out}/test_predictions")
    finally:
        data.unpersist()
    test_metrics = regression_metrics(predictions)
    metrics = {
        "validation_r2": cands[0].metric, "test_r2": test_metrics["r2"],
        "test_rmse": test_metrics["rmse"], "n_fit": float(counts["n_fit"] or 0),
        "n_validation": float(counts["n_validation"] or 0), "n_test": float(counts["n_test"] or 0),
    }
    return coefficient_rows(spark, VALIDATED_FEATURES, model.coefficients.toArray(),
                            model.intercept, section="coefficient").unionByName(
        metric_rows(spark, metrics, list(metrics)))


def price_regression_grid(spark: SparkSession, base_dir: str,
                          reg_params=(10000.0, 0.1)) -> DataFrame:
    """Ridge candidates (intercept, elastic-net 0) chosen by validation R2 on
    the keyed splits of :func:`validated_price_regression`; the winner is
    refitted on all outer-train rows and scored on the test rows."""
    rows = usable_rows(_housing(spark, base_dir), VALIDATED_FEATURES)
    data = assemble_vector(select_label(rows, LABEL, VALIDATED_FEATURES, keep=["area_id"]),
                           VALIDATED_FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, fit_rows, val_rows, test = _outer_inner(data)
        grid = param_grid(reg_param=list(reg_params), elastic_net_param=[0.0],
                          fit_intercept=[True])
        cands = search_linear(fit_rows, val_rows, grid, metric="r2")
        best = next(c for c in cands if c.is_best)
        model = fit_linear(train, **best.params)
        test_r2 = regression_metrics(model.transform(test))["r2"]
    finally:
        data.unpersist()
    return spark.createDataFrame(
        [(c.number, float(c.params["reg_param"]), float(c.metric), c.is_best, float(test_r2))
         for c in cands],
        "candidate int, reg_param double, validation_r2 double, is_best boolean, test_r2 double")


# ------------------------------------------------------- reference SQL (DuckDB)

# Housing rows without the address, price renamed to label.
HOUSING_WITHOUT_ADDRESS_SQL = """
SELECT area_id, avg_area_income, avg_area_house_age, avg_area_number_of_rooms,
       avg_area_number_of_bedrooms, area_population, price AS label
FROM housing_areas
"""

# Complete housing rows with their five features as one list.
HOUSING_FEATURE_LISTS_SQL = """
SELECT area_id, price AS label,
       [avg_area_income, avg_area_house_age, avg_area_number_of_rooms,
        avg_area_number_of_bedrooms, area_population]::DOUBLE[] AS features
FROM housing_areas
WHERE avg_area_income IS NOT NULL AND NOT (avg_area_income::VARCHAR IN ('nan', '-nan'))
  AND avg_area_house_age IS NOT NULL AND NOT (avg_area_house_age::VARCHAR IN ('nan', '-nan'))
  AND avg_area_number_of_rooms IS NOT NULL AND NOT (avg_area_number_of_rooms::VARCHAR IN ('nan', '-nan'))
  AND avg_area_number_of_bedrooms IS NOT NULL AND NOT (avg_area_number_of_bedrooms::VARCHAR IN ('nan', '-nan'))
  AND area_population IS NOT NULL AND NOT (area_population::VARCHAR IN ('nan', '-nan'))
  AND price IS NOT NULL AND NOT (price::VARCHAR IN ('nan', '-nan'))
"""

# Rows per quarantine reason, plus good and bad totals.
HOUSING_REASON_COUNTS_SQL = """
WITH tagged AS (
  SELECT list_filter([
      CASE WHEN avg_area_income IS NULL THEN 'avg_area_income null'
           WHEN (avg_area_income::VARCHAR IN ('nan', '-nan')) THEN 'avg_area_income NaN' END,
      CASE WHEN avg_area_house_age IS NULL THEN 'avg_area_house_age null'
           WHEN (avg_area_house_age::VARCHAR IN ('nan', '-nan')) THEN 'avg_area_house_age NaN' END,
      CASE WHEN avg_area_number_of_rooms IS NULL THEN 'avg_area_number_of_rooms null'
           WHEN (avg_area_number_of_rooms::VARCHAR IN ('nan', '-nan')) THEN 'avg_area_number_of_rooms NaN' END,
      CASE WHEN avg_area_number_of_bedrooms IS NULL THEN 'avg_area_number_of_bedrooms null'
           WHEN (avg_area_number_of_bedrooms::VARCHAR IN ('nan', '-nan')) THEN 'avg_area_number_of_bedrooms NaN' END,
      CASE WHEN area_population IS NULL THEN 'area_population null'
           WHEN (area_population::VARCHAR IN ('nan', '-nan')) THEN 'area_population NaN' END,
      CASE WHEN price IS NULL THEN 'price null'
           WHEN (price::VARCHAR IN ('nan', '-nan')) THEN 'price NaN' END
    ], lambda r: r IS NOT NULL) AS reasons
  FROM housing_areas)
SELECT reason, count(*)::BIGINT AS n FROM (SELECT unnest(reasons) AS reason FROM tagged) GROUP BY reason
UNION ALL SELECT 'good', count(*) FILTER (WHERE len(reasons) = 0) FROM tagged
UNION ALL SELECT 'bad', count(*) FILTER (WHERE len(reasons) > 0) FROM tagged
"""
