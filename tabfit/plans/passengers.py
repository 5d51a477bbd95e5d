"""Passenger survival jobs over ``passengers``: complete-row filtering, a
long-form record view, a keyed train/test split, category numbering and
one-hot indicators, exact imputation of ages, a model of the travel class, and a
logistic survival classifier whose every statistic is learned from the training
rows only."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.columns import keyed_bucket
from tabfit.operators.evaluate import confusion_counts
from tabfit.operators.features import assemble_vector, category_index, one_hot_table
from tabfit.operators.models import fit_classes
from tabfit.operators.prepare import drop_nulls as drop_nulls_op
from tabfit.operators.prepare import keyed_split, record_view as record_view_op
from tabfit.operators.ranks import impute_medians
from tabfit.operators.table_model import MEDIAN, TableModel, fit_table_model
from tabfit.session import run_dir, write_table
from tabfit.sources.files import read_csv, write_csv
from tabfit.sources.tables import SCHEMAS, read_table

MODEL_COLUMNS = ["passenger_id", "survived", "pclass", "name", "sex", "age",
                 "sibsp", "parch", "fare", "embarked"]
CATEGORICAL = ["sex", "embarked"]
NUMERIC_BEFORE = ["pclass"]
NUMERIC_AFTER = ["age", "sibsp", "parch", "fare"]


def _passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "passengers")


def drop_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passenger rows complete in the modelling columns (null or NaN drops a
    row, the empty string does not)."""
    return drop_nulls_op(_passengers(spark, base_dir).select(*MODEL_COLUMNS))


def record_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """(passenger_id, position, column_name, value) for every field."""
    return record_view_op(_passengers(spark, base_dir), "passenger_id")


def train_test_split_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side of every passenger under the keyed 70/30 split (seed '12345')."""
    df = _passengers(spark, base_dir).select("passenger_id")
    return keyed_split(df, "passenger_id", 0.7, "12345").select("passenger_id", "bucket", "side")


def string_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories of sex and embarked numbered by frequency over all rows."""
    return category_index(_passengers(spark, base_dir), CATEGORICAL).select(
        "column_name", "category", "frequency", "category_index")


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator array of each embarkation port (last category all zeros)."""
    idx = category_index(_passengers(spark, base_dir), ["embarked"])
    return one_hot_table(idx).select("category", "category_index", "indicator")


def passenger_csv_exchange(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hand all passengers over as quoted CSV files and load them from there:
    the same rows, with null and empty text kept apart."""
    files = run_dir(spark, "passenger_csv")
    write_csv(_passengers(spark, base_dir), files)
    return read_csv(spark, files, schema=SCHEMAS["passengers"], multiline=True)


# ------------------------------------------------------------- classifier

def _split(spark: SparkSession, base_dir: str):
    rows = drop_nulls_op(_passengers(spark, base_dir).select(*MODEL_COLUMNS))
    rows = rows.withColumn("label", F.col("survived").cast("double"))
    b = keyed_bucket("passenger_id", "12345")
    return rows.where(b < 7000), rows.where(b >= 7000)


FEATURES = NUMERIC_BEFORE + ["sex"] + NUMERIC_AFTER + ["embarked"]
RIDGE = 1e-4


def _fit(spark: SparkSession, base_dir: str, reg_param: float = 0.0) -> tuple[TableModel, DataFrame]:
    train, test = _split(spark, base_dir)
    return fit_table_model(train, FEATURES, CATEGORICAL, reg_param=reg_param), test


def _test_scores(model: TableModel, test: DataFrame) -> DataFrame:
    return model.transform(test).select(
        "passenger_id", F.col("survived").cast("int").alias("label"), "probability", "prediction")


def survival_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out confusion counts of the survival model; test-row predictions
    are written with passenger_id."""
    out = run_dir(spark, "survival_classifier")
    model, test = _fit(spark, base_dir)
    scores = write_table(_test_scores(model, test), f"{out}/test_predictions")
    return confusion_counts(scores)


def survival_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """(passenger_id, label, probability, prediction) for every test row."""
    model, test = _fit(spark, base_dir)
    return _test_scores(model, test)


def _term_rows(spark: SparkSession, model: TableModel) -> DataFrame:
    return spark.createDataFrame(list(zip(model.terms(), model.weights or [])), "term string, coefficient double")


def survival_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and weights of the survival model, named by feature and,
    for indicators, by category ('sex=<c>', 'embarked=<c>')."""
    return _term_rows(spark, _fit(spark, base_dir)[0])


def survival_coefficients_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weights of :func:`survival_coefficients` under a small penalty,
    which makes them unique also where a category has only one label."""
    return _term_rows(spark, _fit(spark, base_dir, RIDGE)[0])


def store_gap_filling_model(spark: SparkSession, base_dir: str) -> str:
    """Fit the survival model on all training passengers, gaps filled, store it
    as one table and return that table's folder. It scores every passenger:
    missing ages and fares become medians, a missing port is empty text, and
    unknown categories count as none of the known ones."""
    path = run_dir(spark, "survival_model")
    rows = _passengers(spark, base_dir).where(keyed_bucket("passenger_id", "12345") < 7000)
    model = fit_table_model(rows.withColumn("label", F.col("survived").cast("double")), FEATURES, CATEGORICAL,
                            fills={"age": MEDIAN, "fare": MEDIAN, "embarked": ""}, reg_param=RIDGE, unseen_fails=False)
    model.save(spark, path)
    return path


def passenger_class_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out confusion counts of a model that predicts the travel class from
    age, relatives and fare, over every class that occurs."""
    rows = drop_nulls_op(_passengers(spark, base_dir).select("passenger_id", "pclass", *NUMERIC_AFTER))
    frame = assemble_vector(rows, NUMERIC_AFTER).withColumnRenamed("pclass", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bucket = keyed_bucket("passenger_id", "12345")
        model = fit_classes(frame.where(bucket < 7000))
        classes = [r.label for r in frame.select("label").distinct().collect()]
        scores = write_table(model.predict(frame.where(bucket >= 7000)).select("passenger_id", "label", "prediction"),
                             f"{run_dir(spark, 'passenger_class_classifier')}/test_predictions")
    finally:
        frame.unpersist()
    return confusion_counts(scores, classes=classes)


def passenger_age_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """(passenger_id, age, imputed) of every row: a missing age becomes the
    median of the known ages of the same class and sex or, without any, of all."""
    rows = _passengers(spark, base_dir).select("passenger_id", "pclass", "sex", "age")
    filled = impute_medians(rows, "age", ["pclass", "sex"], flag="imputed")
    return filled.select("passenger_id", "age", "imputed")


# ------------------------------------------------------- reference SQL (DuckDB)

# Passenger rows complete in the modelling columns.
COMPLETE_PASSENGERS_SQL = """
SELECT passenger_id, survived, pclass, name, sex, age, sibsp, parch, fare, embarked
FROM passengers
WHERE passenger_id IS NOT NULL AND survived IS NOT NULL AND pclass IS NOT NULL
  AND name IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL AND NOT (age::VARCHAR IN ('nan', '-nan'))
  AND sibsp IS NOT NULL AND parch IS NOT NULL AND fare IS NOT NULL AND NOT (fare::VARCHAR IN ('nan', '-nan'))
  AND embarked IS NOT NULL
"""

# Keyed 70/30 side of every passenger.
PASSENGER_SIDES_SQL = """
SELECT passenger_id,
       (('0x' || substr(md5('12345:' || passenger_id), 1, 8))::BIGINT % 10000)::INTEGER AS bucket,
       CASE WHEN ('0x' || substr(md5('12345:' || passenger_id), 1, 8))::BIGINT % 10000 < 7000
            THEN 'train' ELSE 'test' END AS side
FROM passengers
"""

# Categories of sex and embarked numbered by frequency, ties by code point.
CATEGORY_NUMBERS_SQL = """
WITH pairs AS (
  SELECT 'sex' AS column_name, sex AS category FROM passengers WHERE sex IS NOT NULL
  UNION ALL
  SELECT 'embarked', embarked FROM passengers WHERE embarked IS NOT NULL),
counts AS (SELECT column_name, category, count(*)::BIGINT AS frequency FROM pairs GROUP BY ALL)
SELECT column_name, category, frequency,
       (row_number() OVER (PARTITION BY column_name
                           ORDER BY frequency DESC, category COLLATE "binary") - 1)::INTEGER
         AS category_index
FROM counts
"""

# Indicator list of each embarkation port, the last category all zeros.
PORT_INDICATORS_SQL = """
WITH counts AS (SELECT embarked AS category, count(*) AS frequency FROM passengers
                WHERE embarked IS NOT NULL GROUP BY ALL),
idx AS (SELECT category,
               (row_number() OVER (ORDER BY frequency DESC, category COLLATE "binary") - 1)::INTEGER
                 AS category_index,
               count(*) OVER () AS m
        FROM counts)
SELECT category, category_index,
       list_transform(range(m - 1), lambda p: CASE WHEN p = category_index THEN 1.0 ELSE 0.0 END)::DOUBLE[]
         AS indicator
FROM idx
"""

# Every field of every passenger as text, one row per field.
PASSENGER_FIELDS_SQL = """
SELECT passenger_id, position::INTEGER AS position, column_name, value FROM (
  SELECT passenger_id, 1 AS position, 'survived' AS column_name, survived::VARCHAR AS value FROM passengers
  UNION ALL SELECT passenger_id, 2, 'pclass', pclass::VARCHAR FROM passengers
  UNION ALL SELECT passenger_id, 3, 'name', name FROM passengers
  UNION ALL SELECT passenger_id, 4, 'sex', sex FROM passengers
  UNION ALL SELECT passenger_id, 5, 'age', age::VARCHAR FROM passengers
  UNION ALL SELECT passenger_id, 6, 'sibsp', sibsp::VARCHAR FROM passengers
  UNION ALL SELECT passenger_id, 7, 'parch', parch::VARCHAR FROM passengers
  UNION ALL SELECT passenger_id, 8, 'ticket', ticket FROM passengers
  UNION ALL SELECT passenger_id, 9, 'fare', fare::VARCHAR FROM passengers
  UNION ALL SELECT passenger_id, 10, 'cabin', cabin FROM passengers
  UNION ALL SELECT passenger_id, 11, 'embarked', embarked FROM passengers)
"""
