"""Ingest jobs over ``raw_lines``, the lines of exported text files:
wholesale spend CSV files, measurement CSV files with an unnamed leading
row number, and LIBSVM point files, which are then clustered."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.columns import with_dense_array
from tabfit.operators.models import fit_kmeans, kmeans_center_rows
from tabfit.session import run_dir, write_table
from tabfit.sources.files import read_csv, read_libsvm, read_ragged_csv
from tabfit.sources.lines import csv_from_lines, libsvm_from_lines, ragged_csv_from_lines
from tabfit.sources.tables import read_table

# Output columns of the spend exports and their types.
SPEND_COLUMNS = {
    "channel": "int", "region": "int", "fresh": "bigint", "milk": "bigint",
    "grocery": "bigint", "frozen": "bigint", "detergents_paper": "bigint",
    "delicassen": "bigint",
}
# Output columns of the measurement exports (the first eight tumour means).
MEASURE_COLUMNS = {
    name: "double" for name in [
        "mean_radius", "mean_texture", "mean_perimeter", "mean_area", "mean_smoothness",
        "mean_compactness", "mean_concavity", "mean_concave_points",
    ]
}


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_lines")


def _base_name(col: str = "file_name"):
    return F.regexp_extract(F.col(col), r"([^/]*)$", 1)


def spend_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("file_name").endswith(".csv"))


def measure_lines(lines: DataFrame) -> DataFrame:
    """Files without an extension."""
    return lines.where(~_base_name().contains("."))


def point_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("file_name").endswith(".libsvm"))


def spend_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of every spend CSV export, with file_name and line_no;
    written as a table."""
    rows = csv_from_lines(spend_lines(_lines(spark, base_dir)), SPEND_COLUMNS)
    return write_table(rows, f"{run_dir(spark, 'spend_csv_ingest')}/rows")


def measures_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurement exports realigned: the unnamed first field is the row
    number and every named value moves one field to the right."""
    rows = ragged_csv_from_lines(measure_lines(_lines(spark, base_dir)), MEASURE_COLUMNS)
    return write_table(rows, f"{run_dir(spark, 'measures_csv_ingest')}/rows")


def points_libsvm_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label, common width and 0-based sparse entries of every LIBSVM line."""
    rows = libsvm_from_lines(point_lines(_lines(spark, base_dir)))
    return write_table(rows, f"{run_dir(spark, 'points_libsvm_ingest')}/examples")


def point_clustering(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Two k-means clusters of the LIBSVM points (labels ignored); one row
    per (cluster, position) with centre, size and cost."""
    parsed = libsvm_from_lines(point_lines(_lines(spark, base_dir)))
    width = parsed.select("width").first()
    width = int(width[0]) if width else 0
    points = with_dense_array(parsed, "x", "indices", "values", F.lit(width),
                              one_based=False).select("x")
    res = fit_kmeans(points, "x", k, seed=1, order_by=0)
    return kmeans_center_rows(spark, res, list(range(width)), name_col="position")


# ------------------------------------------------------- reference SQL (DuckDB)

# Typed rows of the spend CSV exports, bound by header name.
SPEND_EXPORT_ROWS_SQL = """
WITH h AS (
  SELECT file_name,
         list_transform(string_split(rtrim(text, chr(13)), ','),
                        lambda x: regexp_replace(lower(trim(x)), '\\s+', '_', 'g')) AS names
  FROM raw_lines WHERE line_no = 1 AND file_name LIKE '%.csv'),
d AS (
  SELECT file_name, line_no, string_split(rtrim(text, chr(13)), ',') AS f
  FROM raw_lines WHERE line_no > 1 AND file_name LIKE '%.csv')
SELECT d.file_name, d.line_no,
       TRY_CAST(trim(f[list_position(names, 'channel')]) AS INTEGER) AS channel,
       TRY_CAST(trim(f[list_position(names, 'region')]) AS INTEGER) AS region,
       TRY_CAST(trim(f[list_position(names, 'fresh')]) AS BIGINT) AS fresh,
       TRY_CAST(trim(f[list_position(names, 'milk')]) AS BIGINT) AS milk,
       TRY_CAST(trim(f[list_position(names, 'grocery')]) AS BIGINT) AS grocery,
       TRY_CAST(trim(f[list_position(names, 'frozen')]) AS BIGINT) AS frozen,
       TRY_CAST(trim(f[list_position(names, 'detergents_paper')]) AS BIGINT) AS detergents_paper,
       TRY_CAST(trim(f[list_position(names, 'delicassen')]) AS BIGINT) AS delicassen
FROM d JOIN h USING (file_name)
"""

# Measurement exports realigned: field 1 is the row number, field k+1
# belongs to header name k.
MEASURE_EXPORT_ROWS_SQL = """
WITH h AS (
  SELECT file_name,
         list_transform(string_split(rtrim(text, chr(13)), ','),
                        lambda x: regexp_replace(lower(trim(x)), '\\s+', '_', 'g')) AS names
  FROM raw_lines WHERE line_no = 1 AND regexp_matches(file_name, '(^|/)[^/.]*$')),
d AS (
  SELECT file_name, line_no, string_split(rtrim(text, chr(13)), ',') AS f
  FROM raw_lines WHERE line_no > 1 AND regexp_matches(file_name, '(^|/)[^/.]*$'))
SELECT d.file_name, TRY_CAST(trim(f[1]) AS BIGINT) AS row_no,
       TRY_CAST(trim(f[list_position(names, 'mean_radius') + 1]) AS DOUBLE) AS mean_radius,
       TRY_CAST(trim(f[list_position(names, 'mean_texture') + 1]) AS DOUBLE) AS mean_texture,
       TRY_CAST(trim(f[list_position(names, 'mean_perimeter') + 1]) AS DOUBLE) AS mean_perimeter,
       TRY_CAST(trim(f[list_position(names, 'mean_area') + 1]) AS DOUBLE) AS mean_area,
       TRY_CAST(trim(f[list_position(names, 'mean_smoothness') + 1]) AS DOUBLE) AS mean_smoothness,
       TRY_CAST(trim(f[list_position(names, 'mean_compactness') + 1]) AS DOUBLE) AS mean_compactness,
       TRY_CAST(trim(f[list_position(names, 'mean_concavity') + 1]) AS DOUBLE) AS mean_concavity,
       TRY_CAST(trim(f[list_position(names, 'mean_concave_points') + 1]) AS DOUBLE)
         AS mean_concave_points
FROM d JOIN h USING (file_name)
"""

# Parsed LIBSVM lines with 0-based indices and the common width.
LIBSVM_EXAMPLES_SQL = """
WITH t AS (
  SELECT file_name, line_no, string_split_regex(trim(rtrim(text, chr(13))), '\\s+') AS tok
  FROM raw_lines WHERE file_name LIKE '%.libsvm'),
p AS (
  SELECT file_name, line_no, TRY_CAST(tok[1] AS DOUBLE) AS label,
         list_filter(tok[2:], lambda x: contains(x, ':')) AS pairs FROM t),
q AS (
  SELECT file_name, line_no, label,
         list_transform(pairs, lambda x: (string_split(x, ':')[1])::INTEGER - 1) AS indices,
         list_transform(pairs, lambda x: (string_split(x, ':')[2])::DOUBLE) AS "values" FROM p)
SELECT file_name, line_no, label,
       (max(list_max(indices)) OVER () + 1)::INTEGER AS width, indices, "values"
FROM q
"""

# The least-cost two-group split of the LIBSVM points: near 0 and near 9
# in position 0.
POINT_GROUPS_SQL = """
WITH t AS (
  SELECT string_split_regex(trim(rtrim(text, chr(13))), '\\s+') AS tok
  FROM raw_lines WHERE file_name LIKE '%.libsvm'),
p AS (SELECT list_filter(tok[2:], lambda x: contains(x, ':')) AS pairs FROM t),
q AS (
  SELECT row_number() OVER () AS pid,
         list_transform(pairs, lambda x: (string_split(x, ':')[1])::INTEGER) AS i,
         list_transform(pairs, lambda x: (string_split(x, ':')[2])::DOUBLE) AS v FROM p),
w AS (SELECT max(list_max(i)) AS width FROM q),
pts AS (
  SELECT pid, pos - 1 AS position,
         coalesce(v[list_position(i, pos)], 0.0) AS x
  FROM q, w, range(1, w.width + 1) r(pos)),
g AS (
  SELECT pid, (max(x) FILTER (WHERE position = 0) > 4.5)::INTEGER AS cluster
  FROM pts GROUP BY pid),
c AS (
  SELECT cluster, position, avg(x) AS center, count(*) AS size
  FROM pts JOIN g USING (pid) GROUP BY ALL),
cost AS (
  SELECT sum((x - center) * (x - center)) AS cost
  FROM pts JOIN g USING (pid) JOIN c USING (cluster, position))
SELECT cluster::INTEGER AS cluster, position::INTEGER AS position, center,
       size::BIGINT AS size, cost FROM c, cost
"""


# ------------------------------------------------------- exports as files
#
# The same exports as files: ``<base>/spend/<export>/``,
# ``<base>/measures/<export>/`` and ``<base>/points/<export>/``, each export
# folder holding its text in one or more part files.

def _export_name():
    """Name of the export folder a row was read from (``name`` or ``key=name``)."""
    return F.regexp_extract(F.input_file_name(), r"([^/=]+)/[^/]+$", 1)


def spend_files(spark: SparkSession, base: str) -> DataFrame:
    """Spend CSV export files (header line, CRLF endings, spaces in names)
    read with the declared schema, one row per data line, with the export
    each came from."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in SPEND_COLUMNS.items())
    df = read_csv(spark, f"{base}/spend/*", schema=schema)
    return df.select(_export_name().alias("file_name"), *SPEND_COLUMNS)


def measure_files(spark: SparkSession, base: str) -> DataFrame:
    """Measurement export files whose rows carry an unnamed leading row
    number, realigned to their header names."""
    df = read_ragged_csv(spark, f"{base}/measures/*")
    return df.select(_export_name().alias("file_name"), "row_no", *MEASURE_COLUMNS)


def point_files(spark: SparkSession, base: str) -> DataFrame:
    """LIBSVM export files: label and dense point coordinates (0-based
    positions, width of the widest point)."""
    df = read_libsvm(spark, f"{base}/points/*")
    return df.select(_export_name().alias("file_name"), "label",
                     vector_to_array("features").alias("features"))
