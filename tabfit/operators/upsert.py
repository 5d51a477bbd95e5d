"""Keyed upsert into a persistent Parquet table, without a table format.

Layout under ``<target>``:

* ``data/<attempt>/bucket=<b>/`` holds the rows of hash bucket ``b`` as
  rewritten by one attempt at a merge. Rows are bucketed by
  ``pmod(xxhash64(key), B)``.
* ``_manifest/<attempt>/`` lists, for every bucket, the attempt whose folder
  holds its current rows.
* ``_log/`` lists the committed merges: version, attempt and ``B``.

A merge reads the newest committed manifest, rewrites only the buckets its
incoming keys fall in (keeping per key the row with the greatest version
column among stored and incoming rows), writes the next manifest and only
then appends the merge to the log. Readers only see committed manifests;
a merge that dies before its log entry leaves orphan folders no reader
looks at, and untouched buckets are never copied. The rule "newest wins,
ties keep what is stored" makes merges idempotent and independent of the
order and batching of the incoming snapshots.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tabfit.session import read_parquet_if_present

DEFAULT_BUCKETS = 64


def _last_commit(spark: SparkSession, target: str) -> Row:
    """(version, attempt, buckets) of the newest committed merge; version 0 before the first."""
    log = read_parquet_if_present(spark, f"{target}/_log")
    last = log.orderBy(F.desc("version")).first() if log is not None else None
    return last or Row(version=0, attempt=None, buckets=None)


def current_version(spark: SparkSession, target: str) -> int:
    return int(_last_commit(spark, target)["version"])


def _manifest(spark: SparkSession, target: str, attempt: str | None) -> dict[int, str]:
    """bucket -> attempt holding its rows; one small row per bucket."""
    if attempt is None:
        return {}
    rows = spark.read.parquet(f"{target}/_manifest/{attempt}").collect()
    return {int(r["bucket"]): r["attempt"] for r in rows}


def _bucket_paths(target: str, manifest: dict[int, str], buckets=None) -> list[str]:
    chosen = manifest if buckets is None else {b: manifest[b] for b in buckets if b in manifest}
    return [f"{target}/data/{a}/bucket={b}" for b, a in sorted(chosen.items())]


def read_current(spark: SparkSession, target: str) -> DataFrame | None:
    """The current table (newest committed merge), or None before the first."""
    paths = _bucket_paths(target, _manifest(spark, target, _last_commit(spark, target)["attempt"]))
    return spark.read.parquet(*paths) if paths else None


def merge_newest(spark: SparkSession, target: str, updates: DataFrame, key: str,
                 version: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Upsert ``updates`` into ``target`` keyed by ``key``: a row replaces the
    stored one only when its ``version`` is greater. Returns the new current
    table. ``buckets`` counts for the first merge into a target; later ones keep it."""
    last = _last_commit(spark, target)
    manifest = _manifest(spark, target, last["attempt"])
    buckets = last["buckets"] or buckets
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    incoming = updates.withColumn("_stored", F.lit(1)).withColumn("bucket", bucket)
    touched = sorted(r["bucket"] for r in incoming.select("bucket").distinct().collect())
    if not touched:
        stored = read_current(spark, target)
        return updates.limit(0) if stored is None else stored
    paths = _bucket_paths(target, manifest, touched)
    combined = incoming
    if paths:
        stored = (spark.read.parquet(*paths).select(*updates.columns)
                       .withColumn("_stored", F.lit(0)).withColumn("bucket", bucket))
        combined = stored.unionByName(incoming)
    w = Window.partitionBy(key).orderBy(F.col(version).desc(), F.col("_stored").asc())
    merged = (combined.withColumn("_rn", F.row_number().over(w))
                      .where(F.col("_rn") == 1).drop("_rn", "_stored"))
    nxt = last["version"] + 1
    # A folder of its own, so that what a failed merge left is never in the way.
    attempt = f"v{nxt:09d}-{uuid.uuid4().hex[:8]}"
    merged.hint("rebalance", "bucket").write.mode("errorifexists").partitionBy("bucket") \
          .parquet(f"{target}/data/{attempt}")
    for b in touched:
        manifest[b] = attempt
    spark.createDataFrame(sorted(manifest.items()), "bucket int, attempt string") \
         .coalesce(1).write.mode("errorifexists").parquet(f"{target}/_manifest/{attempt}")
    spark.createDataFrame([(nxt, attempt, buckets)], "version bigint, attempt string, buckets int").coalesce(1) \
         .write.mode("append").parquet(f"{target}/_log")
    return read_current(spark, target)
