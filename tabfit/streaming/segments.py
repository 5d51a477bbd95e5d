"""Visitor segments that stay current while ad visits arrive.

Visits are summarised, not kept for the fit: visits that are close together
share a cell with their number, sums and sums of squares. Cells can be merged
with each other like visits, so a batch updates the stored summary without a
look at earlier visits, and segments can be read from it at any time. While
there are few distinct visits each has a cell of its own; later cells grow so
that the summary keeps its size, however long the stream runs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.columns import complete_rows
from tabfit.session import read_parquet_if_present
from tabfit.streaming.visits import ARRIVAL, KEY, run_available, stored_between, visit_stream, write_new

SEGMENT_FEATURES = ["daily_time_spent_on_site", "age", "area_income", "daily_internet_usage"]
# About as many cells are kept at most.
CELLS = 20_000
# Cell widths to choose from: a feature's standard deviation over a power of two, finest first.
FINENESS = [30, *range(6, -7, -1)]


def _moments(cells: DataFrame, width: int) -> list[tuple[float, float]]:
    """Mean and sample standard deviation of each feature."""
    found = cells.agg(F.sum("n").alias("n"), *[F.sum(F.col(c)[i]).alias(f"{c}{i}") for c in ("sums", "squares") for i in range(width)]).first()
    n = found["n"] or 0
    out = []
    for i in range(width):
        mean = found[f"sums{i}"] / n if n else 0.0
        spread = (found[f"squares{i}"] - n * mean ** 2) / (n - 1) if n > 1 else 0.0
        out.append((mean, max(spread, 0.0) ** 0.5))
    return out


def visit_cells(visits: DataFrame, features: Sequence[str]) -> DataFrame:
    """A cell (n, sums, squares) for each visit; null or NaN features leave it out."""
    visits = visits.where(complete_rows(features, [])).select(*[F.col(c).cast("double").alias(c) for c in features])
    return visits.where(complete_rows([], features)).select(
        F.lit(1).cast("bigint").alias("n"), F.array(*features).alias("sums"), F.array(*[F.col(c) * F.col(c) for c in features]).alias("squares"))


def merge_cells(cells: DataFrame, width: int, limit: int = CELLS) -> DataFrame:
    """Cells that are close together as one, so that about ``limit`` are left."""
    deviations = [s or 1.0 for _, s in _moments(cells, width)]

    def place(fineness: int):
        return F.array(*[F.floor(F.col("sums")[i] / F.col("n") * (2.0 ** fineness / s)) for i, s in enumerate(deviations)])

    counts = cells.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(place(f)), 12)).alias(f"c{f}") for f in FINENESS]).first()
    fineness = next((f for f in FINENESS if counts[f"c{f}"] <= limit), FINENESS[-1])
    return cells.groupBy(place(fineness).alias("place")).agg(
        F.sum("n").alias("n"), *[F.array(*[F.sum(F.col(c)[i]) for i in range(width)]).alias(c) for c in ("sums", "squares")]).drop("place")


def _summary(spark: SparkSession, summary_dir: str, before: int | None = None) -> DataFrame | None:
    """The newest summary, or the newest of the batches before ``before``."""
    stored = read_parquet_if_present(spark, summary_dir)
    if stored is not None and before is not None:
        stored = stored.where(F.col("batch") < before)
    newest = stored.agg(F.max(F.struct("batch", "attempt"))).first()[0] if stored is not None else None
    if newest is None:
        return None
    return stored.where((F.col("batch") == newest["batch"]) & (F.col("attempt") == newest["attempt"])).select("n", "sums", "squares")


def summarise_visit_stream(spark: SparkSession, source_dir: str, visits_dir: str, summary_dir: str, checkpoint_dir: str,
                           features: Sequence[str] = SEGMENT_FEATURES, lookback: dt.timedelta = dt.timedelta(days=1),
                           max_files_per_trigger: int | None = None, after_write: Callable[[int], None] | None = None) -> None:
    """Add every visit available in ``source_dir`` to the stored summary, once,
    by its first delivery.

    ``visits_dir`` keeps the first deliveries, marked with their batch. If a
    batch stops half-way its missing visits are added there, and its summary is
    built again from the one before it and all visits of the batch."""
    def process(batch: DataFrame, batch_id: int) -> None:
        span = write_new(batch, visits_dir, lookback, lambda fresh: fresh.select(
            KEY, ARRIVAL, *features, F.lit(batch_id).cast("bigint").alias("batch")))
        if after_write is not None:
            after_write(batch_id)
        stored = stored_between(spark, visits_dir, *span) if span else None
        if stored is None:
            return
        cells = visit_cells(stored.where(F.col("batch") == batch_id), features)
        earlier = _summary(spark, summary_dir, before=batch_id)
        if earlier is not None:
            cells = cells.unionByName(earlier)
        # One file: it is there as a whole or not at all.
        merge_cells(cells, len(features)).coalesce(1).write.parquet(f"{summary_dir}/batch={batch_id}/attempt=a{uuid.uuid4().hex}")

    run_available(visit_stream(spark, source_dir, max_files_per_trigger), process, checkpoint_dir)


def current_segments(spark: SparkSession, summary_dir: str, k: int = 3, features: Sequence[str] = SEGMENT_FEATURES,
                     starts: int = 5) -> DataFrame:
    """The ``k`` segments of all visits summarised so far, with features divided
    by their standard deviations. Rows (cluster, feature, center, size), numbered
    by the first feature; fewer segments if there are fewer distinct visits. The
    best of several ``starts`` of k-means counts, as each may end in a poor optimum."""
    schema = "cluster int, feature string, center double, size bigint"
    cells = _summary(spark, summary_dir)
    if cells is None or cells.isEmpty():
        return spark.createDataFrame([], schema)
    scaled = F.array(*[F.col("sums")[i] / F.col("n") / (s or 1.0) for i, (_, s) in enumerate(_moments(cells, len(features)))])
    data = cells.withColumns({"weight": F.col("n").cast("double"), "features": array_to_vector(scaled)}).persist()
    try:
        if k > 1:
            fits = [KMeans(k=k, seed=seed, weightCol="weight", maxIter=40, tol=1e-3).fit(data) for seed in range(starts)]
            assigned = min(fits, key=lambda m: m.summary.trainingCost).transform(data)
        else:
            assigned = data.withColumn("prediction", F.lit(0))
        totals = assigned.groupBy("prediction").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(len(features))]).collect()
    finally:
        data.unpersist()
    centers = sorted(([r[f"s{i}"] / r["n"] for i in range(len(features))], r["n"]) for r in totals)
    return spark.createDataFrame([(c, f, x, n) for c, (center, n) in enumerate(centers) for f, x in zip(features, center)], schema)
