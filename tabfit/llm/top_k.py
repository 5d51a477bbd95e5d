"""Exact search for the largest inner products, in buckets of similar length.

Vectors are sorted by length and cut into buckets; queries travel in blocks.
All queries first meet the longest vectors. The k-th best score found there,
divided by the query's length, is the length that any other vector must have:
queries are put into blocks by it and sent only to buckets that reach it.

Within a bucket, the k-th best so far divided by the query's and the bucket's
length is the cosine to reach. Above 1 the whole bucket is skipped; a high
threshold prunes by the strongest coordinates and a bound on the rest, a low
one by length alone. What remains is verified by its full product.

Components become ``floor(scale * x)``, so products are exact integers.

Defined results: vectors that are null, empty or hold null or non-finite
components take no part; only vectors of equal width are compared; a query is
never its own result; of repeated query ids one row asks, and repeated
candidates each count; equal scores go to the smaller id; an empty table gives
an empty table. Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfit.llm.columns import quoted
from tabfit.session import run_dir, write_table

BUCKET = 8192
QUERIES = 2048
# Buckets searched in turn, each with the thresholds of those before.
BUCKETS_PER_PART = 4
# Query blocks that meet a copy of a part; more blocks get copies of their own.
BLOCKS_PER_COPY = 64
# Coordinates are worth a first look when the cosine to reach is at least this.
HIGH_COSINE = 0.5


_BLOCKS = "width int, ids array<long>, cells binary, floors array<double>, reach double, need double"
_NO_ID = np.iinfo(np.int64).max


def _matrices(size: int):
    """Rows (id, cells, floor) as blocks of up to ``size`` rows of equal width.
    ``reach`` is the greatest length in a block, ``need`` the least length with
    which another vector can still beat one of its floors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, vectors, floors = zip(*held.pop(width))
            cells = np.array(vectors, "<i8")
            lengths, least = np.linalg.norm(cells.astype(float), axis=1), np.array(floors)
            needs = np.divide(least, lengths, out=np.zeros(len(least)), where=(least > 0) & (lengths > 0))
            return pa.RecordBatch.from_arrays(
                [pa.array([width], pa.int32()), pa.array([ids], pa.list_(pa.int64())), pa.array([cells.tobytes()], pa.binary()),
                 pa.array([floors], pa.list_(pa.float64())), pa.array([lengths.max()]), pa.array([needs.min()])],
                ["width", "ids", "cells", "floors", "reach", "need"])

        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(3))):
                width = len(row[1])
                held.setdefault(width, []).append(row)
                if len(held[width]) == size:
                    yield block(width)
        for width in list(held):
            yield block(width)

    return run


class BestProducts:
    """The k best candidates of a block of queries, bucket by bucket. Scores
    below a query's floor are of no interest."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.lengths = np.linalg.norm(queries, axis=1)
        self.scores = np.repeat(floors[:, None], k, axis=1)
        self.found = np.full((len(ids), k), _NO_ID)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        ids, vectors, lengths = ids[order], vectors[order], lengths[order]
        least = self.scores[:, -1]
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = least / (self.lengths * lengths[0])
        cosine[~np.isfinite(cosine)] = -1  # nothing to prune by yet, or a zero vector
        slack = 1 + 1e-9
        high = (cosine >= HIGH_COSINE) & (cosine <= slack)
        low = cosine < HIGH_COSINE
        if high.any():
            self._by_coordinates(np.flatnonzero(high), ids, vectors)
        if low.any():
            self._by_length(np.flatnonzero(low), ids, vectors, lengths)

    def _by_length(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        with np.errstate(divide="ignore", invalid="ignore"):
            need = np.where(self.scores[rows, -1] > 0, self.scores[rows, -1] / self.lengths[rows], 0)
        long_enough = int(np.searchsorted(-lengths, -need.min() * (1 - 1e-9), side="right"))
        if long_enough:
            self._keep(rows, ids[:long_enough], self.queries[rows] @ vectors[:long_enough].T)

    def _by_coordinates(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        strong = np.argsort(-(vectors ** 2).sum(axis=0), kind="stable")[:max(1, vectors.shape[1] // 4)]
        rest = np.setdiff1d(np.arange(vectors.shape[1]), strong)
        queries = self.queries[rows]
        bound = queries[:, strong] @ vectors[:, strong].T + np.outer(
            np.linalg.norm(queries[:, rest], axis=1), np.linalg.norm(vectors[:, rest], axis=1)) * (1 + 1e-9)
        some = (bound >= self.scores[rows, -1:]).any(axis=0)
        if some.any():
            self._keep(rows, ids[some], queries @ vectors[some].T)

    def _keep(self, rows: np.ndarray, ids: np.ndarray, products: np.ndarray) -> None:
        products[self.ids[rows, None] == ids[None, :]] = -np.inf
        for row, scores in zip(rows, products):
            hit = np.flatnonzero((scores >= self.scores[row, -1]) & (scores > -np.inf))
            if len(hit) > self.k:
                # Ties at the cut stay, as the smaller id decides.
                hit = hit[scores[hit] >= np.partition(scores[hit], -self.k)[-self.k]]
            s, i = np.append(self.scores[row], scores[hit]), np.append(self.found[row], ids[hit])
            best = np.lexsort((i, -s))[:self.k]
            self.scores[row], self.found[row] = s[best], i[best]


def _search(k: int):
    """The best products of each block of queries with the buckets it meets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, BestProducts] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                block, width = batch.column("block")[i].as_py(), batch.column("width")[i].as_py()
                matrix = lambda c: np.frombuffer(batch.column(c)[i].as_py(), "<i8").reshape(-1, width).astype(float)
                numbers = lambda c: batch.column(c)[i].values.to_numpy()
                if block not in best:
                    best[block] = BestProducts(numbers("query_ids"), matrix("queries"), numbers("floors"), k)
                best[block].search(numbers("ids"), matrix("cells"))
        for b in best.values():
            row, place = np.nonzero(np.isfinite(b.scores) & (b.found != _NO_ID))
            yield pa.RecordBatch.from_arrays(
                [pa.array(b.ids[row]), pa.array(b.found[row, place]), pa.array(b.scores[row, place].astype(np.int64))],
                ["query_id", "vec_id", "score"])

    return run


def promising_pairs(blocks: DataFrame, parts: DataFrame) -> DataFrame:
    """``blocks`` of queries with each ``part`` of the vectors that is long
    enough to hold a result for one of them."""
    # The slack covers rounding of lengths.
    return blocks.join(parts.withColumnRenamed("reach", "part_reach"), "width").where(F.col("part_reach") * (1 + 1e-9) >= F.col("need"))


def largest_products(df: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                     key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k``
    largest products of every row where ``is_query``, among all other rows."""
    spark = df.sparkSession
    v = F.col(quoted(vector)).cast("array<double>")
    rows = df.select(F.col(quoted(key)).cast("long").alias("id"), v.alias("v"), is_query.alias("asks"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = rows.where(F.col("v").isNotNull() & (F.size("v") > 0) & F.col("id").isNotNull() & F.coalesce(usable, F.lit(False)))
    rows = rows.withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("long")))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    no_floor = F.lit(float("-inf"))

    buckets = rows.withColumn("length", length).repartitionByRange(F.desc("length"), "id").sortWithinPartitions(
        F.desc("length"), "id").select("id", "v", no_floor.alias("floor")).mapInArrow(_matrices(BUCKET), _BLOCKS)
    # Neighbours in length share a part.
    number = F.monotonically_increasing_id()
    buckets = write_table(buckets.select("width", "ids", "cells", "reach", (number - number % BUCKETS_PER_PART).alias("part")),
                          run_dir(spark, "length-buckets"))
    parts = write_table(buckets.groupBy("width", "part").agg(F.max("reach").alias("reach")), run_dir(spark, "length-parts"))
    longest = parts.groupBy("width").agg(F.max_by("part", F.struct("reach", "part")).alias("part"))

    def ask(queries: DataFrame, parts: DataFrame, name: str) -> DataFrame:
        blocks = queries.select("id", "v", "floor").mapInArrow(_matrices(QUERIES), _BLOCKS)
        blocks = write_table(blocks.withColumn("block", F.monotonically_increasing_id()), run_dir(spark, f"{name}-queries"))
        copies = -(-max(1, blocks.count()) // BLOCKS_PER_COPY)
        sent = promising_pairs(blocks, parts).select(
            "width", "part", F.pmod(F.xxhash64("block"), F.lit(copies)).alias("copy"), "block",
            F.col("ids").alias("query_ids"), F.col("cells").alias("queries"), "floors")
        held = buckets.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
        # Neither side's size is bounded, and the copies aren't in Spark's estimate.
        pairs = sent.join(held.drop("reach").hint("merge"), ["width", "part", "copy"])
        return write_table(pairs.mapInArrow(_search(k), "query_id long, vec_id long, score long"), run_dir(spark, f"{name}-products"))

    asks = rows.where("asks").dropDuplicates(["id"]).select("id", "v")
    first = ask(asks.withColumn("floor", no_floor), parts.join(longest, ["width", "part"], "left_semi"), "first")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    floors = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).select(
        F.col("query_id").alias("id"), F.col("score").cast("double").alias("floor"))
    asks = asks.join(floors, "id", "left").withColumn("floor", F.coalesce("floor", no_floor))
    need = F.when((F.col("floor") > 0) & (length > 0), F.col("floor") / length).otherwise(0.0)
    rest = ask(asks.withColumn("need", need).repartitionByRange("need", "id").sortWithinPartitions("need", "id"),
               parts.join(longest, ["width", "part"], "left_anti"), "further")
    return first.union(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
