"""Whitened embeddings from a covariance over distinct vectors.

Components become whole numbers, ``floor(scale * x) + shift``, so equal vectors
are found exactly and their sums have no rounding. Each distinct vector enters
the fit once, weighted by how often it occurs (or by one): tasks centre their
vectors and add up one weighted matrix product each. The eigenvectors of the
covariance then whiten each distinct vector once, and the result is joined back
to the rows by a 128-bit digest. Vectors that hold a large part of all rows are joined by
broadcast, so no task gets all their rows; there are at most ``1 / HOT`` of them.

Only sums, the covariance and the eigenvectors reach Spark's driver, as many
numbers as the square of the vectors' width.

Defined results: vectors that are null, empty or hold null or non-finite
components are dropped, as are those of another width than most rows have (the
larger width on a tie); repeated rows each get their result; directions in
which the vectors don't vary have no component; an empty table gives an empty
table. Only the named columns are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.llm.columns import quoted
from tabfit.session import run_dir, write_table

# Share of all rows from which a vector's copies are joined by broadcast.
HOT = 0.001


def _codes(column: pa.Array) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix of whole numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _scatter(vectors: DataFrame, rows_of: Callable[[pa.Array], np.ndarray], width: int) -> np.ndarray:
    """Sum of the outer products of the rows (vector, weight), each times its
    weight. A task adds up its own rows; Spark adds up the tasks' matrices."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                rows = rows_of(batch.column(0))
                total += rows.T @ (rows * batch.column(1).to_numpy()[:, None])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), _lists(total)], ["line", "cells"])

    cells = vectors.mapInArrow(run, "line long, cells array<double>").select("line", F.posexplode("cells").alias("at", "cell"))
    out = np.zeros((width, width))
    for line, at, cell in cells.groupBy("line", "at").agg(F.sum("cell")).collect():
        out[line, at] = cell
    return out


class Whitening:
    """Mean and components of ``n`` whole-number vectors with the given ``sums``."""

    def __init__(self, n: int, sums: np.ndarray):
        self.n, self.sums = n, sums

    def centre(self, codes: np.ndarray) -> np.ndarray:
        """Vectors less their mean. The difference is taken between whole
        numbers, so nothing cancels."""
        return (self.n * codes - self.sums) / self.n

    def fit(self, covariance: np.ndarray, most: int) -> None:
        """Up to ``most`` components along which the vectors vary."""
        values, vectors = np.linalg.eigh(covariance)
        values, vectors = values[::-1], vectors[:, ::-1]
        keep = np.flatnonzero(values > max(values[0], 0) * len(values) * np.finfo(float).eps)[:most]
        self.values, self.vectors = values[keep], vectors[:, keep]
        self.explained = self.values / np.trace(covariance) if len(keep) else self.values

    def whiten(self, codes: np.ndarray) -> np.ndarray:
        return self.centre(codes) @ self.vectors / np.sqrt(self.values)

    def deviations(self, codes: np.ndarray) -> list[int]:
        """Squared distances from the mean, times n squared, without rounding."""
        apart = self.n * codes - self.sums
        if float(np.abs(apart).max()) ** 2 * apart.shape[1] >= 2 ** 63:
            apart = apart.astype(object)
        return (apart * apart).sum(axis=1).tolist()


def whiten_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 64, shift: int = 1_000_000,
                   components: int = 32, by_count: bool = True) -> DataFrame:
    """For each usable row: ``key``, ``n`` (the weight of all vectors),
    ``deviation`` (squared distance from the mean, times n squared),
    ``whitened`` and ``explained`` (share of the variance), both lists over up
    to ``components`` components of falling variance, and ``identity_error``,
    the largest difference between the covariance of the whitened vectors and
    the identity. A vector weighs as often as it occurs, or one without
    ``by_count``."""
    spark = df.sparkSession
    v = F.col(quoted(vector)).cast("array<double>")
    rows = df.select(F.col(quoted(key)).alias("key"), v.alias("v"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = rows.where(F.col("v").isNotNull() & (F.size("v") > 0) & F.coalesce(usable, F.lit(False)))
    key_type = rows.schema["key"].dataType.simpleString()
    widths = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return spark.createDataFrame([], f"{quoted(key)} {key_type}, n long, deviation long, whitened array<double>, "
                                         "explained array<double>, identity_error double")
    width = widths.width

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column(1).flatten().to_numpy().reshape(-1, width)
            codes = [r.tobytes() for r in np.floor(scale * cells).astype("<i8") + shift]
            digests = [hashlib.blake2b(c, digest_size=16).digest() for c in codes]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(codes, pa.binary())], ["key", "digest", "code"])

    coded = rows.where(F.size("v") == width).mapInArrow(encode, f"key {key_type}, digest binary, code binary")
    copies = F.count("*")
    distinct = write_table(
        coded.groupBy("digest", "code").agg((copies if by_count else F.lit(1).cast("long")).alias("weight"), copies.alias("copies")),
        run_dir(spark, "distinct-vectors"))
    weighted = distinct.select("code", "weight")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = (_codes(batch.column(0)) * batch.column(1).to_numpy()[:, None]).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], ["at", "total"])

    n, n_rows = distinct.agg(F.sum("weight"), F.sum("copies")).first()
    sums = weighted.mapInArrow(add_up, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).orderBy("at")
    model = Whitening(n, np.array([r.total for r in sums.collect()]))
    model.fit(_scatter(weighted, lambda codes: model.centre(_codes(codes)), width) / n, components)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = _codes(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *batch.columns[2:], pa.array(model.deviations(codes), pa.int64()), _lists(model.whiten(codes))],
                    ["digest", "weight", "copies", "deviation", "whitened"])

    white = write_table(
        distinct.mapInArrow(whiten, "digest binary, weight long, copies long, deviation long, whitened array<double>"),
        run_dir(spark, "whitened-vectors"))
    size = len(model.values)
    unit = _scatter(white.select("whitened", "weight"), lambda x: x.flatten().to_numpy().reshape(-1, size), size) / n if size else 0
    error = float(np.abs(unit - np.eye(size)).max()) if size else 0.0

    keys, is_hot = coded.select("key", "digest"), F.col("copies") > max(1, HOT * n_rows)
    found = white.select("digest", "copies", "deviation", "whitened")
    hot = F.broadcast(found.where(is_hot))
    joined = keys.join(hot, "digest").unionByName(
        keys.join(hot.select("digest"), "digest", "left_anti").join(found.where(~is_hot), "digest"))
    return joined.select(
        F.col("key").alias(key), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(model.explained.tolist()).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
