"""Column expressions shared by the jobs. All are built-in Spark SQL
functions, so they run inside whole-stage code generation on the executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_bucket(key: str | Column, seed: str = "12345", buckets: int = 10_000) -> Column:
    """Reproducible bucket of a key: the first 8 hex digits of
    md5('<seed>:<key>') read as an integer, modulo ``buckets``.

    It depends on the key alone, so a split built on it does not change
    with partitioning, row order or other rows, and needs no shuffle.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 UTC to an instant, rounded
    down; 64-bit, so instants after 2038 are exact. Independent of the
    session time zone."""
    micros = F.unix_micros(_col(ts))
    whole = micros - F.pmod(micros, F.lit(MICROS_PER_SECOND))
    return (whole / F.lit(MICROS_PER_SECOND)).cast("bigint")


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0-23) of an instant in UTC, whatever the session zone."""
    secs = epoch_seconds(ts)
    return F.pmod(F.floor(secs / F.lit(3600)), F.lit(24)).cast("int")


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of an instant, whatever the session zone."""
    days = F.floor(epoch_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def ntz_epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zone-less date-time read
    as written (that is, as UTC); no time-zone conversion takes place."""
    c = _col(ts)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint")
    return (
        days * F.lit(SECONDS_PER_DAY)
        + F.hour(c).cast("bigint") * 3600
        + F.minute(c).cast("bigint") * 60
        + F.floor(F.second(c)).cast("bigint")
    )


def ntz_hour(ts: str | Column) -> Column:
    """Hour of day of a zone-less date-time, as written."""
    return F.hour(_col(ts)).cast("int")


def is_missing(c: str | Column, is_double: bool) -> Column:
    """True when a value is null, or NaN for a floating-point column."""
    col = _col(c)
    return (col.isNull() | F.isnan(col)) if is_double else col.isNull()


def complete_rows(columns: Sequence[str], double_columns: Sequence[str]) -> Column:
    """Predicate: none of ``columns`` is null and none of ``double_columns`` is NaN.

    Written as plain conjuncts so that ``isnotnull`` reaches the Parquet scan.
    """
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    for c in double_columns:
        cond = cond & ~F.isnan(F.col(c))
    return cond


def sorted_entries(indices: str | Column, values: str | Column, width: str | Column,
                   one_based: bool = True) -> Column:
    """(i, v) entries sorted by i, 1-based i kept within 1..width."""
    w = _col(width)
    shift = 0 if one_based else 1
    pairs = F.arrays_zip(F.transform(_col(indices), lambda i: i + F.lit(shift)).alias("i"),
                         F.transform(_col(values), lambda v: v.cast("double")).alias("v"))
    return F.filter(F.array_sort(pairs), lambda e: (e["i"] >= 1) & (e["i"] <= w))


def distinct_entries(entries: str | Column) -> Column:
    """Sorted entries with repeated indices dropped (the first is kept)."""
    e = _col(entries)
    return F.filter(e, lambda x, k: (k == 0) | (x["i"] != e[k - 1]["i"]))


def dense_from_entries(entries: str | Column, width: str | Column) -> Column:
    """Dense array<double> of ``width`` from sorted, distinct entries (see
    :func:`distinct_entries`): each entry adds a run of zeros up to its
    position and its value, and a run of zeros pads the tail. Linear in
    width plus entries."""
    e = _col(entries)
    w = _col(width)
    n = F.size(e)

    def piece(k: Column) -> Column:
        gap = e[k]["i"] - F.when(k == 0, F.lit(0)).otherwise(e[k - 1]["i"]) - 1
        return F.concat(F.array_repeat(F.lit(0.0), gap), F.array(e[k]["v"]))

    body = F.flatten(F.transform(F.sequence(F.lit(0), n - 1), piece))
    tail = F.array_repeat(F.lit(0.0), w - F.when(n > 0, e[n - 1]["i"]).otherwise(F.lit(0)))
    dense = F.when(n > 0, F.concat(body, tail)).otherwise(F.array_repeat(F.lit(0.0), w))
    return F.when(w > 0, dense).otherwise(F.array().cast("array<double>"))


def with_dense_array(df: DataFrame, out: str, indices: str | Column, values: str | Column,
                     width: str | Column, one_based: bool = True) -> DataFrame:
    """Add ``out``: the dense array<double> of ``width`` holding the listed
    values at their indices and 0.0 elsewhere. The sorted entries are a
    column of their own (evaluated once per row): an expression used inside
    an array lambda would otherwise be evaluated again for every element."""
    sorted_tmp, tmp = f"_{out}_sorted", f"_{out}_entries"
    w = _col(width)
    return (df.withColumn(sorted_tmp, sorted_entries(indices, values, w, one_based))
              .withColumn(tmp, distinct_entries(sorted_tmp))
              .withColumn(out, dense_from_entries(tmp, w))
              .drop(sorted_tmp, tmp))


def l1_normalize(arr: str | Column) -> Column:
    """An array divided by the sum of its absolute values; an all-zero array
    stays all zeros."""
    a = _col(arr)
    norm = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + F.abs(x))
    return F.when(norm == 0, a).otherwise(F.transform(a, lambda x: x / norm))


def dot(arr: str | Column, weights: Sequence[float]) -> Column:
    """Dot product of an array column with a constant weight vector."""
    a = _col(arr)
    terms = [a[i] * F.lit(float(w)) for i, w in enumerate(weights)]
    out = F.lit(0.0)
    for t in terms:
        out = out + t
    return out


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def squared_distance(values: Sequence[Column], center: Sequence[float]) -> Column:
    """Squared Euclidean distance of a row's values to a constant centre."""
    out = F.lit(0.0)
    for v, c in zip(values, center):
        d = v - F.lit(float(c))
        out = out + d * d
    return out
