"""Shards that all match the corpus mixture: proportional stratified interleaving.

Rows of each source are shuffled by a seeded hash and ranked; a row's rank, plus
an offset below 1 drawn for its source, divided by the source's size is its
fractional rank. Sorted by fractional
rank, the sources interleave in proportion, so equal cuts of that order give
shards whose row counts differ by at most one and whose mixtures agree to
within about a row per source.

Ranks are computed in two levels (rows within hash ranges, then offsets from
the range counts), so no task holds a whole source, however large it is.

Defined results: a null source is a source of its own; repeated rows are
dealt like any others; nulls in other columns have no effect; an empty table
gives an empty table. ``shard`` and ``slot`` replace input columns of those
names. Both levels move whole rows, so pass keys rather than long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfit.llm.columns import nested, quoted
from tabfit.session import run_dir, write_table

ROWS_PER_RANGE = 20_000


def _range_bits(rows: int) -> int:
    """Bits that split ``rows`` evenly spread keys into ranges of at most about
    ``ROWS_PER_RANGE``, and into 64 at least, so that small tables spread too."""
    return max(6, (rows // ROWS_PER_RANGE).bit_length())


def _with_rank(df: DataFrame, group: list[str], cell: str, order: list[Column]) -> DataFrame:
    """``df`` with ``rank`` (from 0, within ``group``) and ``size`` of the
    group. ``cell`` must not decrease along ``order``; only the counts of
    cells meet in one place."""
    within = Window.partitionBy(*group).orderBy(cell)
    counts = df.groupBy(*group, cell).count().select(
        *group, cell, (F.sum("count").over(within) - F.col("count")).alias("before"),
        F.sum("count").over(Window.partitionBy(*group)).alias("size"))
    rows = df.withColumn("place", F.row_number().over(Window.partitionBy(*group, cell).orderBy(*order)))
    return (rows.join(counts, [*group, cell])
            .withColumn("rank", F.col("before") + F.col("place") - 1).drop("before", "place"))


def interleaved_shards(df: DataFrame, n_shards: int, source: str = "source", seed: int = 7) -> DataFrame:
    """``df`` with ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (the row's
    place in its shard, gapless from 0)."""
    spark = df.sparkSession
    kept = df.select(*[F.col(quoted(c)) for c in df.columns if c not in ("shard", "slot")])
    # Equal hashes within a source mean equal rows, which are interchangeable.
    rows = kept.select(
        nested(kept),
        F.coalesce(F.concat(F.lit("="), F.col(quoted(source)).cast("string")), F.lit("")).alias("stratum"),
        F.xxhash64(F.lit(seed), *[F.col(quoted(c)) for c in kept.columns]).alias("key"))
    rows = write_table(rows, run_dir(spark, "shard-keys"))
    total = rows.count()
    bits = _range_bits(total)

    ranked = _with_rank(rows.withColumn("cell", F.shiftright("key", 64 - bits)), ["stratum"], "cell", [F.col("key")])
    # Every source starts at a place of its own, so that many small ones spread evenly.
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "stratum"), 34) / F.lit(1 << 30)
    part = (F.col("rank") + offset) / F.col("size")
    ranked = write_table(
        ranked.select("row", "stratum", "key", part.alias("part"),
                      F.floor(part * (1 << bits)).alias("cell"), F.lit(0).alias("all")),
        run_dir(spark, "shard-ranks"))
    order = [F.col("part"), F.col("stratum"), F.col("key")]
    placed = _with_rank(ranked, ["all"], "cell", order)
    shard = F.expr(f"rank * {n_shards} div size")
    first = F.expr(f"(shard * size + {n_shards - 1}) div {n_shards}")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("rank") - first)
            .select("row.*", F.col("shard").cast("int").alias("shard"), "slot"))
