"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.session import run_dir, write_table


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select(F.col("v"), F.col("u"))).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node's smaller neighbours, and the node, to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("low"))
    moved = links.join(least, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(least).toDF("u", "v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node of
    ``links`` (two long columns, any order; links of a node to itself are
    ignored) that has a smaller one in its component.

    Alternates large-star and small-star steps until the links no longer
    change, about log(n) times. Every step is stored, so a lost executor costs
    at most one step.
    """
    spark = links.sparkSession
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    state, step = None, 0
    while True:
        links = write_table(links, run_dir(spark, f"component-links-{step}"))
        # Equal sums of 64-bit hashes and equal counts: the same set of links.
        found = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if found == state or not found[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state, step = found, step + 1
        links = _small_star(_large_star(links))
