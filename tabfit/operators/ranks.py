"""Running totals, medians and ranking quality over any number of rows.

A global order would put all rows of a group into one task. Here the distinct
values are cut into ranges, each range is totalled, and a value's running total
is that of its own range plus all ranges before it. Equal values are counted
together first, so repeated ones cost one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabfit.session import run_dir, write_table


def join_groups(df: DataFrame, found: DataFrame, groups: Sequence[str], how: str = "inner") -> DataFrame:
    """``df`` with the other columns of ``found``, which has a row per group.
    Nulls are a group of their own."""
    renamed = found.withColumnsRenamed({g: f"_own_{g}" for g in groups})
    if not groups:
        return df.join(renamed, how=how)  # one row
    same = [F.col(g).eqNullSafe(F.col(f"_own_{g}")) for g in groups]
    return df.join(renamed, same, how).drop(*[f"_own_{g}" for g in groups])


def running_totals(df: DataFrame, groups: Sequence[str], order: str, amounts: dict[str, str]) -> DataFrame:
    """``df`` with, under each name in ``amounts``, the sum of that column over
    all rows of the same group whose ``order`` is not greater. Rows are unique
    in group and order."""
    keys = list(groups)
    # Stored, as ranges are drawn anew on every run.
    ranged = write_table(df.repartitionByRange(*keys, order).withColumn("_range", F.spark_partition_id()),
                         run_dir(df.sparkSession, "running_total"))
    sums = ranged.groupBy(*keys, "_range").agg(*[F.sum(a).alias(f"_sum_{out}") for out, a in amounts.items()])
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range and group in it.
    before = sums.select(*keys, "_range", *[
        F.coalesce(F.sum(f"_sum_{out}").over(earlier), F.lit(0)).alias(f"_before_{out}") for out in amounts])
    within = Window.partitionBy(*keys, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    placed = join_groups(ranged.withColumns({f"_within_{out}": F.sum(a).over(within) for out, a in amounts.items()}),
                         before, [*keys, "_range"])
    return placed.select(*df.columns, *[(F.col(f"_within_{out}") + F.col(f"_before_{out}")).alias(out) for out in amounts])


def running_total(df: DataFrame, groups: Sequence[str], order: str, amount: str, out: str = "total") -> DataFrame:
    """:func:`running_totals` of one column."""
    return running_totals(df, groups, order, {out: amount})


def exact_medians(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """``median`` of the known (neither null nor NaN) ``value`` of each group:
    the middle one, or the mean of the two middle ones. Groups without a known
    value have no row."""
    keys = list(groups)
    v = F.col(value).cast("double")
    counts = df.select(*keys, v.alias("_value")).where(F.col("_value").isNotNull() & ~F.isnan("_value")).groupBy(
        *keys, "_value").agg(F.count("*").alias("_n"))
    placed = running_total(counts, keys, "_value", "_n", "_upto")
    sizes = placed.groupBy(*keys).agg(F.max("_upto").alias("_size"))
    # The values that cover the places (n + 1) / 2, rounded down and up.
    place = (F.col("_size") + 1) / 2
    covers = [(p > F.col("_upto") - F.col("_n")) & (p <= F.col("_upto")) for p in (F.floor(place), F.ceil(place))]
    middle = join_groups(placed, sizes, keys).where(covers[0] | covers[1])
    return middle.groupBy(*keys).agg(((F.min("_value") + F.max("_value")) / 2).alias("median")).where("median is not null")


def impute_medians(df: DataFrame, value: str, groups: Sequence[str], flag: str = "imputed") -> DataFrame:
    """``df`` with each missing (null or NaN) ``value`` replaced by the median
    of its group or, if that has no known value, of all rows; null if there is
    none at all. ``flag`` tells which values were filled. Filling the result
    again changes nothing."""
    v = F.col(value).cast("double")
    missing = v.isNull() | F.isnan(v)
    overall = exact_medians(df, [], value).first()
    by_group = join_groups(df, exact_medians(df, groups, value).withColumnRenamed("median", "_median"), groups, "left")
    found = F.coalesce("_median", F.lit(overall["median"] if overall else None).cast("double"))
    filled = by_group.withColumn(flag, missing & found.isNotNull()).withColumn(value, F.when(missing, found).otherwise(v))
    return filled.select(*df.columns, flag)


def area_under_curve(df: DataFrame, groups: Sequence[str], label: str = "label", score: str = "probability") -> DataFrame:
    """``auc`` of each group: the share of pairs of a row labelled 1 and one
    labelled 0 in which the first has the higher score, equal scores counting
    half; null if a group lacks one of the labels."""
    keys = list(groups)
    counts = df.groupBy(*keys, F.col(score).alias("_score")).agg(
        F.count_if(F.col(label) == 1).alias("_ones"), F.count_if(F.col(label) == 0).alias("_zeros"))
    placed = running_total(counts, keys, "_score", "_zeros", "_upto")
    wins = F.sum(F.col("_ones") * (F.col("_upto") - F.col("_zeros") / 2))
    pairs = F.sum("_ones").cast("double") * F.sum("_zeros")
    return placed.groupBy(*keys).agg(F.when(pairs > 0, wins / pairs).alias("auc"))


def distribution_distances(df: DataFrame, groups: Sequence[str], value: str, sample: str, samples: int) -> DataFrame:
    """How far each sample's values are distributed from those of sample 0: the
    greatest difference, over all numbers v, between the shares of values that
    are at most v (the two-sample Kolmogorov-Smirnov distance).

    ``sample`` numbers the rows' samples from 0 to ``samples``. Null and NaN
    values are unknown and don't count. All samples share one pass over the
    distinct values, so a few dozen of them are fine. Rows (groups, sample,
    distance) for samples 1 and up of each group with a known value; null where
    the sample or sample 0 has none."""
    keys = list(groups)
    v = F.col(value).cast("double")
    numbers = range(samples + 1)
    counts = df.select(*keys, v.alias("_value"), F.col(sample).alias("_sample")).where(
        F.col("_value").isNotNull() & ~F.isnan("_value")).groupBy(*keys, "_value").agg(
        *[F.count_if(F.col("_sample") == i).alias(f"_n{i}") for i in numbers])
    placed = running_totals(counts, keys, "_value", {f"_upto{i}": f"_n{i}" for i in numbers})
    # A sample's last running total is its size.
    sizes = placed.groupBy(*keys).agg(*[F.max(f"_upto{i}").alias(f"_size{i}") for i in numbers])
    share = lambda i: F.when(F.col(f"_size{i}") > 0, F.col(f"_upto{i}") / F.col(f"_size{i}"))
    distances = join_groups(placed, sizes, keys).groupBy(*keys).agg(
        *[F.max(F.abs(share(i) - share(0))).alias(f"_d{i}") for i in numbers[1:]])
    return distances.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(i).alias("sample"), F.col(f"_d{i}").alias("distance")) for i in numbers[1:]])))
