"""Row and column preparation: projection with a label, null/NaN drops,
drops and renames, long-form record views, keyed and random splits, and
keeping one row per key (first delivery, newest snapshot)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tabfit.functions.columns import complete_rows, keyed_bucket


def double_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """Names among ``columns`` (default: all) whose type is float or double."""
    wanted = set(columns) if columns is not None else None
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, (DoubleType, FloatType)) and (wanted is None or f.name in wanted)
    ]


def select_label(df: DataFrame, label: str | None, features: Sequence[str],
                 keep: Sequence[str] = (), allow_target_feature: bool = False) -> DataFrame:
    """Keep ``keep`` columns, the features, and the target aliased ``label``.

    A target that is also listed as a feature makes the fit trivial, so it
    is refused unless ``allow_target_feature`` is set.
    """
    if label is not None and label in features and not allow_target_feature:
        raise ValueError(f"target {label!r} is also listed as a feature")
    cols = [F.col(c) for c in keep]
    if label is not None:
        cols.append(F.col(label).cast("double").alias("label"))
    cols += [F.col(c) for c in features if c not in keep]
    return df.select(*cols)


def feature_leakage(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """How each feature relates to ``label`` over the rows where both are known
    (neither null nor NaN): (feature, n, correlation, leaks).

    A feature leaks if it equals the label in every such row; a strong
    correlation alone is no leak. The correlation is null when either side is
    constant or n is below 2. One aggregate covers all features."""
    y = F.col(label).cast("double")
    known_label = y.isNotNull() & ~F.isnan(y)
    found = []
    for i, name in enumerate(features):
        x = F.col(name).cast("double")
        both = known_label & x.isNotNull() & ~F.isnan(x)
        a, b = F.when(both, x), F.when(both, y)
        varies = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        found.append(F.struct(F.lit(name).alias("feature"), F.count_if(both).alias("n"),
                              F.when(varies, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))).alias("correlation"),
                              ((F.count_if(both) > 0) & (F.count_if(both & (x != y)) == 0)).alias("leaks")).alias(f"f{i}"))
    return df.agg(*found).select(F.inline(F.array(*[F.col(f"f{i}") for i in range(len(found))])))


def refuse_leaks(df: DataFrame, label: str, features: Sequence[str]) -> None:
    """Raise a ValueError if a feature gives the label away (see
    :func:`feature_leakage`). Called before a fit."""
    leaking = [r.feature for r in feature_leakage(df, label, features).where("leaks").collect()]
    if leaking:
        raise ValueError(f"features that equal the label {label!r}: {', '.join(leaking)}")


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``subset`` (default: all columns) or a
    NaN in any floating-point column among them. Empty strings are values."""
    cols = list(subset) if subset is not None else df.columns
    return df.where(complete_rows(cols, double_columns(df, cols)))


def drop_rename(df: DataFrame, drop: Sequence[str] = (),
                rename: Mapping[str, str] | None = None) -> DataFrame:
    """Drop and rename columns; a name that is not present is a no-op."""
    out = df.drop(*drop)
    present = {k: v for k, v in (rename or {}).items() if k in out.columns}
    return out.withColumnsRenamed(present) if present else out


def record_view(df: DataFrame, id_col: str) -> DataFrame:
    """Long form of a table: one row per (record, column) with the column's
    1-based position among the non-id columns and the field as text.

    Exploding an array of structs keeps the work on the executors; an empty
    table gives an empty result, and nulls stay null.
    """
    others = [c for c in df.columns if c != id_col]
    entries = F.array(*[
        F.struct(
            F.lit(pos).alias("position"),
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("value"),
        )
        for pos, name in enumerate(others, start=1)
    ])
    return df.select(F.col(id_col), F.inline(entries))


def keyed_split(df: DataFrame, key: str, train_fraction: float = 0.7,
                seed: str = "12345", bucket_col: str = "bucket") -> DataFrame:
    """Add ``bucket`` (0-9999) and ``side`` ('train'/'test') from a hash of the key.

    The side of a row depends on its key alone; the split is stable under
    repartitioning and row order and needs no shuffle or sort.
    """
    threshold = int(round(train_fraction * 10_000))
    b = keyed_bucket(key, seed)
    return df.withColumn(bucket_col, b).withColumn(
        "side", F.when(F.col(bucket_col) < threshold, F.lit("train")).otherwise(F.lit("test"))
    )


def keyed_filter(df: DataFrame, key: str, seed: str, below: int, train: bool = True) -> DataFrame:
    """Rows whose bucket under ``seed`` is below ``below`` (or not, when
    ``train`` is False)."""
    b = keyed_bucket(key, seed)
    return df.where(b < below) if train else df.where(b >= below)


def random_split(df: DataFrame, weights: Sequence[float] = (0.7, 0.3), seed: int = 12345,
                 names: Sequence[str] = ("train", "test")) -> DataFrame:
    """Tag each row with a side drawn independently with the given
    probabilities. One uniform draw per row, seeded per partition; unlike
    DataFrame.randomSplit it needs no sort and scans the input once."""
    total = float(sum(weights))
    u = F.rand(seed)
    side: Column | None = None
    acc = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        side = (F.when(u < acc, F.lit(name)) if side is None
                else side.when(u < acc, F.lit(name)))
    side = side.otherwise(F.lit(names[-1])) if side is not None else F.lit(names[-1])
    return df.withColumn("side", side)


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order``.

    A row_number window filtered to 1: Spark shuffles by key once and,
    since the filter is a group limit, already trims each partition's
    candidates before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1).drop("_rn"))


def first_delivery(df: DataFrame, key: str = "visit_id", arrival: str = "ingested_at") -> DataFrame:
    """One row per key: the copy that arrived first, every column as stored."""
    return first_per_key(df, key, [F.col(arrival).asc()])


def newest_snapshot(df: DataFrame, key: str = "customer_id", version: str = "updated_at") -> DataFrame:
    """One row per key: the snapshot with the greatest ``version``."""
    return first_per_key(df, key, [F.col(version).desc()])
