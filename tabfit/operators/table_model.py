"""A classifier over raw table columns, stored and replayed as a whole.

Fitting learns what fills gaps, how categories are numbered and the logistic
weights, all from the same rows. The three are saved together as one small
table. A loaded model turns rows into probabilities with column expressions
only, so it scores batches and streams alike.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.columns import sigmoid
from tabfit.operators.features import fit_categories, one_hot_columns
from tabfit.operators.models import fit_logistic
from tabfit.operators.ranks import exact_medians

MEDIAN = "median"
STATE = "part string, position int, name string, text string, value double"


@dataclass(frozen=True)
class TableModel:
    """``features``: input columns in order; ``fills``: what a missing value
    becomes, a number or a text; ``categories``: of each categorical column,
    numbered from 0, of which the last has no indicator; ``weights``: the
    intercept, then one per term. Without weights no probability is known."""

    features: list[str]
    fills: dict[str, float | str]
    categories: dict[str, list[str]]
    weights: list[float] | None
    unseen_fails: bool = True

    def terms(self) -> list[str]:
        """Names of the weights: a column, or ``column=category``."""
        out = ["intercept"]
        for c in self.features:
            out += [f"{c}={x}" for x in self.categories[c][:-1]] if c in self.categories else [c]
        return out

    def filled(self, df: DataFrame) -> DataFrame:
        """``df`` with missing values filled."""
        return fill_gaps(df, self.fills)

    def transform(self, df: DataFrame) -> DataFrame:
        """``df``, gaps filled, with ``probability`` and ``prediction`` (1 above
        0.5). A category the model doesn't know raises, or counts as none of the
        known ones."""
        df = self.filled(df)
        if self.unseen_fails:
            df = _known_only(df, self.categories)
        if self.weights is None:
            return df.select("*", F.lit(None).cast("double").alias("probability"), F.lit(None).cast("int").alias("prediction"))
        margin, at = F.lit(self.weights[0]), 1
        for c in self.features:
            if c in self.categories:
                encoded = self.categories[c][:-1]
                if encoded:
                    pairs = [F.lit(x) for pair in zip(encoded, self.weights[at:at + len(encoded)]) for x in pair]
                    margin = margin + F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(c).cast("string")), F.lit(0.0))
                at += len(encoded)
            else:
                margin = margin + F.col(c).cast("double") * F.lit(self.weights[at])
                at += 1
        df = df.withColumn("probability", sigmoid(margin))
        return df.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the whole model as one table to the new folder ``path``."""
        rows = [("feature", i, c, None, None) for i, c in enumerate(self.features)]
        for c, fill in self.fills.items():
            rows.append(("fill", 0, c, fill, None) if isinstance(fill, str) else ("fill", 0, c, None, float(fill)))
        for c, known in self.categories.items():
            rows += [("column", 0, c, None, None), *(("category", i, c, x, None) for i, x in enumerate(known))]
        if self.weights is not None:
            rows += [("weight", i, name, None, float(w)) for i, (name, w) in enumerate(zip(self.terms(), self.weights))]
        rows.append(("unseen", 0, "fails" if self.unseen_fails else "counts as none", None, None))
        spark.createDataFrame(rows, STATE).coalesce(1).write.mode("errorifexists").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TableModel":
        rows = sorted(spark.read.schema(STATE).parquet(path).collect(), key=lambda r: (r.part, r.name, r.position))
        part = lambda name: [r for r in rows if r.part == name]
        weights = [r.value for r in sorted(part("weight"), key=lambda r: r.position)]
        return TableModel(
            features=[r.name for r in sorted(part("feature"), key=lambda r: r.position)],
            fills={r.name: r.value if r.text is None else r.text for r in part("fill")},
            categories={c.name: [r.text for r in part("category") if r.name == c.name] for c in part("column")},
            weights=weights or None, unseen_fails=part("unseen")[0].name == "fails")


def fill_gaps(df: DataFrame, fills: Mapping[str, float | str]) -> DataFrame:
    """``df`` with null and NaN replaced by the given number or text."""
    def fill(c: str) -> Column:
        if isinstance(fills[c], str):
            return F.coalesce(F.col(c), F.lit(fills[c]))
        v = F.col(c).cast("double")
        return F.when(v.isNull() | F.isnan(v), F.lit(float(fills[c]))).otherwise(v)

    return df.withColumns({c: fill(c) for c in fills}) if fills else df


def _known_only(df: DataFrame, categories: Mapping[str, list[str]]) -> DataFrame:
    """``df``, failing on a value that isn't among the categories. A filter, so
    that the check runs whichever columns are used later."""
    for name, known in categories.items():
        c = F.col(name).cast("string")
        message = F.concat(F.lit(f"unseen category in {name}: "), F.coalesce(c, F.lit("null")))
        df = df.where(F.when(c.isNull() | ~c.isin(known), F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    return df


def fit_table_model(df: DataFrame, features: Sequence[str], categorical: Sequence[str], label: str = "label",
                    fills: Mapping[str, float | str] | None = None, reg_param: float = 0.0,
                    unseen_fails: bool = True) -> TableModel:
    """Fit a binary classifier. ``fills`` maps a column to what replaces a
    missing value; ``MEDIAN`` stands for the median of its known values (0 if
    there are none). The driver holds the categories and one weight per term."""
    df = df.select(label, *features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        known: dict[str, float | str] = {}
        for c, fill in (fills or {}).items():
            if fill == MEDIAN:
                row = exact_medians(df, [], c).first()
                fill = row["median"] if row else 0.0
            known[c] = fill
        rows = fill_gaps(df, known)
        categories = fit_categories(rows, categorical) if categorical else {}
        if rows.select(label).distinct().count() < 2:
            return TableModel(list(features), known, categories, None, unseen_fails)
        encoded, names = one_hot_columns(rows, categories)
        columns = [x for c in features for x in names.get(c, [c])]
        model = fit_logistic(encoded, columns, label=label, reg_param=reg_param)
        weights = [float(model.intercept), *map(float, model.coefficients.toArray())]
        return TableModel(list(features), known, categories, weights, unseen_fails)
    finally:
        df.unpersist()
