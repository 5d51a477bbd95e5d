"""Feature operators: category numbering, one-hot indicators, assembly,
standard-deviation scaling, L1 normalisation and principal components.

Fitted state (category lists, standard deviations, loadings) is small and
is learned with one distributed pass; applying it is a column expression
or an MLlib transformer, so rows never leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA, OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfit.functions.columns import l1_normalize
from tabfit.operators.ranks import running_total
from tabfit.session import spread


# ---------------------------------------------------------------- categories

def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Number the values of each column by descending frequency, ties in
    ascending code-point order; null is not a category.

    Returns (column_name, category, frequency, category_index). Numbers come
    from running totals over ranges of categories, so that no task has to sort
    all of them, however many there are.
    """
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category"))
        for c in columns
    ])
    counts = (df.select(F.inline(pairs))
                .where(F.col("category").isNotNull())
                .groupBy("column_name", "category")
                .agg(F.count(F.lit(1)).alias("frequency")))
    ordered = counts.withColumns({"_order": F.struct(-F.col("frequency"), "category"), "_one": F.lit(1)})
    return running_total(ordered, ["column_name"], "_order", "_one", "_place").select(
        *counts.columns, (F.col("_place") - 1).cast("int").alias("category_index"))


def join_category_index(df: DataFrame, index: DataFrame, column: str, output: str,
                        handle_invalid: str = "error") -> DataFrame:
    """Add ``output``: the number of the row's category in ``index`` (from
    :func:`category_index`), found by a join, so that there may be millions.
    A null or unseen value raises when ``handle_invalid`` is 'error'; with
    'keep' it gets the number after the last."""
    own = index.where(F.col("column_name") == column).select(F.col("category").alias("_category"), F.col("category_index").alias("_index"))
    if handle_invalid == "keep":
        other = F.lit(own.count())
    else:
        other = F.raise_error(F.concat(F.lit(f"unseen category in {column}: "), F.coalesce(F.col(column).cast("string"), F.lit("null")))).cast("int")
    # Every row asks for its category, so a frequent one is a skewed join key, which Spark splits.
    return df.join(own, F.col(column).cast("string") == F.col("_category"), "left").select(
        *df.columns, F.coalesce("_index", other).cast("int").alias(output))


def sparse_indicators(df: DataFrame, index_col: str, categories: int, output: str) -> DataFrame:
    """Add ``output``: an MLlib vector with one entry per category but the last,
    1.0 at the row's own. Only that entry is stored. The last category, and a
    number beyond it, give zeros."""
    # The encoder reads the number of categories from the column's description.
    described = df.withColumn("_number", F.least(F.col(index_col), F.lit(categories - 1)).cast("double")).withMetadata(
        "_number", {"ml_attr": {"type": "nominal", "num_vals": categories}})
    return OneHotEncoder(inputCol="_number", outputCol=output, dropLast=True).fit(described).transform(described).drop("_number")


def one_hot_table(index: DataFrame) -> DataFrame:
    """Indicator arrays for an index table from :func:`category_index`.

    With m categories an indicator has m-1 entries: 1.0 at the category's
    index and 0.0 elsewhere; the last category is all zeros.
    """
    m = F.count(F.lit(1)).over(Window.partitionBy("column_name"))
    width = F.col("_m") - 1
    indicator = F.when(width <= 0, F.array().cast("array<double>")).otherwise(
        F.transform(
            F.sequence(F.lit(0), width - 1),
            lambda p: F.when(p == F.col("category_index"), F.lit(1.0)).otherwise(F.lit(0.0)),
        )
    )
    return index.withColumn("_m", m).withColumn("indicator", indicator).drop("_m")


def fit_categories(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Category lists of each column, in index order (see :func:`category_index`).

    Like MLlib's StringIndexer, the fitted state is the list of categories,
    which is small next to the rows; unlike it, the empty string is kept
    as a category of its own.
    """
    rows = category_index(df, columns).collect()
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in sorted(rows, key=lambda r: (r["column_name"], r["category_index"])):
        out[r["column_name"]].append(r["category"])
    return out


def one_hot_columns(df: DataFrame, categories: dict[str, list[str]],
                    handle_invalid: str = "error") -> tuple[DataFrame, dict[str, list[str]]]:
    """Add one 0/1 indicator column per category except the last of each
    column (the last is all zeros). A value outside the fitted categories
    raises when ``handle_invalid`` is 'error'; with 'keep' it gets zeros.

    Returns the frame and, per input column, the names of its indicator
    columns in category order.
    """
    names: dict[str, list[str]] = {}
    for col_name, cats in categories.items():
        c = F.col(col_name).cast("string")
        if handle_invalid == "error":
            # A filter, so that the check runs whichever columns are used later.
            df = df.where(F.when(
                c.isNull() | ~c.isin(cats),
                F.raise_error(F.concat(F.lit(f"unseen category in {col_name}: "),
                                       F.coalesce(c, F.lit("null")))).cast("boolean")
            ).otherwise(F.lit(True)))
        names[col_name] = []
        for i, cat in enumerate(cats[:-1]):
            out = f"{col_name}__{i}"
            df = df.withColumn(out, F.when(c == F.lit(cat), F.lit(1.0)).otherwise(F.lit(0.0)))
            names[col_name].append(out)
    return df, names


# ------------------------------------------------------------------ vectors

def assemble_array(columns: Sequence[str]) -> Column:
    """The listed numeric columns, in order, as one array<double>."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def assemble_vector(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """MLlib VectorAssembler: numeric and vector columns into one vector.
    Null or NaN raises, so drop them first."""
    return VectorAssembler(inputCols=list(columns), outputCol=output,
                           handleInvalid="error").transform(df)


def compressed_vector(df: DataFrame, arr: str, output: str) -> DataFrame:
    """Add ``output``: the array as an MLlib vector in its compact form,
    sparse when most entries are zero. Fits then cost O(non-zeros) per row
    (O(non-zeros squared) for a Gram matrix) instead of O(width)."""
    tmp = f"_{output}_dense"
    return VectorAssembler(inputCols=[tmp], outputCol=output, handleInvalid="error") \
        .transform(df.withColumn(tmp, array_to_vector(F.col(arr)))).drop(tmp)


def l1_normalize_array(arr: str | Column) -> Column:
    """Shares of the L1 norm; a zero array stays zero (see functions.columns)."""
    return l1_normalize(arr)


# ------------------------------------------------------------------ scaling

def scaler_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(position, feature, mean, std) per column, std with divisor n-1.

    One aggregate over the table; the result has one row per column.
    """
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c)).alias(f"m__{c}"), F.stddev_samp(F.col(c)).alias(f"s__{c}")]
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"),
                 F.col(f"m__{c}").alias("mean"), F.col(f"s__{c}").alias("std"))
        for i, c in enumerate(columns)
    ])
    return wide.select(F.inline(entries))


def standard_scale(df: DataFrame, input_col: str = "features",
                   output_col: str = "scaled", with_mean: bool = False):
    """Fit MLlib StandardScaler (divide by the sample standard deviation; a
    constant feature becomes 0) and apply it. Returns (model, frame)."""
    model = StandardScaler(inputCol=input_col, outputCol=output_col,
                           withStd=True, withMean=with_mean).fit(df)
    return model, model.transform(df)


def independent_features(df: DataFrame, columns: Sequence[str], tol: float = 1e-9) -> list[str]:
    """``columns`` without those that are constant or a linear combination of
    the ones before them, up to ``tol`` of their variance. One aggregate; rows
    must be complete."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[:i + 1]]
    found = df.agg(*[F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"v{i}")
                     for i, (a, b) in enumerate(pairs)]).first()
    cov = {frozenset(p): found[f"v{i}"] or 0.0 for i, p in enumerate(pairs)}
    std = {c: cov[frozenset([c])] ** 0.5 for c in columns}
    kept: list[str] = []
    for c in columns:
        if std[c] == 0:
            continue
        corr = lambda a, b: 1.0 if a == b else cov[frozenset([a, b])] / (std[a] * std[b])
        shared = np.array([corr(c, k) for k in kept])
        explained = shared @ np.linalg.solve([[corr(a, b) for b in kept] for a in kept], shared) if kept else 0.0
        if 1 - explained > tol:
            kept.append(c)
    return kept


# ---------------------------------------------------------------------- PCA

@dataclass
class PCAResult:
    """Leading principal directions of a vector column.

    loadings:    d x k matrix, unit columns, each signed so that its entry of
                 largest magnitude is positive.
    eigenvalues: the k largest eigenvalues of the sample covariance.
    shares:      eigenvalues divided by the total variance (trace).
    """
    loadings: np.ndarray
    eigenvalues: np.ndarray
    shares: np.ndarray
    model: object = None
    signs: tuple = ()


def fit_pca(df: DataFrame, input_col: str, k: int) -> PCAResult:
    """MLlib PCA: sample covariance aggregated over the executors, then a
    d x d eigen-decomposition. Only the d x k loadings return to the driver.

    Signs are made canonical (largest-magnitude entry positive) because an
    eigenvector's sign is arbitrary.
    """
    data = spread(df.select(input_col)).persist()
    try:
        model = PCA(k=k, inputCol=input_col, outputCol="_pca").fit(data)
        variances = data.select(Summarizer.variance(F.col(input_col)).alias("v")).first()["v"]
    finally:
        data.unpersist()
    pc = model.pc.toArray().copy()
    shares = np.array(model.explainedVariance.toArray(), dtype=float)
    signs = []
    for j in range(pc.shape[1]):
        i = int(np.argmax(np.abs(pc[:, j])))
        signs.append(-1.0 if pc[i, j] < 0 else 1.0)
        pc[:, j] *= signs[-1]
    trace = float(np.sum(variances.toArray()))
    return PCAResult(loadings=pc, eigenvalues=shares * trace, shares=shares, model=model,
                     signs=tuple(signs))


def project_vectors(df: DataFrame, vec_col: str, pca: PCAResult, out: str) -> DataFrame:
    """Add ``out``: x . V as array<double> for a vector column, using the
    fitted MLlib model's own (BLAS) projection, then the canonical signs."""
    model = pca.model.copy().setInputCol(vec_col).setOutputCol(f"_{out}_v")
    projected = model.transform(df)
    signs = F.array(*[F.lit(float(s)) for s in pca.signs])
    arr = F.zip_with(vector_to_array(F.col(f"_{out}_v"), "float64"), signs, lambda a, b: a * b)
    return projected.withColumn(out, arr).drop(f"_{out}_v")


def project(arr: str | Column, loadings: np.ndarray) -> Column:
    """array<double> of x . V for a constant d x k loading matrix, without
    centring. The loadings are literals in the plan, bounded by d * k."""
    a = F.col(arr) if isinstance(arr, str) else arr
    comps = []
    for j in range(loadings.shape[1]):
        acc = F.lit(0.0)
        w = loadings[:, j]
        nz = [(i, float(w[i])) for i in range(len(w)) if w[i] != 0.0]
        if len(nz) > 64:
            weights = F.array(*[F.lit(float(x)) for x in w])
            acc = F.aggregate(F.zip_with(a, weights, lambda x, y: x * y), F.lit(0.0),
                              lambda s, v: s + v)
        else:
            for i, wi in nz:
                acc = acc + a[i] * F.lit(wi)
        comps.append(acc)
    return F.array(*comps)


def to_vector(arr: str | Column) -> Column:
    return array_to_vector(F.col(arr) if isinstance(arr, str) else arr)


def to_array(vec: str | Column) -> Column:
    return vector_to_array(F.col(vec) if isinstance(vec, str) else vec, "float64")
