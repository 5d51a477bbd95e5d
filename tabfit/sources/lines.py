"""Parsers for text exports stored as a table of lines
(``file_name``, ``line_no``, ``text``): CSV with a header, CSV whose rows
carry a leading row number the header does not name, and LIBSVM.

All parsing is done with built-in string and array functions, so lines are
parsed where they are stored; only one scalar (a LIBSVM width) or one
header row per file is ever combined with the data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalized_name(c: Column) -> Column:
    """Header name as a column name: trimmed, lower-cased, spaces to '_'."""
    return F.regexp_replace(F.lower(F.trim(c)), r"\s+", "_")


def _clean(text: Column) -> Column:
    """A line without its trailing carriage return."""
    return F.regexp_replace(text, r"\r$", "")


def _fields(text: Column) -> Column:
    return F.split(_clean(text), ",", -1)


def _headers(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") == 1).select(
        "file_name", F.transform(_fields(F.col("text")), normalized_name).alias("names"))


def csv_from_lines(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Typed rows of CSV files given as lines; line 1 of each file is its header.

    ``columns`` maps output names (normalised header names) to Spark types.
    Fields bind to columns by header name, so files may order columns
    differently. Returns file_name, line_no and the columns, one row per
    data line; a field that is absent or does not parse is null.
    """
    headers = _headers(lines)
    data = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", _fields(F.col("text")).alias("fields"))
    joined = data.join(headers, "file_name", "left")
    out = [F.col("file_name"), F.col("line_no")]
    for name, dtype in columns.items():
        pos = F.array_position(F.col("names"), F.lit(name))
        value = F.when(pos > 0, F.trim(F.element_at(F.col("fields"), pos.cast("int"))))
        out.append(_typed(value, dtype).alias(name))
    return joined.select(*out)


def _typed(value: Column, dtype: str) -> Column:
    """A field as ``dtype``; text that does not parse becomes null."""
    return value.try_cast(dtype)


def ragged_csv_from_lines(lines: DataFrame, columns: Mapping[str, str],
                          index_name: str = "row_no") -> DataFrame:
    """Typed rows of CSV files whose data rows may carry one leading field
    more than the header names (a row number).

    Per file, the widest data row is compared with the header: when it has
    one field more, the first field becomes ``index_name`` and field k+1
    binds to header name k; otherwise fields bind by position and the
    index is the data line's number (line_no - 1).
    """
    headers = _headers(lines)
    data = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", _fields(F.col("text")).alias("fields"))
    widths = data.groupBy("file_name").agg(F.max(F.size("fields")).alias("data_width"))
    meta = headers.join(widths, "file_name", "left").withColumn(
        "offset", F.when(F.col("data_width") == F.size("names") + 1, 1).otherwise(0))
    joined = data.join(meta, "file_name", "left")
    index = F.when(F.col("offset") == 1, F.trim(F.col("fields")[0]).try_cast("bigint")) \
             .otherwise((F.col("line_no") - 1).cast("bigint"))
    out = [F.col("file_name"), index.alias(index_name)]
    for name, dtype in columns.items():
        pos = F.array_position(F.col("names"), F.lit(name)).cast("int")
        value = F.when(pos > 0, F.trim(F.element_at(F.col("fields"), pos + F.col("offset"))))
        out.append(_typed(value, dtype).alias(name))
    return joined.select(*out)


def libsvm_from_lines(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Parse LIBSVM lines ('label i:v i:v ...', 1-based indices, no header).

    Returns file_name, line_no, label, width, indices (0-based, as written)
    and values. The width is ``width`` when given, else the largest index
    over all lines: one scalar aggregate.
    """
    tokens = F.split(F.trim(F.regexp_replace(F.col("text"), r"\r$", "")), r"\s+", -1)
    pairs = F.filter(F.slice(tokens, 2, 1 << 30), lambda t: t.contains(":"))
    parsed = lines.select(
        "file_name", "line_no",
        tokens[0].try_cast("double").alias("label"),
        F.transform(pairs, lambda p: (F.split(p, ":")[0].cast("int") - 1)).alias("indices"),
        F.transform(pairs, lambda p: F.split(p, ":")[1].cast("double")).alias("values"),
    )
    if width is None:
        top = parsed.agg(F.max(F.array_max("indices"))).first()[0]
        width = int(top) + 1 if top is not None else 0
    return parsed.select("file_name", "line_no", "label", F.lit(int(width)).alias("width"),
                         "indices", "values")
