"""File sources and sinks: CSV with a header (inferred or declared schema,
quoted fields included), CSV whose rows carry one leading unnamed field, and
LIBSVM.

These read files straight into DataFrames with Spark's own readers, so
files split into partitions and scan in parallel. With a declared schema the
driver learns each file's first two records, one small row per file.
"""

from __future__ import annotations

import csv
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructField, StructType

# A file whose records may span lines is read by one task, so its size is bounded.
MAX_FILE_BYTES = 1 << 30
ROWS_PER_FILE = 1_000_000
# Quotes inside a field are doubled; white space around it is part of it.
QUOTING = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def column_name(header: str) -> str:
    """A header name as a column name: lower case, spaces to underscores."""
    return re.sub(r"\s+", "_", header.strip().lower())


def _first_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first two CSV records of a file given as lines (file, size, line)."""
    about = {}

    def lines() -> Iterator[str]:
        for batch in batches:
            about.setdefault("file", batch.column(0)[:1])
            about.setdefault("size", batch.column(1)[:1])
            yield from (line.removeprefix("\ufeff") + "\n" for line in batch.column(2).to_pylist())

    records = csv.reader(lines())
    first, second = next(records, None), next(records, [])
    if first is not None:
        yield pa.RecordBatch.from_arrays(
            [about["file"], about["size"], pa.array([first]), pa.array([len(second)], pa.int32())],
            ["file", "size", "first", "width"])


def _file_starts(spark: SparkSession, path: str) -> list:
    """(file, size, fields of the first record, width of the second) of every
    file that isn't empty. Each file is one partition, of which only the first
    lines are read."""
    probe = spark.newSession()
    probe.conf.set("spark.sql.files.maxPartitionBytes", str(1 << 50))
    probe.conf.set("spark.sql.files.openCostInBytes", str(1 << 50))
    probe.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    lines = probe.read.text(path).select("_metadata.file_path", "_metadata.file_size", "value")
    return sorted(lines.mapInArrow(_first_records, "file string, size long, first array<string>, width int").collect())


def _layouts(spark: SparkSession, path: str, declared: set[str] = frozenset(),
             max_bytes: int | None = None) -> dict[tuple[tuple[str, ...], bool, bool], list[str]]:
    """The files under ``path`` by layout: header names, whether the file
    starts with that header, and whether rows have one field more than it.

    The first file of a folder holds the header of all its files. The others
    may have none, or bring their own: a first record of which at least half
    the fields are names of that header or ``declared`` ones.
    """
    out, headers = defaultdict(list), {}
    for file, size, first, width in _file_starts(spark, path):
        if max_bytes is not None and size > max_bytes:
            raise ValueError(f"{file} has {size} bytes; one task reads it whole, so at most {max_bytes} are allowed")
        names = tuple(column_name(h) for h in first)
        known = headers.setdefault(file.rsplit("/", 1)[0], names)
        own = 2 * len(set(names) & (set(known) | declared)) >= len(names)
        width = width if own else len(first)
        names = names if own else known
        out[names, own, width == len(names) + 1].append(unquote(file))
    return out


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """``df`` as UTF-8 CSV files with a header line each, which
    :func:`read_csv` with ``multiline`` reads back unchanged. Fields with a comma, a quote or
    a line break are quoted, with inner quotes doubled; null is an empty field
    and empty text a pair of quotes. A line of one null can't be told from no
    line, so a table needs two columns."""
    if len(df.columns) < 2:
        raise ValueError("a CSV table needs at least two columns")
    df.write.options(**QUOTING, header=True, nullValue="", emptyValue='""', maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             normalize_names: bool = True, multiline: bool = False, max_file_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """CSV files with a header line. With ``schema`` the columns are typed
    as declared (no inference pass) and fields bind by the header of their
    own file or, in further part files without one, of their folder; a column
    that a file lacks is null. An empty field is null, a pair of quotes empty
    text. Otherwise types are inferred and all files must share one header.

    Quoted fields may hold commas and doubled quotes, and with ``multiline``
    line breaks too. One task then reads each file, and a file of more than
    ``max_file_bytes`` raises a ValueError. CRLF line endings are accepted.
    Header names become lower-case with underscores when ``normalize_names``
    is set."""
    if schema is None:
        df = spark.read.options(**QUOTING, header=True, inferSchema=True, multiLine=multiline).csv(path)
        return df.toDF(*[column_name(c) for c in df.columns]) if normalize_names else df
    wanted = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    types = {column_name(f.name): f.dataType for f in wanted}
    out = spark.createDataFrame([], wanted)
    for position, ((names, own, _), files) in enumerate(
            _layouts(spark, path, set(types), max_file_bytes if multiline else None).items()):
        df = _typed_files(spark, files, own, [(n, types.get(n, StringType())) for n in names], multiline)
        df = df.select(*[(F.col(f"`{column_name(f.name)}`") if column_name(f.name) in names
                          else F.lit(None).cast(f.dataType)).alias(f.name) for f in wanted])
        out = out.union(df) if position else df
    return out


def _typed_files(spark: SparkSession, files: list[str], header: bool, fields: list[tuple[str, DataType]],
                 multiline: bool = False) -> DataFrame:
    schema = StructType([StructField(n, t) for n, t in fields])
    # Only an empty field without quotes is null, so no text may stand for it.
    return spark.read.options(**QUOTING, header=header, multiLine=multiline, nullValue=uuid.uuid4().hex).schema(schema).csv(files)


def read_ragged_csv(spark: SparkSession, path: str, index_col: str = "row_no",
                    value_type: DataType = DoubleType()) -> DataFrame:
    """CSV files whose data rows may have one leading field the header does
    not name (a row number). Where a file's rows are one field wider than its
    header, the first field becomes ``index_col`` and each other one lands in
    its own column instead of shifting by one; elsewhere ``index_col`` is null."""
    index = StructField(index_col, LongType())
    out = None
    for (names, own, wider), files in _layouts(spark, path).items():
        fields = [(n, value_type) for n in names]
        df = _typed_files(spark, files, own, [(index_col, LongType()), *fields] if wider else fields)
        if not wider:
            df = df.select(F.lit(None).cast("bigint").alias(index_col), "*")
        out = out.unionByName(df, allowMissingColumns=True) if out is not None else df
    return out if out is not None else spark.createDataFrame([], StructType([index]))


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM files as (label, features): 1-based indices in the file become
    0-based vector positions. Every line is data. ``num_features`` fixes
    the width and saves the pass that finds the largest index."""
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)
