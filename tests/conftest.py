import glob
import math
import os
import sys
import tempfile
import datetime as dt
import time

import duckdb
import pytest
from pyspark.sql import SparkSession

# Importable however pytest is started (python -m pytest or pytest).
ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

# Python renders collected timestamps in the process's zone; pin it so
# they compare with DuckDB's UTC values. The Spark session zone differs.
os.environ["TZ"] = "UTC"
time.tzset()

DATA_DIR = os.environ["TEST_DATA_DIR"]
SF = os.path.join(DATA_DIR, "sf0.01")
SMALL = os.path.join(DATA_DIR, "sf0.001")
ODD = os.path.join(DATA_DIR, "odd")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tabfit-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tabfit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        # A non-UTC zone: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_over(folder):
    """A DuckDB connection with every table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.fixture(scope="session")
def duck():
    return duck_over(SF)


@pytest.fixture(scope="session")
def duck_odd():
    return duck_over(ODD)


def norm(v, digits=6):
    """A value in a form both engines agree on."""
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(records, digits=6):
    return sorted((tuple(norm(x, digits) for x in r) for r in records), key=repr)
