"""Session-level helpers: where jobs write their tables, models and checkpoints.

Every job writes under one shared folder, the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage (HDFS, S3, ...). Only a local-mode session without the setting gets
a fresh private folder, which keeps tests and one-machine runs working.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

_LOCAL_DIRS: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Shared folder for this session's outputs (no trailing slash)."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds a random child folder; write beside it.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    key = sc.applicationId
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="tabfit-")
        sc.setCheckpointDir(_LOCAL_DIRS[key])
    return _LOCAL_DIRS[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure DataFrame.checkpoint() has a reliable folder to write to."""
    work_dir(spark)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_dir(spark)}/tabfit/runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def store_path(spark: SparkSession, kind: str, table: str) -> str:
    """Location of an artifact (a saved model, a centre table, a search
    result) learned from the Parquet table at ``table`` as it is now. Later
    jobs of the same application reuse it while the table's files stay the
    same, so they agree with each other; changed files mean a new artifact."""
    file = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]
    files = spark.read.parquet(table).select(*file).distinct()
    state = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    key = f"{table}|{tuple(state)}|{spark.sparkContext.applicationId}"
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/tabfit/store/{kind}/{digest}"


def read_parquet_if_present(spark: SparkSession, path: str,
                            base_path: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path`` (a folder or a glob), or None when
    nothing was written there. ``base_path`` keeps partition columns when
    ``path`` names some partition folders only."""
    try:
        reader = spark.read.option("basePath", base_path) if base_path else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


ROWS_PER_PARTITION = 1_000_000


def spread(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Partition ``df`` for iterative work (model fits pass over it many
    times): at least one partition per core, and no more than one per
    ``rows_per_partition`` rows beyond that.

    Too few partitions (one small file is one task) leave cores idle and
    are spread round-robin; far too many (a 200-way shuffle of a small
    frame) make every pass pay for hundreds of tiny tasks and are merged
    without a shuffle. Large inputs already sized this way pass unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = df.rdd.getNumPartitions()
    if parts < cores:
        return df.repartition(cores)
    if parts > 4 * cores:
        target = max(cores, -(-df.count() // rows_per_partition))
        if target < parts:
            return df.coalesce(target)
    return df


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a folder this run created and read it back.

    Reading back cuts the lineage: later steps start from the stored rows.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
