"""Scoring of arriving rows with a stored model.

The stream is scored row by row with the model's column expressions and written
by Spark's file sink. The checkpoint and the sink's own log record which files
were scored, so a stopped run resumes without losing or repeating a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabfit.operators.table_model import TableModel


def score_arriving_rows(spark: SparkSession, source_dir: str, schema: str, model_dir: str, sink_dir: str,
                        checkpoint_dir: str, keep: Sequence[str], max_files_per_trigger: int = 100) -> None:
    """Score all rows that have landed as Parquet files in ``source_dir`` with
    the model stored at ``model_dir``, and append the columns ``keep`` and their
    probability to the table at ``sink_dir``. Rerun to go on."""
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    scored = TableModel.load(spark, model_dir).transform(rows).select(*keep, "probability")
    query = (scored.writeStream.format("parquet").option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_scores(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.parquet(sink_dir)
