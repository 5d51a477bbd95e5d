"""Clean a table of documents and pack it for training.

Each stage takes (spark, docs, base_dir) and returns a table; ``run`` stores
every stage's result and hands it to the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.llm import quality
from tabfit.llm.near_dup import drop_near_duplicates
from tabfit.llm.packing import cut_documents, pack_pieces
from tabfit.llm.toxicity import learn_toxicity, score_toxicity
from tabfit.session import run_dir, write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality.keep_good_quality(docs, lang="lang")


def keep_civil(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the model learned from the labels table doesn't call toxic:
    all of them if the labels lack a class, as nothing can be learned then."""
    model = learn_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet"), F.lit(True))
    if not model.trained:
        return docs
    score = "_" * (1 + max(map(len, docs.columns)))  # no column has this name
    return score_toxicity(docs, model, out=score).where(F.col(score) < 0.5).select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_pieces(cut_documents(docs, vocabulary, end_id=2, with_ids=False))


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", keep_civil),
    ("near duplicates", keep_distinct),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the stages to the documents under ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, base_dir), run_dir(spark, f"pipeline-{number}"))
    return docs
