"""The operators of this subpackage applied to whole tables.

Every job takes a session and the folder that holds the tables, uses all rows
and returns one table of results in place of texts: counts and digests that
are cheap to store and to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.llm import (alignment, bpe, near_dup, ngram_lm, packing, page_text, quality, sharding,
                        token_counts, top_k, toxicity, whitening)


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def mixture_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents into 16 shards of equal row counts and equal mixture."""
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, base_dir).select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return sharding.interleaved_shards(rows, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_dup.near_duplicate_groups(_documents(spark, base_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measure every document and judge it by the quality rules."""
    q = quality.measure_quality(_documents(spark, base_dir).select("doc_id", "text", "lang"), lang="lang").select("doc_id", "quality.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return q.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"), "broken")


def _tokenizer(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents, each closed by id 2, into sequences of 1024 tokens."""
    pieces = packing.cut_documents(_documents(spark, base_dir), _tokenizer(vocabulary), end_id=2, with_ids=False)
    return packing.pack_pieces(pieces).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def bpe_round_trip(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode it again and digest both."""
    path = _tokenizer(vocabulary)
    encoded = bpe.encode_documents(_documents(spark, base_dir), path)
    return bpe.decode_documents(encoded, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 largest inner products of every 50th vector with all others."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return top_k.largest_products(vectors, F.col("vec_id") % 50 == 0)


def piece_counts(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and word pieces of every document, to size a training run."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_documents(spark, base_dir), token_counts.marked_vocabulary(path))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document by a language model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = ngram_lm.score_documents(_documents(spark, base_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _documents(spark, base_dir)
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet"), ~held_out)
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model, out="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html")
    return page_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whitened components of every embedding, one row each."""
    rows = whitening.whiten_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    return rows.select("vec_id", "n", "deviation", "identity_error",
                       F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "found")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "found.whitened", "found.explained", "identity_error")


def token_alignments(spark: SparkSession, base_dir: str, vocabulary: str | None = None, other: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document."""
    other = other or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return alignment.count_alignments(_documents(spark, base_dir), _tokenizer(vocabulary), other)
