"""Texts as blocks of word numbers.

A block holds the texts of some rows as numbers into its own word list. Tables
about words are then joined to a block's few distinct words instead of to
every word of every text.
"""

from __future__ import annotations

import uuid
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabfit.session import run_dir

# Bytes of text after which a block ends. A longer text has a block of its own.
BLOCK_BYTES = 8 << 20


class Numbers(dict):
    """Numbers what it is asked for by first appearance."""

    def __missing__(self, item: object) -> int:
        self[item] = n = len(self)
        return n


def new_block_id() -> int:
    return uuid.uuid4().int >> 65


def squeeze(numbers: array) -> bytes:
    """Unsigned 32-bit numbers, bytes of equal weight together, compressed."""
    planes = np.frombuffer(numbers, np.uint8).reshape(-1, 4).T.tobytes()
    return pa.Codec("zstd").compress(planes, asbytes=True)


def unsqueeze(data: bytes, count: int) -> np.ndarray:
    if not count:
        return np.zeros(0, np.uint32)
    planes = pa.Codec("zstd").decompress(data, 4 * count, asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def store_blocks(blocks: DataFrame) -> DataFrame:
    """Store ``blocks`` once, in buckets by ``block``: what is found for a
    block is then joined to it without moving the block again."""
    spark = blocks.sparkSession
    table = f"text_blocks_{uuid.uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (blocks.write.format("parquet").option("path", run_dir(spark, "text-blocks")).option("compression", "zstd")
     .bucketBy(parts, "block").saveAsTable(table))
    stored = spark.table(table)
    # The rows are read from their folder; the name was only needed for the buckets.
    spark.sql(f"DROP TABLE {table}")
    return stored
