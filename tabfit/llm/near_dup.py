"""Near-duplicate documents by SimHash and multi-index hashing.

A document's 64-bit fingerprint keeps the majority bit of its shingles'
hashes. Two documents link when their fingerprints differ in at most
``MAX_BITS`` = 3 bits; groups are the connected components of the links.

Of two fingerprints within 3 bits, one 32-bit half differs in at most one
bit. So each half is looked up in a table of halves by itself and by its
neighbours at distance 1, and every match is verified on all 64 bits. Only
distinct fingerprints take part: copies never pair up.

Defined results: a null or empty text has fingerprint 0 and links like any
other; repeated rows share a group; a group's id is its smallest key, nulls
last; an empty table gives an empty table. Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.llm.columns import nested, quoted
from tabfit.llm.components import connected_components
from tabfit.session import run_dir, write_table

HASH_SEED = 42
CHUNK = 1 << 16
MAX_BITS = 3
HALF = 32
# Halves shared by more fingerprints than this are linked through midpoints.
DENSE = 1000


def simhash(text: bytes, shingle: int = 3) -> int:
    """64-bit fingerprint of UTF-8 ``text``: a bit is 1 if more than half of
    the shingles' XXH64 hashes have it. Words are split at ASCII white space
    and A-Z lower-cased; a text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*[words[i:] for i in range(size)]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64,
                         count=len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at:at + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``key`` and ``fingerprint`` (the 64 bits as a signed long) of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(t, shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["key", "fingerprint"])

    rows = df.select(F.col(quoted(key)).alias("key"),
                     F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).cast("binary").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, fingerprint long")


def _flipped(value: Column, bits: int) -> Column:
    """``value`` with every choice of exactly ``bits`` (1 or 2) of its low
    ``HALF`` bits flipped."""
    one = F.array(*[F.lit(1 << i) for i in range(HALF)])
    masks = one if bits == 1 else F.array(*[F.lit((1 << i) | (1 << j)) for i in range(HALF) for j in range(i)])
    return F.transform(masks.cast("array<long>"), lambda m: value.bitwiseXOR(m))


def _dense_links(rows: DataFrame) -> DataFrame:
    """Links that connect what all pairs within a crowded half would connect.

    ``rows``: (side, half, fingerprint, exact), where not exact means that the
    fingerprint's half differs from ``half`` in one bit. Two values within 3
    bits have a midpoint within 1 bit of one and 2 bits of the other. All
    values around a midpoint link to one hub at distance 1 or less from it, so
    each row makes a fixed number of rows, and every link is within 3 bits.
    """
    other = F.when(F.col("side") == 0, F.col("fingerprint").bitwiseAND((1 << HALF) - 1)).otherwise(
        F.shiftrightunsigned("fingerprint", HALF))
    near = F.concat(F.array(F.col("other")), _flipped(F.col("other"), 1))
    rows = rows.withColumn("other", other)
    close = rows.select("side", "half", "fingerprint", F.col("exact").alias("hub"), F.explode(near).alias("mid"))
    far = rows.where("exact").select("side", "half", "fingerprint", F.lit(False).alias("hub"),
                                     F.explode(_flipped(F.col("other"), 2)).alias("mid"))
    # A midpoint has at most 1 + 32 + 496 exact and 32 * 33 other values around it.
    around = close.union(far).groupBy("side", "half", "mid").agg(
        F.min(F.when(F.col("hub"), F.col("fingerprint"))).alias("a"), F.collect_set("fingerprint").alias("all"))
    return around.where("a is not null").select("a", F.explode("all").alias("b")).where("a != b").distinct()


def fingerprint_links(prints: DataFrame, dense: int = DENSE) -> DataFrame:
    """Links (``a``, ``b``) within 3 bits between the distinct fingerprints of
    ``prints``: every one, but for halves shared by more than ``dense``
    fingerprints, where they are enough to connect the same groups."""
    fp = F.col("fingerprint")
    halves = F.array(F.struct(F.lit(0).alias("side"), F.shiftrightunsigned(fp, HALF).alias("half")),
                     F.struct(F.lit(1).alias("side"), fp.bitwiseAND((1 << HALF) - 1).alias("half")))
    table = prints.select("fingerprint").distinct().select("fingerprint", F.inline(halves))
    # If two halves differ in one bit, one of them has it set; that one looks
    # up its value with the bit cleared.
    bits = F.array(*[F.lit(1 << i) for i in range(HALF)]).cast("array<long>")
    cleared = F.transform(F.filter(bits, lambda m: F.col("half").bitwiseAND(m) != 0),
                          lambda m: F.col("half").bitwiseXOR(m))
    probes = table.select("side", F.explode(F.concat(F.array("half"), cleared)).alias("probe"),
                          F.col("half").alias("own"), "fingerprint").select(
        "side", F.col("probe").alias("half"), (F.col("probe") == F.col("own")).alias("exact"), "fingerprint")

    crowded = table.groupBy("side", "half").count().where(F.col("count") > dense).select("side", "half")
    crowded = write_table(crowded, run_dir(prints.sparkSession, "crowded-halves"))
    some = not crowded.isEmpty()
    spread = probes.join(crowded, ["side", "half"], "left_anti") if some else probes
    # Sorted and merged: Spark can't tell how many rows ``explode`` makes and
    # would broadcast them.
    hit = table.select("side", "half", F.col("fingerprint").alias("a")).hint("merge").join(
        spread.select("side", "half", "exact", F.col("fingerprint").alias("b")), ["side", "half"])
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    links = hit.where((apart <= MAX_BITS) & (~F.col("exact") | (F.col("a") < F.col("b"))) & (apart > 0)).select("a", "b")
    return links.union(_dense_links(probes.join(crowded, ["side", "half"], "left_semi"))) if some else links


def near_duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component_id``, the smallest key
    of the row's group, for every row."""
    spark = df.sparkSession
    prints = write_table(fingerprints(df, key, text, shingle), run_dir(spark, "fingerprints"))
    roots = connected_components(fingerprint_links(prints)).withColumnRenamed("node", "fingerprint")
    least = prints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    least = least.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = least.groupBy("root").agg(F.min("key").alias("component_id"))
    names = least.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``df`` with one row of each group: the one with the smallest key, nulls
    last. Rows are told apart by a number of their own, so keys may repeat or
    be null."""
    spark = df.sparkSession
    k = F.col(quoted(key))
    place = F.struct(k.isNull().alias("absent"), k.alias("key"), F.monotonically_increasing_id().alias("number"))
    # Stored, as the numbers could change if the rows were read anew.
    rows = write_table(df.select(nested(df), place.alias("place")), run_dir(spark, "numbered-rows"))
    groups = near_duplicate_groups(rows.select("place", F.col("row")[text].alias("text")), "place", shingle=shingle)
    extra = groups.where("place != component_id").select(F.col("place.number").alias("extra"))
    extra = write_table(extra, run_dir(spark, "near-duplicates"))
    return rows.join(extra, F.col("place.number") == F.col("extra"), "left_anti").select("row.*")
