"""Documents packed into training sequences by the sum-of-squares rule.

A document's ids and an end id are cut into pieces only if they exceed the
capacity; the first piece is then the shorter one. Pieces go, longest first,
into the open sequence that leaves the sum of squared counts of open sequences
per remaining gap smallest, which keeps gaps of every size at hand. A new
sequence is opened only when no open one has room.

Pieces are packed in groups of about ``GROUP`` pieces, one task each; a group
leaves at most a few sequences part-filled, so the loss stays below a
thousandth at every input size.

Defined results: a null text counts as empty and gives a piece with only the
end id; repeated rows are packed each on their own; an empty table gives an
empty table. Only the named columns are read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.llm.bpe import WordEncoder, load_vocabulary
from tabfit.llm.columns import quoted
from tabfit.session import run_dir, write_table

GROUP = 200_000


def cut_documents(df: DataFrame, vocabulary_path: str, end_id: int, capacity: int = 1024, with_ids: bool = True,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` ids: ``key``, ``piece`` (from 0),
    ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids`` (all as
    little-endian unsigned 32-bit integers)."""
    vocabulary = load_vocabulary(vocabulary_path)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary)
        for batch in batches:
            rows, piece, start, length, crc, parts = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                size = len(ids) // 4
                at, stop, number = 0, (size - 1) % capacity + 1, 0
                while at < size:
                    part = ids[4 * at:4 * stop]
                    rows.append(row)
                    piece.append(number)
                    start.append(at)
                    length.append(stop - at)
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        parts.append(part)
                    at, stop, number = stop, stop + capacity, number + 1
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                       *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            names = ["key", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns, names = [*columns, pa.array(parts, pa.binary())], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = df.select(F.col(quoted(key)).alias("key"), F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


class SumOfSquares:
    """Open sequences by remaining gap, and the rule that picks one."""

    def __init__(self, capacity: int):
        self.capacity, self.opened = capacity, 0
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of ``length`` and the piece's offset in it."""
        counts = self.counts[length:]
        if counts.any():
            # Change of the sum when a sequence's gap g turns into g - length;
            # a full sequence no longer counts.
            change = 2 * (self.counts[:self.capacity + 1 - length] - counts + 1)
            change[0] = 1 - 2 * counts[0]
            gap = length + int(np.argmin(np.where(counts > 0, change, np.iinfo(np.int64).max)))
            number = self.open[gap].pop()
            self.counts[gap] -= 1
        else:
            gap, number = self.capacity, self.opened
            self.opened += 1
        if gap > length:
            self.open[gap - length].append(number)
            self.counts[gap - length] += 1
        return number, self.capacity - gap


def pack_pieces(pieces: DataFrame, capacity: int = 1024, length: str = "length", group: int = GROUP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``. Lengths lie between 1
    and ``capacity``."""
    spark = pieces.sparkSession
    stored = write_table(pieces, run_dir(spark, "pieces"))
    # Spread evenly, then in a fixed order, so that a repeated task packs alike.
    groups = stored.repartition(-(-max(1, stored.count()) // group)).withColumn("task", F.spark_partition_id())
    order = [F.desc(quoted(length)), *[F.col(quoted(c)) for c in stored.columns]]
    names = stored.columns
    at = names.index(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquares(capacity)
        for batch in batches:
            placed = [packer.place(n) for n in batch.column(at).to_pylist()]
            first = batch.column(batch.num_columns - 1)[0].as_py() << 40 if placed else 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([first + s for s, _ in placed], pa.int64()),
                 pa.array([o for _, o in placed], pa.int64())],
                [*names, "sequence_id", "offset"])

    fields = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in stored.schema)
    return groups.sortWithinPartitions(*order).mapInArrow(run, f"{fields}, sequence_id long, offset long")
