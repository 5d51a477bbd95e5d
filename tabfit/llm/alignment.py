"""How the tokens of two vocabularies overlap in the same texts.

Both vocabularies cut a text into tokens that cover the same bytes. The tokens
of either side form an incidence matrix of tokens by bytes, stored as compressed
rows. The product A·Bᵀ, built row by row, holds an entry for each pair of tokens
that share a byte: the overlap links. Where tokens of both sides end together,
a group ends; the product of the two incidence matrices of tokens by groups
holds the pairs of tokens that share a group.

No token of either side reaches across the start of a word, so words are
aligned once and remembered, and a text's alignment is that of its words in a
row. Texts travel as blocks of word numbers. For the corpus-wide counts each
block sends its distinct pairs of ids with their number of documents and gets
the totals back; a frequent pair costs one row per block. Only each id's highest
count reaches Spark's driver, one number per entry of the first vocabulary.

The first vocabulary is a ``tokenizers`` file of byte-level BPE, the second a
``sentencepiece`` model that adds a space in front, so a text is read with one
space before it. Special strings in a text are plain text.

Defined results: a text that is null, empty or not spelled alike by both sides
(one with U+2581, which stands for a space) has no tokens; repeated rows are
aligned and counted each; an empty table gives an empty table. Only the named
columns are read.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabfit.llm.blocks import Numbers, new_block_id, squeeze, unsqueeze
from tabfit.llm.bpe import PATTERN, load_vocabulary
from tabfit.llm.columns import quoted
from tabfit.session import run_dir, write_table

# Bytes of text after which a block ends. A longer text has a block of its own.
TEXT_BYTES = 8 << 20
# Words that are aligned at once.
WORDS = 50_000
# Where a word starts for both sides: at a line feed or the first of some
# spaces, if no more white space follows.
STARTS = re.compile(r"(?=\n\S)|(?<! )(?= \S)")


class Rows(NamedTuple):
    """A matrix of ones by compressed rows: the columns of row i are
    ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def turned(self) -> "Rows":
        """The transposed matrix."""
        owner = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        order = np.argsort(self.columns, kind="stable")
        counts = np.bincount(self.columns, minlength=self.width)
        return Rows(np.append(0, np.cumsum(counts)), owner[order], len(self.starts) - 1)


def row_products(a: Rows, b: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of the entries of a·b, in order. Each row of ``a``
    gathers the rows of ``b`` that its columns name and merges what repeats."""
    sizes = np.diff(b.starts)[a.columns]
    owner = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), sizes)
    first = np.repeat(b.starts[a.columns] - (np.cumsum(sizes) - sizes), sizes)
    places = np.unique(owner * b.width + b.columns[first + np.arange(len(first))])
    return places // b.width, places % b.width


def by_bytes(ends: np.ndarray) -> Rows:
    """Tokens by bytes, for tokens in a row that end at ``ends``."""
    size = int(ends[-1]) if len(ends) else 0
    return Rows(np.append(0, ends), np.arange(size), size)


def by_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[Rows, Rows]:
    """Both sides' tokens by groups, which end where tokens of both end."""
    common = np.intersect1d(a_ends, b_ends)
    return tuple(Rows(np.arange(len(e) + 1), np.searchsorted(common, e), len(common)) for e in (a_ends, b_ends))


class Aligner:
    """Both vocabularies, with the bytes and the decimal form of each id."""

    def __init__(self, a_path: str, b_path: str):
        ranks = load_vocabulary(a_path).ranks
        self.a = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for piece, i in ranks.items():
            self.a_sizes[i] = len(piece)
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.b_sizes = np.fromiter(map(len, self.b_bytes), np.int64, count=len(pieces))
        most = max(len(self.a_sizes), len(pieces))
        self.shown = [b"%d%s" % (i, mark) for mark in (b",", b"|", b";") for i in range(most)]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in a row, and where each list starts."""
    sizes = np.fromiter(map(len, lists), np.int64, count=len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, count=int(sizes.sum())), np.append(0, np.cumsum(sizes))


class Alignment:
    """Some words aligned on their own, in a row: ``a`` and ``b`` are the ids,
    ``a_groups`` and ``b_groups`` each token's group, ``a_links`` and
    ``b_links`` the tokens of each overlap link. Word i has the tokens from
    ``a_at[i]`` to ``a_at[i + 1]``, and so on; one that the sides spell
    differently has none and is not ``alike``."""

    def __init__(self, aligner: Aligner, words: list[str]):
        a_ids = [aligner.a.encode_ordinary(w) for w in words]
        # After a line feed no space is added; the first two pieces are that
        # feed's and drop out.
        b_ids = [ids[2:] for ids in aligner.b.encode(["\n" + w for w in words], num_threads=1)]
        piece = aligner.b_bytes.__getitem__
        self.alike = np.fromiter((b"".join(map(piece, ids)) == w.encode() for w, ids in zip(words, b_ids)), bool, count=len(words))
        for i in np.flatnonzero(~self.alike).tolist():
            a_ids[i] = b_ids[i] = []
        (self.a, self.a_at), (self.b, self.b_at) = _flat(a_ids), _flat(b_ids)
        # All words in a row make one matrix per side; no entry spans two words.
        a_ends, b_ends = np.cumsum(aligner.a_sizes[self.a]), np.cumsum(aligner.b_sizes[self.b])
        self.a_links, self.b_links = row_products(by_bytes(a_ends), by_bytes(b_ends).turned())
        self.l_at = np.searchsorted(self.a_links, self.a_at)
        self.a_by_group, self.b_by_group = by_groups(a_ends, b_ends)
        self.a_groups, self.b_groups = self.a_by_group.columns, self.b_by_group.columns
        self.g_at = np.searchsorted(np.flatnonzero(np.diff(self.a_groups, append=-1)), self.a_at)
        self.shown = aligner.shown

    def shared(self) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of each pair that shares a group."""
        return row_products(self.a_by_group, self.b_by_group.turned())

    def spelled(self) -> list[bytes]:
        """Each word's groups as text: ids parted by commas, the sides by a
        bar, every group closed by a semicolon."""
        groups = np.concatenate([self.a_groups * 2, self.b_groups * 2 + 1])
        order = np.argsort(groups, kind="stable")
        groups, ids = groups[order], np.concatenate([self.a, self.b])[order]
        closes = np.diff(groups, append=-1) != 0
        parts = list(map(self.shown.__getitem__, (ids + closes * (1 + groups % 2) * (len(self.shown) // 3)).tolist()))
        at = (self.a_at + self.b_at).tolist()
        return [b"".join(parts[i:j]) for i, j in zip(at, at[1:])]


def split_words(text: str) -> list[str]:
    """The words of a text with one space put before it, each with its space
    or line feed. They are aligned independently."""
    words = text.replace("\n", " \n").split(" ")
    for w in words:
        start = w[1:2] if w[:1] == "\n" else w[:1]
        if not start or start.isspace():
            return [w for w in STARTS.split(" " + text) if w]
    return [w if w[0] == "\n" else " " + w for w in words]


@lru_cache(maxsize=1)
def load_aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


# What a word adds to a text's counts.
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _summed(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over runs of the given sizes, some of them empty."""
    total = np.append(0, np.cumsum(values))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


class _Block:
    """Texts as numbers of their words, and the words' alignment."""

    def __init__(self):
        self.keys, self.sizes, self.codes, self.numbers, self.held = [], [], array("I"), Numbers(), 0

    def add(self, key: object, text: str) -> None:
        words = split_words(text) if text else []
        self.keys.append(key)
        self.sizes.append(len(words))
        self.codes.extend(map(self.numbers.__getitem__, words))
        self.held += len(text)

    def finish(self, aligner: Aligner, kind: pa.DataType) -> pa.RecordBatch:
        words, sizes = list(self.numbers), np.array(self.sizes)
        counts, texts, alike, pairs, links = [], [], [], [], []
        for i in range(0, len(words), WORDS):
            part = Alignment(aligner, words[i:i + WORDS])
            counts.append(np.stack([np.diff(at) for at in (part.a_at, part.b_at, part.g_at, part.l_at)]))
            texts += part.spelled()
            alike.append(part.alike)
            pairs.append(part.a[part.a_links] << 32 | part.b[part.b_links])
        counts = np.concatenate(counts, axis=1) if counts else np.zeros((4, 0), np.int64)
        codes = np.frombuffer(self.codes, np.uint32).astype(np.int64)
        # One word spelled differently leaves the whole text without tokens.
        unlike = np.append(False, ~np.concatenate(alike) if alike else [])[codes + 1].astype(np.int64)
        sizes = np.where(_summed(unlike, sizes) > 0, 0, sizes)
        codes = codes[np.repeat(sizes > 0, self.sizes)]
        digests, at = [], 0
        for n in sizes.tolist():
            text = b"".join(map(texts.__getitem__, codes[at:at + n].tolist()))
            digests.append(hashlib.sha256(text[:-1]).hexdigest() if n else "")
            at += n
        pairs, numbers = np.unique(np.concatenate(pairs) if pairs else np.zeros(0, np.int64), return_inverse=True)
        # Each text's distinct words, then its distinct pairs.
        owner = np.repeat(np.arange(len(sizes)), sizes)
        once = np.unique(owner * len(words) + codes)
        by_word = Rows(np.append(0, np.cumsum(counts[3])), numbers, len(pairs))
        _, found = row_products(Rows(np.searchsorted(once, np.arange(len(sizes) + 1) * len(words)), once % max(1, len(words)), len(words)), by_word)
        stats = [pa.array([_summed(c[codes], sizes)], pa.list_(pa.int64())) for c in counts]
        return pa.RecordBatch.from_arrays(
            [pa.array([new_block_id()]), pa.array([self.keys], pa.list_(kind)), pa.array([sizes], pa.list_(pa.int32())), *stats,
             pa.array([digests], pa.list_(pa.string())), pa.array([squeeze(codes.astype("<u4"))], pa.binary()),
             pa.array([counts[3]], pa.list_(pa.int32())), pa.array([squeeze(numbers.astype("<u4"))], pa.binary()),
             pa.array([pairs], pa.list_(pa.int64())), pa.array([np.bincount(found, minlength=len(pairs))], pa.list_(pa.int64()))],
            ["block", "keys", "sizes", *COUNTS, "groups_sha256", "codes", "link_counts", "links", "pairs", "texts"])


def count_alignments(df: DataFrame, a_path: str, b_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: ``key``, the numbers of tokens ``n_a`` and ``n_b``, of
    groups and of overlap links, ``n_best`` (links whose pair of ids is found
    linked in as many texts as any pair with the same first id), ``count_sum``
    (that number of texts, summed over links) and ``groups_sha256``, the digest
    of the groups written as ``a1,a2|b1;a3|b2,b3`` (empty without tokens)."""
    spark = df.sparkSession
    rows = df.select(F.col(quoted(key)).alias("key"), F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    if key_type != "bigint":
        rows, key_type = rows.withColumn("key", F.col("key").cast("string")), "string"
    kind = pa.int64() if key_type == "bigint" else pa.string()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = load_aligner(a_path, b_path), _Block()
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                block.add(key, text.as_py())
                if block.held >= TEXT_BYTES:
                    yield block.finish(aligner, kind)
                    block = _Block()
        if block.keys:
            yield block.finish(aligner, kind)

    stats = "".join(f"{c} array<long>, " for c in COUNTS)
    blocks = write_table(rows.mapInArrow(
        align, f"block long, keys array<{key_type}>, sizes array<int>, {stats}groups_sha256 array<string>, codes binary, "
               "link_counts array<int>, links binary, pairs array<long>, texts array<long>"), run_dir(spark, "aligned-texts"))
    sent = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "texts")).alias("at", "found"))
    total = F.sum("found.texts").over(Window.partitionBy("found.pairs"))
    totals = write_table(sent.select("block", "at", F.col("found.pairs").alias("pair"), total.alias("total")),
                         run_dir(spark, "pair-totals"))
    peaks = totals.groupBy(F.shiftrightunsigned("pair", 32).alias("a")).agg(F.max("total").alias("peak")).collect()
    highest = np.zeros(max((r.a for r in peaks), default=0) + 1, np.int64)
    for r in peaks:
        highest[r.a] = r.peak
    back = totals.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("at", "total"))).alias("totals"))
    joined = blocks.drop("texts").join(back, "block", "left")
    names = joined.columns

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(at)[i] for at, name in enumerate(names)}
                sizes, link_counts = row["sizes"].values.to_numpy(), row["link_counts"].values.to_numpy().astype(np.int64)
                codes = unsqueeze(row["codes"].as_py(), int(sizes.sum()))
                links = unsqueeze(row["links"].as_py(), int(link_counts.sum()))
                found = row["totals"].values.field("total").to_numpy() if row["totals"].is_valid else np.zeros(0, np.int64)
                best = found == highest[row["pairs"].values.to_numpy() >> 32]
                added = [pa.array(_summed(_summed(x[links].astype(np.int64), link_counts)[codes], sizes)) for x in (best, found)]
                yield pa.RecordBatch.from_arrays(
                    [row["keys"].values, *(row[c].values for c in COUNTS), *added, row["groups_sha256"].values],
                    ["key", *COUNTS, "n_best", "count_sum", "groups_sha256"])

    longs = "".join(f"{c} long, " for c in [*COUNTS, "n_best", "count_sum"])
    return joined.mapInArrow(finish, f"key {key_type}, {longs}groups_sha256 string").withColumnRenamed("key", key)
