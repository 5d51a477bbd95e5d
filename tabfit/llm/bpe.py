"""Byte-level BPE encoding and decoding of whole tables.

``encode_documents`` keeps one table of distinct words for the corpus: texts
are split into words in Spark tasks, equal words meet in one task that encodes
them, and the ids are joined back to the texts by position. ``decode_documents``
looks ids up in the vocabulary's list of pieces.

Texts travel as blocks: the numbers of their words in the block's own word
list. That list is cut into slices of the hash range and sent compressed, one
row per block and slice, and the ids come back in the same order. So the work
follows the distinct words of each block, and no word is frequent.

The vocabulary file is a ``tokenizers`` JSON file of a byte-level BPE model
without normaliser or added prefix space; ids equal that library's with
``add_special_tokens=False``, special strings in a text included.

Defined results: a null text counts as empty; an empty text has no ids;
repeated rows are encoded each on their own; an empty table gives an empty
table. Only the named columns are read.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.llm.blocks import BLOCK_BYTES, Numbers, new_block_id, squeeze, store_blocks, unsqueeze
from tabfit.llm.columns import quoted

# How byte-level BPE splits a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters with the Unicode property White_Space, as in \s above.
SPACES = "\t-\r \x85\xa0  -     　"
SEGMENT = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
# Marks a word that is taken literally; other words stand for " " + word.
LITERAL = "  "
MAX_WORDS = 200_000
# Words of all blocks that one encoding task gets, about.
SLICE_WORDS = 2_000_000


class Irregular(Exception):
    """The text has white space that can't be split at single spaces."""


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file:
    itself if printable, else the next character from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Pieces and special strings of a vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_alphabet()
        self.ranks = {bytes(letters[c] for c in piece): i
                      for piece, i in spec["model"]["vocab"].items() if piece not in self.special}

    def pieces(self) -> list[bytes]:
        out = [b""] * (1 + max([*self.ranks.values(), *self.special.values()]))
        for piece, i in self.ranks.items():
            out[i] = piece
        for text, i in self.special.items():
            out[i] = text.encode()
        return out


def check_word(word: str) -> None:
    """Raise Irregular unless ``word``, as split at single spaces, starts with
    a character that isn't white space (after the line feed, if any)."""
    start = word[1:2] if word.startswith("\n") else word[:1]
    if not start or (start.isspace() and not word.startswith(LITERAL)):
        raise Irregular


def split_regular(text: str) -> list[str]:
    """Words of a text whose words part at single spaces or line feeds. Words
    encode independently: the pattern never crosses such a boundary."""
    words = text.replace("\n", " \n").split(" ")
    words[0] = LITERAL + words[0]
    if len(words[0]) == len(LITERAL) or words[0][len(LITERAL)].isspace():
        raise Irregular
    return words


def split_exact(text: str, special: dict[str, int]) -> list[str]:
    """Words of any text, with its special strings as words of their own."""
    parts = re.split("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")", text) \
        if special else [text]
    return [LITERAL + w for p in parts for w in ([p] if p in special else SEGMENT.findall(p))]


def map_words(text: str, special: dict[str, int], lookup: Callable[[str], object]) -> list:
    """``lookup`` of each word; it raises Irregular where ``check_word`` does."""
    if text and not any(s in text for s in special):
        try:
            return list(map(lookup, split_regular(text)))
        except Irregular:
            pass
    return list(map(lookup, split_exact(text, special)))


class WordEncoder(dict):
    """Ids of words as little-endian unsigned 32-bit integers, remembered for
    up to ``MAX_WORDS`` words."""

    def __init__(self, vocabulary: Vocabulary):
        self.special = vocabulary.special
        self.bpe = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        check_word(word)
        if len(self) >= MAX_WORDS:
            self.clear()
        if word.startswith(LITERAL):
            text = word[len(LITERAL):]
            ids = [self.special[text]] if text in self.special else self.bpe.encode_ordinary(text)
        else:
            ids = self.bpe.encode_ordinary(word if word.startswith("\n") else " " + word)
        self[word] = out = np.array(ids, "<u4").tobytes()
        return out

    def encode(self, text: str) -> bytes:
        return b"".join(map_words(text, self.special, self.__getitem__))


class _Words(Numbers):
    """Numbers words by first appearance."""

    def __missing__(self, word: str) -> int:
        check_word(word)
        return super().__missing__(word)


def deal_words(words: pa.Array, slices: int) -> tuple[np.ndarray, np.ndarray]:
    """The order in which a block sends its words, and how many go to each
    slice: by slice of the hash range, then alphabetically, which packs well."""
    texts = words.to_pylist()
    part = np.fromiter((xxhash.xxh32_intdigest(w) for w in texts), np.int64, count=len(texts)) * slices >> 32
    place = pc.rank(words, tiebreaker="first").to_numpy().astype(np.int64)
    return np.lexsort((place, part)), np.bincount(part, minlength=slices)


def _pack(items: list[bytes]) -> bytes:
    """Values as one compressed binary: their sizes, then their bytes."""
    data = b"".join(items)
    sizes = np.fromiter(map(len, items), "<u4", count=len(items)).tobytes()
    codec = pa.Codec("zstd")
    return b"".join([np.array([len(items), len(data)], "<u8").tobytes(), *(
        np.array([len(x)], "<u8").tobytes() + x for x in (codec.compress(sizes, asbytes=True), codec.compress(data, asbytes=True)))])


def _unpack(packed: bytes) -> list[bytes]:
    count, size = np.frombuffer(packed, "<u8", 2).tolist()
    first = int(np.frombuffer(packed, "<u8", 1, 16)[0])
    codec = pa.Codec("zstd")
    sizes = codec.decompress(packed[24:24 + first], 4 * count, asbytes=True) if count else b""
    data = codec.decompress(packed[32 + first:], size, asbytes=True) if size else b""
    ends = np.cumsum(np.frombuffer(sizes, "<u4"), dtype=np.int64).tolist()
    return [data[i:j] for i, j in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _blocks(special: dict[str, int], kind: pa.DataType) -> Callable:
    """Texts as blocks of word numbers with the block's word list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sizes, codes, numbers, held = [], [], array("I"), _Words(), 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([new_block_id()]), pa.array([keys], pa.list_(kind)), pa.array([sizes], pa.list_(pa.int32())),
                 pa.array([squeeze(codes)], pa.binary()), pa.array([list(numbers)], pa.list_(pa.string()))],
                ["block", "keys", "sizes", "codes", "words"])

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                found = map_words(text, special, numbers.__getitem__)
                keys.append(key)
                sizes.append(len(found))
                codes.extend(found)
                held += len(text)
                if held >= BLOCK_BYTES:
                    yield block()
                    keys, sizes, codes, numbers, held = [], [], array("I"), _Words(), 0
        if keys:
            yield block()

    return run


def encode_documents(df: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (little-endian unsigned 32-bit integers, binary) of each row."""
    spark = df.sparkSession
    vocabulary = load_vocabulary(vocabulary_path)
    rows = df.select(F.col(quoted(key)).alias("key"), F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    arrow_type = pa.int64() if key_type == "bigint" else pa.string()
    if key_type != "bigint":
        rows, key_type = rows.withColumn("key", F.col("key").cast("string")), "string"
    blocks = rows.mapInArrow(_blocks(vocabulary.special, arrow_type),
                             f"block long, keys array<{key_type}>, sizes array<int>, codes binary, words array<string>")
    blocks = store_blocks(blocks)
    total = blocks.agg(F.sum(F.size("words"))).first()[0] or 0
    slices = max(1, total // SLICE_WORDS)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words = batch.column(1)[i].values
                order, counts = deal_words(words, slices)
                ordered = [w.encode() for w in words.take(pa.array(order)).to_pylist()]
                ends = np.cumsum(counts).tolist()
                for part, (first, last) in enumerate(zip([0, *ends], ends)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part]), pa.array([batch.column(0)[i].as_py()]), pa.array([_pack(ordered[first:last])], pa.binary())],
                        ["slice", "block", "words"])

    def encode_slice(table: pa.Table) -> pa.Table:
        """Ids of every word of a slice, block by block."""
        encoder = WordEncoder(vocabulary)
        ids = [_pack([encoder[w.decode()] for w in _unpack(packed.as_py())]) for packed in table.column("words")]
        return pa.table({"block": table.column("block"), "slice": table.column("slice"), "ids": pa.array(ids, pa.binary())})

    sent = blocks.select("block", "words").mapInArrow(send, "slice long, block long, words binary")
    encoded = sent.groupBy("slice").applyInArrow(encode_slice, "block long, slice long, ids binary")
    back = encoded.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("slice", "ids"))).alias("encoded"))
    joined = blocks.select("block", "keys", "sizes", "codes", "words").join(back, "block").drop("block")

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                keys, sizes = batch.column(0)[i].values, batch.column(1)[i].values.to_pylist()
                order, _ = deal_words(batch.column(3)[i].values, slices)
                ids = [b""] * len(order)
                found = (x for packed in batch.column(4)[i].values.field("ids") for x in _unpack(packed.as_py()))
                for at, word_ids in zip(order.tolist(), found):
                    ids[at] = word_ids
                codes = unsqueeze(batch.column(2)[i].as_py(), sum(sizes))
                at = 0
                for first in range(0, len(keys), 500):
                    out = []
                    for size in sizes[first:first + 500]:
                        out.append(b"".join(map(ids.__getitem__, codes[at:at + size].tolist())))
                        at += size
                    yield pa.RecordBatch.from_arrays([keys[first:first + 500], pa.array(out, pa.binary())], ["key", "ids"])

    return joined.mapInArrow(assemble, f"key {key_type}, ids binary").withColumnRenamed("key", key)


def decode_documents(df: DataFrame, vocabulary_path: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``df`` with the text ``out`` of its binary column ``ids``. The table of
    pieces is as small as the vocabulary, so every task holds it."""
    pieces = load_vocabulary(vocabulary_path).pieces()

    @F.pandas_udf("string")
    def decode(column):
        return column.map(lambda x: b"".join(map(pieces.__getitem__, np.frombuffer(x, "<u4").tolist())).decode("utf-8", "replace"),
                          na_action="ignore")

    return df.withColumn(out, decode(F.col(quoted(ids))))
