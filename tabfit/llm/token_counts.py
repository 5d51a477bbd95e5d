"""Word-piece counts by a linear longest-match automaton.

Greedy longest-match tokenisation takes from the front of a word the longest
piece of the vocabulary, again and again. The automaton is the vocabulary's
trie; where a character has no arc, the failure link tells which pieces the
text so far is sure to end in and where to go on. Only their number is kept,
so a word's length in tokens takes one pass over its characters and no piece
is ever built.

Defined results: a null or empty text has no words and no tokens; a word that
can't be cut into pieces counts as one unknown token; repeated rows are counted
each on their own; an empty table gives an empty table. Only the named columns
are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.llm.columns import quoted

CODE_POINTS = 0x110000
REMEMBERED = 200_000


class PieceCounter:
    """Counts the pieces of words.

    ``starts``: pieces that may begin a word; ``inner``: pieces that may
    follow; ``mark``: text before every word, as vocabularies of marked words
    have it.
    """

    def __init__(self, starts: Iterable[str], inner: Iterable[str], mark: str = ""):
        self.mark = mark
        self.arcs: dict[int, int] = {}  # node * CODE_POINTS + character: node
        # Node 0 begins words, node 1 goes on inside them.
        self.fail: list[int] = [-1, -1]
        self.popped: list[int] = [0, 0]
        is_piece, layers = [False, False], [[], []]
        for root, pieces in ((0, starts), (1, inner)):
            for piece in pieces:
                node = root
                for depth, c in enumerate(piece):
                    arc = node * CODE_POINTS + ord(c)
                    if arc not in self.arcs:
                        self.arcs[arc] = len(is_piece)
                        is_piece.append(False)
                        if depth == len(layers):
                            layers.append([])
                        layers[depth].append((node, ord(c), len(is_piece) - 1))
                    node = self.arcs[arc]
                if node > 1:
                    is_piece[node] = True
        self.fail += [-1] * (len(is_piece) - 2)
        self.popped += [0] * (len(is_piece) - 2)
        for parent, c, node in (x for layer in layers for x in layer):
            if is_piece[node]:
                self.fail[node], self.popped[node] = 1, 1
                continue
            at, popped = self.fail[parent], self.popped[parent]
            while at >= 0 and at * CODE_POINTS + c not in self.arcs:
                popped += self.popped[at]
                at = self.fail[at]
            if at >= 0:
                self.fail[node], self.popped[node] = self.arcs[at * CODE_POINTS + c], popped

    def count(self, word: str) -> int:
        """Pieces of ``word``, or 0 if it can't be cut."""
        arcs, fail, popped, node, pieces = self.arcs, self.fail, self.popped, 0, 0
        for c in map(ord, self.mark + word):
            while (to := arcs.get(node * CODE_POINTS + c)) is None:
                if fail[node] < 0:
                    return 0
                pieces += popped[node]
                node = fail[node]
            node = to
        while node != 1:
            if fail[node] < 0:
                return 0
            pieces += popped[node]
            node = fail[node]
        return pieces


def marked_vocabulary(path: str) -> PieceCounter:
    """The counter for a ``sentencepiece`` model file, whose pieces mark the
    start of a word with U+2581. Its control and byte pieces are left out."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return PieceCounter(pieces, [p for p in pieces if not p.startswith("▁")], "▁")


def count_tokens(df: DataFrame, counter: PieceCounter, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_tokens`` and ``n_unknown`` (tokens for words
    that can't be cut, counted in ``n_tokens``) of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = lru_cache(maxsize=REMEMBERED)(lambda word: counter.count(word.decode()))
        for batch in batches:
            words, tokens, unknown = [], [], []
            for text in batch.column(1):
                sizes = list(map(count, text.as_py().split()))
                words.append(len(sizes))
                unknown.append(sizes.count(0))
                tokens.append(sum(sizes) + unknown[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (words, tokens, unknown))],
                ["key", "n_words", "n_tokens", "n_unknown"])

    rows = df.select(F.col(quoted(key)).alias("key"),
                     F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).cast("binary").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, n_words long, n_tokens long, n_unknown long").withColumnRenamed("key", key)
