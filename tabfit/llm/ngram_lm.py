"""Language-model scores of whole texts by a weighted backoff automaton.

The model counts n-grams over all training texts. A k-gram's probability is
smoothed with that of its shorter ending:
``(count(h w) + strength * p(w | shorter h)) / (count(h) + strength)``, down to
``(count(w) + 1) / (N + V + 1)`` for single tokens, where every unseen token
counts as the one extra outcome. Probabilities sum to 1 after every history.

The model grows with the corpus, so no task holds it whole. Texts are stored as
blocks; each block sends the hashes and counts of its distinct n-grams to the
tasks that add them up, gets the totals back, and builds from them the part of
the automaton that its own texts can reach: n-grams are states, a missing arc
follows the failure arc and pays its weight. One pass from left to right
carries the state through a text and adds up log10 probabilities.

Tokens are words (A-Z lower-cased, parted by ASCII white space) and one end
per text. N-grams are told apart by 61 hash bits.

Defined results: a null text counts as empty, that is, as a lone end; a null
``train`` flag keeps a row out of training; repeated rows count and are scored
each; an empty table gives an empty table. Only the named columns are read.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.llm.blocks import Numbers, new_block_id, squeeze, store_blocks, unsqueeze
from tabfit.llm.columns import quoted
from tabfit.session import run_dir, write_table

ORDER = 2
STRENGTH = 30.0
# Distinct n-grams that one counting task holds, about.
SLICE_GRAMS = 2_000_000
# Bytes of text in a block. Its n-grams and automaton take about 30 times as much.
TEXT_BYTES = 4 << 20
START, END = b" start", b" end"  # no word holds a space
ODD1, ODD2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)  # odd multipliers that mix bits


def _blocks(kind: pa.DataType):
    """Rows (key, text, train) as blocks; each text is start, words, end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fresh():
            numbers = Numbers({START: 0, END: 1})
            return [], [], [], array("I"), numbers, 0

        keys, sizes, trains, codes, numbers, held = fresh()

        def block() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), "<u8", count=len(numbers))
            tokens = sum(s - 1 for s, t in zip(sizes, trains) if t)
            return pa.RecordBatch.from_arrays(
                [pa.array([new_block_id()]), pa.array([keys], pa.list_(kind)), pa.array([sizes], pa.list_(pa.int32())),
                 pa.array([trains], pa.list_(pa.bool_())), pa.array([squeeze(codes)], pa.binary()),
                 pa.array([hashes.tobytes()], pa.binary()), pa.array([tokens], pa.int64())],
                ["block", "keys", "sizes", "trains", "codes", "hashes", "tokens"])

        for batch in batches:
            for key, text, train in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                text = text.as_py()
                words = text.lower().split()
                keys.append(key)
                sizes.append(len(words) + 2)
                trains.append(train)
                codes.append(0)
                codes.extend(map(numbers.__getitem__, words))
                codes.append(1)
                held += len(text)
                if held >= TEXT_BYTES:
                    yield block()
                    keys, sizes, trains, codes, numbers, held = fresh()
        if keys:
            yield block()

    return run


class BlockGrams:
    """The distinct n-grams of a block, sorted by hash, and where they end.

    The low two bits of a hash give the order, 0 for the start of a text.
    """

    def __init__(self, sizes: np.ndarray, codes: np.ndarray, hashes: np.ndarray, order: int):
        self.codes, self.first = codes, np.zeros(len(codes), bool)
        self.first[np.cumsum(sizes) - sizes] = True
        place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        keys, where, rolling = [], [], hashes[codes]
        for k in range(1, order + 1):
            if k > 1:
                rolling = np.append(np.uint64(0), (rolling[:-1] ^ (rolling[:-1] >> np.uint64(29))) * ODD1) ^ (hashes[codes] * ODD2)
                rolling ^= rolling >> np.uint64(32)
            at = np.flatnonzero(place >= k - 1)
            tag = np.where((k == 1) & self.first[at], 0, k).astype(np.uint64)
            keys.append((rolling[at] & ~np.uint64(3)) | tag)
            where.append(at)
        self.keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        self.ends = np.concatenate(where)  # position where each occurrence ends
        self.grams = inverse
        # ids[k - 1][i]: the k-gram that ends at position i, or -1.
        self.ids = np.full((order, len(codes)), -1, np.int64)
        at = 0
        for k, w in enumerate(where):
            self.ids[k, w] = inverse[at:at + len(w)]
            at += len(w)

    def counts(self, trained: np.ndarray) -> np.ndarray:
        return np.bincount(self.grams[trained[self.ends]], minlength=len(self.keys))


def _read_block(batch: pa.RecordBatch, i: int, names: list[str], order: int) -> tuple[np.ndarray, np.ndarray, BlockGrams]:
    get = lambda name: batch.column(names.index(name))[i]
    sizes = get("sizes").values.to_numpy()
    trained = np.repeat(get("trains").values.to_numpy(zero_copy_only=False), sizes)
    codes = unsqueeze(get("codes").as_py(), int(sizes.sum()))
    return sizes, trained, BlockGrams(sizes, codes, np.frombuffer(get("hashes").as_py(), "<u8"), order)


class BackoffAutomaton:
    """The states and arcs that a block's texts can reach.

    State 0 is the empty history; its arcs are numbered like the tokens. The
    other arcs are sorted by state and token. An arc has a weight and a next
    state, a state what falling back costs and where it leads.
    """

    def __init__(self, grams: BlockGrams, totals: np.ndarray, n_tokens: int, n_words: int, strength: float):
        order, codes = len(grams.ids), grams.codes.astype(np.int64)
        self.width = int(codes.max()) + 1
        chance = (totals[grams.ids[0]] + 1) / (n_tokens + n_words + 1)
        # A gram is a state if training has it and it is shorter than the order.
        level = (grams.keys & np.uint64(3)).astype(np.int64)
        state = np.where((totals > 0) & (np.maximum(level, 1) < order), np.arange(1, len(totals) + 1), 0)
        self.fail = np.zeros(len(totals) + 1, np.int64)
        self.back = np.append(0, np.log10(strength / (totals + strength)))
        self.base, self.known = np.zeros(self.width), np.zeros(self.width, bool)
        self.base[codes], self.known[codes] = np.log10(chance), totals[grams.ids[0]] > 0
        first = np.zeros(self.width, np.int64)
        first[codes] = state[grams.ids[0]]
        self.start = int(state[grams.ids[0][0]])
        arcs, weights, following = [], [self.base], [first]
        for k in range(1, order):
            ends, one = np.unique(grams.ids[k], return_index=True)
            one = one[ends >= 0]
            history = grams.ids[k - 1][np.maximum(np.arange(len(codes)) - 1, 0)]
            chance = (totals[grams.ids[k]] + strength * chance) / (totals[history] + strength)
            one = one[totals[grams.ids[k][one]] > 0]
            # What the longer gram falls back to: the same ending, one token shorter.
            shorter, longer = state[grams.ids[k - 1][one]], state[grams.ids[k][one]]
            self.fail[longer[longer > 0]] = shorter[longer > 0]
            arcs.append(state[history[one]] * self.width + codes[one])
            weights.append(np.log10(chance[one]))
            following.append(np.where(longer > 0, longer, shorter))
        arcs = np.concatenate(arcs) if arcs else np.zeros(0, np.int64)
        order = np.argsort(arcs)
        self.arcs = arcs[order]
        places = np.append(np.arange(self.width), self.width + order)
        self.weights, self.next = np.concatenate(weights)[places], np.concatenate(following)[places]

    def score(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """log10 probability of each text's tokens after its start. All texts
        are read from left to right together, one token a step."""
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        state, total = np.full(len(sizes), self.start), np.zeros(len(sizes))
        reading = len(sizes)
        for step in range(1, int(sizes[0]) if len(sizes) else 0):
            while sizes[reading - 1] <= step:
                reading -= 1
            arc = codes[starts[:reading] + step].astype(np.int64)
            left = np.flatnonzero(state[:reading])
            while len(left):
                at = state[left]
                wanted = at * self.width + codes[starts[left] + step]
                place = np.searchsorted(self.arcs, wanted)
                found = self.arcs[np.minimum(place, len(self.arcs) - 1)] == wanted if len(self.arcs) else np.zeros(len(left), bool)
                arc[left[found]] = self.width + place[found]
                left, at = left[~found], at[~found]
                total[left] += self.back[at]
                state[left] = self.fail[at]
                left = left[state[left] > 0]
            total[:reading] += self.weights[arc]
            state[:reading] = self.next[arc]
        out = np.empty(len(total))
        out[order] = total
        return out


def score_documents(df: DataFrame, train: Column, key: str = "doc_id", text: str = "text",
                    order: int = ORDER, strength: float = STRENGTH) -> DataFrame:
    """Learn from the rows where ``train`` and score every row: ``key``,
    ``n_tokens``, ``n_known`` (tokens that training has), ``train_tokens``
    (all of training), ``base_score`` (single tokens only) and ``score``, both
    log10 probabilities of the text. ``order`` is 1 to 3."""
    spark = df.sparkSession
    rows = df.select(F.col(quoted(key)).alias("key"),
                     F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).cast("binary").alias("text"),
                     F.coalesce(train, F.lit(False)).alias("train"))
    key_type = rows.schema["key"].dataType.simpleString()
    if key_type != "bigint":
        rows, key_type = rows.withColumn("key", F.col("key").cast("string")), "string"
    blocks = store_blocks(rows.mapInArrow(
        _blocks(pa.int64() if key_type == "bigint" else pa.string()),
        f"block long, keys array<{key_type}>, sizes array<int>, trains array<boolean>, codes binary, hashes binary, tokens long"))
    size = blocks.agg(F.sum("tokens"), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda n, x: n + x))).first()
    n_tokens, slices = size[0] or 0, max(1, order * (size[1] or 0) // SLICE_GRAMS)
    stored = ["block", "sizes", "trains", "codes", "hashes"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's grams and their counts, cut into slices of the hash range."""
        for batch in batches:
            for i in range(batch.num_rows):
                _, trained, grams = _read_block(batch, i, stored, order)
                counts = grams.counts(trained).astype("<u4")
                part = ((grams.keys >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)
                which, first = np.unique(part, return_index=True)
                ends = [*first[1:].tolist(), len(part)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(which), pa.array([batch.column(0)[i].as_py()] * len(which), pa.int64()),
                     pa.array([grams.keys[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
                     pa.array([counts[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())],
                    ["slice", "block", "keys", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        """Totals over all blocks for each gram of a slice, block by block."""
        keys = [np.frombuffer(x.as_py(), "<u8") for x in table.column("keys")]
        counts = [np.frombuffer(x.as_py(), "<u4") for x in table.column("counts")]
        every, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(inverse, weights=np.concatenate(counts), minlength=len(every)).astype("<u8")
        words = int(((every & np.uint64(3)) == 1)[totals > 0].sum())
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        parts = [totals[i].tobytes() for i in np.split(inverse, cuts)]
        return pa.table({"block": table.column("block"), "slice": table.column("slice"), "totals": pa.array(parts, pa.binary()),
                         "words": pa.array([words] + [0] * (len(parts) - 1), pa.int64())})

    sent = blocks.select(*stored).mapInArrow(send, "slice long, block long, keys binary, counts binary")
    totals = write_table(
        sent.groupBy("slice").applyInArrow(add_up, "block long, slice long, totals binary, words long"),
        run_dir(spark, "gram-totals"))
    n_words = totals.agg(F.sum("words")).first()[0] or 0
    back = totals.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("slice", "totals"))).alias("totals"))
    joined = blocks.select(*stored, "keys").join(back, "block")
    names = joined.columns

    def score_block(batch: pa.RecordBatch, i: int) -> pa.RecordBatch:
        sizes, _, grams = _read_block(batch, i, names, order)
        found = batch.column(names.index("totals"))[i].values.field("totals")
        counts = np.frombuffer(b"".join(found.to_pylist()), "<u8").astype(np.int64)
        automaton = BackoffAutomaton(grams, counts, n_tokens, n_words, strength)
        base, known = automaton.base[grams.codes], automaton.known[grams.codes]
        base[grams.first], known[grams.first] = 0, False
        starts = np.cumsum(sizes) - sizes
        scores = automaton.score(grams.codes, starts, sizes)
        return pa.RecordBatch.from_arrays(
            [batch.column(names.index("keys"))[i].values, pa.array(sizes - 1, pa.int64()),
             pa.array(np.add.reduceat(known.astype(np.int64), starts)), pa.array(np.full(len(sizes), n_tokens, np.int64)),
             pa.array(np.add.reduceat(base, starts)), pa.array(scores)],
            ["key", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield score_block(batch, i)  # frees one automaton before the next is built

    return joined.mapInArrow(score, f"key {key_type}, n_tokens long, n_known long, train_tokens long, "
                                    "base_score double, score double").withColumnRenamed("key", key)
