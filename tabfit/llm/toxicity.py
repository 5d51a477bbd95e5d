"""Toxicity scores by a small bidirectional gated recurrent network.

A text is read in overlapping windows of words. Each word enters as a learned
word vector (for frequent words of the training sample) and by its character
n-grams, so unseen endings and spellings count too. Gated recurrent units read a window in
both directions, attention pools their states into one score, and a text's
score is that of its worst window. The network is trained here in NumPy.

Labels belong to texts, not to windows. Training starts from the windows whose
words stand out most in toxic texts, then twice scores all windows of the
sample and goes on with the worst one of each text.

Training reads at most ``SAMPLE`` texts of each class, in one task; scoring reads
everything. Where a key has several texts, the first in byte order is learned from.
Where that makes one class rarer in the sample than among the labels, scores are
shifted back by the log odds, so 0.5 means the same however many labels there are.

Defined results: a null or empty text has one window of nothing; repeated rows
are scored alike; without labelled texts of both classes every text gets the
labelled share of toxic ones (0 without labels); an empty table gives an empty
table. Only the named columns are read.
"""

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.llm.blocks import Numbers
from tabfit.llm.columns import quoted

SAMPLE = 2000
WINDOW, STRIDE = 32, 24
GRAMS = (4, 6, 8)  # bytes, with a mark at either end of the word
HIDDEN, WORD_DIM, CHAR_DIM, ATTEND = 8, 8, len(GRAMS), 8
BUCKETS = 1 << 20
# A word gets a vector of its own if at least this share of the sample has it;
# rarer ones would only be learned by heart.
MIN_SHARE = 0.01
REMEMBERED = 200_000
# Words whose n-grams are looked at together.
WORDS = 20_000
CHUNK = 4096


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _grams(words: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte n-grams of all words in a row, and where each word's begin.
    Marks at both ends tell a word's start and end from its middle."""
    marked = [(b"\x02%b\x03" % w).ljust(size, b"\x03") for w in words]
    data = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, marked), np.int64, count=len(words))
    counts = lengths - size + 1
    starts = np.cumsum(counts) - counts
    at = np.repeat(np.cumsum(lengths) - lengths - starts, counts) + np.arange(counts.sum())
    code = np.zeros(len(at), np.uint64)
    for i in range(size):
        code = code * np.uint64(0x9E3779B97F4A7C15) + data[at + i]
    return ((code ^ (code >> np.uint64(32))) % np.uint64(BUCKETS)).astype(np.int64), starts


def _stand_out(clean: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How much more often toxic texts hold something: the log odds less twice
    their standard error, or 0, so that chance finds don't count."""
    odds = np.log((toxic + 0.5) / (texts[1] + 1)) - np.log((clean + 0.5) / (texts[0] + 1))
    return np.maximum(0, odds - 2 * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5)))


def gru(inputs: np.ndarray, recurrent: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
    """States (batch, time, hidden) for gate inputs (batch, time, 3 hidden)."""
    size = recurrent.shape[0]
    h = np.zeros((len(inputs), size), inputs.dtype)
    states, kept = np.empty((*inputs.shape[:2], size), inputs.dtype), []
    for t in range(inputs.shape[1]):
        g, x, m = h @ recurrent, inputs[:, t], mask[:, t, None]
        zr = _sigmoid(x[:, :2 * size] + g[:, :2 * size])
        z, r = zr[:, :size], zr[:, size:]
        n = np.tanh(x[:, 2 * size:] + r * g[:, 2 * size:])
        kept.append((h, z, r, n, g[:, 2 * size:]))
        h = h + m * (1 - z) * (n - h)
        states[:, t] = h
    return states, kept


def gru_gradient(change: np.ndarray, recurrent: np.ndarray, mask: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gate inputs and of ``recurrent``, given that of the states."""
    size = recurrent.shape[0]
    d_in = np.empty((*change.shape[:2], 3 * size), change.dtype)
    d_rec, dh = np.zeros_like(recurrent), np.zeros_like(change[:, 0])
    for t in reversed(range(change.shape[1])):
        h, z, r, n, g = kept[t]
        dh = dh + change[:, t]
        moved = dh * mask[:, t, None]
        dn = moved * (1 - z) * (1 - n * n)
        dz = -moved * (n - h) * z * (1 - z)
        dr = dn * g * r * (1 - r)
        d_in[:, t] = np.concatenate([dz, dr, dn], axis=1)
        d_gate = np.concatenate([dz, dr, dn * r], axis=1)
        d_rec += h.T @ d_gate
        dh = dh - moved * (1 - z) + d_gate @ recurrent.T
    return d_in, d_rec


class ToxicityModel:
    """The network, its word list and its table of n-grams.

    ``log_odds`` is how much higher the log odds of a toxic text are where the
    sample comes from than in the sample."""

    def __init__(self, texts: list[bytes], labels: list[int], seed: int = 3, log_odds: float = 0.0):
        self.log_odds = log_odds
        self.share = sum(labels) / len(labels) if labels else 0.0
        self.trained = 0 < self.share < 1
        if self.trained:
            numbers = Numbers()
            coded = [np.fromiter(map(numbers.__getitem__, t.lower().split()), np.int32) for t in texts]
            every = sorted(numbers)
            place = np.zeros(len(every), np.int32)
            place[[numbers[w] for w in every]] = np.arange(len(every))
            del numbers
            self._fit(every, [place[t] for t in coded], np.array(labels, bool), np.random.default_rng(seed))

    def _fit(self, every: list[bytes], texts: list[np.ndarray], toxic: np.ndarray, rng: np.random.Generator) -> None:
        """Learn from ``texts``, given as places of their words in ``every``."""
        totals = np.array([(~toxic).sum(), toxic.sum()])
        clean, bad = np.zeros(len(every)), np.zeros(len(every))
        for t, y in zip(texts, toxic):
            (bad if y else clean)[np.unique(t)] += 1
        stand_out = _stand_out(clean, bad, totals)
        known = clean + bad >= max(2, MIN_SHARE * len(texts))
        self.words = {w: i + 1 for i, w in enumerate(w for w, k in zip(every, known) if k)}

        def weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 1 / np.sqrt(shape[0]), shape)

        self.chars = []
        for size in GRAMS:
            seen = np.zeros((2, BUCKETS))
            for first in range(0, len(every), WORDS):
                grams, starts = _grams(every[first:first + WORDS], size)
                owner = first + np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(grams))))
                for row, c in zip(seen, (clean, bad)):
                    row += np.bincount(grams, weights=c[owner], minlength=BUCKETS)
            self.chars.append(_stand_out(*seen, totals).astype(np.float32))
        vectors = rng.normal(0, 0.1, (len(self.words) + 1, WORD_DIM))
        vectors[0] = 0
        vectors[1:, 0] = stand_out[known]
        dim = WORD_DIM + CHAR_DIM
        self.p = {"vectors": vectors, "in0": weights(dim, 3 * HIDDEN), "in1": weights(dim, 3 * HIDDEN),
                  "bias0": np.zeros(3 * HIDDEN), "bias1": np.zeros(3 * HIDDEN),
                  "rec0": weights(HIDDEN, 3 * HIDDEN), "rec1": weights(HIDDEN, 3 * HIDDEN),
                  "attend": weights(2 * HIDDEN, ATTEND), "focus": weights(ATTEND), "out": weights(2 * HIDDEN), "shift": np.zeros(1)}

        places, of, mask = windows(texts)
        flat = np.append(np.concatenate(texts), 0).astype(np.int32)[places]
        del places
        ids = np.fromiter((self.words.get(w, 0) for w in every), np.int64, count=len(every))
        spelled = self._spelling(every)
        hint = stand_out + spelled.sum(axis=1)
        score = np.where(mask, hint[flat], 0).sum(axis=1) + rng.random(len(of)) * 1e-3
        state = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.p.items()}
        chosen, step = np.zeros(0, np.int64), 0
        for _ in range(3):
            order = np.lexsort((-score, of))
            worst = order[np.unique(of[order], return_index=True)[1]]
            chosen = np.union1d(chosen[~toxic[of[chosen]]], worst)  # clean windows that once looked worst stay
            chosen = np.union1d(chosen, rng.choice(np.flatnonzero(~toxic[of]), min(len(toxic), int((~toxic[of]).sum())), replace=False))
            for _ in range(6):
                for part in np.array_split(rng.permutation(chosen), max(1, len(chosen) // 64)):
                    step += 1
                    grads = self.gradient(ids[flat[part]], spelled[flat[part]], mask[part].astype(float), toxic[of[part]])[1]
                    for k, g in grads.items():
                        m, v = state[k]
                        m += 0.1 * (g - m)
                        v += 0.001 * (g * g - v)
                        self.p[k] -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
                    self.p["vectors"][0] = 0
            gates = self._gates(ids, spelled)
            score = self._logits(gates, flat, mask)

    def _spelling(self, words: list[bytes]) -> np.ndarray:
        """A word's character inputs: its most telling n-gram of each size."""
        out = np.zeros((len(words), CHAR_DIM))
        for first in range(0, len(words), WORDS):
            for i, size in enumerate(GRAMS):
                grams, starts = _grams(words[first:first + WORDS], size)
                out[first:first + WORDS, i] = np.maximum.reduceat(self.chars[i][grams], starts)
        return out

    def forward(self, x: np.ndarray, mask: np.ndarray) -> tuple:
        p = self.p
        (a, kept0), (b, kept1) = (gru(x @ p["in0"] + p["bias0"], p["rec0"], mask),
                                  gru(x[:, ::-1] @ p["in1"] + p["bias1"], p["rec1"], mask[:, ::-1]))
        return (*self.pool(np.concatenate([a, b[:, ::-1]], axis=2), mask), kept0, kept1)

    def pool(self, states: np.ndarray, mask: np.ndarray) -> tuple:
        """Attention over the states of a window, and its score."""
        look = np.tanh(states @ self.p["attend"])
        weight = np.where(mask > 0, look @ self.p["focus"], -1e9)
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        weight = weight / weight.sum(axis=1, keepdims=True)
        pooled = np.einsum("bt,bth->bh", weight, states)
        return pooled @ self.p["out"] + self.p["shift"], states, look, weight, pooled

    def gradient(self, ids: np.ndarray, spelled: np.ndarray, mask: np.ndarray, toxic: np.ndarray) -> tuple[float, dict]:
        """Mean cross-entropy of a batch of windows and its gradient."""
        p = self.p
        x = np.concatenate([p["vectors"][ids], spelled], axis=2)
        logit, states, look, weight, pooled, kept0, kept1 = self.forward(x, mask)
        loss = float(np.mean(np.logaddexp(0, logit) - toxic * logit))
        d = (_sigmoid(logit) - toxic) / len(logit)
        g = {"out": pooled.T @ d, "shift": np.array([d.sum()])}
        d_pooled = d[:, None] * p["out"]
        d_weight = np.einsum("bth,bh->bt", states, d_pooled)
        d_focus = weight * (d_weight - (weight * d_weight).sum(axis=1, keepdims=True))
        g["focus"] = np.einsum("bt,bta->a", d_focus, look)
        d_look = d_focus[:, :, None] * p["focus"] * (1 - look * look)
        g["attend"] = np.einsum("bth,bta->ha", states, d_look)
        d_states = weight[:, :, None] * d_pooled[:, None] + d_look @ p["attend"].T
        d0, g["rec0"] = gru_gradient(d_states[:, :, :HIDDEN], p["rec0"], mask, kept0)
        d1, g["rec1"] = gru_gradient(d_states[:, ::-1, HIDDEN:], p["rec1"], mask[:, ::-1], kept1)
        d1 = d1[:, ::-1]
        for k, dk in (("0", d0), ("1", d1)):
            g["in" + k], g["bias" + k] = np.einsum("btd,btg->dg", x, dk), dk.sum(axis=(0, 1))
        d_x = (d0 @ p["in0"].T + d1 @ p["in1"].T)[:, :, :WORD_DIM]
        g["vectors"] = np.zeros_like(p["vectors"])
        np.add.at(g["vectors"], ids, d_x)
        return loss, g

    def _gates(self, ids: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """Both directions' gate inputs of words, ready for any window."""
        x = np.concatenate([self.p["vectors"][ids], spelled], axis=1)
        return np.concatenate([x @ self.p["in0"] + self.p["bias0"], x @ self.p["in1"] + self.p["bias1"]], axis=1).astype(np.float32)

    def _logits(self, gates: np.ndarray, codes: np.ndarray, mask: np.ndarray) -> np.ndarray:
        out, rec = [], [self.p[k].astype(np.float32) for k in ("rec0", "rec1")]
        for at in range(0, len(codes), CHUNK):
            x, m = gates[codes[at:at + CHUNK]], mask[at:at + CHUNK].astype(np.float32)
            a, b = gru(x[:, :, :3 * HIDDEN], rec[0], m)[0], gru(x[:, ::-1, 3 * HIDDEN:], rec[1], m[:, ::-1])[0]
            out.append(self.pool(np.concatenate([a, b[:, ::-1]], axis=2), m)[0])
        return np.concatenate(out) if out else np.zeros(0)

    def scorer(self):
        """A function from texts to scores that remembers the words it has met."""
        if not self.trained:
            return lambda texts: np.full(len(texts), self.share)
        numbers: dict[bytes, int] = {}
        gates = np.zeros((0, 6 * HIDDEN), np.float32)

        def score(texts: list[bytes]) -> np.ndarray:
            nonlocal gates
            if len(numbers) > REMEMBERED:
                numbers.clear()
                gates = gates[:0]
            split = [t.lower().split() for t in texts]
            new = list({w for t in split for w in t if w not in numbers} if split else ())
            if new or not len(gates):
                new = new or [b" "]
                numbers.update(zip(new, range(len(gates), len(gates) + len(new))))
                ids = np.fromiter((self.words.get(w, 0) for w in new), np.int64, count=len(new))
                gates = np.concatenate([gates, self._gates(ids, self._spelling(new))])
            coded = [np.fromiter(map(numbers.__getitem__, t), np.int64, count=len(t)) for t in split]
            places, of, mask = windows(coded)
            logits = self._logits(gates, np.append(np.concatenate(coded), 0).astype(np.int64)[places], mask)
            worst = np.full(len(texts), -np.inf)
            np.maximum.at(worst, of, logits)
            return _sigmoid(worst + self.log_odds)

        return score


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping windows over texts laid end to end: the places of their
    words, the text of each window and which places are within it. A text's
    last window ends with it; only texts shorter than a window leave places out."""
    sizes = np.array([len(t) for t in texts], np.int64)
    count = 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE))
    of = np.repeat(np.arange(len(texts)), count)
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = np.minimum(number * STRIDE, np.maximum(0, sizes - WINDOW)[of])
    inside = start[:, None] + np.arange(WINDOW)
    mask = inside < sizes[of, None]
    places = np.where(mask, inside + (np.cumsum(sizes) - sizes)[of, None], sizes.sum())
    return places, of, mask


def learn_toxicity(df: DataFrame, labels: DataFrame, usable: Column, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Fit the network on up to ``sample`` labelled texts of each class, picked
    by hash among the rows of ``labels`` where ``usable``."""
    rows = labels.where(usable).select(F.col(quoted(key)).alias("label_key"), F.col(quoted(label)).cast("int").alias("label"))
    pick = lambda value: rows.where(F.col("label") == value).orderBy(F.xxhash64("label_key"), "label_key").limit(sample)
    few = F.broadcast(pick(1).union(pick(0)))  # at most two samples
    clean, toxic = rows.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    # A class is thinned by its number of labels over the sample's size.
    log_odds = float(np.log(max(toxic, sample) / max(clean, sample)))
    texts = df.select(F.col(quoted(key)).alias("key"), F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).cast("binary").alias("text"))
    # One text for each label, also where keys repeat.
    found = texts.join(few, F.col("key") == F.col("label_key")).groupBy("label_key", "label").agg(F.min("text").alias("text"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        model = ToxicityModel([t for _, _, t in rows], [y for _, y, _ in rows], log_odds=log_odds)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    # The sample is bounded, so one task can train on it; only weights come back.
    return pickle.loads(found.repartition(1).mapInArrow(fit, "model binary").first().model)


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """``df`` with the score ``out`` (0 to 1) of every whole text."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = shared.value.scorer()
        for texts in batches:
            values = list(texts)
            yield pd.Series(np.concatenate([scorer(values[i:i + 200]) for i in range(0, len(values), 200)] or [np.zeros(0)]))

    return df.withColumn(out, score(F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).cast("binary")))
