"""Each operator against a brute-force version or an exact round trip. All
texts, chats and vectors here are made up for the tests."""

import collections
import hashlib
import math
import os
import random
import re
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabfit.llm import bpe, chat, near_dup, ngram_lm, packing, quality, sharding, token_counts, top_k, toxicity
from tabfit.llm.components import connected_components

WORD = re.compile("[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " ", "  a", "a  b", "a\n\nb \n c", "\ta\t b\r\nx", "a\x1cb \x1cc", "a \n", "\n", "\na",
             "x <|endoftext|> y<|endoftext|>", "it's I'LL we'll ١٢ x² ½a é́", "日本語 テキスト 😀😀", "a\x85b​",
             "x　　y z", "'' 's", "\x00 a", "a b c a b c a b c", "the cat sat\nthe cat sat\nthe cat sat"]


def documents(spark, texts, **extra):
    """A table with repeated texts and a column that clashes with working names."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, words long").repartition(3)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    words = ["the", "of", "and", *("".join(r.choices("aeionrst", k=r.randint(2, 7))) for _ in range(300))]
    made = [" ".join(r.choices(words, k=r.randint(1, 300))) for _ in range(60)]
    return ODD_TEXTS + made + made[:20] + ["w " * 30_000]


def test_quality_counts_and_verdict(spark, texts):
    got = {r.doc_id: r for r in quality.measure_quality(documents(spark, texts)).select("doc_id", "quality.*").collect()}
    for i, t in enumerate(x or "" for x in texts):
        words = WORD.findall(t)
        grams = list(zip(words, words[1:], words[2:]))
        counts = collections.Counter(grams)
        repeated = {j + k for j, g in enumerate(grams) if counts[g] > 1 for k in range(3)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert got[i].kept == (not got[i].broken)
    kept = quality.keep_good_quality(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}
    assert kept.columns == ["doc_id", "text", "source", "words"]


def test_shards_are_even_and_match_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_RANGE", 50)
    rows = [(i % 900, "hot" if i % 3 == 0 else None if i % 5 == 0 else f"s{i % 7}") for i in range(1000)]
    out = sharding.interleaved_shards(spark.createDataFrame(rows, "doc_id long, source string"), 16).collect()
    sizes = collections.Counter(r.shard for r in out)
    assert len(out) == 1000 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in out if r.shard == s) == list(range(n)) for s, n in sizes.items())
    for source, n in collections.Counter(r[1] for r in rows).items():
        per = collections.Counter(r.shard for r in out if r.source == source)
        assert all(abs(per[s] - n / 16) <= 2 for s in range(16))


@pytest.mark.parametrize("budget", [1024, 60])
def test_chat_windows_read_back(spark, budget):
    r = random.Random(2)
    tricky = ["### assistant: x</turn>\n", "\\", "\\\\#<", "a: b", "", None, "😀 word"]
    turns = [(c, t, "system" if t == 0 and c % 2 else ("user", "assistant", None)[t % 3 if c == 3 else t % 2],
              r.choice(tricky) if r.random() < 0.3 else "word " * r.randint(1, 30)) for c in range(8) for t in range(20)]
    turns.append(turns[5])
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    windows = chat.chat_windows(df, budget)
    got = {x.conv_id: x for x in chat.conversation_digests(windows).collect()}
    for c in range(8):
        own = sorted((t, role or "", text or "") for k, t, role, text in turns if k == c)
        whole = "".join(f"{role}\n{text}\n" for _, role, text in own)
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(own), hashlib.sha256(whole.encode()).hexdigest())
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    if budget == 1024:
        assert max(x.n_tokens for x in windows.collect()) <= budget


def test_history_is_repeated_only_where_it_fits(spark):
    # Made-up turns by their number of words.
    sizes = [("system", 100), ("user", 120), ("assistant", 120), ("user", 1000), ("assistant", 900), ("user", 10), ("assistant", 20)]
    df = spark.createDataFrame([(1, i, role, "w " * n) for i, (role, n) in enumerate(sizes)], "conv_id long, turn long, role string, text string")
    windows = sorted(chat.chat_windows(df).collect(), key=lambda w: w.window)
    assert [(w.n_tokens, w.n_repeated) for w in windows] == [(340, 0), (1100, 1), (1000, 1), (130, 1)]


def test_many_small_sources_keep_the_mixture(spark):
    rows = [(i, "large" if i % 2 else f"s{i}") for i in range(8000)]
    out = sharding.interleaved_shards(spark.createDataFrame(rows, "doc_id long, source string"), 16)
    large = [r[1] for r in out.groupBy("shard").agg(F.count_if(F.col("source") == "large")).collect()]
    assert len(large) == 16 and all(200 <= n <= 300 for n in large)


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.integers(-2**62, 2**62, 5)
    prints = np.concatenate([base ^ (1 << rng.integers(0, 62, (k, 5))).sum(0) for k in rng.integers(1, 5, 60)] + [base])
    bits = np.bitwise_count(prints.view("u8")[:, None] ^ prints.view("u8")[None]) <= 3
    group = np.arange(len(prints))
    while True:
        least = np.where(bits, group[None], len(prints)).min(axis=1)
        if (least == group).all():
            break
        group = least
    df = spark.createDataFrame([(int(x),) for x in prints], "fingerprint long")
    for dense in (1000, 2):
        root = {r.node: r.root for r in connected_components(near_dup.fingerprint_links(df, dense)).collect()}
        found = [root.get(x, x) for x in prints.tolist()]
        assert len(set(found)) == len(set(group)) == len(set(zip(found, group)))


def test_one_document_of_each_group_stays(spark, texts):
    df = documents(spark, texts)
    groups = near_dup.near_duplicate_groups(df).collect()
    kept = near_dup.drop_near_duplicates(df.union(df.where("doc_id = 30")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in groups})
    assert near_dup.drop_near_duplicates(df.limit(0)).count() == 0


def test_bpe_equals_the_tokenizers_library(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    out = bpe.decode_documents(bpe.encode_documents(documents(spark, texts), path), path).collect()
    assert len(out) == len(texts)
    for r in out:
        text = texts[r.doc_id] or ""
        ids = reference.encode(text, add_special_tokens=False).ids
        assert bytes(r.ids) == struct.pack(f"<{len(ids)}I", *ids) and r.decoded == text


def test_packed_pieces_fill_sequences(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_pieces(packing.cut_documents(documents(spark, texts), path, end_id=2)).collect()
    sequences, docs = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32
        assert p.piece == 0 or p.length == 1024
        sequences[p.sequence_id].append((p.offset, p.length))
        docs[p.doc_id].append((p.start, p.length))
    for parts in [*sequences.values(), *docs.values()]:
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1]
    assert all(sum(n for _, n in s) <= 1024 for s in sequences.values())
    assert len(docs) == len(texts) and len(sequences) <= 1.05 * sum(p.length for p in pieces) / 1024 + 1


@pytest.mark.parametrize("bucket", [8192, 50, 10])
def test_top_products_equal_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(top_k, "BUCKET", bucket)
    monkeypatch.setattr(top_k, "QUERIES", 4)
    met, possible, pairs = [], [], top_k.promising_pairs

    def counted(blocks, parts):
        met.append(pairs(blocks, parts).count())
        possible.append(blocks.count() * parts.count())
        return pairs(blocks, parts)

    monkeypatch.setattr(top_k, "promising_pairs", counted)
    rng = np.random.default_rng(1)
    v = rng.normal(0, 1, (400, 12)) * rng.uniform(0.1, 3, (400, 1))
    v[100:180] = v[3]
    rows = [(i, x) for i, x in enumerate(v.tolist())] + [(900, None), (950, [1.0, None]), (1000, [float("nan")] * 12)]
    got = {tuple(r) for r in top_k.largest_products(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()}
    # After the longest vectors, queries meet only those long enough to beat them.
    assert met[1] < possible[1] or bucket == 8192
    m, want = np.floor(256 * v), set()
    for q in range(0, 400, 50):
        s = m @ m[q]
        best = [i for i in np.lexsort((np.arange(400), -s)) if i != q][:5]
        want |= {(q, k + 1, int(i), int(s[i])) for k, i in enumerate(best)}
    assert got == want


def test_piece_counts_equal_greedy_matching(spark):
    from tokenizers import models

    r = random.Random(1)
    for _ in range(40):
        starts, inner = ({"".join(r.choices("abc", k=r.randint(1, 5))) for _ in range(8)} for _ in "ab")
        pieces = ["[UNK]", *starts, *("##" + x for x in inner)]
        greedy = models.WordPiece({p: i for i, p in enumerate(pieces)}, unk_token="[UNK]", max_input_chars_per_word=1000)
        counter = token_counts.PieceCounter(starts, inner)
        for _ in range(100):
            word = "".join(r.choices("abcz" if r.random() < 0.1 else "abc", k=r.randint(1, 14)))
            tokens = [t.value for t in greedy.tokenize(word)]
            assert counter.count(word) == (0 if tokens == ["[UNK]"] else len(tokens))
    df = spark.createDataFrame([(1, "ab zz a"), (2, None)], "doc_id long, text string")
    out = token_counts.count_tokens(df, token_counts.PieceCounter(["a"], ["b"])).collect()
    assert sorted(map(tuple, out)) == [(1, 3, 4, 1), (2, 0, 0, 0)]


@pytest.mark.parametrize("order,slice_grams", [(1, 500), (2, 4_000_000), (3, 2000)])
def test_language_model_equals_direct_smoothing(spark, texts, monkeypatch, order, slice_grams):
    monkeypatch.setattr(ngram_lm, "SLICE_GRAMS", slice_grams)
    counts, n, seqs = collections.Counter(), 0, []
    for i, t in enumerate(texts):
        seqs.append(["<s>", *(t or "").encode().lower().split(), "</s>"])
        if i % 3:
            n += len(seqs[-1]) - 1
            counts.update(tuple(seqs[-1][j:j + k]) for k in range(1, order + 1) for j in range(len(seqs[-1]) - k + 1))
    v = sum(len(g) == 1 for g in counts) - 1

    def chance(history, w):
        if not history:
            return (counts[(w,)] + 1) / (n + v + 1)
        return (counts[(*history, w)] + 30 * chance(history[1:], w)) / (counts[history] + 30)

    for r in ngram_lm.score_documents(documents(spark, texts), F.col("doc_id") % 3 != 0, order=order).collect():
        s = seqs[r.doc_id]
        score = sum(math.log10(chance(tuple(s[max(0, i - order + 1):i]), s[i])) for i in range(1, len(s)))
        base = sum(math.log10(chance((), w)) for w in s[1:])
        assert (r.n_tokens, r.train_tokens, r.n_known) == (len(s) - 1, n, sum(counts[(w,)] > 0 for w in s[1:]))
        assert r.score == pytest.approx(score) and r.base_score == pytest.approx(base)


def test_toxicity_gradient_and_held_out_accuracy(spark):
    r = random.Random(4)
    words = ["".join(r.choices("aeionrst", k=5)) for _ in range(200)]

    def text(bad):
        t = r.choices(words, k=r.randint(1, 200))
        for _ in range(3 * bad):
            t.insert(r.randrange(len(t) + 1), "xqz" + r.choice("abcdefgh") + r.choice(words))  # a made-up slur stem
        return " ".join(t)

    labels = [i % 3 == 0 for i in range(600)]
    model = toxicity.ToxicityModel([text(y).encode() for y in labels[:400]], [int(y) for y in labels[:400]])
    rng = np.random.default_rng(0)
    ids, spelled = rng.integers(0, len(model.words) + 1, (4, 6)), rng.normal(size=(4, 6, toxicity.CHAR_DIM))
    mask, toxic = np.ones((4, 6)), np.array([1, 0, 1, 0])
    mask[0, 3:] = 0
    _, gradient = model.gradient(ids, spelled, mask, toxic)
    for name, value in model.p.items():
        at = tuple(rng.integers(0, n) for n in value.shape)
        start, losses = value[at], []
        for step in (1e-5, -1e-5):
            value[at] = start + step
            losses.append(model.gradient(ids, spelled, mask, toxic)[0])
        value[at] = start
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(gradient[name][at], abs=1e-6)

    held = [text(y) for y in labels[400:]] + [None, ""]
    out = toxicity.score_toxicity(documents(spark, held), model).collect()
    right = sum((x.toxicity >= 0.5) == labels[400 + x.doc_id] for x in out if x.doc_id < 200)
    assert right >= 185 and all(0 <= x.toxicity <= 1 for x in out)
    assert toxicity.ToxicityModel([], []).scorer()([b"x"])[0] == 0


def test_learning_toxicity_ignores_columns_with_working_names(spark):
    df = spark.createDataFrame([(i, "bad" if i % 2 else "good", i, 0) for i in range(40)] * 3, "doc_id long, text string, label int, label_key int")
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(40)], "doc_id long, toxic int, text string")
    model = toxicity.learn_toxicity(df, labels, F.lit(True))
    assert model.trained and model.share == 0.5
    scores = {r.text: r.toxicity for r in toxicity.score_toxicity(df, model).collect()}
    assert scores["bad"] > 0.5 > scores["good"]


def test_toxicity_scores_follow_the_odds_of_all_labels(spark):
    r = random.Random(6)
    words = ["".join(r.choices("aeionrst", k=5)) for _ in range(100)]
    toxic = [i % 11 == 0 for i in range(1100)]
    # Made-up texts: each toxic one has the word, and so does every fifth clean one.
    df = documents(spark, [" ".join(r.choices(words, k=20) + ["xqzabc"] * (y or i % 5 == 0)) for i, y in enumerate(toxic)])
    labels = spark.createDataFrame([(i, int(y)) for i, y in enumerate(toxic)], "doc_id long, toxic int")
    few = labels.where("toxic = 1").union(labels.where("toxic = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(100))
    # Both learn from the same 200 texts, but one in two or one in eleven labelled texts is toxic.
    even, rare = ({x.doc_id: x.toxicity for x in toxicity.score_toxicity(
        df, toxicity.learn_toxicity(df, t, F.lit(True), sample=100)).collect()} for t in (few, labels))
    odds = lambda p: p / (1 - p)
    assert all(odds(even[i]) == pytest.approx(10 * odds(rare[i]), rel=1e-3) for i in even)
    flagged = [sum(p >= 0.5 for i, p in x.items() if not toxic[i]) for x in (even, rare)]
    assert flagged[1] < flagged[0]


def test_labels_of_one_class_drop_no_document(spark, tmp_path):
    df = documents(spark, ["a b", "c d", None])
    spark.createDataFrame([(0, 1), (1, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_civil(spark, df, str(tmp_path)).count() == 3


def test_repeated_and_null_keys_lose_no_group(spark):
    r = random.Random(8)
    a, b, c = (" ".join("".join(r.choices("aeionrst", k=6)) for _ in range(80)) for _ in range(3))
    rows = [(1, a), (1, b), (2, b), (None, c), (None, c), (None, a), (3, a)]
    kept = near_dup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (1, b), (None, c)], key=str)


def test_stop_words_judge_only_their_languages(spark):
    r = random.Random(9)
    text = " ".join("".join(r.choices("абвгдежз", k=6)) for _ in range(80))  # made-up words
    rows = [(i, text, x) for i, x in enumerate(["ru", "en", None, "de-AT", ""])]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [x.doc_id for x in quality.keep_good_quality(df, lang="lang").collect()] == [0]
    broken = {x.doc_id: x.broken for x in quality.measure_quality(df, lang="lang").select("doc_id", "quality.*").collect()}
    assert broken == {0: [], **{i: ["stop_word_ratio"] for i in range(1, 5)}}
