"""Tokens of two vocabularies, aligned over whole texts by brute force. All
texts are made up for the tests."""

import bisect
import collections
import hashlib
import itertools
import os

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tabfit.llm import alignment
from tabfit.llm.bpe import byte_alphabet

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [None, "", " ", "  ", "\n", " \n", "\n\nfoo", "  a", "a  b", "a\n\nb \n c", "\ta\t b\r\nx", "a\x1cb \x1cc", "a \n", "\na",
         "x <|endoftext|> y<|endoftext|>", "<s> a </s><unk> <0x41>", "it's I'LL we'll ١٢ x² ½a é́", "日本語 テキスト 😀😀",
         "a\x85b​", "x　　y z", "a▁b", "▁", "'' 's", "\x00 a", "a    b   ", " x  ", "w " * 30_000, "z" * 5000,
         "The quick brown fox jumps over unbelievably lazy dogs.", "The quick brown fox", "The quick brown fox"]


def spans(parts):
    ends = np.cumsum([len(p) for p in parts]).tolist()
    return list(zip([0, *ends], ends))


def by_brute_force(texts):
    tokenizer, pieces = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    tokenizer.encode_special_tokens = True
    letters, found, counts = byte_alphabet(), [], collections.Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = tokenizer.encode(whole.decode(), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        a_parts = [bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in a]
        b_parts = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, pieces.id_to_piece(i)) for i in b)]
        if not text or b"".join(a_parts) != whole or b"".join(b_parts) != whole:
            found.append(None)
            continue
        a_spans, b_spans, links, j = spans(a_parts), spans(b_parts), [], 0
        for i, (start, end) in enumerate(a_spans):
            while b_spans[j][1] <= start:
                j += 1
            links += [(a[i], b[k]) for k in itertools.takewhile(lambda k: b_spans[k][0] < end, range(j, len(b)))]
        ends = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        groups = [([], []) for _ in ends]
        for side, ids, places in ((0, a, a_spans), (1, b, b_spans)):
            for i, (_, end) in zip(ids, places):
                groups[bisect.bisect_left(ends, end)][side].append(str(i))
        spelled = ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups)
        found.append((len(a), len(b), len(ends), links, hashlib.sha256(spelled.encode()).hexdigest()))
        counts.update(set(links))
    peak = collections.Counter()
    for (a, _), n in counts.items():
        peak[a] = max(peak[a], n)
    return [(0,) * 6 + ("",) if f is None else
            (*f[:3], len(f[3]), sum(counts[x] == peak[x[0]] for x in f[3]), sum(counts[x] for x in f[3]), f[4]) for f in found]


@pytest.mark.parametrize("block", [1 << 24, 100])
def test_counts_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(alignment, "TEXT_BYTES", block)
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, key int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.count_alignments(df, A, B).collect()}
    assert [got[i] for i in range(len(TEXTS))] == by_brute_force(TEXTS)


def test_keys_of_any_kind_and_no_rows(spark):
    df = spark.createDataFrame([("x", "a b"), (None, "a b"), ("x", None)], "doc_id string, text string")
    got = alignment.count_alignments(df, A, B)
    assert sorted((r.doc_id or "", r.n_a, r.count_sum) for r in got.collect()) == [("", 2, 4), ("x", 0, 0), ("x", 2, 4)]
    assert alignment.count_alignments(df.limit(0), A, B).count() == 0


def test_row_products_equal_dense_ones():
    r = np.random.default_rng(2)
    a, b = r.random((7, 9)) < 0.3, r.random((9, 5)) < 0.3
    rows = [alignment.Rows(np.append(0, np.cumsum(m.sum(axis=1))), np.nonzero(m)[1], m.shape[1]) for m in (a, b)]
    assert np.array_equal(alignment.row_products(*rows), np.nonzero(a.astype(int) @ b.astype(int)))
    assert np.array_equal(alignment.row_products(rows[0], rows[0].turned()), np.nonzero(a.astype(int) @ a.T.astype(int)))


def test_shared_groups_join_what_no_common_end_parts():
    words = alignment.Alignment(alignment.load_aligner(A, B), [" unbelievably", "\nx", " dogs."])
    a, b = words.shared()
    groups = {(i, j) for i in range(len(words.a)) for j in range(len(words.b)) if words.a_groups[i] == words.b_groups[j]}
    assert set(zip(a.tolist(), b.tolist())) == groups >= set(zip(words.a_links.tolist(), words.b_links.tolist()))
