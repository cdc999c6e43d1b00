"""Whitening, token alignment and repeated strings against brute force, on rows made up for the tests."""

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from parcelyard.llm import alignment, whitening, window_sort

VECTORS = "vec_id bigint, embedding array<float>, n int, x string"
ODD = ["a\n  b", " a  ", "  ", "x\t y \n", "▁a b", "a ▁", "don't 's", "<|endoftext|> x", "<s> </s>", "\x00 a", "é́ ﬁ ① ", "日本語 テキスト  。", "😀😀 😀",
       "a\r\n b", " ", "\n", "a 　 b", "x" * 3000, "a  \n  b  ", "0 0  00 000", "", None]


def test_whitening_equals_the_eigenvectors_of_the_distinct_vectors(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((400, 24)).astype(np.float32) * np.linspace(2, 1, 24, dtype=np.float32)
    rows = [(k, v.tolist(), 1, "") for k, v in enumerate(x)] + [(1000, x[0].tolist(), 1, "")] * 300
    rows += [(2000, None, 1, ""), (2001, [1.0], 1, ""), (2002, [None] + [0.0] * 23, 1, ""), (2003, [float("nan")] * 24, 1, ""), (2004, [float("inf")] * 24, 1, "")]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS)).toPandas()
    assert len(got) == 700 * 4
    grid = np.floor(256 * x.astype(float)).astype(int)
    n, centred = 400, grid - grid.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    for k in range(1, 5):
        part = got[(got.component == k) & (got.vec_id < 400)].sort_values("vec_id")
        want = centred @ vectors[:, -k] / np.sqrt(values[-k])
        assert min(abs(part.whitened - want).max(), abs(part.whitened + want).max()) < 1e-9
        assert np.allclose(part.explained, values[-k] / values.sum(), rtol=1e-9)
        assert (part.deviation == ((n * grid - grid.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert got.identity_error.max() < 1e-9 and set(got.n) == {400}


@pytest.mark.parametrize("rows, components", [([], 0), ([(1, [1.0, 2.0], 1, "")] * 3, 0), ([(1, [1.0, 2.0], 1, ""), (None, [2.0, 4.0], 1, "")], 1)])
def test_whitening_without_variance(spark, rows, components):
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS)).collect()
    assert len(got) == components * len(rows)
    assert all(abs(abs(r.whitened) - 1) < 1e-9 for r in got)


def test_alignment_equals_the_libraries(spark):
    folder = os.environ["TOKENIZER_DIR"]
    a_file, b_file = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    rnd = random.Random(2)
    rows = list(enumerate(ODD + ["".join(rnd.choice(["word", " ", "  ", "\n", "é", "9", "the ", "'s"]) for _ in range(30)) for _ in range(60)]))
    rows += [(500, ODD[0]), (500, ODD[0]), (None, "a b")]
    a, b = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    signs = alignment._byte_signs()
    held, known = Counter(), {}
    for _, text in rows:
        if not text:
            continue
        x, y = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        left = [bytes(signs[ord(c)] for c in a.id_to_token(k)) for k in x]
        right = [bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode() for k in y]
        if not b"".join(left) == b"".join(right) == (" " + text).encode():
            continue
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in (left, right)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [([], []) for _ in cuts]
        for side, ids in enumerate((x, y)):
            for k, end in zip(ids, ends[side]):
                groups[bisect_left(cuts, end)][side].append(k)
        links = [(s, t) for g, h in groups for s in g for t in h]
        held.update(set(links))
        known[text] = (len(x), len(y), links, ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups))
    top = defaultdict(int)
    for (s, _), n in held.items():
        top[s] = max(top[s], n)
    want = Counter()
    for doc_id, text in rows:
        n_a, n_b, links, groups = known.get(text, (0, 0, [], ""))
        want[doc_id, n_a, n_b, groups.count("|") if links else 0, len(links), sum(held[k] == top[k[0]] for k in links), sum(held[k] for k in links), groups] += 1
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, key int")
    aligned = alignment.Alignment(docs, a_file, b_file, whole_groups=True)
    assert Counter(map(tuple, aligned.documents().collect())) == want
    assert {(r.a, r.b): r.documents for r in aligned.pairs().collect()} == held
    assert alignment.Alignment(docs.limit(0), a_file, b_file).documents().collect() == []


@pytest.mark.parametrize("hot_cells", [window_sort.HOT_CELLS, 5])
def test_repeated_strings_equal_brute_force(spark, hot_cells, monkeypatch):
    monkeypatch.setattr(window_sort.repeated_parts, "__defaults__", (50, hot_cells))
    rnd = random.Random(3)
    pieces = ["".join(rnd.choice("ab é") for _ in range(rnd.randint(40, 300))) for _ in range(20)]
    rows = [(k, "".join(rnd.choice(pieces)[rnd.randint(0, 100):][:rnd.randint(10, 250)] for _ in range(rnd.randint(0, 4)))) for k in range(120)]
    rows += [(200 + k, "x" * n) for k, n in enumerate((49, 50, 51, 900, 700))] + [(None, "x" * 100), (300, None), (301, "")] + [(201, "y" + "x" * 70)] * 2
    least = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - 49 if doc_id is not None else 0):
            least[data[k:k + 50]] = min(doc_id, least.get(data[k:k + 50], doc_id))
    want = Counter()
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49 if doc_id is not None else 0):
            if least[data[k:k + 50]] < doc_id:
                gone[k:k + 50] = b"\1" * 50
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        want[doc_id, len(data), spans, hashlib.sha256(bytes(c for c, g in zip(data, gone) if not g)).hexdigest()] += 1
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, parts int")
    got = window_sort.without_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, len(r.removed), hashlib.sha256(r.kept).hexdigest()) for r in got) == want
    assert window_sort.without_repeats(docs.limit(0)).collect() == []
