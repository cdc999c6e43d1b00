"""The pipeline row by row, and token jobs against their libraries.  All texts are made up for the tests."""

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from parcelyard.llm import byte_bpe, ngram_join, pretokens, textarrays, token_counts, token_orc

ODD = ["ends in a space ", "ends in its sign▁", " ", "▁", "", None, "a  b", "\n x", "don't we'll", "<|endoftext|>a", "<s>b</s>", "日本 é 😀", "0 00\t1", "q" * 2000]
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_piece_counts_equal_the_library(spark):
    file = os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id bigint, text string").coalesce(1)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, file).collect()}
    assert got == {k: (len((t or "").encode()), len(model.encode(t or ""))) for k, t in enumerate(ODD)}


def test_token_files_equal_the_library(spark, scratch):
    file = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    docs = spark.createDataFrame(list(enumerate(ODD))[::-1], "doc_id bigint, text string")
    token_orc.write_token_ids(docs, f"{scratch}/ids", file, end_id=2)
    ids = [[*Tokenizer.from_file(file).encode(t or "", add_special_tokens=False).ids, 2] for t in ODD]
    starts = np.cumsum([0] + [len(x) for x in ids]).tolist()
    want = {(k, starts[k], len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for k, x in enumerate(ids)}
    assert set(map(tuple, token_orc.read_positions(spark, f"{scratch}/ids").collect())) == want


def _text(rnd, good):
    words = ["river", "stone", "walks", "the", "of", "under", "green", "hill", "seven", "boats", "wait", "near"]
    lines = [" ".join(rnd.choice(words) for _ in range(12)) for _ in range(5)]
    return "\n".join(x + "." if good else x.upper().replace(" ", "!! ### ") for x in lines)


@pytest.fixture()
def corpus(spark, scratch):
    """Good and bad texts that share one id or have none, copies and near copies."""
    rnd = random.Random(4)
    rows = [(k, _text(rnd, k % 3 > 0)) for k in range(200)]
    spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(200)], "doc_id bigint, quality int").write.parquet(f"{scratch}/labels.parquet")
    rows += [(1000, _text(rnd, k % 2)) for k in range(40)] + [(None, _text(rnd, k % 2)) for k in range(40)]
    long = "\n".join(" ".join("".join(rnd.choice("aeilnorst") for _ in range(5)) for _ in range(12)) + "." for _ in range(15))
    rows += [(None, long), (None, long), (1000, long + " more"), (1000, long)]
    spark.createDataFrame([(i, t, "en", f"s{len(t) % 3}", len(t)) for i, t in rows], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def test_workers_give_back_what_a_batch_took():
    def used():
        return int(re.search(r"Anonymous:\s+(\d+)", Path("/proc/self/smaps_rollup").read_text())[1]) / 1024

    arrays = [np.ones(12_000) for _ in range(2_000)]  # 183 MB below one that stays
    before, last = used(), arrays[-1]
    del arrays
    list(textarrays.slices(pa.array(["a text"])))
    assert before - used() > 150 and last.all()


def test_stages_judge_rows_and_not_ids(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    good = corpus_pipeline.good_quality(spark, docs, corpus)
    assert good.columns == docs.columns
    want = Counter((r.doc_id, r.text) for r in docs.collect() if "###" not in r.text)
    assert Counter((r.doc_id, r.text) for r in good.collect()) == want


def test_one_of_each_group_stays(spark):
    a, b = " ".join(map(str, range(60))), " ".join(map(str, range(100, 160)))
    rows = [(7, a), (7, a + " x"), (None, a), (None, b), (7, b), (7, "other"), (None, None), (None, "")]
    kept = ngram_join.keep_one(spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, component_id int"))
    assert kept.columns == ["doc_id", "text", "component_id"]
    texts = Counter((r.text or "")[:4] for r in kept.collect())
    assert texts == Counter({a[:4]: 1, b[:4]: 1, "othe": 1, "": 2})


def test_whole_pipeline(spark, corpus):
    out = corpus_pipeline.run(spark, corpus).collect()
    assert {r.doc_id for r in out} <= {k for k in range(200) if k % 3} | {1000, None}
    assert len(out) > 150 and all(r.n_tokens > 0 for r in out)


def test_byte_tokens_equal_the_library(spark):
    import base64
    import hashlib
    file = os.environ["TOKENIZER_DIR"] + "/byte_bpe_multi_50k.tiktoken"
    with open(file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("made", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id bigint, text string")
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in byte_bpe.encode_and_decode(docs, file).collect()}
    for k, text in enumerate(ODD):
        ids = library.encode_ordinary(text or "")
        assert got[k] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())


def test_character_classes_take_little_memory():
    tracemalloc.start()
    kinds = pretokens._classes.__wrapped__()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [kinds[ord(c)] for c in "é7 _"] == [pretokens.LETTER, pretokens.NUMBER, pretokens.BLANK, pretokens.OTHER]
    assert peak < 30_000_000
