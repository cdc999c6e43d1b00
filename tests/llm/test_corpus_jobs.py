"""Corpus operators against brute force on small rows made up for the tests."""

import glob
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from parcelyard.llm import byte_bpe, exact_dedup, golomb, hilbert, line_crf, mixing, ngram_join, passage_dedup, quality_rules
from parcelyard.llm.components import connected_components
from parcelyard.llm.tables import REMOVE_SHUFFLES, removed_afterwards, saved
from parcelyard.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "Same text", "same TEXT", "é É", "a b c d a b c d", "one\n\none\ntwo # |", "word " * 3000, "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, null ids and sources, and an extra column named like an internal one."""
    rows = [(k, t, "en" if k % 2 else None, f"s{k % 3}" if k % 4 else None, len(t or ""), "x") for k, t in enumerate(TEXTS * 3)]
    rows += [rows[7], (None, "alone", "en", "s1", 5, "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, slot string")


def test_golomb_round_trip():
    rng = np.random.default_rng(1)
    for values in ([], [0], [5, 6, 7], rng.integers(0, 1 << 63, 1000, dtype=np.uint64)):
        values = np.unique(np.array(values, dtype=np.uint64))
        assert (golomb.decode(len(values), *golomb.encode(values)) == values).all()


def test_exact_copies(docs):
    groups = defaultdict(list)
    rows = docs.select("doc_id", "text").collect()
    for r in rows:
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")].append(r.doc_id)
    want = Counter((i, max((x for x in g if x is not None), default=None), len(g)) for g in groups.values() for i in g)
    got = exact_dedup.find_copies(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert exact_dedup.drop_copies(docs).columns == docs.columns


def test_copies_are_dropped_row_by_row(spark):
    rows = [(1, "a"), (None, "A"), (None, "b"), (2, "c"), (3, "c"), (2, "d"), (4, "e"), (4, "e"), (None, "f"), (None, "f"), (5, None)]
    kept = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, "a"), (None, "b"), (3, "c"), (2, "d"), (4, "e"), (None, "f"), (5, None)])


def test_curve_visits_neighbours_and_shards_are_even(spark, docs):
    from pyspark.sql import functions as F
    cells = spark.range(64).select(*[F.shiftright("id", 2 * k).bitwiseAND(3).alias(f"c{k}") for k in range(3)])
    path = cells.select("*", hilbert.hilbert_index([F.col("c0"), F.col("c1"), F.col("c2")], 2).alias("h")).orderBy("h").collect()
    assert [r.h for r in path] == list(range(64))
    assert all(sum(abs(a[k] - b[k]) for k in range(3)) == 1 for a, b in zip(path, path[1:]))
    slots = defaultdict(list)
    for r in hilbert.assign_shards(docs, 5).collect():
        slots[r.shard].append(r.slot)
        assert r.size >= 1 and r.text_crc32 >= 0
    assert sorted(map(len, slots.values())) == [6, 6, 6, 7, 7]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_quality_counts(docs):
    for r, text in zip(quality_rules.apply_rules(docs.where("doc_id < 10").dropDuplicates(["doc_id"])).orderBy("doc_id").collect(), TEXTS):
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        counts = Counter(windows)
        again = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert not r.kept or not r.base_failed


def test_mix_meets_targets_and_repeats_nothing_thrice(spark):
    rows = [(k, "w " * (50 + k % 90), f"s{k % 4}") for k in range(400)]
    corpus = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    taken = mixing.Mixture(corpus).taken().collect()
    assert all(r.taken <= 2 * r.size for r in taken)
    by_source = defaultdict(lambda: [0, 0.0])
    for r in taken:
        by_source[r.source][0] += r.taken
        by_source[r.source][1] = r.target
    assert all(abs(n - t) <= 128 for n, t in by_source.values())
    assert sum(t for _, t in by_source.values()) == pytest.approx(1.5 * sum(r.size for r in taken))


def test_mixed_corpus_keeps_rows_with_null_and_repeated_ids(spark):
    rows = [(None if k % 2 else k % 8, f"t{k} " * (50 + k % 90), f"s{k % 4}") for k in range(400)]
    mix = mixing.Mixture(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    mixed = mix.documents().collect()
    assert sum(len(r.text.split()) for r in mixed) == sum(r.taken for r in mix.taken().collect())
    assert {(r.doc_id, r.text.split()[0], r.source) for r in mixed} <= {(i, t.split()[0], s) for i, t, s in rows}


def test_similar_texts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 20)
    random.seed(4)
    base = [f"w{random.randrange(500)}" for _ in range(120)]
    texts = {900: None, 901: "", 902: "a b", 903: "A  b", 904: "a b c"}
    for k in range(80):
        words = list(base)
        for _ in range(random.randrange(7)):
            words[random.randrange(120)] = f"x{random.randrange(10**6)}"
        texts[k] = " ".join(words)
    sets = {}
    for k, t in texts.items():
        w = WORD.findall((t or "").lower())
        sets[k] = {tuple(w[j:j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    root = {k: k for k in texts}
    for _ in range(len(texts)):  # smallest id spreads along links until nothing changes
        changed = False
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]) and root[b] < root[a]:
                    root[a], changed = root[b], True
        if not changed:
            break
    got = ngram_join.similar_texts(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(sets[k]), root[k]) for k in texts}


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "u bigint, v bigint")
    assert {r.component for r in connected_components(edges).collect()} == {0, 100}


def test_components_match_brute_force(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(k, 400) for k in range(401, 450)] + [(500, 500)]
    least = {k: k for edge in edges for k in edge}
    for _ in least:
        for u, v in edges:
            least[u] = least[v] = min(least[u], least[v])
    got = connected_components(spark.createDataFrame(edges * 2, "u bigint, v bigint")).collect()
    assert sorted(map(tuple, got)) == sorted(least.items())


def test_similarity_join_leaves_only_what_its_result_reads(spark):
    folder = f"{checkpoint_root(spark).removeprefix('file:')}/parcelyard/llm/*/*"
    before = set(glob.glob(folder))
    rows = [(k, f"one two three four five six seven {k // 2}") for k in range(40)]
    got = ngram_join.similar_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), 4, 85)
    assert {os.path.basename(path) for path in set(glob.glob(folder)) - before} == {"texts", "classes", "components"}
    assert sorted((r.doc_id, r.component_id) for r in got.collect()) == [(k, k - k % 2) for k in range(40)]


def test_repeated_passages_leave_only_what_their_result_reads(spark):
    folder = f"{checkpoint_root(spark).removeprefix('file:')}/parcelyard/llm/*/*"
    before = set(glob.glob(folder))
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text), (2, "before " + text), (3, text + " after")]
    got = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {os.path.basename(path) for path in set(glob.glob(folder)) - before} == {"found"}
    assert sorted((r.doc_id, r.repeated_words, r.removed_words) for r in got.collect()) == [(1, 60, 0), (2, 61, 61), (3, 61, 61)]


def test_saved_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return {path for folder in disk.localDirsString() for path in glob.glob(f"{folder}/*/shuffle_*")}

    before, setting = shuffle_files(), spark.conf.get(REMOVE_SHUFFLES, None)
    with removed_afterwards(spark):
        table = saved(spark.range(1000).selectExpr("id % 10 as k").groupBy("k").count(), "counts")
        assert sorted(map(tuple, table.collect())) == [(k, 100) for k in range(10)]
    until = time.monotonic() + 5  # Spark removes them in the background
    while shuffle_files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert spark.conf.get(REMOVE_SHUFFLES, None) == setting


def test_merges_by_rank():
    ranks = {bytes([k]): k for k in range(256)} | {b"ab": 256, b"bc": 257, b"abc": 258, b"aa": 259}
    assert byte_bpe.merge_word(b"xabcb", ranks) == [120, 258, 98]
    assert byte_bpe.merge_word(b"a" * 101, ranks) == [259] * 50 + [97]
    random.seed(7)
    words = [bytes(random.choices(b"abcx", k=random.randrange(1, 70))) for _ in range(500)]
    assert byte_bpe.WordMerger(ranks)(words) == [byte_bpe.merge_word(w, ranks) for w in words]
    assert byte_bpe.WordMerger(ranks)([]) == []


def test_repeated_passages_are_found(spark):
    random.seed(5)

    def words(n):
        return " ".join(f"w{random.randrange(10**7)}" for _ in range(n))

    passage = words(60)
    rows = [(k, words(80)) for k in range(20)] + [(50, words(30) + " " + passage), (51, passage + " " + words(25)), (60, None), (61, "")]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id for r in found} == {50, 51}
    assert {r.doc_id: r.removed_words > 0 for r in found} == {50: False, 51: True}
    twice = spark.createDataFrame([(1, passage + " " + words(30) + " " + passage), (2, " ")], "doc_id bigint, text string")
    found = passage_dedup.repeated_passages(twice).collect()
    assert [r.doc_id for r in found] == [1] and 2 * found[0].removed_words == found[0].repeated_words
    assert passage_dedup.repeated_passages(twice.where("doc_id = 2")).count() == 0


def test_passages_are_found_from_first_word_to_last(spark):
    """Passages inside longer lines, whole and with a changed word, and short ones that are lines."""
    random.seed(8)

    def words(n):
        return [f"w{random.randrange(10**7)}" for _ in range(n)]

    rows, want = [], {}
    for k in range(0, 400, 2):
        passage, before = words(51 + k % 10), 9 + k % 7
        changed = passage[:25] + (["changed"] if k % 4 else passage[25:26]) + passage[26:]
        rows += [(k, " ".join(words(before) + passage + words(12))), (k + 1, " ".join(words(3) + changed + words(20)))]
        same = [j for j, (a, b) in enumerate(zip(passage, changed)) if a == b]
        want[k], want[k + 1] = {before + j for j in same}, {3 + j for j in same}
    line = " ".join(words(9))
    rows += [(900, " ".join(words(30)) + "\n" + line), (901, line + "\n" + " ".join(words(30)))]
    want |= {900: set(range(30, 39)), 901: set(range(9))}
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: {j for p in r.passages for j in range(p.first, p.first + p.words)} for r in found} == want
    assert all(r.repeated_words == len(want[r.doc_id]) and r.removed_words == r.doc_id % 2 * r.repeated_words for r in found)


def test_copies_of_short_texts_do_not_depend_on_their_neighbours(spark):
    random.seed(10)
    texts = [" ".join(f"w{random.randrange(10**7)}" for _ in range(9)) for _ in range(40)]
    rows = list(enumerate(texts + random.sample(texts, 40)))
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)).collect()
    assert {(r.doc_id, r.repeated_words) for r in found} == {(k, 9) for k in range(80)}


def test_near_copies_with_a_frequent_phrase_are_all_found(spark):
    random.seed(9)

    def words(n):
        return [f"w{random.randrange(10**7)}" for _ in range(n)]

    phrase, rows = words(20), []
    for k in range(0, 300, 2):
        line = phrase + words(29)  # one changed word in the middle leaves 40 of 50 shingles in common
        rows += [(k, " ".join(line)), (k + 1, " ".join(line[:24] + words(1) + line[25:]))]
    rows += [(k, " ".join(phrase + words(29))) for k in range(1000, 1100)]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.repeated_words, r.removed_words) for r in found} == {(k, 49, k % 2 * 49) for k in range(300)}


def test_quality_of_held_out_texts(spark):
    random.seed(6)

    def text(good):
        line = lambda: " ".join(random.choice(["of", "river", "stone", "walks", "the"]) for _ in range(12))
        return "\n".join(line() + "." if good else line().upper().replace(" ", "!! ### ") for _ in range(5))

    rows = [(k, text(k % 3 > 0), int(k % 3 > 0)) for k in range(200)]
    corpus = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    scored = line_crf.score(corpus, line_crf.train(corpus.drop("quality"), corpus.drop("text"))).where("held_out").collect()
    assert scored and all(r.predicted == int(r.doc_id % 3 > 0) and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in scored)


def test_all_documents_stay_without_labels_of_both_kinds(spark, scratch):
    corpus = spark.createDataFrame([(k, f"some words {k}") for k in range(20)], "doc_id bigint, text string")
    corpus.selectExpr("doc_id", "1 as quality").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.good_quality(spark, corpus, scratch).count() == 20


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact_dedup.find_copies(none).count() == 0
    assert ngram_join.similar_texts(none).count() == 0
    assert mixing.Mixture(none).taken().count() == 0
    assert hilbert.assign_shards(none).count() == 0
    assert passage_dedup.repeated_passages(none).count() == 0


def test_small_sources_come_near_their_targets(spark):
    docs = spark.createDataFrame([(k, source, "word " * words) for k, (source, words) in enumerate([("a", 9), ("a", 11), ("b", 30), ("b", 3), ("c", 900), ("d", 1)])],
                                 "doc_id bigint, source string, text string")
    mixture = mixing.Mixture(docs)
    rows = mixture.taken().collect()
    for source in "abcd":
        some = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in some) - some[0].target) <= max(1, some[0].target / 64)
        assert all(r.taken <= 2 * r.size for r in some)
    assert sum(len(r.text.split()) for r in mixture.documents().collect()) == sum(r.taken for r in rows)


def test_lines_that_occur_once_are_never_joined(spark):
    """Copies, a near copy and single lines; only the first three are joined, once each."""
    rows = [(1, 0, 0, 9, 11), (2, 1, 0, 9, 11), (3, 2, 5, 9, 12), (4, 3, 0, 9, 13), (5, 4, 0, 9, 14)]
    lines = spark.createDataFrame(rows, "doc_id bigint, row bigint, first int, words int, node bigint")
    groups = spark.createDataFrame([(12, 11)], "node bigint, component bigint")
    found = passage_dedup._repeated_lines(lines, groups)
    assert sorted((r.doc_id, r.first, r.component, r.kept) for r in found.collect()) == [(1, 0, 11, True), (2, 0, 11, False), (3, 5, 11, False)]
    assert "LeftOuter" not in found._jdf.queryExecution().optimizedPlan().toString()
