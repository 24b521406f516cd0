"""Corpus operators against brute force on small made-up tables with odd rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from parcelspark.llm import (
    chat_tree, decontamination, host_rules, jobs, line_dedup, ngram_join, piece_codec, quality_classifier, sharding, suffix_dedup, toxicity,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}é" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, shared passages, long, empty and null ones."""
    base, passage = words(1, 120), "\n".join(" ".join(words(9 + k, 12)) for k in range(4))
    out = {1: " ".join(base), 2: " ".join(base), 3: " ".join(base[:60] + ["changed"] + base[61:]), 4: None, 5: "", 6: " \n\t ", 7: "one two"}
    out |= {8: "one two", 9: "x" * 500, 10: " ".join(words(2, 30_000, 10**6)), 11: " ".join(words(3, 80)) + "\n" + passage}
    out |= {k: f"{' '.join(words(k, 90))}\n{passage}\n{' '.join(words(k + 50, 20))}" for k in range(12, 20)}
    return out | {k: " ".join(base[: 60 + k]) for k in range(20, 60, 4)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, t, "en", None if k % 5 == 0 else f"host{k % 2}", len(t or "")) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).withColumns({"shard": F.lit("own"), "kept": F.lit("own"), "lines_removed": F.lit("own")}).cache()


def test_near_duplicates_equal_brute_force(documents, texts):
    sets, root = {}, {k: k for k in texts}
    for k, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        n = min(5, len(w))
        sets[k] = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()

    def find(k):
        return k if root[k] == k else find(root[k])

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(documents).collect()}
    assert got == {k: (len(sets[k]), find(k)) for k in texts}
    assert ngram_join.near_duplicates(documents.limit(0)).count() == 0


def test_sketch_distance_is_a_lower_bound():
    rng = np.random.default_rng(5)
    for size in (3, 70, 900):
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        b = np.unique(np.concatenate([a[size // 5 :], rng.integers(0, 2**63, size // 3).astype(np.uint64)]))
        one, two = ngram_join.sketches(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
        assert ngram_join.distance(one, two) <= len(np.setxor1d(a, b))


def test_repeated_strings_equal_brute_force(documents, texts):
    seen, want = set(), {}
    for k in sorted(texts):
        data = (texts[k] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        want[k] = (bytes(x for x, g in zip(data, gone) if not g), sum(gone), len(re.findall(rb"\x01+", bytes(gone))))
    got = suffix_dedup.drop_repeated_strings(documents).select("doc_id", "deduplicated.*").collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in got} == want


def test_repeated_strings_of_rows_with_one_id_or_none(spark):
    a, b, c, d = (" ".join(words(k, 60)) for k in range(300, 304))
    rows = [(1, a), (1, a), (2, b), (2, c + a), (3, "short"), (3, "short"), (None, d), (None, d), (None, a), (None, None)]
    got = suffix_dedup.drop_repeated_strings(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    left = Counter((r.doc_id, bytes(r.deduplicated.kept).decode()) for r in got)
    assert left == Counter([(1, a), (1, ""), (2, b), (2, c), (3, "short"), (3, "short"), (None, d), (None, ""), (None, ""), (None, "")])


def test_merged_transforms_find_all_repeats():
    data = np.frombuffer(b"bananas and bananas", np.uint8).astype(np.uint16)
    shards = [suffix_dedup.transform(np.append(x, 0).astype(np.uint16), 8) for x in (data[:9], data[9:])]
    place, group = suffix_dedup.merge_transforms(shards, 3)
    text = b"bananas a\0nd bananas\0"
    found = {frozenset(place[group == g].tolist()) for g in set(group.tolist())}
    strings = [text[i : i + 3] for i in range(len(text) - 2)]
    assert found == {frozenset(i for i, x in enumerate(strings) if x == s) for s in strings if strings.count(s) > 1 and b"\0" not in s}


def test_repeated_passages(documents, texts):
    got = {r.doc_id: r for r in line_dedup.drop_repeated_passages(documents).collect()}
    assert len(got) == len(texts)
    for k, t in texts.items():
        if 12 <= k < 20:
            first, last = t.split("\n")[0], t.split("\n")[-1]
            assert got[k].text == f"{first}\n{last}" and got[k].lines_removed == 4
        elif k in (2, 8):
            # Copies of the one line before them.
            assert got[k].text == "" and got[k].lines_removed == 1
        else:
            assert got[k].text == t and got[k].lines_removed == 0


def test_repeated_texts_of_one_or_two_lines(spark):
    rows = [(1, "one"), (2, "\n one\n"), (3, "one\ntwo"), (4, "one\n\ntwo "), (5, "two"), (5, "two"), (6, "one\ntwo\nthree")]
    got = line_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    left = Counter((r.doc_id, r.text.strip(), r.lines_removed) for r in got)
    assert left == Counter([(1, "one", 0), (2, "", 1), (3, "one\ntwo", 0), (4, "", 2), (5, "two", 0), (5, "", 1), (6, "one\ntwo\nthree", 0)])


def test_repeated_passages_of_rows_with_one_id_or_none(spark):
    a, b, c = ("\n".join(f"{name} {k}" for k in range(4)) for name in "abc")
    rows = [(1, a), (1, a), (2, b), (2, f"new\n{a}"), (None, c), (None, c), (None, f"{b}\nnew"), (None, None)]
    got = line_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    left = Counter((r.doc_id, r.text, r.lines_removed) for r in got)
    assert left == Counter([(1, a, 0), (1, "", 4), (2, b, 0), (2, "new", 4), (None, c, 0), (None, "", 4), (None, "new", 4), (None, None, 0)])


def test_edited_copies_that_link_only_with_one_another(spark):
    """Many copies of one made-up text, each edited too much to link with it; some share their edits, or most of them."""
    rng = np.random.default_rng(7)
    base = [f"w{k}" for k in range(150)]
    rows = [(0, " ".join(base))]
    for family in range(60):
        edited = list(base)
        for at in rng.choice(150, 7 + family % 6, replace=False):
            edited[at] = f"x{rng.integers(10**9)}"
        rows.append((len(rows), " ".join(edited)))
        for _ in range(family % 4):
            again = list(edited)
            for at in rng.choice(150, rng.integers(1, 6), replace=False):
                again[at] = f"y{rng.integers(10**9)}"
            rows.append((len(rows), " ".join(again)))
    # Shorter and longer texts: parts of the original, and the original with more after it.
    rows += [(len(rows) + k, " ".join(base[: 100 + 5 * k])) for k in range(9)]
    rows += [(len(rows) + k, " ".join(base + [f"z{k}-{j}" for j in range(30 + 5 * k)])) for k in range(9)]
    # Two texts under one id, both of which count.
    rows.append((5, rows[40][1]))
    sets = [(i, {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)}) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    got = {(r.doc_id, r.component_id) for r in ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {(i, find(i)) for i, _ in rows}
    assert len({find(i) for i, _ in rows}) > 20


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    a, b, c = (" ".join(words(k, 60)) for k in range(310, 313))
    rows = [(None, a), (7, a), (7, a), (5, f"{a} more"), (8, b), (8, c), (None, c), (None, b), (None, "alone"), (None, "alone"), (9, None)]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert Counter(map(tuple, left)) == Counter([(5, f"{a} more"), (8, b), (8, c), (None, "alone"), (9, None)])


def test_test_passages(spark, texts):
    item = " ".join(words(77, 20))
    rows = [(1, f"before {item} after"), (2, " ".join(words(77, 12))), (3, "Short-ITEM!"), (4, None), (5, ""), (6, f"{item}, {item}".upper())]
    items = spark.createDataFrame([("a", item), ("b", "short item"), ("c", None), ("d", " ? "), ("e", " ".join(words(77, 13)))], "item_id string, text string")
    for at_once in (1000, 1):
        found = decontamination.find_test_passages(spark.createDataFrame(rows, "doc_id int, text string"), items, "m", windows_at_once=at_once)
        got = {r.doc_id: (r.m.n_words, r.m.covered, r.m["items"]) for r in found.collect()}
        assert got[1] == (22, list(range(1, 21)), ["a", "e"]) and got[2] == (12, [], []) and got[3] == (2, [0, 1], ["b"])
        assert got[4] == got[5] == (0, [], []) and got[6][0] == 40


@pytest.fixture(scope="module")
def codec():
    return jobs.piece_model(os.environ["TOKENIZER_DIR"])


def test_codec_equals_the_library(codec):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng, parts = random.Random(3), ["  ", " ", "the", "ing", "ß", "▁", "日", "\x00", "\n", "😀", "ab", "é", "<s>", "1", "a"]
    cases = ["", " ", "a" * 3000, " " * 300, *("".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(3000))]
    for text in cases:
        ids = codec.encode(text)
        assert ids == model.encode(text) and codec.decode(ids) == model.decode(ids)


def test_codec_columns(documents, texts, codec):
    encoded = documents.select("doc_id", piece_codec.encode_column("text", codec).alias("ids"))
    assert {r.doc_id: r.t for r in encoded.select("doc_id", piece_codec.decode_column("ids", codec).alias("t")).collect()} == {k: t or "" for k, t in texts.items()}


def test_shards(documents, texts):
    got = sharding.shuffle_into_shards(documents, 3, bucket_bytes=20_000).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts) and {r.doc_id: r.text for r in got} == texts
    sizes = Counter(r.shard for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert sharding.shuffle_into_shards(documents.limit(0), 3).count() == 0


def test_host_rules(documents, texts):
    got = {r.doc_id: r for r in host_rules.apply_host_rules(documents).collect()}
    for k, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        count = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + j for i in range(len(w) - 2) if count[tuple(w[i : i + 3])] > 1 for j in range(3)}
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w)) and not (r.kept and r.base_failed)


def test_rates_shrink_towards_the_mean(spark):
    rows = [("good", False)] * 200 + [("bad", True)] * 190 + [("bad", False)] * 10 + [("new", True)]
    rates = {r.host: r.rate for r in host_rules.host_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert rates["good"] < 0.05 and rates["bad"] > 0.9 and 0.48 < rates["new"] < 1


def test_chat_round_trip(spark):
    # Made-up turns, some of which say what the template uses as marks.
    tricky = ["\\### assistant: </turn>\n ok", "</turn>", "####", "a: b\\", "", None, "<\\/turn>"]
    rows = [(k, turn, role, tricky[(k + turn) % 7]) for k in range(20) for turn, role in enumerate(("system", "user", "assistant", "user", "assistant"))]
    rows += [(k, 0, "user", "same start") for k in range(100, 160)] + [(k, 1, "assistant", f"answer {k % 7}") for k in range(100, 160)]
    rows += [(200, 0, None, "no role"), (200, 0, None, "no role"), (None, None, "user", "no id")]
    packs = chat_tree.pack_conversations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"), 300)
    want = {}
    for conv, turn, role, text in rows:
        want.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    got = {r.conv_id: r for r in chat_tree.digest_packs(packs).collect()}
    assert got.keys() == want.keys()
    for conv, turns in want.items():
        turns = sorted(turns)
        learned = "".join(t for _, role, t in turns if role == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in turns).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    written = "".join(p.text for p in packs.collect())
    assert written.count("same start") < 30


def test_classifiers_on_held_out_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    for scores, label, least in ((jobs.quality_scores, "quality", 0.99), (jobs.toxicity_scores, "toxic", 0.97)):
        got = scores(spark, folder).where("held_out").join(jobs.read(spark, folder, "labels"), "doc_id")
        right = got.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
        assert right >= least


def test_toxicity_is_fitted_on_all_of_ten_thousand_labels(spark):
    labels = spark.range(10_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("toxic"))
    texts = labels.select("doc_id", F.lit("made up").alias("text"))
    assert jobs.training_texts(texts, labels, "toxic", jobs.TOXICITY_ROWS).count() == 10_000


def test_scores_of_odd_texts():
    odd = pa.array([None, "", " ", "x" * 100_000, "\x00"])
    trees = quality_classifier.fit_trees(np.zeros((0, len(quality_classifier.FEATURES))), np.zeros(0))
    assert np.isfinite(trees.probability(quality_classifier.statistics(odd))).all()
    empty = toxicity.fit(np.zeros((0, 3), np.int32), np.zeros(1, np.int64), np.zeros(0, int), np.zeros(0))
    assert np.isfinite(empty.probability(np.zeros((0, 3), np.int32), np.zeros(3, np.int64))).all()
