"""Repeated passages, repaired conversations and resampling against brute-force versions, on rows made up for the tests."""

import hashlib
import itertools
import math
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rsvpcast.llm import jobs, privacy, repair, repeats, resampling
from rsvpcast.llm.common import saved

ODD = ["", " \n", None, "one", "one", "é ß 日本 😀", "x" * 3_000, "y" + "x" * 200, "ab" * 90, "12 34"]


def kept_bytes(docs):
    """Removed bytes, removed runs and kept bytes of each (doc_id, text)."""
    owner = {}
    for key, text in docs:
        for i in range(len(text) - 49):
            owner[text[i:i + 50]] = min(key, owner.get(text[i:i + 50], key))
    rows = []
    for key, text in docs:
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if owner[text[i:i + 50]] < key:
                gone[i:i + 50] = b"\1" * 50
        spans = len(re.findall(b"\1+", bytes(gone)))
        rows.append((key, sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(rows)


def passages(r):
    """Texts with copied, slightly changed and nested passages, and some without."""
    words = ["".join(r.choice("abcdeé") for _ in range(r.randint(2, 7))) for _ in range(300)]
    sentence = lambda n: " ".join(r.choice(words) for _ in range(n))
    shared = [sentence(r.randint(6, 40)) for _ in range(6)]
    texts = []
    for _ in range(80):
        parts = [sentence(r.randint(0, 30))]
        for _ in range(r.randint(0, 3)):
            passage = r.choice(shared)
            cut = r.randint(0, 20)
            parts += [passage[cut:len(passage) - r.randint(0, 20)], sentence(r.randint(0, 10))]
        texts.append(" ".join(parts))
    return texts + [texts[3], texts[3][:70] + "é" + texts[3][71:]]


@pytest.mark.parametrize("crowd", [repeats.CROWD, 3])
def test_repeated_passages_stay_in_the_first_document(spark, crowd):
    r = random.Random(11)
    texts = passages(r) + ODD
    ids = r.sample(range(-50, 1000), len(texts))
    docs = spark.createDataFrame([(i, t, "kept") for i, t in zip(ids, texts)], "doc_id long, text string, place string").repartition(5)
    found = repeats.without_repeats(docs, crowd=crowd)
    assert found.columns == ["doc_id", "text", "place", "repeats"] and found.filter("place <> 'kept'").isEmpty()
    rows = found.select("doc_id", "repeats.*").collect()
    want = kept_bytes([(i, (t or "").encode()) for i, t in zip(ids, texts)])
    assert sorted((*x[:3], bytes(x[3])) for x in rows) == want
    assert sum(w[1] for w in want) > 1000


def test_repeats_across_blocks_and_without_rows(spark, monkeypatch):
    long = "".join(random.Random(5).choice("abcdefgh ") for _ in range(repeats.BLOCK + 5_000))
    cut = repeats.BLOCK - 25
    docs = spark.createDataFrame([(1, long), (2, "? " + long[cut:cut + 60] + " ?"), (None, long[:100]), (2, long[:49])], "doc_id long, text string")
    rows = repeats.without_repeats(docs).select("doc_id", "repeats.n_removed").collect()
    assert sorted(rows, key=str) == sorted([(1, 0), (2, 60), (None, 100), (2, 0)], key=str)
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_the_largest_group_of_snippets_fits_a_worker():
    sizes = np.full(repeats.CROWD, repeats.MATCH + 15)
    data = np.random.default_rng(3).integers(97, 123, sizes.sum()).astype(np.uint8)
    tracemalloc.start()
    try:
        repeats.marked_windows(data, sizes, np.arange(len(sizes)))
        assert tracemalloc.get_traced_memory()[1] < 400 << 20
    finally:
        tracemalloc.stop()


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


def test_saved_rows_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = saved(spark.range(5_000).repartition(6, "id"), "numbers")
    until = time.monotonic() + 20
    while shuffle_files(spark) - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert rows.count() == 5_000


def brute_repair(initials, faults):
    """The cheapest (cost, audit), by trying every target up to a length."""
    best = None
    for head in ("", "s"):
        for pairs in range(len(initials) + 2):
            target = head + "ua" * pairs
            if target == "s":
                continue
            # table[j]: cheapest edits of the rows so far that give target[:j]
            table = [(0, "")] + [None] * len(target)
            for j in range(1, len(target) + 1):
                if target[j - 1] != "s" and table[j - 1]:
                    table[j] = (table[j - 1][0] + 2, table[j - 1][1] + "I")
            for initial, fault in zip(initials, faults):
                new = []
                for j in range(len(target) + 1):
                    options = [(table[j][0] + 3, table[j][1] + "D")] if table[j] else []
                    if j and table[j - 1] and fault not in ("blank", "duplicate"):
                        late = fault == "truncated"
                        if initial == target[j - 1]:
                            options.append((table[j - 1][0] + late, table[j - 1][1] + "K"))
                        if target[j - 1] != "s":
                            options.append((table[j - 1][0] + late + 2, table[j - 1][1] + "R"))
                    if j and new[j - 1] and target[j - 1] != "s":
                        options.append((new[j - 1][0] + 2, new[j - 1][1] + "I"))
                    new.append(min(options) if options else None)
                table = new
            if table[-1]:
                best = min(best, table[-1]) if best else table[-1]
    return best


def test_repairs_are_the_cheapest():
    kinds = [(i, f) for i in "suax" for f in (None, "truncated", "blank")]
    for n in range(4):
        for rows in itertools.product(kinds, repeat=n):
            initials, faults = [k[0] for k in rows], [k[1] for k in rows]
            assert repair.cheapest_edits(initials, faults) == brute_repair(initials, faults), rows
    r = random.Random(3)
    for _ in range(200):
        rows = [(r.choice("suaaux"), r.choice([None, None, "truncated", "duplicate"])) for _ in range(r.randint(5, 14))]
        assert repair.cheapest_edits(*map(list, zip(*rows))) == brute_repair(*map(list, zip(*rows))), rows
    cost, audit = repair.cheapest_edits(["u", "a", "a"] * 3_000, [None] * 9_000)
    assert cost == 6_000 and len(audit) >= 9_000


def test_conversations_are_repaired(spark):
    # Made-up turns: faults of each kind, null turns, roles and texts, equal rows.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Hello"),
            (2, 3, "assistant", "Yes!"), (2, None, "user", "Well?"), (3, None, None, None), (4, 0, "user", "\t\n"), (4, 1, "tool", "a.")]
    table = spark.createDataFrame([(*x, 7) for x in rows], "conv_id long, turn long, role string, text string, fault int")
    found = {x["conv_id"]: x for x in repair.repair_conversations(table).collect()}
    assert [(i, *found[i][1:8]) for i in sorted(found)] == [
        (1, 2, 0, 1, 1, 1, 4, "KKDK"), (2, 0, 0, 0, 0, 0, 0, "KK"), (3, 0, 1, 0, 0, 0, 3, "D"), (4, 0, 1, 0, 0, 1, 6, "DD")]
    assert [tuple(t) for t in found[1]["turns"]] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello")]
    assert repair.repair_conversations(table.limit(0)).count() == 0


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def runs_of(text, longest):
    words = words_of(text)
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_draws_the_best_scores(spark, longest):
    r = random.Random(8)
    words = ["Ärger", "été", "x1", "Row", "row", "日本", "a'b", "lo-fi", "\x00end", "Zoo"]
    texts = [" ".join(r.choice(words) for _ in range(r.randint(0, 60))) for _ in range(300)] + ODD
    target = [" ".join(r.choice(words[:4]) for _ in range(50)) for _ in range(5)] + [None]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, score long").repartition(4)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    bucket = lambda feature: zlib.crc32(feature.encode()) % 10_000
    s, t = (Counter(bucket(f) for x in table for f in runs_of(x, longest)) for table in (texts, target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    want = []
    for i, text in enumerate(texts):
        found = runs_of(text, longest)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((x for x in want if len(words_of(texts[x[0]])) >= 20), key=lambda x: (-x[3], x[0]))
    rank = {x[0]: n + 1 for n, x in enumerate(able[:len(able) * 10 // 100])}
    rows = resampling.resample(docs, goal, longest=longest)
    assert rows.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, rows.collect())) == [(*x, rank.get(x[0])) for x in want]


def test_ties_rank_by_id_and_empty_tables_are_empty(spark):
    rows = spark.range(50).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("score"))
    ranked = resampling.with_rank(rows, F.col("doc_id") > 9, 25, "score", ["doc_id"]).orderBy("rank").filter("rank is not null")
    assert [x["doc_id"] for x in ranked.collect()] == [*range(11, 50, 2), 10, 12, 14, 16, 18]
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(docs, docs).count() == 0


def test_personal_data_job_counts_each_kind(spark, tmp_path):
    # Made-up addresses and numbers.
    texts = ["a@b.cd, x@y.zz and 10.0.0.1", "call +1 (555) 010-9999 or 4111 1111 1111 1111", None, "nothing", "1.2.3.4 5.6.7.8 300.1.1.1"]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.document_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(x)[1:5] for x in rows] == [(2, 1, 0, 0), (0, 0, 1, 1), (0, 0, 0, 0), (0, 0, 0, 0), (0, 2, 0, 0)]


def test_near_copies_keep_their_words(spark):
    r = random.Random(4)
    plain = ["".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(400)]
    shared = " ".join(plain[:19])
    # Made-up address; "zarquon" stands beside it in unlike texts and nowhere else.
    near = [f"{shared} {word} one@mail.example" for word in plain[20:26]]
    unlike = [" ".join([*r.sample(plain, 12), "zarquon", "two@mail.example"]) for _ in range(6)]
    others = [" ".join(r.sample(plain[30:], 15)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(near + unlike + others)], "doc_id long, text string")
    clean = [x["text"] for x in privacy.sanitise(docs).orderBy("doc_id").collect()]
    assert clean[:6] == [t.replace("one@mail.example", "[EMAIL]") for t in near]
    assert not any("zarquon" in t or "@" in t for t in clean) and clean[12:] == others
