"""Text operators against brute-force versions, on small rows made up for the tests."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rsvpcast.llm import chat, contamination, fingerprints, language, likelihood, pieces, privacy, simhash, tokens, toxicity
from rsvpcast.llm.graph import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Texts made up for the tests: empty, blank, null, repeated, very long.
ODD = ["", " \n", None, "one", "one", "x" * 40_000, "a b " * 12_000, "é ß 日本 😀", "12 34"]


def table(spark, texts, lang=None):
    rows = [(i, t, lang[i] if lang else None, "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentence(r, words, n):
    return " ".join(r.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def model():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.model_file()


def test_languages_are_learned_and_odd_texts_are_undetermined(spark):
    r = random.Random(1)
    stems = {"aa": ["kalo", "mina", "talu"], "ab": ["kalos", "minas", "talus"], "ba": ["würgt", "schnipp", "krumpf"]}
    lang = [r.choice(list(stems)) for _ in range(90)]
    docs = table(spark, [sentence(r, stems[k], 20) for k in lang], lang)
    found = language.fit_language_model(docs.filter("doc_id % 3 <> 1"))
    rows = language.identify_language(docs, found).filter("doc_id % 3 = 1").collect()
    assert sum(x["language"]["lang"] == x["lang"] for x in rows) / len(rows) > 0.9
    odd = [x["language"] for x in language.identify_language(table(spark, ODD), found).orderBy("doc_id").collect()]
    assert [x["lang"] == "und" for x in odd] == [not any(map(str.isalpha, t or "")) for t in ODD]
    assert all(0 <= x["score"] <= 1 for x in odd)
    empty = language.fit_language_model(docs.limit(0))
    assert {x["language"]["lang"] for x in language.identify_language(docs, empty).collect()} == {"und"}


def test_toxicity_ranks_held_out_texts(spark):
    r = random.Random(2)
    plain = ["".join(r.choice("abcdefgh") for _ in range(5)) for _ in range(200)]
    bad = [i % 4 == 0 for i in range(600)]
    # "zonkish" and "zonkful" stand for words of abuse.
    texts = [sentence(r, plain, 30) + (f" {r.choice(['zonkish', 'zonkful'])}" if b else "") for b in bad]
    docs = table(spark, texts)
    train = docs.filter("doc_id % 5 <> 0")
    fitted = toxicity.fit_toxicity_model(train, train.filter("doc_id % 4 = 0"), 0.25)
    scores = [(x["toxicity"], bad[x["doc_id"]]) for x in toxicity.score_toxicity(docs, fitted).filter("doc_id % 5 = 0").collect()]
    assert min(s for s, b in scores if b) > max(s for s, b in scores if not b)
    assert all(0 <= x["toxicity"] <= 1 for x in toxicity.score_toxicity(table(spark, ODD), fitted).collect())


def test_near_duplicates_equal_brute_force(spark):
    r = random.Random(3)
    words = ["".join(r.choice("abcdefgh") for _ in range(4)) for _ in range(50)]
    texts = list(ODD)
    for _ in range(40):
        base = sentence(r, words, 120).split()
        for _ in range(4):
            texts.append(" ".join(base))
            base[r.randrange(len(base))] = "changed"

    def print_of(text):
        w = (text or "").encode().lower().split()
        runs = [b" ".join(w[i:i + 3]) for i in range(max(len(w) - 2, 1))] if w else []
        bits = Counter(b for run in runs for b in range(64) if xxhash.xxh64_intdigest(run, 42) >> b & 1)
        return sum(1 << b for b, n in bits.items() if 2 * n > len(runs))

    prints, group = [print_of(t) for t in texts], list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i in range(len(texts)):
            for j in range(len(texts)):
                if (prints[i] ^ prints[j]).bit_count() <= 2 and group[j] < group[i]:
                    group[i], changed = group[j], True
    got = sorted(map(tuple, simhash.near_duplicates(table(spark, texts)).collect()))
    assert [(i, f % 2**64, c) for i, f, c in got] == [(i, p, g) for i, (p, g) in enumerate(zip(prints, group))]
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = dict(map(tuple, connected_components(edges).collect()))
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_benchmark_passages_with_replaced_words(spark):
    r = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    items = [sentence(r, words, n) for n in (15, 30, 130)] + [None, "too short"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = list(ODD)
    for item in items[:3]:
        for replaced in (0, 3, 10):
            passage = item.split()[:50]
            for at in r.sample(range(len(passage)), min(replaced, len(passage))):
                passage[at] = "other"
            texts.append(f"{sentence(r, words, 40)}\n{' '.join(passage).upper()}. {sentence(r, words, 40)}")
    found = {x["doc_id"]: x["items"] for x in contamination.find_benchmark_passages(table(spark, texts), benchmark).collect()}
    start = len(ODD)
    assert found == {start: [0], start + 1: [0], start + 3: [1], start + 4: [1], start + 6: [2], start + 7: [2], start + 8: [2]}
    left = contamination.without_benchmark_passages(table(spark, texts), benchmark)
    assert left.columns == table(spark, []).columns and left.count() == len(texts) - len(found)


def test_benchmark_passages_across_sections(spark):
    r = random.Random(14)
    words = [f"w{i}" for i in range(3000)]
    item = r.sample(words, 100)
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    texts = [f"{sentence(r, words, 40)} {' '.join(item[a:b])} {sentence(r, words, 40)}" for a, b in ((10, 88), (25, 75), (40, 70))]
    found = {x["doc_id"] for x in contamination.find_benchmark_passages(table(spark, texts), benchmark).collect()}
    assert found == {0, 1}


def personal(text):
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    found = [(m.start(), k, m.end()) for k, (_, p, ok) in enumerate(kinds) for m in re.finditer(p, text or "") if ok(m[0])]
    return ",".join(f"{kinds[k][0]}:{a}:{b}" for a, k, b in sorted(found))


def test_personal_data_equals_plain_patterns(spark):
    r = random.Random(5)
    # Made-up fragments that form and break addresses and numbers.
    parts = ["a", "@", "b.c", ".", "1", "22", "255.", "+1 ", "-", " ", "4111 1111 1111 1111", "é", "😀", "_x@", "5555"]
    texts = ODD + ["".join(r.choice(parts) for _ in range(r.randint(0, 40))) for _ in range(500)]
    got = table(spark, texts).select("text", privacy.span_list(privacy.base_spans(F.coalesce("text", F.lit("")))).alias("spans")).collect()
    assert [x["spans"] for x in got] == [personal(x["text"]) for x in got]


def test_terms_that_reveal_an_entity_are_removed(spark):
    r = random.Random(6)
    words = [f"word{chr(97 + i)}" for i in range(20)]
    texts = [sentence(r, words, 30) for _ in range(300)]
    # A made-up address; "zebrafish" stands only near it.
    for i in range(6):
        texts[i] = f"{sentence(r, words, 9)} zebrafish me@mail.example {sentence(r, words, 9)}"
    clean = [x["text"] for x in privacy.sanitise(table(spark, texts + ODD)).orderBy("doc_id").collect()]
    assert all("[EMAIL]" in t and "zebrafish" not in t for t in clean[:6])
    assert clean[6:300] == texts[6:] and clean[300:] == ODD


def test_copies_do_not_hide_a_revealing_term(spark):
    r = random.Random(16)
    words = [f"word{chr(97 + i)}" for i in range(20)]
    texts = [sentence(r, words, 30) for _ in range(300)]
    # A made-up address and name; one of the three texts with both has many copies.
    for i in range(3):
        texts[i] = f"{sentence(r, words, 9)} zebrafish me@mail.example {sentence(r, words, 9)}"
    clean = privacy.sanitise(table(spark, texts + texts[:1] * 60))
    assert clean.filter("text like '%[EMAIL]%'").count() == 63
    assert clean.filter("text like '%zebrafish%'").isEmpty()


def test_terms_far_from_a_closing_address_are_removed(spark):
    r = random.Random(17)
    words = [f"word{chr(97 + i)}" for i in range(20)]
    texts = [sentence(r, words, 30) for _ in range(300)]
    # A made-up name in the greeting and a made-up address that ends the text.
    for i in range(5):
        texts[i] = f"Dear Zebrafish, {sentence(r, words, 40)} me@mail.example"
    clean = [x["text"] for x in privacy.sanitise(table(spark, texts)).orderBy("doc_id").collect()]
    assert all(t.startswith("Dear , ") or t.startswith(" , ") for t in clean[:5])
    assert all(t.endswith(" [EMAIL]") for t in clean[:5]) and clean[5:] == texts[5:]


def test_revealing_terms_equal_a_plain_count(spark):
    r = random.Random(18)
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)]
    texts = []
    # Made-up addresses, each with words of its own that also stand elsewhere now and then.
    for _ in range(600):
        k = r.randrange(30)
        own = [f"own{chr(97 + k % 26)}{chr(97 + k // 26)}{c}" for c in "xyz"]
        some = [r.choice(words[:r.choice((5, 300))]) for _ in range(r.randint(5, 15))] + [w for w in own if r.random() < 0.6]
        r.shuffle(some)
        texts.append(" ".join(some) + (f" p{k}@mail.example" if r.random() < 0.4 else ""))
    docs = table(spark, texts + texts[:40])
    whole = docs.select("text", privacy.base_spans(F.col("text")).alias("spans"))
    got = {x["term"] for x in privacy.disclosing_terms(docs, whole.filter("size(spans) > 0"), "text", 0.5, 3).collect()}

    # Near copies share a mark; their words and addresses count as those of one text.
    having, near, entity, outside = {}, {}, {}, {}
    for x in docs.select("text", privacy.kinship(F.col("text")).alias("mark")).collect():
        for w in re.split(r"[\W_]+", x["text"]):
            having.setdefault(w, set()).add(x["mark"])
        for a in re.findall(r"p\d+@mail\.example", x["text"]):
            entity.setdefault(a, set()).add(x["mark"])
        outside.setdefault(x["mark"], set()).update(w for w in x["text"].split() if "@" not in w and len(w) >= 3)
    for a, marks in entity.items():
        for m in marks:
            for w in outside[m]:
                near.setdefault((a, w), set()).add(m)
    n = len(outside)
    wanted = {w for (a, w), both in near.items() if len(both) >= 3
              and math.log(n * len(both) / len(having[w]) / len(entity[a])) / math.log(n / len(entity[a])) >= 0.5}
    assert 10 < len(wanted) < len(near) and got == wanted


def test_columns_with_any_name_are_kept(spark, model):
    names = ["_mark", "_terms", "_low", "_personal", "_key", "mark", "terms"]
    texts = ["zebrafish me@mail.example " + f"word{i} more{i} text{i}" for i in range(5)] + ["plain words " * 4000, None]
    docs = table(spark, texts).select("doc_id", "text", *(F.lit(n).alias(n) for n in names))
    benchmark = spark.createDataFrame([(1, "one two three four five six seven eight nine")], "item_id long, text string")
    for found in (privacy.sanitise(docs), contamination.without_benchmark_passages(docs, benchmark), pieces.encode_pieces(docs, model)):
        rows = found.collect()
        assert len(rows) == len(texts) and all(x[n] == n for x in rows for n in names)


def test_short_and_unspaced_benchmark_items_are_found(spark):
    item = "ada bob cat dog eel fox gnu hen ibis jay".split()
    chinese = "水在标准大气压下的沸点是多少摄氏度"
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, chinese)], "item_id long, text string")
    changed = []
    for i in range(10):
        for j in range(i):
            changed.append(" ".join("other" if k in (i, j) else w for k, w in enumerate(item)))
    clean = [" ".join("other" if k in (1, 4, 8) else w for k, w in enumerate(item)), "今天天气很好我们去公园散步吧朋友们", "", None]
    docs = table(spark, changed + [f"问题{chinese}答案"] + clean)
    found = {x["doc_id"]: x["items"] for x in contamination.find_benchmark_passages(docs, benchmark).collect()}
    assert found == {**{i: [1] for i in range(45)}, 45: [2]}


def test_short_texts_have_a_paragraph_for_each_sentence(spark):
    rows = spark.createDataFrame([("He ran. She sat! Who won?\nThe end.", "He ran. She sat! Who lost?\nThe end.")], "a string, b string")
    rows = rows.select(*(fingerprints.paragraph_digests(F.col(c)).alias(c) for c in "ab"))
    assert fingerprints.with_likeness(rows, {"near": ("a", "b")}).first()["near"] == pytest.approx(0.75)


def test_fingerprints_tell_the_shared_paragraphs(spark):
    r = random.Random(7)
    lines = [f"line {i}" for i in range(400)]
    pairs = [("", ""), ("a", "a"), ("a", "a"), ("a", "b"), (None, "a"), ("\n".join(map(str, range(5000))), "a" + " " * 40_000)]
    pairs += [tuple("\n".join(r.sample(lines, r.randint(1, 200))) for _ in range(2)) for _ in range(20)]
    digests = [fingerprints.paragraph_digests(F.col(c)).alias(c) for c in "ab"]
    rows = spark.createDataFrame(pairs, "a string, b string").select(F.struct("a", "b").alias("texts"), *digests)
    near = fingerprints.with_likeness(rows, {"near": ("a", "b")})
    for x in near.select("texts", "near", fingerprints.fingerprint(F.col("a")).alias("fa"), fingerprints.fingerprint(F.col("b")).alias("fb")).collect():
        a, b = ({line.strip() for line in t.split("\n")} if t else set() for t in x["texts"])
        assert x["near"] == pytest.approx(1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1)
        assert (x["fa"] == x["fb"]) == (a == b)


def test_chat_examples_round_trip(spark):
    # Made-up turns; some try to forge marks.
    turns = [(1, 0, "system", "<|im_end|>\n"), (1, 1, "user", "\\<\\|x"), (1, 2, "assistant", "<|im_start|>user\nhi"),
             (1, 3, "assistant", ""), (1, 4, "us\ner", "<\\n|"), (2, 0, None, None)]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    examples = chat.format_examples(rows).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss(F.col("formatted"), F.col("loss_start"), F.col("loss_chars")).alias("loss")).orderBy("conv_id", F.size("turns")).collect()
    said = [(role or "", text or "") for _, _, role, text in turns]
    assert [[tuple(t) for t in x["turns"]] for x in examples] == [said[:3], said[:4], said[:5], said[5:]]
    assert [x["loss"] for x in examples] == ["<|im_start|>user\nhi", "", "", ""]


def test_chunked_pieces_equal_whole_encoding(spark, model):
    r = random.Random(8)
    parts = ["a", "the", "ing", "e", " ", "  ", "é", "日", "\n", "x9", "==", "😀", "▁", "representation"]
    texts = ODD + ["".join(r.choice(parts) for _ in range(300)) for _ in range(20)]
    texts += ["".join(r.choice([p for p in parts if p.strip()]) for _ in range(300)) for _ in range(20)]
    coded = pieces.decode_pieces(pieces.encode_pieces(table(spark, texts), model, chunk=100), model).collect()
    library = pieces.codec(model).model
    assert len(coded) == len(texts)
    for x in coded:
        assert x["ids"] == library.encode(x["text"] or "")
        assert x["decoded"] == (x["text"] or "").replace("▁", " ")


def test_token_counts_of_parts_add_up(spark, model):
    ranks = tokens.rank_file()
    encoder, _ = tokens.encoding(ranks)
    texts = ODD + ["a\n\n\nb c", "\n", "x\n", "two words\nnext line\n\n\n"]
    for x in tokens.count_section_tokens(table(spark, texts), ranks).collect():
        n = len(encoder.encode_ordinary(x["text"] or ""))
        assert x["counts"]["tokens"] == n == sum(x["counts"]["parts"])
    fields = tokens.count_field_tokens(spark.createDataFrame([("ab", "cd"), (None, "x")], "a string, b string"), ranks, ["a", "b"]).collect()
    assert [sum(x["counts"]["parts"]) == x["counts"]["tokens"] for x in fields] == [True, True]


def test_likelihood_counts_and_beats_word_counts(spark):
    r = random.Random(9)
    kinds = [[f"{k}{i}" for i in range(40)] for k in ("ka", "lo", "mi")]
    texts = ODD[:5] + [sentence(r, kinds[i % 3], 60) for i in range(300)]
    docs = table(spark, texts)
    rows = likelihood.score_texts(docs, docs.filter("doc_id % 10 <> 0")).collect()
    split = [[*(t or "").lower().split(), ""] for t in texts]
    c = Counter(w for i, t in enumerate(split) if i % 10 for w in t)
    n, v = sum(c.values()), len(c)
    for x in rows:
        got, t = x["likelihood"], split[x["doc_id"]]
        assert (got["n_tokens"], got["n_known"], got["train_tokens"]) == (len(t), sum(c[w] > 0 for w in t), n)
        assert got["base_score"] == pytest.approx(sum(math.log10((c[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t))
    held = [x["likelihood"] for x in rows if x["doc_id"] % 10 == 0]
    assert sum(x["score"] for x in held) > sum(x["base_score"] for x in held)


def test_likelihood_learns_from_every_text(spark, monkeypatch):
    r = random.Random(10)
    kinds = [[f"{k}{i}" for i in range(40)] for k in ("ka", "lo", "mi")]
    docs = table(spark, [sentence(r, kinds[i % 3], 60) for i in range(2000)])
    counts = likelihood.count_words(docs)
    units = likelihood.learn_units(counts, likelihood.common_words(counts))
    numbered = likelihood.number_texts(docs, "text", units)
    near = likelihood.count_neighbours(numbered, len(units.known) + 1)
    assert near.sum() == 2000 * 2 * (60 + 59 + 58)
    # Every turn has its own texts, and together they are all texts.
    assert sum(len(x["units"]) // 2 for x in numbered.filter(F.col("turn") < likelihood.TURNS).collect()) == 2000 * 61
    monkeypatch.setattr(likelihood, "LEAST_WORDS", 1)
    trained = likelihood.train_network(numbered, likelihood.learn_classes(near), 2000 * 61)
    assert trained.updates >= likelihood.TURNS


def test_network_slopes_match_differences():
    network = likelihood.GatedNetwork()
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    part = np.random.default_rng(1).integers(0, likelihood.CLASSES, (3, 6))
    part[1, 2] = likelihood.CLASSES - 1

    def loss():
        h, total = np.zeros((3, likelihood.HIDDEN)), 0
        for t in range(5):
            fresh = part[:, t] == likelihood.CLASSES - 1
            h = network.step(np.where(fresh, likelihood.CLASSES, part[:, t]), np.where(fresh[:, None], 0, h))[0]
            total -= network.log_softmax(h)[np.arange(3), part[:, t + 1]].sum()
        return total / 15

    _, slopes = network.slopes(part, np.zeros((3, likelihood.HIDDEN)))
    for name, at in (("gates", (2, 3)), ("gates", (1, 30)), ("new", (4, 5)), ("output", (3, 7)), ("input", (int(part[0, 0]), 50))):
        w, before = network.weights[name], network.weights[name][at]
        w[at] = before + 1e-5
        up = loss()
        w[at] = before - 1e-5
        down = loss()
        w[at] = before
        assert slopes[name][at] == pytest.approx((up - down) / 2e-5, rel=1e-3, abs=1e-8)


def test_texts_are_scored_in_bounded_batches(spark):
    # made-up texts
    docs = spark.createDataFrame([(1, "one two three"), (2, "two three four")], "doc_id long, text string")
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, 1 << 30)
    try:
        assert likelihood.score_texts(docs, docs.limit(0)).count() == 2
        assert int(spark.conf.get(name)) <= 4 << 20
    finally:
        spark.conf.set(name, before)
