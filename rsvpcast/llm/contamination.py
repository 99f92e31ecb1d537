"""Documents that contain benchmark passages, with some words replaced.

Spaced seeds find where to look: each mask hashes five of a run's words and
ignores the others, so a replaced word between them does not hide the run. Runs
of documents and benchmark items with equal hashes are then aligned, and the
words around them are compared one by one.

Everything here is DataFrame expressions. What is broadcast is bounded by
:func:`rsvpcast.llm.common.prefiltered`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpcast.llm.common import prefiltered, saved, unused

# Word offsets that each seed compares. Together they find every aligned run of
# 15 words in which up to 3 words differ, wherever those are.
SEEDS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5))
# Items of fewer words than LONG leave less room; with this seed too, any two words of ten may differ.
SHORT_SEED = (0, 1, 3, 6, 7)
LONG = 12
# Longer benchmark items count as several sections of this many words. They overlap:
# one starts every STEP words, so 50 copied words cover at least 45 of one section.
SECTION = 50
STEP = 10
# Benchmark items with fewer words are too common in ordinary text to tell.
SHORTEST = 8
# Scripts without spaces between words; each of their letters counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def word_hashes(text: Column) -> Column:
    """Hashes of the words (letters and digits, any case) of a text."""
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $1 ")).otherwise(F.coalesce(text, F.lit("")))
    words = F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def seed_hashes(words: str, masks: tuple[tuple[int, ...], ...]) -> Column:
    """For each word position, one hash per mask, in one flat array."""
    w = F.col(words)

    def at(i: Column) -> Column:
        return F.array(*(F.when(i + seed[-1] < F.size(w), F.xxhash64(F.lit(n), *(F.get(w, i + o) for o in seed)))
                         for n, seed in enumerate(masks)))

    return F.when(F.size(w) > min(seed[-1] for seed in masks), F.flatten(F.transform(F.sequence(F.lit(0), F.size(w) - 1), at)))


def benchmark_sections(benchmark: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """(item, section word hashes): the whole item, or its sections when it is long."""
    words = benchmark.select(F.col(item).alias("item"), word_hashes(F.col(text)).alias("all")).filter(F.size("all") >= SHORTEST)
    starts = words.withColumn("start", F.explode(F.sequence(F.lit(0), F.size("all") - 1, F.lit(STEP))))
    start = F.greatest(F.least(F.col("start"), F.size("all") - SECTION), F.lit(0))
    return starts.select("item", F.slice("all", start + 1, SECTION).alias("passage")).distinct()


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
                            item: str = "item_id", overlap: float = 0.8) -> DataFrame:
    """One row per contaminated document: (key, mark, items, overlap).

    A document is contaminated when at least ``overlap`` of the words of a
    benchmark item (of a 50-word section of a long one) stand in it in the same
    order and distances. ``items`` lists the benchmark items, ``overlap`` is the
    largest share found, and ``mark`` identifies rows with this key and text.
    Null texts and texts without words match nothing; items under eight words
    are ignored; copies of a row give one row.
    """
    mark = F.xxhash64(F.col(key), F.col(text))
    words = docs.select(F.col(key).alias("key"), mark.alias("mark"), word_hashes(F.col(text)).alias("words"))
    sections = saved(benchmark_sections(benchmark, text, item), "benchmark-sections")
    # Only short items need the further seed.
    masks = SEEDS if sections.filter(F.size("passage") < LONG).isEmpty() else (*SEEDS, SHORT_SEED)

    def seeds(rows: DataFrame, kept: list[str], array: str) -> DataFrame:
        found = rows.select(*kept, F.posexplode(seed_hashes(array, masks)).alias("n", "seed")).filter("seed is not null")
        return found.withColumn("at", F.expr(f"n div {len(masks)}")).drop("n")

    wanted = saved(seeds(sections, ["item", "passage"], "passage"), "benchmark-seeds")
    hits = prefiltered(seeds(words, ["mark"], "words"), F.col("seed"), wanted, F.col("seed"))
    aligned = hits.join(wanted.withColumnRenamed("at", "passage_at"), "seed").select(
        "mark", "item", "passage", (F.col("at") - F.col("passage_at")).alias("shift")).distinct()
    places = saved(aligned.groupBy("mark").agg(F.collect_list(F.struct("item", "passage", "shift")).alias("places")), "benchmark-hits")

    def compared(place: Column) -> Column:
        same = F.filter(F.sequence(F.lit(0), F.size(place["passage"]) - 1),
                        lambda i: F.get(F.col("words"), (place["shift"] + i).cast("int")) == F.get(place["passage"], i))
        return F.struct(place["item"].alias("item"), (F.size(same) / F.size(place["passage"])).alias("share"))

    near = prefiltered(words, F.col("mark"), places, F.col("mark")).join(places, "mark").filter(F.size("words") > 0)
    found = near.select("key", "mark", F.transform("places", compared).alias("found"))
    found = found.withColumn("found", F.filter("found", lambda f: f["share"] >= overlap)).filter(F.size("found") > 0)
    return found.select(F.col("key").alias(key), "mark", F.array_sort(F.array_distinct(F.col("found.item"))).alias("items"),
                        F.array_max(F.col("found.share")).alias("overlap")).distinct()


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
                               item: str = "item_id", overlap: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    mark = unused(docs, "_mark")
    found = saved(find_benchmark_passages(docs, benchmark, text, key, item, overlap).select(F.col("mark").alias(mark)), "contaminated")
    return docs.join(found, F.xxhash64(F.col(key), F.col(text)) == F.col(mark), "left_anti")
