"""Draws the documents of a corpus that look most like a target collection.

Texts become runs of words, hashed to a fixed number of buckets. A bucket's gain is
the log ratio of its smoothed shares in the target and in the corpus; a document's
weight is the mean gain of its features. Gumbel noise added to the weights turns the
highest scores into a sample without replacement in proportion to importance.

Arrow kernels do the work on texts. Gains are in thousandths and whole numbers, so
results do not depend on the order of sums.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rsvpcast.llm.common import saved

# Everything but digits, a-z and characters beyond ASCII, in text whose A-Z are lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
# Texts are split into words in slices of about this many bytes.
SLICE = 4 << 20


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in consecutive parts of about ``SLICE`` bytes, one text at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        stop = max(int(np.searchsorted(sizes, done + SLICE, side="right")), start + 1)
        yield texts.slice(start, stop - start)
        start = stop


def hashed_features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words of each text, and per run length the text and the bucket of every run of words."""
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)
    words, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.not_equal(words, "")
    coded = pc.filter(words, real).dictionary_encode()
    owner = pc.filter(owner, real).to_numpy(zero_copy_only=False)
    code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    spelled = [word.encode() for word in coded.dictionary.to_pylist()]
    sums = np.array([zlib.crc32(word) for word in spelled], dtype=np.int64)
    run, found = code, []
    for size in range(1, longest + 1):
        if size > 1:
            # A longer run is a shorter one and the next word; each distinct pair is hashed once.
            whole = owner[size - 1:] == owner[:len(owner) - size + 1]
            pairs, place = np.unique(run[:len(whole)] * len(spelled) + code[size - 1:], return_inverse=True)
            shorter, word = np.divmod(pairs, max(len(spelled), 1))
            sums = np.array([zlib.crc32(b" " + spelled[w], int(sums[s])) for s, w in zip(shorter, word)], dtype=np.int64)
            run = place
            found.append((owner[:len(whole)][whole], np.take(sums, run[whole]) % buckets if len(sums) else run[whole]))
        else:
            found.append((owner, np.take(sums, run) % buckets if len(sums) else run))
    return np.bincount(owner, minlength=len(texts)), found


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all ``texts`` in each bucket; one number per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                for _, found in hashed_features(part, longest, buckets)[1]:
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "features"])

    counted = texts.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, features long")
    result = np.zeros(buckets, dtype=np.int64)
    for bucket, features in counted.groupBy("bucket").agg(F.sum("features")).collect():
        result[bucket] = features
    return result


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in ``target`` and in ``corpus``."""
    n, s_all, t_all = float(len(corpus)), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def with_weight(docs: DataFrame, gain: np.ndarray, text: str = "text", longest: int = 1, into: str = "match") -> DataFrame:
    """``docs`` with a struct ``into``: words, features and weight, the floored mean gain (0 without features)."""

    @F.arrow_udf("struct<words:long,features:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts):
            words, runs = hashed_features(part, longest, len(gain))
            features, total = np.zeros((2, len(part)), dtype=np.int64)
            for owner, found in runs:
                edges = np.searchsorted(owner, np.arange(len(part) + 1))
                running = np.concatenate([[0], np.cumsum(np.take(gain, found))])
                features += np.diff(edges)
                total += np.diff(running[edges])
            parts.append((words, features, total // np.maximum(features, 1)))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["words", "features", "weight"])

    # Called non-deterministic only so that Spark never splits a text twice.
    return docs.withColumn(into, weigh.asNondeterministic()(F.col(text).cast("string")))


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of standard Gumbel noise, fixed by ``seed`` and ``key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def with_rank(rows: DataFrame, drawn: Column, size: int, score: str, ties: list[str], into: str = "rank") -> DataFrame:
    """``rows`` with ``into``: 1, 2, 3... for the ``size`` highest scores among ``drawn`` rows, else null.

    Scores are whole numbers in a narrow range. Counting the rows of each gives the rank at
    which it starts, so only rows of equal score are ever put in order together.
    """
    counts = rows.filter(drawn).groupBy(F.col(score).alias("_score")).agg(F.count("*").alias("_rows"))
    higher = Window.orderBy(F.desc("_score")).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_score", F.coalesce(F.sum("_rows").over(higher), F.lit(0)).alias("_before"))
    starts = F.broadcast(starts.filter(F.col("_before") < size))
    marked = rows.join(starts, drawn & (F.col(score) == F.col("_score")), "left").drop("_score")
    order = Window.partitionBy(score).orderBy(*[F.asc_nulls_last(c) for c in ties])
    ranked = marked.filter("_before is not null").withColumn(into, F.col("_before") + F.row_number().over(order))
    ranked = ranked.withColumn(into, F.when(F.col(into) <= size, F.col(into)))
    return ranked.unionByName(marked.filter("_before is null").withColumn(into, F.lit(None).cast("long"))).drop("_before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
             longest: int = 1, buckets: int = BUCKETS, text: str = "text") -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; ``rank`` is null for those not drawn.

    ``percent`` of the documents with ``least_words`` or more are drawn, rounded down. Ties go to the
    smaller doc_id, null ids last. Null and empty texts have no features and weight 0. Repeated rows
    count and rank one by one. Other columns of ``docs`` are not read.
    """
    gain = gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    found = with_weight(docs.select("doc_id", F.col(text).alias("text")), gain, "text", longest)
    scored = found.select("doc_id", F.col("match.features").alias("n_features"), F.col("match.weight").alias("weight"),
                          (F.col("match.weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score"),
                          F.col("match.words").alias("n_words"))
    scored = saved(scored, "resampling-scores")
    eligible = F.col("n_words") >= least_words
    size = scored.filter(eligible).count() * percent // 100
    return with_rank(scored, eligible, size, "score", ["doc_id", "n_features"]).drop("n_words")
