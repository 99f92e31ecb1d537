"""Near-duplicate groups by SimHash fingerprints, searched with BK-trees.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a
text's word shingles. Texts link when their fingerprints differ in few bits.

The fingerprints are split into blocks; two that differ in at most ``radius``
bits agree in all but ``radius`` of them. Every choice of agreeing blocks
deals the distinct fingerprints into shards, and each shard is searched with
its own BK-tree: a node's children are keyed by their integer distance to it,
so a search follows only the edges within the radius. No link is lost, and no
tree holds more than one shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpcast.llm.common import saved
from rsvpcast.llm.graph import connected_components

BITS = 64
# Blocks beyond the radius: the number of blocks two linked fingerprints share.
SHARED_BLOCKS = 2
# Shingles hashed at once; bounds a task's memory for any length of text.
BLOCK = 1 << 18


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """Fingerprint of a whole text, from 0 to 2^64 - 1.

    A-Z count as lower case. A text with fewer words than a shingle is hashed as
    one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    total, ones = max(len(words) - shingle + 1, 1), np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, BLOCK):
        part = words[start:min(start + BLOCK, total) + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle))) if len(part) >= shingle else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), seed) for run in runs], dtype=np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


class BKTree:
    """Fingerprints by Hamming distance."""

    def __init__(self, first: int):
        self.root = (first, {})

    def add(self, value: int) -> None:
        node = self.root
        while gap := (node[0] ^ value).bit_count():
            if gap not in node[1]:
                node[1][gap] = (value, {})
                return
            node = node[1][gap]

    def within(self, value: int, radius: int) -> Iterator[int]:
        pending = [self.root]
        while pending:
            known, children = pending.pop()
            gap = (known ^ value).bit_count()
            if gap <= radius:
                yield known
            pending += [child for edge, child in children.items() if abs(edge - gap) <= radius]


def shard_links(prints: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect the linked fingerprints of one shard: a spanning forest."""
    parent = {prints[0]: prints[0]}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    tree = BKTree(prints[0])
    for value in prints[1:]:
        if value in parent:
            continue
        parent[value] = value
        for found in tree.within(value, radius):
            if (a := root(found)) != (b := root(value)):
                parent[b] = a
                yield found, value
        tree.add(value)


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints ``print`` that connect every linked pair.

    Fingerprints and results are signed longs with the fingerprint's bits.
    """
    blocks = radius + SHARED_BLOCKS
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), SHARED_BLOCKS):
        mask = sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    keys = [F.struct(F.lit(i).alias("part"), F.col("print").bitwiseAND(F.lit(m)).alias("agreed")) for i, m in enumerate(masks)]
    dealt = prints.select("print", F.explode(F.array(*keys)).alias("shard")).select("print", "shard.*")
    dealt = dealt.repartition("part", "agreed").sortWithinPartitions("part", "agreed", "print")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None  # the last shard of a batch may go on in the next one
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            part, agreed, value = (rows[c].to_numpy() for c in ("part", "agreed", "print"))
            starts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (agreed[1:] != agreed[:-1])])
            rest = rows.iloc[starts[-1]:]
            yield links(value, starts)
        if rest is not None:
            yield links(rest["print"].to_numpy(), np.array([0, len(rest)]))

    def links(value: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
        unsigned, found = value.view(np.uint64), []
        for start, end in zip(starts[:-1], starts[1:]):
            if end - start > 1:
                found += shard_links([int(v) for v in unsigned[start:end]], radius)
        pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return dealt.mapInPandas(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3, radius: int = 2) -> DataFrame:
    """(key, fingerprint long, component_id) for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links of at most
    ``radius`` differing bits. Equal texts always share a component, and so do
    all texts without words. Rows with a null key take part with their text,
    but never name a component; one without any keyed partner has a null
    ``component_id``. A repeated row appears as often as in ``docs``.
    """
    hashed = F.pandas_udf(lambda texts: pd.Series([fingerprint(t, shingle) for t in texts], dtype="uint64").astype("int64"), "long")
    marked = saved(docs.select(F.col(key).alias("key"), hashed(F.col(text)).alias("print")), "fingerprints")
    distinct = saved(marked.groupBy("print").agg(F.min("key").alias("first")), "distinct-fingerprints")
    groups = connected_components(linked_fingerprints(distinct, radius))
    named = distinct.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    members = saved(named.join(smallest, "component").select(F.col("print").alias("member"), "component_id"), "members")
    return marked.join(members, F.col("print") == F.col("member"), "left").select(
        F.col("key").alias(key), F.col("print").alias("fingerprint"), "component_id")
