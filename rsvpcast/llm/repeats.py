"""Removes passages that repeat across documents.

Of a byte string of ``MATCH`` bytes that several documents hold, only the document with the
smallest id keeps it. Such strings are found with run-compressed Burrows-Wheeler transforms.

Every window of ``MATCH`` bytes has an anchor: the least hash of the shorter strings in it.
Equal windows have equal anchors, so windows can be dealt by anchor and those whose anchor
stands in one document only are never looked at. Neighbouring windows mostly share an
anchor and travel together as one snippet.

Snippets of one anchor are sorted into a transform. Its runs are few, as the snippets are much
alike. How far a position matches the one sorted before it has to be compared only where a run begins;
along a run it shrinks by one with each byte. So one pass over the text turns the samples at the
ends of runs into matching statistics, and long matches join positions to classes of equal windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpcast.llm.common import saved

MATCH = 50
# Length of the strings that anchors are hashes of.
CORE = 24
# Windows in a snippet, at most; a snippet's marked windows are the bits of a long.
SNIPPET = 32
# An anchor with more different snippets is dealt by whole windows. The transform of so many takes about 250 MB.
CROWD = 20_000
# Windows hashed, and bytes sorted into one transform, at a time.
BLOCK = 1 << 19
# Windows hashed, and snippets sorted, in one go: few enough for a processor's cache.
PIECE = 1 << 15
SORTED = 1_000

FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)


def blend(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash of each two."""
    mixed = left * FACTORS[0] + right * FACTORS[1]
    mixed ^= mixed >> np.uint64(32)
    mixed *= FACTORS[1]
    return mixed ^ (mixed >> np.uint64(29))


def core_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``CORE`` bytes from each position on."""
    found = data.astype(np.uint64)
    for size in (1, 2, 4):
        found = found[:-size] | (found[size:] << np.uint64(8 * size))
    return blend(blend(found[:-16], found[8:-8]), found[16:])


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of ``width`` values from each position on."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def window_anchors(data: np.ndarray) -> np.ndarray:
    """The anchor of the window from each position on."""
    pieces = (data[i:i + PIECE + MATCH - 1] for i in range(0, len(data) - MATCH + 1, PIECE))
    return np.concatenate([least(core_hashes(piece), MATCH - CORE + 1) for piece in pieces])


def snippets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of binary ``texts``: its bytes, and per snippet the text, the first window in the block, the
    number of windows and the anchor."""
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    for start in range(int(edges[0]), int(edges[-1]) - MATCH + 1, BLOCK):
        block = np.frombuffer(data, dtype=np.uint8)[start:min(start + BLOCK + MATCH - 1, edges[-1])]
        anchors = window_anchors(block)
        n = len(anchors)
        first = np.ones(n, dtype=bool)
        first[1:] = anchors[1:] != anchors[:-1]
        # A snippet ends with its text, and before the windows that reach into the next one.
        for cuts in (edges[:-1], np.maximum(edges[1:] - MATCH + 1, edges[:-1])):
            first[cuts[(cuts >= start) & (cuts < start + n)] - start] = True
        begin = np.flatnonzero(first)
        size = np.diff(np.append(begin, n))
        parts = -(-size // SNIPPET)
        run = np.repeat(np.arange(len(begin)), parts)
        skipped = (np.arange(len(run)) - (np.cumsum(parts) - parts)[run]) * SNIPPET
        begin, size = begin[run] + skipped, np.minimum(size[run] - skipped, SNIPPET)
        text = np.searchsorted(edges, start + begin, side="right") - 1
        real = start + begin + MATCH <= edges[text + 1]
        text, begin, size = text[real], begin[real], size[real]
        yield block, text, begin, size, anchors[begin]


def position(texts: pa.Array, text: np.ndarray, block: int, begin: np.ndarray) -> np.ndarray:
    """Where windows of block number ``block`` start in their texts."""
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:].astype(np.int64)
    return edges[0] + block * BLOCK + begin - edges[text]


ANCHORS = "anchor long, mark long"


def as_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))


def spread(anchor: np.ndarray, mark: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each anchor begins in sorted ``anchor``, and whether it has several marks."""
    begin = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(anchor) else np.zeros(0, dtype=np.int64)
    if not len(begin):
        return begin, np.zeros(0, dtype=bool)
    return begin, np.minimum.reduceat(mark, begin) != np.maximum.reduceat(mark, begin)


def batch_anchors(texts: DataFrame, shared: bool) -> DataFrame:
    """Anchors of ``texts`` (mark, body): those that several texts of one batch share, with each of these
    texts; or else all anchors of a batch, once each.

    However common an anchor is, only one row a batch is left to compare with other batches.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column("mark").to_numpy(zero_copy_only=False)
            parts = [(anchor.view(np.int64), marks[text]) for _, text, _, _, anchor in snippets(batch.column("body"))]
            if not parts:
                continue
            anchor, mark = map(np.concatenate, zip(*parts))
            order = np.argsort(anchor)
            begin, several = spread(anchor[order], mark[order])
            keep = np.repeat(several, np.diff(np.append(begin, len(anchor)))) if shared else begin
            # In the order of the texts, in which their marks compress well.
            keep = np.sort(order[keep])
            yield as_batch(anchor=anchor[keep], mark=mark[keep])

    return texts.mapInArrow(find, ANCHORS)


def shared_anchors(texts: DataFrame) -> DataFrame:
    """(anchor, mark) of the anchors that different texts share. A pair can occur twice."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, mark = np.zeros((2, 0), dtype=np.int64)
        for batch in batches:
            anchor = np.concatenate([anchor, batch.column("anchor").to_numpy()])
            mark = np.concatenate([mark, batch.column("mark").to_numpy()])
            begin, several = spread(anchor, mark)
            if not len(begin):
                continue
            # The last anchor may go on in the next batch.
            keep = np.repeat(several, np.diff(np.append(begin, len(anchor))))[:begin[-1]]
            yield as_batch(anchor=anchor[:begin[-1]][keep], mark=mark[:begin[-1]][keep])
            anchor, mark = anchor[begin[-1]:], mark[begin[-1]:]
        if spread(anchor, mark)[1].any():
            yield as_batch(anchor=anchor, mark=mark)

    one = batch_anchors(texts, shared=False).repartition("anchor").sortWithinPartitions("anchor")
    return one.mapInArrow(find, ANCHORS).union(batch_anchors(texts, shared=True))


SNIPPETS = "mark long, place long, start int, anchor long, body_mark long, lead boolean, body binary"
# Weights of a snippet's bytes in its hash.
WEIGHTS = np.cumprod(np.full(MATCH + SNIPPET, FACTORS[0]))


def snippet_rows(texts: DataFrame) -> DataFrame:
    """Snippets of ``texts`` (mark, place, body, shared) whose anchor is in the list ``shared``.

    ``lead`` marks one of the equal snippets of a block, with the least place. Only these need comparing.
    """

    def chosen(anchor: np.ndarray, text: np.ndarray, lists: pa.Array) -> np.ndarray:
        """Whether each anchor is in the list of its text."""
        if not len(text):
            return np.zeros(0, dtype=bool)
        lists, text = lists.slice(text[0], text[-1] - text[0] + 1), text - text[0]
        flat = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        return np.isin(blend(anchor, text.astype(np.uint64)), blend(flat, owner.astype(np.uint64)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("body")
            mark, place = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("mark", "place"))
            for number, (block, text, begin, size, anchor) in enumerate(snippets(texts)):
                keep = chosen(anchor, text, batch.column("shared"))
                text, begin, size, anchor = text[keep], begin[keep], size[keep], anchor[keep]
                ends = np.concatenate([[0], np.cumsum(size + MATCH - 1)])
                if not len(begin):
                    continue
                within = np.arange(ends[-1]) - np.repeat(ends[:-1], np.diff(ends))
                data = block[np.repeat(begin, np.diff(ends)) + within]
                whole = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * WEIGHTS[within], ends[:-1]).view(np.int64)
                order = np.lexsort((place[text], whole, anchor))
                new = np.append(True, (np.diff(whole[order]) != 0) | (anchor[order][1:] != anchor[order][:-1]))
                lead = np.zeros(len(begin), dtype=bool)
                lead[order[new]] = True
                body = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
                yield as_batch(mark=mark[text], place=place[text], start=position(texts, text, number, begin).astype(np.int32),
                               anchor=anchor.view(np.int64), body_mark=whole, lead=lead, body=body)

    return texts.mapInArrow(find, SNIPPETS)


class RunIndex:
    """The run-compressed Burrows-Wheeler transform of short texts, each with an end below every byte.

    ``order`` lists all positions by what follows them, equal ones by position. ``runs`` are the places in it
    where the byte before the position changes; ``samples`` how many bytes the positions there share with the one before.
    """

    def __init__(self, data: np.ndarray, sizes: np.ndarray):
        ends = np.cumsum(sizes + 1) - 1
        self.text = np.repeat(np.arange(len(sizes)), sizes + 1)
        self.left = ends[self.text] - np.arange(len(self.text))
        self.symbols = np.zeros(len(self.text), dtype=np.int64)
        self.symbols[self.left > 0] = data.astype(np.int64) + 1
        ranks, last = self.ranks(int(sizes.max()))
        self.order = np.argsort(last, kind="stable")
        before = np.where(self.left == sizes[self.text], -1, np.roll(self.symbols, 1))[self.order]
        starts = np.ones(len(before), dtype=bool)
        starts[1:] = (before[1:] != before[:-1]) | (before[1:] < 0)
        self.runs = np.flatnonzero(starts)
        self.samples = np.zeros(len(self.runs), dtype=np.int64)
        self.samples[1:] = self.shared(self.order[self.runs[1:]], self.order[self.runs[1:] - 1], ranks)

    def ranks(self, longest: int) -> tuple[list[tuple[int, np.ndarray]], np.ndarray]:
        """For lengths that double up to ``longest``, the rank of each position by so many symbols; and keys that order all symbols."""
        def ahead(values: np.ndarray, size: int) -> np.ndarray:
            moved = np.zeros_like(values)
            moved[:-size] = values[size:]
            return np.where(self.left >= size, moved, 0)

        packed = self.symbols.copy()
        for step in range(1, 7):
            packed = (packed << 9) | ahead(self.symbols, step)
        size, found = 7, []
        while size <= longest:
            rank = np.unique(packed, return_inverse=True)[1] + 1
            found.append((size, rank))
            packed = rank * (len(rank) + 1) + ahead(rank, size)
            size *= 2
        return found, packed

    def shared(self, a: np.ndarray, b: np.ndarray, ranks: list[tuple[int, np.ndarray]]) -> np.ndarray:
        """How many bytes follow alike at ``a`` and ``b``."""
        most = np.minimum(self.left[a], self.left[b])
        found = np.zeros(len(a), dtype=np.int64)
        for size, rank in reversed(ranks):
            fits = found + size <= most
            found += size * (fits & (rank[np.where(fits, a + found, 0)] == rank[np.where(fits, b + found, 0)]))
        for _ in range(6):
            fits = found < most
            found += fits & (self.symbols[np.where(fits, a + found, 0)] == self.symbols[np.where(fits, b + found, 0)])
        return found

    def matches(self) -> np.ndarray:
        """For each position in ``order``, the bytes it shares with the one before it."""
        at = self.order[self.runs]
        sampled = np.zeros(len(self.order), dtype=np.int64)
        sampled[at] = at
        length = np.zeros(len(self.order), dtype=np.int64)
        length[at] = self.samples
        nearest = np.maximum.accumulate(sampled)
        return (length[nearest] - (np.arange(len(nearest)) - nearest))[self.order]


def marked_windows(data: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, bits of the windows that also stand in a text with a smaller ``first``."""
    index = RunIndex(data, sizes)
    classes = np.flatnonzero(index.matches() < MATCH)
    smallest = np.minimum.reduceat(first[index.text[index.order]], classes)
    owner = np.empty(len(index.order), dtype=np.int64)
    owner[index.order] = np.repeat(smallest, np.diff(np.append(classes, len(index.order))))
    window = np.flatnonzero((index.left >= MATCH) & (owner < first[index.text]))
    text = index.text[window]
    return np.bincount(text, weights=np.exp2(sizes[text] - index.left[window]), minlength=len(sizes)).astype(np.int64)


COMPARED = "anchor long, body_mark long, first long, marked long, body binary"


def compare_snippets(leads: DataFrame, crowd: int) -> DataFrame:
    """(anchor, body_mark, first, marked, body) of the different ones among snippets (anchor, body_mark, place, body).

    ``first`` is the least place that holds the whole snippet, ``marked`` has the bits of the windows that
    an even smaller place holds. Snippets of anchors that have more than ``crowd`` of them come back with
    their ``body`` and without bits; the others without ``body``.
    """

    def compare(table: pa.Table, crowded: list[int]) -> pa.RecordBatch:
        anchor, mark, first = (table.column(c).to_numpy() for c in ("anchor", "body_mark", "place"))
        order = np.lexsort((first, mark, anchor))
        order = order[np.append(True, (np.diff(mark[order]) != 0) | (np.diff(anchor[order]) != 0))]
        anchor, mark, first, body = anchor[order], mark[order], first[order], table.column("body").combine_chunks().take(pa.array(order))
        _, group, sizes = np.unique(anchor, return_inverse=True, return_counts=True)
        open_ones = (sizes[group] > crowd) | np.isin(anchor, crowded)
        several = (sizes[group] > 1) & ~open_ones
        marked = np.zeros(len(anchor), dtype=np.int64)
        if several.any():
            rows = np.flatnonzero(several)
            begin = np.flatnonzero(np.append(True, np.diff(group[rows]) != 0))
            begin = begin[np.append(True, np.diff(begin // SORTED) != 0)]
            for part in np.split(rows, begin[1:]):
                some = body.take(pa.array(part))
                data = np.frombuffer(b"".join(some.to_pylist()), dtype=np.uint8)
                marked[part] = marked_windows(data, pc.binary_length(some).to_numpy().astype(np.int64), first[part])
        kept = pc.if_else(pa.array(open_ones), body, pa.scalar(None, pa.binary()))
        return as_batch(anchor=anchor, body_mark=mark, first=first, marked=marked, body=kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        crowded: list[int] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            kept.append(batch)
            if sum(b.num_rows for b in kept) * (MATCH + SNIPPET) < BLOCK * 2:
                continue
            # Rows come sorted by anchor; the last one may go on in the next batch.
            table = pa.Table.from_batches(kept)
            anchor = table.column("anchor").to_numpy()
            last = int(np.searchsorted(anchor, anchor[-1]))
            if len(anchor) - last > crowd or anchor[-1] in crowded:
                crowded = [*crowded[-1:], int(anchor[-1])]
                yield compare(table, crowded)
                kept = []
            else:
                yield compare(table.slice(0, last), crowded)
                kept = table.slice(last).to_batches()
        if kept:
            yield compare(pa.Table.from_batches(kept), crowded)

    return leads.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, COMPARED)


def compare_windows(crowded: DataFrame) -> DataFrame:
    """(anchor, body_mark, first, marked) as in :func:`compare_snippets`, by grouping whole windows."""
    crowded = crowded.groupBy("anchor", "body_mark").agg(F.min("first").alias("first"), F.first("body").alias("body"))
    starts = F.sequence(F.lit(0), F.octet_length("body") - MATCH)
    windows = crowded.select("anchor", "body_mark", "first", F.explode(F.transform(
        starts, lambda i: F.struct(i.alias("bit"), F.substring("body", i + 1, F.lit(MATCH)).alias("window")))).alias("at"))
    windows = windows.select("anchor", "body_mark", "first", "at.*")
    least_place = windows.groupBy("window").agg(F.min("first").alias("least"))
    bit = F.when(F.col("least") < F.col("first"), F.expr("shiftleft(1L, bit)")).otherwise(F.lit(0).cast("long"))
    return windows.join(least_place, "window").groupBy("anchor", "body_mark", "first").agg(F.sum(bit).alias("marked"))


REPEATS = "struct<n_removed:long,n_spans:long,kept:binary>"


def cut_out(bodies: pa.Array, found: pa.Array) -> pa.Array:
    """Each text without the bytes that its marked windows cover."""
    rows = []
    for body, places in zip(bodies, found):
        data = np.frombuffer(body.as_buffer(), dtype=np.uint8)
        start, marked = (places.values.field(c).to_numpy(zero_copy_only=False) for c in ("start", "marked"))
        snippet, bit = np.nonzero((marked[:, None] >> np.arange(SNIPPET)) & 1)
        edge = np.zeros(len(data) + 1, dtype=np.int64)
        windows = np.unique(start[snippet] + bit)
        edge[windows] += 1
        edge[windows + MATCH] -= 1
        gone = np.cumsum(edge)[:-1] > 0
        spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].any())
        rows.append((np.count_nonzero(gone), spans, data[~gone].tobytes()))
    removed, spans, kept = zip(*rows) if rows else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                      names=["n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, text: str = "text", into: str = "repeats", crowd: int = CROWD) -> DataFrame:
    """``docs`` with a struct ``into``: n_removed and n_spans (longest removed runs), and the ``kept`` bytes.

    A byte goes if a string of ``MATCH`` bytes that covers it also starts in a document with a smaller
    doc_id. Strings are judged on the given texts and never reach across documents. Null texts count as
    empty; null ids come after all others; rows with one id do not count against each other.
    An existing column ``into`` is replaced.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("place")
    whole = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    mark = F.xxhash64(whole).alias("mark")
    long = docs.filter(F.length(whole) >= MATCH)
    # Only the first of equal texts is searched; nothing is left of the others.
    firsts = saved(long.groupBy(mark).agg(F.min(place).alias("first")), "first-places")
    shared = shared_anchors(long.select(mark, whole.alias("body"))).groupBy("mark").agg(F.collect_set("anchor").alias("shared"))
    texts = long.select(mark, place, whole.alias("body")).join(shared.join(firsts, "mark"), "mark").filter("place = first")
    found = saved(snippet_rows(texts.select("mark", "place", "body", "shared")), "shared-snippets")
    compared = saved(compare_snippets(found.filter("lead").select("anchor", "body_mark", "place", "body"), crowd), "compared-snippets")
    settled = compared.filter("body is null").drop("body").unionByName(compare_windows(compared.filter("body is not null")))
    here = found.select("mark", "place", "start", (F.octet_length("body") - MATCH + 1).alias("windows"), "anchor", "body_mark")
    marked = F.when(F.col("place") > F.col("first"), F.expr("shiftleft(1L, windows) - 1")).otherwise(F.col("marked"))
    repeated = here.join(settled, ["anchor", "body_mark"]).select("mark", "start", marked.alias("marked")).filter("marked <> 0")
    repeated = repeated.groupBy("mark").agg(F.collect_list(F.struct("start", "marked")).alias("found"))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != into]).alias("row"), place, mark)
    joined = rows.join(firsts.join(repeated, "mark", "left"), "mark", "left")
    body = F.coalesce(F.col("row").getField(text).cast("binary"), F.lit(b""))

    def result(removed: Column, spans: int, kept: Column) -> Column:
        return F.struct(removed.cast("long").alias("n_removed"), F.lit(spans).cast("long").alias("n_spans"), kept.alias("kept")).alias(into)

    copy = F.coalesce(F.col("place") > F.col("first"), F.lit(False))
    cut = F.arrow_udf(cut_out, REPEATS).asNondeterministic()(body, F.col("found")).alias(into)
    plain = F.when(copy, result(F.length(body), 1, F.lit(b""))).otherwise(result(F.lit(0), 0, body)).alias(into)
    return joined.filter(~copy & F.col("found").isNotNull()).select("row.*", cut).unionByName(
        joined.filter(copy | F.col("found").isNull()).select("row.*", plain))
