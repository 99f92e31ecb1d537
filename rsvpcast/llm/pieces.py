"""SentencePiece encoding and decoding, with long texts encoded in parallel.

Byte-pair pieces have a useful property: a sequence of pieces is the encoding of
its text exactly when every two neighbours are the encoding of theirs. So a text
can be cut anywhere. The states at a cut are the pieces that may lie across it. A
chunk's transfer matrix holds, for each state at its start and its end, 0 if an
encoding of the chunk joins them and minus infinity if not. Max-plus products
combine the matrices in any grouping; they leave one state at each cut, from
which every chunk is encoded on its own.

Where a word starts at a cut no piece lies across it, and there is one state.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpcast.llm.common import hand_over_in_parts, saved, unused

SPACE = "▁"
CHUNK = 1 << 15
# How far a cut may move to a place with fewer states.
REACH = 64
# Chunks whose ids are handed on together.
AT_ONCE = 32
# The state at a cut where a word starts: no piece lies across it.
FREE = (0, 0)


def model_file(path: str | None = None) -> bytes:
    """A SentencePiece model; by default the one in the folder in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class Codec:
    """A byte-pair SentencePiece model and the lengths of its pieces."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = {self.model.id_to_piece(i) for i in range(self.model.vocab_size()) if not self.model.is_byte(i) and not self.model.is_control(i)}
        self.longest = max(map(len, self.pieces))
        # Characters that a piece completes or starts: the first byte of a character stands for all of it.
        self.sizes = np.array([self.size_of(i) for i in range(self.model.vocab_size())])
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError("the model has pieces that reach over the start of a word")

    def size_of(self, piece: int) -> int:
        if self.model.is_byte(piece):
            return int(int(self.model.id_to_piece(piece)[3:5], 16) & 0xC0 != 0x80)
        return len(self.model.id_to_piece(piece))

    def spell(self, text: str) -> tuple[list[int], list[int]]:
        """Ids and end positions of a part of a prepared text, without a space put in front."""
        # No piece holds a line break, so nothing merges with the one put in front.
        ids = self.model.encode("\n" + text)[2:]
        return ids, np.cumsum(self.sizes[ids]).tolist() if ids else []

    def states(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Pieces that start before ``cut`` and end at or after it, relative to it."""
        if text[cut] == SPACE and text[cut - 1] != SPACE:
            return [FREE]
        spans = {(-1, 0)}
        for start in range(max(cut - self.longest, 0), cut):
            for end in range(cut, min(start + self.longest, len(text)) + 1):
                if text[start:end] in self.pieces:
                    spans.add((start - cut, end - cut))
        return sorted(spans)

    def cuts(self, text: str, size: int) -> list[tuple[int, list[tuple[int, int]]]]:
        """Places to cut a prepared text, about ``size`` apart, with their states."""
        found = []
        for place in range(size, len(text) - REACH - self.longest, size):
            best = None
            for cut in range(place, place + min(REACH, size // 2)):
                states = self.states(text, cut)
                if best is None or len(states) < len(best[1]):
                    best = (cut, states)
                if states == [FREE]:
                    break
            found.append(best)
        return found

    def between(self, text: str, start: tuple[int, int], end: tuple[int, int], size: int) -> list[int] | None:
        """Ids after state ``start`` up to and with state ``end``; None if no encoding joins them.

        ``text`` begins ``longest`` characters before the chunk, whose length is ``size``.
        """
        origin = self.longest + start[0]
        ids, ends = self.spell(text[origin:self.longest + size + end[1]])
        if start != FREE:
            if not ends or ends[0] != start[1] - start[0]:
                return None
            first = ends[0]
            while ends and ends[0] == first:  # an unknown character has several byte ids with one end
                ids, ends = ids[1:], ends[1:]
        if end != FREE:
            last = self.longest + size + end[1] - origin
            before = [e for e in ends if e < last]
            if (before[-1] if before else start[1] - start[0]) != self.longest + size + end[0] - origin:
                return None
        return ids


@lru_cache(maxsize=1)
def codec(model: bytes) -> Codec:
    return Codec(model)


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The max-plus product of two transfer matrices."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def resolve(matrices: list[np.ndarray]) -> list[int]:
    """The state at each inner cut that lies on the joint path through all chunks."""
    ahead, behind = [matrices[0]], [matrices[-1]]
    for m in matrices[1:-1]:
        ahead.append(max_plus(ahead[-1], m))
    for m in matrices[-2:0:-1]:
        behind.append(max_plus(m, behind[-1]))
    return [int((a[0] + b[:, 0]).argmax()) for a, b in zip(ahead, reversed(behind))]


CHUNKS = "text_key binary, n int, body string, size int, starts array<int>, ends array<int>"


def split_text(text: str, coder: Codec, size: int) -> list[tuple[int, str, int, list[int], list[int]]]:
    """Chunks (n, body with surroundings, size, states at its start and end as flat pairs)."""
    text = SPACE + text.replace(" ", SPACE)
    places = [(0, [FREE]), *coder.cuts(text, size), (len(text), [FREE])]
    rows = []
    for n, ((a, starts), (b, ends)) in enumerate(zip(places, places[1:])):
        body = text[max(a - coder.longest, 0):b + coder.longest]
        rows.append((n, "\n" * max(coder.longest - a, 0) + body, b - a, [*chain(*starts)], [*chain(*ends)]))
    return rows


def pairs(flat) -> list[tuple[int, int]]:
    return list(zip(map(int, flat[::2]), map(int, flat[1::2])))


def transfer(body: str, size: int, starts, ends, coder: Codec) -> np.ndarray:
    """The transfer matrix of a chunk."""
    starts, ends = pairs(starts), pairs(ends)
    if starts == ends == [FREE]:
        return np.zeros((1, 1))
    return np.array([[0.0 if coder.between(body, s, e, size) is not None else -np.inf for e in ends] for s in starts])


def encode_long(texts: DataFrame, model: bytes, size: int) -> DataFrame:
    """(text_key, ids) for each distinct ``text`` with its ``text_key``, encoded in chunks."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["text_key"], batch["text"]):
                yield pd.DataFrame([(key, *row) for row in split_text(text, codec(model), size)],
                                   columns=["text_key", "n", "body", "size", "starts", "ends"])

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [transfer(*row, codec(model)) for row in zip(b["body"], b["size"], b["starts"], b["ends"])]
            yield pd.DataFrame({"text_key": b["text_key"], "n": b["n"], "starts": b["starts"], "matrix": [m.ravel() for m in found]})

    def choose(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("n")
        states = [pairs(s) for s in chunks["starts"]]
        found = resolve([m.reshape(len(s), -1) for m, s in zip(chunks["matrix"], states)]) if len(chunks) > 1 else []
        entry = [FREE, *(s[i] for s, i in zip(states[1:], found))]
        return pd.DataFrame({"text_key": chunks["text_key"], "n": chunks["n"], "entry": [list(e) for e in entry],
                             "leave": [list(e) for e in [*entry[1:], FREE]]})

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for first in range(0, len(b), AT_ONCE):
                part = b.iloc[first:first + AT_ONCE]
                ids = [np.array(codec(model).between(body, tuple(map(int, entry)), tuple(map(int, leave)), n), dtype=np.int32)
                       for body, n, entry, leave in zip(part["body"], part["size"], part["entry"], part["leave"])]
                yield pd.DataFrame({"text_key": part["text_key"], "n": part["n"], "ids": ids})

    # Long texts are few bytes but much work, so their tasks must not be merged.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = saved(texts.repartition(tasks, "text_key").mapInPandas(split, CHUNKS), "chunks")
    chosen = chunks.mapInPandas(matrices, "text_key binary, n int, starts array<int>, matrix array<double>")
    chosen = chosen.groupBy("text_key").applyInPandas(choose, "text_key binary, n int, entry array<int>, leave array<int>")
    joined = chunks.select("text_key", "n", "body", "size").join(chosen, ["text_key", "n"])
    written = joined.mapInPandas(write, "text_key binary, n int, ids array<int>")
    return written.groupBy("text_key").agg(F.flatten(F.array_sort(F.collect_list(F.struct("n", "ids")))["ids"]).alias("ids"))


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", into: str = "ids", chunk: int = CHUNK) -> DataFrame:
    """``docs`` with an array column ``into`` of piece ids, as the model encodes each whole text.

    Texts longer than ``chunk`` characters are encoded in parallel chunks, once
    for all copies. Null and empty texts have no ids. An existing column ``into``
    is replaced.
    """

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        # Compact arrays: a batch of ids takes eight times the memory as lists.
        return pd.Series([np.array(codec(model).model.encode(t or ""), dtype=np.int32) for t in texts], dtype=object)

    hand_over_in_parts(docs.sparkSession)
    # Called non-deterministic only so that Spark never encodes a text twice.
    docs = docs.drop(into)
    long = F.coalesce(F.length(text) > chunk, F.lit(False))
    key, found = F.unhex(F.sha2(F.col(text), 256)), unused(docs, "_key")
    whole = docs.filter(long)
    distinct = whole.select(key.alias("text_key"), F.col(text).alias("text")).dropDuplicates(["text_key"])
    encoded = encode_long(distinct, model, chunk).select(F.col("text_key").alias(found), F.col("ids").alias(into))
    short = docs.filter(~long).withColumn(into, encode.asNondeterministic()(F.col(text)))
    return short.unionByName(whole.join(encoded, key == F.col(found)).drop(found))


def decode_pieces(docs: DataFrame, model: bytes, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text of the piece ids in ``ids``; null or no ids give an empty text."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([codec(model).model.decode(r.tolist()) if r is not None and len(r) else "" for r in rows], dtype=object)

    hand_over_in_parts(docs.sparkSession)
    return docs.withColumn(into, decode(F.col(ids)))
