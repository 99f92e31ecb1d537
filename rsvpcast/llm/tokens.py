"""Token counts of documents and of their sections or fields.

A document is encoded once as a whole. Its tokens' places are then joined with
the places of its parts, so the parts' counts add up to the document's. A
token that reaches over a boundary counts for the part that holds its start.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How texts are divided before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RESULT = "tokens long, parts array<int>, crossing int"


def rank_file(path: str | None = None) -> bytes:
    """A byte-pair rank file; by default one from the folder in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file and the number of bytes of each token."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(table.values()) + 1, dtype=np.int64)
    for token, rank in table.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), sizes


def attribute(parts: list[str], ranks: bytes) -> tuple[int, list[int], int]:
    """Tokens of the joined parts: their number, each part's share, and how many cross a boundary."""
    encoder, sizes = encoding(ranks)
    ids = np.array(encoder.encode_ordinary("".join(parts)), dtype=np.int64)
    ends = np.cumsum(sizes[ids]) if len(ids) else ids
    part_ends = np.cumsum([len(p.encode("utf-8", "replace")) for p in parts] or [0])
    first = np.searchsorted(part_ends, ends - sizes[ids], side="right")
    last = np.searchsorted(part_ends, ends - 1, side="right")
    return len(ids), np.bincount(first, minlength=len(parts))[:len(parts)].tolist(), int((first != last).sum())


def count_section_tokens(docs: DataFrame, ranks: bytes, text: str = "text", into: str = "counts") -> DataFrame:
    """``docs`` with a struct column ``into``: tokens, parts (one count per line), crossing.

    A line's break belongs to it. Null and empty texts have no tokens and no
    lines. An existing column ``into`` is replaced.
    """

    @F.pandas_udf(RESULT)
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = [attribute((t or "").split("\n"), ranks) if not t or "\n" not in t else
                attribute([line + "\n" for line in t.split("\n")[:-1]] + [t.rsplit("\n", 1)[1]], ranks) for t in texts]
        return pd.DataFrame([(n, parts if n else [], crossing) for n, parts, crossing in rows], columns=["tokens", "parts", "crossing"])

    return docs.withColumn(into, count(F.col(text)))


def count_field_tokens(docs: DataFrame, ranks: bytes, fields: list[str], into: str = "counts") -> DataFrame:
    """Like :func:`count_section_tokens`, for a document made of ``fields`` in that order."""

    @F.pandas_udf(RESULT)
    def count(rows: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([attribute([v or "" for v in row], ranks) for row in rows], columns=["tokens", "parts", "crossing"])

    return docs.withColumn(into, count(F.array(*(F.col(f).cast("string") for f in fields))))
