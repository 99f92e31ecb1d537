"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Only positive examples are confirmed; everything else is a mixture. The
classifier is linear over the distinct words of a text and their beginnings, and
minimises the non-negative positive-unlabelled risk: the share of toxic text
(the class prior) corrects the unlabelled examples' loss, which is kept from
turning negative.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpcast.llm.common import bounded_sample

WORD = re.compile(r"[^\W\d_]+")
BITS = 18
# Lengths of the word beginnings that stand for all words formed from one stem.
STEMS = (4, 5, 6)


def word_features(word: str) -> set[int]:
    """Hashed features of a word: itself and its beginnings."""
    parts = {"=" + word} | {word[:n] for n in STEMS if len(word) >= n}
    return {zlib.crc32(p.encode("utf-8", "replace")) & ((1 << BITS) - 1) for p in parts}


def text_features(text: str | None) -> np.ndarray:
    """The distinct features of a whole text, sorted."""
    found = set()
    for word in set(WORD.findall((text or "").lower())):
        found |= word_features(word)
    return np.array(sorted(found), dtype=np.int32)


def screen(positive: list[np.ndarray], unlabelled: list[np.ndarray], least: int) -> np.ndarray:
    """Features whose share of positives differs by at least five standard errors."""
    size = 1 << BITS
    p, u = (np.bincount(np.concatenate([*rows, []]).astype(int), minlength=size) for rows in (positive, unlabelled))
    n_p, n_u = max(len(positive), 1), max(len(unlabelled), 1)
    pooled = (p + u) / (n_p + n_u)
    gap = np.abs(p / n_p - u / n_u) / np.sqrt(pooled * (1 - pooled) * (1 / n_p + 1 / n_u) + 1e-12)
    return (gap >= 5) & (p + u >= least)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    known: dict[str, float] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic; a feature counts once per text."""
        hits = set()
        for word in set(WORD.findall((text or "").lower())):
            found = self.known.get(word)
            if found is None:
                if len(self.known) > 500_000:  # a memo, bounded in memory
                    self.known.clear()
                found = self.known[word] = tuple(f for f in word_features(word) if self.weights[f])
            if found:
                hits.update(found)
        z = self.bias + sum(self.weights[f] for f in sorted(hits))
        return float(1 / (1 + np.exp(-np.clip(z, -50, 50))))


def fit_nnpu(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
             steps: int = 300, rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Minimise the non-negative PU risk with the logistic loss by full-batch Adam steps."""
    keep = screen(positive, unlabelled, least=5)
    rows = [r[keep[r]] for r in positive + unlabelled]
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    ids = np.concatenate([*rows, []]).astype(int)
    is_p = np.arange(len(rows)) < len(positive)
    n_p, n_u = max(len(positive), 1), max(len(unlabelled), 1)
    w, b = np.zeros(1 << BITS), np.log(prior / (1 - prior))
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        z = np.bincount(owner, weights=w[ids], minlength=len(rows)) + b
        s = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
        # Loss of calling a text clean is -log(1 - s); its slope is s.
        clean = np.logaddexp(0, z)
        negative_risk = clean[~is_p].sum() / n_u - prior * clean[is_p].sum() / n_p
        corrected = np.where(is_p, -prior * s / n_p, s / n_u)
        if negative_risk >= 0:
            slope = corrected + np.where(is_p, prior * (s - 1) / n_p, 0)
        else:
            slope = -corrected
        g = np.append(np.bincount(ids, weights=slope[owner], minlength=len(w)) + decay * w, slope.sum())
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        move = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1] * keep, b - move[-1]
    return ToxicityModel(w, float(b))


def fit_toxicity_model(docs: DataFrame, confirmed: DataFrame, prior: float, text: str = "text", key: str = "doc_id",
                       positives: int = 1500, unlabelled: int = 4000) -> ToxicityModel:
    """Learn from ``docs`` (unlabelled) and the documents whose keys are in ``confirmed``.

    ``prior`` is the share of toxic documents in ``docs``. ``positives`` and
    ``unlabelled`` bound the documents used for the fit. Without any
    confirmed document every score is the prior.
    """
    features = F.udf(lambda t: text_features(t).tobytes(), "binary")
    base = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def sample(rows: DataFrame, size: int) -> list[np.ndarray]:
        picked = bounded_sample(rows, size, key="key").select(features("text").alias("ids")).collect()
        return [np.frombuffer(r["ids"], dtype=np.int32) for r in picked]

    prior = min(max(prior, 1e-4), 0.9)
    known = bounded_sample(confirmed.select(F.col(key).alias("key")), positives, key="key").distinct().collect()
    known = [r["key"] for r in known if r["key"] is not None]
    if not known:
        return ToxicityModel(np.zeros(1 << BITS), float(np.log(prior / (1 - prior))))
    return fit_nnpu(sample(base.filter(F.col("key").isin(known)), positives), sample(base, unlabelled), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``into``: the probability (0 to 1) that the whole text is toxic.

    A null text counts as an empty one, which has the model's score for no
    evidence. Equal texts get equal scores; an existing column ``into`` is replaced.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn(into, score(F.col(text)))
