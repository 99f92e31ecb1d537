"""Language identification in two steps: family first, then language.

Languages with similar letter trigrams form a family. Linear support vector
machines separate every pair of families; within the winning family another
set separates every pair of languages. All of them share one pass over the
trigrams of the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpcast.llm.common import bounded_sample

UNDETERMINED = "und"
BITS = 14
RESULT = "lang string, score double"
# Code points hashed at once; bounds a task's memory for any length of text.
BLOCK = 1 << 20


def trigram_ids(text: str) -> np.ndarray:
    """Hashed letter trigrams of lower-cased ``text``; every non-letter is a blank."""
    codes = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "replace"), dtype=np.uint32)
    letters = (codes >= 192) | ((codes >= 97) & (codes <= 122))
    codes = np.where(letters, codes, np.uint32(32))
    mixed = codes[:-2] * np.uint32(2654435761) + codes[1:-1] * np.uint32(40503) * np.uint32(65599) + codes[2:] * np.uint32(2246822519)
    ids = mixed >> np.uint32(32 - BITS)
    return ids[(codes[1:-1] != 32)]


def trigram_sums(text: str, weights: np.ndarray) -> np.ndarray:
    """Mean of the rows of ``weights`` over the trigrams of the whole text."""
    total, n = np.zeros(weights.shape[1]), 0
    for start in range(0, len(text), BLOCK):
        ids = trigram_ids(text[start:start + BLOCK])
        total += np.bincount(ids, minlength=1 << BITS) @ weights if len(ids) > 1 << BITS else weights[ids].sum(axis=0)
        n += len(ids)
    return total / max(n, 1)


def fit_svm(x: np.ndarray, sign: np.ndarray, cost: float = 10.0, sweeps: int = 15) -> np.ndarray:
    """Weights (bias last) of a linear SVM by dual coordinate descent."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, alpha, norms = np.zeros(x.shape[1]), np.zeros(len(x)), (x * x).sum(axis=1)
    order = np.random.default_rng(7)
    for _ in range(sweeps):
        for i in order.permutation(len(x)):
            step = np.clip(alpha[i] - (sign[i] * (w @ x[i]) - 1) / norms[i], 0, cost) - alpha[i]
            if step:
                alpha[i] += step
                w += step * sign[i] * x[i]
    return w


def group_families(profiles: np.ndarray, count: int) -> list[list[int]]:
    """Merge groups of languages until ``count`` families remain.

    Each step joins the two groups whose union adds the least squared distance to
    the group means (Ward's criterion).
    """
    groups = [[i] for i in range(len(profiles))]

    def spread(pair):
        a, b = groups[pair[0]], groups[pair[1]]
        gap = profiles[a].mean(axis=0) - profiles[b].mean(axis=0)
        return len(a) * len(b) / (len(a) + len(b)) * (gap @ gap)

    while len(groups) > count:
        a, b = min(combinations(range(len(groups)), 2), key=spread)
        groups[a] += groups.pop(b)
    return groups


@dataclass
class LanguageModel:
    """``duels``: (level, side a, side b) for each column of ``weights``.

    Level -1 compares families, level f two languages of family f.
    """

    languages: list[str]
    families: list[list[int]]
    duels: list[tuple[int, int, int]]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        margins = trigram_sums(text, self.weights) + self.bias if self.duels else np.zeros(0)
        family, sure = self._winner(-1, range(len(self.families)), margins)
        language, sure_within = self._winner(family, self.families[family], margins)
        return self.languages[language], sure * sure_within

    def _winner(self, level: int, sides, margins: np.ndarray) -> tuple[int, float]:
        """The side with most won duels (ties: larger margins) and its mean confidence."""
        won = {s: [0, 0.0, 0.0, 0] for s in sides}
        for (at, a, b), margin in zip(self.duels, margins):
            if at == level:
                for side, m in ((a, margin), (b, -margin)):
                    won[side][0] += m > 0
                    won[side][1] += m
                    won[side][2] += 1 / (1 + np.exp(-np.clip(3 * m, -30, 30)))
                    won[side][3] += 1
        best = max(won, key=lambda s: (won[s][0], won[s][1], -s))
        return best, float(won[best][2] / won[best][3]) if won[best][3] else 1.0


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                       per_language: int = 150, families: int | None = None) -> LanguageModel:
    """Learn families and their classifiers from labelled documents.

    ``per_language`` bounds the documents used of each language. ``families``
    defaults to the square root of the number of languages. Rows without a
    language, or whose text has no letter, teach nothing.
    """
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    labelled = labelled.filter("lang is not null and text is not null")
    units = F.udf(lambda t: np.bincount(np.concatenate([trigram_ids(t[i:i + BLOCK]) for i in range(0, len(t), BLOCK)] or [[]]).astype(int),
                                        minlength=1 << BITS).astype(np.float32).tobytes(), "binary")
    rows = bounded_sample(labelled, per_language, "lang", "key").select("lang", units("text").alias("counts")).collect()
    rows = [(r["lang"], np.frombuffer(r["counts"], dtype=np.float32)) for r in rows]
    rows = [(name, c / c.sum()) for name, c in rows if c.sum() > 0]
    languages = sorted({name for name, _ in rows})
    if not languages:
        return LanguageModel([], [], [], np.zeros((1 << BITS, 0)), np.zeros(0))
    x = np.array([c for _, c in rows])
    y = np.array([languages.index(name) for name, _ in rows])
    scale = 1 / (np.sqrt(x.mean(axis=0)) + 1e-3)
    groups = group_families(np.array([x[y == i].mean(axis=0) for i in range(len(languages))]) * scale,
                            families or max(1, round(len(languages) ** 0.5)))
    family_of = np.array([next(f for f, g in enumerate(groups) if i in g) for i in range(len(languages))])
    duels = [(-1, a, b) for a, b in combinations(range(len(groups)), 2)]
    duels += [(f, a, b) for f, g in enumerate(groups) for a, b in combinations(g, 2)]
    weights, bias = np.zeros((1 << BITS, len(duels))), np.zeros(len(duels))
    for column, (level, a, b) in enumerate(duels):
        side = family_of[y] if level < 0 else y
        use = (side == a) | (side == b)
        w = fit_svm(x[use] * scale, np.where(side[use] == a, 1.0, -1.0))
        weights[:, column], bias[column] = w[:-1] * scale, w[-1]
    return LanguageModel(languages, groups, duels, weights, bias)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into`` (lang, score from 0 to 1).

    A null text, an empty one and one without any letter get ``und`` and score 0.
    Equal texts get equal results; an existing column ``into`` is replaced.
    """

    @F.pandas_udf(RESULT)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return docs.withColumn(into, predict(F.col(text)))
