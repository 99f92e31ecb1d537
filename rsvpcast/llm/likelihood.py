"""Log-probability of texts under a recurrent language model.

The output is factored by word class: a gated recurrent network predicts the
class of the next word from everything before it, and a word's share of its class
comes from the counts of the whole training corpus. Documents of any length are
scored in full, because the state carries over from window to window.

Network and classes learn from every training text. Tasks train on their own
texts in turns; after each turn their weights are averaged.

Words are runs of non-blank characters with A-Z in lower case; every text ends
with one end token, written as an empty word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpcast.llm.common import hand_over_in_parts, saved

CLASSES = 48
HIDDEN = 24
SMOOTHING = 0.1
# Words that every task knows the counts of; the others' counts are joined.
COMMON = 100_000
# Words with a class of their own; the others share the class of their ending. As many
# endings at most have a class of their own.
FREQUENT = 3_000
END = ""
# Neighbours up to this distance tell which words are alike; they are counted in
# CONTEXTS groups.
NEAR = 3
CONTEXTS = 128
# How often tasks average their weights, and the least number of words for a task.
TURNS = 8
TASK_WORDS = 500_000
# Smaller corpora are repeated until the network has seen about this many words.
LEAST_WORDS = 1_200_000
# Parts in which the tasks' numbers are added up.
SHARES = 16


def words(text: str | None) -> list[str]:
    """The words of a text and its end token. Only ASCII letters and blanks are special."""
    return [w.decode("utf-8") for w in (text or "").encode("utf-8", "replace").lower().split()] + [END]


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each word, and the end token, occurs in all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for value in batch["text"]:
                found.update(words(value))
            yield pd.DataFrame({"word": list(found.keys()), "n": list(found.values())})

    return docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_words(counts: DataFrame, most: int = COMMON) -> dict[str, int]:
    """The most frequent words with their counts, at most ``most``.

    A histogram of the counts' magnitudes gives the least count to collect, so no
    task sends more than its share.
    """
    magnitude = F.floor(F.log2("n") * 8).cast("int")
    sizes = {r[0]: r[1] for r in counts.groupBy(magnitude).count().collect()}
    kept, least = 0, None
    for level in sorted(sizes, reverse=True):
        kept += sizes[level]
        if kept > most:
            break
        least = level
    return {} if least is None else {r["word"]: r["n"] for r in counts.filter(magnitude >= least).collect()}


@dataclass
class WordClasses:
    """Classes by word for frequent words and by ending for all others."""

    known: dict[str, int]
    memo: dict[str, int] = field(default_factory=dict)

    def unit(self, word: str) -> str:
        return word if word in self.known else " " + word[-2:]

    def of(self, text_words: list[str]) -> np.ndarray:
        memo = self.memo
        if len(memo) > 500_000:
            memo.clear()
        for word in (w for w in set(text_words) if w not in memo):
            memo[word] = self.known.get(self.unit(word), 0)
        return np.fromiter(map(memo.__getitem__, text_words), dtype=np.int64, count=len(text_words))


def ranked(counts: dict[str, int]) -> list[str]:
    return sorted(counts, key=lambda w: (-counts[w], w))


def learn_units(counts: DataFrame, common: dict[str, int]) -> WordClasses:
    """Numbers for frequent words and endings: 0 for all others, 1 for the end token, then by count."""
    frequent = [w for w in ranked(common)[:FREQUENT] if w != END]
    rest = counts.filter(~F.col("word").isin([*frequent, END]))
    endings = rest.groupBy(F.concat(F.lit(" "), F.right("word", F.lit(2))).alias("word")).agg(F.sum("n").alias("n"))
    found = {w: common[w] for w in frequent} | common_words(endings, FREQUENT)
    return WordClasses({END: 1} | {u: i for i, u in enumerate(ranked(found), 2)})


def number_texts(docs: DataFrame, text: str, units: WordClasses) -> DataFrame:
    """(turn, units): the unit numbers of each text as 16-bit integers, dealt over the turns."""

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = 0
        for batch in batches:
            found = [units.of(words(t)).astype(np.uint16).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"turn": (done + np.arange(len(found))) % TURNS, "units": found})
            done += len(found)

    return docs.select(F.col(text).alias("text")).mapInPandas(number, "turn int, units binary")


def in_shares(vector: np.ndarray) -> pd.DataFrame:
    """A task's numbers as rows for :func:`summed`."""
    return pd.DataFrame({"at": range(SHARES), "numbers": [v.astype(np.float64).tobytes() for v in np.array_split(vector, SHARES)]})


def summed(shares: DataFrame) -> np.ndarray:
    """The sum of all tasks' vectors; only the sum reaches the driver."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(v) for v in rows["numbers"])
        return pd.DataFrame({"at": rows["at"].iloc[:1], "numbers": [total.tobytes()]})

    found = shares.groupBy("at").applyInPandas(add, "at int, numbers binary").collect()
    return np.concatenate([np.frombuffer(x["numbers"]) for x in sorted(found, key=lambda x: x["at"])])


def count_neighbours(numbered: DataFrame, n_units: int) -> np.ndarray:
    """How often each unit stands near units of each context group, in all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_units * CONTEXTS)
        for batch in batches:
            flat = np.frombuffer(b"".join(batch["units"]), dtype=np.uint16).astype(np.int64)
            place = np.cumsum(flat == 1) - (flat == 1)  # the text that a word belongs to
            for apart in range(1, NEAR + 1):
                same = place[apart:] == place[:-apart]
                a, b = flat[:-apart][same], flat[apart:][same]
                for one, other in ((a, b), (b, a)):
                    total += np.bincount(one * CONTEXTS + other % CONTEXTS, minlength=len(total))
        yield in_shares(total)

    return summed(numbered.select("units").mapInPandas(count, "at int, numbers binary")).reshape(n_units, CONTEXTS)


def learn_classes(near: np.ndarray) -> np.ndarray:
    """The class of each unit: units with like neighbours share one."""
    m = np.sqrt(near[2:])
    m /= np.linalg.norm(m, axis=0, keepdims=True) + 1e-6
    _, axes = np.linalg.eigh(m.T @ m)
    points = m @ axes[:, -16:]
    points /= np.linalg.norm(points, axis=1, keepdims=True) + 1e-6
    nearest = np.zeros(len(points), dtype=np.int64)
    if len(points):
        count = min(CLASSES - 1, len(points))
        centres = points[np.linspace(0, len(points) - 1, count).astype(int)]
        for _ in range(15):
            nearest = (points @ centres.T).argmax(axis=1)
            for k in range(count):
                if (nearest == k).any():
                    centres[k] = points[nearest == k].mean(axis=0)
            centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-6
        nearest = (points @ centres.T).argmax(axis=1)
    return np.concatenate([[0, CLASSES - 1], nearest])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class GatedNetwork:
    """A gated recurrent unit over word classes with a softmax over the next class."""

    def __init__(self, seed: int = 11):
        r = np.random.default_rng(seed)
        scale = HIDDEN ** -0.5
        # Inputs are the previous class; the last row stands for the start of a text.
        self.weights = {
            "input": r.normal(0, 0.3, (CLASSES + 1, 3 * HIDDEN)), "gates": r.normal(0, scale, (HIDDEN, 2 * HIDDEN)),
            "new": r.normal(0, scale, (HIDDEN, HIDDEN)), "output": r.normal(0, scale, (HIDDEN, CLASSES)), "bias": np.zeros((1, CLASSES))}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self.means = {k: np.zeros_like(v) for k, v in self.weights.items()}
        self.squares = {k: np.zeros_like(v) for k, v in self.weights.items()}
        self.updates = 0.0

    def state(self) -> np.ndarray:
        """Everything that training changes, as one vector."""
        return np.concatenate([*(v.ravel() for part in (self.weights, self.means, self.squares) for v in part.values()), [self.updates]])

    def restore(self, state: np.ndarray) -> None:
        at = 0
        for part in (self.weights, self.means, self.squares):
            for k, v in part.items():
                part[k] = state[at:at + v.size].reshape(v.shape).astype(np.float32)
                at += v.size
        self.updates = float(state[at])

    def step(self, before: np.ndarray, h: np.ndarray):
        w = self.weights
        x = w["input"][before]
        gates = sigmoid(x[:, :2 * HIDDEN] + h @ w["gates"])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN:] + (reset * h) @ w["new"])
        return keep * h + (1 - keep) * new, gates, new

    def log_softmax(self, h: np.ndarray) -> np.ndarray:
        z = h @ self.weights["output"] + self.weights["bias"]
        z -= z.max(axis=1, keepdims=True)
        return z - np.log(np.exp(z).sum(axis=1, keepdims=True))

    def train(self, stream: np.ndarray, rate: float = 0.01, window: int = 24) -> None:
        """Truncated backpropagation over all of a stream of classes in which texts end with the end class.

        The stream is cut into lanes that are read side by side. Each starts with the
        last class of the one before; the last lane is filled up from the start.
        """
        lanes = max(1, min(len(stream) // window, max(128, min(512, len(stream) // (100 * window)))))
        length = -(-len(stream) // lanes)
        rows = np.take(stream, np.arange(lanes)[:, None] * length + np.arange(-1, length), mode="wrap")
        h = np.zeros((lanes, HIDDEN), dtype=np.float32)
        for at in range(0, length, window):
            h, slopes = self.slopes(rows[:, at:at + window + 1], h)
            self.updates += 1
            for k, g in slopes.items():
                self.means[k] = 0.9 * self.means[k] + 0.1 * g
                self.squares[k] = 0.99 * self.squares[k] + 0.01 * g * g
                mean, square = self.means[k] / (1 - 0.9**self.updates), self.squares[k] / (1 - 0.99**self.updates)
                self.weights[k] -= rate * mean / (np.sqrt(square) + 1e-6)

    def slopes(self, part: np.ndarray, h: np.ndarray):
        """State after a window of classes, and the loss's slope for each weight."""
        w, past, states = self.weights, [], []
        for t in range(part.shape[1] - 1):
            fresh = part[:, t] == CLASSES - 1
            before = np.where(fresh, CLASSES, part[:, t])
            h = np.where(fresh[:, None], np.float32(0), h)
            after, gates, new = self.step(before, h)
            past.append((before, fresh, h, gates, new))
            states.append(after)
            h = after
        every = np.concatenate(states)
        d = np.exp(self.log_softmax(every))
        d[np.arange(len(d)), part[:, 1:].T.ravel()] -= 1
        d /= len(d)
        g = {k: np.zeros_like(v) for k, v in w.items()}
        g["output"] += every.T @ d
        g["bias"] += d.sum(axis=0)
        ahead = (d @ w["output"].T).reshape(len(past), *h.shape)
        back, inputs = np.zeros_like(h), np.zeros((len(past), len(h), 3 * HIDDEN), dtype=h.dtype)
        for t in range(len(past) - 1, -1, -1):
            _, fresh, h0, gates, new = past[t]
            back = back + ahead[t]
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            d_new = back * (1 - keep) * (1 - new * new)
            d_held = d_new @ w["new"].T
            d_gates = np.hstack([back * (h0 - new), d_held * h0]) * gates * (1 - gates)
            g["new"] += (reset * h0).T @ d_new
            g["gates"] += h0.T @ d_gates
            inputs[t, :, :2 * HIDDEN], inputs[t, :, 2 * HIDDEN:] = d_gates, d_new
            back = back * keep + d_held * reset + d_gates @ w["gates"].T
            back[fresh] = 0
        chosen = np.concatenate([p[0] for p in past])[:, None] == np.arange(CLASSES + 1)
        g["input"] += chosen.astype(h.dtype).T @ inputs.reshape(len(chosen), -1)
        return h, g

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each whole sequence of classes."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        sizes = np.array([len(texts[i]) for i in order])
        flat = np.concatenate([texts[i] for i in order])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        total, h = np.zeros(len(texts)), np.zeros((len(texts), HIDDEN), dtype=np.float32)
        before = np.full(len(texts), CLASSES)
        for t in range(sizes[0]):
            active = int(np.searchsorted(-sizes, -t, side="left"))  # texts that still have a word here
            h = self.step(before[:active], h[:active])[0]
            before = flat[starts[:active] + t]
            total[:active] += self.log_softmax(h)[np.arange(active), before]
        result = np.empty(len(texts))
        result[order] = total
        return result


def train_network(numbered: DataFrame, class_of: np.ndarray, n_train: int) -> GatedNetwork:
    """A network that has seen every text of ``numbered``, which hold ``n_train`` words, at least once.

    Each turn takes a part of the texts of every task; in a small corpus it takes all of them.
    """
    network = GatedNetwork()
    passes = -(-LEAST_WORDS // n_train)
    turns = TURNS if passes == 1 else min(passes, TURNS)
    repeats = -(-passes // turns) if passes > 1 else 1
    for turn in range(turns):
        state, rate = network.state(), 0.01 * (1 - turn / turns)

        def train(batches: Iterator[pd.DataFrame], state=state, rate=rate) -> Iterator[pd.DataFrame]:
            own, seen = GatedNetwork(), 0
            own.restore(state)
            for batch in batches:
                stream = class_of[np.frombuffer(b"".join(batch["units"]), dtype=np.uint16)]
                for _ in range(repeats if len(stream) else 0):
                    own.train(stream, rate)
                seen += len(stream)
            if seen:
                yield in_shares(np.append(own.state(), 1.0) * seen)

        texts = numbered.filter(F.col("turn") == turn) if passes == 1 else numbered
        total = summed(texts.select("units").coalesce(max(1, n_train // TASK_WORDS)).mapInPandas(train, "at int, numbers binary"))
        network.restore(total[:-1] / total[-1])
    return network


RESULT = "n_tokens long, classes double, counted double, known long, rare array<string>"


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text", into: str = "likelihood") -> DataFrame:
    """``docs`` without ``text``, with a struct ``into``: n_tokens, n_known, train_tokens, base_score, score.

    Scores are log10 probabilities. ``base_score`` is that of smoothed word counts
    alone. Word counts, word classes and the network learn from all texts of
    ``training``. A null or empty text is its end token. With no training text every
    word is unknown.
    """
    counts = saved(count_words(training, text), "word-counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_train, n_words = int(totals[0]), int(totals[1])
    common = common_words(counts)
    units = learn_units(counts, common)
    class_of, network = np.array([0, CLASSES - 1]), GatedNetwork()
    if n_train:
        numbered = saved(number_texts(training, text, units), "numbered-texts")
        class_of = learn_classes(count_neighbours(numbered.coalesce(max(1, n_train // TASK_WORDS)), len(units.known) + 1))
        network = train_network(numbered, class_of, n_train)
    classes = WordClasses({u: int(class_of[i]) for u, i in units.known.items()})

    in_class = F.pandas_udf(lambda w: pd.Series(classes.of(list(w))), "long")
    sums = counts.groupBy(in_class("word").alias("class")).agg(F.sum(F.col("n") + SMOOTHING).alias("total")).collect()
    # Each class also has room for one unknown word.
    share = np.full(CLASSES, SMOOTHING)
    for row in sums:
        share[row["class"]] += row["total"]
    share = np.log10(share)

    @F.pandas_udf(RESULT)
    def score(column: pd.Series) -> pd.DataFrame:
        split = [words(t) for t in column]
        found = [classes.of(t) for t in split]
        ahead = network.score(found) / np.log(10)
        rows = []
        for t, c, a in zip(split, found, ahead):
            rare = [w for w in t if w not in common]
            n = np.array([common[w] for w in t if w in common], dtype=float)
            rows.append((len(t), a - share[c].sum(), np.log10(n + SMOOTHING).sum(), len(n), rare))
        return pd.DataFrame(rows, columns=["n_tokens", "classes", "counted", "known", "rare"])

    others = [c for c in docs.columns if c not in (text, into)]
    scored = docs.select(*others, score.asNondeterministic()(F.col(text)).alias("_s")).withColumn("_row", F.monotonically_increasing_id())
    # The network holds a state and the odds of every class for each text of a batch.
    hand_over_in_parts(docs.sparkSession)
    scored = saved(scored, "scored")
    rare = scored.select("_row", F.explode("_s.rare").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("_row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("_sum"), F.count("n").alias("_known"))
    counted = F.col("_s.counted") + F.coalesce("_sum", F.lit(0.0))
    result = F.struct(
        F.col("_s.n_tokens").alias("n_tokens"), (F.col("_s.known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (counted - F.col("_s.n_tokens") * float(np.log10(n_train + SMOOTHING * (n_words + 1)))).alias("base_score"),
        (counted + F.col("_s.classes")).alias("score"))
    return scored.join(rare, "_row", "left").select(*others, result.alias(into))
