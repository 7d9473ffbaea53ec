"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

The network reads windows of words.  Each word enters by its word and its character
evidence: how much more often toxic training texts contain that word, and the five-letter
pieces of it, than clean ones do.  The character part recognises inflected or unseen forms.
A text scores as high as its worst window; windows overlap and cover the whole text.

Everything is trained in numpy on a bounded sample of labelled texts (MAX_TEXTS of at most
MAX_CHARS characters).  Evidence for a training text comes from the other folds only, so the
network learns how far evidence can be trusted on texts it has not seen.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrack.llm.columns import with_batch_columns

MAX_TEXTS, MAX_CHARS = 6_000, 20_000
WINDOW, STRIDE = 32, 24
HIDDEN, INPUTS = 8, 3
FOLDS, STEPS, BATCH = 5, 500, 128
KNOWN_WORDS = 400_000  # words a worker remembers before it starts afresh
_WORD = re.compile(r"\w+").findall


def pieces(word: str) -> list[str]:
    """Five-letter pieces of a word with its ends marked; a short word is one piece."""
    marked = f"<{word}>"
    return [marked[i : i + 5] for i in range(max(1, len(marked) - 4))]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Two gated recurrent layers (forwards, backwards), attention pooling, one output."""

    def __init__(self, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.p |= {f"w{side}": draw(INPUTS, 3 * HIDDEN), f"u{side}": draw(HIDDEN, 3 * HIDDEN),
                       f"c{side}": np.zeros(3 * HIDDEN, np.float32)}

    def _layer(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """States after each step of x (steps, rows, inputs), and what backpropagation needs."""
        h, trace, n = np.zeros((x.shape[1], HIDDEN), np.float32), [], 2 * HIDDEN
        states = np.empty((*x.shape[:2], HIDDEN), np.float32)
        inputs = x @ self.p[f"w{side}"] + self.p[f"c{side}"]
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            past = h @ self.p[f"u{side}"]
            gates = _sigmoid(inputs[t, :, :n] + past[:, :n])
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(inputs[t, :, n:] + reset * past[:, n:])
            trace.append((t, h, keep, reset, new, past[:, n:]))
            h = keep * h + (1 - keep) * new
            states[t] = h
        return states, trace

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Logit of each window in x (rows, steps, inputs)."""
        x = np.ascontiguousarray(x.transpose(1, 0, 2))
        (a, ta), (b, tb) = self._layer(x, "f"), self._layer(x, "b")
        states = np.concatenate([a, b], axis=2)
        weight = states @ self.p["attend"]
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight[:, :, None] * states).sum(axis=0)
        return pooled @ self.p["out"] + self.p["bias"], (x, states, weight, pooled, ta, tb)

    def gradients(self, wrong: np.ndarray, trace: tuple) -> dict[str, np.ndarray]:
        """Gradients of the loss whose derivative by each logit is ``wrong``."""
        x, states, weight, pooled, *layers = trace
        g = {"out": pooled.T @ wrong, "bias": wrong.sum(keepdims=True)}
        by_pooled = wrong[:, None] * self.p["out"]
        by_weight = (states * by_pooled).sum(axis=2)
        by_score = weight * (by_weight - (weight * by_weight).sum(axis=0))
        g["attend"] = np.einsum("tr,trh->h", by_score, states)
        by_states = weight[:, :, None] * by_pooled + by_score[:, :, None] * self.p["attend"]
        for side, layer, part in zip("fb", layers, (slice(HIDDEN), slice(HIDDEN, None)), strict=True):
            w, u, c = (np.zeros_like(self.p[f"{k}{side}"]) for k in "wuc")
            later = np.zeros_like(layer[0][1])
            for t, h, keep, reset, new, past in reversed(layer):
                by_h = later + by_states[t, :, part]
                by_new = by_h * (1 - keep) * (1 - new**2)
                by_gates = np.concatenate([by_h * (h - new) * keep * (1 - keep), by_new * past * reset * (1 - reset)], axis=1)
                by_past = np.concatenate([by_gates, by_new * reset], axis=1)
                by_input = np.concatenate([by_gates, by_new], axis=1)
                w += x[t].T @ by_input
                u += h.T @ by_past
                c += by_input.sum(axis=0)
                later = by_h * keep + by_past @ self.p[f"u{side}"].T
            g |= {f"w{side}": w, f"u{side}": u, f"c{side}": c}
        return g

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = STEPS, seed: int = 12) -> None:
        """Adam on the logistic loss over random batches of windows."""
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), BATCH)
            logits, trace = self.forward(x[rows])
            rate = 0.02 * (1 - step / (steps + 1))
            for k, g in self.gradients(((_sigmoid(logits) - y[rows]) / BATCH).astype(np.float32), trace).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g**2
                self.p[k] = self.p[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)


@dataclass
class Model:
    """Evidence of words and pieces (absent: none) and the trained network."""

    words: dict[str, float]
    parts: dict[str, float]
    network: Network

    def inputs(self, word: str) -> tuple[float, float, float]:
        found = [self.parts.get(p, 0.0) for p in pieces(word)]
        return self.words.get(word, 0.0), max(found), sum(found) / len(found)


def windows(ids: np.ndarray) -> np.ndarray:
    """All windows of a text's word ids; the last is filled up with 0, no evidence."""
    n = max(0, -(-(len(ids) - WINDOW) // STRIDE))
    padded = np.zeros(n * STRIDE + WINDOW, dtype=ids.dtype)
    padded[: len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def _evidence(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Shrunken log odds of being toxic, above the usual ones; 0 where not incriminating."""
    p = (toxic + 3 * share) / (toxic + clean + 3)
    found = np.log(p / (1 - p)) - np.log(share / (1 - share))
    return np.where((toxic >= 2) & (found > 0.3), found, 0).astype(np.float32)


def train(texts: list[str], toxic: list[int]) -> Model:
    """Fit evidence and network.  Without both kinds of texts every score is the same."""
    y = np.array(toxic, dtype=np.float32)
    network = Network()
    if not len(y) or y.min() == y.max():
        network.p["out"][:] = 0
        network.p["bias"][:] = 4.0 if len(y) and y.min() else -4.0
        return Model({}, {}, network)
    words: dict[str, int] = {}
    read = [np.array([words.setdefault(w, len(words)) for w in _WORD(t.lower())], dtype=np.int64) for t in texts]
    names: dict[str, int] = {}
    own = [np.array([names.setdefault(p, len(names)) for p in pieces(w)]) for w in words]
    edges = np.concatenate([[0], np.cumsum([len(p) for p in own])])
    flat = np.concatenate(own) if own else np.zeros(0, np.int64)
    counts = [np.zeros((2, FOLDS, n)) for n in (len(words), len(names))]
    for i, ids in enumerate(read):
        present = np.unique(ids)
        counts[0][int(y[i]), i % FOLDS, present] += 1
        if len(present):
            counts[1][int(y[i]), i % FOLDS, np.unique(np.concatenate([own[w] for w in present]))] += 1
    share = float(y.mean())

    def inputs(left_out: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word, part = (
            _evidence(*(c[k].sum(axis=0) - (0 if left_out is None else c[k, left_out]) for k in (1, 0)), share)
            for c in counts)
        values = part[flat]
        table = np.stack([word, np.maximum.reduceat(values, edges[:-1]), np.add.reduceat(values, edges[:-1]) / np.diff(edges)], axis=1)
        return np.concatenate([np.zeros((1, INPUTS)), table]).astype(np.float32), word, part

    x, labels = [], []
    rng = np.random.default_rng(13)
    for fold in range(FOLDS if len(words) else 0):
        table, _, _ = inputs(fold)
        for i in range(fold, len(read), FOLDS):
            seen = table[windows(read[i] + 1)]
            # The most incriminated window decides; clean texts also show an ordinary one.
            worst = int(seen.sum(axis=(1, 2)).argmax())
            for k in {worst} if y[i] else {worst, int(rng.integers(len(seen)))}:
                x.append(seen[k])
                labels.append(y[i])
    if x:
        network.fit(np.stack(x), np.array(labels, dtype=np.float32))
    _, word, part = inputs(None) if len(words) else (None, np.zeros(0), np.zeros(0))
    return Model({w: float(word[i]) for w, i in words.items() if word[i]}, {p: float(part[i]) for p, i in names.items() if part[i]}, network)


class Reader(dict):
    """Word -> row of its inputs; row 0 is a word without evidence."""

    def __init__(self, model: Model) -> None:
        super().__init__()
        self.model, self.rows = model, [(0.0,) * INPUTS]

    def __missing__(self, word: str) -> int:
        found = self.model.inputs(word)
        self[word] = len(self.rows) if any(found) else 0
        if any(found):
            self.rows.append(found)
        return self[word]

    def scores(self, texts: list[str]) -> np.ndarray:
        """The highest window score of each text.  Windows without any evidence are all alike,
        so the network reads one of them for all."""
        if len(self) > KNOWN_WORDS:
            self.clear()
            self.rows = self.rows[:1]
        cut, owner = [np.zeros((1, WINDOW), np.int64)], []
        for i, text in enumerate(texts):
            found = windows(np.fromiter(map(self.__getitem__, _WORD(text.lower())), dtype=np.int64))
            found = found[found.any(axis=1)]
            cut.append(found)
            owner += [i] * len(found)
        ids, table = np.concatenate(cut), np.array(self.rows, dtype=np.float32)
        logits = np.concatenate([self.model.network.forward(table[ids[i : i + 2048]])[0] for i in range(0, len(ids), 2048)])
        best = np.full(len(texts), logits[0])
        # A text of incriminated windows only still ends no lower than an empty one.
        np.maximum.at(best, np.array(owner, dtype=np.int64), logits[1:])
        return _sigmoid(best.astype(np.float64))


def fit_sample(documents: DataFrame, labels: DataFrame) -> Model:
    """Train on a bounded sample of ``labels`` (doc_id, toxic), drawn by a hash of the id."""
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(MAX_TEXTS)
    )
    rows = (
        documents.select("doc_id", "text").where(F.length("text") <= MAX_CHARS)
        .join(F.broadcast(chosen), "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    )
    return train(rows["text"].to_pylist(), rows["toxic"].to_pylist())


def score(df: DataFrame, model: Model, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``score`` (0 to 1) for each whole text; NULL and empty texts get that of a text
    without evidence.  A column ``score`` of ``df`` is replaced."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    readers: list[Reader] = []  # one per worker, kept over its batches

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        if not readers:
            readers.append(Reader(shared.value))
        return {"score": pa.array(readers[0].scores(texts.to_pylist()))}

    return with_batch_columns(df, text, compute, "score double", keep_text)


def held_out() -> Column:
    """Whether a document's label is kept out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is never learned from."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = fit_sample(documents, spark.read.parquet(f"{root}/labels.parquet").where(~held_out()))
    return score(documents, model, keep_text=False).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
