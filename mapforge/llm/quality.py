"""Quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

Features are single words and word pairs as written, and runs of up to three word shapes. A shape tells
case, digits, closing punctuation and length, and whether the word repeats one just before; it lets the
model judge words it has never seen. Every n-gram is hashed into one weight table, and a text's score is
the sparse dot product of its n-gram frequencies with that table.

Training follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013), on a bounded
sample. Shards of the sample are trained in parallel and their weights averaged after each pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mapforge.llm.samples import labelled_sample
from mapforge.llm.text import Texts, Words, annotate, byte_set, mix, slices
from mapforge.session import checkpoint_dir

SIZE = 1 << 18
SHARDS = 4
#: Labelled documents of either class that training may use.
MOST_PER_CLASS = 4000

_UPPER, _DIGIT = byte_set((0x41, 0x5A)), byte_set((0x30, 0x39))
_LETTER = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def _count(flags: np.ndarray, words: Words) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int32)
    np.cumsum(flags, out=sums[1:])
    return sums[words.end] - sums[words.start]


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray, Words]:
    """Weight number and row of every n-gram of a slice."""
    words = Words(texts)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), words
    h, row = words.hashes(), words.row
    size = words.end - words.start
    upper, digits, letters = (_count(t[texts.data], words) for t in (_UPPER, _DIGIT, _LETTER))
    marks = size - letters - digits
    first_upper = _UPPER[texts.data[words.start]]
    repeats = np.zeros(len(h), np.int64)
    for back in (3, 2, 1):
        repeats[back:][(h[back:] == h[:-back]) & (row[back:] == row[:-back])] = back
    shape = (upper * 2 > letters).astype(np.int64) * (letters > 1) * 2 + first_upper
    for part, kinds in ((np.minimum(marks, 3), 4), (np.minimum(digits, 2), 3), (repeats, 4), (np.minimum(letters, 1), 2), (size > 25, 2)):
        shape = shape * kinds + part
    shape = mix(shape.astype(np.uint64) + np.uint64(1 << 40))
    found, rows = [h, shape], [row, row]
    for source, seed, most in ((h, 1, 2), (shape, 2, 3)):
        gram = source
        for n in range(2, most + 1):
            gram = gram[:-1] * np.uint64(0x9E3779B97F4A7C15 + 2 * seed) + source[n - 1 :]
            if not len(gram):
                break
            inside = row[n - 1 :] == row[: len(row) - n + 1]
            found.append(mix(gram)[inside])
            rows.append(row[n - 1 :][inside])
    return (np.concatenate(found) & np.uint64(SIZE - 1)).astype(np.int64), np.concatenate(rows), words


def _norms(words: Words) -> np.ndarray:
    """Turns counts into frequencies on a scale on which one weight matters about as much for any length."""
    return 8.0 / np.maximum(words.count, 8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Leader:
    """Per-coordinate follow-the-regularised-leader with L1 and L2 terms; weight 0 is the intercept."""

    def __init__(self, state: np.ndarray | None = None, alpha: float = 0.3, l1: float = 0.02, l2: float = 0.1):
        self.z, self.n = np.zeros((2, SIZE + 1)) if state is None else state.copy()
        self.alpha, self.l1, self.l2 = alpha, l1, l2

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0, shrunk / ((1 + np.sqrt(self.n[at])) / self.alpha + self.l2))

    def learn(self, at: np.ndarray, value: np.ndarray, target: int, weight: float) -> None:
        w = self.weights(at)
        slope = weight * (float(_sigmoid(w @ value)) - target) * value
        before = self.n[at]
        after = before + slope * slope
        self.z[at] += slope - (np.sqrt(after) - np.sqrt(before)) / self.alpha * w
        self.n[at] = after


def train(sample: DataFrame, passes: int = 3) -> np.ndarray:
    """Weights from ``(text, target)`` rows; both classes count alike in total.

    Without rows of both classes all weights are 0, so that every text scores one half.
    """
    sizes = dict(sample.groupBy("target").count().collect())
    if len(sizes) < 2:
        return np.zeros(SIZE + 1)
    balance = {target: sum(sizes.values()) / (2 * n) for target, n in sizes.items()}
    state = np.zeros((2, SIZE + 1))
    for _ in range(passes):

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            leader, seen = Leader(state), 0
            for batch in batches:
                for part in slices(batch, "text"):
                    at, row, words = features(Texts(part.column("text")))
                    order = np.argsort(row, kind="stable")
                    edges = np.searchsorted(row[order], np.arange(part.num_rows + 1))
                    norm = _norms(words)
                    for r, target in enumerate(part.column("target").to_pylist()):
                        own, n = np.unique(at[order[edges[r] : edges[r + 1]]], return_counts=True)
                        own, value = np.append(own, SIZE), np.append(n * norm[r], 1.0)
                        leader.learn(own, value, target, balance[target])
                        seen += 1
            if seen:
                packed = np.stack([leader.z, leader.n]).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([packed], pa.binary())], ["state"])

        shards = sample.coalesce(SHARDS).mapInArrow(run, "state binary").collect()
        state = np.mean([np.frombuffer(s.state).reshape(2, -1) for s in shards], axis=0)
    return Leader(state).weights()


def score_texts(docs: DataFrame, weights: np.ndarray, column: str = "score") -> DataFrame:
    """Adds the probability of label 1 for every text; NULL and empty ones get the intercept's."""
    small = weights.astype(np.float32)

    def compute(part: pa.RecordBatch) -> dict:
        at, row, words = features(Texts(part.column("text")))
        dot = np.bincount(row, small[at], part.num_rows) * _norms(words)
        return {column: _sigmoid(dot + small[SIZE])}

    return annotate(docs, compute, f"{column} double")


def quality_scores(docs: DataFrame, labels: DataFrame, most_per_class: int = MOST_PER_CLASS) -> DataFrame:
    """Adds ``score``, the probability that a text is of good quality, to every document.

    ``labels`` holds ``(doc_id, quality)`` with 0 and 1; other and NULL labels teach nothing. Only the text
    enters a score.
    """
    checkpoint_dir(docs.sparkSession)
    sample = labelled_sample(docs, labels, "quality", most_per_class).checkpoint()
    return score_texts(docs, train(sample))
