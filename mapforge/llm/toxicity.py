"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals.

Every word of a text is in state 0 (plain) or 1 (toxic). A state's strength comes from hashed features of
the word: the whole word and its first 4, 6 and 8 bytes, lower-cased; neighbouring states influence each
other. Forward-backward gives each word's marginal probability of being toxic. Runs of likely words are
the offending spans, and the document's score follows from the sum and the largest of the marginals.

Labels exist for documents only. Token labels are derived from them: a word of a toxic document is toxic
if one of its features is many times as frequent in toxic documents as in others.

Chains of all texts in a slice are worked off together. The step from one word to the next is a 2 x 2
matrix; a slice is cut into stretches of equal length, whose matrices are multiplied side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapforge.llm.samples import labelled_sample
from mapforge.llm.text import ALNUM, FOLD, Texts, Words, annotate, expand, mix, slices
from mapforge.session import checkpoint_dir

SIZE = 1 << 20
PREFIXES = (None, 8, 6, 4)
#: Labelled documents of either class that training may use.
MOST_PER_CLASS = 4000
#: Tasks of a training round, each of which returns one gradient.
SHARDS = 6
#: A feature marks toxic words if it is in this many toxic documents at least, and this many times as
#: frequent there as in others.
LEAST_DOCS, LEAST_RATIO = 5, 12.0
#: Marginal from which a word belongs to a span.
SPAN = 0.5


def token_features(words: Words) -> np.ndarray:
    """Weight numbers of every word, one column for each kind of feature."""
    kinds = [mix(words.hashes(longest) + np.uint64(k)) & np.uint64(SIZE - 1) for k, longest in enumerate(PREFIXES)]
    return np.stack(kinds, axis=1).astype(np.int64)


def _sweep(step: np.ndarray, strength: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Normalized forward values (n, 2) of a sequence of chains that start anew where ``begins`` is set."""
    n = len(strength)
    length = max(1, int(np.sqrt(n)))
    stretches = -(-n // length)
    pad = stretches * length - n
    e = np.concatenate([strength, np.ones((pad, 2))]).reshape(stretches, length, 2)
    fresh = np.concatenate([begins, np.zeros(pad, bool)]).reshape(stretches, length)
    # at a beginning the state before does not matter: all rows of the step are alike
    from_0 = np.where(fresh[:, :, None], 1.0, step[0]) * e
    from_1 = np.where(fresh[:, :, None], 1.0, step[1]) * e
    product = np.broadcast_to(np.eye(2), (stretches, 2, 2)).copy()
    for t in range(length):
        product = product[:, :, :1] * from_0[:, t, None, :] + product[:, :, 1:] * from_1[:, t, None, :]
        product /= product.sum(axis=(1, 2), keepdims=True)
    state = np.empty((stretches, 2))
    now = np.array([0.5, 0.5])
    for s in range(stretches):
        state[s] = now
        now = now @ product[s]
        now = now / now.sum()
    out = np.empty((stretches, length, 2))
    for t in range(length):
        state = state[:, :1] * from_0[:, t] + state[:, 1:] * from_1[:, t]
        state /= state.sum(axis=1, keepdims=True)
        out[:, t] = state
    return out.reshape(-1, 2)[:n]


def marginals(strength: np.ndarray, step: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward values, backward values and probability of state 1 for the words of all chains.

    ``strength`` (n, 2) is positive, ``step[i, j]`` the factor from state i to j, and ``first`` holds where
    each chain begins, with the end as last entry.
    """
    n = len(strength)
    if not n:
        return np.zeros((0, 2)), np.zeros((0, 2)), np.zeros(0)
    begins, ends = np.zeros(n, bool), np.zeros(n, bool)
    full = first[1:] > first[:-1]
    begins[first[:-1][full]] = True
    ends[first[1:][full] - 1] = True
    forward = _sweep(step, strength, begins)
    # the backward value of a word is the sweep from the other side up to its successor, one step on
    other = _sweep(step.T, strength[::-1], ends[::-1])[::-1]
    backward = np.ones((n, 2))
    backward[:-1] = other[1:] @ step.T
    backward[ends] = 1.0
    both = forward * backward
    return forward, backward, both[:, 1] / both.sum(axis=1)


class Tagger:
    """Weights of the random field and of the document score."""

    def __init__(self, weights: np.ndarray, bias: float, step: np.ndarray, document: np.ndarray):
        self.weights, self.bias, self.step, self.document = weights.astype(np.float32), bias, step, document

    def tag(self, texts: Texts) -> tuple[Words, np.ndarray]:
        words = Words(texts, ALNUM)
        lean = self.weights[token_features(words)].sum(axis=1, dtype=np.float64) + self.bias
        strength = np.stack([np.ones(len(lean)), np.exp(np.clip(lean, -30, 30))], axis=1)
        return words, marginals(strength, self.step, words.first)[2]

    def score(self, words: Words, p: np.ndarray) -> np.ndarray:
        x = document_features(words, p) @ self.document
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def document_features(words: Words, p: np.ndarray) -> np.ndarray:
    """Intercept, logarithm of the expected number of toxic words, and the largest marginal.

    Words that are hardly likely to be toxic do not add up, or else long texts would seem toxic.
    """
    n = len(words.count)
    most = np.zeros(n)
    np.maximum.at(most, words.row, p)
    expected = np.bincount(words.row, np.where(p >= SPAN / 2, p, 0), n)
    return np.stack([np.ones(n), np.log1p(expected), most], axis=1)


def _known_features(sample: DataFrame, sizes: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Features of two documents or more, at most ``SIZE``, and which of them are typical of toxic ones."""

    def compute(part: pa.RecordBatch) -> dict:
        words = Words(Texts(part.column("text"), FOLD), ALNUM)
        pairs = np.unique((words.row[:, None] * SIZE + token_features(words)).ravel())
        toxic = part.column("target").to_numpy()[pairs // SIZE] == 1
        kind, inverse = np.unique(pairs % SIZE, return_inverse=True)
        hit = np.bincount(inverse, toxic, len(kind)).astype(np.int64)
        return {"feature": kind, "toxic": hit, "plain": np.bincount(inverse, minlength=len(kind)) - hit}

    counts = expand(sample, compute, "feature bigint, toxic bigint, plain bigint", ["text", "target"])
    ratio = ((F.col("t") + 0.5) / (sizes[1] + 1)) / ((F.col("p") + 0.5) / (sizes[0] + 1))
    typical = (F.col("t") >= LEAST_DOCS) & (ratio >= LEAST_RATIO)
    known = counts.groupBy("feature").agg(F.sum("toxic").alias("t"), F.sum("plain").alias("p")).filter("t + p >= 2")
    found = known.select(F.col("feature").cast("int"), typical.alias("typical")).toArrow().sort_by("feature")
    return found.column("feature").to_numpy(), found.column("typical").to_numpy()


def _coded(sample: DataFrame, known: np.ndarray, typical: np.ndarray) -> DataFrame:
    """``first, kinds, truth``: where chains begin, the places in ``known`` of every word's features (its length for
    others), and whether the word is toxic; one row for each slice of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(SIZE, len(known), np.int32)
        place[known] = np.arange(len(known))
        marks = np.append(typical, False)
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(Texts(part.column("text"), FOLD), ALNUM)
                kinds = place[token_features(words)]
                truth = marks[kinds].any(axis=1) & (part.column("target").to_numpy()[words.row] == 1)
                columns = (words.first.astype(np.int32), kinds, truth)
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], ["first", "kinds", "truth"])

    return sample.mapInArrow(run, "first binary, kinds binary, truth binary")


def train(sample: DataFrame, rounds: int = 12, rate: float = 0.5) -> Tagger:
    """Fits the tagger to ``(text, target)`` rows by gradient steps over the whole sample.

    Every round sends the weights out and adds up the gradients that the partitions return. Only features that
    occur in two documents of the sample have weights. Without toxic rows or without others, every text scores
    one half.
    """
    spark = sample.sparkSession
    step = np.ones((2, 2))
    sizes = dict(sample.groupBy("target").count().collect())
    if len(sizes) < 2:
        return Tagger(np.zeros(SIZE), 0.0, step, np.zeros(3))
    known, typical = _known_features(sample, sizes)
    size = len(known)
    coded = _coded(sample.coalesce(SHARDS), known, typical).checkpoint()
    held, bias, log_step = np.zeros(size), 0.0, np.zeros((2, 2))
    slopes = np.full(size + 5, 1e-3)

    def slope_of(first: np.ndarray, kinds: np.ndarray, truth: np.ndarray) -> np.ndarray:
        own, base, turn = sent.value
        lean = own[kinds].sum(axis=1, dtype=np.float64) + base
        strength = np.stack([np.ones(len(lean)), np.exp(np.clip(lean, -30, 30))], axis=1)
        forward, backward, p = marginals(strength, turn, first)
        gap = truth - p
        slope = np.bincount(kinds.ravel(), np.repeat(gap, kinds.shape[1]), size + 1)[:size]
        inner = np.ones(max(0, len(truth) - 1), bool)
        begins = first[(first > 0) & (first < len(truth))]
        inner[begins - 1] = False
        pair = forward[:-1, :, None] * turn * (strength * backward)[1:, None, :]
        pair = (pair / pair.sum(axis=(1, 2), keepdims=True))[inner]
        seen = np.bincount((2 * truth[:-1] + truth[1:])[inner], minlength=4)
        return np.concatenate([slope, [gap.sum()], seen - pair.sum(axis=0).ravel()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 5)
        for batch in batches:
            for first, kinds, truth in zip(*(batch.column(i) for i in range(3))):
                kinds = np.frombuffer(kinds.as_py(), np.int32).reshape(-1, len(PREFIXES))
                total += slope_of(np.frombuffer(first.as_py(), np.int32), kinds, np.frombuffer(truth.as_py(), bool))
        yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["slope"])

    for _ in range(rounds):
        sent = spark.sparkContext.broadcast((np.append(held, 0.0).astype(np.float32), bias, np.exp(log_step)))
        shards = coded.mapInArrow(run, "slope binary").collect()
        sent.destroy()  # every round has weights of its own
        slope = sum(np.frombuffer(s.slope, np.float32).astype(np.float64) for s in shards)
        slopes += slope * slope
        change = rate * slope / np.sqrt(slopes)
        held, bias = 0.999 * held + change[:size], bias + change[size]
        log_step = log_step + change[size + 1 :].reshape(2, 2)
    weights = np.zeros(SIZE)
    weights[known] = held
    tagger = Tagger(weights, bias, np.exp(log_step), np.zeros(3))

    def describe(part: pa.RecordBatch) -> dict:
        words, p = tagger.tag(Texts(part.column("text"), FOLD))
        x = document_features(words, p)
        return {"total": x[:, 1], "most": x[:, 2]}

    told = annotate(sample, describe, "total double, most double", keep=["target"]).toPandas()  # three numbers a row
    x = np.stack([np.ones(len(told)), told.total, told.most], axis=1)
    y = told.target.to_numpy()
    share = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    for _ in range(25):  # Newton steps of a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ tagger.document, -30, 30)))
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(3)
        tagger.document = tagger.document + np.linalg.solve(curve, x.T @ (share * (y - p)) - 1e-3 * tagger.document)
    return tagger


def score_texts(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``spans``: word positions ``[first, end)`` of toxic runs, one after the other.

    Texts that are NULL, empty or without words have no spans, and all the same score.
    """

    def compute(part: pa.RecordBatch) -> dict:
        words, p = tagger.tag(Texts(part.column("text"), FOLD))
        toxic = np.concatenate([[False], p >= SPAN, [False]])
        edge = np.zeros(len(words) + 1, bool)
        edge[words.first] = True
        opens = np.flatnonzero(toxic[1:] & (~toxic[:-1] | edge))
        closes = np.flatnonzero(toxic[:-1] & (~toxic[1:] | edge))
        row = words.row[opens]
        flat = np.stack([opens - words.first[row], closes - words.first[row]], axis=1).ravel()
        ends = np.searchsorted(row, np.arange(part.num_rows + 1)) * 2
        spans = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int64()))
        return {"score": tagger.score(words, p), "spans": spans}

    return annotate(docs, compute, "score double, spans array<bigint>")


def train_on_labels(docs: DataFrame, labels: DataFrame, most_per_class: int = MOST_PER_CLASS) -> Tagger:
    """A tagger fitted to ``(doc_id, toxic)`` labels 0 and 1; other and NULL labels teach nothing."""
    checkpoint_dir(docs.sparkSession)
    return train(labelled_sample(docs, labels, "toxic", most_per_class).checkpoint())


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, in one pass; columns unchanged.

    Texts that are NULL or without words score as ``score_texts`` says, like any other.
    """
    tagger = train_on_labels(docs, labels)

    def compute(part: pa.RecordBatch) -> dict:
        words, p = tagger.tag(Texts(part.column("text"), FOLD))
        return {"keep": tagger.score(words, p) < threshold}

    return annotate(docs, compute, "", where="keep")
