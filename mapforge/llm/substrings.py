"""Removal of long passages that repeat across documents, found by level-wise doubling.

Windows of words that repeat at one length are the only candidates at twice that length. The first
level looks at half the final length and, of the short windows inside each full-length window, only at
the one with the least hash. Equal full-length windows choose the same short window, so none is missed,
while about one short window in thirteen has to be shuffled instead of all. The short windows are read off
the texts where these lie. Texts are shuffled once for every further level and once to be cut, each time to
meet small tables of positions.

Hashes have 64 bits. A false match needs two different passages to agree in the hashes of two levels.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapforge.llm.shuffles import brief_shuffles
from mapforge.llm.text import Texts, Words, annotate, expand, windows
from mapforge.session import checkpoint_dir

#: Position that stands for the whole text of a document in the tables of repeated windows.
WHOLE = -1
#: Rows of repeated windows are dealt so that no single hash puts more than this fraction of them in one task.
EVEN_PIECES = 1000


def _flat(lists: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column and the row of each."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.repeat(np.arange(n), sizes)


def _anchors(words: Words, short: int, long: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Short-window hashes; the anchor (leftmost least short window) of each long window; starts of long windows."""
    h = words.hashes()
    grams = windows(h, short)
    inside = words.count.repeat(words.count) - (np.arange(len(h)) - words.first[:-1].repeat(words.count))
    starts = np.flatnonzero(inside >= long)
    if not len(starts):
        return grams, starts, starts
    span = long - short + 1
    # least value over ``span`` positions by doubling; the position breaks ties to the left
    best = np.arange(len(grams))
    width = 1
    while width < span:
        step = min(width, span - width)
        other = best[step:]
        mine = best[: len(other)]
        best = np.where(grams[other] < grams[mine], other, mine)
        width += step
    return grams, best[starts], starts


def _first_level(short: int, long: int, window: int):
    def compute(part: pa.RecordBatch) -> dict:
        texts = Texts(part.column("text"))
        words = Words(texts)
        doc = part.column("doc_id").to_numpy(zero_copy_only=False)
        grams, anchor, _ = _anchors(words, short, long)
        at = np.unique(anchor)
        rows = np.flatnonzero(words.count >= window)
        h = words.hashes()
        whole = np.array([windows(h[words.first[r] : words.first[r + 1]], int(words.count[r]))[0] for r in rows], np.uint64)
        row = words.row[at]
        return {
            "h": np.concatenate([grams[at], whole]).view(np.int64),
            "doc_id": np.concatenate([doc[row], doc[rows]]).astype(np.int64),
            "pos": np.concatenate([at - words.first[row], np.full(len(rows), WHOLE)]).astype(np.int32),
        }

    return compute


def _next_level(short: int, long: int, first: bool):
    """Full windows whose short candidates survived: at the anchor, or at both halves after the first level."""

    def compute(part: pa.RecordBatch) -> dict:
        texts = Texts(part.column("text"))
        words = Words(texts)
        doc = part.column("doc_id").to_numpy(zero_copy_only=False)
        pos, row = _flat(part.column("pos"), texts.n)
        alive = np.zeros(len(words) + 1, bool)
        alive[words.first[row] + pos] = True
        if first:
            _, anchor, starts = _anchors(words, short, long)
            starts = starts[alive[anchor]]
        else:
            starts = np.flatnonzero(alive[: max(0, len(words) - short)] & alive[short : len(words)])
            starts = starts[words.row[starts] == words.row[starts + long - 1]]
        r = words.row[starts]
        return {
            "h": windows(words.hashes(), long)[starts].view(np.int64),
            "doc_id": doc[r].astype(np.int64),
            "pos": (starts - words.first[r]).astype(np.int32),
        }

    return compute


def _repeated(level: DataFrame, earlier_only: bool) -> DataFrame:
    """Rows whose hash also occurs in another document, or in one with a smaller id.

    The hashes are aggregated first, so a passage that a third of all documents share is one row per
    task. In the join back, a hash with more than its even share of the rows is dealt over several tasks.
    """
    owners = level.groupBy("h").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count("*").alias("held"))
    shared = owners.filter("least < most").select("h", "least", "held").checkpoint()
    even = max(1.0, (shared.agg(F.sum("held")).first()[0] or 0) / EVEN_PIECES)
    pieces = F.ceil(F.col("held") / even)
    # fewer than EVEN_PIECES hashes can exceed the even share
    common = shared.filter(F.col("held") > even).select("h", pieces.alias("pieces"))
    piece = F.pmod(F.xxhash64("doc_id", "pos"), F.coalesce("pieces", F.lit(1).cast("bigint")))
    dealt = level.join(F.broadcast(common), "h", "left").select("h", "doc_id", "pos", piece.alias("piece"))
    copies = shared.select("h", "least", F.explode(F.sequence(F.lit(0).cast("bigint"), pieces - 1)).alias("piece"))
    rows = dealt.join(copies, ["h", "piece"])
    if earlier_only:
        return rows.filter("doc_id > least").select("doc_id", "pos")
    # the smallest document of a group of equal texts speaks for all of them
    return rows.filter(f"pos != {WHOLE} or doc_id > least").select("doc_id", "pos")


def repeated_positions(docs: DataFrame, window: int = 50, short: int = 25) -> DataFrame:
    """``doc_id, starts``: where windows begin that a document with a smaller id also holds.

    ``window`` is ``short`` doubled once or more. ``starts`` holds word positions from 0; for a text
    that equals one with a smaller id as a whole it holds ``WHOLE`` alone.
    """
    lengths = [short]
    while lengths[-1] < window:
        lengths.append(2 * lengths[-1])
    if lengths[-1] != window or window == short:
        raise ValueError("window must be short doubled once or more")
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.filter("doc_id is not null").select("doc_id", "text")
    rows = "h bigint, doc_id bigint, pos int"
    whole = None
    with brief_shuffles(spark):
        alive = _repeated(expand(texts, _first_level(short, 2 * short, window), rows, ["doc_id", "text"]), earlier_only=False)
        for length in lengths[1:]:
            alive = alive.groupBy("doc_id").agg(F.collect_list("pos").alias("pos")).checkpoint()
            if whole is None:
                copies = F.array_contains("pos", WHOLE)
                whole = alive.filter(copies).select("doc_id", F.array(F.lit(WHOLE)).alias("starts"))
                alive = alive.filter(~copies)
            if alive.isEmpty():
                return whole
            # a level is read twice, its texts are shuffled only once
            level = expand(
                texts.join(alive, "doc_id"), _next_level(length // 2, length, length == lengths[1]), rows, ["doc_id", "text", "pos"]
            ).checkpoint()
            alive = _repeated(level, earlier_only=length == window)
        found = alive.groupBy("doc_id").agg(F.collect_list("pos").alias("starts")).checkpoint()
    return whole.unionByName(found)


def _cut(window: int, column: str):
    def compute(part: pa.RecordBatch) -> dict:
        texts = Texts(part.column("text"))
        words = Words(texts)
        starts, row = _flat(part.column(column), texts.n)
        n_removed = np.zeros(texts.n, np.int64)
        whole = row[starts == WHOLE]
        n_removed[whole] = words.count[whole]
        if not len(row):
            return {"text": part.column("text"), "n_words": words.count.astype(np.int64), "n_removed": n_removed}
        at, row = (words.first[row] + starts)[starts != WHOLE], row[starts != WHOLE]
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + window, -1)
        gone = np.cumsum(change)[:-1] > 0
        n_removed += np.bincount(words.row[gone], minlength=texts.n)
        out = part.column("text").to_pylist()
        for r in whole:
            out[r] = ""
        for r in np.unique(row):
            a, b = words.first[r], words.first[r + 1]
            kept = ~gone[a:b]
            # cut from the first word of a removed run to the first word that stays behind it
            edges = np.flatnonzero(np.diff(np.concatenate([[False], kept, [False]]).astype(np.int8)))
            limits = np.append(words.start[a:b], texts.offsets[r + 1])[edges].reshape(-1, 2)
            if len(limits) and kept[0]:
                limits[0, 0] = texts.offsets[r]
            out[r] = b"".join(texts.data[i:j].tobytes() for i, j in limits).decode()
        return {"text": pa.array(out, pa.string()), "n_words": words.count.astype(np.int64), "n_removed": n_removed}

    return compute


def cut_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Documents without the passages that an earlier document already holds.

    A word goes if any window of ``window`` words that covers it also begins in a document with a
    smaller ``doc_id``. Windows are judged on the given texts, not on what is left of them. Words are
    runs of characters other than ASCII white space. Adds ``n_words`` (before) and ``n_removed``, which replace
    columns of these names; other columns stay as they are, white space between remaining words too. Texts that are NULL, empty or
    shorter than the window stay; rows with a NULL ``doc_id`` are compared with nothing and stay.
    ``doc_id`` must otherwise be unique.
    """
    starts = f"_starts_{uuid.uuid4().hex}"  # no column of the input has this name
    found = repeated_positions(docs, window).withColumnRenamed("starts", starts)
    marked = docs.filter("doc_id is not null").join(found, "doc_id", "left")
    unknown = docs.filter("doc_id is null").withColumn(starts, F.lit(None).cast("array<int>"))
    added = "text string, n_words bigint, n_removed bigint"
    return annotate(marked.unionByName(unknown), _cut(window, starts), added).drop(starts)
