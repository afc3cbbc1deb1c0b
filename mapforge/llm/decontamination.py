"""Search for benchmark passages in documents by the q-gram lemma.

A passage of m characters that appears with at most k edits shares at least m + 1 - q - kq of its q-grams
with the text, on diagonals (text position less passage position) no more than k apart. Shared q-grams
are counted in overlapping bands of diagonals; bands that reach the bound are verified by an alignment
confined to them. Texts are compared in lower case with every run of other characters than letters and
digits as one space, so layout and punctuation do not hide a passage.

The benchmark is read in blocks of bounded size, each held against all documents in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapforge.llm.text import ALNUM, FOLD, Texts, annotate, expand

Q = 12
#: Edits allowed for each character of a passage.
EDIT_RATE = 0.05
#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000
#: Pairs of equal q-grams counted at a time.
COUNT_AT_ONCE = 1 << 21

_PLAIN = np.where(ALNUM[FOLD], FOLD, np.uint8(0x20)).astype(np.uint8)


def plain(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Normalized bytes of a slice and where its rows begin in them."""
    data = _PLAIN[texts.data]
    space = data == 0x20
    keep = np.ones(len(data) + 1, bool)
    keep[1:-1] = ~(space[1:] & space[:-1])
    keep[texts.offsets[:-1]] = True
    places = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep[:-1], out=places[1:])
    return data[keep[:-1]], places[texts.offsets]


def qgrams(data: np.ndarray) -> np.ndarray:
    """A 64-bit value for the q-gram at each position."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.empty(n + 4, np.uint64)  # the eight bytes from each position as one number
    for r in range(8):
        part = eight[r::8]
        part[:] = padded[r : r + 8 * len(part)].view("<u8")
    h = eight[:n] * np.uint64(0x9E3779B97F4A7C15) ^ eight[4:] * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def aligned_edits(passage: np.ndarray, region: np.ndarray, most: int) -> int:
    """Least edits between the passage and any part of the region; ``most + 1`` if there are more."""
    if region.tobytes().find(passage.tobytes()) >= 0:
        return 0
    # with so few edits, the passage stays within these diagonals; symbols outside the region match nothing
    band = len(region) + 2 * most - len(passage) + 1
    if band <= 0:
        return most + 1
    symbols = np.full(len(region) + 2 * most, 256, np.int16)
    symbols[most : most + len(region)] = region
    steps = np.arange(band)
    edits = np.zeros(band, np.int64)  # a match may begin anywhere
    for i, symbol in enumerate(passage):
        below = edits + (symbols[i : i + band] != symbol)
        below[:-1] = np.minimum(below[:-1], edits[1:] + 1)
        edits = np.minimum.accumulate(below - steps) + steps
        if edits.min() > most:
            return most + 1
    return min(int(edits.min()), most + 1)


@dataclass
class Passages:
    """One block of the benchmark with its q-grams in order, and flags by their last bits."""

    ids: np.ndarray
    texts: list[np.ndarray]
    grams: np.ndarray
    item: np.ndarray
    pos: np.ndarray
    flags: np.ndarray
    edits: np.ndarray
    bound: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[str]) -> Passages:
        data, first = plain(Texts(pa.array(texts, pa.string())))
        bodies = []
        for a, b in zip(first, first[1:]):
            inner = np.flatnonzero(data[a:b] != 0x20)
            bodies.append(data[a + inner[0] : a + inner[-1] + 1] if len(inner) else data[:0])
        sizes = np.array([len(b) for b in bodies], np.int64)
        # never so many edits that the bound would fall below one q-gram
        edits = np.maximum(0, np.minimum((sizes * EDIT_RATE).astype(np.int64), (sizes - Q) // Q))
        each = [qgrams(b) for b in bodies]
        grams = np.concatenate([np.zeros(0, np.uint64), *each])
        item = np.repeat(np.arange(len(bodies)), [len(g) for g in each])
        pos = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(g)) for g in each]])
        order = np.argsort(grams, kind="stable")
        flags = np.zeros(1 << max(16, (16 * len(grams)).bit_length()), bool)
        flags[grams & np.uint64(len(flags) - 1)] = True
        return cls(np.array(ids), bodies, grams[order], item[order], pos[order], flags, edits, sizes + 1 - Q - Q * edits)

    def find(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, passage number and edits of every passage found in a slice of texts."""
        data, first = plain(texts)
        grams = qgrams(data)
        hits = np.flatnonzero(self.flags[grams & np.uint64(len(self.flags) - 1)])
        low = np.searchsorted(self.grams, grams[hits])
        high = np.searchsorted(self.grams, grams[hits], "right")
        hits, low, n = hits[high > low], low[high > low], (high - low)[high > low]
        row = np.searchsorted(first, hits, "right") - 1
        within = hits + Q <= first[row + 1]
        hits, low, n, row = hits[within], low[within], n[within], row[within]
        longest = max([0, *map(len, self.texts)])
        bands = int((len(data) + longest) + 2)
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        ends = np.cumsum(n)
        at = 0
        while at < len(hits):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + COUNT_AT_ONCE)))
            m = n[at:to]
            own = np.repeat(np.arange(at, to), m)
            entry = low[own] + np.arange(len(own)) - np.repeat(np.cumsum(m) - m, m)
            item = self.item[entry]
            diagonal = hits[own] - first[row[own]] - self.pos[entry] + longest
            band = diagonal // (self.edits[item] + 1)
            key = (row[own] * len(self.texts) + item) * bands + band
            both, c = np.unique(np.concatenate([keys, key, key + 1]), return_inverse=True)
            counts = np.bincount(c, np.concatenate([counts, np.ones(2 * len(key), np.int64)])).astype(np.int64)
            keys, at = both, to
        item = keys // bands % max(1, len(self.texts))
        found: dict[tuple[int, int], int] = {}
        for key, i in zip(keys[counts >= self.bound[item]], item[counts >= self.bound[item]]):
            r = int(key // bands // len(self.texts))
            if found.get((r, int(i))) == 0:
                continue
            most, width = int(self.edits[i]), int(self.edits[i]) + 1
            # the band holds diagonals from the one before it to its own end
            begin = max(0, int(key % bands - 1) * width - longest - most)
            end = int(key % bands + 1) * width - longest + len(self.texts[i]) + most
            edits = aligned_edits(self.texts[i], data[first[r] :][: first[r + 1] - first[r]][begin:end], most)
            if edits <= most:
                found[r, int(i)] = min(edits, found.get((r, int(i)), edits))
        out = np.array([(r, i, e) for (r, i), e in found.items()], np.int64).reshape(-1, 3)
        return out[:, 0], out[:, 1], out[:, 2]


def _blocks(benchmark: DataFrame) -> list[Passages]:
    rows = benchmark.filter("item_id is not null and text is not null").select("item_id", "text")
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    for b in range(blocks):
        own = rows.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).toPandas()
        yield Passages.of(own.item_id.tolist(), own.text.tolist())


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits``: every benchmark passage that a document holds, once per document.

    A passage counts as held with up to one edit for every 20 characters (fewer for passages under 30
    characters, where the q-gram bound needs it). Passages of fewer than 12 letters, digits and spaces
    are no evidence and are never reported, nor are NULL ones. NULL and empty texts hold nothing.
    """
    fields = "doc_id bigint, item_id bigint, edits int"
    found = docs.sparkSession.createDataFrame([], fields)

    def search(passages: Passages):
        def compute(part: pa.RecordBatch) -> dict:
            row, item, edits = passages.find(Texts(part.column("text")))
            return {"doc_id": part.column("doc_id").take(pa.array(row)), "item_id": passages.ids[item], "edits": edits}

        return compute

    for passages in _blocks(benchmark):
        found = found.unionByName(expand(docs, search(passages), fields, ["doc_id", "text"]))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, in one pass without a shuffle; columns unchanged."""

    def clean(passages: Passages):
        def compute(part: pa.RecordBatch) -> dict:
            keep = np.ones(part.num_rows, bool)
            keep[passages.find(Texts(part.column("text")))[0]] = False
            return {"keep": keep}

        return compute

    for passages in _blocks(benchmark):
        docs = annotate(docs, clean(passages), "", where="keep")
    return docs
