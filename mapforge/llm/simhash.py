"""SimHash near-duplicates, complete to a given bit distance, by meet-in-the-middle ball hashing.

Two fingerprints at most ``2 r`` bits apart have a common variant at most ``r`` bits from either. Every
fingerprint therefore emits all its variants within ``r`` bits, equal variants meet, and the pairs that
collide are verified. With 64 bits and r = 2 that makes 2,081 variants each, too many to shuffle. They are
shuffled by their leading bits: a fingerprint goes once to each block of variants that shares a prefix
(1 + b + b(b-1)/2 rows for b leading bits), and the block writes out the remaining bits where it is
worked on. All variants meet exactly as if each had been shuffled by itself.

A block returns no pairs but the links of a spanning forest of its own, so thousands of near copies
give thousands of rows, not their square. Equal fingerprints are one fingerprint from the start.

Near copies share their leading bits, so one large family of them can fill one block. Such a block is dealt
again by more leading bits until no block holds too much. A task gets only fingerprints that have a variant in
its block, which are ever fewer, however large the family.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapforge.llm.text import FOLD, Texts, annotate, mix
from mapforge.operators.components import connected_components
from mapforge.session import checkpoint_dir

BITS = 64
#: Variants that a block should hold; sets how many leading bits deal them out.
BLOCK_VARIANTS = 1 << 22
#: Variants sorted at a time within a block.
SORT_VARIANTS = 1 << 22
#: Leading bits by which a crowded block is dealt again, and most leading bits of any block. With so many, a
#: block can hold no more than some ten thousand fingerprints.
MORE_BITS = 4
MOST_BITS = 60
#: One 22-bit code for every bit of a fingerprint; see ``spread``.
CODES = mix(np.arange(1, BITS + 1, dtype=np.uint64)) >> np.uint64(42)


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority bits over the XXH64 (seed 42) of all runs of ``shingle`` words; 0 without words."""
    words = text.split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle + 1)
    starts = [0, *ends[: n - 1].tolist()]
    stops = (ends[-n:] - 1).tolist()
    hashed = xxhash.xxh64_intdigest
    h = np.array([hashed(line[a:b], 42) for a, b in zip(starts, stops)], "<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(h[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Adds ``fingerprint`` (64 bits as a signed long) of the text with A-Z lower-cased."""

    def compute(part: pa.RecordBatch) -> dict:
        texts = Texts(part.column("text"), FOLD)
        marks = np.array([fingerprint(texts.bytes_of(r), shingle) for r in range(texts.n)], np.uint64)
        return {"fingerprint": marks.view(np.int64)}

    return annotate(docs.select("doc_id", "text"), compute, "fingerprint bigint", keep=["doc_id"])


def flips(bits: int, most: int) -> np.ndarray:
    """Masks of up to ``most`` set bits among the lowest ``bits``."""
    masks = [sum(1 << b for b in chosen) for k in range(most + 1) for chosen in combinations(range(bits), k)]
    return np.array(masks, np.uint64)


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Least member of each node's component, by hooking roots together until nothing changes."""
    root = np.arange(n)
    while len(a):
        ra, rb = root[a], root[b]
        open_ = ra != rb
        a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(root, above := root[root]):
            root = above
    return root


def spread(values: np.ndarray) -> np.ndarray:
    """Hash of 22 bits that is linear: ``spread(x ^ mask) == spread(x) ^ spread(mask)``."""
    out = np.zeros(len(values), np.uint64)
    for bit, code in enumerate(CODES):
        out ^= (values >> np.uint64(bit) & np.uint64(1)) * code
    return out


@lru_cache(maxsize=64)
def _ball(bits: int, most: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The masks of ``flips`` in the order of their hashes modulo ``parts``, a power of two, and those hashes."""
    masks = flips(bits, most)
    keys = spread(masks) & np.uint64(parts - 1)
    order = np.argsort(keys, kind="stable")
    return masks[order], keys[order]


def _links_of_block(block: int, marks: np.ndarray, radius: int) -> np.ndarray:
    """Least linked position for each of a block's fingerprints, by the variants that begin with its bits."""
    lead = block.bit_length() - 1
    block -= 1 << lead
    rest = BITS - lead
    far = np.bitwise_count((marks >> np.uint64(rest)) ^ np.uint64(block))
    tail = marks & np.uint64((1 << rest) - 1)
    own = spread(tail)
    members = [np.flatnonzero(far == d) for d in range(radius + 1)]
    root = np.arange(len(marks))
    # a bounded number of variants is written out and sorted at a time, however many fingerprints share the block
    total = sum(len(_ball(rest, radius - d, 1)[0]) * len(m) for d, m in enumerate(members))
    rounds = 1
    while total / rounds > SORT_VARIANTS and rounds < 1 << 11:
        rounds *= 2
    for part in range(rounds):
        values, owners = [], []
        for d, some in enumerate(members):
            masks, keys = _ball(rest, radius - d, rounds)
            wanted = (own[some] ^ np.uint64(part)) & np.uint64(rounds - 1)
            begin = np.searchsorted(keys, wanted)
            held = np.searchsorted(keys, wanted, side="right") - begin
            owner = np.repeat(some, held)
            mask = np.arange(len(owner)) + np.repeat(begin - (np.cumsum(held) - held), held)
            values.append(tail[owner] ^ masks[mask])
            owners.append(owner)
        variants, owner = np.concatenate(values), np.concatenate(owners)
        order = np.argsort(variants)
        variants, owner = variants[order], owner[order]
        same = np.flatnonzero(variants[1:] == variants[:-1])
        pairs = np.unique(np.stack([owner[same], owner[same + 1]]), axis=1)
        near = np.bitwise_count(marks[pairs[0]] ^ marks[pairs[1]]) <= 2 * radius
        root = _forest(
            np.concatenate([pairs[0][near], np.arange(len(marks))]), np.concatenate([pairs[1][near], root]), len(marks)
        )
    return root


def _deal(rows: DataFrame, lead: int, more: int, radius: int) -> DataFrame:
    """Rows of blocks of ``lead`` bits, each in all blocks of ``more`` further bits where it has variants.

    ``block`` is a one followed by the leading bits, ``far`` the number of them in which the fingerprint differs.
    """
    bits = F.shiftrightunsigned("fingerprint", BITS - lead - more).bitwiseAND(F.lit((1 << more) - 1))
    masks = F.filter(F.array(*[F.lit(int(m)) for m in flips(more, radius)]), lambda m: F.bit_count(m) <= radius - F.col("far"))
    dealt = rows.select("node", "fingerprint", "block", "far", F.explode(masks).alias("mask"))
    return dealt.select(
        "node", "fingerprint", F.shiftleft("block", more).bitwiseOR(bits.bitwiseXOR(F.col("mask"))).alias("block"),
        (F.col("far") + F.bit_count("mask")).alias("far"),
    )


def deal_blocks(marks: DataFrame, radius: int, block_variants: int) -> DataFrame:
    """``node, fingerprint, block``: every fingerprint in each block where it has variants.

    Blocks share no variants and together hold all. None has more than four times ``block_variants`` of them,
    unless it has ``MOST_BITS`` leading bits.
    """
    total = marks.count() * len(flips(BITS, radius))
    more = min(40, max(4, int(np.ceil(np.log2(max(1, total / block_variants))))))
    rows = marks.select("node", "fingerprint", F.lit(1).cast("bigint").alias("block"), F.lit(0).alias("far"))
    lead, done = 0, None
    while True:
        rows = _deal(rows, lead, more, radius)
        lead += more
        balls = F.array(*[F.lit(len(flips(BITS - lead, radius - d))) for d in range(radius + 1)])
        sizes = rows.groupBy("block").agg(F.sum(F.get(balls, F.col("far"))).alias("size"))
        # blocks share no variants, so only few can be crowded
        crowded = sizes.filter(F.col("size") > 4 * block_variants).select("block").checkpoint()
        last = lead >= MOST_BITS or crowded.isEmpty()
        fit = rows if last else rows.join(F.broadcast(crowded), "block", "left_anti")
        fit = fit.select("node", "fingerprint", "block")
        done = fit if done is None else done.unionByName(fit)
        if last:
            return done
        rows = rows.join(F.broadcast(crowded), "block", "left_semi")
        more = min(MORE_BITS, MOST_BITS - lead)


def near_fingerprints(marks: DataFrame, distance: int = 4, block_variants: int = BLOCK_VARIANTS) -> DataFrame:
    """``src, dst``: links that connect all fingerprints at most ``distance`` (even) bits apart.

    ``marks`` holds distinct ``fingerprint`` values with a ``node`` id each. The links span the same
    components as all close pairs do. Blocks hold about ``block_variants`` variants each.
    """
    checkpoint_dir(marks.sparkSession)
    if distance % 2:
        raise ValueError("distance must be even: both sides move by half of it")
    radius = distance // 2
    dealt = deal_blocks(marks, radius, block_variants)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        current = None

        def links() -> Iterator[pa.RecordBatch]:
            if sum(b.num_rows for b in held) > 1:
                node = np.concatenate([b.column(0).to_numpy() for b in held])
                mark = np.concatenate([b.column(1).to_numpy() for b in held]).view(np.uint64)
                root = _links_of_block(current, mark, radius)
                linked = np.flatnonzero(root != np.arange(len(root)))
                yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["src", "dst"])

        for batch in batches:
            places = batch.column(2).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), len(places)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                if places[a] != current:
                    yield from links()
                    held, current = [], int(places[a])
                held.append(batch.slice(a, b - a))
        yield from links()

    return dealt.repartition("block").sortWithinPartitions("block").mapInArrow(run, "src bigint, dst bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``fingerprint`` is a signed long. ``component_id`` is the smallest ``doc_id`` that links of at most
    ``distance`` differing bits reach, the document's own included. Shingles are runs of ``shingle``
    words with repeats; a shorter text is one shingle. Texts that are NULL, empty or white space have
    fingerprint 0 and link like any other. Rows with a NULL ``doc_id`` are left out; ``doc_id`` must be
    unique otherwise.
    """
    checkpoint_dir(docs.sparkSession)
    marked = with_fingerprints(docs.filter("doc_id is not null"), shingle).checkpoint()
    marks = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    groups = connected_components(near_fingerprints(marks, distance))
    least = marks.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(least, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document, the one with the smallest id, of each group of near-duplicates; columns unchanged.

    Rows with a NULL ``doc_id`` stay.
    """
    later = near_duplicates(docs, shingle, distance).filter("doc_id > component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
