"""Cross-entropy difference between a target and a background language model.

Both are word-pair models over one vocabulary, with the same pairs and the same smoothing. The background
counts all documents, the target the chosen ones. A word's loss difference is its negative log
probability under the target model less that under the background model; a document's score is the mean
over its words, so lower means closer to the target (Moore and Lewis, ACL 2010).

The models keep every word and pair that occurs ``LEAST_COUNT`` times in the whole corpus, so they grow
with it and no task holds them whole. Documents are dealt into slices by their ids. Each slice sends its
distinct words and pairs, packed by ranges of their hashes, to the tasks that add them up, and gets back
the corpus counts of those of its own that the models keep. With these it scores its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapforge.llm.shuffles import brief_shuffles
from mapforge.llm.text import FOLD, Texts, Words, mix, slices
from mapforge.session import checkpoint_dir

#: Least occurrences of a word or pair in the models, so that they do not learn single documents by heart.
LEAST_COUNT = 20
#: Text of a slice; larger slices repeat fewer words.
SLICE_TEXT = 8 << 20
#: Text whose words and pairs one task adds up at a time.
RANGE_TEXT = 16 << 20
#: Weight of the single-word estimate in a pair's probability.
BACKOFF = 2.0

_COUNTS = "slice bigint, pairs boolean, size bigint, keys binary, n binary, n_target binary"
#: Of the words: all occurrences, those of kept words, and how many words are kept.
_TOTALS = ["n_all", "n_target_all", "n_kept", "n_target_kept", "kept"]


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes; equal places of all numbers stand together."""
    planes = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size, codec="zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    """Keys in order, by their distances."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes, size: int) -> np.ndarray:
    return np.cumsum(_unpack(data, size), dtype=np.uint64)


def _word_keys(words: Words) -> np.ndarray:
    """Hash of every word; the last bit is free."""
    return words.hashes() & ~np.uint64(1)


def _pair_keys(keys: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Key of each word with the one before it in its text, and the place of the former."""
    at = np.flatnonzero(words.row[1:] == words.row[:-1]) + 1
    return mix(keys[at - 1] * np.uint64(0x9E3779B97F4A7C15) + keys[at]) & ~np.uint64(1), at


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted key among sorted keys; the one past the end for those not there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, len(keys))


def _tally(marked: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, their number, and how many have their last bit set."""
    every = np.sort(np.concatenate([np.zeros(0, np.uint64), *marked]))
    keys = every & ~np.uint64(1)
    begin = np.flatnonzero(np.diff(keys, prepend=np.uint64(1)))
    ends = np.append(begin, len(keys))
    sums = np.append(0, np.cumsum(every & np.uint64(1), dtype=np.int64))
    return keys[begin], np.diff(ends), np.diff(sums[ends])


def _text_slices(docs: pa.Table) -> Iterator[pa.RecordBatch]:
    for batch in docs.to_batches():
        yield from slices(batch, "text")


def _count_slice(n_ranges: int):
    """Counts the words and pairs of a slice, one row for each range of keys."""
    edges = np.array([(i << 64) // n_ranges for i in range(n_ranges)], np.uint64)

    def count(docs: pa.Table, chosen: pa.Table) -> pa.Table:
        ids = chosen.column("doc_id").combine_chunks()
        found: tuple[list, list] = ([], [])
        for part in _text_slices(docs):
            target = pc.is_in(part.column("doc_id"), value_set=ids).to_numpy(zero_copy_only=False).astype(np.uint64)
            words = Words(Texts(part.column("text"), FOLD))
            keys, mark = _word_keys(words), target[words.row]
            pairs, at = _pair_keys(keys, words)
            found[0].append(keys | mark)
            found[1].append(pairs | mark[at])
        slice_id = docs.column("slice")[0].as_py() if docs.num_rows else None
        rows = []
        for kind, marked in enumerate(found):
            keys, n, n_target = _tally(marked)
            cut = np.append(np.searchsorted(keys, edges), len(keys))
            for i in np.flatnonzero(np.diff(cut)):
                own = slice(cut[i], cut[i + 1])
                rows.append((
                    int(i), slice_id, bool(kind), int(cut[i + 1] - cut[i]),
                    _pack_keys(keys[own]), _pack(n[own]), _pack(n_target[own]),
                ))
        return _table(rows, _PACKED)

    return count


_PACKED = pa.schema([
    ("range", pa.int64()), ("slice", pa.int64()), ("pairs", pa.bool_()), ("size", pa.int64()),
    ("keys", pa.binary()), ("n", pa.binary()), ("n_target", pa.binary()),
])
_KEPT = pa.schema([*list(_PACKED)[1:], *((name, pa.int64()) for name in _TOTALS)])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _add_up(packed: pa.Table) -> pa.Table:
    """Corpus counts of one range of keys, for each slice those of its own keys that the models keep."""
    held = packed.to_pydict()
    each = [_unpack_keys(k, size) for k, size in zip(held["keys"], held["size"])]
    keys, place = np.unique(np.concatenate(each), return_inverse=True)
    n, n_target = (
        np.bincount(place, np.concatenate([_unpack(x, size) for x, size in zip(held[c], held["size"])]), len(keys)).astype(np.int64)
        for c in ("n", "n_target")
    )
    kept = n >= LEAST_COUNT
    pairs = held["pairs"][0]
    rows, begin = [], 0
    for slice_id, own in zip(held["slice"], each):
        at = place[begin : begin + len(own)]
        begin += len(own)
        at = at[kept[at]]
        if len(at):
            rows.append((slice_id, pairs, len(at), _pack_keys(keys[at]), _pack(n[at]), _pack(n_target[at]), *[None] * 5))
    if not pairs:
        totals = [int(x) for x in (n.sum(), n_target.sum(), n[kept].sum(), n_target[kept].sum(), kept.sum())]
        rows.append((None, pairs, 0, None, None, None, *totals))
    return _table(rows, _KEPT)


class Models:
    """Loss difference of the words and pairs of one slice, from the corpus counts of those that are kept."""

    def __init__(self, counts: pa.Table, totals: dict[str, int]):
        held = counts.to_pydict()
        (self.words, words), (self.pairs, pairs) = (self._counts(held, kind) for kind in (False, True))
        # words outside the vocabulary share one entry, the last
        rest = [totals["n_all"] - totals["n_kept"], totals["n_target_all"] - totals["n_target_kept"]]
        self.word_counts = np.concatenate([words, [rest]]).astype(float)
        whole = np.array([totals["n_all"], totals["n_target_all"]]) + 0.5 * (totals["kept"] + 1)
        self.single = (self.word_counts + 0.5) / whole
        self.pair_counts = pairs

    @staticmethod
    def _counts(held: dict[str, list], pairs: bool) -> tuple[np.ndarray, np.ndarray]:
        own = [i for i, kind in enumerate(held["pairs"]) if kind == pairs]
        if not own:
            return np.zeros(0, np.uint64), np.zeros((0, 2))
        keys = np.concatenate([_unpack_keys(held["keys"][i], held["size"][i]) for i in own])
        n = [np.concatenate([_unpack(held[c][i], held["size"][i]) for i in own]) for c in ("n", "n_target")]
        order = np.argsort(keys)
        return keys[order], np.stack(n, axis=1)[order].astype(float)

    def differences(self, words: Words) -> np.ndarray:
        """Target loss less background loss for every word."""
        keys = _word_keys(words)
        place = _find(self.words, keys)
        p = self.single[place]
        key, at = _pair_keys(keys, words)
        pair = _find(self.pairs, key)
        # a pair that the models do not hold leaves the single-word estimate as it is
        held = pair < len(self.pairs)
        at, pair = at[held], pair[held]
        p[at] = (self.pair_counts[pair] + BACKOFF * p[at]) / (self.word_counts[place[at - 1]] + BACKOFF)
        return np.log(p[:, 0]) - np.log(p[:, 1])


def cross_entropy_difference(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, n_words, score`` for every document; a lower score is closer to the target documents.

    ``target`` holds the ``doc_id`` of the target documents. Words are runs of characters other than ASCII
    white space, A-Z lower-cased. Texts that are NULL or without words score 0.0. With an empty target the
    target model is uniform over the vocabulary.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    id_type = docs.schema["doc_id"].dataType
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_slices, n_ranges = (max(tasks, -(-size // most)) for most in (SLICE_TEXT, RANGE_TEXT))

    def dealt(rows: DataFrame, by) -> DataFrame:
        return rows.withColumn("slice", F.pmod(by, F.lit(n_slices)))

    by_id = F.xxhash64("doc_id")
    texts = dealt(docs.select("doc_id", "text"), F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(by_id))
    chosen = dealt(target.select(F.col("doc_id").try_cast(id_type)).filter("doc_id is not null").distinct(), by_id)
    kept_ddl = ", ".join([_COUNTS, *(f"{name} bigint" for name in _TOTALS)])
    with brief_shuffles(spark):
        packed = texts.groupBy("slice").cogroup(chosen.groupBy("slice")).applyInArrow(
            _count_slice(n_ranges), f"range bigint, {_COUNTS}"
        )
        kept = packed.groupBy("range", "pairs").applyInArrow(_add_up, kept_ddl).checkpoint()
    totals = {k: v or 0 for k, v in kept.agg(*(F.sum(c).alias(c) for c in _TOTALS)).first().asDict().items()}

    def score(docs: pa.Table, counts: pa.Table) -> pa.Table:
        models = Models(counts, totals)
        ids, n_words, scores = [], [], []
        for part in _text_slices(docs):
            words = Words(Texts(part.column("text"), FOLD))
            total = np.bincount(words.row, models.differences(words), part.num_rows)
            ids.append(part.column("doc_id"))
            n_words.append(words.count.astype(np.int64))
            scores.append(total / np.maximum(1, words.count))
        return pa.table({
            "doc_id": pa.chunked_array(ids, docs.schema.field("doc_id").type),
            "n_words": pa.chunked_array(n_words, pa.int64()),
            "score": pa.chunked_array(scores, pa.float64()),
        })

    counts = kept.filter("slice is not null").drop(*_TOTALS)
    fields = f"doc_id {id_type.simpleString()}, n_words bigint, score double"
    return texts.groupBy("slice").cogroup(counts.groupBy("slice")).applyInArrow(score, fields)
