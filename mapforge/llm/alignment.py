"""Alignment of two tokenizers: which tokens of one stand for which of the other, counted over all texts.

Both token sequences of a text spell the same bytes. Offsets where tokens of both end cut them into groups,
and the last tokens of a group are linked. Most groups hold one token of either side. Such a pair has the same
bytes, so an array from each first token to the second token with its bytes, made once, tells the pair from
the first token alone. These groups are counted in a vector as long as the vocabulary. Only the links of all
other groups are shuffled as pairs.

Of two linked tokens the shorter is the end of the longer. A token has no more ends than bytes, so the number
of different pairs is bounded by the vocabularies, however large the corpus: their counts can go to every task.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapforge.llm.text import annotate
from mapforge.session import checkpoint_dir

#: A pair of tokens as one number: the first shifted by this many bits, then the second.
SHIFT = 32
#: How byte-level BPE cuts text into words before it merges bytes: contractions, letters, digits, other signs and
#: white space, with a leading space where there is one.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space of this length is more than the faster encoder can split.
LONG_SPACE = re.compile(r"\s{5000}")


@dataclass(frozen=True)
class Tokenizers:
    """A byte-level BPE file (``first``) and a SentencePiece model (``second``), as they are stored."""

    first: bytes
    second: bytes

    @classmethod
    def read(cls, first: str, second: str) -> Tokenizers:
        with open(first, "rb") as a, open(second, "rb") as b:
            return cls(a.read(), b.read())


class Vocabulary:
    """Bytes of every token, one after the other in ``data``."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.size) - self.size
        # decimal digits of every id, right-aligned, with room for a separator
        width = len(str(len(tokens)))
        self.digits = np.array([list(f"{i:>{width}} ".encode()) for i in range(len(tokens))], np.uint8).reshape(-1, width + 1)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        size = self.size[ids]
        shift = np.repeat(self.start[ids] - (np.cumsum(size) - size), size)
        return self.data[np.arange(len(shift)) + shift]


def _byte_characters() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte.

    Printable bytes of Latin-1 stand for themselves, the others for characters from 256 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """A byte-level BPE file. Where ids follow the order of its merges, they rank the merges for a faster encoder."""

    def __init__(self, stored: bytes):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_str(stored.decode())
        self.exact.encode_special_tokens = True
        byte = _byte_characters()
        names = [self.exact.id_to_token(i) or "" for i in range(self.exact.get_vocab_size())]
        self.tokens = [bytes(byte[c] for c in name) for name in names]
        told = json.loads(stored)
        merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in told["model"]["merges"]]
        split = told["pre_tokenizer"]
        plain = told["normalizer"] is None and split["type"] == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        self.fast = None
        if plain and names[256 : 256 + len(merges)] == merges:
            ranks = {t: i for i, t in enumerate(self.tokens[: 256 + len(merges)])}
            self.fast = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if self.fast and not LONG_SPACE.search(text):
            return self.fast.encode_ordinary(text)
        return self.exact.encode(text, add_special_tokens=False).ids


class Pair:
    """Both tokenizers, their vocabularies, and ``same``: for each first token the second with its bytes, or -1."""

    def __init__(self, files: Tokenizers):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        from sentencepiece import SentencePieceProcessor

        self.first = ByteTokenizer(files.first)
        self.second = SentencePieceProcessor(model_proto=files.second)
        self.a = Vocabulary(self.first.tokens)
        pieces = range(self.second.get_piece_size())
        self.b = Vocabulary([
            bytes([int(self.second.id_to_piece(i)[1:-1], 16)]) if self.second.is_byte(i)
            else self.second.id_to_piece(i).replace("▁", " ").encode()
            for i in pieces
        ])
        # where a byte token and a piece spell the same, texts use the piece
        ids = {self.b.tokens[i]: i for i in sorted(pieces, key=self.second.is_byte, reverse=True)}
        self.same = np.array([ids.get(t, -1) for t in self.a.tokens])


@lru_cache(maxsize=1)
def load(files: Tokenizers) -> Pair:
    return Pair(files)


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Values of all lists, and the length of each."""
    size = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, size.sum()), size


def _spells(vocabulary: Vocabulary, ids: np.ndarray, size: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Whether the tokens of each text spell it."""
    spelled = vocabulary.spell(ids).tobytes()
    if spelled == b"".join(texts):  # then each text is spelled too, unless bytes are one text's surplus and another's lack
        ends = np.concatenate([[0], np.cumsum(vocabulary.size[ids])])[np.cumsum(size)]
        return ends == np.cumsum([len(t) for t in texts])
    ends = np.concatenate([[0], np.cumsum(vocabulary.size[ids])])[np.concatenate([[0], np.cumsum(size)])].tolist()
    return np.array([spelled[a:b] == text for a, b, text in zip(ends, ends[1:], texts)], bool)


def _tokens(pair: Pair, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First tokens of all texts and their number in each, then the same for the second ones.

    A text that is NULL, empty or not spelled in full by both tokenizers has none.
    """
    told = [t or "" for t in texts]
    wanted = [b" " + t.encode() if t else b"" for t in told]
    a, size_a = _flat([pair.first.encode(" " + t) if t else [] for t in told])
    b, size_b = _flat(pair.second.encode(told, num_threads=1))
    good = _spells(pair.a, a, size_a, wanted) & _spells(pair.b, b, size_b, wanted)
    if not good.all():
        a, b = a[np.repeat(good, size_a)], b[np.repeat(good, size_b)]
        size_a, size_b = size_a * good, size_b * good
    return a, size_a, b, size_b


def _written(pair: Pair, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, groups: np.ndarray) -> list[bytes]:
    """Groups of every row as text, ``a1,a2|b1;a3|b2,b3``; a row has the groups up to its entry in ``groups``."""
    width = max(pair.a.digits.shape[1], pair.b.digits.shape[1])
    shown = np.full((len(a) + len(b), width), ord(" "), np.uint8)
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    # a group's second tokens follow its first ones
    at_a = np.arange(len(a)) + np.repeat(last_b + 1 - size_b, size_a)
    at_b = np.arange(len(b)) + np.repeat(last_a + 1, size_b)
    for at, ids, last, names, end in ((at_a, a, last_a, pair.a.digits, "|"), (at_b, b, last_b, pair.b.digits, ";")):
        shown[at, -names.shape[1] :] = names[ids]
        shown[at, -1] = ord(",")
        shown[at[last], -1] = ord(end)
    filled = shown != ord(" ")
    text = shown[filled].tobytes()
    ends = np.concatenate([[0], np.cumsum(filled.sum(axis=1))])
    tokens = np.concatenate([[0], last_a + last_b + 2])[groups]
    stops = ends[tokens].tolist()
    return [text[i : j - 1] if j > i else b"" for i, j in zip([0, *stops], stops)]


def token_groups(docs: DataFrame, files: Tokenizers, hashed: bool = True) -> DataFrame:
    """Encodes every text and adds its groups and links; one pass, no shuffle.

    ``groups`` lists the groups as ``a1,a2|b1;a3|b2,b3`` (first tokens, then second ones), or is the SHA-256 of
    that if ``hashed``; it is empty for texts without tokens. ``exact`` holds the first tokens of groups of two
    tokens with the same bytes; ``pairs`` the linked tokens of all others, each pair as one number. Texts that
    are NULL, empty, or that a tokenizer does not reproduce byte by byte have no tokens. The texts are read with
    a space before them.
    """

    def compute(part: pa.RecordBatch) -> dict:
        pair = load(files)
        a, size_a, b, size_b = _tokens(pair, part.column(part.schema.get_field_index("text")).to_pylist())
        end_a, end_b = np.cumsum(pair.a.size[a]), np.cumsum(pair.b.size[b])
        length = int(end_a[-1]) + 1 if len(end_a) else 0
        cut_a, cut_b = np.zeros(length, bool), np.zeros(length, bool)
        cut_a[end_a], cut_b[end_b] = True, True
        last_a, last_b = np.flatnonzero(cut_b[end_a]), np.flatnonzero(cut_a[end_b])
        left, right = a[last_a], b[last_b]
        single = (np.diff(last_a, prepend=-1) == 1) & (np.diff(last_b, prepend=-1) == 1)
        exact = single & (pair.same[left] == right)
        groups = np.searchsorted(last_a, np.concatenate([[0], np.cumsum(size_a)]))  # groups before each row
        written = _written(pair, a, b, last_a, last_b, groups[1:])
        if hashed:
            written = [hashlib.sha256(t).hexdigest() if t else "" for t in written]
        before = np.concatenate([[0], np.cumsum(exact)])[groups]
        return {
            "n_a": size_a, "n_b": size_b, "n_groups": np.diff(groups),
            "groups": pa.array(written, pa.string() if hashed else pa.binary()).cast(pa.string()),
            "exact": pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(left[exact], pa.int32())),
            "pairs": pa.ListArray.from_arrays(
                pa.array(groups - before, pa.int32()), pa.array((left[~exact] << SHIFT) | right[~exact], pa.int64())
            ),
        }

    fields = "n_a bigint, n_b bigint, n_groups bigint, groups string, exact array<int>, pairs array<bigint>"
    return annotate(docs.select("doc_id", "text"), compute, fields, keep=["doc_id"])


def link_counts(groups: DataFrame, files: Tokenizers) -> pd.DataFrame:
    """``a, b, n``: how many links of all texts hold each pair of tokens. Its size is bounded by the vocabularies."""
    pair = load(files)
    size = len(pair.same)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["a", "n"])

    exact = groups.select("exact").mapInArrow(count, "a bigint, n bigint").groupBy("a").agg(F.sum("n").alias("n")).toArrow()
    a = exact.column("a").to_numpy()
    other = groups.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")).toArrow()
    pairs = other.column("pair").to_numpy()
    found = pd.DataFrame({
        "a": np.concatenate([a, pairs >> SHIFT]),
        "b": np.concatenate([pair.same[a], pairs & ((1 << SHIFT) - 1)]),
        "n": np.concatenate([exact.column("n").to_numpy(), other.column("n").to_numpy()]),
    })
    return found.sort_values(["a", "b"], ignore_index=True)


def align(docs: DataFrame, files: Tokenizers) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` for every ``(doc_id, text)`` row.

    ``n_a`` and ``n_b`` count the tokens, ``groups`` is described at ``token_groups``. ``count_sum`` adds up, over
    the links of the text, how often their pair is linked in all texts; ``n_best`` counts the links whose pair is
    the most frequent one of its second token, ties included. Texts without tokens have zeros.
    """
    checkpoint_dir(docs.sparkSession)
    groups = token_groups(docs, files).checkpoint()
    counts = link_counts(groups, files)
    top = counts.groupby("b").n.transform("max").to_numpy() == counts.n.to_numpy()
    key, n = (counts.a.to_numpy() << SHIFT) | counts.b.to_numpy(), counts.n.to_numpy()
    same = load(files).same

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, total = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for name in ("exact", "pairs"):
                lists = batch.column(batch.schema.get_field_index(name))
                held = lists.value_lengths().to_numpy(zero_copy_only=False)
                links = lists.flatten().to_numpy().astype(np.int64)
                if name == "exact":
                    links = (links << SHIFT) | same[links]
                place = np.searchsorted(key, links)
                ends = np.concatenate([[0], np.cumsum(held)])
                total += np.diff(np.concatenate([[0], np.cumsum(n[place])])[ends])
                best += np.diff(np.concatenate([[0], np.cumsum(top[place])])[ends])
            columns = [batch.column(i) for i in range(5)] + [pa.array(best), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:5], "n_best", "count_sum"])

    told = groups.select("doc_id", "n_a", "n_b", "n_groups", "groups", "exact", "pairs").mapInArrow(
        compute, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, n_best bigint, count_sum bigint"
    )
    return told.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups")
