"""Whole-text work in Arrow batches: words, hashes and word windows as numpy arrays.

Texts are never looped over byte by byte. A batch is cut into slices of bounded size, the bytes of a
slice are classified by a table, and words and windows get 64-bit polynomial hashes from prefix sums
modulo 2**64. A single text longer than the slice size forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 20
#: Odd 64-bit multipliers of the two hash levels, bytes within a word and words within a window.
BYTE_BASE = 0x9E3779B97F4A7C15 | 3
WORD_BASE = 0xD6E8FEB86659FD93 | 3


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Table of 256 flags, true for bytes within the closed ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but ASCII white space belongs to a word.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: ASCII digits and lower-case letters, and every byte of a non-ASCII character.
ALNUM = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
#: Lower-cases A-Z only.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[0x41:0x5B] += 0x20


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that any of their bits can serve as a hash (splitmix finalizer)."""
    h = h.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h ^= h >> np.uint64(shift)
        h *= np.uint64(factor)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))


@lru_cache(maxsize=4)
def _power_table(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(b: int) -> np.ndarray:
        steps = np.full(size, b & (2**64 - 1), np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return table(base), table(pow(base, -1, 2**64))


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` modulo 2**64 for i < n."""
    up, down = _power_table(base, max(1 << 16, 1 << (n - 1).bit_length() if n > 1 else 1))
    return up[:n], down[:n]


def prefix_sums(values: np.ndarray, base: int) -> np.ndarray:
    """Sums of ``values[i] * base**i``, from which every window's polynomial hash follows."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values))[0], out=out[1:])
    return out


class Texts:
    """The texts of one slice: ``data`` holds their bytes, row r from ``offsets[r]`` to ``offsets[r + 1]``."""

    def __init__(self, column: pa.Array, fold: np.ndarray | None = None):
        column = column.cast(pa.large_binary()).fill_null(b"")
        edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][: len(column) + 1]
        body = column.buffers()[2]
        data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
        self.data = data[edges[0] : edges[-1]]
        if fold is not None:
            self.data = fold[self.data]
        self.offsets = edges - edges[0]
        self.n = len(column)

    def bytes_of(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


class Words:
    """Words of a slice: byte range ``start``/``end``, ``row``, and ``first``: word index where each row begins."""

    def __init__(self, texts: Texts, word_bytes: np.ndarray = NOT_SPACE):
        inside = word_bytes[texts.data]
        edge = np.zeros(len(inside) + 1, bool)  # rows begin here, so words do not run across
        edge[texts.offsets] = True
        before = np.zeros(len(inside) + 1, bool)
        before[1:] = inside
        after = np.zeros(len(inside) + 1, bool)
        after[:-1] = inside
        self.start = np.flatnonzero(after & (~before | edge))
        self.end = np.flatnonzero(before & (~after | edge))
        self.first = np.searchsorted(self.start, texts.offsets)
        self.count = np.diff(self.first)
        self.row = np.repeat(np.arange(texts.n), self.count)
        self._texts = texts
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """64-bit hash of every word, or of its first ``longest`` bytes."""
        if self._sums is None:
            self._sums = prefix_sums(_BYTE_VALUES[self._texts.data], BYTE_BASE)
        end = self.end if longest is None else np.minimum(self.end, self.start + longest)
        if not len(self.start):
            return np.zeros(0, np.uint64)
        down = powers(BYTE_BASE, len(self._texts.data) + 1)[1]
        return mix((self._sums[end] - self._sums[self.start]) * down[self.start])


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive word hashes (across rows too: callers mask those)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = prefix_sums(hashes, WORD_BASE)
    return mix((sums[length:] - sums[:n]) * powers(WORD_BASE, n)[1])


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` for each row, rows beginning at ``first`` (with the end as last entry)."""
    sums = np.zeros(len(values) + 1)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows that hold about ``most`` bytes of text each."""
    column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary())
    sizes = np.diff(np.frombuffer(column.buffers()[1], np.int64)[column.offset :][: len(column) + 1]) if len(column) else []
    begin, held = 0, 0
    for i, size in enumerate(sizes):
        if i > begin and held + size > most:
            yield batch.slice(begin, i - begin)
            begin, held = i, 0
        held += int(size)
    if begin < batch.num_rows:
        yield batch.slice(begin)


def annotate(
    docs: DataFrame,
    compute: Callable[[pa.RecordBatch], dict[str, pa.Array | np.ndarray | list]],
    fields: str,
    keep: list[str] | None = None,
    text: str = "text",
    where: str | None = None,
) -> DataFrame:
    """Adds columns computed from whole slices of rows; one pass, no shuffle.

    ``fields`` declares the new columns as DDL. They replace columns of the same name. ``keep`` names
    the input columns that stay (default: all). ``where`` names a computed flag that is not returned:
    rows for which it is false are left out.
    """
    added = StructType.fromDDL(fields)
    taken = {n.lower() for n in added.names}
    kept = [f for f in docs.schema if (keep is None or f.name in keep) and f.name.lower() not in taken]
    names = [f.name for f in kept]

    def compute_all(part: pa.RecordBatch) -> pa.RecordBatch:
        new = compute(part)
        columns = [part.column(part.schema.get_field_index(n)) for n in names]
        columns += [_array(new[f.name], f) for f in added]
        out = pa.RecordBatch.from_arrays(columns, names + added.names)
        return out.filter(pa.array(new[where], pa.bool_())) if where else out

    return _map_slices(docs, compute_all, StructType(kept + list(added)), [*names, text], text)


def expand(
    docs: DataFrame,
    compute: Callable[[pa.RecordBatch], dict[str, np.ndarray]],
    fields: str,
    columns: list[str],
    text: str = "text",
    most: int = SLICE_BYTES,
) -> DataFrame:
    """Rows computed from whole slices of the given columns, any number for each slice."""
    schema = StructType.fromDDL(fields)

    def compute_all(part: pa.RecordBatch) -> pa.RecordBatch:
        new = compute(part)
        return pa.RecordBatch.from_arrays([_array(new[f.name], f) for f in schema], schema.names)

    return _map_slices(docs, compute_all, schema, columns, text, most)


def _map_slices(
    docs: DataFrame, compute: Callable, schema: StructType, columns: list[str], text: str,
    most: int = SLICE_BYTES,
) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, most):
                yield compute(part)

    return docs.select([F.col(f"`{c}`") for c in dict.fromkeys(columns)]).mapInArrow(run, schema)


_ARROW = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
    "boolean": pa.bool_(), "array<bigint>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64()),
    "binary": pa.binary(), "array<string>": pa.list_(pa.string()),
}


def _array(values, field: StructField) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values, _ARROW[field.dataType.simpleString()])
