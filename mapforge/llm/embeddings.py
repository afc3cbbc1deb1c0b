"""Near-duplicate vectors: sign hashing in several tables, exact cosines, connected components.

Each table cuts space by random hyperplanes; vectors with the same label and the same signs share a
bucket. Buckets are compared whole: every pair in them gets its exact cosine in double precision. A pair
that meets in several tables counts only in the first, so link counts need no list of pairs. Large
buckets are compared in tiles, each pair of tiles as a group of its own, so that no task holds a whole
bucket. Equal vectors of a label are one vector with a weight.

The number of hyperplanes grows with the logarithm of the number of vectors, so that few vectors share a bucket
by chance. The number of tables follows from it: a pair at the threshold is missed by all of them with
probability 3e-5. At 0.98 such a pair agrees in one hyperplane with probability 0.936, in all 16 of a table with
0.35, and 24 tables are needed. Closer pairs are missed less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapforge.operators.components import connected_components
from mapforge.session import checkpoint_dir

#: Probability with which a pair at the threshold may meet in no table.
MISSED = 3e-5
#: Least and most hyperplanes of a table.
PLANES = 12, 31
#: Distinct vectors in one side of a comparison.
TILE = 2048
#: Buckets of up to this many vectors are compared many at a time.
SMALL = 16


def tables_and_planes(vectors: int, threshold: float) -> tuple[int, int]:
    """Size of the hash tables for a number of distinct vectors."""
    planes = int(np.clip(np.ceil(np.log2(max(vectors, 1))), *PLANES))
    together = (1 - np.arccos(threshold) / np.pi) ** planes
    return int(np.ceil(np.log(MISSED) / np.log1p(-together))), planes


def _codes(tables: int, planes: int, seed: int):
    """Bucket number of a vector in every table, as an array."""

    @F.pandas_udf("array<int>")
    def codes(vectors: pd.Series) -> pd.Series:
        out: list = [None] * len(vectors)
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            normals = np.random.default_rng([seed, int(size)]).standard_normal((size, tables * planes))
            signs = np.stack(vectors.iloc[at].to_list()) @ normals > 0
            numbers = signs.reshape(len(at), tables, planes) @ (1 << np.arange(planes))
            for i, row in zip(at, numbers.astype(np.int32)):
                out[i] = row
        return pd.Series(out)

    return codes


def _near(
    unit: np.ndarray, group: np.ndarray, across: np.ndarray, second: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group whose cosine reaches the threshold.

    ``across`` marks groups of two tiles, in which only pairs from different tiles count. Rows are sorted by
    group and ``second``, which marks the rows of the second tile.
    """
    first = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
    ends = np.append(first[1:], len(group))
    size = ends - first
    left, right = [], []
    large = (size > SMALL) | across[first]
    later = np.repeat(np.where(large, 0, ends), size) - np.arange(len(group)) - 1  # rows that follow in a small group
    later = np.maximum(later, 0)
    i = np.repeat(np.arange(len(group)), later)
    j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(later) - later, later)
    near = np.einsum("ij,ij->i", unit[i], unit[j]) >= threshold
    left.append(i[near])
    right.append(j[near])
    for a, b in zip(first[large], ends[large]):
        if across[a]:
            cut = a + np.count_nonzero(~second[a:b])
            i, j = np.nonzero(unit[a:cut] @ unit[cut:b].T >= threshold)
        else:
            cut = a
            i, j = np.nonzero(np.triu(unit[a:b] @ unit[a:b].T >= threshold, 1))
        left.append(i + a)
        right.append(j + cut)
    return np.concatenate(left), np.concatenate(right)


def _least_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Least row of each row's component: every round links components to the least one that they touch."""
    root = np.arange(n)
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(root, above := root[root]):
            root = above
    return root


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _compare(threshold: float, tables: int):
    """Links within each bucket, or pair of tiles of one: weights per vector and a spanning set of links.

    Rows come sorted by group. Whole groups are compared together, as many as a batch holds.
    """

    def links(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        column = {name: rows.column(name).combine_chunks() for name in rows.column_names}
        node, weight, table = (column[c].to_numpy() for c in ("node", "weight", "bucket_table"))
        keys = np.stack([column[c].to_numpy() for c in ("bucket", "tile_a", "tile_b")])
        group = np.cumsum(np.concatenate([[0], (np.diff(keys, axis=1) != 0).any(axis=0)]))
        across = keys[1] != keys[2]
        second = column["tile"].to_numpy() != keys[1]
        width = column["unit"].value_lengths().to_numpy()
        left, right = [], []
        for size in np.unique(width):
            at = np.flatnonzero(width == size)
            unit = _matrix(column["unit"].take(pa.array(at)), size)
            a, b = _near(unit, group[at], across[at], second[at], threshold)
            left.append(at[a])
            right.append(at[b])
        a, b = np.concatenate(left), np.concatenate(right)
        codes = _matrix(column["codes"], tables)
        new = (codes[a] == codes[b]).argmax(axis=1) == table[a]  # or else the pair met in a table before
        a, b = a[new], b[new]
        held = np.bincount(a, weight[b], len(node)) + np.bincount(b, weight[a], len(node))
        some = np.flatnonzero(held)
        root = _least_linked(a, b, len(node))
        return pa.RecordBatch.from_arrays(
            [pa.array(node[some]), pa.array(held[some].astype(np.int64)), pa.array(node[root[some]])], ["node", "links", "other"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("bucket", "tile_a", "tile_b")])
            last = np.flatnonzero((keys != keys[:, -1:]).any(axis=0))
            cut = int(last[-1]) + 1 if len(last) else 0
            before = [held[-1].column(held[-1].schema.get_field_index(c))[-1].as_py() for c in ("bucket", "tile_a", "tile_b")] if held else None
            if cut or (held and before != keys[:, 0].tolist()):
                # the last group may go on in the next batch
                if cut:
                    yield links(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                else:
                    yield links(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.98, seed: int = 7) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``(vec_id, embedding, label)``.

    ``n_links`` counts the other vectors of the same label with a cosine of ``threshold`` or more.
    ``component_id`` is the smallest ``vec_id`` that links reach, the vector's own included; ``kept``
    marks that one. Vectors that are NULL, empty, all zero or hold a NULL, NaN or infinite component, and
    those with a NULL label, link with nothing. Vectors of different lengths never link. ``vec_id`` must
    be unique.
    """
    checkpoint_dir(vectors.sparkSession)
    exact = F.transform("embedding", lambda x: x.cast("double"))
    largest = F.array_max(F.transform(exact, F.abs))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & sound & (largest > 0), F.lit(False))
    rows = vectors.select("vec_id", "label", F.when(usable, exact).alias("v"), largest.alias("top"))
    # scaled by the largest component first, so that squares neither overflow nor vanish
    scaled = F.transform("v", lambda x: x / F.col("top"))
    norm = F.sqrt(F.aggregate("s", F.lit(0.0), lambda total, x: total + x * x))
    classes = (
        rows.filter("v is not null")
        .groupBy("label", "v", "top")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("weight"))
        .withColumn("s", scaled)
        .withColumn("unit", F.transform("s", lambda x: x / norm))
        .select("node", "weight", "label", "unit")
        .checkpoint()
    )
    tables, planes = tables_and_planes(classes.count(), threshold)
    classes = classes.withColumn("codes", _codes(tables, planes, seed)("unit")).checkpoint()
    # only buckets that hold two vectors or more need the vectors themselves
    places = classes.select("node", "label", F.size("unit").alias("size"), F.posexplode("codes").alias("bucket_table", "code"))
    key = ["label", "size", "bucket_table", "code"]
    shared = places.groupBy(*key).agg(F.count("*").alias("held")).filter("held > 1")
    shared = shared.withColumn("bucket", F.monotonically_increasing_id()).checkpoint()
    parts = F.ceil(F.col("held") / TILE).cast("int")
    met = places.join(shared, key).select("node", "bucket", "bucket_table", parts.alias("parts"))
    tile = F.pmod(F.xxhash64("node"), "parts").cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda j: F.struct(F.least(j, "tile").alias("tile_a"), F.greatest(j, "tile").alias("tile_b")),
    )
    dealt = (
        met.withColumn("tile", tile)
        .select("node", "bucket", "bucket_table", "tile", F.inline(pairs))
        .join(classes.select("node", "weight", "unit", "codes"), "node")
    )
    group = ["bucket", "tile_a", "tile_b"]
    found = (
        dealt.repartition(*group)
        .sortWithinPartitions(*group, F.col("tile") != F.col("tile_a"), "node")
        .mapInArrow(_compare(threshold, tables), "node bigint, links bigint, other bigint")
        .checkpoint()
    )
    groups = connected_components(found.select(F.col("node").alias("src"), F.col("other").alias("dst")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    per_class = (
        classes.select("node", "weight")
        .join(links, "node", "left")
        .join(groups, "node", "left")
        .select("node", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n"), F.coalesce("component", "node").alias("c"))
    )
    owner = rows.filter("v is not null").groupBy("label", "v").agg(F.min("vec_id").alias("node")).join(per_class, "node")
    return (
        rows.join(owner, ["label", "v"], "left")
        .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("c", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
