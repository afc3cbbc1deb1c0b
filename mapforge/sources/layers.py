"""Stored layers: written whole, laid out for window reads, and checked for key violations.

A layer is written with its bounding box as four plain columns, and its rows follow a space-filling curve
through the grid cells. Every stretch of the curve is a compact piece of the map, so Parquet row-group
statistics let a window read skip most of the files in either direction. Rows are computed once: they are
written as they come, checked, and laid out from there. Every write makes a new version in a folder of its
own, and the newest finished version is the table. A process that stops at any moment leaves the version
before it in force, and a rerun replaces rather than appends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapforge.functions import geometry as G
from mapforge.operators.ids import assign_ids
from mapforge.operators.tiling import rectangle
from mapforge.session import ensure_functions

#: Versions that this process wrote and may remove once they are superseded.
_WRITTEN: set[str] = set()

BOX_COLS = ["min_x", "min_y", "max_x", "max_y"]


def key_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values held by more than one row, and rows whose key is NULL: ``*key, n_rows``."""
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    grouped = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
    repeated = grouped.filter((F.col("n_rows") > 1) & ~any_null)
    nulls = (
        df.filter(any_null)
        .groupBy()
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 0)
        .select(*[F.lit(None).cast(df.schema[k].dataType).alias(k) for k in key], "n_rows")
    )
    return repeated.unionByName(nulls)


def with_box(df: DataFrame, geom: str = "geom") -> DataFrame:
    box = G.bbox(F.col(geom))
    return df.select("*", *[box[c].alias(c) for c in BOX_COLS])


def curve_position(cx: Column, cy: Column) -> Column:
    """Place of a grid cell on the Z-order curve, which takes the bits of both cell numbers by turns."""

    def apart(cell: Column) -> Column:
        bits = (cell + (1 << 30)).cast("bigint").bitwiseAND(F.lit((1 << 31) - 1))
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits

    return apart(cx).bitwiseOR(F.shiftleft(apart(cy), 1))


def write_layer(
    df: DataFrame,
    path: str,
    key: list[str] | None = ("fid",),
    cell_size: float = 1000.0,
    order_by: list[str] | None = None,
    keep: int = 0,
    number_by: list[str] | None = None,
) -> int:
    """Writes ``df`` to ``path`` whole, with box columns, in the order of the curve; returns the row count.

    With ``order_by``, rows are sorted by those columns instead, for reads that filter on them. ``keep``
    superseded versions stay, for readers that still hold them. With ``number_by``, a unique key of the rows,
    ``fid`` is added, which numbers them 1..n in that order; only the keys are sorted for it.

    The input is computed once. Refuses to write when ``key`` is NULL or repeated in some row: a refused table
    never replaces the old one.
    """
    spark = df.sparkSession
    place = f"{path.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    computed, staging = f"{place}-computed", f"{place}-ordered"
    (df if "geom" not in df.columns or "min_x" in df.columns else with_box(df)).write.parquet(computed)
    rows = spark.read.parquet(computed)
    checked = list(number_by or key or [])
    if checked and not key_violations(rows, checked).isEmpty():
        remove_folder(spark, computed)
        raise ValueError(f"key {checked} is NULL or repeated in {path}")
    if number_by:
        rows = assign_ids(rows.select(*number_by), number_by).join(rows, number_by).select("fid", *rows.columns)
    if not order_by and "min_x" in rows.columns:
        cells = [F.floor(F.col(c) / cell_size) for c in ("min_x", "min_y")]
        order_by = [curve_position(*cells)]
    if order_by:
        rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    if order_by or number_by:
        rows.write.parquet(staging)
        remove_folder(spark, computed)
    else:
        staging = computed
    return spark.read.parquet(_publish(spark, staging, path, keep)).count()


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Deletes a folder; for callers that wrote it themselves in the same run."""
    p, fs = _fs(spark, folder)
    fs.delete(p, True)


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of a table's finished versions, oldest first."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return sorted(n for n in names if n.startswith("version-"))


def _publish(spark: SparkSession, staging: str, path: str, keep: int = 0) -> str:
    """Makes a finished folder the table's newest version, by one rename.

    The versions before it, but for the last ``keep``, are removed if this process wrote them; others are
    left to their owner.
    """
    before = _versions(spark, path)
    number = int(before[-1].split("-")[1]) + 1 if before else 1
    target = f"{path.rstrip('/')}/version-{number:012d}"
    source, fs = _fs(spark, staging)
    if not fs.rename(source, _fs(spark, target)[0]):
        raise OSError(f"cannot move {staging} to {target}")
    _WRITTEN.add(target)
    for name in before[: len(before) - keep]:
        old = f"{path.rstrip('/')}/{name}"
        if old in _WRITTEN:
            _WRITTEN.remove(old)
            remove_folder(spark, old)
    return target


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of a stored table's newest finished version; None if there is none."""
    names = _versions(spark, path)
    return f"{path.rstrip('/')}/{names[-1]}" if names else None


def read_layer(spark: SparkSession, path: str, window=None) -> DataFrame:
    """Reads a stored layer; with ``window = (min_x, min_y, max_x, max_y)`` only the rows whose
    box meets it, a filter Parquet pushes down to row groups."""
    df = spark.read.parquet(current_version(spark, path) or path)
    if window is not None:
        df = df.filter(box_meets(window))
    return df


def box_meets(window) -> Column:
    x0, y0, x1, y1 = (float(v) for v in window)
    return (
        (F.col("min_x") <= x1)
        & (F.col("max_x") >= x0)
        & (F.col("min_y") <= y1)
        & (F.col("max_y") >= y0)
    )


def default_window(df: DataFrame, side: float = 2000.0, unit: float = 1000.0):
    """A square of ``side`` whose lower-left corner is the least x and y, rounded down to ``unit``;
    None for a layer without shapes."""
    row = df.agg(F.min("min_x").alias("x"), F.min("min_y").alias("y")).first()
    if row is None or row["x"] is None:
        return None
    x0 = unit * (row["x"] // unit)
    y0 = unit * (row["y"] // unit)
    return (x0, y0, x0 + side, y0 + side)


def features_in_window(df: DataFrame, window) -> DataFrame:
    """Rows of a stored layer whose shape meets the closed window, edge included; none without one."""
    ensure_functions(df.sparkSession)
    if window is None:
        return df.limit(0)
    corners = [F.lit(float(v)) for v in window]
    meets = F.call_function("mf_intersects", F.col("geom"), rectangle(*corners, F.col("geom.srid")))
    return df.filter(box_meets(window)).filter(meets)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small text file (through a temporary name, then a rename) on any Hadoop file
    system; used to record that a table is complete."""
    p, fs = _fs(spark, path)
    tmp, _ = _fs(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(p):
        fs.delete(p, False)
    fs.rename(tmp, p)


def read_marker(spark: SparkSession, path: str) -> str | None:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text
