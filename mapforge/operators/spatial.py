"""Spatial join on a uniform grid, stated as an equi-join Spark can shuffle and skew-split.

Each row carries a bounding box, already grown by whatever distance the predicate tolerates. Boxes
are exploded to the grid cells they cover and the two sides are equi-joined on the cell. A pair of
boxes meets in every cell their overlap covers; it is kept only in the cell holding the lower-left
corner of that overlap, so each pair comes out once without a ``distinct``. An exact predicate runs
on the candidate pairs afterwards.

Long lines would cover many cells, so they are first cut into chunks of a few vertices each
(:func:`line_chunks`); a pair found through several chunks is merged by its keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapforge.functions import geometry as G


def grown_box(box: Column, margin: float) -> Column:
    return F.struct(
        (box.min_x - margin).alias("min_x"),
        (box.min_y - margin).alias("min_y"),
        (box.max_x + margin).alias("max_x"),
        (box.max_y + margin).alias("max_y"),
    )


def cells(box: Column, cell_size: float) -> Column:
    """``array<struct<cx, cy>>`` of the grid cells a box covers."""
    x0 = F.floor(box.min_x / cell_size)
    x1 = F.floor(box.max_x / cell_size)
    y0 = F.floor(box.min_y / cell_size)
    y1 = F.floor(box.max_y / cell_size)
    return F.flatten(
        F.transform(
            F.sequence(x0, x1),
            lambda cx: F.transform(
                F.sequence(y0, y1), lambda cy: F.struct(cx.alias("cx"), cy.alias("cy"))
            ),
        )
    )


def box_pairs(
    left: DataFrame,
    right: DataFrame,
    cell_size: float,
    left_box: str = "l_box",
    right_box: str = "r_box",
    keep_cell: bool = False,
) -> DataFrame:
    """All pairs of rows whose boxes intersect (closed boxes), each pair once.

    The two sides must have disjoint column names. Rows with a NULL box take no part. With
    ``keep_cell``, ``cell`` (``struct<cx, cy>``) names the grid cell where the pair was found.
    """
    lb = F.col(left_box)
    rb = F.col(right_box)
    l_cells = left.filter(lb.isNotNull()).withColumn("_cell", F.explode(cells(lb, cell_size)))
    r_cells = right.filter(rb.isNotNull()).withColumn("_rcell", F.explode(cells(rb, cell_size)))
    # a merge join: shapes take many times the room that Spark expects, too much to send one side everywhere
    joined = l_cells.join(
        r_cells.hint("merge"),
        (F.col("_cell.cx") == F.col("_rcell.cx")) & (F.col("_cell.cy") == F.col("_rcell.cy")),
        "inner",
    )
    overlap = (
        (lb.min_x <= rb.max_x)
        & (rb.min_x <= lb.max_x)
        & (lb.min_y <= rb.max_y)
        & (rb.min_y <= lb.max_y)
    )
    ref_x = F.greatest(lb.min_x, rb.min_x)
    ref_y = F.greatest(lb.min_y, rb.min_y)
    home = (F.floor(ref_x / cell_size) == F.col("_cell.cx")) & (
        F.floor(ref_y / cell_size) == F.col("_cell.cy")
    )
    found = joined.filter(overlap & home).drop("_rcell")
    return found.withColumnRenamed("_cell", "cell") if keep_cell else found.drop("_cell")


def line_chunks(df: DataFrame, geom: str = "geom", max_segments: int = 8) -> DataFrame:
    """Cuts every line into pieces of at most ``max_segments`` segments, adding ``chunk`` (0-based)
    and replacing ``geom`` with the piece. Pieces share their end vertices, so together they cover
    the line exactly; a one-vertex line stays one piece.
    """
    pts = G.vertices(F.col(geom))
    n = F.size(pts)
    n_chunks = F.greatest(F.ceil((n - 1) / F.lit(max_segments)), F.lit(1)).cast("int")
    pieces = F.transform(
        F.sequence(F.lit(0), n_chunks - 1),
        lambda i: F.struct(
            i.alias("chunk"),
            F.slice(pts, i * max_segments + 1, max_segments + 1).alias("pts"),
        ),
    )
    return (
        df.withColumn("_piece", F.explode(pieces))
        .withColumn("chunk", F.col("_piece.chunk"))
        .withColumn(geom, G.linestring(F.col("_piece.pts"), F.col(geom).srid))
        .drop("_piece")
    )
