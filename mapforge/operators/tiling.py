"""Cutting shapes at the cells of a square grid.

A regional forest can cover tens of thousands of cells, and copying it whole to each of them would
multiply the layer. Shapes are therefore cut twice: first into blocks of ``BLOCK`` x ``BLOCK`` cells,
then each piece into its cells, so a cell only ever handles the vertices near it.

Cell (cx, cy) is the square whose lower-left corner is (size * cx, size * cy). A ``halo`` widens every
cell on all four sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapforge.functions import geometry as G
from mapforge.operators.partitioning import spread
from mapforge.operators.spatial import cells, grown_box
from mapforge.session import ensure_functions

BLOCK = 16


def rectangle(min_x, min_y, max_x, max_y, srid) -> Column:
    """The axis-aligned rectangle between two corners, as a Polygon."""
    ring = F.array(
        G.xy(min_x, min_y), G.xy(max_x, min_y), G.xy(max_x, max_y), G.xy(min_x, max_y), G.xy(min_x, min_y)
    )
    return G.geometry("Polygon", srid, F.array(F.array(ring)))


def cell_square(cell: Column, size: float, halo: float, srid) -> Column:
    """The square of a ``struct<cx, cy>`` cell, widened by ``halo``."""
    x, y = cell.cx * F.lit(float(size)), cell.cy * F.lit(float(size))
    return rectangle(x - halo, y - halo, x + size + halo, y + size + halo, srid)


def _on_cells(shapes: DataFrame, geom: str, size: float, halo: float, cell: str) -> DataFrame:
    """One row per shape and cell whose widened square meets the shape's box."""
    g = F.col(geom)
    return shapes.filter(~G.is_collapsed(g)).withColumn(
        cell, F.explode(cells(grown_box(G.bbox(g), halo), size))
    )


def _in_block(cell: str, block: str) -> Column:
    return (F.floor(F.col(f"{cell}.cx") / BLOCK) == F.col(f"{block}.cx")) & (
        F.floor(F.col(f"{cell}.cy") / BLOCK) == F.col(f"{block}.cy")
    )


def clip_to_cells(areas: DataFrame, size: float, halo: float = 0.0, geom: str = "geom") -> DataFrame:
    """The part of every area inside each widened cell: ``geom`` replaced, ``cell_x, cell_y`` added.

    Cells that share no area with a shape give no row. Lines and points are not for this function.
    """
    ensure_functions(areas.sparkSession)

    def clipped(df, cell, side):
        square = cell_square(F.col(cell), side, halo, F.col(geom).srid)
        cut = F.call_function("mf_intersection", F.col(geom), square)
        # exploding keeps Spark from cutting once for the filter and once more for the result
        return df.withColumn(geom, F.explode(F.filter(F.array(cut), lambda g: ~G.is_collapsed(g))))

    blocks = clipped(_on_cells(areas, geom, size * BLOCK, halo, "_block"), "_block", size * BLOCK)
    fine = _on_cells(spread(blocks, "_block"), geom, size, halo, "_cell").filter(_in_block("_cell", "_block"))
    return (
        clipped(fine, "_cell", size)
        .withColumn("cell_x", F.col("_cell.cx"))
        .withColumn("cell_y", F.col("_cell.cy"))
        .drop("_block", "_cell")
    )


def cells_met(shapes: DataFrame, size: float, halo: float = 0.0, geom: str = "geom") -> DataFrame:
    """The cells whose widened, closed square meets a shape of any kind; ``geom`` gives way to
    ``cell_x, cell_y``."""
    ensure_functions(shapes.sparkSession)

    def meeting(df, cell, side):
        square = cell_square(F.col(cell), side, halo, F.col(geom).srid)
        return df.filter(F.call_function("mf_intersects", F.col(geom), square))

    blocks = meeting(_on_cells(shapes, geom, size * BLOCK, halo, "_block"), "_block", size * BLOCK)
    fine = _on_cells(spread(blocks, "_block"), geom, size, halo, "_cell").filter(_in_block("_cell", "_block"))
    return (
        meeting(fine, "_cell", size)
        .withColumn("cell_x", F.col("_cell.cx"))
        .withColumn("cell_y", F.col("_cell.cy"))
        .drop("_block", "_cell", geom)
    )


def points_in_areas(points: DataFrame, areas: DataFrame, size: float = 500.0) -> DataFrame:
    """Pairs of a point (``x, y``) and an area (``geom``) that holds it, edges included.

    Both sides must have different column names otherwise. A point lies in one cell and meets only
    the pieces of areas cut to that cell, so no area is copied whole. ``geom`` is not returned.
    """
    pieces = clip_to_cells(areas, size)
    located = points.withColumn("cell_x", F.floor(F.col("x") / size)).withColumn(
        "cell_y", F.floor(F.col("y") / size)
    )
    inside = F.call_function("mf_intersects", F.col("geom"), G.point("x", "y", F.col("geom.srid")))
    return located.join(pieces, ["cell_x", "cell_y"]).filter(inside).drop("cell_x", "cell_y", "geom")
