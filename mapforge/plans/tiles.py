"""Map tiles and map sheets: generalized tables cut by grid cell, tiles to render again after
changes, and one rectangular sheet cut out of the stored layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapforge.functions import geometry as G
from mapforge.operators.tiling import cell_square, cells_met, clip_to_cells, rectangle
from mapforge.plans import changes as CH
from mapforge.plans import layers as L
from mapforge.plans import maintenance as M
from mapforge.session import ensure_functions
from mapforge.sources import osm as O
from mapforge.sources.layers import box_meets

TILE_SIZE = 2000.0
TILE_HALO = 100.0


def tile_features(tables: dict[str, DataFrame], size: float = TILE_SIZE, halo: float = TILE_HALO) -> DataFrame:
    """``table_name, cell_x, cell_y, tile_area, core_area, geom``: one row per feature and tile.

    ``tables`` maps names to area tables with ``geom``. ``core_area`` is the part inside the cell
    itself, without its halo.
    """
    rows = None
    for name, table in tables.items():
        part = table.select(F.lit(name).alias("table_name"), "geom")
        rows = part if rows is None else rows.unionByName(part)
    cut = clip_to_cells(rows, size, halo)
    cell = F.struct(F.col("cell_x").alias("cx"), F.col("cell_y").alias("cy"))
    core = F.call_function("mf_intersection", F.col("geom"), cell_square(cell, size, 0.0, F.col("geom.srid")))
    return (
        cut.withColumn("_core", core)
        .select(
            "table_name",
            "cell_x",
            "cell_y",
            G.area(F.col("geom")).alias("tile_area"),
            F.coalesce(G.area(F.col("_core")), F.lit(0.0)).alias("core_area"),
            "geom",
        )
        .filter(F.col("tile_area") > 0)
    )


def tile_totals(features: DataFrame) -> DataFrame:
    """``table_name, cell_x, cell_y, n_features, tile_area, core_area`` per tile."""
    return features.groupBy("table_name", "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("n_features"),
        F.sum("tile_area").alias("tile_area"),
        F.sum("core_area").alias("core_area"),
    )


def _outline(geom: Column) -> Column:
    """A value that is equal for two areas with the same rings, whatever the order of parts and rings
    and the start and direction of each ring; for lines and points, their vertices in order."""
    edges = F.transform(
        F.flatten(geom.parts),
        lambda ring: F.zip_with(
            F.slice(ring, 1, F.greatest(F.size(ring) - 1, F.lit(0))),
            F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))),
            lambda a, b: F.array_sort(F.array(a, b)),
        ),
    )
    vertices = F.transform(G.vertices(geom), lambda p: F.array(p))
    return F.when(geom.kind.isin(*G.AREA_KINDS), F.array_sort(F.flatten(edges))).otherwise(vertices)


def changed_features(osm: O.OsmTables, moment) -> DataFrame:
    """``target, osm_type, osm_id, change, before, after`` for layer features that differ between the
    snapshot at ``moment`` and the current state.

    ``change`` is 'created', 'deleted' or 'modified'. Only features of elements that later versions
    can have touched are built, on either side.
    """
    past, later = CH.split_at(osm, moment)
    only = {
        t: ids.checkpoint(eager=True)
        for t, ids in M.affected_elements(CH.latest_tables(osm), later).items()
    }

    def side(tables, name):
        rows = L.layer_rows(L.Assembler(O.current_tables(tables)), only=only)
        content = F.struct(F.array_sort(F.map_entries("attrs")).alias("a"), _outline(F.col("geom")).alias("g"))
        return rows.select(
            "target", "osm_type", "osm_id", F.col("geom").alias(name), content.alias(f"{name}_content")
        )

    both = side(past, "before").join(side(osm, "after"), ["target", "osm_type", "osm_id"], "full_outer")
    change = (
        F.when(F.col("before").isNull(), F.lit("created"))
        .when(F.col("after").isNull(), F.lit("deleted"))
        .when(F.col("before_content") != F.col("after_content"), F.lit("modified"))
    )
    return both.select("target", "osm_type", "osm_id", change.alias("change"), "before", "after").filter(
        F.col("change").isNotNull()
    )


def expired_tiles(changed: DataFrame, size: float = TILE_SIZE, halo: float = TILE_HALO) -> DataFrame:
    """``cell_x, cell_y, n_created, n_modified, n_deleted``: tiles that a changed feature meets now
    or met before."""
    key = ["target", "osm_type", "osm_id", "change"]
    shapes = changed.select(*key, F.explode(F.array_compact(F.array("before", "after"))).alias("geom"))
    met = cells_met(shapes, size, halo).distinct()

    def count(change):
        return F.sum((F.col("change") == change).cast("long")).alias(f"n_{change}")

    return met.groupBy("cell_x", "cell_y").agg(count("created"), count("modified"), count("deleted"))


# ---- map sheets ----


def _clip_line(line: Column, window) -> Column:
    """The stretches of a line (``array<struct<x, y>>``) inside the closed window.

    Each segment is cut on its own, so a stretch that the line runs twice stays twice. Segments that
    go on where the one before ended are joined again.
    """
    x0, y0, x1, y1 = (float(v) for v in window)

    def inside(a, b):
        enter, leave, beside = [F.lit(0.0)], [F.lit(1.0)], F.lit(False)
        for start, end, low, high in ((a.x, b.x, x0, x1), (a.y, b.y, y0, y1)):
            step = F.nullif(end - start, F.lit(0.0))
            enter.append(F.least((low - start) / step, (high - start) / step))
            leave.append(F.greatest((low - start) / step, (high - start) / step))
            beside = beside | (step.isNull() & ~start.between(low, high))
        return F.struct(
            F.greatest(*enter).alias("t0"), F.least(*leave).alias("t1"), beside.alias("beside"),
            a.alias("a"), b.alias("b"),
        )

    def at(s, t):
        moved = G.xy(s.a.x + t * (s.b.x - s.a.x), s.a.y + t * (s.b.y - s.a.y))
        return F.when(t <= 0, s.a).when(t >= 1, s.b).otherwise(moved)

    n = F.greatest(F.size(line) - 1, F.lit(0))
    cuts = F.zip_with(F.slice(line, 1, n), F.slice(line, 2, n), inside)
    kept = F.filter(cuts, lambda s: ~s.beside & (s.t0 < s.t1))
    pieces = F.transform(kept, lambda s: F.array(at(s, s.t0), at(s, s.t1)))

    def join(done, piece):
        last = F.try_element_at(done, F.lit(-1))
        goes_on = F.coalesce(F.try_element_at(last, F.lit(-1)) == piece[0], F.lit(False))
        longer = F.concat(
            F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
            F.array(F.concat(last, F.slice(piece, 2, 1))),
        )
        return F.when(goes_on, longer).otherwise(F.concat(done, F.array(piece)))

    return F.aggregate(pieces, F.array().cast(f"array<array<{G.POINT_DDL}>>"), join)


def clip_layer(layer: DataFrame, target: str, window) -> DataFrame:
    """``target, osm_type, osm_id, area, length, geom``: the parts of one stored layer's features
    inside the closed window ``(min_x, min_y, max_x, max_y)``.

    The stored box columns let the scan skip what lies outside. Features wholly inside stay as they
    are. Areas and lines that only touch the window give no row.
    """
    ensure_functions(layer.sparkSession)
    x0, y0, x1, y1 = (float(v) for v in window)
    near = layer.filter(box_meets(window))
    whole = (
        (F.col("min_x") >= x0) & (F.col("max_x") <= x1) & (F.col("min_y") >= y0) & (F.col("max_y") <= y1)
    )
    kind = L.LAYERS[target].kind
    g = F.col("geom")
    if kind == "area":
        sheet = rectangle(F.lit(x0), F.lit(y0), F.lit(x1), F.lit(y1), g.srid)
        cut = G.set_kind(F.when(whole, g).otherwise(F.call_function("mf_intersection", g, sheet)), "MultiPolygon")
    elif kind == "line":
        stretches = F.transform(_clip_line(G.vertices(g), window), lambda s: F.array(s))
        cut = F.when(whole, G.set_kind(g, "MultiLineString")).otherwise(
            G.geometry("MultiLineString", g.srid, stretches)
        )
    else:
        cut = g
    rows = near.select("osm_type", "osm_id", cut.alias("geom")).filter(~G.is_collapsed(F.col("geom")))
    measured = rows.select(
        F.lit(target).alias("target"),
        "osm_type",
        "osm_id",
        (G.area(g) if kind == "area" else F.lit(0.0)).alias("area"),
        (G.length(g) if kind == "line" else F.lit(0.0)).alias("length"),
        "geom",
    )
    return measured if kind == "point" else measured.filter(F.col(kind if kind == "area" else "length") > 0)
