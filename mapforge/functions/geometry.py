"""The geometry column and Column expressions that measure, build and move it.

A geometry is a plain nested struct, so Spark's own array functions can measure and move it
without leaving the JVM::

    struct<kind: string, srid: int, parts: array<array<array<struct<x: double, y: double>>>>>
                                              part  ring  vertex

``kind`` is the OGC type name. A polygon part is a list of closed rings, the shell first; a line is
one part with one open ring; a point is one part with one single-vertex ring. An empty geometry
has no parts, which differs from NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT_DDL = "struct<x:double,y:double>"
GEOM_DDL = f"struct<kind:string,srid:int,parts:array<array<array<{POINT_DDL}>>>>"
POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOM_TYPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("parts", T.ArrayType(T.ArrayType(T.ArrayType(POINT_TYPE)))),
    ]
)

AREA_KINDS = ("Polygon", "MultiPolygon")
LINE_KINDS = ("LineString", "MultiLineString")
POINT_KINDS = ("Point", "MultiPoint")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def xy(x, y) -> Column:
    return F.struct(_c(x).cast("double").alias("x"), _c(y).cast("double").alias("y"))


def geometry(kind: str, srid, parts) -> Column:
    """Builds a geometry struct from its kind, SRID and nested part arrays."""
    srid_col = srid if isinstance(srid, Column) else F.lit(srid)
    return F.struct(
        F.lit(kind).alias("kind"),
        srid_col.cast("int").alias("srid"),
        _c(parts).cast(f"array<array<array<{POINT_DDL}>>>").alias("parts"),
    )


def point(x, y, srid) -> Column:
    return geometry("Point", srid, F.array(F.array(F.array(xy(x, y)))))


def linestring(points, srid) -> Column:
    """A LineString from an ``array<struct<x, y>>`` column."""
    return geometry("LineString", srid, F.array(F.array(_c(points))))


def multipolygon_of_ring(ring, srid) -> Column:
    """A one-part, one-ring MultiPolygon from a closed ``array<struct<x, y>>``."""
    return geometry("MultiPolygon", srid, F.array(F.array(_c(ring))))


def vertices(g) -> Column:
    """All vertices of a geometry in order, as ``array<struct<x, y>>``."""
    return F.flatten(F.flatten(_c(g).parts))


def n_points(g) -> Column:
    """Vertex count, closing vertices of rings included."""
    return F.size(vertices(g))


def is_empty(g) -> Column:
    return F.size(_c(g).parts) == 0


def ring_signed_area(ring) -> Column:
    """Shoelace area of one ring, taken about its first vertex to keep precision in metres."""
    r = _c(ring)
    n = F.size(r)
    first = F.try_element_at(r, F.lit(1))
    x0 = first.x
    y0 = first.y
    terms = F.zip_with(
        F.slice(r, 1, n - 1),
        F.slice(r, 2, n - 1),
        lambda a, b: (a.x - x0) * (b.y - y0) - (b.x - x0) * (a.y - y0),
    )
    return F.when(n >= 3, F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v) / 2.0).otherwise(
        F.lit(0.0)
    )


def ring_area(ring) -> Column:
    return F.abs(ring_signed_area(ring))


def polygon_area(rings) -> Column:
    """Area of one polygon part: its shell minus its holes, whatever their winding."""
    r = _c(rings)
    holes = F.aggregate(
        F.transform(F.slice(r, 2, F.greatest(F.size(r) - 1, F.lit(0))), ring_area),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )
    return F.when(F.size(r) >= 1, ring_area(F.try_element_at(r, F.lit(1))) - holes).otherwise(F.lit(0.0))


def area(g) -> Column:
    """Planar area: shells minus holes for polygons, 0 for other kinds."""
    gc = _c(g)
    total = F.aggregate(F.transform(gc.parts, polygon_area), F.lit(0.0), lambda acc, v: acc + v)
    return F.when(gc.kind.isin(*AREA_KINDS), total).when(gc.isNotNull(), F.lit(0.0))


def path_length(ring) -> Column:
    r = _c(ring)
    n = F.size(r)
    seg = F.zip_with(
        F.slice(r, 1, F.greatest(n - 1, F.lit(0))),
        F.slice(r, 2, F.greatest(n - 1, F.lit(0))),
        lambda a, b: F.hypot(b.x - a.x, b.y - a.y),
    )
    return F.when(n >= 2, F.aggregate(seg, F.lit(0.0), lambda acc, v: acc + v)).otherwise(
        F.lit(0.0)
    )


def _sum_rings(g, fn) -> Column:
    return F.aggregate(
        F.transform(
            _c(g).parts,
            lambda part: F.aggregate(F.transform(part, fn), F.lit(0.0), lambda a, v: a + v),
        ),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )


def length(g) -> Column:
    """Line length for line kinds, 0 otherwise."""
    gc = _c(g)
    return F.when(gc.kind.isin(*LINE_KINDS), _sum_rings(gc, path_length)).when(
        gc.isNotNull(), F.lit(0.0)
    )


def perimeter(g) -> Column:
    """Total length of all rings for polygon kinds, 0 otherwise."""
    gc = _c(g)
    return F.when(gc.kind.isin(*AREA_KINDS), _sum_rings(gc, path_length)).when(
        gc.isNotNull(), F.lit(0.0)
    )


def bbox(g) -> Column:
    """``struct<min_x, min_y, max_x, max_y>`` of all vertices; NULLs for an empty geometry."""
    v = vertices(g)
    xs = F.transform(v, lambda p: p.x)
    ys = F.transform(v, lambda p: p.y)
    return F.struct(
        F.array_min(xs).alias("min_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"),
        F.array_max(ys).alias("max_y"),
    )


def _ring_moments(ring, x0, y0) -> Column:
    """``struct<a, mx, my>``: signed area and first moments of a ring about (x0, y0)."""
    r = _c(ring)
    n = F.size(r)
    terms = F.zip_with(
        F.slice(r, 1, F.greatest(n - 1, F.lit(0))),
        F.slice(r, 2, F.greatest(n - 1, F.lit(0))),
        lambda a, b: F.struct(
            ((a.x - x0) * (b.y - y0) - (b.x - x0) * (a.y - y0)).alias("c"),
            (a.x - x0 + b.x - x0).alias("sx"),
            (a.y - y0 + b.y - y0).alias("sy"),
        ),
    )
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    return F.aggregate(
        terms,
        zero,
        lambda acc, t: F.struct(
            (acc.a + t.c / 2.0).alias("a"),
            (acc.mx + t.sx * t.c / 6.0).alias("mx"),
            (acc.my + t.sy * t.c / 6.0).alias("my"),
        ),
    )


def centroid(g) -> Column:
    """``struct<x, y>``: area-weighted for polygons, length-weighted for lines, mean for points."""
    gc = _c(g)
    v = vertices(gc)
    # origin for precision: the first vertex, reached by O(1) indexing rather than flattening
    first = F.try_element_at(
        F.try_element_at(F.try_element_at(gc.parts, F.lit(1)), F.lit(1)), F.lit(1)
    )
    x0 = first.x
    y0 = first.y
    # polygons: shells count positive and holes negative whatever their winding
    ring_terms = F.flatten(
        F.transform(
            gc.parts,
            lambda part: F.transform(
                part,
                lambda ring, i: F.struct(
                    F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("sign"),
                    _ring_moments(ring, x0, y0).alias("m"),
                ),
            ),
        )
    )
    # a ring's moments divided by its signed area give its centroid, whatever the winding
    acc0 = F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy"))
    poly = F.aggregate(
        ring_terms,
        acc0,
        lambda acc, t: F.struct(
            (acc.w + t.sign * F.abs(t.m.a)).alias("w"),
            (acc.sx + t.sign * F.abs(t.m.a) * F.coalesce(F.try_divide(t.m.mx, t.m.a), F.lit(0.0))).alias("sx"),
            (acc.sy + t.sign * F.abs(t.m.a) * F.coalesce(F.try_divide(t.m.my, t.m.a), F.lit(0.0))).alias("sy"),
        ),
    )
    segs = F.flatten(
        F.transform(
            F.flatten(gc.parts),
            lambda r: F.zip_with(
                F.slice(r, 1, F.greatest(F.size(r) - 1, F.lit(0))),
                F.slice(r, 2, F.greatest(F.size(r) - 1, F.lit(0))),
                lambda a, b: F.struct(
                    F.hypot(b.x - a.x, b.y - a.y).alias("l"),
                    ((a.x + b.x) / 2.0 - x0).alias("mx"),
                    ((a.y + b.y) / 2.0 - y0).alias("my"),
                ),
            ),
        )
    )
    line = F.aggregate(
        segs,
        acc0,
        lambda acc, s: F.struct(
            (acc.w + s.l).alias("w"),
            (acc.sx + s.l * s.mx).alias("sx"),
            (acc.sy + s.l * s.my).alias("sy"),
        ),
    )
    npts = F.size(v)
    mean_x = F.aggregate(v, F.lit(0.0), lambda a, p: a + (p.x - x0)) / npts
    mean_y = F.aggregate(v, F.lit(0.0), lambda a, p: a + (p.y - y0)) / npts
    cx = (
        F.when(gc.kind.isin(*AREA_KINDS) & (poly.w > 0), x0 + poly.sx / poly.w)
        .when(gc.kind.isin(*LINE_KINDS) & (line.w > 0), x0 + line.sx / line.w)
        .when(npts > 0, x0 + mean_x)
    )
    cy = (
        F.when(gc.kind.isin(*AREA_KINDS) & (poly.w > 0), y0 + poly.sy / poly.w)
        .when(gc.kind.isin(*LINE_KINDS) & (line.w > 0), y0 + line.sy / line.w)
        .when(npts > 0, y0 + mean_y)
    )
    return F.struct(cx.alias("x"), cy.alias("y"))


def map_points(g, fn) -> Column:
    """Applies ``fn(point) -> struct<x, y>`` to every vertex, keeping kind and SRID."""
    gc = _c(g)
    return F.struct(
        gc.kind.alias("kind"),
        gc.srid.alias("srid"),
        F.transform(gc.parts, lambda part: F.transform(part, lambda r: F.transform(r, fn))).alias(
            "parts"
        ),
    )


def translate(g, dx, dy) -> Column:
    return map_points(g, lambda p: xy(p.x + dx, p.y + dy))


def rotate(g, radians, ox, oy) -> Column:
    """Rotates counter-clockwise by ``radians`` about (ox, oy)."""
    c = F.cos(F.lit(radians) if not isinstance(radians, Column) else radians)
    s = F.sin(F.lit(radians) if not isinstance(radians, Column) else radians)
    return map_points(
        g,
        lambda p: xy(
            ox + (p.x - ox) * c - (p.y - oy) * s,
            oy + (p.x - ox) * s + (p.y - oy) * c,
        ),
    )


def set_kind(g, kind: str) -> Column:
    gc = _c(g)
    return F.struct(F.lit(kind).alias("kind"), gc.srid.alias("srid"), gc.parts.alias("parts"))


def set_srid(g, srid) -> Column:
    gc = _c(g)
    s = srid if isinstance(srid, Column) else F.lit(srid)
    return F.struct(gc.kind.alias("kind"), s.cast("int").alias("srid"), gc.parts.alias("parts"))


def polygon_parts(g) -> Column:
    """The parts of a polygonal geometry as an array of single Polygon structs."""
    gc = _c(g)
    return F.transform(
        gc.parts,
        lambda part: F.struct(
            F.lit("Polygon").alias("kind"), gc.srid.alias("srid"), F.array(part).alias("parts")
        ),
    )


def n_holes(g) -> Column:
    return F.aggregate(
        F.transform(_c(g).parts, lambda part: F.size(part) - 1), F.lit(0), lambda a, v: a + v
    )


def azimuth(x1, y1, x2, y2) -> Column:
    """Degrees clockwise from grid north in [0, 360); NULL when the two points coincide."""
    dx = _c(x2) - _c(x1)
    dy = _c(y2) - _c(y1)
    deg = F.degrees(F.atan2(dx, dy))
    return F.when((dx != 0) | (dy != 0), F.pmod(deg, F.lit(360.0)))


def nearest_on_ring(ring, px, py) -> Column:
    """``struct<d2, x, y>``: the point of a ring or line nearest to (px, py), by squared distance.

    Each segment offers its clamped perpendicular foot; the least squared distance wins, and ties
    go to the lesser x, then y.
    """
    r = _c(ring)
    n = F.size(r)

    def foot(a, b):
        dx = b.x - a.x
        dy = b.y - a.y
        l2 = dx * dx + dy * dy
        t = F.when(l2 > 0, ((px - a.x) * dx + (py - a.y) * dy) / l2).otherwise(F.lit(0.0))
        t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
        fx = a.x + t * dx
        fy = a.y + t * dy
        return F.struct(
            ((fx - px) * (fx - px) + (fy - py) * (fy - py)).alias("d2"),
            fx.alias("x"),
            fy.alias("y"),
        )

    segs = F.zip_with(
        F.slice(r, 1, F.greatest(n - 1, F.lit(1))), F.slice(r, 2, F.greatest(n - 1, F.lit(1))), foot
    )
    return F.array_min(segs)


def round_geom(g, digits: int = 6) -> Column:
    """Rounds every coordinate; used to make results stable for comparison."""
    return map_points(g, lambda p: xy(F.round(p.x, digits), F.round(p.y, digits)))


def exterior_ring(g) -> Column:
    """The shell of a Polygon as a LineString; NULL for every other kind, MultiPolygon included."""
    gc = _c(g)
    shell = F.try_element_at(F.try_element_at(gc.parts, F.lit(1)), F.lit(1))
    return F.when(
        (gc.kind == "Polygon") & shell.isNotNull(),
        geometry("LineString", gc.srid, F.array(F.array(shell))),
    )


def direction_line(x, y, length, azimuth_deg, srid) -> Column:
    """A two-point line from (x, y) running ``length`` metres along an azimuth (degrees clockwise
    from grid north): to (x + L sin a, y + L cos a)."""
    a = F.radians(_c(azimuth_deg) if not isinstance(azimuth_deg, (int, float)) else F.lit(azimuth_deg))
    L = _c(length) if not isinstance(length, (int, float)) else F.lit(float(length))
    end = xy(_c(x) + L * F.sin(a), _c(y) + L * F.cos(a))
    return linestring(F.array(xy(x, y), end), srid)


def is_collapsed(g) -> Column:
    """True for NULL and empty geometries, which a generalization step may leave behind."""
    gc = _c(g)
    return gc.isNull() | (F.coalesce(F.size(gc.parts), F.lit(0)) <= 0)
