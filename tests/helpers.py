"""Small builders for hand-made geometry rows."""

from mapforge.functions.geometry import GEOM_DDL


def ring(*pts):
    pts = list(pts)
    if pts[0] != pts[-1]:
        pts.append(pts[0])
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def rect(x0, y0, w, h):
    return ring((x0, y0), (x0 + w, y0), (x0 + w, y0 + h), (x0, y0 + h))


def polygon(*rings, srid=32633, kind="MultiPolygon"):
    return {"kind": kind, "srid": srid, "parts": [list(rings)]}


def multipolygon(*polys, srid=32633):
    return {"kind": "MultiPolygon", "srid": srid, "parts": [list(p) for p in polys]}


def line(*pts, srid=32638):
    return {
        "kind": "LineString",
        "srid": srid,
        "parts": [[[{"x": float(x), "y": float(y)} for x, y in pts]]],
    }


def point(x, y, srid=32638):
    return {"kind": "Point", "srid": srid, "parts": [[[{"x": float(x), "y": float(y)}]]]}


def geom_df(spark, rows, extra="id bigint"):
    """DataFrame of ``(id, geom)`` rows."""
    return spark.createDataFrame(rows, f"{extra}, geom {GEOM_DDL}")
