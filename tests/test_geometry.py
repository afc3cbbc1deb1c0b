import math

import pytest
from pyspark.sql import functions as F

from helpers import geom_df, line, point, polygon, rect, ring
from mapforge.functions import geometry as G


def measures(spark, rows):
    df = geom_df(spark, rows)
    c = G.centroid(F.col("geom"))
    b = G.bbox(F.col("geom"))
    out = df.select(
        "id",
        G.area(F.col("geom")).alias("area"),
        G.length(F.col("geom")).alias("length"),
        G.perimeter(F.col("geom")).alias("perimeter"),
        c.x.alias("cx"),
        c.y.alias("cy"),
        b.min_x.alias("min_x"),
        G.n_points(F.col("geom")).alias("n"),
    )
    return {r["id"]: r for r in out.collect()}


def test_polygon_with_hole_both_windings(spark):
    shell = rect(400000, 5600000, 100, 60)
    hole_ccw = rect(400010, 5600010, 20, 10)
    hole_cw = list(reversed(hole_ccw))
    m = measures(
        spark,
        [(1, polygon(shell, hole_ccw)), (2, polygon(list(reversed(shell)), hole_cw))],
    )
    for k in (1, 2):
        assert m[k]["area"] == pytest.approx(6000 - 200, abs=1e-6)
        assert m[k]["perimeter"] == pytest.approx(320 + 60)
        assert m[k]["n"] == 10
    # centroid: (6000*(50,30) - 200*(20,15)) / 5800, relative to the corner
    assert m[1]["cx"] == pytest.approx(400000 + (6000 * 50 - 200 * 20) / 5800)
    assert m[1]["cy"] == pytest.approx(5600000 + (6000 * 30 - 200 * 15) / 5800)


def test_line_point_and_empty(spark):
    empty = {"kind": "MultiPolygon", "srid": 32633, "parts": []}
    m = measures(
        spark,
        [(1, line((0, 0), (3, 4), (3, 10))), (2, point(-5, 7)), (3, empty), (4, None)],
    )
    assert m[1]["length"] == pytest.approx(11)
    assert m[1]["area"] == 0
    assert m[1]["cx"] == pytest.approx((5 * 1.5 + 6 * 3) / 11)
    assert m[2]["cx"] == -5 and m[2]["n"] == 1
    assert m[3]["area"] == 0 and m[3]["n"] == 0 and m[3]["cx"] is None
    assert m[4]["area"] is None


def test_rotate_keeps_area_and_centroid(spark):
    df = geom_df(spark, [(1, polygon(rect(10, 20, 40, 10)))])
    c = G.centroid(F.col("geom"))
    out = df.withColumn("c", c).select(
        G.rotate(F.col("geom"), math.radians(30), F.col("c.x"), F.col("c.y")).alias("g")
    )
    r = out.select(G.area(F.col("g")).alias("a"), G.centroid(F.col("g")).alias("c")).first()
    assert r["a"] == pytest.approx(400)
    assert r["c"]["x"] == pytest.approx(30) and r["c"]["y"] == pytest.approx(25)


def test_azimuth(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 1.0, 0.0), (0.0, 0.0, -1.0, -1.0), (1.0, 1.0, 1.0, 1.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(G.azimuth("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(0) and got[1] == pytest.approx(90)
    assert got[2] == pytest.approx(225) and got[3] is None


def test_nearest_on_ring(spark):
    df = geom_df(spark, [(1, polygon(rect(0, 0, 10, 10)))])
    r = df.select(G.nearest_on_ring(F.col("geom.parts")[0][0], F.lit(3.0), F.lit(4.0)).alias("n")).first()["n"]
    assert r["d2"] == pytest.approx(9) and r["x"] == pytest.approx(0) and r["y"] == pytest.approx(4)


def test_ring_helper_closes():
    assert ring((0, 0), (1, 0), (1, 1))[-1] == {"x": 0.0, "y": 0.0}
