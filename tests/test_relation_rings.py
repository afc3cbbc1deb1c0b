"""Multipolygon relations: the same area for every member order, however many points the rings share."""

import itertools

import pytest
from pyspark.sql import functions as F

from mapforge.functions import geometry as G

#: Corner and crossing points by node id.
PLACES = {
    1: (0, 0), 2: (4, 0), 3: (4, 4), 4: (8, 4), 5: (8, 8), 6: (4, 8), 7: (0, 4),
    11: (0, 0), 12: (9, 0), 13: (9, 9), 14: (0, 9), 15: (3, 3), 16: (6, 3), 17: (6, 6), 18: (3, 6), 19: (5, 0), 20: (9, 5), 21: (4, 9),
}
MEMBERS = "id int, m array<struct<pos:int,pts:array<struct<id:bigint,x:double,y:double>>>>"

CASES = {
    # two squares that share one corner
    "one point": ([(1, 2, 3), (3, 7, 1), (3, 4, 5), (5, 6, 3)], 2, 0, 32.0),
    # a shape inside a square touches it at two of its nodes: one corner is cut off
    "two points": ([(11, 19, 12, 20), (20, 13, 14, 11), (19, 20), (20, 17, 15, 19)], 2, 0, 81 - 17.0),
    # a triangle inside a square touches it at three of its nodes: what is left are three corners
    "three points": ([(11, 19, 12, 20), (20, 13, 21, 14, 11), (19, 20), (20, 21, 19)], 3, 0, 81 - 20.5),
    # a hole that touches the shell at one point stays a hole
    "hole at the edge": ([(11, 19, 12, 13), (13, 14, 11), (19, 16, 17), (17, 15, 19)], 1, 1, 81 - 9.0),
}


def _rows(ways):
    rows = []
    for i, order in enumerate(itertools.permutations(ways)):
        turned = [w[::-1] if (i >> p) & 1 else w for p, w in enumerate(order)]
        pts = [[{"id": n, "x": float(PLACES[n][0]), "y": float(PLACES[n][1])} for n in w] for w in turned]
        rows.append((i, [{"pos": p, "pts": w} for p, w in enumerate(pts)]))
    return rows


@pytest.mark.parametrize("name", CASES)
def test_every_member_order_gives_the_same_row(spark, name):
    ways, parts, holes, area = CASES[name]
    shapes = spark.createDataFrame(_rows(ways), MEMBERS).selectExpr("mf_relation_area(m, 32633) as geom")
    told = shapes.select(F.to_json("geom").alias("g"), F.size("geom.parts").alias("parts"), G.n_holes(F.col("geom")).alias("holes"), G.area(F.col("geom")).alias("area"))
    row, = told.distinct().collect()
    assert (row.parts, row.holes, row.area) == (parts, holes, pytest.approx(area))


def _area(spark, *rings):
    pts = [[{"id": 100 * i + k % (len(r) - 1), "x": float(x), "y": float(y)} for k, (x, y) in enumerate(r)] for i, r in enumerate(rings)]
    rows = spark.createDataFrame([(1, [{"pos": p, "pts": w} for p, w in enumerate(pts)])], MEMBERS)
    shape = rows.selectExpr("mf_relation_area(m, 32633) as geom")
    return shape.select(F.when(F.col("geom").isNotNull(), G.area(F.col("geom"))).alias("a")).first().a


def _box(x, y, w, h):
    return [(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]


def test_crossing_and_overlapping_rings_give_no_area(spark):
    assert _area(spark, _box(0, 0, 4, 4), _box(2, 2, 4, 4)) is None  # cross
    assert _area(spark, _box(0, 0, 4, 4), _box(4, 0, 4, 4)) is None  # share a side
    assert _area(spark, _box(0, 0, 4, 4), _box(0, 0, 4, 4)) is None  # the same ring twice
    assert _area(spark, [(0, 0), (4, 4), (4, 0), (0, 4), (0, 0)]) is None  # crosses itself
    assert _area(spark, [(0, 0), (4, 0), (0, 0)]) is None  # there and back


def test_rings_nest_by_turns(spark):
    assert _area(spark, _box(0, 0, 10, 10), _box(1, 1, 8, 8), _box(2, 2, 6, 6), _box(20, 0, 1, 1)) == 100 - 64 + 36 + 1
    # a corner on another ring's side, without a node of its own there
    assert _area(spark, _box(0, 0, 10, 10), [(5, 0), (7, 3), (3, 3), (5, 0)]) == 100 - 6


def test_removal_of_many_vertices_is_quick_and_the_same(spark):
    line = "transform(sequence(1, {n}), i -> named_struct('x', double(i), 'y', 30 * sin(i * 7919 % 1000)))"
    shape = "named_struct('kind', 'LineString', 'srid', 32633, 'parts', array(array(" + line + ")))"
    short, = spark.sql(f"select mf_simplify_vw({shape.format(n=300)}, 9.0D) as g, {shape.format(n=300)} as whole").collect()
    points = [(p.x, p.y) for p in short.whole.parts[0][0]]
    while True:  # one point at a time
        areas = [abs((b[0] - a[0]) * (c[1] - a[1]) - (c[0] - a[0]) * (b[1] - a[1])) / 2 for a, b, c in zip(points, points[1:], points[2:])]
        if min(areas) >= 9.0:
            break
        del points[1 + areas.index(min(areas))]
    assert [(p.x, p.y) for p in short.g.parts[0][0]] == points
    assert spark.sql(f"select size(mf_simplify_vw({shape.format(n=100_000)}, 9.0D).parts[0][0]) as n").first().n > 1000
