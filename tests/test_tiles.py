"""Cutting by grid cell, map sheets, expired tiles, block labels and swallowed blocks on small shapes."""

import pytest
from pyspark.sql import functions as F

from helpers import geom_df, line, multipolygon, point, polygon, rect
from mapforge.functions import geometry as G
from mapforge.functions.geometry import GEOM_DDL
from mapforge.operators.ids import assign_ids
from mapforge.operators.tiling import cells_met, clip_to_cells, points_in_areas
from mapforge.plans import buildings as B
from mapforge.plans import tiles as T
from mapforge.sources.layers import with_box


def test_clipped_parts_add_up_across_blocks(spark):
    # 400 x 30 m with a hole: spans three blocks of 16 cells of 10 m, and negative cells
    shape = polygon(rect(-15, -15, 400, 30), rect(0, 0, 25, 5))
    parts = clip_to_cells(geom_df(spark, [(1, shape)]), 10.0).withColumn("a", G.area(F.col("geom"))).collect()
    assert sum(p.a for p in parts) == pytest.approx(400 * 30 - 25 * 5)
    assert len({(p.cell_x, p.cell_y) for p in parts}) == len(parts)
    assert {(0, 0), (1, 0), (-2, -2), (38, 1)} <= {(p.cell_x, p.cell_y) for p in parts}


def test_tiles_hold_their_halo_and_cores_add_up(spark):
    table = geom_df(spark, [(1, polygon(rect(5, 5, 2, 2))), (2, polygon(rect(95, 5, 10, 10)))])
    tiles = {(r.cell_x, r.cell_y): r for r in T.tile_totals(T.tile_features({"t": table}, 100.0, 6.0)).collect()}
    assert tiles[0, 0].n_features == 2 and tiles[0, 0].tile_area == pytest.approx(4 + 100)
    assert tiles[-1, 0].n_features == 1 and tiles[-1, 0].core_area == 0  # met by the halo only
    assert sum(r.core_area for r in tiles.values()) == pytest.approx(104)


def test_points_in_areas_keep_edges_and_leave_holes(spark):
    area = geom_df(spark, [(1, polygon(rect(0, 0, 1000, 1000), rect(400, 400, 200, 200)))])
    spots = spark.createDataFrame(
        [("in", 10.0, 10.0), ("edge", 0.0, 500.0), ("hole", 500.0, 500.0), ("out", 1001.0, 5.0)],
        "name string, x double, y double",
    )
    found = points_in_areas(spots, area, 100.0).select("name").distinct().collect()
    assert {r.name for r in found} == {"in", "edge"}


def test_cells_met_by_lines_points_and_areas(spark):
    shapes = [(1, line((5, 5), (25, 5))), (2, point(10, 10)), (3, polygon(rect(1, 1, 2, 2)))]
    met = {tuple(r) for r in cells_met(geom_df(spark, shapes), 10.0).collect()}
    assert {m for m in met if m[0] == 1} == {(1, 0, 0), (1, 1, 0), (1, 2, 0)}
    assert {m for m in met if m[0] == 3} == {(3, 0, 0)}
    assert (2, 1, 1) in met


def sheet(spark, target, *shapes):
    rows = [("way", i, s) for i, s in enumerate(shapes)]
    stored = with_box(spark.createDataFrame(rows, f"osm_type string, osm_id bigint, geom {GEOM_DDL}"))
    return {r.osm_id: r for r in T.clip_layer(stored, target, (0, 0, 10, 10)).collect()}


def test_sheet_lines(spark):
    got = sheet(
        spark,
        "traffic",
        line((-5, 5), (5, 5), (5, 15)),  # in through the west, out through the north
        line((-5, 5), (15, 5), (-5, 5)),  # the same stretch twice
        line((0, -5), (0, 20)),  # along the edge
        line((-5, 5), (5, 15)),  # touches a corner point (0, 10) only
        line((1, 1), (2, 2)),
        line((5, 5), (15, 5), (15, 6), (5, 6)),  # leaves and comes back
    )
    assert sorted(got) == [0, 1, 2, 4, 5]
    assert [got[i].length for i in (0, 1, 2)] == [pytest.approx(v) for v in (10, 20, 10)]
    assert [len(got[i].geom.parts) for i in (0, 5)] == [1, 2]
    assert got[4].geom.kind == "MultiLineString" and got[5].length == pytest.approx(10)


def test_sheet_areas_and_points(spark):
    got = sheet(
        spark,
        "forest",
        polygon(rect(-5, -5, 20, 20), rect(2, 2, 1, 1)),
        polygon(rect(10, 0, 5, 5)),  # touches the edge
        polygon(rect(1, 1, 3, 3)),
    )
    assert {i: round(r.area, 6) for i, r in got.items()} == {0: 99.0, 2: 9.0}
    assert len(got[0].geom.parts[0]) == 2
    assert sorted(sheet(spark, "address", point(10, 10), point(10.1, 10))) == [0]


def test_outline_ignores_ring_order_start_and_direction(spark):
    a, b = rect(0, 0, 5, 5), rect(10, 0, 3, 3)
    turned = a[2:] + a[1:3]  # starts at another corner
    rows = [(1, multipolygon([a], [b])), (2, multipolygon([b[::-1]], [turned])), (3, multipolygon([a]))]
    keys = {r.id: r.k for r in geom_df(spark, rows).select("id", T._outline(F.col("geom")).alias("k")).collect()}
    assert keys[1] == keys[2] != keys[3]


def test_expired_tiles_count_each_feature_once(spark):
    here, there = polygon(rect(10, 10, 5, 5)), polygon(rect(310, 10, 5, 5))
    rows = [
        ("forest", "way", 1, "modified", here, there),
        ("forest", "way", 2, "created", None, here),
        ("forest", "way", 3, "deleted", here, None),
    ]
    changed = spark.createDataFrame(
        rows, f"target string, osm_type string, osm_id bigint, change string, before {GEOM_DDL}, after {GEOM_DDL}"
    )
    got = {tuple(r) for r in T.expired_tiles(changed, 100.0, 5.0).collect()}
    assert got == {(0, 0, 1, 1, 1), (3, 0, 0, 1, 0)}


def test_block_labels(spark):
    shapes = [
        ("way", 1, "Hof", "2", polygon(rect(0, 0, 10, 10), rect(4, 4, 2, 2))),
        ("way", 2, "hof", None, polygon(rect(10, 0, 10, 10))),
        ("way", 3, None, None, polygon(rect(500, 0, 10, 10))),
    ]
    buildings = spark.createDataFrame(
        shapes, f"osm_type string, osm_id bigint, name string, house_number string, geom {GEOM_DDL}"
    )
    spots = [(1, "10", 10.0, 5.0), (2, "2", 1.0, 1.0), (3, "99", 5.0, 5.0), (4, None, 15.0, 5.0), (5, "7", 90.0, 9.0)]
    addresses = spark.createDataFrame(spots, "osm_id bigint, house_number string, x double, y double")
    got = {r.lead: r for r in B.block_labels(B.merge_blocks(buildings), buildings, addresses).collect()}
    # the address on the shared wall counts once; the one in the courtyard not at all
    assert (got["w1"].names, got["w1"].house_numbers, got["w1"].n_addresses) == (["Hof", "hof"], ["10", "2"], 3)
    assert (got["w3"].names, got["w3"].house_numbers, got["w3"].n_addresses) == ([], [], 0)


def test_swallowed_blocks(spark):
    blocks = spark.createDataFrame(
        [("w1", 4.0, polygon(rect(5, 5, 2, 2))), ("w2", 4.0, polygon(rect(25, 5, 2, 2))), ("w3", 4.0, polygon(rect(90, 5, 2, 2)))],
        f"lead string, area double, geom {GEOM_DDL}",
    )
    source = geom_df(spark, [(1, polygon(rect(0, 0, 20, 20)))])
    grown = geom_df(spark, [(1, polygon(rect(0, 0, 40, 20)))])
    assert [tuple(r) for r in B.swallowed(blocks, {"forest": (source, grown)}).collect()] == [("w2", "forest", 4.0)]


def test_numbering_computes_its_input_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def seen(v):
        calls.add(1)
        return v

    rows = spark.range(1000).select(seen("id").alias("v"))
    assert assign_ids(rows, ["v"]).agg(F.max("fid")).first()[0] == 1000
    assert calls.value == 1000
