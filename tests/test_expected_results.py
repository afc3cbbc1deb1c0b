"""Layers, generalization and displacement against figures worked out by hand on made-up shapes."""

import datetime as dt
import math

import pytest
from helpers import geom_df, line, point, polygon, ring
from pyspark.sql import functions as F

from mapforge.functions import geometry as G
from mapforge.plans import buildings as B
from mapforge.plans import layers as L
from mapforge.sources import osm as O

WHEN = dt.datetime(2024, 1, 1)
#: A ten-thousandth of a degree of longitude and of latitude at 51 degrees north, in metres.
EAST, NORTH = 7.02, 11.13


def _tags(**tags):
    return [{"key": k.replace("__", ":"), "value": v} for k, v in tags.items()]


@pytest.fixture(scope="module")
def elements(spark):
    # made-up elements: four untagged corners of a block, tagged nodes, and ways along the corners
    corners = [(1, 0, 0), (2, 1, 0), (3, 1, 1), (4, 0, 1)]
    nodes = [(i, 1, 1, WHEN, True, 15.0 + x * 1e-4, 51.0 + y * 1e-4, []) for i, x, y in corners]
    told = {
        5: _tags(addr__street="Am Markt"),
        6: _tags(addr__housenumber="7a", addr__city="Köln", addr__postcode="50667", power="pole"),
        7: _tags(power="Tower"),
        8: _tags(addr__city="Köln", Power="tower"),
    }
    nodes += [(i, 1, 1, WHEN, True, 15.0, 51.0, tags) for i, tags in told.items()]
    ways = {
        11: ([1, 2], _tags(waterway="stream", name="Bach", intermittent="yes", width="2")),
        12: ([1, 2, 3], _tags(waterway="ditch", tunnel="culvert", layer="-1")),
        13: ([1, 2], _tags(waterway="Stream")),
        14: ([1, 2], _tags(waterway="dam")),
        15: ([1, 2, 3, 4, 1], _tags(highway="pedestrian", name="Platz", oneway="no")),
        16: ([3, 4], _tags(railway="rail", usage="main", ref="6363", power="line")),
        17: ([1, 2, 3, 4, 1], _tags(power="substation")),
        18: ([1, 99], _tags(highway="path")),
    }
    osm = O.OsmTables(
        spark.createDataFrame(nodes, O.NODE_SCHEMA),
        spark.createDataFrame([(i, 1, 1, WHEN, True, refs, tags) for i, (refs, tags) in ways.items()], O.WAY_SCHEMA),
        spark.createDataFrame([], O.RELATION_SCHEMA),
    )
    return L.Assembler(O.current_tables(osm))


ROUND = 2 * (EAST + NORTH)
LAYER_ROWS = {
    "waterway": {
        11: ({"name": "Bach", "type": "stream", "intermittent": "yes"}, False, EAST),
        12: ({"type": "ditch", "tunnel": "culvert", "layer": "-1"}, False, EAST + NORTH),
    },
    "traffic": {
        15: ({"name": "Platz", "highway": "pedestrian", "oneway": "no"}, True, ROUND),
        16: ({"railway": "rail", "usage": "main", "ref": "6363"}, False, EAST),
    },
    "power_lines": {16: ({"power": "line"}, False, EAST), 17: ({"power": "substation"}, True, ROUND)},
    "address": {5: {"street": "Am Markt"}, 6: {"house_number": "7a", "city": "Köln", "postcode": "50667"}},
    "power_towers": {6: {"power": "pole"}, 7: {"power": "Tower"}},
}


@pytest.mark.parametrize("target", LAYER_ROWS)
def test_layer_rows(elements, target):
    rows = L.extract_layer(elements, L.LAYERS[target]).collect()
    names = [name for name, _ in L.LAYERS[target].attrs]
    attributes = {r.osm_id: {n: r[n] for n in names if r[n] is not None} for r in rows}
    wanted = LAYER_ROWS[target]
    if L.LAYERS[target].kind == "point":
        assert attributes == wanted
        # 15 degrees east is the middle of the zone
        assert all((r.x, r.y) == (pytest.approx(500_000, abs=0.01), pytest.approx(5_649_824, abs=5)) for r in rows)
        return
    assert attributes == {i: told for i, (told, _, _) in wanted.items()}
    assert {r.osm_id: r.is_closed for r in rows} == {i: closed for i, (_, closed, _) in wanted.items()}
    assert {r.osm_id: r.length for r in rows} == {i: pytest.approx(length, rel=0.01) for i, (_, _, length) in wanted.items()}


def _features(spark, *shapes):
    return geom_df(spark, [("way", i, s) for i, s in enumerate(shapes)], "osm_type string, osm_id bigint")


#: What a corner of 90 degrees loses when it is rounded with a radius of 10 m.
CORNER = (1 - math.pi / 4) * 100


def test_square_symbols_keep_centre_and_direction(spark):
    turn = math.radians(30)  # clockwise from north
    along, across = (math.sin(turn), math.cos(turn)), (math.cos(turn), -math.sin(turn))
    block = [(100 + a * 20 * along[0] + b * 5 * across[0], 50 + a * 20 * along[1] + b * 5 * across[1]) for a, b in ((-1, -1), (1, -1), (1, 1), (-1, 1))]
    ring = [{"x": x, "y": y} for x, y in [*block, block[0]]]
    row = B.square_symbols(geom_df(spark, [(1, polygon(ring))], "lead bigint")).first()
    assert (row.cx, row.cy, row.area) == (pytest.approx(100), pytest.approx(50), pytest.approx(64))
    assert row.orientation == pytest.approx(30)
    corners = {(round(p.x, 6), round(p.y, 6)) for p in row.geom.parts[0][0]}
    wanted = {(100 + 4 * (a * along[0] + b * across[0]), 50 + 4 * (a * along[1] + b * across[1])) for a in (-1, 1) for b in (-1, 1)}
    assert corners == {(round(x, 6), round(y, 6)) for x, y in wanted}


def test_roads_cut_to_a_window_give_the_same_symbol(spark):
    bend = [(40 * k, 60 * math.sin(k)) for k in range(60)]
    rows = geom_df(spark, [(k, line(*bend)) for k in range(12)] + [(50, line((5, 5), (5, 5)))])
    frame = F.call_function("mf_buffer", G.point(F.col("id") * 200.0, F.lit(35.0), F.lit(32638)), F.lit(100.0), F.lit(8), F.lit("square"), F.lit("mitre"), F.lit(5.0))
    whole = F.call_function("mf_intersection", B.buffer(F.col("geom"), 20.0), frame)
    part = F.call_function("mf_symbol_part", F.col("geom"), F.lit(20.0), frame)
    for r in rows.select("id", G.area(whole).alias("whole"), G.area(part).alias("part")).collect():
        assert (r.part or 0) == pytest.approx(r.whole or 0, rel=1e-3), r.id  # the whole symbol's bends are smoothed
