"""OSM XML reading and small geometry helpers."""

import pytest
from pyspark.sql import functions as F

from helpers import geom_df, line, polygon, rect
from mapforge.functions import geometry as G
from mapforge.plans.buildings import drop_collapsed, missing_features
from mapforge.sources import osm as O

# a made-up extract in OSM XML: two versions of one node, a way and a relation
OSM_XML = """<?xml version="1.0" encoding="UTF-8"?>
<osm version="0.6">
  <node id="1" version="1" changeset="10" timestamp="2020-01-01T00:00:00Z" visible="true" lat="51.0" lon="14.0"/>
  <node id="1" version="2" changeset="11" timestamp="2021-01-01T00:00:00Z" visible="true" lat="51.1" lon="14.1">
    <tag k="power" v="tower"/>
  </node>
  <node id="2" version="1" changeset="10" timestamp="2020-01-01T00:00:00Z" lat="51.2" lon="14.2"/>
  <way id="5" version="3" changeset="12" timestamp="2022-01-01T00:00:00Z" visible="true">
    <nd ref="1"/><nd ref="2"/>
    <tag k="highway" v="path"/>
  </way>
  <relation id="9" version="1" changeset="13" timestamp="2022-02-01T00:00:00Z" visible="false">
    <member type="way" ref="5" role="outer"/>
    <tag k="type" v="multipolygon"/>
  </relation>
</osm>
"""


def test_read_osm_xml(spark, tmp_path):
    path = tmp_path / "extract.osm"
    path.write_text(OSM_XML)
    osm = O.read_osm_xml(spark, str(path))
    nodes = sorted(tuple(r) for r in osm.nodes.select("node_id", "version", "lat").collect())
    assert nodes == [(1, 1, 51.0), (1, 2, 51.1), (2, 1, 51.2)]
    way = osm.ways.first()
    assert way["node_refs"] == [1, 2] and way["tags"][0].asDict() == {"key": "highway", "value": "path"}
    rel = osm.relations.first()
    assert not rel["visible"] and rel["members"][0]["role"] == "outer"
    summary = {(r["osm_type"], r["osm_id"]): r["version"] for r in O.element_summary(O.current_tables(osm)).collect()}
    assert summary == {("node", 1): 2, ("node", 2): 1, ("way", 5): 3}


def test_exterior_ring_direction_line_and_collapse(spark):
    df = geom_df(
        spark,
        [
            (1, polygon(rect(0, 0, 10, 10), rect(2, 2, 2, 2), kind="Polygon")),
            (2, polygon(rect(0, 0, 10, 10))),
            (3, line((0, 0), (1, 1))),
            (4, {"kind": "Polygon", "srid": 32633, "parts": []}),
            (5, None),
        ],
    )
    rings = {r["id"]: r["r"] for r in df.select("id", G.exterior_ring(F.col("geom")).alias("r")).collect()}
    assert rings[1]["kind"] == "LineString" and len(rings[1]["parts"][0][0]) == 5
    assert rings[2] is None and rings[3] is None and rings[4] is None
    assert sorted(r["id"] for r in drop_collapsed(df).collect()) == [1, 2, 3]
    d = spark.range(1).select(G.direction_line(F.lit(10.0), F.lit(20.0), 30.0, 90.0, 32638).alias("l")).first()["l"]
    end = d["parts"][0][0][1]
    assert end["x"] == pytest.approx(40.0) and end["y"] == pytest.approx(20.0, abs=1e-9)


def test_missing_features(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    b = spark.createDataFrame([(2,), (2,)], "k int")
    assert sorted(r["k"] for r in missing_features(a, b, ["k"]).collect()) == [1, 3]


def test_stored_layer_window_read_is_pushed_down(spark, tmp_path):
    from mapforge.sources.layers import read_layer, write_layer

    rows = [(k + 1, polygon(rect(1000 * (k % 10), 1000 * (k // 10), 50, 50))) for k in range(100)]
    df = geom_df(spark, rows, "fid bigint")
    path = str(tmp_path / "layer")
    assert write_layer(df, path) == 100
    window = (0.0, 0.0, 1500.0, 1500.0)
    got = read_layer(spark, path, window)
    assert sorted(r["fid"] for r in got.collect()) == [1, 2, 11, 12]
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = got._jdf.queryExecution().explainString(mode)
    assert "LessThanOrEqual(min_x,1500.0)" in plan and "GreaterThanOrEqual(max_y,0.0)" in plan
    # a rerun replaces the table instead of appending to it
    assert write_layer(df, path) == 100


def test_write_refuses_repeated_keys(spark, tmp_path):
    from mapforge.sources.layers import write_layer

    df = geom_df(spark, [(1, polygon(rect(0, 0, 1, 1))), (1, polygon(rect(5, 5, 1, 1)))], "fid bigint")
    with pytest.raises(ValueError):
        write_layer(df, str(tmp_path / "bad"))


def test_vertices_round_trip_to_lines(spark, sf_small):
    from mapforge import jobs
    from mapforge.operators.assemble import make_lines
    from mapforge.sources import ewkt as EW

    lines = EW.kept(spark, sf_small, "power_line").select("fid", "geom")
    rebuilt = make_lines(jobs.explode_vertices(spark, sf_small), ["fid"], "pid", 32638)
    want = {r["fid"]: r["geom"] for r in lines.collect()}
    got = {r["fid"]: r["geom"] for r in rebuilt.collect()}
    assert got.keys() == want.keys()
    for fid, g in want.items():
        assert got[fid]["parts"] == g["parts"] and got[fid]["srid"] == g["srid"]
