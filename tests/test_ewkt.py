"""EWKT parsing and conformance on odd made-up text."""

from mapforge.sources import ewkt as EW

ROWS = [
    (1, "SRID=32638;POINT(1 2)"),
    (2, "point (3 4)"),
    (3, None),
    (4, "POINT(1 2"),
    (5, "SRID=32638;MULTIPOINT((1 2),(3 4))"),
    (6, "SRID=32638;POINT EMPTY"),
    (7, "SRID=32633;POINT(1 2)"),
    (8, "POINT(1 2) trailing"),
]


def test_parse_and_conform_points(spark):
    df = spark.createDataFrame(ROWS, "fid bigint, geom string")
    parsed = {r["fid"]: r for r in EW.parse_ewkt(df).collect()}
    assert parsed[1]["kind"] == "Point" and parsed[1]["srid"] == 32638
    assert parsed[2]["srid"] is None and parsed[2]["n_points"] == 1
    assert not parsed[4]["parsed"] and not parsed[8]["parsed"]
    assert parsed[5]["kind"] == "MultiPoint" and parsed[5]["n_points"] == 2
    verdict = EW.with_verdict(EW.parse_ewkt(df), "Point")
    got = {r["fid"]: r["reason"] for r in verdict.collect()}
    assert got == {1: None, 2: None, 3: "null", 4: "unparsable", 5: "wrong_kind", 6: "empty", 7: "wrong_srid", 8: "unparsable"}
    stamped = {r["fid"]: r["geom"] for r in verdict.collect()}
    assert stamped[2]["srid"] == 32638


def test_degenerate_line(spark):
    df = spark.createDataFrame([(1, "LINESTRING(1 1, 1 1)"), (2, "LINESTRING(1 1, 2 2)")], "fid bigint, geom string")
    got = {r["fid"]: r["reason"] for r in EW.with_verdict(EW.parse_ewkt(df), "LineString").collect()}
    assert got == {1: "degenerate", 2: None}
