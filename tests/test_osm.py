"""Version resolution, references and change application on made-up element rows."""

import datetime as dt
from mapforge.sources import osm as O


def t(day):
    return dt.datetime(2023, 12, day) if day <= 31 else dt.datetime(2024, 1, day - 31)


def tables(spark):
    # made-up history: copies, an older version arriving after a newer one, a deletion
    nodes = [
        (1, 2, 11, t(10), True, 13.0, 51.0, []),
        (1, 1, 10, t(1), True, 13.1, 51.1, [{"key": "power", "value": "tower"}]),
        (1, 2, 11, t(10), True, 13.0, 51.0, []),
        (2, 1, 12, t(2), True, 13.2, 51.2, []),
        (2, 2, 13, t(40), False, None, None, None),
        (3, 1, 14, t(35), True, 13.3, 51.3, []),
    ]
    ways = [(10, 1, 20, t(3), True, [1, 2, 3, 99], [{"key": "highway", "value": "path"}])]
    rels = [(20, 1, 30, t(4), True, [{"type": "way", "ref": 10, "role": ""}, {"type": "way", "ref": 11, "role": "outer"}], [])]
    return O.OsmTables(
        spark.createDataFrame(nodes, O.NODE_SCHEMA),
        spark.createDataFrame(ways, O.WAY_SCHEMA),
        spark.createDataFrame(rels, O.RELATION_SCHEMA),
    )


def test_current_state(spark):
    s = {(r["osm_type"], r["osm_id"]): r for r in O.element_summary(O.current_tables(tables(spark))).collect()}
    assert set(s) == {("node", 1), ("node", 3), ("way", 10), ("relation", 20)}
    assert s[("node", 1)]["version"] == 2 and s[("node", 1)]["n_tags"] == 0
    assert s[("way", 10)]["n_refs"] == 4


def test_broken_references(spark):
    got = sorted(tuple(r) for r in O.broken_references(O.current_tables(tables(spark))).collect())
    assert got == [("relation", 20, 2, "way", 11), ("way", 10, 2, "node", 2), ("way", 10, 4, "node", 99)]


def test_layers_from_odd_elements(spark):
    from mapforge.plans import layers as L

    # made-up elements near 14°E 51°N: an open way with area tags, building=no, a way with a
    # missing node, and a relation of another type
    def node(i, dx, dy):
        return (i, 1, 1, t(1), True, 14.0 + dx * 1e-4, 51.0 + dy * 1e-4, [])

    nodes = [node(i, dx, dy) for i, (dx, dy) in enumerate([(0, 0), (1, 0), (1, 1), (0, 1)], 1)]
    nodes += [node(i + 10, dx + 5, dy) for i, (dx, dy) in enumerate([(0, 0), (1, 0), (1, 1), (0, 1)], 1)]
    ways = [
        (1, 1, 1, t(1), True, [1, 2, 3, 4], [{"key": "landuse", "value": "forest"}]),
        (2, 1, 1, t(1), True, [11, 12, 13, 14, 11], [{"key": "building", "value": "no"}]),
        (3, 1, 1, t(1), True, [1, 2, 77, 3, 4, 1], [{"key": "building", "value": "yes"}]),
    ]
    rels = [(9, 1, 1, t(1), True, [{"type": "way", "ref": 2, "role": "outer"}], [{"key": "type", "value": "route"}, {"key": "building", "value": "yes"}])]
    osm = O.OsmTables(
        spark.createDataFrame(nodes, O.NODE_SCHEMA),
        spark.createDataFrame(ways, O.WAY_SCHEMA),
        spark.createDataFrame(rels, O.RELATION_SCHEMA),
    )
    asm = L.Assembler(O.current_tables(osm))
    got = sorted((r["target"], r["osm_type"], r["osm_id"]) for r in L.layer_rows(asm).collect())
    assert got == [("building", "way", 2), ("building", "way", 3)]


def test_moments_are_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = spark.range(1).select(
            O.utc_moment("2024-01-01 00:00:00").cast("long").alias("a"),
            O.utc_moment("2024-01-01T00:00:00Z").cast("long").alias("b"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r["a"] == r["b"] == 1704067200
