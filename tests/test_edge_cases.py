"""Edge cases on small made-up layers: contacts, nesting, thresholds, odd displacement spots."""

import pytest
from pyspark.sql import functions as F

from helpers import geom_df, point, polygon, rect, ring
from mapforge.functions import geometry as G
from mapforge.plans import buildings as B


def components(spark, rows, cell=100.0):
    df = geom_df(spark, rows, "key bigint")
    return {r["key"]: r["component"] for r in B.touching_components(df, "key", "geom", cell).collect()}


def test_contacts(spark):
    got = components(
        spark,
        [
            (1, polygon(rect(0, 0, 10, 10))),
            (2, polygon(rect(10, 10, 10, 10))),  # corner contact with 1
            (3, polygon(rect(100, 0, 10, 10))),  # shares the edge x = 100, a cell border
            (4, polygon(rect(90, 0, 10, 10))),
            # an L-shape and a square in its notch: boxes overlap, shapes do not meet
            (5, polygon(ring((200, 0), (230, 0), (230, 10), (210, 10), (210, 30), (200, 30)))),
            (6, polygon(rect(215, 15, 10, 10))),
            # a shape inside another's hole, not touching it
            (7, polygon(rect(300, 0, 50, 50), rect(310, 10, 30, 30))),
            (8, polygon(rect(315, 15, 10, 10))),
        ],
    )
    assert got[2] == got[1] == 1
    assert got[3] == got[4] == 3
    assert got[5] == 5 and got[6] == 6
    assert got[7] == 7 and got[8] == 8


def test_long_chain_is_one_component(spark):
    rows = [(k, polygon(rect(10 * k, 0, 10, 8))) for k in range(300)]
    got = components(spark, rows, cell=37.0)
    assert set(got.values()) == {0}


def test_block_touching_at_corner_has_two_parts(spark):
    df = geom_df(
        spark,
        [("way", 1, polygon(rect(0, 0, 10, 10))), ("way", 2, polygon(rect(10, 10, 10, 10)))],
        "osm_type string, osm_id bigint",
    )
    r = B.merge_blocks(df).first()
    assert r["lead"] == "w1" and r["members"] == ["w1", "w2"]
    assert r["n_parts"] == 2 and r["area"] == pytest.approx(200)


def test_area_classes_at_the_bounds(spark):
    df = spark.createDataFrame([("a", 50.0), ("b", 50.0001), ("c", 100.0), ("d", 99.999)], "lead string, area double")
    got = {r["lead"]: r["size_class"] for r in B.size_classes(df).collect()}
    assert got == {"a": "small", "b": "symbol", "c": "large", "d": "symbol"}


def test_simplify_buildings_outcomes(spark):
    blocks = geom_df(
        spark,
        [
            ("big", polygon(rect(0, 0, 30, 20))),  # survives the chain
            ("thin", polygon(rect(100, 0, 40, 5))),  # vanishes, area 200: restored
            ("mid", polygon(rect(200, 0, 5, 14))),  # vanishes, area 70: square
            ("tiny", polygon(rect(300, 0, 4, 8))),  # vanishes, area 32: dropped
        ],
        "lead string",
    ).withColumn("area", G.area(F.col("geom")))
    got = {r["lead"]: r for r in B.simplify_blocks(blocks).collect()}
    assert got["big"]["outcome"] == "simplified" and got["big"]["area"] == pytest.approx(600)
    assert got["thin"]["outcome"] == "restored" and got["thin"]["area"] == pytest.approx(200)
    assert got["mid"]["outcome"] == "square" and got["mid"]["area"] == pytest.approx(64)
    assert "tiny" not in got
