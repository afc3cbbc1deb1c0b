"""Jobs checked against each other on the smallest tables: parts add up to features, summaries
agree with per-row measures, and outcome counts add up."""

import pytest
from pyspark.sql import functions as F

from mapforge import jobs


def test_parts_add_up_to_features(spark, sf_small):
    parts = jobs.explode_parts(spark, sf_small).groupBy("target", "osm_type", "osm_id").agg(
        F.sum("area").alias("a")
    )
    whole = {}
    for target, job in (("forest", jobs.extract_forest), ("water", jobs.extract_water), ("building", jobs.extract_buildings)):
        for r in job(spark, sf_small).select("osm_type", "osm_id", "area").collect():
            whole[(target, r[0], r[1])] = r[2]
    got = {(r[0], r[1], r[2]): r[3] for r in parts.collect()}
    assert got.keys() == whole.keys()
    for k, a in whole.items():
        assert got[k] == pytest.approx(a, rel=1e-9, abs=1e-6)


def test_import_equals_single_layers_and_summary_equals_measures(spark, sf_small):
    layers = jobs.osm_import_layers(spark, sf_small)
    counts = dict(layers.groupBy("target").count().collect())
    singles = {
        "forest": jobs.extract_forest,
        "water": jobs.extract_water,
        "waterway": jobs.extract_waterways,
        "building": jobs.extract_buildings,
        "address": jobs.extract_addresses,
        "traffic": jobs.extract_traffic,
        "power_lines": jobs.extract_power_lines,
        "power_towers": jobs.extract_power_towers,
    }
    for target, job in singles.items():
        assert counts.get(target, 0) == job(spark, sf_small).count(), target
    m = jobs.measure_features(spark, sf_small).groupBy("target").agg(
        F.count(F.lit(1)).alias("n"), F.sum("area").alias("a"), F.sum("n_points").alias("p")
    )
    s = {r["target"]: r for r in jobs.layer_summary(spark, sf_small).collect()}
    for r in m.collect():
        assert s[r["target"]]["n_features"] == r["n"]
        assert s[r["target"]]["n_points"] == r["p"]
        assert s[r["target"]]["total_area"] == pytest.approx(r["a"])


def test_building_outcomes_add_up(spark, sf_small):
    n_blocks = jobs.merge_buildings(spark, sf_small).count()
    summary = {r["outcome"]: r for r in jobs.building_outcome_summary(spark, sf_small).collect()}
    assert sum(r["n_blocks"] for r in summary.values()) == n_blocks
    assert summary["dropped"]["n_blocks"] == jobs.dropped_buildings(spark, sf_small).count()
    kept = dict(jobs.simplify_buildings(spark, sf_small).groupBy("outcome").count().collect())
    for outcome in ("simplified", "restored", "square"):
        assert summary[outcome]["n_blocks"] == kept.get(outcome, 0)
    sizes = dict(jobs.filter_by_area(spark, sf_small).groupBy("size_class").count().collect())
    assert summary["dropped"]["n_blocks"] <= sizes.get("small", 0)


def test_guidepost_moves_agree(spark, sf_small):
    moved = jobs.displace_guideposts(spark, sf_small)
    kept = jobs.conform_layers(spark, sf_small).filter((F.col("source") == "guidepost") & F.col("kept"))
    assert moved.count() == kept.count()
    with_move = jobs.guidepost_directions(spark, sf_small).filter(F.col("shift").isNotNull())
    assert moved.filter("moved").count() == with_move.select("g_fid").distinct().count()
    bands = jobs.guidepost_displacement_summary(spark, sf_small).collect()
    assert sum(r["n_guideposts"] for r in bands) == kept.count()
    assert sum(r["n_moved"] for r in bands) == moved.filter("moved").count()
