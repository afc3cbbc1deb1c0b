"""Plan shape: no Cartesian products, filters and columns pushed to the Parquet scan."""

import pytest

from mapforge import jobs
from mapforge.operators.assemble import way_lines


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "osm_import_layers",
        "merge_buildings",
        "generalize_forest",
        "displace_guideposts",
        "displace_power_lines",
        "landcover_parameter_sweep",
        "building_outcome_summary",
        "guidepost_displacement_summary",
    ],
)
def test_no_cartesian_products(spark, sf_small, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_small))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_positions_read_only_needed_columns(spark, sf_small):
    plan = plan_of(jobs.project_nodes_utm(spark, sf_small))
    assert "ReadSchema: struct<node_id:bigint,version:int,visible:boolean,lon:double,lat:double>" in plan


def test_road_classes_pushed_to_scan(spark, sf_small):
    plan = plan_of(jobs.filter_road_classes(spark, sf_small))
    assert "PushedFilters: [In(highway" in plan


def test_vertices_of_a_way_are_listed_once(spark):
    """Not again for every vertex, which would take the square of a way's length."""
    ways = spark.createDataFrame([(1, [1, 2, 3])], "way_id bigint, node_refs array<bigint>")
    nodes = spark.createDataFrame([(i, float(i), 0.0) for i in range(4)], "node_id bigint, x double, y double")
    plan = way_lines(ways, nodes)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("filter(raw") == 1
