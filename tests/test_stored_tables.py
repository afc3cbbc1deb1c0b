"""Stored tables stay whole when a writer stops, rings do not depend on member order, and the shape
functions load however PySpark is installed."""

import glob
import itertools
import os
import subprocess
import sys

import pyarrow.parquet as pq
import pyspark
import pytest
from pyspark.sql import functions as F

from mapforge import jobs
from mapforge.plans.maintenance import default_root
from mapforge.sources import layers
from mapforge.sources.ewkt import parse_ewkt


def test_a_stopped_write_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    one = spark.createDataFrame([(1, "a")], "fid bigint, name string")
    two = spark.createDataFrame([(1, "b"), (2, "c")], "fid bigint, name string")
    assert layers.write_layer(one, path) == 1

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(layers, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            layers.write_layer(two, path)
    assert [r.name for r in layers.read_layer(spark, path).collect()] == ["a"]
    assert layers.write_layer(two, path) == 2
    assert sorted(r.name for r in layers.read_layer(spark, path).collect()) == ["b", "c"]
    assert len(glob.glob(f"{path}/version-*")) == 1


def test_versions_of_other_processes_are_not_removed(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, "a")], "fid bigint, name string")
    layers.write_layer(rows, path)
    monkeypatch.setattr(layers, "_WRITTEN", set())
    layers.write_layer(rows.limit(0), path)
    assert len(glob.glob(f"{path}/version-*")) == 2
    assert layers.read_layer(spark, path).count() == 0


def _way(pos, *nodes):
    places = {1: (0, 0), 2: (4, 0), 3: (4, 4), 4: (8, 4), 5: (8, 8), 6: (4, 8), 7: (0, 4)}
    return {"pos": pos, "pts": [{"id": n, "x": float(places[n][0]), "y": float(places[n][1])} for n in nodes]}


def test_rings_that_touch_do_not_depend_on_member_order(spark):
    # two squares that share node 3, each split into two ways that end there or opposite
    ways = [(1, 2, 3), (3, 7, 1), (3, 4, 5), (5, 6, 3)]
    orders = [
        (i, [_way(p, *(w[::-1] if (i >> p) & 1 else w)) for p, w in enumerate(order)])
        for i, order in enumerate(itertools.permutations(ways))
    ]
    rows = spark.createDataFrame(orders, "id int, m array<struct<pos:int,pts:array<struct<id:bigint,x:double,y:double>>>>")
    shapes = {str(r.g) for r in rows.selectExpr("mf_relation_area(m, 32633) as g").collect()}
    assert len(shapes) == 1 and shapes != {"None"}
    parts = rows.selectExpr("size(mf_relation_area(m, 32633).parts) as n").first().n
    assert parts == 2


def test_text_after_a_geometry_is_refused(spark):
    texts = ["POINT(1 2)", " point ( 1 2 ) ", "POINT EMPTY", "POINT(1 2))", "POINT(1 2) POINT(3 4)", "POINT(1 2) x", "POINT EMPTY POINT EMPTY"]
    rows = spark.createDataFrame([(t,) for t in texts], "geom string").selectExpr("mf_parse_ewkt(geom).parsed as ok").collect()
    assert [r.ok for r in rows] == [True, True, True, False, False, False, False]
    assert callable(parse_ewkt)


def test_shape_functions_load_with_pyspark_from_its_zip():
    home = os.path.dirname(pyspark.__file__)
    archives = glob.glob(f"{home}/python/lib/*.zip")
    if not any(a.endswith("pyspark.zip") for a in archives):
        pytest.skip("this PySpark has no pyspark.zip")
    code = (
        "from pyspark.sql import SparkSession\nimport pyspark\nassert '.zip' in pyspark.__file__\n"
        "from mapforge.session import ensure_functions\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "ensure_functions(s)\nprint(s.sql(\"select mf_parse_ewkt('POINT(1 2)').parsed\").first()[0])\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(layers.__file__)))
    env = os.environ | {"PYTHONPATH": os.pathsep.join([*archives, os.path.dirname(root)]), "SPARK_HOME": home}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert done.stdout.strip().endswith("True"), done.stderr[-2000:]


def _squares(spark, side):
    """A grid of small squares, one for each 100 m cell, in no particular order."""
    corner = "array(named_struct('x', x, 'y', y), named_struct('x', x + 9, 'y', y), named_struct('x', x, 'y', y + 9), named_struct('x', x, 'y', y))"
    shape = f"named_struct('kind', 'MultiPolygon', 'srid', 32633, 'parts', array(array({corner})))"
    rows = spark.range(side * side).selectExpr("id as fid", f"100D * (id % {side}) as x", f"100D * floor(id / {side}) as y")
    return rows.selectExpr("fid", f"{shape} as geom").orderBy(F.xxhash64("fid"))


def test_rows_are_computed_once(spark, tmp_path):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(fid):
        calls.add(1)
        return fid

    rows = _squares(spark, 10).repartition(3).withColumn("seen", counted("fid"))
    assert layers.write_layer(rows, str(tmp_path / "table"), number_by=None) == 100
    assert calls.value == 100
    named = rows.withColumnRenamed("fid", "osm_id")
    assert layers.write_layer(named, str(tmp_path / "numbered"), number_by=["osm_id"]) == 100
    assert calls.value == 200
    numbered = layers.read_layer(spark, str(tmp_path / "numbered"))
    assert numbered.filter("fid != osm_id + 1").isEmpty()


def test_a_small_window_reads_few_row_groups(spark, tmp_path):
    path = str(tmp_path / "table")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.setInt("parquet.block.size", 16 << 10)
    conf.setInt("parquet.page.size.row.check.min", 10)
    conf.setInt("parquet.block.size.row.check.min", 10)
    try:
        layers.write_layer(_squares(spark, 100), path, cell_size=100.0)
    finally:
        for name in ("parquet.block.size", "parquet.page.size.row.check.min", "parquet.block.size.row.check.min"):
            conf.unset(name)
    window, groups, met = (4000.0, 4000.0, 4800.0, 4800.0), 0, 0
    for name in glob.glob(f"{path}/version-*/*.parquet"):
        meta = pq.ParquetFile(name).metadata
        for i in range(meta.num_row_groups):
            figures = {c["path_in_schema"]: c["statistics"] for c in meta.row_group(i).to_dict()["columns"]}
            low, high = (figures[c]["min"] <= w for c, w in zip(("min_x", "min_y"), window[2:])), (figures[c]["max"] >= w for c, w in zip(("max_x", "max_y"), window))
            groups += 1
            met += all(low) and all(high)
    # the window holds 81 of 10,000 squares
    assert groups >= 20 and met <= max(4, groups // 8)


def test_a_map_sheet_uses_the_layers_that_the_import_stored(spark, sf_small):
    jobs.osm_import_layers(spark, sf_small).count()
    root = default_root(spark, "layers", sf_small).removeprefix("file:")
    before = sorted(glob.glob(f"{root}/*/version-*"))
    assert len(before) >= 8
    assert jobs.clip_map_sheet(spark, sf_small).count() > 0
    assert jobs.layer_window(spark, sf_small).count() > 0
    assert sorted(glob.glob(f"{root}/*/version-*")) == before


def test_workers_can_import_a_shipped_package(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(layers.__file__))))
    code = (
        f"import sys\nsys.path.insert(0, {root!r})\n"
        "from pyspark.sql import SparkSession\nfrom pyspark.sql import functions as F\n"
        "from mapforge.session import ship_package\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "ship_package(s)\n"
        "def where(_):\n    import mapforge\n    return mapforge.__file__\n"
        "print(s.range(1).select(F.udf(where)('id')).first()[0])\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300)
    assert "mapforge.zip" in done.stdout, done.stderr[-2000:]
