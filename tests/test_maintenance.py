"""Stored-map upkeep: restart after a stop, refresh equal to a full build, stream equal to import."""

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from mapforge import jobs
from mapforge.plans import layers as L
from mapforge.plans import maintenance as M
from mapforge.sources import osm as O
from mapforge.sources.layers import read_layer
from mapforge.streaming.osm_stream import run_to_end


def layer_keys(df):
    return sorted(
        (r["target"], r["osm_type"], r["osm_id"], tuple(sorted(r["attrs"].items())))
        for r in df.select("target", "osm_type", "osm_id", "attrs").collect()
    )


def test_build_restarts_after_a_stop(spark, sf_small, tmp_path):
    root = str(tmp_path / "map")
    first = dict(jobs.build_generalized_map(spark, sf_small, root).collect())
    assert set(first) == set(M.MAP_TABLES)
    buildings = read_layer(spark, f"{root}/building").count()
    assert first["building"] == buildings
    # a stop before the last tables were finished: their markers and one table are gone
    for t in ("building", "map_building", "map_building_simple"):
        os.remove(f"{root}/_done/{t}")
    shutil.rmtree(f"{root}/map_building")
    again = dict(jobs.build_generalized_map(spark, sf_small, root).collect())
    assert again == first
    blocks = read_layer(spark, f"{root}/map_building")
    assert blocks.count() == first["map_building"]
    assert blocks.select("fid").distinct().count() == blocks.count()


def test_refresh_equals_full_build(spark, sf_small, tmp_path):
    full = dict(jobs.build_generalized_map(spark, sf_small, str(tmp_path / "full")).collect())
    refreshed = dict(
        jobs.refresh_generalized_map(spark, sf_small, "2020-01-01 00:00:00", str(tmp_path / "ref")).collect()
    )
    assert refreshed == full
    for t in L.LAYER_ORDER:
        a = read_layer(spark, str(tmp_path / "full" / t))
        b = read_layer(spark, str(tmp_path / "ref" / t))
        assert layer_keys(L.imported_rows(a, t)) == layer_keys(L.imported_rows(b, t))
        assert [c for c, _ in L.LAYERS[t].attrs] == [c for c in a.columns if c in dict(L.LAYERS[t].attrs)]


def test_stream_in_batches_equals_import(spark, sf_small, tmp_path):
    # the element tables cut into three files each, later rows written first
    src = tmp_path / "extract"
    src.mkdir()
    for table in O.TABLE_NAMES.values():
        t = pq.read_table(os.path.join(sf_small, table + ".parquet"))
        n = t.num_rows
        cuts = [0, n // 3, 2 * n // 3, n]
        for i in reversed(range(3)):
            pq.write_table(t.slice(cuts[i], cuts[i + 1] - cuts[i]), str(src / f"{table}-{i}.parquet"))
    root = str(tmp_path / "stream")
    streamed = run_to_end(spark, str(src), root)
    imported = L.layer_rows(L.Assembler(O.current_tables(O.read_osm(spark, sf_small))))
    assert layer_keys(streamed) == layer_keys(imported)
    # a restart with nothing new leaves the result unchanged
    again = run_to_end(spark, str(src), root)
    assert layer_keys(again) == layer_keys(imported)
    assert vertex_counts(streamed) == vertex_counts(imported)


def test_stream_reads_tables_stored_as_folders(spark, sf_small, tmp_path):
    src = tmp_path / "extract"
    for table in O.TABLE_NAMES.values():
        (src / f"{table}.parquet").mkdir(parents=True)
        t = pq.read_table(os.path.join(sf_small, table + ".parquet"))
        for i, rows in enumerate((t.slice(0, t.num_rows // 2), t.slice(t.num_rows // 2))):
            pq.write_table(rows, str(src / f"{table}.parquet" / f"part-{i}.parquet"))
    streamed = run_to_end(spark, str(src), str(tmp_path / "stream"), max_files_per_trigger=10)
    imported = L.layer_rows(L.Assembler(O.current_tables(O.read_osm(spark, sf_small))))
    assert layer_keys(streamed) == layer_keys(imported)


def vertex_counts(df):
    n = F.size(F.flatten(F.flatten("geom.parts")))
    return sorted(tuple(r) for r in df.select("target", "osm_type", "osm_id", n).collect())
