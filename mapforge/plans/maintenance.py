"""Building and refreshing the stored generalized map.

The map is eleven tables: the eight imported layers and the generalized forest, merged buildings and
simplified buildings. Each table is written whole to a staging folder and then moved into place,
and a marker recording the input fingerprint is written after it. A run that stops anywhere is
simply started again: finished tables are skipped, unfinished ones are rewritten, so no table is
doubled or half written.

A refresh keeps the element state (highest version per element, deletions as tombstones) beside
the map. Applying later changes is a union followed by highest-version resolution, so repeating it
changes nothing. Only layer features of affected elements are rebuilt: changed elements, ways
whose nodes changed and relations whose member ways changed.
"""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapforge.plans import buildings as B
from mapforge.plans import changes as CH
from mapforge.plans import landcover as LC
from mapforge.plans import layers as L
from mapforge.session import checkpoint_dir
from mapforge.sources import osm as O
from mapforge.sources.layers import read_layer, read_marker, write_layer, write_marker

MAP_TABLES = L.LAYER_ORDER + ["map_forest", "map_building", "map_building_simple"]
STATE_TABLES = {"node": "_state_node", "way": "_state_way", "relation": "_state_relation"}


# part of every fingerprint: raise it when the rows or columns of a stored table change
STORED_FORMAT = 2


def fingerprint(spark: SparkSession, paths: list[str], extra: str = "") -> str:
    """A digest of the input files' names, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha256(f"{STORED_FORMAT} {extra}".encode())
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        for st in fs.listStatus(path):
            h.update(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()};".encode())
    return h.hexdigest()[:16]


class MapStore:
    """Tables under one root folder, each with a completion marker."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def marker(self, table: str) -> str:
        return f"{self.root}/_done/{table}"

    def done(self, table: str, stamp: str) -> int | None:
        """The row count recorded for a table finished under ``stamp``, else None."""
        text = read_marker(self.spark, self.marker(table))
        if text is None:
            return None
        got, _, n = text.partition(" ")
        return int(n) if got == stamp else None

    def write(self, table: str, df: DataFrame, stamp: str, key=("fid",), order_by=None, number_by=None) -> int:
        # a DataFrame read from the table before may not have run yet: its version stays
        n = write_layer(df, self.path(table), list(key) if key else None, order_by=order_by, keep=1, number_by=number_by)
        write_marker(self.spark, self.marker(table), f"{stamp} {n}")
        return n

    def read(self, table: str) -> DataFrame:
        return read_layer(self.spark, self.path(table))


def _derived(store: MapStore, stamp: str, counts: dict) -> None:
    """Writes the three generalized tables from the stored layers, skipping finished ones."""
    steps = [
        (
            "map_forest",
            lambda: LC.generalize_numbered(store.read("forest").select("osm_type", "osm_id", "geom")),
        ),
        (
            "map_building",
            lambda: B.merge_buildings(store.read("building").select("osm_type", "osm_id", "geom")),
        ),
        ("map_building_simple", lambda: _simple(store)),
    ]
    for table, build in steps:
        n = store.done(table, stamp)
        counts[table] = n if n is not None else store.write(table, build(), stamp)


def _simple(store: MapStore) -> DataFrame:
    blocks = store.read("map_building").select("fid", "lead", "area", "geom")
    return B.simplify_blocks(blocks, carry=["fid"])


ELEMENT = ["osm_type", "osm_id"]


def _write_layers(store: MapStore, pending: list[str], rows, stamp: str) -> None:
    """Writes layer tables, each with its own attribute columns and ``fid``.

    ``rows(target)`` gives the rows of one layer, without ``fid``. The writes are small next to the assembly
    before them and run side by side.
    """
    with ThreadPoolExecutor(len(L.LAYER_ORDER)) as pool:
        list(pool.map(lambda t: store.write(t, rows(t), stamp, number_by=ELEMENT), pending))


def _pending(store: MapStore, stamp: str) -> list[str]:
    return [t for t in L.LAYER_ORDER if store.done(t, stamp) is None]


def store_layers(osm: O.OsmTables, root: str, stamp: str, anew: bool = False) -> MapStore:
    """The store holding the eight layer tables.

    They are imported first unless finished under ``stamp``, or in any case if ``anew``. Ways are assembled once
    for all layers.
    """
    store = MapStore(osm.nodes.sparkSession, root)
    pending = L.LAYER_ORDER if anew else _pending(store, stamp)
    if pending:
        asm = L.Assembler(O.current_tables(osm))
        specs = [L.LAYERS[t] for t in pending if L.LAYERS[t].kind != "point"]
        lines = L.shared_way_lines(asm, specs) if specs else None
        _write_layers(store, pending, lambda t: L.layer_table(asm, t, lines), stamp)
    return store


def stored_rows(store: MapStore) -> DataFrame:
    """All stored layers as ``target, osm_type, osm_id, fid, attrs, geom``."""
    out = None
    for t in L.LAYER_ORDER:
        rows = L.imported_rows(store.read(t), t)
        out = rows if out is None else out.unionByName(rows)
    return out


def attribute_fill(store: MapStore) -> DataFrame:
    """``table_name, column_name, n_rows, n_filled, n_distinct`` for every attribute of the stored layers.

    Values are counted per distinct value first, so a value that most rows share is combined before
    the shuffle.
    """
    names, values = [], None
    for t in L.LAYER_ORDER:
        columns = [c for c, _ in L.LAYERS[t].attrs]
        names += [(t, c) for c in columns]
        cell = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        )
        rows = store.read(t).select(F.lit(t).alias("table_name"), cell.alias("v")).select("table_name", "v.*")
        values = rows if values is None else values.unionByName(rows)
    key = ["table_name", "column_name"]
    counts = values.groupBy(*key, "value").agg(F.count(F.lit(1)).alias("n"))
    figures = counts.groupBy(*key).agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("n_filled"),
        F.count("value").alias("n_distinct"),
    )
    every = store.spark.createDataFrame(names, "table_name string, column_name string")
    return every.join(figures, key, "left").select(
        *key, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_filled", "n_distinct")]
    )


def build_map(osm: O.OsmTables, root: str, stamp: str) -> DataFrame:
    """Imports the elements and writes the eleven map tables; ``table_name, n_rows``."""
    store = store_layers(osm, root, stamp)
    counts = {t: store.done(t, stamp) for t in L.LAYER_ORDER}
    _derived(store, stamp, counts)
    return _counts(store.spark, counts)


def _counts(spark: SparkSession, counts: dict) -> DataFrame:
    rows = [(t, int(counts[t])) for t in MAP_TABLES]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def affected_elements(latest: O.OsmTables, changes: O.OsmTables) -> dict:
    """Element ids whose layer features may change: changed elements, ways over changed nodes,
    and relations over affected ways."""
    changed = {
        t: changes.of(t).select(F.col(O.ID_COLUMN[t])).distinct() for t in ("node", "way", "relation")
    }
    cur_ways = latest.ways.filter(F.col("visible"))
    over_nodes = (
        cur_ways.select("way_id", F.explode("node_refs").alias("node_id"))
        .join(changed["node"], "node_id", "left_semi")
        .select("way_id")
    )
    ways = changed["way"].unionByName(over_nodes).distinct()
    cur_rels = latest.relations.filter(F.col("visible"))
    over_ways = (
        cur_rels.select("relation_id", F.explode("members").alias("m"))
        .filter(F.col("m.type") == "way")
        .select("relation_id", F.col("m.ref").alias("way_id"))
        .join(ways, "way_id", "left_semi")
        .select("relation_id")
    )
    rels = changed["relation"].unionByName(over_ways).distinct()
    return {"node": changed["node"], "way": ways, "relation": rels}


def affected_keys(only: dict) -> DataFrame:
    out = None
    for t in ("node", "way", "relation"):
        df = only[t].select(F.lit(t).alias("osm_type"), F.col(O.ID_COLUMN[t]).alias("osm_id"))
        out = df if out is None else out.unionByName(df)
    return out


def patch_layers(old: DataFrame, latest: O.OsmTables, only: dict) -> DataFrame:
    """Layer rows (``target, osm_type, osm_id, attrs, geom``) with those of affected elements
    rebuilt from the latest state."""
    keys = affected_keys(only)
    rebuilt = L.layer_rows(L.Assembler(O.current_tables(latest)), only=only)
    kept = old.select("target", "osm_type", "osm_id", "attrs", "geom").join(
        keys, ["osm_type", "osm_id"], "left_anti"
    )
    return kept.unionByName(rebuilt)


def refresh_map(osm: O.OsmTables, root: str, moment, stamp: str) -> DataFrame:
    """Builds the map at ``moment``, then brings it up to date with the later changes."""
    spark = osm.nodes.sparkSession
    store = MapStore(spark, root)
    before, after = CH.split_at(osm, moment)
    base_stamp = f"{stamp}-base"
    finished = {t: store.done(t, stamp) for t in MAP_TABLES}
    if all(n is not None for n in finished.values()):
        return _counts(spark, finished)
    if not all(store.done(t, stamp) is not None for t in L.LAYER_ORDER):
        build_map(before, root, base_stamp)
    state = {}
    for t, table in STATE_TABLES.items():
        if store.done(table, base_stamp) is None and store.done(table, stamp) is None:
            store.write(table, O.latest_versions(before.of(t), t), base_stamp, key=None)
        state[t] = store.read(table).drop("min_x", "min_y", "max_x", "max_y")
    base = O.OsmTables(state["node"], state["way"], state["relation"])
    latest = CH.apply_changes(base, after)
    pending = _pending(store, stamp)
    if pending:
        if store.done("_patched", stamp) is None:
            order = ["target", *ELEMENT]
            patched = patch_layers(stored_rows(store), latest, affected_elements(latest, after))
            store.write("_patched", patched, stamp, key=order, order_by=order)
        rows = store.read("_patched")
        _write_layers(store, pending, lambda t: L.typed_columns(rows.filter(F.col("target") == t), t), stamp)
    for t, table in STATE_TABLES.items():
        if store.done(table, stamp) is None:
            store.write(table, latest.of(t), stamp, key=None)
    counts = {t: store.done(t, stamp) for t in L.LAYER_ORDER}
    _derived(store, stamp, counts)
    return _counts(spark, counts)


def default_root(spark: SparkSession, name: str, data_dir: str) -> str:
    """A folder for stored tables under ``spark.checkpoint.dir``, the same in every session that names
    one; a local session without it uses its own temporary checkpoint folder."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir") or checkpoint_dir(spark)
    digest = hashlib.sha256(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{name}-{digest}"
