"""Runnable jobs: each takes a session and the folder holding the input tables.

Input tables are Parquet files named after the table (``osm_node.parquet``, ``guidepost.parquet``,
...). Every job returns a DataFrame in the documented columns; nothing is collected. Jobs that
number rows (``fid``) checkpoint the sorted rows once to fix the numbering. Jobs that produce a map
table also store it, replacing the one before, and return the stored rows. Stored tables lie under
``spark.checkpoint.dir`` (see ``maintenance.default_root``).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapforge.functions import geometry as G
from mapforge.functions import tags as TG
from mapforge.operators.assemble import project_nodes
from mapforge.plans import buildings as B
from mapforge.plans import changes as CH
from mapforge.plans import displacement as D
from mapforge.plans import displacement_tables as DT
from mapforge.plans import landcover as LC
from mapforge.plans import layers as L
from mapforge.plans import maintenance as M
from mapforge.plans import measures as MS
from mapforge.plans import tiles as TL
from mapforge.session import ensure_functions
from mapforge.sources import ewkt as EW
from mapforge.sources import osm as O
from mapforge.sources.layers import default_window, features_in_window

DEFAULT_MOMENT = "2024-01-01 00:00:00"


def _assembler(spark: SparkSession, data_dir: str, narrow_positions: bool = True) -> L.Assembler:
    """Current elements of the extract; positions from a narrow node projection unless the caller
    also needs node tags (point layers), where one full resolution serves both."""
    ensure_functions(spark)
    osm = O.read_osm(spark, data_dir)
    narrow = osm.nodes if narrow_positions else None
    return L.Assembler(O.current_tables(osm), node_versions=narrow)


def _stored(df: DataFrame, data_dir: str, table: str, key=("fid",), order_by=None) -> DataFrame:
    """Replaces a stored table with ``df`` and returns its rows, read back without computing them again."""
    spark = df.sparkSession
    store = M.MapStore(spark, M.default_root(spark, "tables", data_dir))
    store.write(table, df, uuid.uuid4().hex, key=key, order_by=order_by)
    return store.read(table).select(*df.columns)


def _areas(spark: SparkSession, data_dir: str, *targets: str) -> list[DataFrame]:
    """Area layers that share one assembly of their ways."""
    asm = _assembler(spark, data_dir)
    specs = [L.LAYERS[t] for t in targets]
    lines = L.shared_way_lines(asm, specs)
    return [L.extract_layer(asm, spec, lines) for spec in specs]


# ---- OSM elements ----


def osm_current_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element in its current state, with tag and reference counts."""
    return O.element_summary(O.current_tables(O.read_osm(spark, data_dir)))


def project_nodes_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    """``node_id, x, y``: current nodes in UTM zone 33 north metres."""
    return _assembler(spark, data_dir).positions


def assemble_way_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current way as a projected line in node order, with its closedness, vertex count and length."""
    asm = _assembler(spark, data_dir)
    return asm.lines(asm.current.ways).select("way_id", "is_closed", "n_points", "length", "geom")


def assemble_way_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every closed current way whose ring is a simple outline, as a one-part projected multipolygon."""
    from mapforge.operators.assemble import way_areas

    asm = _assembler(spark, data_dir)
    return way_areas(asm.lines(asm.current.ways)).select("way_id", "area", "n_points", "geom")


def assemble_multipolygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current multipolygon relation whose member ways close into non-crossing rings."""
    from mapforge.operators.assemble import relation_areas

    asm = _assembler(spark, data_dir)
    rels = asm.current.relations.filter(L.is_multipolygon(F.col("tags")))
    return relation_areas(rels, asm.member_lines(rels)).select(
        "relation_id", "n_parts", "n_holes", "area", "geom"
    )


def _layer(spark, data_dir, target, columns):
    asm = _assembler(spark, data_dir)
    return L.numbered_layer(asm, target).select(*columns)


_AREA_COLS = ["fid", "osm_type", "osm_id", "name", "area", "geom"]


def extract_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest layer: areas tagged landuse=forest or natural=wood."""
    return _layer(spark, data_dir, "forest", _AREA_COLS)


def extract_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """The water layer: areas tagged natural=water or waterway=riverbank."""
    return _layer(spark, data_dir, "water", _AREA_COLS)


def extract_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The building layer: areas that have a building tag, any value."""
    cols = ["fid", "osm_type", "osm_id", "name", "house_number", "area", "geom"]
    return _layer(spark, data_dir, "building", cols)


def extract_waterways(spark: SparkSession, data_dir: str) -> DataFrame:
    """The waterway layer: ways tagged as stream, river, canal, drain or ditch."""
    cols = ["fid", "osm_id", "name", "type", "tunnel", "layer", "intermittent", "is_closed"]
    return _layer(spark, data_dir, "waterway", cols + ["length", "geom"])


def extract_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address layer: current nodes with a house number or street."""
    cols = ["fid", "osm_id", "street", "house_number", "postcode", "city", "x", "y"]
    return _layer(spark, data_dir, "address", cols)


def extract_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic layer: ways with a highway or railway tag, with eleven attributes."""
    attrs = [c for c, _ in L.LAYERS["traffic"].attrs]
    return _layer(spark, data_dir, "traffic", ["fid", "osm_id", *attrs, "is_closed", "length", "geom"])


def extract_power_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The power line layer: ways with a power tag, closed outlines included."""
    cols = ["fid", "osm_id", "power", "is_closed", "length", "geom"]
    return _layer(spark, data_dir, "power_lines", cols)


def extract_power_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The power tower layer: current nodes with a power tag."""
    return _layer(spark, data_dir, "power_towers", ["fid", "osm_id", "power", "x", "y"])


def osm_import_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight layers keyed by target, element type and id; also stored as one table per layer with
    the layer's own attribute columns."""
    return M.stored_rows(_layer_store(spark, data_dir, anew=True))


def _layer_store(spark: SparkSession, data_dir: str, anew: bool = False) -> M.MapStore:
    """The stored layers of an extract, imported first if ``anew``, or if they are missing or came from other input."""
    ensure_functions(spark)
    stamp = M.fingerprint(spark, _osm_paths(data_dir))
    return M.store_layers(O.read_osm(spark, data_dir), M.default_root(spark, "layers", data_dir), stamp, anew)


def publish_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the eight layers as tables with their own columns and reports how far each attribute
    is filled and how many different values it has."""
    return M.attribute_fill(_layer_store(spark, data_dir, anew=True))


def _sheet_window(store: M.MapStore, window):
    """The given window, or 2 km from the building layer's least coordinates."""
    return window or default_window(store.read("building"))


def clip_map_sheet(spark: SparkSession, data_dir: str, window=None) -> DataFrame:
    """One map sheet: the parts of all stored features inside a rectangular window."""
    store = _layer_store(spark, data_dir)
    window = _sheet_window(store, window) or (0.0, 0.0, 0.0, 0.0)
    out = None
    for target in L.LAYER_ORDER:
        part = TL.clip_layer(store.read(target), target, window)
        out = part if out is None else out.unionByName(part)
    return out


# ---- buildings ----


def _buildings(spark, data_dir) -> DataFrame:
    return L.extract_layer(_assembler(spark, data_dir), L.LAYERS["building"])


def _blocks(spark, data_dir) -> DataFrame:
    return B.merge_blocks(_buildings(spark, data_dir))


def merge_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks of touching building footprints, one unioned geometry each."""
    return _stored(B.merge_buildings(_buildings(spark, data_dir)), data_dir, "map_building")


def simplify_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks simplified with right-angle-keeping buffers; restored, squared or dropped when they vanish."""
    simple = B.simplify_blocks(merge_buildings(spark, data_dir), carry=["fid"])
    return _stored(simple, data_dir, "map_building_simple").drop("fid")


def building_block_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The names and house numbers of every building block, with the addresses inside it."""
    asm = _assembler(spark, data_dir)
    buildings = L.extract_layer(asm, L.LAYERS["building"]).checkpoint(eager=True)
    addresses = L.extract_layer(asm, L.LAYERS["address"])
    return B.block_labels(B.merge_blocks(buildings), buildings, addresses)


def swallowed_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept blocks that generalized forest or water covers although they stood outside it before."""
    buildings, forest, water = _areas(spark, data_dir, "building", "forest", "water")
    blocks = B.merge_blocks(buildings).checkpoint(eager=True)
    kept = blocks.join(B.simplify_blocks(blocks).select("lead"), "lead", "left_semi")
    covers = {"forest": (forest, LC.generalize(forest)), "water": (water, LC.generalize(water))}
    return B.swallowed(kept, covers)


def generalized_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generalized tables cut into tiles with a halo, stored sorted by tile; totals per tile."""
    buildings, forest, water = _areas(spark, data_dir, "building", "forest", "water")
    blocks = B.merge_blocks(buildings).checkpoint(eager=True)
    tables = {
        "map_forest": LC.generalize(forest),
        "map_water": LC.generalize(water),
        "map_building": blocks,
        "map_building_simple": B.simplify_blocks(blocks),
    }
    order = ["table_name", "cell_x", "cell_y"]
    return TL.tile_totals(_stored(TL.tile_features(tables), data_dir, "map_tiles", key=None, order_by=order))


def expired_map_tiles(spark: SparkSession, data_dir: str, moment: str = DEFAULT_MOMENT) -> DataFrame:
    """Tiles to render again: those that features changed after ``moment`` meet now or met before."""
    ensure_functions(spark)
    return TL.expired_tiles(TL.changed_features(O.read_osm(spark, data_dir), moment))


def building_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many blocks, and how much area, each building outcome takes."""
    blocks = _blocks(spark, data_dir).checkpoint(eager=True)
    return B.outcome_summary(blocks, B.simplify_blocks(blocks))


def dropped_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks the building generalization drops, for completeness review."""
    blocks = _blocks(spark, data_dir).checkpoint(eager=True)
    return B.dropped_blocks(blocks, B.simplify_blocks(blocks))


def filter_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks sorted into the area classes of the building generalization."""
    return B.size_classes(_blocks(spark, data_dir))


def feature_orientation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each block's orientation: the side direction of its least-area rectangle, modulo 90."""
    return B.with_orientation(_blocks(spark, data_dir)).select("lead", "orientation")


def square_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """An oriented 8 x 8 m square on every block's centroid."""
    return B.square_symbols(_blocks(spark, data_dir))


def _footprints(spark, data_dir) -> DataFrame:
    return _buildings(spark, data_dir).select("osm_type", "osm_id", "area", "geom")


def convex_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The convex hull of every building footprint, with its area and corners."""
    hull = F.call_function("mf_drop_collinear", F.call_function("mf_convex_hull", F.col("geom")))
    return _footprints(spark, data_dir).select(
        "osm_type", "osm_id", hull.alias("geom")
    ).select(
        "osm_type",
        "osm_id",
        G.area(F.col("geom")).alias("hull_area"),
        G.n_points(F.col("geom")).cast("int").alias("hull_points"),
        "geom",
    )


def oriented_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least-area rectangle around every footprint with a side along a hull edge."""
    env = B.oriented_envelope(F.col("geom"))
    return _footprints(spark, data_dir).select("osm_type", "osm_id", env.alias("e")).select(
        "osm_type",
        "osm_id",
        F.col("e.area").alias("area"),
        F.col("e.width").alias("width"),
        F.col("e.length").alias("length"),
        F.col("e.geom").alias("geom"),
    )


def morph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footprints after the mitred buffer chain that removes parts up to six metres wide."""
    out = B.buffer_chain(F.col("geom"), (-3.0, 1.0, 5.0, -3.0), **B.MITRE)
    staged = _footprints(spark, data_dir).select("osm_type", "osm_id", out.alias("g"))
    return staged.select(
        "osm_type",
        "osm_id",
        G.area(F.col("g")).alias("area"),
        F.size("g.parts").cast("int").alias("n_parts"),
        F.when(F.size("g.parts") > 0, F.col("g")).alias("geom"),
    )


def simplify_vw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footprints simplified by Visvalingam-Whyatt, rings never below four points."""
    out = F.call_function("mf_simplify_vw", F.col("geom"), F.lit(3.0))
    staged = _footprints(spark, data_dir).select("osm_type", "osm_id", out.alias("geom"))
    return staged.select(
        "osm_type",
        "osm_id",
        G.n_points(F.col("geom")).cast("int").alias("n_points"),
        G.area(F.col("geom")).alias("area"),
        "geom",
    )


def rotate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footprints turned 30 degrees about their own centroid, with their new boxes."""
    rotated = B.rotate_about_centroid(_footprints(spark, data_dir), 30.0)
    box = G.bbox(F.col("geom"))
    return rotated.select(
        "osm_type",
        "osm_id",
        box.min_x.alias("min_x"),
        box.min_y.alias("min_y"),
        box.max_x.alias("max_x"),
        box.max_y.alias("max_y"),
        G.area(F.col("geom")).alias("area"),
        "geom",
    )


def layer_window(spark: SparkSession, data_dir: str, window=None) -> DataFrame:
    """Building features meeting a rectangular window (closed), by default 2 km from the layer's
    least vertex coordinates rounded down to a kilometre. Read from the stored layer, whose sorted
    box columns let the scan skip everything far from the window."""
    store = _layer_store(spark, data_dir)
    feats = features_in_window(store.read("building"), _sheet_window(store, window))
    return feats.select("osm_type", "osm_id", "min_x", "min_y", "max_x", "max_y")


# ---- land cover ----


def _forest(spark, data_dir) -> DataFrame:
    return L.extract_layer(_assembler(spark, data_dir), L.LAYERS["forest"])


def generalize_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest generalized for a smaller scale: one row per surviving polygon."""
    return _stored(LC.generalize_numbered(_forest(spark, data_dir)), data_dir, "map_forest")


def generalize_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water generalized with the land cover recipe."""
    water = L.extract_layer(_assembler(spark, data_dir), L.LAYERS["water"])
    return _stored(LC.generalize_numbered(water), data_dir, "map_water")


def landcover_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest recipe under several parameter sets, compared by what survives."""
    forest = _forest(spark, data_dir).checkpoint(eager=True)
    return LC.sweep(forest)


def touching_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest features grouped by 20 m proximity, labelled by their least member."""
    clusters = LC.grown_clusters(_forest(spark, data_dir), 10.0, 500.0)
    named = clusters.groupBy("component").agg(
        F.min("label").alias("cluster"), F.count(F.lit(1)).cast("int").alias("size")
    )
    return clusters.join(named, "component").select(
        F.when(F.col("label").startswith("w"), F.lit("way")).otherwise(F.lit("relation")).alias("osm_type"),
        F.expr("cast(substring(label, 2) as bigint)").alias("osm_id"),
        "cluster",
        "size",
    )


def sieve_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest features with small shells and holes removed and the rest re-nested."""
    return LC.sieve_features(_forest(spark, data_dir), 156.0)


def simplify_dp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest outlines simplified ring by ring with Douglas-Peucker."""
    return LC.simplify_features(_forest(spark, data_dir), 5.0)


def forest_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine generalization variants per forest feature, by area, parts and vertices."""
    return LC.compare_variants(_forest(spark, data_dir), LC.FOREST_VARIANTS)


def water_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The land cover variants per water feature, by area, parts and vertices."""
    water = L.extract_layer(_assembler(spark, data_dir), L.LAYERS["water"])
    return LC.compare_variants(water, LC.FOREST_VARIANTS)


def building_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine mitred variants per building footprint, by area, parts and vertices."""
    return LC.compare_variants(_footprints(spark, data_dir), LC.BUILDING_VARIANTS, drop_collinear=True)


def explode_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every area feature split into its single polygons."""
    targets = ("forest", "water", "building")
    out = None
    for target, layer in zip(targets, _areas(spark, data_dir, *targets)):
        rows = layer.select(
            F.lit(target).alias("target"),
            "osm_type",
            "osm_id",
            F.posexplode(G.polygon_parts(F.col("geom"))).alias("i", "geom"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out.select(
        "target",
        "osm_type",
        "osm_id",
        (F.col("i") + 1).cast("int").alias("part"),
        G.area(F.col("geom")).alias("area"),
        G.n_holes(F.col("geom")).cast("int").alias("n_holes"),
        "geom",
    )


def explode_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forest feature split into its rings, each measured on its own."""
    return MS.split_rings(_forest(spark, data_dir))


def measure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area, length, perimeter, centroid, box and vertex count of every imported feature."""
    layers = L.layer_rows(_assembler(spark, data_dir, narrow_positions=False))
    return MS.measure(layers)


def layer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-layer monitoring figures: counts, vertices, totals and unnamed features."""
    layers = L.layer_rows(_assembler(spark, data_dir, narrow_positions=False))
    return MS.summarize_layers(layers)


# ---- displacement ----


def parse_ewkt_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The EWKT text of the displacement inputs parsed into geometry with its SRID."""
    return EW.parse_layers(spark, data_dir)


def conform_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every displacement input row kept or quarantined with the first reason that applies."""
    for name in EW.EXPECTED_KIND:
        _stored(EW.kept(spark, data_dir, name), data_dir, f"{name}_kept")
    _displacement(spark, data_dir).table("quarantine")
    return EW.conform_report(spark, data_dir)


def _displacement(spark: SparkSession, data_dir: str) -> DT.DisplacementRun:
    """A run that replaces the displacement tables it is asked for."""
    ensure_functions(spark)
    root = M.default_root(spark, "displacement", data_dir)
    return DT.DisplacementRun(spark, data_dir, root, uuid.uuid4().hex)


def build_displacement_map(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Validates the displacement inputs and stores every table from symbols to displaced features;
    ``table_name, n_rows``. Restartable."""
    ensure_functions(spark)
    root = root or M.default_root(spark, "displacement-map", data_dir)
    stamp = M.fingerprint(spark, [os.path.join(data_dir, f"{t}.parquet") for t in EW.EXPECTED_KIND])
    run = DT.DisplacementRun(spark, data_dir, root, stamp)
    counts = [(t, run.count(t)) for t in DT.DISPLACEMENT_TABLES]
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def osm_displaced_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guideposts and power lines of an extract, moved away from the extract's own roads."""
    asm = _assembler(spark, data_dir, narrow_positions=False)
    specs = [L.LAYERS["traffic"], L.LAYERS["power_lines"]]
    lines = L.shared_way_lines(asm, specs)
    traffic, power = (L.extract_layer(asm, s, lines).withColumnRenamed("osm_id", "fid") for s in specs)
    roads = traffic.filter(F.col("highway").isNotNull()).select("fid", "highway", "geom").checkpoint(eager=True)
    signs = project_nodes(asm.current.nodes.filter(TG.equals("tags", "information", "guidepost"))).select(
        F.col("node_id").alias("fid"), G.point("x", "y", asm.srid).alias("geom")
    ).checkpoint(eager=True)
    posts = D.GuidepostJob(signs, roads).displaced().select(
        F.lit("guidepost").alias("target"),
        F.col("fid").alias("osm_id"),
        F.lit(1).alias("n_vertices"),
        F.col("moved").cast("int").alias("n_moved"),
        F.hypot("dx", "dy").alias("max_shift"),
        G.point("x", "y", asm.srid).alias("geom"),
    )
    shifts = F.transform("moves", lambda m: F.hypot(m.dx, m.dy))
    moved = D.PowerLineJob(power, roads, srid=asm.srid).displaced().select(
        F.lit("power_line").alias("target"),
        F.col("fid").alias("osm_id"),
        "n_vertices",
        F.size("moves").alias("n_moved"),
        F.coalesce(F.array_max(shifts), F.lit(0.0)).alias("max_shift"),
        "geom",
    )
    key = ("osm_id",)
    return _stored(posts, data_dir, "osm_guidepost_displaced", key).unionByName(
        _stored(moved, data_dir, "osm_power_line_displaced", key)
    )


def clear_guidepost_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every guidepost at the nearest position where its symbol is free of all roads."""
    return _stored(_guideposts(spark, data_dir).clear_positions(), data_dir, "guidepost_clear", order_by=["fid"])


def crossing_power_line_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power-line segments that cross a main road although both their ends are clear of it."""
    return _power(spark, data_dir).crossings()


def _guideposts(spark, data_dir) -> D.GuidepostJob:
    return D.GuidepostJob(EW.kept(spark, data_dir, "guidepost"), EW.kept(spark, data_dir, "highway"))


def _power(spark, data_dir) -> D.PowerLineJob:
    return D.PowerLineJob(EW.kept(spark, data_dir, "power_line"), EW.kept(spark, data_dir, "highway"))


def filter_road_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roads of the classes that displace power lines, matched exactly."""
    return D.filter_classes(EW.read_table(spark, data_dir, "highway")).select("fid", "highway")


def explode_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex of the kept power lines with its 1-based position."""
    return D.line_vertices(EW.kept(spark, data_dir, "power_line"))


def buffer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road symbols: roads buffered by 20 m with round ends and joins."""
    roads = EW.kept(spark, data_dir, "highway")
    sym = B.buffer(F.col("geom"), 20.0)
    return roads.select("fid", sym.alias("geom")).select(
        "fid",
        G.area(F.col("geom")).alias("area"),
        G.n_holes(F.col("geom")).cast("int").alias("n_holes"),
        "geom",
    )


def line_bearings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end, bearing and straight distance of every road."""
    v = G.vertices(F.col("geom"))
    roads = EW.kept(spark, data_dir, "highway").select(
        "fid", F.try_element_at(v, F.lit(1)).alias("s"), F.try_element_at(v, F.lit(-1)).alias("e")
    )
    return roads.select(
        "fid",
        F.col("s.x").alias("start_x"),
        F.col("s.y").alias("start_y"),
        F.col("e.x").alias("end_x"),
        F.col("e.y").alias("end_y"),
        G.azimuth(F.col("s.x"), F.col("s.y"), F.col("e.x"), F.col("e.y")).alias("azimuth"),
        F.hypot(F.col("e.x") - F.col("s.x"), F.col("e.y") - F.col("s.y")).alias("distance"),
    )


def translate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guideposts shifted 100 m east and 50 m south."""
    moved = EW.kept(spark, data_dir, "guidepost").select(
        "fid", G.translate(F.col("geom"), F.lit(100.0), F.lit(-50.0)).alias("geom")
    )
    p = F.col("geom.parts")[0][0][0]
    return moved.select("fid", p.x.alias("x"), p.y.alias("y"))


def spatial_intersects_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guidepost and road pairs whose symbols meet, with their distance."""
    return _guideposts(spark, data_dir).pairs().select("g_fid", "h_fid", "dist")


def guidepost_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per guidepost, the nearby road area it must leave, as connected polygons."""
    run = _displacement(spark, data_dir)
    run.table("guidepost_signature")
    run.table("highway_signature")
    return run.table("highway_guidepost_conflict")


def guidepost_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per conflict polygon, the move that puts the guidepost 30 m beyond it."""
    run = _displacement(spark, data_dir)
    run.table("highway_guidepost_direction")
    return run.table("highway_guidepost_direction_new").select("g_fid", "dist", "shift", "dx", "dy")


def displace_guideposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept guidepost, moved out of road symbols or left in place."""
    return _displacement(spark, data_dir).table("guidepost_displaced").drop("geom")


def guidepost_displacement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guideposts kept and moved, and how far, by distance to the nearest road."""
    return _guideposts(spark, data_dir).summary()


def residual_guidepost_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moved guideposts whose symbol still meets a road symbol."""
    return _guideposts(spark, data_dir).residual()


def power_line_vertex_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power-line vertices within the symbol distance of a main road."""
    return _power(spark, data_dir).conflicts()


def displace_power_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power lines rebuilt with the vertices near main roads moved away."""
    return _displacement(spark, data_dir).table("power_line_displaced")


# ---- checks and history ----


def layer_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or NULL keys of the six input tables."""
    return MS.key_violation_report(spark, data_dir)


def osm_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """References from current ways and relations to elements that are not current."""
    broken = O.broken_references(O.current_tables(O.reference_columns(O.read_osm(spark, data_dir))))
    return _stored(broken, data_dir, "broken_references", key=None)


def osm_snapshot_at(spark: SparkSession, data_dir: str, moment: str = DEFAULT_MOMENT) -> DataFrame:
    """The elements visible as of a moment, from the version history."""
    return O.snapshot_at(O.read_osm(spark, data_dir), moment)


def osm_apply_changes(spark: SparkSession, data_dir: str, moment: str = DEFAULT_MOMENT) -> DataFrame:
    """What changed for each element between a moment's snapshot and the current state."""
    return CH.change_report(O.read_osm(spark, data_dir), moment)


# ---- stored map ----


def _osm_paths(data_dir: str) -> list[str]:
    return [os.path.join(data_dir, t + ".parquet") for t in O.TABLE_NAMES.values()]


def build_generalized_map(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Imports the extract and writes the eleven map tables under ``root`` (by default a folder
    beside the session's checkpoints); ``table_name, n_rows``. Restartable."""
    ensure_functions(spark)
    root = root or M.default_root(spark, "generalized-map", data_dir)
    stamp = M.fingerprint(spark, _osm_paths(data_dir))
    return M.build_map(O.read_osm(spark, data_dir), root, stamp)


def refresh_generalized_map(
    spark: SparkSession, data_dir: str, moment: str = DEFAULT_MOMENT, root: str | None = None
) -> DataFrame:
    """Builds the map as of ``moment`` and refreshes it with the later changes; ``table_name,
    n_rows``. Restartable."""
    ensure_functions(spark)
    root = root or M.default_root(spark, "refreshed-map", data_dir)
    stamp = M.fingerprint(spark, _osm_paths(data_dir), extra=str(moment))
    return M.refresh_map(O.read_osm(spark, data_dir), root, moment, stamp)


def osm_stream_layers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The eight layers kept current by a stream over the element tables."""
    from mapforge.streaming.osm_stream import run_to_end

    ensure_functions(spark)
    root = root or M.default_root(spark, "stream-layers", data_dir)
    return run_to_end(spark, data_dir, root, max_files_per_trigger=1000)
