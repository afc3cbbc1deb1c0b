"""Building generalization: merge touching footprints into blocks, then simplify the blocks.

Merging compares footprints within grid cells by an exact ``intersects`` test, takes connected
components over the resulting links, and unites each component over grid cells. Simplifying
is a narrow, per-block step: a mitred buffer chain that removes parts up to six metres wide and
fills notches, then Visvalingam-Whyatt. Blocks that vanish are restored when large, replaced by an
oriented square symbol when mid-sized, and dropped when small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapforge.functions import geometry as G
from mapforge.operators.components import components_by_region
from mapforge.operators.dissolve import dissolve
from mapforge.operators.ids import assign_ids
from mapforge.operators.partitioning import spread
from mapforge.operators.spatial import box_pairs, cells
from mapforge.operators.tiling import points_in_areas
from mapforge.session import ensure_functions

# a shape whose box covers more grid cells than this is not copied to them
SMALL_CELLS = 9
MITRE = dict(quad_segs=8, cap="flat", join="mitre", mitre_limit=5.0)


def feature_label(osm_type: Column, osm_id: Column) -> Column:
    """'w' or 'r' followed by the way or relation id."""
    return F.concat(
        F.when(osm_type == "way", F.lit("w")).when(osm_type == "relation", F.lit("r")).otherwise(
            F.lit("n")
        ),
        osm_id.cast("string"),
    )


def feature_key(osm_type: Column, osm_id: Column) -> Column:
    """A long id unique over ways, relations and nodes, for graph algorithms."""
    code = F.when(osm_type == "way", 0).when(osm_type == "relation", 1).otherwise(2)
    return osm_id * 4 + code


def buffer(geom: Column, distance: float, quad_segs=8, cap="round", join="round", mitre_limit=5.0):
    """Grows (or, negative, shrinks) a geometry; round, flat or square ends and round, mitre or bevel joins."""
    return F.call_function(
        "mf_buffer",
        geom,
        F.lit(float(distance)),
        F.lit(quad_segs),
        F.lit(cap),
        F.lit(join),
        F.lit(float(mitre_limit)),
    )


def buffer_chain(
    geom: Column, distances: Sequence[float], quad_segs=8, cap="round", join="round", mitre_limit=5.0
):
    """Buffers by each distance in turn; a chain of negative then positive distances opens or closes a shape."""
    return F.call_function(
        "mf_buffer_chain",
        geom,
        F.array(*[F.lit(float(d)) for d in distances]),
        F.lit(quad_segs),
        F.lit(cap),
        F.lit(join),
        F.lit(float(mitre_limit)),
    )


def touching_components(
    features: DataFrame, key: str, geom: str, cell_size: float
) -> DataFrame:
    """``key, component``: connected components of "intersects" (touching counts) over a layer.

    ``component`` is the least key of the component; a feature without neighbours is its own.
    """
    ensure_functions(features.sparkSession)
    base = features.select(F.col(key).alias("k"), F.col(geom).alias("g")).withColumn(
        "box", G.bbox(F.col("g"))
    )
    # shapes of few cells are compared cell by cell, where all that are in one group already need no test
    covered = cells(F.col("box"), cell_size)
    n_cells = (F.floor(F.col("box.max_x") / cell_size) - F.floor(F.col("box.min_x") / cell_size) + 1) * (
        F.floor(F.col("box.max_y") / cell_size) - F.floor(F.col("box.min_y") / cell_size) + 1
    )
    is_small = n_cells <= SMALL_CELLS
    small = base.filter(is_small).select("k", "g", F.explode(covered).alias("cell"))
    local = spread(small, "cell").groupBy("cell").agg(
        F.call_function("mf_touching", F.collect_list(F.struct("k", "g"))).alias("links")
    ).select("cell", F.explode("links").alias("l")).select("cell", F.col("l.node").alias("src"), F.col("l.root").alias("dst"))
    # of larger ones only keys and boxes are copied to the grid cells, of which a regional forest covers tens
    # of thousands; shapes are fetched for the pairs whose boxes meet
    left = base.filter(~is_small).select(F.col("k").alias("l_k"), F.col("box").alias("l_box"))
    right = base.select(F.col("k").alias("r_k"), F.col("box").alias("r_box"), is_small.alias("r_small"))
    pairs = (
        box_pairs(left, right, cell_size, keep_cell=True)
        .filter(F.col("r_small") | (F.col("l_k") < F.col("r_k")))
        .select("l_k", "r_k", "cell")
        .join(base.select(F.col("k").alias("l_k"), F.col("g").alias("l_g")), "l_k")
        .join(base.select(F.col("k").alias("r_k"), F.col("g").alias("r_g")), "r_k")
    )
    links = pairs.filter(F.call_function("mf_intersects", F.col("l_g"), F.col("r_g")))
    cc = components_by_region(
        links.select("cell", F.col("l_k").alias("src"), F.col("r_k").alias("dst")).unionByName(local),
        F.floor(F.col("cell.cx") / 8), F.floor(F.col("cell.cy") / 8),
    )
    return (
        base.select("k")
        .join(cc, F.col("k") == F.col("node"), "left")
        .select(F.col("k").alias(key), F.coalesce("component", "k").alias("component"))
    )


def merge_blocks(buildings: DataFrame, cell_size: float = 200.0) -> DataFrame:
    """``lead, members, n_members, n_parts, area, geom`` per block of touching footprints.

    ``buildings`` needs ``osm_type, osm_id, geom``.
    """
    # read three times (both sides of the self-join, then the union): written once
    b = buildings.select(
        feature_key(F.col("osm_type"), F.col("osm_id")).alias("key"),
        feature_label(F.col("osm_type"), F.col("osm_id")).alias("label"),
        "geom",
    ).checkpoint(eager=True)
    comp = touching_components(b, "key", "geom", cell_size)
    labelled = b.join(comp, "key", "inner")
    blocks = dissolve(
        labelled, ["component"], "geom", collect="label", cell_sizes=(cell_size, cell_size * 4, cell_size * 32)
    )
    return blocks.select(
        F.array_min("members").alias("lead"),
        F.sort_array("members").alias("members"),
        F.size("members").cast("int").alias("n_members"),
        F.size("geom.parts").cast("int").alias("n_parts"),
        G.area(F.col("geom")).alias("area"),
        "geom",
    )


def merge_buildings(buildings: DataFrame, cell_size: float = 200.0) -> DataFrame:
    """Blocks of touching footprints with ``fid`` numbering them by lead."""
    blocks = merge_blocks(buildings, cell_size)
    numbered = assign_ids(blocks, ["lead"])
    return numbered.select("fid", "lead", "members", "n_members", "n_parts", "area", "geom")


def oriented_envelope(geom: Column) -> Column:
    """``struct<area, width, length, angle, geom>`` of the least-area rectangle along a hull edge."""
    return F.call_function("mf_oriented_envelope", geom)


def square_symbol(cx: Column, cy: Column, azimuth_deg: Column, half_side: float, srid) -> Column:
    """A square of side ``2 * half_side`` centred on (cx, cy) whose sides point along the azimuth."""
    t = F.radians(azimuth_deg)
    ux, uy = F.sin(t), F.cos(t)
    nx, ny = F.cos(t), -F.sin(t)
    h = float(half_side)

    def corner(a, b):
        return G.xy(cx + a * h * ux + b * h * nx, cy + a * h * uy + b * h * ny)

    ring = F.array(corner(-1, -1), corner(1, -1), corner(1, 1), corner(-1, 1), corner(-1, -1))
    return G.geometry("MultiPolygon", srid, F.array(F.array(ring)))


def with_orientation(blocks: DataFrame) -> DataFrame:
    """Adds ``orientation``: a side's azimuth of the least-area enclosing rectangle, mod 90."""
    ensure_functions(blocks.sparkSession)
    return blocks.withColumn("orientation", oriented_envelope(F.col("geom")).angle)


def square_symbols(blocks: DataFrame, half_side: float = 4.0) -> DataFrame:
    """``lead, cx, cy, orientation, area, geom``: an oriented square on every block's centroid."""
    ensure_functions(blocks.sparkSession)
    c = G.centroid(F.col("geom"))
    out = blocks.select(
        "lead",
        c.x.alias("cx"),
        c.y.alias("cy"),
        oriented_envelope(F.col("geom")).angle.alias("orientation"),
        F.col("geom.srid").alias("srid"),
    )
    sq = square_symbol(F.col("cx"), F.col("cy"), F.col("orientation"), half_side, F.col("srid"))
    return out.select(
        "lead", "cx", "cy", "orientation", G.area(sq).alias("area"), sq.alias("geom")
    )


def simplify_blocks(
    blocks: DataFrame,
    distances: Sequence[float] = (-3.0, 1.0, 5.0, -3.0),
    vw_area: float = 3.0,
    keep_area: float = 100.0,
    symbol_area: float = 50.0,
    half_side: float = 4.0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """``*carry, lead, outcome, area, geom``: one of 'simplified', 'restored' or 'square' per kept block.

    Needs ``lead, geom`` and the block's own ``area``. Blocks of area at most ``symbol_area`` that
    vanish under the buffer chain give no row.
    """
    ensure_functions(blocks.sparkSession)
    simple = F.call_function(
        "mf_simplify_vw", buffer_chain(F.col("geom"), distances, **MITRE), F.lit(float(vw_area))
    )
    # exploding keeps Spark from also buffering for the filter below, before blocks are spread
    chained = spread(blocks, "lead").select(
        *carry, "lead", "area", "geom", F.explode(F.array(simple)).alias("simple")
    )
    survived = F.size("simple.parts") > 0
    outcome = (
        F.when(survived, F.lit("simplified"))
        .when(F.col("area") >= keep_area, F.lit("restored"))
        .when(F.col("area") > symbol_area, F.lit("square"))
    )
    staged = chained.withColumn("outcome", outcome).filter(F.col("outcome").isNotNull())
    c = G.centroid(F.col("geom"))
    square = square_symbol(
        c.x, c.y, oriented_envelope(F.col("geom")).angle, half_side, F.col("geom.srid")
    )
    restored = F.call_function("mf_simplify_vw", F.col("geom"), F.lit(float(vw_area)))
    out_geom = (
        F.when(F.col("outcome") == "simplified", G.set_kind(F.col("simple"), "MultiPolygon"))
        .when(F.col("outcome") == "restored", G.set_kind(restored, "MultiPolygon"))
        .otherwise(square)
    )
    return staged.select(*carry, "lead", "outcome", out_geom.alias("geom")).select(
        *carry, "lead", "outcome", G.area(F.col("geom")).alias("area"), "geom"
    )


OUTCOMES = ["simplified", "restored", "square", "dropped"]


def outcome_summary(blocks: DataFrame, simplified: DataFrame) -> DataFrame:
    """``outcome, n_blocks, block_area, output_area`` with a row for every outcome, zeros if none."""
    spark = blocks.sparkSession
    joined = blocks.select("lead", F.col("area").alias("block_area")).join(
        simplified.select("lead", "outcome", F.col("area").alias("output_area")), "lead", "left"
    )
    agg = joined.groupBy(F.coalesce("outcome", F.lit("dropped")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.sum("block_area").alias("block_area"),
        F.sum(F.coalesce("output_area", F.lit(0.0))).alias("output_area"),
    )
    names = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return names.join(agg, "outcome", "left").select(
        "outcome",
        F.coalesce("n_blocks", F.lit(0)).cast("long").alias("n_blocks"),
        F.coalesce("block_area", F.lit(0.0)).alias("block_area"),
        F.coalesce("output_area", F.lit(0.0)).alias("output_area"),
    )


def size_classes(blocks: DataFrame, keep_area: float = 100.0, symbol_area: float = 50.0):
    """``lead, area, size_class``: 'large' (>= keep), 'symbol' (between) or 'small' (<= symbol)."""
    cls = (
        F.when(F.col("area") >= keep_area, F.lit("large"))
        .when(F.col("area") > symbol_area, F.lit("symbol"))
        .otherwise(F.lit("small"))
    )
    return blocks.select("lead", "area", cls.alias("size_class"))


def missing_features(source: DataFrame, result: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``source`` without a row in ``result`` on the keys ``on``: what a step lost."""
    return source.join(result.select(*on).distinct(), on, "left_anti")


def drop_collapsed(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Drops rows whose geometry is NULL or empty, as a shrinking buffer can leave."""
    return df.filter(~G.is_collapsed(F.col(geom)))


def dropped_blocks(blocks: DataFrame, simplified: DataFrame) -> DataFrame:
    """``lead, area, n_members`` of blocks without a row in the simplified table."""
    return missing_features(blocks, simplified, ["lead"]).select("lead", "area", "n_members")


def block_labels(blocks: DataFrame, buildings: DataFrame, addresses: DataFrame) -> DataFrame:
    """``lead, names, house_numbers, n_addresses`` per block: what its footprints and the addresses
    inside them are called.

    ``blocks`` has ``lead, members``; ``buildings`` has ``osm_type, osm_id, name, house_number, geom``;
    ``addresses`` has ``osm_id, house_number, x, y``. An address on an edge is inside; one in a
    courtyard is not. Both lists hold each value once, sorted by code point, and are empty, not NULL,
    without values.
    """
    member = blocks.select("lead", F.explode("members").alias("label"))
    prints = buildings.select(
        feature_label(F.col("osm_type"), F.col("osm_id")).alias("label"), "name", "house_number", "geom"
    )
    placed = member.join(prints, "label")
    shapes = placed.select("lead", F.col("geom").alias("shape"), G.bbox(F.col("geom")).alias("l_box"))
    points = addresses.select(
        F.col("osm_id").alias("address"),
        F.col("house_number").alias("number"),
        G.point("x", "y", 32633).alias("spot"),
    ).withColumn("r_box", G.bbox(F.col("spot")))
    inside = (
        box_pairs(shapes, points, 200.0)
        .filter(F.call_function("mf_intersects", F.col("shape"), F.col("spot")))
        .select("lead", "address", "number")
        .distinct()
    )
    text = F.lit(None).cast("string")
    facts = placed.select("lead", "name", "house_number", F.lit(0).alias("address")).unionByName(
        inside.select("lead", text.alias("name"), F.col("number").alias("house_number"), F.lit(1).alias("address"))
    )
    return facts.groupBy("lead").agg(
        F.array_sort(F.collect_set("name")).alias("names"),
        F.array_sort(F.collect_set("house_number")).alias("house_numbers"),
        F.sum("address").alias("n_addresses"),
    )


def swallowed(blocks: DataFrame, covers: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``lead, layer, area``: blocks that a generalized layer covers although its source did not.

    ``covers`` maps a layer's name to its source features and its generalized polygons. A block is
    where its centroid is; ``blocks`` has ``lead, area, geom``.
    """
    c = G.centroid(F.col("geom"))
    spots = blocks.select("lead", "area", c.x.alias("x"), c.y.alias("y")).checkpoint(eager=True)
    out = None
    for layer, (source, generalized) in covers.items():
        now = points_in_areas(spots, generalized.select("geom")).select("lead", "area").distinct()
        before = points_in_areas(spots.select("lead", "x", "y"), source.select("geom")).select("lead")
        rows = now.join(before, "lead", "left_anti").select("lead", F.lit(layer).alias("layer"), "area")
        out = rows if out is None else out.unionByName(rows)
    return out


def rotate_about_centroid(df: DataFrame, degrees: float = 30.0) -> DataFrame:
    """Turns every ``geom`` counter-clockwise about its own area-weighted centroid."""
    c = G.centroid(F.col("geom"))
    staged = df.withColumn("_c", c)
    return staged.withColumn(
        "geom", G.rotate(F.col("geom"), math.radians(degrees), F.col("_c.x"), F.col("_c.y"))
    ).drop("_c")
