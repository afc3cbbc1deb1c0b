"""The eight map layers imported from OpenStreetMap elements.

Each layer is a tag filter, a set of attribute tags and an assembly: closed ways and multipolygon
relations for areas, ways for lines, nodes for points. Tests are independent, so one element can
land in several layers, and a closed way and the relation using it can both be features. Tag filters
run before the node join, so a single-layer extraction only assembles the ways it needs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapforge.functions import geometry as G
from mapforge.functions import tags as TG
from mapforge.operators.assemble import (
    DEFAULT_SRID,
    project_nodes,
    relation_areas,
    way_areas,
    way_lines,
)
from mapforge.operators.ids import assign_ids
from mapforge.sources import osm as O
from mapforge.sources.osm import OsmTables


@dataclass(frozen=True)
class LayerSpec:
    """One imported layer: its name, geometry kind, tag rule and attribute columns."""
    target: str
    kind: str  # "area", "line" or "point"
    predicate: Callable[[Column], Column]
    attrs: tuple[tuple[str, str], ...]  # (column, tag key)


# layer name, geometry kind, tag rule and attribute columns with their tag keys
LAYERS: dict[str, LayerSpec] = {
    s.target: s
    for s in [
        LayerSpec(
            "forest",
            "area",
            lambda t: TG.equals(t, "landuse", "forest") | TG.equals(t, "natural", "wood"),
            (("name", "name"),),
        ),
        LayerSpec(
            "water",
            "area",
            lambda t: TG.equals(t, "natural", "water") | TG.equals(t, "waterway", "riverbank"),
            (("name", "name"),),
        ),
        LayerSpec(
            "waterway",
            "line",
            lambda t: TG.equals(t, "waterway", "stream", "river", "canal", "drain", "ditch"),
            (
                ("name", "name"),
                ("type", "waterway"),
                ("tunnel", "tunnel"),
                ("layer", "layer"),
                ("intermittent", "intermittent"),
            ),
        ),
        LayerSpec(
            "building",
            "area",
            lambda t: TG.has(t, "building"),
            (("name", "name"), ("house_number", "addr:housenumber")),
        ),
        LayerSpec(
            "address",
            "point",
            lambda t: TG.has(t, "addr:housenumber") | TG.has(t, "addr:street"),
            (
                ("street", "addr:street"),
                ("house_number", "addr:housenumber"),
                ("postcode", "addr:postcode"),
                ("city", "addr:city"),
            ),
        ),
        LayerSpec(
            "traffic",
            "line",
            lambda t: TG.has(t, "highway") | TG.has(t, "railway"),
            tuple(
                (k, k)
                for k in (
                    "name",
                    "highway",
                    "railway",
                    "service",
                    "usage",
                    "tracktype",
                    "oneway",
                    "bridge",
                    "tunnel",
                    "layer",
                    "ref",
                )
            ),
        ),
        LayerSpec("power_lines", "line", lambda t: TG.has(t, "power"), (("power", "power"),)),
        LayerSpec("power_towers", "point", lambda t: TG.has(t, "power"), (("power", "power"),)),
    ]
}
LAYER_ORDER = list(LAYERS)


def _attr_cols(spec: LayerSpec) -> list[Column]:
    return [TG.value(F.col("tags"), key).alias(col) for col, key in spec.attrs]


def _attr_names(spec: LayerSpec) -> list[str]:
    return [col for col, _ in spec.attrs]


def is_multipolygon(tags: Column) -> Column:
    """True for relations tagged type=multipolygon, as written."""
    return TG.equals(tags, "type", "multipolygon")


class Assembler:
    """Shared inputs of the layer extractions over one set of current element tables.

    With ``node_versions`` (the raw node version rows), node positions are resolved from a narrow
    projection of them, so assembling lines and areas never reads node tags.
    """

    def __init__(
        self, current: OsmTables, srid: int = DEFAULT_SRID, node_versions: DataFrame | None = None
    ):
        self.current = current
        self.srid = srid
        if node_versions is not None:
            nodes = O.current(node_versions.select(*O.POSITION_COLUMNS), "node")
        else:
            nodes = current.nodes
        self.positions = project_nodes(nodes)

    def lines(self, ways: DataFrame, carry: list[str] = ()) -> DataFrame:
        return way_lines(ways, self.positions, self.srid, carry)

    def member_lines(self, relations: DataFrame) -> DataFrame:
        """Lines of the current ways that are members of the given relations."""
        ids = (
            relations.select(F.explode("members").alias("m"))
            .filter(F.col("m.type") == "way")
            .select(F.col("m.ref").alias("way_id"))
            .distinct()
        )
        return self.lines(self.current.ways.join(ids, "way_id", "left_semi"))


def _only(df: DataFrame, id_col: str, only: dict | None, osm_type: str) -> DataFrame:
    """Restricts rows to the element ids listed for ``osm_type`` in ``only``, when given."""
    if only is None or only.get(osm_type) is None:
        return df
    return df.join(only[osm_type].select(F.col(id_col)), id_col, "left_semi")


def extract_layer(
    asm: Assembler,
    spec: LayerSpec,
    shared_lines: DataFrame | None = None,
    only: dict | None = None,
) -> DataFrame:
    """Rows of one layer without ids: ``osm_type, osm_id``, attributes and the geometry columns.

    Areas add ``area, geom``; lines ``is_closed, length, geom``; points ``x, y, geom``. With
    ``shared_lines`` (lines assembled once for several layers, carrying ``tags``), ways are taken
    from there instead of being assembled again. With ``only`` (``{"node": ids, "way": ids,
    "relation": ids}``), only features of those elements are built, as an incremental refresh
    needs.
    """
    names = _attr_names(spec)
    cur = asm.current
    if spec.kind == "point":
        nodes = _only(cur.nodes, "node_id", only, "node").filter(spec.predicate(F.col("tags")))
        pts = project_nodes(nodes, carry=_attr_cols(spec))
        return pts.select(
            F.lit("node").alias("osm_type"),
            F.col("node_id").alias("osm_id"),
            *names,
            "x",
            "y",
            G.point(F.col("x"), F.col("y"), asm.srid).alias("geom"),
        )
    if shared_lines is None:
        shared_lines = shared_way_lines(asm, [spec], only)
    layer_lines = _only(shared_lines, "way_id", only, "way").filter(
        spec.predicate(F.col("tags"))
    ).select(*[c for c in shared_lines.columns if c != "tags"], *_attr_cols(spec))
    if spec.kind == "line":
        lines = layer_lines
        return lines.select(
            F.lit("way").alias("osm_type"),
            F.col("way_id").alias("osm_id"),
            *names,
            "is_closed",
            "length",
            "geom",
        )
    way_rows = way_areas(layer_lines, asm.srid, carry=names).select(
        F.lit("way").alias("osm_type"), F.col("way_id").alias("osm_id"), *names, "area", "geom"
    )
    rels = _only(cur.relations, "relation_id", only, "relation").filter(
        is_multipolygon(F.col("tags")) & spec.predicate(F.col("tags"))
    ).select("relation_id", "members", *_attr_cols(spec))
    members = shared_lines
    rel_rows = relation_areas(rels, members, asm.srid, carry=names).select(
        F.lit("relation").alias("osm_type"),
        F.col("relation_id").alias("osm_id"),
        *names,
        "area",
        "geom",
    )
    return way_rows.unionByName(rel_rows)


def numbered_layer(asm: Assembler, target: str) -> DataFrame:
    """One layer with ``fid`` numbering its rows 1..n by element."""
    rows = extract_layer(asm, LAYERS[target])
    return assign_ids(rows, ["osm_type", "osm_id"])


def import_layers(asm: Assembler, targets: list[str] | None = None) -> DataFrame:
    """All layers as ``target, osm_type, osm_id, fid, attrs, geom``.

    ``attrs`` maps each attribute column of the layer to its tag value, omitting NULL ones. ``fid``
    numbers each target's rows 1..n.
    """
    union = layer_rows(asm, targets)
    numbered = assign_ids(union, ["osm_type", "osm_id"], group_by=["target"])
    return numbered.select("target", "osm_type", "osm_id", "fid", "attrs", "geom")


def layer_table(asm: Assembler, target: str, lines: DataFrame | None) -> DataFrame:
    """``osm_type, osm_id``, the attribute columns and ``geom`` of one layer; ``lines`` as in :func:`extract_layer`."""
    spec = LAYERS[target]
    rows = extract_layer(asm, spec, None if spec.kind == "point" else lines)
    return rows.select("osm_type", "osm_id", *_attr_names(spec), "geom")


def typed_columns(rows: DataFrame, target: str) -> DataFrame:
    """``osm_type, osm_id``, the layer's own attribute columns and ``geom`` from rows with an attribute map."""
    attrs = [F.try_element_at("attrs", F.lit(n)).alias(n) for n in _attr_names(LAYERS[target])]
    return rows.select("osm_type", "osm_id", *attrs, "geom")


def attribute_map(*columns: str) -> Column:
    """A map from column name to value that leaves out NULL values."""
    pairs = F.map_from_arrays(F.array(*[F.lit(c) for c in columns]), F.array(*[F.col(c) for c in columns]))
    return F.map_filter(pairs, lambda k, v: v.isNotNull())


def imported_rows(table: DataFrame, target: str) -> DataFrame:
    """The reverse of :func:`typed_columns`: ``target, osm_type, osm_id, fid, attrs, geom``."""
    attrs = attribute_map(*_attr_names(LAYERS[target]))
    return table.select(F.lit(target).alias("target"), "osm_type", "osm_id", "fid", attrs.alias("attrs"), "geom")


def shared_way_lines(asm: Assembler, specs: list[LayerSpec], only: dict | None = None) -> DataFrame:
    """Lines (carrying ``tags``) of every way the given layers need: ways matching a layer's tag
    rule and member ways of matching area relations, assembled with one node join and written once
    to reliable storage, since every layer and the relations read them."""
    cur = asm.current
    wanted = F.lit(False)
    rel_wanted = F.lit(False)
    for spec in specs:
        wanted = wanted | spec.predicate(F.col("tags"))
        if spec.kind == "area":
            rel_wanted = rel_wanted | spec.predicate(F.col("tags"))
    rels = _only(cur.relations, "relation_id", only, "relation").filter(
        is_multipolygon(F.col("tags")) & rel_wanted
    )
    member_ids = (
        rels.select(F.explode("members").alias("m"))
        .filter(F.col("m.type") == "way")
        .select(F.col("m.ref").alias("way_id"))
    )
    tagged = _only(cur.ways, "way_id", only, "way").filter(wanted).select("way_id")
    needed = tagged.unionByName(member_ids).distinct()
    ways = cur.ways.join(needed, "way_id", "left_semi").select("way_id", "node_refs", "tags")
    return asm.lines(ways, carry=["tags"]).checkpoint(eager=True)


def layer_rows(asm: Assembler, targets: list[str] | None = None, only: dict | None = None) -> DataFrame:
    """``target, osm_type, osm_id, attrs, geom`` of all layers, without ids."""
    targets = targets or LAYER_ORDER
    way_specs = [LAYERS[t] for t in targets if LAYERS[t].kind != "point"]
    shared = shared_way_lines(asm, way_specs, only) if way_specs else None
    parts = []
    for target in targets:
        spec = LAYERS[target]
        rows = extract_layer(asm, spec, shared if spec.kind != "point" else None, only)
        parts.append(
            rows.select(
                F.lit(target).alias("target"),
                "osm_type",
                "osm_id",
                attribute_map(*_attr_names(spec)).alias("attrs"),
                "geom",
            )
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union
