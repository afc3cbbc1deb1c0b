"""Geometry assembly from OSM elements: node positions, way lines, way areas, relation areas.

A way's line is an equi-join of its exploded node references with the node positions followed by a
``groupBy`` on the way, with ``array_sort`` restoring the reference order (a shuffle keeps no row
order). Relations are stitched from their member ways in one group per relation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapforge.functions import geometry as G
from mapforge.functions.projection import utm_xy
from mapforge.session import ensure_functions

DEFAULT_SRID = 32633
DEFAULT_ZONE = 33


def project_nodes(nodes: DataFrame, zone: int = DEFAULT_ZONE, carry: Sequence = ()) -> DataFrame:
    """``node_id, x, y`` (and the ``carry`` columns) of current nodes in UTM metres; nodes without
    coordinates are skipped."""
    x, y = utm_xy(F.col("lon"), F.col("lat"), zone=zone)
    return nodes.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        "node_id", x.alias("x"), y.alias("y"), *carry
    )


def way_vertices(ways: DataFrame, positions: DataFrame, carry: list[str] = ()) -> DataFrame:
    """``way_id, is_closed, pts`` and the ``carry`` columns: each way's vertices in reference order.

    ``pts`` is ``array<struct<pos, id, x, y>>``. References to nodes without a position are skipped
    and a vertex at the same position as the one before is dropped. The last vertex carries the id of
    the way's last node even then, since ways are joined at their end nodes.

    The ``carry`` columns do not travel with the vertices: they are joined back once per way.
    """
    carry = list(carry)
    refs = ways.select(
        "way_id",
        (F.try_element_at("node_refs", F.lit(1)) == F.try_element_at("node_refs", F.lit(-1))).alias("is_closed"),
        F.posexplode("node_refs").alias("pos", "node_id"),
    )
    joined = refs.join(positions, "node_id", "inner")
    grouped = joined.groupBy("way_id").agg(
        F.any_value("is_closed").alias("is_closed"),
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("pos").alias("pos"),
                    F.col("node_id").alias("id"),
                    F.col("x").alias("x"),
                    F.col("y").alias("y"),
                )
            )
        ).alias("raw"),
    )
    if carry:
        grouped = grouped.join(ways.select("way_id", *carry), "way_id")
    kept = F.filter(
        "raw",
        lambda p, i: (i == 0)
        | (p.x != F.col("raw")[F.greatest(i - 1, F.lit(0))].x)
        | (p.y != F.col("raw")[F.greatest(i - 1, F.lit(0))].y),
    )
    ends = F.transform(
        "pts",
        lambda p, i: F.struct(
            p.pos.alias("pos"),
            F.when(i == F.size("pts") - 1, F.element_at("raw", -1).id).otherwise(p.id).alias("id"),
            p.x.alias("x"),
            p.y.alias("y"),
        ),
    )
    # as rows of their own both lists are built once; otherwise Spark would build them again for every vertex
    once = grouped.select("way_id", "is_closed", "raw", F.explode(F.array(kept)).alias("pts"), *carry)
    return once.select("way_id", "is_closed", F.explode(F.array(ends)).alias("pts"), *carry)


def _xy_only(pts):
    return F.transform(pts, lambda p: G.xy(p.x, p.y))


def way_lines(
    ways: DataFrame, positions: DataFrame, srid: int = DEFAULT_SRID, carry: list[str] = ()
) -> DataFrame:
    """``way_id, is_closed, n_points, length, geom, pts`` (and ``carry``) for ways with two or more
    distinct vertices."""
    v = way_vertices(ways, positions, carry).filter(F.size("pts") >= 2)
    geom = G.linestring(_xy_only(F.col("pts")), srid)
    return v.select(
        "way_id",
        F.coalesce(F.col("is_closed"), F.lit(False)).alias("is_closed"),
        F.size("pts").cast("int").alias("n_points"),
        G.length(geom).alias("length"),
        geom.alias("geom"),
        "pts",
        *carry,
    )


def way_areas(lines: DataFrame, srid: int = DEFAULT_SRID, carry: list[str] = ()) -> DataFrame:
    """``way_id, area, n_points, geom`` for closed ways whose ring is a simple polygon outline.

    The ring must close on the same node, have four or more points with three distinct, and
    neither cross nor touch itself except where it closes.
    """
    ensure_functions(lines.sparkSession)
    ring = _xy_only(F.col("pts"))
    closes = (F.try_element_at(ring, F.lit(1)).x == F.try_element_at(ring, F.lit(-1)).x) & (
        F.try_element_at(ring, F.lit(1)).y == F.try_element_at(ring, F.lit(-1)).y
    )
    candidates = lines.filter(
        F.col("is_closed")
        & (F.col("n_points") >= 4)
        & closes
        & (F.size(F.array_distinct(ring)) >= 3)
    ).select("way_id", G.multipolygon_of_ring(ring, srid).alias("geom"), *carry)
    return candidates.filter(F.call_function("mf_is_valid", F.col("geom"))).select(
        "way_id",
        G.area(F.col("geom")).alias("area"),
        G.n_points(F.col("geom")).cast("int").alias("n_points"),
        "geom",
        *carry,
    )


def relation_areas(
    relations: DataFrame, lines: DataFrame, srid: int = DEFAULT_SRID, carry: list[str] = ()
) -> DataFrame:
    """``relation_id, n_parts, n_holes, area, geom`` for multipolygon relations that close.

    Every way member counts whatever its role; node and relation members and missing ways are
    ignored. Rings are stitched at shared node ids in either direction and nested by containment.
    """
    ensure_functions(relations.sparkSession)
    carry = list(carry)
    members = (
        relations.select("relation_id", *carry, F.posexplode("members").alias("pos", "m"))
        .filter(F.col("m.type") == "way")
        .select("relation_id", "pos", F.col("m.ref").alias("way_id"), *carry)
    )
    with_pts = members.join(lines.select("way_id", "pts"), "way_id", "inner")
    grouped = with_pts.groupBy("relation_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("pos").alias("pos"),
                    F.transform("pts", lambda p: F.struct(p.id, p.x, p.y)).alias("pts"),
                )
            )
        ).alias("members"),
        *[F.any_value(c).alias(c) for c in carry],
    )
    built = grouped.select(
        "relation_id",
        *carry,
        F.call_function(
            "mf_relation_area",
            F.transform("members", lambda m: F.struct(m.pos, m.pts)),
            F.lit(srid),
        ).alias("geom"),
    ).filter(F.col("geom").isNotNull())
    return built.select(
        "relation_id",
        F.size("geom.parts").cast("int").alias("n_parts"),
        G.n_holes(F.col("geom")).cast("int").alias("n_holes"),
        G.area(F.col("geom")).alias("area"),
        "geom",
        *carry,
    )


def make_lines(
    vertices: DataFrame, by: list[str], order: str, srid, x: str = "x", y: str = "y"
) -> DataFrame:
    """One LineString per ``by`` group from its vertex rows in ``order``; NULL points are skipped.

    A shuffle keeps no row order, so the vertices are collected with their position and sorted.
    """
    pts = vertices.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    grouped = pts.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), G.xy(x, y).alias("p")))).alias("v")
    )
    line = G.linestring(F.transform("v", lambda v: v.p), srid)
    return grouped.select(*by, line.alias("geom"))
