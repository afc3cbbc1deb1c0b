"""OpenStreetMap element tables: reading them and resolving element versions.

The tables hold every version row an extract delivered: copies, older versions and deleting
versions, in no particular order. An element's current state is its highest version; copies of a
version count once, and an element whose highest version is not visible is deleted. Resolution is
one ``groupBy`` per table with ``max_by``, which Spark combines map-side before the shuffle.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TAGS = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
)
_COMMON = [
    T.StructField("version", T.IntegerType(), False),
    T.StructField("changeset", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("visible", T.BooleanType(), False),
]
NODE_SCHEMA = T.StructType(
    [T.StructField("node_id", T.LongType(), False)]
    + _COMMON
    + [
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("tags", TAGS),
    ]
)
WAY_SCHEMA = T.StructType(
    [T.StructField("way_id", T.LongType(), False)]
    + _COMMON
    + [T.StructField("node_refs", T.ArrayType(T.LongType())), T.StructField("tags", TAGS)]
)
MEMBER = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("ref", T.LongType()),
        T.StructField("role", T.StringType()),
    ]
)
RELATION_SCHEMA = T.StructType(
    [T.StructField("relation_id", T.LongType(), False)]
    + _COMMON
    + [T.StructField("members", T.ArrayType(MEMBER)), T.StructField("tags", TAGS)]
)

ID_COLUMN = {"node": "node_id", "way": "way_id", "relation": "relation_id"}
SCHEMAS = {"node": NODE_SCHEMA, "way": WAY_SCHEMA, "relation": RELATION_SCHEMA}
TABLE_NAMES = {"node": "osm_node", "way": "osm_way", "relation": "osm_relation"}


POSITION_COLUMNS = ["node_id", "version", "visible", "lon", "lat"]


class OsmTables:
    """The three element tables; any of them may be a batch or a stream DataFrame."""

    def __init__(self, nodes: DataFrame, ways: DataFrame, relations: DataFrame):
        self.nodes = nodes
        self.ways = ways
        self.relations = relations

    def of(self, osm_type: str) -> DataFrame:
        return {"node": self.nodes, "way": self.ways, "relation": self.relations}[osm_type]

    def map(self, fn) -> "OsmTables":
        """Applies ``fn(df, osm_type)`` to every table."""
        return OsmTables(fn(self.nodes, "node"), fn(self.ways, "way"), fn(self.relations, "relation"))


def read_osm(spark: SparkSession, data_dir: str) -> OsmTables:
    """Reads ``osm_node``, ``osm_way`` and ``osm_relation`` Parquet tables with their schemas."""

    def read(osm_type):
        path = os.path.join(data_dir, TABLE_NAMES[osm_type] + ".parquet")
        return spark.read.schema(SCHEMAS[osm_type]).parquet(path)

    return OsmTables(read("node"), read("way"), read("relation"))


def latest_versions(df: DataFrame, osm_type: str) -> DataFrame:
    """One row per element: the content of its highest version, deleted or not.

    Only the version decides; arrival order and timestamps do not. Rows sharing id and version are
    copies, so whichever ``max_by`` keeps is the same content. One ``max_by`` over a struct of the
    columns keeps a single sort-based aggregation that later branches reuse; callers that need few
    columns select them first, so the scan reads only those.
    """
    id_col = ID_COLUMN[osm_type]
    cols = [c for c in df.columns if c != id_col]
    return (
        df.groupBy(id_col)
        .agg(F.max_by(F.struct(*cols), F.col("version")).alias("r"))
        .select(id_col, "r.*")
    )


def current(df: DataFrame, osm_type: str) -> DataFrame:
    """Elements whose highest version is visible, with that version's content."""
    return latest_versions(df, osm_type).filter(F.col("visible")).drop("visible")


def current_tables(osm: OsmTables) -> OsmTables:
    """All three tables resolved to current elements."""
    return osm.map(current)


def utc_moment(moment) -> Column:
    """A timestamp literal; text without a zone is read as UTC whatever the session time zone."""
    if isinstance(moment, str):
        text = moment.strip()
        has_zone = text.endswith("Z") or re.search(r"[+-]\d{2}:?\d{2}$", text[10:]) is not None
        return F.lit(text if has_zone else text + "+00:00").cast("timestamp")
    return F.lit(moment).cast("timestamp")


def as_of(osm: OsmTables, moment) -> OsmTables:
    """The tables restricted to rows written at or before ``moment`` (UTC unless it says)."""
    t = utc_moment(moment)
    return osm.map(lambda df, _: df.filter(F.col("ts") <= t))


def reference_columns(osm: OsmTables) -> OsmTables:
    """The version rows with only what a reference check reads: no tags, no positions."""
    lists = {"node": [], "way": ["node_refs"], "relation": ["members"]}
    return osm.map(lambda df, t: df.select(ID_COLUMN[t], "version", "visible", *lists[t]))


def element_summary(osm_current: OsmTables) -> DataFrame:
    """``osm_type, osm_id, version, changeset, ts, n_tags, n_refs, lon, lat`` of current elements."""

    def n_tags():
        return F.coalesce(F.size("tags"), F.lit(0)).cast("int")

    nodes = osm_current.nodes.select(
        F.lit("node").alias("osm_type"),
        F.col("node_id").alias("osm_id"),
        "version",
        "changeset",
        "ts",
        n_tags().alias("n_tags"),
        F.lit(0).alias("n_refs"),
        "lon",
        "lat",
    )
    ways = osm_current.ways.select(
        F.lit("way").alias("osm_type"),
        F.col("way_id").alias("osm_id"),
        "version",
        "changeset",
        "ts",
        n_tags().alias("n_tags"),
        F.coalesce(F.size("node_refs"), F.lit(0)).cast("int").alias("n_refs"),
        F.lit(None).cast("double").alias("lon"),
        F.lit(None).cast("double").alias("lat"),
    )
    relations = osm_current.relations.select(
        F.lit("relation").alias("osm_type"),
        F.col("relation_id").alias("osm_id"),
        "version",
        "changeset",
        "ts",
        n_tags().alias("n_tags"),
        F.coalesce(F.size("members"), F.lit(0)).cast("int").alias("n_refs"),
        F.lit(None).cast("double").alias("lon"),
        F.lit(None).cast("double").alias("lat"),
    )
    return nodes.unionByName(ways).unionByName(relations)


def snapshot_at(osm: OsmTables, moment) -> DataFrame:
    """``osm_type, osm_id, version, changeset, ts`` of every element visible as of ``moment``."""
    out = None
    for osm_type, id_col in ID_COLUMN.items():
        rows = as_of(osm, moment).of(osm_type).select(id_col, "version", "changeset", "ts", "visible")
        found = current(rows, osm_type).select(
            F.lit(osm_type).alias("osm_type"), F.col(id_col).alias("osm_id"), "version", "changeset", "ts"
        )
        out = found if out is None else out.unionByName(found)
    return out


def broken_references(osm_current: OsmTables) -> DataFrame:
    """Every reference from a current way or relation to an element that is not current.

    ``osm_type, osm_id, position, ref_type, ref``; position is 1-based. Anti joins on the
    referenced id, one per element type.
    """
    node_ids = osm_current.nodes.select(F.col("node_id").alias("ref"))
    way_ids = osm_current.ways.select(F.col("way_id").alias("ref"))
    rel_ids = osm_current.relations.select(F.col("relation_id").alias("ref"))
    way_refs = osm_current.ways.select(
        F.lit("way").alias("osm_type"),
        F.col("way_id").alias("osm_id"),
        F.posexplode("node_refs").alias("pos", "ref"),
    ).select(
        "osm_type",
        "osm_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.lit("node").alias("ref_type"),
        "ref",
    )
    members = osm_current.relations.select(
        F.lit("relation").alias("osm_type"),
        F.col("relation_id").alias("osm_id"),
        F.posexplode("members").alias("pos", "m"),
    ).select(
        "osm_type",
        "osm_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("m.type").alias("ref_type"),
        F.col("m.ref").alias("ref"),
    )
    missing_nodes = way_refs.join(node_ids, "ref", "left_anti")
    member_nodes = members.filter(F.col("ref_type") == "node").join(node_ids, "ref", "left_anti")
    member_ways = members.filter(F.col("ref_type") == "way").join(way_ids, "ref", "left_anti")
    member_rels = members.filter(F.col("ref_type") == "relation").join(rel_ids, "ref", "left_anti")
    other = members.filter(
        F.col("ref_type").isNull() | ~F.col("ref_type").isin("node", "way", "relation")
    )
    cols = ["osm_type", "osm_id", "position", "ref_type", "ref"]
    return (
        missing_nodes.select(*cols)
        .unionByName(member_nodes.select(*cols))
        .unionByName(member_ways.select(*cols))
        .unionByName(member_rels.select(*cols))
        .unionByName(other.select(*cols))
    )


# Results stated in SQL (DuckDB) over the element tables as views under their names, for the tests.
CURRENT_ELEMENTS_SQL = """
WITH rows AS (
  SELECT 'node' AS osm_type, node_id AS osm_id, version, changeset, ts, visible,
         coalesce(len(tags), 0) AS n_tags, 0 AS n_refs, lon, lat FROM osm_node
  UNION ALL
  SELECT 'way', way_id, version, changeset, ts, visible,
         coalesce(len(tags), 0), coalesce(len(node_refs), 0), NULL, NULL FROM osm_way
  UNION ALL
  SELECT 'relation', relation_id, version, changeset, ts, visible,
         coalesce(len(tags), 0), coalesce(len(members), 0), NULL, NULL FROM osm_relation
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY osm_type, osm_id ORDER BY version DESC) AS rn FROM rows
)
SELECT osm_type, osm_id, version, changeset, ts, CAST(n_tags AS INT) AS n_tags,
       CAST(n_refs AS INT) AS n_refs, lon, lat
FROM ranked WHERE rn = 1 AND visible
"""

SNAPSHOT_AT_SQL = """
WITH rows AS (
  SELECT 'node' AS osm_type, node_id AS osm_id, version, changeset, ts, visible FROM osm_node
  UNION ALL SELECT 'way', way_id, version, changeset, ts, visible FROM osm_way
  UNION ALL SELECT 'relation', relation_id, version, changeset, ts, visible FROM osm_relation
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY osm_type, osm_id ORDER BY version DESC) AS rn
  FROM rows WHERE ts <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
)
SELECT osm_type, osm_id, version, changeset, ts FROM ranked WHERE rn = 1 AND visible
"""

BROKEN_REFERENCES_SQL = """
WITH cur_node AS (
  SELECT node_id FROM (SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY version DESC) rn
                       FROM osm_node) WHERE rn = 1 AND visible
), cur_way AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY way_id ORDER BY version DESC) rn
                 FROM osm_way) WHERE rn = 1 AND visible
), cur_rel AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY relation_id ORDER BY version DESC) rn
                 FROM osm_relation) WHERE rn = 1 AND visible
), way_refs AS (
  SELECT 'way' AS osm_type, way_id AS osm_id, CAST(i AS INT) AS position, 'node' AS ref_type,
         node_refs[i] AS ref
  FROM cur_way, range(1, len(node_refs) + 1) AS t(i)
), rel_refs AS (
  SELECT 'relation' AS osm_type, relation_id AS osm_id, CAST(i AS INT) AS position,
         members[i].type AS ref_type, members[i].ref AS ref
  FROM cur_rel, range(1, len(members) + 1) AS t(i)
)
SELECT * FROM way_refs WHERE ref NOT IN (SELECT node_id FROM cur_node) OR ref IS NULL
UNION ALL
SELECT * FROM rel_refs
WHERE NOT (ref_type = 'node' AND ref IN (SELECT node_id FROM cur_node))
  AND NOT (ref_type = 'way' AND ref IN (SELECT way_id FROM cur_way))
  AND NOT (ref_type = 'relation' AND ref IN (SELECT relation_id FROM cur_rel))
"""


def read_osm_xml(spark: SparkSession, path: str) -> OsmTables:
    """Reads an OSM XML file (``<node>``, ``<way>``, ``<relation>`` elements with ``<tag k v>``,
    ``<nd ref>`` and ``<member type ref role>`` children) into the three element tables, with the
    same schemas as the Parquet tables. Uses Spark's XML source, one pass per element kind.
    """

    def read(row_tag: str, schema: T.StructType) -> DataFrame:
        return spark.read.format("xml").option("rowTag", row_tag).schema(schema).load(path)

    tag = T.StructType([T.StructField("_k", T.StringType()), T.StructField("_v", T.StringType())])
    common = [
        T.StructField("_id", T.LongType()),
        T.StructField("_version", T.IntegerType()),
        T.StructField("_changeset", T.LongType()),
        T.StructField("_timestamp", T.TimestampType()),
        T.StructField("_visible", T.StringType()),
        T.StructField("tag", T.ArrayType(tag)),
    ]
    node_xml = T.StructType(common + [T.StructField("_lon", T.DoubleType()), T.StructField("_lat", T.DoubleType())])
    way_xml = T.StructType(common + [T.StructField("nd", T.ArrayType(T.StructType([T.StructField("_ref", T.LongType())])))])
    member = T.StructType(
        [
            T.StructField("_type", T.StringType()),
            T.StructField("_ref", T.LongType()),
            T.StructField("_role", T.StringType()),
        ]
    )
    rel_xml = T.StructType(common + [T.StructField("member", T.ArrayType(member))])

    def base(df: DataFrame, id_col: str):
        visible = F.coalesce(F.lower(F.col("_visible")) != "false", F.lit(True))
        tags = F.coalesce(
            F.transform("tag", lambda t: F.struct(t._k.alias("key"), t._v.alias("value"))),
            F.array().cast(TAGS),
        )
        return [
            F.col("_id").alias(id_col),
            F.coalesce(F.col("_version"), F.lit(1)).alias("version"),
            F.coalesce(F.col("_changeset"), F.lit(0)).cast("long").alias("changeset"),
            F.col("_timestamp").alias("ts"),
            visible.alias("visible"),
        ], tags

    nodes = read("node", node_xml)
    cols, tags = base(nodes, "node_id")
    nodes = nodes.select(*cols, F.col("_lon").alias("lon"), F.col("_lat").alias("lat"), tags.alias("tags"))
    ways = read("way", way_xml)
    cols, tags = base(ways, "way_id")
    refs = F.coalesce(F.transform("nd", lambda n: n._ref), F.array().cast("array<bigint>"))
    ways = ways.select(*cols, refs.alias("node_refs"), tags.alias("tags"))
    rels = read("relation", rel_xml)
    cols, tags = base(rels, "relation_id")
    members = F.coalesce(
        F.transform(
            "member", lambda m: F.struct(m._type.alias("type"), m._ref.alias("ref"), m._role.alias("role"))
        ),
        F.array().cast(MEMBER_ARRAY),
    )
    rels = rels.select(*cols, members.alias("members"), tags.alias("tags"))
    return OsmTables(nodes, ways, rels)


MEMBER_ARRAY = "array<struct<type:string,ref:bigint,role:string>>"
