"""Displacement inputs stored as EWKT text: parsing and conformance.

``SRID=n;`` prefixes are optional, keywords case-blind and white space free. Conformance keeps rows
of the expected geometry type and SRID, stamps the SRID where it is missing, and quarantines every
other row with the first reason that applies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapforge.functions import geometry as G
from mapforge.session import ensure_functions

DISPLACEMENT_SRID = 32638
# table name -> expected geometry kind
EXPECTED_KIND = {"guidepost": "Point", "highway": "LineString", "power_line": "LineString"}
REASONS = ["null", "unparsable", "wrong_kind", "empty", "wrong_srid", "degenerate"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, name + ".parquet"))


def parse_ewkt(df: DataFrame, text: str = "geom") -> DataFrame:
    """Replaces the text column with ``parsed, kind, srid, n_points, geom`` (other columns kept)."""
    ensure_functions(df.sparkSession)
    others = [c for c in df.columns if c != text]
    # as a row of its own the result is parsed once; a plain column would be parsed again by every condition on it
    p = F.explode(F.array(F.call_function("mf_parse_ewkt", F.col(text))))
    return df.select(*others, F.col(text).alias("_text"), p.alias("_p")).select(
        *others,
        "_text",
        F.col("_p.parsed").alias("parsed"),
        F.col("_p.kind").alias("kind"),
        F.col("_p.srid").alias("srid"),
        F.col("_p.n_points").alias("n_points"),
        F.col("_p.geom").alias("geom"),
    )


def parse_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source, fid, parsed, kind, srid, n_points, geom`` for the three displacement tables."""
    out = None
    for name in EXPECTED_KIND:
        parsed = parse_ewkt(read_table(spark, data_dir, name).select("fid", "geom")).select(
            F.lit(name).alias("source"), "fid", "parsed", "kind", "srid", "n_points", "geom"
        )
        out = parsed if out is None else out.unionByName(parsed)
    return out


def with_verdict(parsed: DataFrame, expected_kind: str, srid: int = DISPLACEMENT_SRID):
    """Adds ``kept`` and ``reason`` (NULL when kept) and stamps the SRID of kept rows."""
    distinct_pts = F.size(F.array_distinct(G.vertices(F.col("geom"))))
    reason = (
        F.when(F.col("_text").isNull(), F.lit("null"))
        .when(~F.col("parsed"), F.lit("unparsable"))
        .when(F.col("kind") != expected_kind, F.lit("wrong_kind"))
        .when(F.col("n_points") == 0, F.lit("empty"))
        .when(F.col("srid").isNotNull() & (F.col("srid") != srid), F.lit("wrong_srid"))
        .when(F.lit(expected_kind == "LineString") & (distinct_pts < 2), F.lit("degenerate"))
    )
    return parsed.withColumn("reason", reason).select(
        *[c for c in parsed.columns if c not in ("geom", "srid")],
        F.col("reason").isNull().alias("kept"),
        "reason",
        F.when(F.col("reason").isNull(), G.set_srid(F.col("geom"), srid)).alias("geom"),
    )


def conform(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Every row of one displacement table with ``kept`` and ``reason``; kept rows carry ``geom``."""
    parsed = parse_ewkt(read_table(spark, data_dir, name))
    return with_verdict(parsed, EXPECTED_KIND[name])


def kept(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The kept rows of a displacement table with their original columns and parsed ``geom``."""
    rows = conform(spark, data_dir, name).filter(F.col("kept"))
    return rows.drop("kept", "reason", "_text", "parsed", "kind", "n_points")


def conform_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source, fid, kept, reason`` for every row of the three tables."""
    out = None
    for name in EXPECTED_KIND:
        rows = conform(spark, data_dir, name).select(
            F.lit(name).alias("source"), "fid", "kept", "reason"
        )
        out = rows if out is None else out.unionByName(rows)
    return out
