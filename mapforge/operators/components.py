"""Connected components of a large edge list, by alternating large-star and small-star rounds.

Kiveris, Lattanzi, Mirrokni, Rastogi, Vassilvitskii: "Connected Components in MapReduce and
Beyond", SoCC 2014. Each round aggregates and joins on node ids; the number of rounds grows with
the logarithm of the component size, not with its diameter, so a long row of touching houses takes
a few rounds. Only id pairs move; lineage is cut by a reliable checkpoint after every round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapforge.session import checkpoint_dir, ensure_functions


def components_by_region(links: DataFrame, *region: Column) -> DataFrame:
    """Like :func:`connected_components`, for links ``(src, dst)`` that lie in regions of a map.

    A union-find per region, whose size the map's density bounds, leaves one star per group; only these go
    through the distributed rounds, which then link groups across regions.
    """
    ensure_functions(links.sparkSession)
    pairs = F.collect_list(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")))
    local = links.groupBy(*region).agg(F.call_function("mf_local_components", pairs).alias("c"))
    return connected_components(local.select(F.explode("c").alias("c")).select(F.col("c.node").alias("src"), F.col("c.root").alias("dst")))


def _undirected(edges: DataFrame) -> DataFrame:
    """Edges as ``(a, b)`` with ``a > b``, no self loops, no repeats."""
    return (
        edges.select(
            F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")
        )
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    # least neighbour per node by aggregation (combined map-side), joined back: a root with a
    # huge star is a skewed join key that adaptive execution splits, unlike a window partition
    least = both.groupBy("u").agg(F.min("v").alias("mv"))
    return (
        both.filter(F.col("v") > F.col("u"))
        .join(least, "u", "inner")
        .select(F.col("v").alias("a"), F.least(F.col("u"), F.col("mv")).alias("b"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    least = e.groupBy("a").agg(F.min("b").alias("m"))
    with_m = e.join(least, "a", "inner")
    leaves = with_m.filter(F.col("b") != F.col("m")).select(
        F.col("b").alias("a"), F.col("m").alias("b")
    )
    centre = least.select(F.col("a"), F.col("m").alias("b"))
    return leaves.unionByName(centre).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node has at most one edge, and only to a node without edges of its own."""
    ends = e.select(F.col("a").alias("n"), F.lit(1).alias("out")).unionByName(
        e.select(F.col("b").alias("n"), F.lit(0).alias("out"))
    )
    per_node = ends.groupBy("n").agg(
        F.sum("out").alias("n_out"), F.sum(1 - F.col("out")).alias("n_in")
    )
    bad = per_node.filter((F.col("n_out") > 1) | ((F.col("n_out") >= 1) & (F.col("n_in") >= 1)))
    return bad.isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of an edge list ``(src, dst)`` of long ids.

    ``component`` is the least node id of the component. Nodes absent from the edge list are not in
    the result; callers add them as components of their own.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    e = _undirected(edges).checkpoint(eager=True)
    while not _is_star_forest(e):
        e = _small_star(_large_star(e)).checkpoint(eager=True)
    roots = e.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return e.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
