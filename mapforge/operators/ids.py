"""Dense feature ids 1..n without funnelling rows through one partition.

Rows are range-partitioned and sorted on a unique key, so the global key order is fixed whatever the
partition boundaries turn out to be. The sorted data is checkpointed to reliable storage, which pins
the partition contents and cuts the lineage. Each row then gets its partition id and its index
inside the partition; a tiny table of per-partition counts (one row per partition and group, a
bound set by the partition count) yields each partition's offset and is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapforge.session import checkpoint_dir


def assign_ids(
    df: DataFrame,
    order_by: list[str],
    id_col: str = "fid",
    group_by: list[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``id_col`` numbering rows 1..n in ``order_by`` order, separately per ``group_by``.

    ``group_by + order_by`` must be unique per row so that numbering is the same on every run.
    """
    spark = df.sparkSession
    group_by = list(group_by or [])
    keys = group_by + list(order_by)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    # range partitioning samples its input first, which would compute the rows twice
    df = df.checkpoint(eager=True)
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = tagged.groupBy("_pid", *group_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    w = Window.partitionBy(*group_by).orderBy("_pid") if group_by else Window.orderBy("_pid")
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", *group_by, F.coalesce("_offset", F.lit(0)).alias("_offset"), "_first")
    numbered = tagged.join(F.broadcast(offsets), ["_pid", *group_by], "inner")
    return numbered.withColumn(
        id_col, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long")
    ).drop("_pid", "_mid", "_offset", "_first")
