"""Spreading CPU-heavy shape work over the cluster.

Geometry rows are small in bytes but costly in CPU (a union or buffer of a large outline). Adaptive
execution sizes shuffle partitions by bytes and would merge such rows into a handful of tasks, so
shape stages are preceded by an explicit ``repartition(n, key)``, whose partition count adaptive
execution keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def task_count(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partitions rows by ``keys`` into as many tasks as the cluster runs at once."""
    return df.repartition(task_count(df), *keys)
