"""Control over the disk that shuffles take."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made inside free their shuffle files when they end, not when their DataFrames are collected."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
