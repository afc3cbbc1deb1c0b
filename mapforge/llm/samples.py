"""Bounded samples of labelled documents, on which classifiers are trained."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_per_class: int) -> DataFrame:
    """``text, target`` for up to ``most_per_class`` documents of either label, 0 and 1.

    The rows with the smallest hashed ids are taken, so the sample is the same on every run. Its size does
    not depend on the size of the tables; the ids are therefore few enough to be broadcast. Texts that
    occur several times teach once.
    """
    known = labels.filter("doc_id is not null").select("doc_id", F.col(label).cast("int").alias("target"))
    chosen = None
    for value in (0, 1):
        own = known.filter(F.col("target") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_per_class)
        chosen = own if chosen is None else chosen.unionByName(own)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "target").dropDuplicates()
