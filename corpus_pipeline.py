"""Turns raw documents into a training corpus, stage by stage.

Every stage takes ``(spark, docs, data_dir)``, where ``docs`` is what the stage before it kept and
``data_dir`` holds the tables ``labels`` and ``benchmark``, and returns the documents to go on with. A
stage's result is written and read again, so a lost executor costs no more than the stage it was lost in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapforge.llm.decontamination import drop_contaminated
from mapforge.llm.mixing import mix
from mapforge.llm.queries import LANGUAGE_SHARES
from mapforge.llm.simhash import keep_first
from mapforge.llm.substrings import cut_repeats
from mapforge.llm.toxicity import drop_toxic
from mapforge.session import checkpoint_dir
from mapforge.sources.layers import remove_folder


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that score as toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    return keep_first(docs, shingle=4, distance=4)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier document already holds."""
    cut = cut_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that languages reach their shares; adds ``rate`` and ``copy``."""
    return mix(docs, LANGUAGE_SHARES, "lang")


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark", without_benchmark),
    ("mixing", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The finished corpus from the table ``documents`` in ``data_dir``.

    Intermediate tables go to a new folder below the session's checkpoint folder. Each is deleted once the next
    one is written; the last one stays, since the result is read from it.
    """
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if i < len(STAGES) - 1:
            docs.write.parquet(f"{folder}/{i}")
            if i:
                remove_folder(spark, f"{folder}/{i - 1}")
            docs = spark.read.parquet(f"{folder}/{i}")
    return docs
