"""Ready-made corpus jobs: each takes a session and the folder of the input tables.

``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url) are Parquet tables in that folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapforge.llm.alignment import Tokenizers, align
from mapforge.llm.decontamination import find_passages
from mapforge.llm.embeddings import near_vectors
from mapforge.llm.language_model import cross_entropy_difference
from mapforge.llm.languages import identify
from mapforge.llm.languages import train as train_languages
from mapforge.llm.licenses import find_licenses
from mapforge.llm.mixing import mixing_rates
from mapforge.llm.quality import quality_scores
from mapforge.llm.simhash import near_duplicates
from mapforge.llm.substrings import cut_repeats
from mapforge.llm.toxicity import score_texts as score_toxicity
from mapforge.llm.toxicity import train_on_labels
from mapforge.llm.url_filter import Rule, judge_urls

#: Wanted share of tokens for each language.
LANGUAGE_SHARES = {"de": 0.2, "en": 0.5, "es": 0.1, "fr": 0.2}
URL_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words an earlier document already holds in passages of 50 words or more.

    ``kept_sha256`` identifies the remaining words, joined by single spaces.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    words = F.btrim(F.regexp_replace("text", "[ \\t-\\r]+", " "), F.lit(" "))
    return cut_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce(words, F.lit("")), 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest ``doc_id`` of its near-duplicate group."""
    found = near_duplicates(_table(spark, data_dir, "documents"), shingle=4, distance=4)
    mark = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", mark.alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with the same label and a cosine of 0.98 or more."""
    return near_vectors(_table(spark, data_dir, "embeddings"), threshold=0.98)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the passage and its number of edits."""
    return find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places and labels of licence phrases and notices in every document, labels joined by commas."""
    found = find_licenses(_table(spark, data_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def _held_out(folds: int, fold: int) -> Column:
    """True for documents whose labels are kept for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def _verdicts(scored: DataFrame, held_out: Column, *more: str) -> DataFrame:
    predicted = (F.col("score") >= 0.7).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), *more)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of a third of them (``held_out``).

    ``spans`` holds the word positions where toxic runs begin and end.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _held_out(3, 1)
    tagger = train_on_labels(docs, _table(spark, data_dir, "labels").filter(~held_out))
    return _verdicts(score_toxicity(docs, tagger), held_out, "spans")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned without the labels of a quarter of them (``held_out``)."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _held_out(4, 2)
    return _verdicts(quality_scores(docs, _table(spark, data_dir, "labels").filter(~held_out)), held_out)


def closeness_to_good_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss difference of every document between models of good and of all text; lower is closer to good."""
    good = _table(spark, data_dir, "labels").filter("quality = 1")
    return cross_entropy_difference(_table(spark, data_dir, "documents"), good)


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to draw every document so that the languages reach their shares of all tokens."""
    return mixing_rates(_table(spark, data_dir, "documents"), LANGUAGE_SHARES, "lang")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block every page, by fixed rules and by rules mined from what those decide."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned without a fifth of them (``held_out``)."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _held_out(5, 0)
    told = identify(docs.select("doc_id", "text"), train_languages(docs.filter(~held_out)))
    return told.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers match in every document; ``groups_sha256`` identifies the groups.

    ``tokenizers`` is the folder of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``, by default the one that the
    environment variable TOKENIZER_DIR names. The files are read once and sent to the tasks.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = Tokenizers.read(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return align(_table(spark, data_dir, "documents"), files).withColumnRenamed("groups", "groups_sha256")
