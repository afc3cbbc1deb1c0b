"""Language-model scores, mixing rates and the whole pipeline."""

import os

import pytest

from mapforge.llm import queries
from mapforge.llm.language_model import cross_entropy_difference
from mapforge.llm.mixing import fit_rates, mix, mixing_rates


def test_documents_like_the_target_score_lower(spark, documents, prose):
    texts = {i: prose(i, 200, ["ba", "ke"] if i % 2 else ["zu", "vo"]) for i in range(60)}
    texts |= {100: None, 101: "", 102: "unseen"}
    target = spark.createDataFrame([(i,) for i in range(1, 40, 2)] + [(None,)], "doc_id bigint")
    scores = {r.doc_id: r.score for r in cross_entropy_difference(documents(texts), target).collect()}
    assert max(scores[i] for i in range(41, 60, 2)) < min(scores[i] for i in range(40, 60, 2))
    assert scores[100] == scores[101] == 0.0 and len(scores) == len(texts)
    assert cross_entropy_difference(documents([]), target).count() == 0


def test_every_target_document_counts(spark):
    docs = spark.range(60_000).selectExpr("id as doc_id", "concat('ba ke', id % 900, ' li', id % 700) as text")
    scores = cross_entropy_difference(docs, docs.select("doc_id"))
    # with all documents as the target, both models are the same
    assert scores.agg({"score": "max"}).first()[0] == scores.agg({"score": "min"}).first()[0] == 0.0


def test_rare_words_count_in_a_large_corpus(spark):
    common = spark.range(2_000).selectExpr("id as doc_id", "repeat('ba ', 5000) as text")
    rare = spark.range(2_000, 2_060).selectExpr("id as doc_id", "if(id % 2 = 0, 'zu ke', 'vo li') as text")
    found = cross_entropy_difference(common.unionByName(rare), rare.filter("doc_id % 2 = 0")).filter("doc_id >= 2000")
    scores = {r.doc_id: r.score for r in found.collect()}
    assert max(scores[i] for i in range(2_000, 2_060, 2)) < min(scores[i] for i in range(2_001, 2_060, 2))


def test_rates_meet_the_targets(spark):
    rows = [(i, 10 + i % 7, [0.9, 0.1] if i % 5 else [0.2, 0.8]) for i in range(200)]
    members = spark.createDataFrame(rows, "doc_id bigint, n_tokens bigint, p array<double>")
    fitted = fit_rates(members, [0.4, 0.6]).collect()
    totals = [sum(r.rate * r.n_tokens * r.p[k] for r in fitted) for k in (0, 1)]
    assert min(r.rate for r in fitted) >= 0
    assert totals[0] / sum(totals) == pytest.approx(0.4, abs=0.01)
    assert sum(totals) == pytest.approx(sum(r.n_tokens for r in fitted), rel=0.01)


def test_mixture_by_language(documents, prose):
    english = documents({i: prose(i, 60, ["the", "ing", "wh"]) for i in range(90)}, "en")
    german = documents({100 + i: prose(i, 60, ["sch", "und", "ei"]) for i in range(30)}, "de")
    odd = documents({200: None, 201: "", 202: "w " * 5}, None)
    docs = english.unionByName(german).unionByName(odd)
    rows = mixing_rates(docs, {"en": 0.5, "de": 0.5}).collect()
    assert len(rows) == docs.count()
    tokens = {k: sum(r.rate * r.n_tokens * r.membership[k] for r in rows) for k in ("en", "de")}
    assert tokens["de"] / sum(tokens.values()) == pytest.approx(0.5, abs=0.01)
    assert all(abs(r.copies - r.rate) < 1 for r in rows)
    drawn = mix(docs, {"en": 0.5, "de": 0.5})
    assert drawn.count() == sum(r.copies for r in rows)
    assert drawn.columns == [*docs.columns, "rate", "copy"]
    assert mixing_rates(docs.limit(0), {"en": 1.0}).count() == 0
    assert {r.rate for r in mixing_rates(english, {"en": 1.0}).collect()} == {1.0}


def test_documents_without_an_id_stay_in_the_mixture(documents, prose):
    docs = documents({i: prose(i or 0, 30) for i in [None, *range(1, 20)]})
    rows = [r for r in mix(docs, {"en": 1.0}).collect() if r.doc_id is None]
    assert [(r.rate, r.copy) for r in rows] == [(1.0, 1)]


def test_good_text_is_closer_to_good_text(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = queries.closeness_to_good_text(spark, folder).join(labels, "doc_id")
    means = {r.quality: r.m for r in scored.groupBy("quality").agg({"score": "avg"}).toDF("quality", "m").collect()}
    assert means[1] < means[0]


def test_pipeline_stages_keep_the_columns(spark, data_root):
    pipeline = pytest.importorskip("corpus_pipeline")
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "rate", "copy"]
    assert 0.6 * docs.count() < result.select("doc_id").distinct().count() <= docs.count()
