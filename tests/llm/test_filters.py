"""Benchmark passages, licences, toxicity, quality and URLs on small rows, odd ones included."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mapforge.llm.decontamination import aligned_edits, drop_contaminated, find_passages
from mapforge.llm.licenses import NOTICES, RAREST, find_licenses, rarest_nearby
from mapforge.llm.quality import quality_scores
from mapforge.llm.text import NOT_SPACE, Texts, Words, windows
from mapforge.llm.toxicity import marginals, score_texts, train_on_labels
from mapforge.llm.url_filter import Rule, judge_urls

ODD = [None, "", " \n\t ", "é", "x" * 50_000, "ß " * 30_000]


def test_words_are_runs_between_ascii_white_space():
    texts = ["a  b\u00a0c\td", "", None, "\x0bé\x1cf\r", "last"]
    found = Texts(pa.array(texts))
    words = Words(found, NOT_SPACE)
    got = [found.data[a:b].tobytes() for a, b in zip(words.start, words.end)]
    assert got == [w for t in texts for w in (t or "").encode().split()]
    assert words.count.tolist() == [3, 0, 0, 1, 1]
    again = Words(Texts(pa.array(["é\x1cf a b\u00a0c d"])), NOT_SPACE).hashes()
    assert words.hashes()[3] == again[0] and words.hashes()[0] == again[1]
    assert windows(words.hashes(), 3)[0] == windows(again[1:], 3)[0]


def test_passages_are_found_despite_edits_and_layout(spark, documents, prose):
    passage, short = prose(1, 40), "tiny"
    edited = passage[:60] + "q" + passage[61:120] + passage[122:]
    loud = passage.upper().replace(" ", ",\n", 5)
    rewritten = " ".join(reversed(passage.split()))
    texts = {1: f"{prose(2, 300)} {passage} {prose(3, 50)}", 2: f"{prose(4, 20)} {edited}", 3: loud, 4: rewritten, 5: prose(5, 500), 6: f"a {short} b", 7: passage[: len(passage) // 2]}
    texts |= {10 + i: t for i, t in enumerate(ODD)}
    benchmark = spark.createDataFrame([(1, passage), (2, short), (3, None), (4, ""), (None, passage)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in find_passages(documents(texts), benchmark).collect()}
    assert found == {(1, 1): 0, (2, 1): 3, (3, 1): 0}
    clean = drop_contaminated(documents(texts), benchmark)
    assert {r.doc_id for r in clean.collect()} == set(texts) - {1, 2, 3}
    assert clean.columns == documents(texts).columns
    assert drop_contaminated(documents(texts), benchmark.limit(0)).count() == len(texts)


def test_banded_alignment_equals_the_whole_table():
    rng = np.random.default_rng(5)
    for _ in range(400):
        passage = rng.integers(97, 100, rng.integers(1, 14)).astype(np.uint8)
        region = rng.integers(97, 100, rng.integers(0, 20)).astype(np.uint8)
        most = int(rng.integers(0, 5))
        row = [0] * (len(region) + 1)
        for i, symbol in enumerate(passage, 1):
            last, row = row, [i]
            for j, other in enumerate(region, 1):
                row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + int(symbol != other)))
        assert aligned_edits(passage, region, most) == min(min(row), most + 1)


def test_rarest_words_of_each_stretch():
    rng = np.random.default_rng(6)
    sizes = np.array([5, 12, 31])
    for n in (0, 1, 4, 60, 200):
        at = np.sort(rng.choice(400, n, replace=False))
        weight = rng.integers(0, 9, n).astype(float)  # with ties
        wanted = set()
        for size in sizes:
            for begin in at:
                inside = [i for i in range(n) if begin <= at[i] < begin + size]
                least = sorted((weight[i] for i in inside), reverse=True)[:RAREST][-1]
                wanted |= {i for i in inside if weight[i] >= least}
        assert set(np.flatnonzero(rarest_nearby(at, weight, sizes))) == wanted


def test_license_phrases_equal_a_plain_search(documents, prose):
    texts = {
        1: "Released under the MIT License. Again: UNDER-THE mit license",
        2: "the Apache License,\nVersion 2.0 and CC BY-NC 4.0",
        3: prose(1, 50) + " This work is licensed under the GNU General Public License, version 3. " + prose(2, 50),
        4: "under the mit licenses",
        5: "license the under mit",
    } | {10 + i: t for i, t in enumerate(ODD)}
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for r in find_licenses(documents(texts)).collect():
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").encode().lower())
        places = [
            (i, label) for phrase, label in phrases.items() for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.encode().split()
        ]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert r.base_labels == sorted({label for _, label in places})
        assert set(r.labels) - set(r.base_labels) == ({"gpl-3"} if r.doc_id == 3 else set())
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


def test_every_notice_of_a_text_is_found(documents, prose):
    notices = [text for _, _, text in NOTICES]
    texts = {i: prose(i, 100) for i in range(50)} | {i: f"{prose(i, 50)} {text}" for i, text in enumerate(notices, 50)}
    texts |= {100: " ".join(notices), 101: f" {prose(1, 80)} ".join(notices), 102: " ".join(notices * 20)}
    found = {r.doc_id: r.labels for r in find_licenses(documents(texts)).collect()}
    assert found[100] == found[101] == found[102] == sorted({label for label, _, _ in NOTICES})
    assert all(label in found[i] for i, (label, _, _) in enumerate(NOTICES, 50))


def test_marginals_equal_enumeration():
    dice = np.random.default_rng(1)
    strength, step = dice.uniform(0.1, 3, (11, 2)), dice.uniform(0.2, 2, (2, 2))
    first = np.array([0, 4, 4, 11])
    expected = []
    for a, b in zip(first, first[1:]):
        total, one = 0.0, np.zeros(b - a)
        for number in range(2 ** (b - a) if b > a else 0):
            states = [number >> i & 1 for i in range(b - a)]
            weight = np.prod([strength[a + i, s] for i, s in enumerate(states)])
            weight *= np.prod([step[s, t] for s, t in zip(states, states[1:])])
            total, one = total + weight, one + weight * np.array(states)
        expected += list(one / total) if b > a else []
    assert np.allclose(marginals(strength, step, first)[2], expected)


@pytest.fixture(scope="module")
def insults():
    return ["gruk", "blarf", "snizz"]  # made-up words that stand for insults in this test


def test_toxic_spans_and_scores_on_held_out_documents(spark, documents, prose, insults):
    texts, toxic = {}, {}
    for i in range(160):
        words = prose(100 + i, 40).split()
        toxic[i] = int(i % 4 == 0)
        if toxic[i]:
            words[10:12] = [insults[i % 3], insults[(i + 1) % 3]]
        texts[i] = " ".join(words)
    labels = spark.createDataFrame([(i, t) for i, t in toxic.items() if i < 120] + [(500, 1), (None, 1), (1, None)], "doc_id bigint, toxic int")
    tagger = train_on_labels(documents(texts), labels)
    odd = {200 + i: t for i, t in enumerate(ODD)}
    docs = documents(texts | odd).withColumn("score", F.lit("old"))
    rows = {r.doc_id: r for r in score_texts(docs, tagger).collect()}
    assert all((rows[i].score >= 0.7) == bool(toxic[i]) for i in range(120, 160))
    assert all(rows[i].spans == ([10, 12] if toxic[i] else []) for i in range(120, 160))
    assert all(0 <= rows[i].score < 0.7 for i in odd)
    nothing = train_on_labels(documents(texts), labels.limit(0))
    assert {r.score for r in score_texts(docs, nothing).collect()} == {0.5}


def test_quality_on_held_out_documents(spark, documents, prose):
    texts = {i: prose(i, 80) if i % 3 else " ".join(w.upper() + "!!" for w in prose(i, 80).split()) for i in range(150)}
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100)], "doc_id bigint, quality int")
    docs = documents(texts | {200 + i: t for i, t in enumerate(ODD)})
    scores = {r.doc_id: r.score for r in quality_scores(docs, labels).collect()}
    assert all((scores[i] >= 0.7) == (i % 3 > 0) for i in range(100, 150))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == docs.count()
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_urls_by_fixed_and_mined_rules(spark):
    rules = [Rule("org", "/", "allow"), Rule("bad.org", "/x", "block")]
    urls = {i: f"http://bad.org/x/casino/{i}" for i in range(40)} | {100 + i: f"https://www.site{i}.org/news/{i}" for i in range(40)}
    urls |= {
        200: "https://other.net/casino/7", 201: "https://other.net/news/7", 202: "HTTP://A.B.ORG/Q?x://y", 203: "http://org?/", 204: None,
        205: "", 206: "no scheme.org/", 207: "http://notorg/", 208: "http://sub.bad.org/xyz#t", 209: "http://\n.org/a\nb",
    }
    pages = spark.createDataFrame(list(urls.items()), "page_id bigint, url string")
    rows = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert len(rows) == len(urls)
    assert (rows[200].rule, rows[200].verdict, rows[201].verdict) == (None, "block", "allow")
    assert (rows[202].host, rows[202].path, rows[202].rule) == ("a.b.org", "/Q", "org/")
    assert (rows[203].host, rows[203].path, rows[203].rule) == ("org", "", None)
    assert all((rows[i].host, rows[i].path, rows[i].verdict) == ("", "", "allow") for i in (204, 205, 206))
    assert rows[207].rule is None and rows[208].rule == "bad.org/x" and rows[208].verdict == "block"
    assert (rows[209].host, rows[209].path) == ("\n.org", "/a\nb")
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_a_rule_of_many_tokens_decides(spark):
    parts = ["red", "green", "blue", "white"]
    paths = ["/".join(p for p in parts if p != left_out) for left_out in parts]
    # any three parts are as often allowed as blocked, all four are always blocked
    urls = ["http://bad.org/" + "/".join(parts)] * 40 + [f"http://good.com/{p}" for p in paths] * 40
    urls += ["http://other.net/" + "/".join(parts), f"http://other.net/{paths[0]}"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rows = {r.page_id: r.verdict for r in judge_urls(pages, [Rule("bad.org", "/", "block"), Rule("good.com", "/", "allow")]).collect()}
    assert (rows[200], rows[201]) == ("block", "allow")


def test_many_tokens_that_always_occur_together(spark):
    # made-up addresses; 2^40 combinations of these parts would be frequent
    shared = "/".join(f"part{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(40))
    urls = [f"http://bad.test/{shared}/{i}" for i in range(50)] + [f"http://good.test/page{i}" for i in range(50)]
    urls += [f"http://elsewhere.test/{shared}/x", "http://elsewhere.test/partaa", "http://elsewhere.test/y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    told = {r.page_id: r.verdict for r in judge_urls(pages, [Rule("bad.test", "/", "block"), Rule("good.test", "/", "allow")]).collect()}
    assert [told[i] for i in (0, 50, 100, 101, 102)] == ["block", "allow", "block", "block", "allow"]
