"""Repeated passages, near copies and near vectors against brute force on small rows."""

import numpy as np
import xxhash
from pyspark.sql import functions as F

from mapforge.llm.embeddings import near_vectors
from mapforge.llm.simhash import deal_blocks, flips, keep_first, near_duplicates, near_fingerprints, spread
from mapforge.llm.substrings import cut_repeats


def _components(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def _expected_cut(texts, window):
    seen, out = {}, {}
    for i in sorted(texts):
        words = (texts[i] or "").encode().split()
        gone = [False] * len(words)
        for p in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[p : p + window]), i) != i:
                gone[p : p + window] = [True] * window
        out[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return out


def _odd_texts(prose):
    passage, other = prose(1, 70), prose(2, 51)
    return {
        1: f"{prose(3, 40)} {passage}\n{prose(4, 30)}",
        2: f"{passage}  \t{prose(5, 10)}",
        3: f"{prose(6, 5)} {other} {passage} {prose(7, 5)}",
        4: None,
        5: "",
        6: " \n ",
        7: other,
        8: other,
        9: "ha " * 300,
        10: "ha " * 120 + other,
        11: prose(8, 49),
        12: prose(8, 49),
        13: prose(9, 6000) + " " + passage,
        14: f" {passage} x",
        15: " ".join(passage.split()[:50]),
    }


def test_repeated_passages_equal_brute_force(documents, prose):
    texts = _odd_texts(prose)
    for window in (50, 100):
        rows = cut_repeats(documents(texts), window).collect()
        got = {r.doc_id: (r.n_words, r.n_removed, " ".join(b.decode() for b in (r.text or "").encode().split())) for r in rows}
        assert got == _expected_cut(texts, window)


def test_cut_keeps_columns_white_space_and_unknown_ids(documents, prose):
    passage = prose(1, 60)
    docs = documents({1: passage, 2: f"first  line\n{passage} last\tone"}).withColumn("_n", F.lit(1))
    docs = docs.unionByName(docs.filter("doc_id = 1").withColumn("doc_id", F.lit(None).cast("bigint")))
    rows = {r.doc_id: r for r in cut_repeats(docs).collect()}
    assert rows[2].text == "first  line\nlast\tone"
    assert rows[None].text == passage and rows[None].n_removed == 0
    assert rows[1].lang == "en" and rows[1]._n == 1


def test_cut_of_an_empty_table(documents):
    assert cut_repeats(documents([])).count() == 0


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_brute_force(documents, prose):
    texts = _odd_texts(prose)
    base = prose(20, 400).split()
    for i in range(60):  # a family whose members differ in a few words each
        words = list(base)
        for j in range(i % 7):
            words[(37 * i + 11 * j) % len(words)] = "x"
        texts[100 + i] = " ".join(words)
    marks = {i: _fingerprint(t) for i, t in texts.items()}
    close = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 4]
    expected = _components(marks, close)
    rows = near_duplicates(documents(texts)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {i: (marks[i], expected[i]) for i in texts}
    kept = keep_first(documents(texts))
    assert {r.doc_id for r in kept.collect()} == set(expected.values())
    assert kept.columns == documents(texts).columns


def test_variants_cover_the_ball():
    masks = flips(12, 2)
    assert len(set(masks.tolist())) == 1 + 12 + 66 and max(int(m).bit_count() for m in masks) == 2


def test_spread_is_linear():
    dice = np.random.default_rng(5)
    a, b = dice.integers(0, 2**64, (2, 50), np.uint64)
    assert (spread(a ^ b) == spread(a) ^ spread(b)).all()


def test_a_family_that_fills_its_block_is_split_and_keeps_its_links(spark):
    dice = np.random.default_rng(4)
    centre = int(dice.integers(0, 2**63))
    marks = {int(m) for m in dice.integers(0, 2**63, 40)} | {centre}
    for _ in range(150):  # one to seven bits away from the centre
        marks.add(centre ^ sum(1 << int(b) for b in set(dice.integers(0, 63, dice.integers(1, 8)))))
    ids = dict(enumerate(sorted(marks)))
    close = [(a, b) for a in ids for b in ids if a < b and (ids[a] ^ ids[b]).bit_count() <= 4]
    table = spark.createDataFrame(list(ids.items()), "node bigint, fingerprint bigint")
    for block_variants in (1 << 22, 1 << 12, 1 << 8):
        links = [(r.src, r.dst) for r in near_fingerprints(table, 4, block_variants).collect()]
        assert _components(ids, links) == _components(ids, close)


def test_no_task_gets_a_whole_family(spark):
    dice = np.random.default_rng(6)
    family = {sum(1 << int(b) for b in dice.choice(63, 6, replace=False)) for _ in range(2_000)}
    table = spark.createDataFrame(list(enumerate(family)), "node bigint, fingerprint bigint")
    sizes = [r["count"] for r in deal_blocks(table, 2, 1 << 12).groupBy("block").count().collect()]
    assert max(sizes) < len(family) / 2


def test_near_vectors_equal_brute_force(spark):
    dice = np.random.default_rng(3)
    rows = []
    for centre in range(12):
        v = dice.standard_normal(32)
        for _ in range(8):
            rows.append(((v + 0.12 * dice.standard_normal(32)).tolist(), centre % 3))
    rows += [(rows[0][0], 0), (rows[0][0], 0), (rows[0][0], 1), (rows[0][0], None), ([0.0] * 32, 0), ([0.0] * 32, 0)]
    rows += [(None, 0), ([], 0), ([float("nan")] * 32, 0), ([float("inf")] + [0.0] * 31, 0), ([None] + [1.0] * 31, 0), ([1.0, 2.0], 0)]
    table = [(i, v, label) for i, (v, label) in enumerate(rows)]
    sound = {}
    for i, v, label in table:
        x = np.array([np.nan if c is None else c for c in v or []], np.float32).astype(float)
        if label is not None and len(x) and np.isfinite(x).all() and x.any():
            sound[i] = (label, x / np.linalg.norm(x))
    links = [
        (a, b) for a in sound for b in sound
        if a < b and sound[a][0] == sound[b][0] and len(sound[a][1]) == len(sound[b][1]) and sound[a][1] @ sound[b][1] >= 0.98
    ]
    assert len(links) > 50
    groups = _components([i for i, _, _ in table], links)
    found = near_vectors(spark.createDataFrame(table, "vec_id bigint, embedding array<float>, label int")).collect()
    counts = {i: sum(i in pair for pair in links) for i, _, _ in table}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (counts[i], groups[i], groups[i] == i) for i, _, _ in table
    }
