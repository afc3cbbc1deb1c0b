import hashlib
import os
from collections import Counter

import pytest

from mapforge.llm.alignment import Tokenizers, align, load, token_groups


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Tokenizers.read(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


#: Made-up texts: control strings of tokenizers, joined emoji, other scripts, white space and long words.
TEXTS = [
    "The cat sat on the mat.", "The cat sat on the mat.", None, "", " ", "<|endoftext|> </s> <0x41>", "a▁b", "ﬁne ２",
    "Grüße, naïve 🤷🏽‍♀️!\r\n\t x", "x\x00y", "ab" * 9000, " " * 7000 + "z", "жолба 漢字",
]


def _ends(vocabulary, ids):
    at, ends = 0, []
    for i in ids:
        at += len(vocabulary.tokens[i])
        ends.append(at)
    return ends


def _by_hand(pair, text):
    """Groups and links of one text, token by token, with the slower encoder."""
    if not text:
        return [], "", []
    a = pair.first.exact.encode(" " + text, add_special_tokens=False).ids
    b = pair.second.encode(text)
    spelled = [b"".join(v.tokens[i] for i in ids) for v, ids in ((pair.a, a), (pair.b, b))]
    if spelled != [(" " + text).encode()] * 2:
        return [], "", []
    ends_a, ends_b = _ends(pair.a, a), _ends(pair.b, b)
    groups, links, i, j = [], [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
        links.append((a[k - 1], b[m - 1]))
        i, j = k, m
    return [len(a), len(b)], ";".join(groups), links


def test_groups_links_and_counts_equal_those_found_by_hand(spark, documents, files):
    pair = load(files)
    wanted = [_by_hand(pair, t) for t in TEXTS]
    count = Counter(link for _, _, links in wanted for link in links)
    best = {}
    for (_, b), n in count.items():
        best[b] = max(n, best.get(b, 0))
    for row in align(documents(TEXTS), files).collect():
        sizes, groups, links = wanted[row.doc_id]
        assert [row.n_a, row.n_b] == (sizes or [0, 0])
        assert row.n_groups == row.n_links == len(links)
        assert row.groups == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert row.count_sum == sum(count[x] for x in links)
        assert row.n_best == sum(count[x] == best[x[1]] for x in links)


def test_groups_as_text(spark, documents, files):
    pair = load(files)
    told = {r.doc_id: r.groups for r in token_groups(documents(TEXTS), files, hashed=False).collect()}
    assert told == {i: _by_hand(pair, t)[1] for i, t in enumerate(TEXTS)}


def test_no_documents(spark, documents, files):
    assert align(documents({0: "x"}).filter("doc_id > 0"), files).count() == 0
