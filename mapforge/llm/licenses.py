"""Licence notices in documents: fixed phrases, and longer notices found through their rare words.

Licence words weigh more the rarer they are in the corpus. Wherever those close to each other weigh enough
for a notice, the rarest of each stretch as long as a notice are looked up in an index of word positions of
the known notices. Places where several of them stand at the right distances from each other are candidates;
a candidate counts when the notice's key phrase stands there word for word. Since one of the stretches is the
notice itself, what else a text holds does not matter to it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapforge.llm.text import ALNUM, FOLD, Texts, Words, annotate, expand, windows

#: Phrases whose every place is reported, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Label, key phrase that must be there, and the notice, as their publishers word them.
NOTICES = [
    ("mit", "permission is hereby granted free of charge",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files"),
    ("mit", "the mit license", "Released under the MIT License"),
    ("apache-2", "apache license version 2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "you may not use this file except in compliance with the license",
     "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl-3", "gnu general public license version 3",
     "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "under the terms of the gnu general public license",
     "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
     "by the Free Software Foundation"),
    ("bsd", "redistribution and use in source and binary forms",
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
     "that the following conditions are met"),
    ("mpl-2", "mozilla public license v 2",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "cc by nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by", "creative commons attribution 4 0 international license",
     "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]

#: So many of the rarest words of a stretch are looked up, and a notice needs half the weight of its own; words
#: its key phrase may be out of place by.
RAREST = 6
SLACK = 3
#: More than sums of weights can be off by.
ROUNDING = 1e-6
#: Stretches compared at a time.
STRETCHES_AT_ONCE = 1 << 16


def _word_hashes(text: str) -> np.ndarray:
    return Words(Texts(pa.array([text]), FOLD), ALNUM).hashes()


class Notices:
    """Positions of each word in the notices; word hashes in order, with flags by their last bits."""

    def __init__(self):
        each = [_word_hashes(text) for _, _, text in NOTICES]
        self.size = np.array([len(h) for h in each])
        notice = np.repeat(np.arange(len(each)), self.size)
        pos = np.concatenate([np.arange(n) for n in self.size])
        every = np.concatenate(each)
        order = np.argsort(every, kind="stable")
        self.words, self.begin, self.held = np.unique(every[order], return_index=True, return_counts=True)
        self.notice, self.pos = notice[order], pos[order]
        self.flags = np.zeros(1 << 16, bool)
        self.flags[self.words & np.uint64(0xFFFF)] = True
        self.keys = [_word_hashes(key) for _, key, _ in NOTICES]
        self.key_at = [
            next(i for i in range(len(h)) if np.array_equal(h[i : i + len(k)], k)) for h, k in zip(each, self.keys)
        ]

    def known(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of licence words in ``h`` and the number of each word."""
        at = np.flatnonzero(self.flags[h & np.uint64(0xFFFF)])
        word = np.minimum(np.searchsorted(self.words, h[at]), len(self.words) - 1)
        same = self.words[word] == h[at]
        return at[same], word[same]


def rarest_nearby(at: np.ndarray, weight: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Marks the words that are among the ``RAREST`` heaviest of some stretch, ties included.

    ``at`` holds the places of the words in ascending order. A stretch begins at any of them and is as long as
    one of ``sizes``. Weights are not negative.
    """
    chosen = np.zeros(len(at), bool)
    most = max(RAREST, int(sizes.max()))
    for begin in range(0, len(at), STRETCHES_AT_ONCE):
        own = np.arange(begin, min(begin + STRETCHES_AT_ONCE, len(at)))[:, None]
        near = own + np.arange(most)
        there = near < len(at)
        near = np.minimum(near, len(at) - 1)
        for size in np.unique(sizes):
            heavy = np.where(there & (at[near] < at[own] + size), weight[near], -1.0)
            least = np.partition(heavy, -RAREST, axis=1)[:, [-RAREST]]
            chosen[near[heavy >= np.maximum(least, 0.0)]] = True
    return chosen


def rarity(docs: DataFrame, notices: Notices) -> np.ndarray:
    """Inverse document frequency of every licence word, over all documents."""

    def compute(part: pa.RecordBatch) -> dict:
        words = Words(Texts(part.column("text"), FOLD), ALNUM)
        at, word = notices.known(words.hashes())
        pairs = np.unique(words.row[at] * len(notices.words) + word) % len(notices.words)
        word, n = np.unique(pairs, return_counts=True)
        return {"word": np.append(word, -1), "n": np.append(n, part.num_rows)}

    counts = expand(docs, compute, "word int, n bigint", ["text"]).groupBy("word").agg(F.sum("n")).collect()
    held = np.zeros(len(notices.words) + 1)  # the last entry, at -1, is the number of documents
    for word, n in counts:
        held[word] = n
    return np.log((held[-1] + 1) / (held[:-1] + 0.5))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (all places of the fixed phrases), ``first_word`` and
    ``last_word`` (their smallest and largest first word, from 0; NULL without any), ``base_labels`` and
    ``labels`` (arrays, distinct and sorted; the latter with those of the notices found), and ``score``:
    1.0 with a fixed phrase, else the largest share of a notice's words that stand in place, else 0.0.
    Words are runs of ASCII letters and digits and other non-ASCII characters, A-Z lower-cased. NULL and
    empty texts have no words and no labels.
    """
    notices = Notices()
    idf = rarity(docs, notices)
    # half of the weight that a notice's own rarest words have
    own_idf = [np.sort(idf[np.unique(notices.known(h)[1])])[::-1] for h in _NOTICE_HASHES]
    needed = np.array([own[:RAREST].sum() / 2 for own in own_idf])
    phrases = [(_word_hashes(text), label) for text, label in PHRASES.items()]

    def in_place(h: np.ndarray, row_begin: int, row_end: int, notice: int, begin: int) -> float:
        """Share of a notice's words in place from about word ``begin``, 0 without its key phrase."""
        key = notices.keys[notice]
        low = max(row_begin, begin + notices.key_at[notice] - SLACK)
        high = min(row_end - len(key), begin + notices.key_at[notice] + SLACK)
        places = [i for i in range(low, high + 1) if np.array_equal(h[i : i + len(key)], key)]
        if not places:
            return 0.0
        start = places[0] - notices.key_at[notice]
        own = _NOTICE_HASHES[notice]
        stretch = np.arange(max(row_begin, start), min(row_end, start + len(own)))
        return float((h[stretch] == own[stretch - start]).sum()) / len(own)

    def compute(part: pa.RecordBatch) -> dict:
        texts = Texts(part.column("text"), FOLD)
        words = Words(texts, ALNUM)
        h = words.hashes()
        n_base = np.zeros(texts.n, np.int64)
        first = np.full(texts.n, np.iinfo(np.int64).max)
        last = np.full(texts.n, -1)
        base: list[set[str]] = [set() for _ in range(texts.n)]
        for phrase, label in phrases:
            at = np.flatnonzero(windows(h, len(phrase)) == windows(phrase, len(phrase)))
            at = at[words.row[at] == words.row[at + len(phrase) - 1]]
            row, place = words.row[at], at - words.first[words.row[at]]
            np.add.at(n_base, row, 1)
            np.minimum.at(first, row, place)
            np.maximum.at(last, row, place)
            for r in np.unique(row):
                base[r].add(label)
        score = (n_base > 0).astype(float)
        labels = [set(b) for b in base]
        # licence words that stand among others rare enough together for some notice
        at, word = notices.known(h)
        longest = int(notices.size.max())
        sums = np.append(0, np.cumsum(idf[word]))
        around = sums[np.searchsorted(at, at + longest)] - sums[np.searchsorted(at, at - longest)]
        chosen = around >= needed.min() - ROUNDING
        at, word = at[chosen], word[chosen]
        rarest = rarest_nearby(at, idf[word], notices.size)
        at, word = at[rarest], word[rarest]
        # notices that hold them, by where each would have to begin
        held = notices.held[word]
        own = np.repeat(np.arange(len(at)), held)
        entry = notices.begin[word[own]] + np.arange(len(own)) - np.repeat(np.cumsum(held) - held, held)
        notice = notices.notice[entry]
        width = len(h) + longest + 1
        begin = at[own] - notices.pos[entry] + longest
        places, which = np.unique((words.row[at[own]] * len(NOTICES) + notice) * width + begin, return_inverse=True)
        weight = np.bincount(which, idf[word[own]], len(places))
        enough = (np.bincount(which, minlength=len(places)) >= 2) & (weight >= needed[places // width % len(NOTICES)])
        for place in places[enough]:
            r, k, b = int(place // width // len(NOTICES)), int(place // width % len(NOTICES)), int(place % width) - longest
            share = in_place(h, int(words.first[r]), int(words.first[r + 1]), k, b)
            if share:
                labels[r].add(NOTICES[k][0])
                score[r] = max(score[r], share)
        none = n_base == 0
        return {
            "n_words": words.count.astype(np.int64),
            "n_base": n_base,
            "first_word": pa.array(first, pa.int64(), mask=none),
            "last_word": pa.array(last, pa.int64(), mask=none),
            "base_labels": [sorted(b) for b in base],
            "labels": [sorted(x) for x in labels],
            "score": score,
        }

    fields = (
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels array<string>, labels array<string>, score double"
    )
    return annotate(docs.select("doc_id", "text"), compute, fields, keep=["doc_id"])


_NOTICE_HASHES = [_word_hashes(text) for _, _, text in NOTICES]
