"""Language identification: known words first, then ever shorter character n-grams.

A word that the training texts hold is scored by the logarithm of its share of all words in each language.
A word that no language knows is scored by its n-grams of five characters, or if none of them is known by
those of four, and so on down to single letters. A text's language is the one with the greatest sum over
its words (Jauhiainen, Linden, Jauhiainen: "HeLI, a Word-Based Backoff Method for Language
Identification", 2016).

Words are runs of letters and combining marks in composed form (NFC), lower-cased. Word ends count as
characters of an n-gram.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapforge.llm.text import WORD_BASE, annotate, expand, mix, powers, prefix_sums
from mapforge.session import checkpoint_dir

#: Lengths of the n-grams that stand in for an unknown word, in this order. Level 0 are the words.
LENGTHS = (5, 4, 3, 2, 1)
#: Languages that can be told apart, the most frequent first, and documents of each that training uses.
MOST_LANGUAGES = 200
MOST_PER_LANGUAGE = 1000
#: Frequencies that the model may hold for each level: entries times languages.
MOST_VALUES = 1 << 19
#: Answer for texts without letters.
UNDETERMINED = "und"
SPACE = 0x20


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its lower case, or a space if words do not hold it; and whether it is a letter."""
    code = np.full(0x110000, SPACE, np.uint32)
    letter = np.zeros(0x110000, bool)
    for c in range(0x110000):
        kind = unicodedata.category(chr(c))
        if kind[0] in "LM":
            code[c] = ord(chr(c).lower()[0])
            letter[c] = kind[0] == "L"
    return code, letter


class Letters:
    """Words of a slice as ranges ``start``/``end`` of ``code``, with the ``row`` of each; ``lettered`` marks rows."""

    def __init__(self, column: pa.Array):
        # a space on either side keeps words and n-grams within their row
        texts = [f" {unicodedata.normalize('NFC', t or '')} " for t in column.to_pylist()]
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        raw = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        code, letter = _characters()
        self.code = code[raw]
        offsets = np.concatenate([[0], np.cumsum(size)])
        seen = np.concatenate([[0], np.cumsum(letter[raw])])
        self.lettered = seen[offsets[1:]] > seen[offsets[:-1]]
        edges = np.flatnonzero(np.diff((self.code != SPACE).astype(np.int8))) + 1
        self.start, self.end = edges[::2], edges[1::2]
        self.row = np.searchsorted(offsets, self.start, side="right") - 1
        self._sums = prefix_sums(mix(self.code), WORD_BASE)
        self._down = powers(WORD_BASE, len(self.code) + 1)[1]

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start]).view(np.int64)

    def grams(self, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all n-grams of the given words, and which of ``words`` each belongs to."""
        margin = int(length > 1)  # single characters leave out the word ends
        begin = self.start[words] - margin
        held = np.maximum(0, self.end[words] + margin - begin - length + 1)
        owner = np.repeat(np.arange(len(words)), held)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(held) - held, held) + begin[owner]
        return self.hashes(at, at + length), owner


class Identifier:
    """Log-frequencies by level: sorted hashes ``keys[level]`` and one row of ``values[level]`` for each."""

    def __init__(self, languages: list[str], keys: list[np.ndarray], values: list[np.ndarray]):
        self.languages, self.keys, self.values = languages, keys, values

    def _find(self, level: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes the level knows, and the places of those."""
        keys = self.keys[level]
        if not len(keys):
            return np.zeros(len(hashes), bool), np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        known = keys[place] == hashes
        return known, place[known]

    def sums(self, text: Letters, rows: int) -> np.ndarray:
        """Summed word scores of every row, one column for each language."""
        total = np.zeros((rows, len(self.languages)))

        def add(row: np.ndarray, values: np.ndarray) -> None:
            for i in range(total.shape[1]):
                total[:, i] += np.bincount(row, values[:, i], rows)

        known, place = self._find(0, text.hashes(text.start, text.end))
        add(text.row[known], self.values[0][place])
        unseen = np.flatnonzero(~known)
        for level, length in enumerate(LENGTHS, 1):
            if not len(unseen):
                break
            grams, owner = text.grams(unseen, length)
            known, place = self._find(level, grams)
            owner = owner[known]
            held = np.bincount(owner, minlength=len(unseen))
            add(text.row[unseen[owner]], self.values[level][place] / held[owner, None])
            unseen = unseen[held == 0]
        return total


def _sample(docs: DataFrame, language: str, most: int) -> tuple[list[str], DataFrame]:
    """The languages, and ``text, language`` (its number) for up to ``most`` documents of each."""
    known = docs.filter(F.col(language).isNotNull() & F.col("text").isNotNull())
    common = known.groupBy(language).count().orderBy(F.desc("count"), language).limit(MOST_LANGUAGES)
    languages = sorted(r[0] for r in common.collect())
    number = F.array_position(F.array(*[F.lit(n) for n in languages]), F.col(language)).cast("int") - 1
    ids = known.filter(F.col(language).isin(languages)).select("doc_id", number.alias("language"))
    # every task passes on only its first documents of a language, so a common one is no burden
    first = Window.partitionBy("language").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = ids.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= most).drop("place").checkpoint()
    return languages, docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "language")


def train(docs: DataFrame, language: str = "lang", most_per_language: int = MOST_PER_LANGUAGE) -> Identifier:
    """Learns word and n-gram frequencies from ``(doc_id, text, language)`` rows.

    Uses up to ``most_per_language`` documents of each language, those with the least hashed ids. Rows with
    a NULL text or language teach nothing. Without any others the model knows no language.
    """
    checkpoint_dir(docs.sparkSession)
    languages, sample = _sample(docs, language, most_per_language)
    if not languages:
        return Identifier([], [np.zeros(0, np.int64)] * (len(LENGTHS) + 1), [np.zeros((0, 0))] * (len(LENGTHS) + 1))

    def compute(part: pa.RecordBatch) -> dict:
        text = Letters(part.column("text"))
        spoken = part.column("language").to_numpy()
        every = np.arange(len(text.start))
        out = {"level": [], "gram": [], "language": [], "n": []}
        for level, length in enumerate((0, *LENGTHS)):
            gram, owner = text.grams(every, length) if length else (text.hashes(text.start, text.end), every)
            speaks = spoken[text.row[owner]]
            for number in np.unique(spoken):
                kinds, n = np.unique(gram[speaks == number], return_counts=True)
                out["level"].append(np.full(len(n), level, np.int32))
                out["gram"].append(kinds)
                out["language"].append(np.full(len(n), number, np.int32))
                out["n"].append(n)
        return {k: np.concatenate(v) for k, v in out.items()}

    fields = "level int, gram bigint, language int, n bigint"
    counts = expand(sample, compute, fields, ["text", "language"]).groupBy("level", "gram", "language").agg(F.sum("n").alias("n"))
    counts = counts.checkpoint()
    totals = counts.groupBy("level", "language").agg(F.sum("n").alias("total"))
    share = counts.join(F.broadcast(totals), ["level", "language"]).withColumn("share", F.col("n") / F.col("total"))
    entries = share.groupBy("level", "gram").agg(
        F.max("share").alias("most"), F.collect_list("language").alias("language"), F.collect_list("share").alias("share")
    )
    keys, values = [], []
    for level in range(len(LENGTHS) + 1):
        own = entries.filter(F.col("level") == level).orderBy(F.desc("most"), "gram").limit(MOST_VALUES // len(languages))
        own = own.select("gram", "language", "share").toArrow().combine_chunks().sort_by("gram")
        gram, spoken, logs = (own.column(c).combine_chunks() for c in own.column_names)
        held = spoken.value_lengths().to_numpy(zero_copy_only=False)
        logs = np.log(logs.flatten().to_numpy())
        # one tenth of the least share stands for words that a language does not know
        table = np.full((len(gram), len(languages)), logs.min(initial=0.0) - np.log(10), np.float32)
        table[np.repeat(np.arange(len(gram)), held), spoken.flatten().to_numpy()] = logs
        keys.append(gram.to_numpy())
        values.append(table)
    return Identifier(languages, keys, values)


def identify(docs: DataFrame, model: Identifier) -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the probability that the model gives it (0 to 1).

    Texts that are NULL, empty or without letters are ``und`` with score 0, and so are all texts if the
    model knows no language. Letters that no language knows decide nothing: among equal languages the first
    by name is taken.
    """

    def compute(part: pa.RecordBatch) -> dict:
        text = Letters(part.column("text"))
        if not model.languages:
            return {"lang_pred": [UNDETERMINED] * part.num_rows, "score": np.zeros(part.num_rows)}
        total = model.sums(text, part.num_rows)
        best = total.argmax(axis=1)
        chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        names = np.where(text.lettered, np.array(model.languages, object)[best], UNDETERMINED)
        return {"lang_pred": pa.array(names, pa.string()), "score": np.where(text.lettered, chance, 0.0)}

    return annotate(docs, compute, "lang_pred string, score double")
