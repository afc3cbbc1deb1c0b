import random

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Made-up syllables for the texts of these tests.
SYLLABLES = "ba ke li mo nu ra se ti vo zu".split()


@pytest.fixture(scope="session")
def prose():
    """Makes reproducible nonsense of a given number of words."""

    def make(seed, n_words, syllables=SYLLABLES):
        dice = random.Random(seed)
        return " ".join("".join(dice.choices(syllables, k=dice.randint(1, 4))) for _ in range(n_words))

    return make


@pytest.fixture(scope="session")
def documents(spark):
    """DataFrame of documents from texts by id, or from a list."""

    def make(texts, lang="en"):
        items = texts.items() if isinstance(texts, dict) else enumerate(texts)
        rows = [(i, t, lang, "src", len(t or "")) for i, t in items]
        return spark.createDataFrame(rows, DOCS)

    return make
