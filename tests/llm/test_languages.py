from pyspark.sql import functions as F

from mapforge.llm.languages import identify, train

#: Made-up words of three invented languages.
WORDS = {"aa": "balo kenu mira tovi".split(), "bb": "schtrek flumpf grotz".split(), "cc": "жолба кутро наваш".split()}
ROWS = "doc_id bigint, text string, lang string"


def _learned(spark):
    rows = [(i, " ".join(words[(i + k) % len(words)] for k in range(9)), lang) for lang, words in WORDS.items() for i in range(6)]
    return train(spark.createDataFrame([(n, t, lang) for n, (_, t, lang) in enumerate(rows)], ROWS))


def _told(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return [tuple(r) for r in identify(docs, model).orderBy("doc_id").select("lang_pred", F.round("score", 2)).collect()]


def test_known_words_and_parts_of_unknown_ones(spark):
    texts = ["Kenu, BALO!", "schtrekflu", "naja жол", "grotz " * 50_000]
    assert [lang for lang, _ in _told(spark, _learned(spark), texts)] == ["aa", "bb", "cc", "bb"]


def test_texts_without_letters(spark):
    model = _learned(spark)
    assert _told(spark, model, [None, "", " 12 ½ _!\n", "́"]) == [("und", 0.0)] * 4
    # letters that nobody knows decide nothing
    assert _told(spark, model, ["漢字"]) == [("aa", 0.33)]
    assert _told(spark, model, []) == []


def test_composed_and_decomposed_letters_are_alike(spark):
    model = train(spark.createDataFrame([(0, "für für für", "de"), (1, "fur fur fur", "xx")], ROWS))
    assert [lang for lang, _ in _told(spark, model, ["für", "für", "fur"])] == ["de", "de", "xx"]


def test_rows_without_text_or_language_teach_nothing(spark):
    model = train(spark.createDataFrame([(0, None, "de"), (1, "balo", None)], ROWS))
    assert _told(spark, model, ["balo", None]) == [("und", 0.0)] * 2


def test_columns_of_the_same_name_are_replaced(spark):
    docs = spark.createDataFrame([(1, "balo kenu", "x", 7)], "doc_id bigint, text string, score string, other int")
    row = identify(docs, _learned(spark)).first()
    assert (row.lang_pred, row.other) == ("aa", 7) and row.score > 0.9
