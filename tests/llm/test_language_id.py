import random

import numpy as np
from helpers import rows_by

from feedmerge.llm.language_id import LanguageModel, fit_languages, identify_language

# A few common words of each language stand for real text.
COMMON = {
    "en": "the and of to with that which from this have not are was they their there would about",
    "de": "der die und das nicht mit ist auch eine werden sich aus dem wurde zwischen noch über",
    "es": "el los las una que por con para como pero más este cuando donde también había muy",
    "fr": "le les des une que pour avec dans est pas sur mais cette être aussi leurs très où",
    "xx": "qaq zuz qiz zoq quz zaz qoq ziq",
}


def text(lang, seed, n=25):
    return " ".join(random.Random(seed).choices(COMMON[lang].split(), k=n))


def test_held_out_accuracy_by_family(spark):
    langs = list(COMMON)
    docs = spark.createDataFrame([(i, text(langs[i % 5], i), langs[i % 5], 0.0) for i in range(300)], "doc_id bigint, text string, lang string, score double")
    got = identify_language(docs, fit_languages(docs, docs.filter("doc_id < 150")))
    assert got.columns == ["doc_id", "text", "lang", "lang_pred", "score"] or set(got.columns) == {"doc_id", "text", "lang", "lang_pred", "score"}
    rows = [r for r in got.collect() if r.doc_id >= 150]
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97 and all(0 <= r.score <= 1 for r in rows)


def test_text_without_letters_is_undetermined(spark):
    model = LanguageModel.fit([text("en", 1), text("de", 2)], ["en", "de"])
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 30 = 42!"), (4, text("de", 3)), (4, text("de", 3))], "doc_id bigint, text string")
    got = identify_language(docs, model)
    assert got.count() == 5
    by_id = rows_by(got, "doc_id")
    assert [by_id[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "und", "de"] and by_id[1].score == 0
    assert LanguageModel.fit([], []).predict("text") == ("und", 0.0)
    assert LanguageModel.fit(["one text"], ["en"]).predict("other")[0] == "en"
