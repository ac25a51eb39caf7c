import random

from tallyloom.llm import language

#: Syllables of three languages made up for the test.
SOUNDS = {"aa": ["ba", "lo", "mi", "ta"], "bb": ["krz", "ow", "ny", "sch"], "cc": ["été", "oux", "que", "ai"]}


def sentence(draw, lang, words=30):
    return " ".join("".join(draw.choices(SOUNDS[lang], k=draw.randrange(1, 4))) for _ in range(words))


def test_held_out_texts_get_their_language(spark):
    draw = random.Random(2)
    rows = [(i, sentence(draw, lang), lang, "x") for i, lang in enumerate(draw.choices(list(SOUNDS), k=400))]
    train = spark.createDataFrame([*rows[:300], (900, None, "aa", "x"), (901, "12 .", "aa", "x"), (902, "ba", None, "x")],
                                  "doc_id long, text string, lang string, score string")
    model = language.fit(train, sample_per_language=60)
    odd = [(1000, None, None, ""), (1001, "12 + 3 !", None, ""), (1002, "漢字漢字 " * 60, None, ""), (1000, None, None, "")]
    held = spark.createDataFrame(rows[300:] + odd, train.schema)
    got = {r.doc_id: r for r in language.identify(held, model).collect()}
    assert all(got[i].lang_pred == lang and not got[i].rejected and 0 < got[i].score <= 1 for i, _, lang, _ in rows[300:])
    assert (got[1000].lang_pred, got[1001].lang_pred) == ("und", "und")
    assert got[1002].rejected and got[1002].lang_pred in SOUNDS
    kept = language.drop_rejected(held, model)
    assert kept.columns == held.columns and kept.count() == 100


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    some = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert [tuple(r) for r in language.identify(some, language.fit(none)).collect()] == [(1, "und", 0.0, True)]


def test_short_texts_in_unknown_languages_are_rejected(spark):
    draw = random.Random(5)
    rows = [(i, sentence(draw, lang, draw.choice([12, 40, 300])), lang) for i, lang in enumerate(draw.choices(list(SOUNDS), k=240))]
    model = language.fit(spark.createDataFrame(rows[:120], "doc_id long, text string, lang string"))
    unknown = ["Сегодня утром мы пошли на рынок и купили овощи", "huomenna vihdoin pyydämme kysymyksen", "sdkjfh qwpeoi zxmcnb wjer poiuzt mnbvcx"]
    assert model.predict(unknown + [x * 50 for x in unknown])[2].all()
    assert not model.predict([text for _, text, _ in rows[120:]])[2].any()
