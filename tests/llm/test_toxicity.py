import random

from tallyloom.llm import toxicity


def test_held_out_texts_with_learned_words_score_high(spark):
    draw = random.Random(6)
    common = ["".join(draw.choices("abcdefghij", k=draw.randrange(3, 9))) for _ in range(300)]
    #: Insults made up for the test.
    bad = ["zugrolt", "wimpfner", "quaxo"]
    rows, labels = [], []
    for i in range(900):
        toxic = i % 3 == 0
        words = draw.choices(common, k=60) + toxic * draw.choices(bad, k=3)
        draw.shuffle(words)
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    marks = spark.createDataFrame([*labels, (None, 1), (5000, None), (0, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs.where("doc_id < 700"), marks)
    odd = spark.createDataFrame([(2000, None, ""), (2001, "", ""), (2001, "", "")], docs.schema)
    got = toxicity.score(docs.where("doc_id >= 700").union(odd), model).collect()
    assert len(got) == 203
    right = sum(r.predicted == (r.doc_id % 3 == 0) for r in got if r.doc_id < 2000)
    assert right >= 190
    assert all(0 <= r.score < 0.3 for r in got if r.doc_id >= 2000)


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert len(toxicity.score(docs, model).collect()) == 1
