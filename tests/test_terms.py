import collections
import datetime as dt
import os

from pyspark.sql import functions as F

from tallyloom.functions.text import parse_record_line, record_line, split_on_spaces
from tallyloom.operators import hashtags, ranking, sketches, trends, words

SENTENCES = ["the night train crossed the river",
             "the clerk wrote to the mayor and posted one letter",
             "seven lamps burned and flickered out", "how many boats can dock here"]

STATUS_SCHEMA = ("seq bigint, kind string, status_id bigint, arrived_at timestamp, "
                 "created_at timestamp, author struct<id:bigint>, lang string, text string, "
                 "entities struct<hashtags:array<struct<text:string>>>, "
                 "retweet_of_id bigint, deleted_status_id bigint, limit_track bigint")


def status(seq, sid, tags, kind="status", deleted=None, hour=0, author=1, text=None):
    t = dt.datetime(2016, 10, 16, hour, 30)
    ents = None if tags is None else {"hashtags": [{"text": x} for x in tags]}
    return (seq, kind, sid, t, t, {"id": author}, "en", text, ents, None, deleted, None)


def feed(spark):
    # Invented statuses and notices: repeats within a status, a redelivery, case
    # variants, composed and decomposed 'café', a '#word' that is not an entity.
    rows = [status(1, 1, ["spark", "data", "spark"]), status(2, 2, []),
            status(3, 3, ["Spark", "data"], hour=1), status(4, None, None, kind="delete",
                                                             deleted=1, hour=1),
            status(5, 4, None, hour=1, text="#notanentity"),
            status(6, 5, ["spark", "café"], hour=2),
            status(7, 5, ["spark", "café"], hour=2),
            status(8, 6, ["café"], hour=2)]
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def test_word_split_edges(spark):
    df = spark.createDataFrame([(1, " a  b\tc "), (2, None), (3, "   "), (4, "\ta  b")],
                               "sentence_id bigint, sentence string")
    got = [(r.sentence_id, r.position, r.word) for r in
           words.sentence_words(df).orderBy("sentence_id", "position").collect()]
    assert got == [(1, 0, "a"), (1, 1, "b\tc"), (4, 0, "\ta"), (4, 1, "b")]


def test_word_counts_of_the_four_sentences(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(SENTENCES)],
                               "sentence_id bigint, sentence string")
    counts = {r.word: r["count"] for r in words.word_counts(df).collect()}
    assert sum(counts.values()) == 28 and len(counts) == 24
    assert counts["the"] == 4 and counts["and"] == 2
    top = ranking.top_n(words.word_counts(df), "word", 3).collect()
    assert [(r["rank"], r.word) for r in top] == [(1, "the"), (2, "and"), (3, "boats")]


def test_hashtag_counts_and_variants(spark):
    f = feed(spark)
    counts = {r.hashtag: r["count"] for r in hashtags.hashtag_counts(f).collect()}
    assert counts == {"spark": 4, "data": 2, "Spark": 1, "café": 2, "café": 1}
    unique = {r.hashtag: r["count"] for r in hashtags.unique_status_hashtag_counts(f).collect()}
    assert unique["spark"] == 3 and unique["café"] == 1
    adjusted = {r.hashtag: r["count"] for r in
                hashtags.deletion_adjusted_hashtag_counts(f).collect()}
    assert adjusted == {"data": 1, "Spark": 1, "spark": 2, "café": 2, "café": 1}
    variants = {r.folded: (r.variants, r["count"]) for r in
                hashtags.hashtag_case_variants(f).collect()}
    assert variants == {"spark": (2, 5)}
    occ = hashtags.hashtag_occurrences(f, "seq").where(F.col("seq") == 1).collect()
    assert [(r.position, r.hashtag) for r in occ] == [(0, "spark"), (1, "data"), (2, "spark")]


def test_hashtag_pairs_match_brute_force(spark):
    f = feed(spark)
    want = collections.Counter()
    for r in f.where("kind = 'status'").collect():
        tags = sorted({h.text for h in (r.entities.hashtags if r.entities else [])})
        for i, a in enumerate(tags):
            for b in tags[i + 1:]:
                want[(a, b)] += 1
    got = {(r.tag_a, r.tag_b): r.statuses for r in hashtags.hashtag_pairs(f).collect()}
    assert got == dict(want)


def test_record_lines_round_trip(spark):
    df = spark.createDataFrame([("a,b", 3), (None, 1), ("x", 10)], "k string, n bigint")
    lines = df.select(record_line("k", "n").alias("line"))
    k, n = parse_record_line("line")
    back = sorted((r[0], r[1]) for r in lines.select(k, n).collect())
    assert back == [("", 1), ("a,b", 3), ("x", 10)]
    assert sorted(r.line for r in lines.collect()) == [",1", "a,b,3", "x,10"]


def test_sketches_within_their_bounds(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "sf0.01", "sentence_feed.parquet"))
    w = words.words(df)
    exact = {r.word: r["count"] for r in words.word_counts(df).collect()}
    n = sum(exact.values())
    est = sketches.approx_distinct(w, "word", "d").collect()[0].d
    assert abs(est - len(exact)) <= 0.05 * len(exact)
    hitters = {r.word: r.est_count for r in sketches.heavy_hitters(w, "word").collect()}
    for word, c in exact.items():
        if c >= 0.001 * n:
            assert word in hitters
        if c < 0.0005 * n:
            assert word not in hitters
    for word, e in hitters.items():
        assert abs(e - exact[word]) <= 0.0005 * n


def test_trend_forecast_matches_brute_force(spark):
    base = dt.datetime(2016, 10, 16)
    rows = [(base + dt.timedelta(hours=h), "t", c) for h, c in
            [(0, 1), (1, 2), (2, 4), (5, 3), (9, 1)]]
    hourly = spark.createDataFrame(rows, "hour_start timestamp, hashtag string, count bigint")
    got = {r.hour_start: (r.trend, r.forecast) for r in
           trends.linear_trend(hourly, "hashtag", history=4).collect()}
    series = {h: c for h, c in [(0, 1), (1, 2), (2, 4), (5, 3), (9, 1)]}
    for h, _ in series.items():
        xs = list(range(-3, 1))
        ys = [series.get(h + x, 0) for x in xs]
        mx, my = sum(xs) / 4, sum(ys) / 4
        slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
        forecast = max(0.0, my + slope * (1 - mx))
        trend, fc = got[base + dt.timedelta(hours=h)]
        assert abs(trend - slope) < 1e-9 and abs(fc - forecast) < 1e-9


def test_late_statuses_and_notices(spark):
    t0 = dt.datetime(2016, 10, 16, 0, 0)
    rows = [(1, "status", 1, t0 + dt.timedelta(seconds=3601.5), t0, {"id": 1}, None, None,
             None, None, None, None),
            (2, "status", 2, t0 + dt.timedelta(seconds=3600), t0, {"id": 1}, None, None,
             None, None, None, None),
            (3, "limit", None, t0, None, None, None, None, None, None, None, 5),
            (4, "limit", None, t0, None, None, None, None, None, None, None, None)]
    f = spark.createDataFrame(rows, STATUS_SCHEMA)
    late = [(r.seq, r.delay_seconds) for r in hashtags.late_statuses(f).collect()]
    assert late == [(1, 3601)]
    notices = {r.kind: (r.rows, r.undelivered) for r in hashtags.notice_counts(f).collect()}
    assert notices == {"status": (2, None), "limit": (2, 5)}


def test_split_keeps_no_break_space(spark):
    df = spark.createDataFrame([("a b c",)], "s string")
    assert df.select(split_on_spaces("s")).collect()[0][0] == ["a b", "c"]


def test_hashtag_heavy_hitters_under_a_dominant_tag(spark, data_dir):
    feed = spark.read.parquet(os.path.join(data_dir, "sf0.1", "status_feed.parquet"))
    occ = hashtags.hashtag_occurrences(feed)
    exact = {r.hashtag: r["count"] for r in hashtags.hashtag_counts(feed).collect()}
    n = sum(exact.values())
    hitters = {r.hashtag: r.est_count for r in sketches.heavy_hitters(occ, "hashtag").collect()}
    assert max(exact, key=exact.get) in hitters
    for tag, c in exact.items():
        assert (tag in hitters) if c >= 0.001 * n else True
        assert (tag not in hitters) if c < 0.0005 * n else True
    assert all(abs(e - exact[t]) <= 0.0005 * n for t, e in hitters.items())
    est = sketches.approx_distinct(occ, "hashtag", "d").collect()[0].d
    assert abs(est - len(exact)) <= 0.05 * len(exact)


def test_trend_forecast_on_a_feed_matches_brute_force(spark, data_dir):
    feed = spark.read.parquet(os.path.join(data_dir, "sf0.001", "status_feed.parquet"))
    series = collections.Counter()
    for r in feed.where("kind = 'status'").collect():
        hour = int(r.arrived_at.timestamp()) // 3600
        for h in (r.entities.hashtags if r.entities else []):
            series[(h.text, hour)] += 1
    latest = max(int(r.arrived_at.timestamp()) // 3600 for r in feed.collect())
    want, xs = {}, list(range(-5, 1))
    for tag in {tag for tag, _ in series}:
        ys = [series.get((tag, latest + x), 0) for x in xs]
        mx, my = sum(xs) / 6, sum(ys) / 6
        slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / 17.5
        if slope > 1e-12:
            want[tag] = (ys[-1], slope, max(0.0, my + slope * (1 - mx)))
    rows = trends.hashtag_trend_forecast(feed).collect()
    assert {int(r.hour_start.timestamp()) // 3600 for r in rows} <= {latest + 1}
    got = {r.hashtag: (r["count"], r.trend, r.forecast) for r in rows if r.trend > 1e-12}
    assert got.keys() == want.keys()
    for tag, (c, slope, fc) in want.items():
        assert got[tag][0] == c and abs(got[tag][1] - slope) < 1e-9 and abs(got[tag][2] - fc) < 1e-9


def test_a_steady_hashtag_in_a_new_feed_does_not_rise(spark):
    rows = [status(h, h, ["steady"] + ["rising"] * h, hour=h) for h in range(3)]
    got = trends.hashtag_trend_forecast(spark.createDataFrame(rows, STATUS_SCHEMA)).collect()
    assert [(r.hashtag, r["count"], r.trend, r.forecast) for r in got] == [("rising", 2, 1.0, 3.0)]
    one = spark.createDataFrame(rows[:1], STATUS_SCHEMA)
    assert trends.hashtag_trend_forecast(one).count() == 0
    assert trends.hashtag_trend_forecast(one.limit(0)).count() == 0


def test_case_variants_fold_each_character_by_itself(spark):
    rows = [status(1, 1, ["ΟΔΟΣ", "οδοσ"]), status(2, 2, ["İx", "ix"])]
    got = hashtags.hashtag_case_variants(spark.createDataFrame(rows, STATUS_SCHEMA)).collect()
    assert {r.folded: r.variants for r in got} == {"οδοσ": 2, "ix": 2}
