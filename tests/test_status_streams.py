import datetime as dt
import json
import os

from tallyloom.operators.trends import hashtag_trend_forecast
from tallyloom.streaming import counts
from tallyloom.streaming.archiving import archive_lines, start_archiving
from tallyloom.streaming.current import read_current_statuses, start_current_statuses
from tallyloom.streaming.forecasts import read_trend_forecast, start_trend_forecasts

_SCHEMA = ("seq bigint, kind string, status_id bigint, created_at timestamp, author struct<id bigint, "
           "screen_name string, name string, location string, geo_enabled boolean>, text string, "
           "deleted_status_id bigint")
_AT = dt.datetime(2016, 10, 16, 9, 12, 44, 999999)


def _status(seq, status_id, author_id, text="t", location="Perth"):
    author = None if author_id is None else (author_id, "s", "n", location, True)
    return (seq, "status", status_id, _AT, author, text, None)


# Made-up rows: redeliveries, a deletion before and one after its status, and withdrawals.
_ROWS = [
    (1, "delete", None, None, None, None, 12), _status(2, 10, 1), _status(3, 11, 1), _status(4, 12, 1),
    (5, "scrub_geo", None, None, (1, None, None, None, None), None, None), _status(6, 10, 1, "again"),
    _status(7, 13, 1), _status(8, 14, None), _status(9, None, 1),
    (10, "scrub_geo", None, None, None, None, None), (11, "delete", None, None, None, None, 11),
    (12, "delete", None, None, None, None, None),
]


def test_current_statuses_do_not_depend_on_batches(spark, scratch):
    for name, cuts in (("one", [0, 12]), ("many", range(13))):
        for a, b in zip(cuts, list(cuts)[1:]):
            spark.createDataFrame(_ROWS[a:b], _SCHEMA).write.mode("append").parquet(f"{scratch}/{name}/in")
            stream = spark.readStream.schema(_SCHEMA).parquet(f"{scratch}/{name}/in")
            start_current_statuses(stream, f"{scratch}/{name}/table", f"{scratch}/{name}/cp").awaitTermination()
        got = {(r.status_id, r.author_id, r.location, r.text)
               for r in read_current_statuses(spark, f"{scratch}/{name}/table").collect()}
        assert got == {(10, 1, None, "again"), (13, 1, "Perth", "t"), (14, None, None, "t")}, name


def test_a_replayed_batch_replaces_its_version(spark, scratch):
    for i, cut in enumerate((_ROWS[:6], _ROWS[6:])):
        spark.createDataFrame(cut, _SCHEMA).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(_SCHEMA).parquet(f"{scratch}/in")
        start_current_statuses(stream, f"{scratch}/table", f"{scratch}/cp").awaitTermination()
    for name in ("1", ".1.crc"):  # as if the crash came before the commit
        os.remove(f"{scratch}/cp/commits/{name}")
    os.remove(f"{scratch}/table/batch=1/_SUCCESS")  # a version that was never finished
    assert {r.status_id for r in read_current_statuses(spark, f"{scratch}/table").collect()} == {10, 11}
    start_current_statuses(stream, f"{scratch}/table", f"{scratch}/cp").awaitTermination()
    assert {r.status_id for r in read_current_statuses(spark, f"{scratch}/table").collect()} == {10, 13, 14}


def test_forecasts_follow_each_batch(spark, scratch):
    schema = "arrived_at timestamp, kind string, entities struct<hashtags array<struct<text string>>>"
    hours = [["up", "flat"], ["up"] * 2 + ["flat"], ["up"] * 3 + ["flat"], ["flat"] * 5]
    seen = []
    for i, tags in enumerate(hours):
        rows = [(dt.datetime(2016, 10, 16, 9 + i, 30), "status", ([(t,)],)) for t in tags]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        start_trend_forecasts(spark, stream, f"{scratch}/out", f"{scratch}/cp", state_partitions=2).awaitTermination()
        got = read_trend_forecast(spark, f"{scratch}/out")
        want = hashtag_trend_forecast(spark.read.parquet(f"{scratch}/in"))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
        seen.append({r.hashtag: r.forecast for r in got.collect()})
    assert seen[:3] == [{}, {"up": 3.0}, {"up": 4.0}] and "flat" in seen[3]


def test_archive_lines_hold_any_text_on_one_line(spark, scratch):
    text = 'a "b"\r\n\tc  café café {"x":1}'
    spark.createDataFrame([_status(1, 1, 2**40, text), *_ROWS[:2]], _SCHEMA).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(_SCHEMA).parquet(f"{scratch}/in")
    start_archiving(stream, f"{scratch}/archive", f"{scratch}/cp").awaitTermination()
    lines = [json.loads(r.value) for r in spark.read.text(f"{scratch}/archive").collect()]
    assert sorted(x["tweetmessage"] for x in lines) == sorted([text, "t"])
    wide = next(x for x in lines if x["tweetmessage"] == text)
    assert wide["geolocation"] is None and wide["user"]["id"] == 2**40 and wide["user"]["screenname"] == "s"


def test_created_text_is_utc_in_any_session(spark):
    rows = spark.createDataFrame([_status(1, 1, None)], _SCHEMA).selectExpr(
        "* except (created_at)", "timestamp_micros(1476609164999999) AS created_at")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("America/Los_Angeles", "Asia/Kolkata", zone):
            spark.conf.set("spark.sql.session.timeZone", other)
            tweet = json.loads(archive_lines(rows).first().value)
            assert tweet["createddate"] == "Sun Oct 16 09:12:44 +0000 2016" and tweet["user"] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_debug_report_counts_what_was_shown(spark, scratch):
    schema, first = "arrived_at timestamp, sentence string", dt.datetime(2016, 10, 16, 9)
    hours = [["a b  a", None, ""], [None], ["b c\nd", "a"]]
    for i, texts in enumerate(hours):
        rows = [(first + dt.timedelta(hours=i), t) for t in texts]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        query = counts.start_debug_sink(counts.running_counts(counts.word_events(stream), "word"),
                                        folder=f"{scratch}/shown", checkpoint=f"{scratch}/cp")
        query.processAllAvailable()
        query.stop()
    shown = counts.read_debug_output(spark, f"{scratch}/shown", "word")
    assert {(r.word, r["count"]) for r in shown.collect()} == {("a", 2), ("b", 1), ("b", 2), ("c\nd", 1), ("a", 3)}
    report = counts.debug_report(spark.read.parquet(f"{scratch}/in"), shown).orderBy("batch_start")
    assert [tuple(r)[1:] for r in report.collect()] == [(3, 3, 2, 2), (1, 0, 0, 0), (2, 3, 3, 1)]
