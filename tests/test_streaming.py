import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tallyloom.streaming import changelog as cl
from tallyloom.streaming.counts import (hashtag_events, read_landed, start_changelog,
                                        start_hourly_changelog, word_events)
from tallyloom.streaming.landing import read_landed_table, start_landing

STATUS_SCHEMA = ("seq bigint, arrived_at timestamp, kind string, status_id bigint, "
                 "entities struct<hashtags:array<struct<text:string>>>")
SENTENCE_SCHEMA = "sentence_id bigint, arrived_at timestamp, source string, sentence string"
T0 = dt.datetime(2016, 10, 16, tzinfo=dt.timezone.utc)

# Invented statuses and notices in three landing hours.
BATCHES = [
    [(1, 0, "status", 1, ["spark", "data", "spark"]), (2, 0, "status", 2, [])],
    [(3, 1, "status", 3, ["Spark", "data"]), (4, 1, "delete", None, None),
     (5, 1, "status", 4, None)],
    [(6, 2, "limit", None, None), (7, 2, "status", 5, ["spark", "café"]),
     (8, 2, "status", 5, ["spark", "café"])],
]


class Landing:
    """Writes one Parquet file per landing hour with rising modification times."""

    def __init__(self, spark, folder, schema):
        self.spark, self.folder, self.schema = spark, folder, schema
        self.clock = 1_600_000_000
        os.makedirs(folder, exist_ok=True)

    def land(self, rows, name):
        tmp = f"{self.folder}-tmp-{name}"
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.parquet(tmp)
        part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
        dest = os.path.join(self.folder, f"{name}.parquet")
        os.rename(os.path.join(tmp, part), dest)
        self.clock += 10
        os.utime(dest, (self.clock, self.clock))


def status_rows(batch):
    return [(seq, T0 + dt.timedelta(hours=h, minutes=5), kind, sid,
             None if tags is None else {"hashtags": [{"text": t} for t in tags]})
            for seq, h, kind, sid, tags in batch]


def run(spark, landing, work, files=1, **kw):
    stream = read_landed(spark, landing, STATUS_SCHEMA, max_files_per_trigger=files)
    q = start_changelog(spark, hashtag_events(stream), "hashtag", f"{work}/out",
                        f"{work}/cp", prefix="twitter-stream", state_partitions=2, **kw)
    q.awaitTermination()
    assert q.exception() is None


def changelog_rows(spark, work):
    return sorted((r.batch_start.hour, r.hashtag, r["count"]) for r in
                  cl.read_changelog(spark, f"{work}/out", "hashtag").collect())


def test_changelog_per_landing_hour(spark, scratch):
    land = Landing(spark, f"{scratch}/landing", STATUS_SCHEMA)
    for i, b in enumerate(BATCHES):
        land.land(status_rows(b), f"h{i}")
    run(spark, f"{scratch}/landing", f"{scratch}/w")
    assert changelog_rows(spark, f"{scratch}/w") == [
        (0, "data", 1), (0, "spark", 2), (1, "Spark", 1), (1, "data", 2),
        (2, "café", 2), (2, "spark", 4)]
    files = cl.changelog_file_sizes(spark, f"{scratch}/w/out").collect()
    assert all(f.file_name.endswith(".txt") for f in files)
    assert sum(f.lines for f in files) == 6
    lines = spark.read.text(f"{scratch}/w/out/twitter-stream").collect()
    assert sorted(r.value for r in lines) == ["Spark,1", "café,2", "data,1", "data,2",
                                              "spark,2", "spark,4"]


def test_final_counts_do_not_depend_on_batching(spark, scratch):
    land = Landing(spark, f"{scratch}/landing", STATUS_SCHEMA)
    for i, b in enumerate(BATCHES):
        land.land(status_rows(b), f"h{i}")
    finals = []
    for files in (1, 2, 3):
        work = f"{scratch}/w{files}"
        run(spark, f"{scratch}/landing", work, files=files)
        finals.append(sorted(map(tuple, cl.compact_changelog(
            cl.read_changelog(spark, f"{work}/out", "hashtag"), "hashtag").collect())))
    assert finals[0] == finals[1] == finals[2]
    assert dict(finals[0]) == {"spark": 4, "data": 2, "Spark": 1, "café": 2}


def test_restart_and_replay_keep_counts_exact(spark, scratch):
    land = Landing(spark, f"{scratch}/landing", STATUS_SCHEMA)
    land.land(status_rows(BATCHES[0]), "h0")
    land.land(status_rows(BATCHES[1]), "h1")
    work = f"{scratch}/w"
    run(spark, f"{scratch}/landing", work)
    before = changelog_rows(spark, work)
    # Forget the last commit, as a crash after writing output would.
    commits = f"{work}/cp/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run(spark, f"{scratch}/landing", work)
    assert changelog_rows(spark, work) == before
    land.land(status_rows(BATCHES[2]), "h2")
    run(spark, f"{scratch}/landing", work)
    final = dict(map(tuple, cl.compact_changelog(
        cl.read_changelog(spark, f"{work}/out", "hashtag"), "hashtag").collect()))
    assert final == {"spark": 4, "data": 2, "Spark": 1, "café": 2}


def test_hours_of_one_batch_have_their_own_updates(spark, scratch):
    land, work = Landing(spark, f"{scratch}/landing", STATUS_SCHEMA), f"{scratch}/w"

    def take_in():
        stream = read_landed(spark, f"{scratch}/landing", STATUS_SCHEMA, max_files_per_trigger=2)
        start_hourly_changelog(hashtag_events(stream), "hashtag", f"{work}/out", f"{work}/totals", f"{work}/cp").awaitTermination()

    for i, b in enumerate(BATCHES[:2]):
        land.land(status_rows(b), f"h{i}")
    take_in()
    assert os.listdir(f"{work}/out/twitter-stream") == ["batch=0"]
    for name in ("0", ".0.crc"):  # as if a crash had come after the output was written
        if os.path.exists(f"{work}/cp/commits/{name}"):
            os.remove(f"{work}/cp/commits/{name}")
    land.land(status_rows(BATCHES[2]), "h2")
    take_in()
    assert changelog_rows(spark, work) == [
        (0, "data", 1), (0, "spark", 2), (1, "Spark", 1), (1, "data", 2),
        (2, "café", 2), (2, "spark", 4)]


def test_files_stay_under_the_size_cap(spark, scratch):
    land = Landing(spark, f"{scratch}/landing", STATUS_SCHEMA)
    tags = [f"tag{i:04d}" for i in range(300)] + ["x" * 150]
    land.land(status_rows([(1, 0, "status", 1, tags)]), "h0")
    run(spark, f"{scratch}/landing", f"{scratch}/w", max_file_bytes=100)
    files = cl.changelog_file_sizes(spark, f"{scratch}/w/out").collect()
    assert sum(f.lines for f in files) == 301
    assert all(f.bytes <= 100 or f.lines == 1 for f in files)
    assert len(files) > 1


def test_word_changelog_keeps_newlines_in_words(spark, scratch):
    land = Landing(spark, f"{scratch}/landing", SENTENCE_SCHEMA)
    land.land([(1, T0, "a", "x\ny y"), (2, T0, "a", None)], "h0")
    land.land([(3, T0 + dt.timedelta(hours=1), "b", "y")], "h1")
    stream = read_landed(spark, f"{scratch}/landing", SENTENCE_SCHEMA, max_files_per_trigger=1)
    q = start_changelog(spark, word_events(stream), "word", f"{scratch}/w/out",
                        f"{scratch}/w/cp", prefix="word-counts", fmt="parquet",
                        state_partitions=2)
    q.awaitTermination()
    rows = sorted((r.batch_start.hour, r.word, r["count"]) for r in cl.read_changelog(
        spark, f"{scratch}/w/out", "word", "word-counts", "parquet").collect())
    assert rows == [(0, "x\ny", 1), (0, "y", 1), (1, "y", 2)]


def test_landing_is_exactly_once_across_restarts(spark, scratch):
    land = Landing(spark, f"{scratch}/landing", SENTENCE_SCHEMA)
    land.land([(1, T0, "a", "one"), (1, T0, "a", "one")], "h0")
    q = start_landing(spark, f"{scratch}/landing", SENTENCE_SCHEMA, f"{scratch}/t",
                      f"{scratch}/cp")
    q.awaitTermination()
    land.land([(2, T0 + dt.timedelta(hours=1), "b", "two\tlines\n")], "h1")
    q = start_landing(spark, f"{scratch}/landing", SENTENCE_SCHEMA, f"{scratch}/t",
                      f"{scratch}/cp")
    q.awaitTermination()
    rows = sorted((r.sentence_id, r.sentence) for r in
                  read_landed_table(spark, f"{scratch}/t").collect())
    assert rows == [(1, "one"), (1, "one"), (2, "two\tlines\n")]


def test_wide_lines_stay_under_the_cap(spark, scratch):
    land = Landing(spark, f"{scratch}/landing", STATUS_SCHEMA)
    tags = [f"{i:03d}" + "w" * 400 for i in range(40)]
    land.land(status_rows([(1, 0, "status", 1, tags)]), "h0")
    run(spark, f"{scratch}/landing", f"{scratch}/w", max_file_bytes=2000)
    files = cl.changelog_file_sizes(spark, f"{scratch}/w/out").collect()
    assert sum(f.lines for f in files) == 40
    assert all(f.bytes <= 2000 for f in files)
    assert max(f.lines for f in files) > 1
    final = cl.compact_changelog(cl.read_changelog(spark, f"{scratch}/w/out", "hashtag"),
                                 "hashtag").collect()
    assert sorted(r.hashtag for r in final) == sorted(tags)


def test_watermark_drops_statuses_landing_too_late(spark, scratch):
    from tallyloom.streaming.windows import read_hourly_counts, start_hourly_counts

    schema = STATUS_SCHEMA + ", created_at timestamp"

    def row(seq, landed_h, created_min, tag):
        return (seq, T0 + dt.timedelta(hours=landed_h), "status", seq,
                {"hashtags": [{"text": tag}]}, T0 + dt.timedelta(minutes=created_min))

    land = Landing(spark, f"{scratch}/landing", schema)
    land.land([row(1, 0, 1, "a"), row(2, 0, 1, "a")], "h0")
    land.land([row(3, 3, 181, "a")], "h3")
    # Spark drops a late row by the watermark of the previous batch: here
    # 02:01 is in force from the batch after h4 on.
    land.land([row(4, 4, 121, "b")], "h4")
    land.land([row(5, 5, 1, "a"), row(6, 5, 90, "c"), row(7, 5, 150, "d")], "h5")
    stream = read_landed(spark, f"{scratch}/landing", schema, max_files_per_trigger=1)
    q = start_hourly_counts(spark, stream, f"{scratch}/w/out", f"{scratch}/w/cp",
                            delay="1 hour", state_partitions=2)
    q.awaitTermination()
    got = sorted((r.window_start.hour, r.hashtag, r["count"]) for r in
                 read_hourly_counts(spark, f"{scratch}/w/out").collect())
    assert got == [(0, "a", 2), (2, "b", 1), (2, "d", 1), (3, "a", 1)]


# Made-up raw sample-stream objects: statuses, a deletion notice, a limit
# notice, a '#word' that is not an entity and a redelivered status.
RAW_FILES = [
    ['{"id":1,"entities":{"hashtags":[{"text":"spark"},{"text":"data"},{"text":"spark"}]}}',
     '{"id":2,"entities":{"hashtags":[]}}'],
    ['{"id":3,"entities":{"hashtags":[{"text":"Spark"},{"text":"data"}]}}',
     '{"delete":{"status":{"id":1}}}', '{"id":4,"text":"#notanentity"}'],
    ['{"limit":{"track":5}}',
     '{"id":5,"entities":{"hashtags":[{"text":"spark"},{"text":"café"}]}}',
     '{"id":5,"entities":{"hashtags":[{"text":"spark"},{"text":"café"}]}}'],
]


def test_raw_json_statuses_stream_into_the_changelog(spark, scratch):
    from tallyloom.sources.feeds import RAW_STATUS_DDL, normalize_raw_statuses

    landing = f"{scratch}/raw"
    os.makedirs(landing)
    for h, lines in enumerate(RAW_FILES):
        path = os.path.join(landing, f"status_{h}.json")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        stamp = (T0 + dt.timedelta(hours=h, minutes=5)).timestamp()
        os.utime(path, (stamp, stamp))
    raw = read_landed(spark, landing, RAW_STATUS_DDL, fmt="json", max_files_per_trigger=1)
    q = start_changelog(spark, hashtag_events(normalize_raw_statuses(raw)), "hashtag",
                        f"{scratch}/w/out", f"{scratch}/w/cp", state_partitions=2)
    q.awaitTermination()
    assert q.exception() is None
    assert changelog_rows(spark, f"{scratch}/w") == [
        (0, "data", 1), (0, "spark", 2), (1, "Spark", 1), (1, "data", 2),
        (2, "café", 2), (2, "spark", 4)]


def test_debug_sink_captures_updates(spark, scratch):
    from tallyloom.streaming.counts import running_counts, start_debug_sink

    land = Landing(spark, f"{scratch}/landing", STATUS_SCHEMA)
    land.land(status_rows(BATCHES[0]), "h0")
    land.land(status_rows(BATCHES[1]), "h1")
    stream = read_landed(spark, f"{scratch}/landing", STATUS_SCHEMA, max_files_per_trigger=1)
    q = start_debug_sink(running_counts(hashtag_events(stream), "hashtag"),
                         capture_as="debug_updates")
    q.processAllAvailable()
    q.stop()
    rows = sorted((r.hashtag, r["count"]) for r in spark.table("debug_updates").collect())
    assert rows == [("Spark", 1), ("data", 1), ("data", 2), ("spark", 2)]


def test_hourly_increments_from_the_changelog(spark, scratch):
    from tallyloom.operators.trends import hourly_landing_counts

    land = Landing(spark, f"{scratch}/landing", STATUS_SCHEMA)
    rows = []
    for i, b in enumerate(BATCHES):
        land.land(status_rows(b), f"h{i}")
        rows += status_rows(b)
    run(spark, f"{scratch}/landing", f"{scratch}/w")
    got = sorted(map(tuple, cl.hourly_increments(
        cl.read_changelog(spark, f"{scratch}/w/out", "hashtag"), "hashtag").collect()))
    want = sorted(map(tuple, hourly_landing_counts(
        spark.createDataFrame(rows, STATUS_SCHEMA)).collect()))
    assert got == want


def test_increments_of_several_batches_in_one_hour_are_summed(spark):
    hour = dt.datetime(2016, 10, 16, 9)
    rows = [(hour, "a", 3), (hour, "a", 9), (hour, "a", 5), (hour + dt.timedelta(hours=1), "a", 10)]
    got = cl.hourly_increments(spark.createDataFrame(rows, "batch_start timestamp, k string, count bigint"), "k")
    assert sorted((r.hour_start, r["count"]) for r in got.collect()) == [(hour, 9), (hour + dt.timedelta(hours=1), 1)]


def test_lines_of_any_width_are_cut_by_bytes(spark):
    widths = [1, 3, 49, 50, 51, 99, 100, 101, 400, *range(1, 60)]
    lines = spark.createDataFrame([("é" * (w // 2) + "x" * (w % 2), h) for w in widths for h in "ab"], "value string, hour string")
    for slices in (1, 3):
        files = {}
        for r in cl.cut_into_files(lines, ["hour"], 100, slices).collect():
            files.setdefault((r.hour, r.file), []).append(len(r.value.encode()) + 1)
        assert sum(map(len, files.values())) == 2 * len(widths)
        assert all(sum(sizes) <= 100 or len(sizes) == 1 for sizes in files.values())
        assert len(files) < 1.5 * len(widths)


def test_text_sentences_stream_word_counts(spark, scratch):
    from tallyloom.sources.feeds import sentences_from_text

    landing = f"{scratch}/text"
    os.makedirs(landing)
    batches = [["the night train crossed the river",
                "the clerk wrote to the mayor and posted one letter",
                "seven lamps burned and flickered out"], ["how many boats can dock here"]]
    for h, lines in enumerate(batches):
        path = os.path.join(landing, f"sentences_{h}.txt")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        stamp = (T0 + dt.timedelta(hours=h, minutes=5)).timestamp()
        os.utime(path, (stamp, stamp))
    lines = read_landed(spark, landing, "value STRING", fmt="text", max_files_per_trigger=1)
    q = start_changelog(spark, word_events(sentences_from_text(lines)), "word",
                        f"{scratch}/w/out", f"{scratch}/w/cp", prefix="word-counts",
                        fmt="parquet", state_partitions=2)
    q.awaitTermination()
    rows = cl.read_changelog(spark, f"{scratch}/w/out", "word", "word-counts", "parquet")
    per_batch = {}
    for r in rows.collect():
        per_batch[r.batch_start.hour] = per_batch.get(r.batch_start.hour, 0) + 1
    assert per_batch == {0: 18, 1: 6}
    final = dict(map(tuple, cl.compact_changelog(rows, "word").collect()))
    assert sum(final.values()) == 28 and final["the"] == 4 and final["and"] == 2


def test_stream_sketches_keep_their_bounds(spark, data_dir, scratch):
    import collections

    from pyspark.sql import functions as F

    from tallyloom.streaming.sketches import read_distinct, read_heavy_hitters, start_sketches

    feed = spark.read.parquet(os.path.join(data_dir, "sf0.01", "status_feed.parquet"))
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    cuts = [dt.datetime(2016, 10, d, tzinfo=dt.timezone.utc) for d in (16, 18, 21, 24)]
    for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        tmp = f"{scratch}/part{i}"
        (feed.where((F.col("arrived_at") >= F.lit(lo)) & (F.col("arrived_at") < F.lit(hi)))
         .coalesce(1).write.parquet(tmp))
        part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
        dest = os.path.join(landing, f"part{i}.parquet")
        os.rename(os.path.join(tmp, part), dest)
        os.utime(dest, (1_600_000_000 + i, 1_600_000_000 + i))
    stream = read_landed(spark, landing, feed.schema, max_files_per_trigger=1)
    q = start_sketches(hashtag_events(stream), "hashtag", f"{scratch}/out", f"{scratch}/cp")
    q.awaitTermination()
    assert q.exception() is None
    exact = collections.Counter()
    for r in feed.where("kind = 'status'").collect():
        for h in (r.entities.hashtags if r.entities else []):
            exact[h.text] += 1
    n = sum(exact.values())
    hitters = {r.hashtag: r.est_count for r in
               read_heavy_hitters(spark, f"{scratch}/out", "hashtag").collect()}
    for tag, c in exact.items():
        assert (tag in hitters) if c >= 0.001 * n else True
        assert (tag not in hitters) if c < 0.0005 * n else True
    assert all(abs(e - exact[t]) <= 0.0005 * n for t, e in hitters.items())
    est = read_distinct(spark, f"{scratch}/out", "d").collect()[0].d
    assert abs(est - len(exact)) <= 0.05 * len(exact)


def test_hours_are_utc_whatever_the_session_zone(spark, scratch):
    from tallyloom.operators import hashtags as ht

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        land = Landing(spark, f"{scratch}/landing", STATUS_SCHEMA)
        for i, b in enumerate(BATCHES):
            land.land(status_rows(b), f"h{i}")
        run(spark, f"{scratch}/landing", f"{scratch}/w")
        starts = {r.batch_start for r in
                  cl.read_changelog(spark, f"{scratch}/w/out", "hashtag").collect()}
        feed = spark.read.parquet(f"{scratch}/landing").withColumn("created_at",
                                                                    F.col("arrived_at"))
        hours = {r.hour_start for r in ht.top_hashtags_per_hour(
            feed.withColumn("author", F.lit(None).cast("struct<id:bigint>"))
                .withColumn("lang", F.lit(None).cast("string"))).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    want = {(T0 + dt.timedelta(hours=h)).replace(tzinfo=None) for h in (0, 1, 2)}
    assert {s.astimezone(dt.timezone.utc).replace(tzinfo=None) if s.tzinfo else s
            for s in starts} == want
    assert {s.astimezone(dt.timezone.utc).replace(tzinfo=None) if s.tzinfo else s
            for s in hours} == want
