import json
import os

import pytest

from tallyloom.functions.tweet_json import decode_tweet_lines
from tallyloom.operators import archive

# Invented archive lines: camelCase keys, an id beyond 32 bits, an object in a
# string column, a missing user, a truncated line, blank lines, trailing text
# after the object and a bare value.
LINES = [
    '{"createddate":"d1","geolocation":null,"tweetmessage":"hello","user":{"geoenabled":true,'
    '"id":1,"name":"Sam","screenname":"Sam_One","userlocation":"Perth"}}',
    '{"createdDate":"d2","tweetMessage":"camel case","user":{"geoEnabled":false,"id":1,'
    '"screenName":"Sam_One"}}',
    '{"createddate":"d3","tweetmessage":"large id","user":{"id":3000000000,"screenname":"Sam_One"}}',
    '{"createddate":"d4","geolocation":{"lat":1.5},"extra":1,"user":{"id":4,"screenname":"sam_one"}}',
    '{"createddate":"d5","tweetmessage":"no user"}',
    '{"createddate":"d6",',
    "",
    "   ",
    '{"createddate":"d7"} trailing',
    "42",
    '{"createddate":"d8","user":{"screenname":"a","screenName":"b"}}',
]


def lines_df(spark, lines):
    return spark.createDataFrame([(i, "f.json", l) for i, l in enumerate(lines)],
                                 "line_id bigint, file_name string, line string")


def test_decode_folds_keys(spark):
    rows = {r.line_id: r for r in archive.decode_archive(lines_df(spark, LINES)).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4, 5, 8, 9, 10]
    assert rows[1].screenname == "Sam_One" and rows[1].geoenabled is False
    assert rows[2].user_id is None and rows[2].screenname == "Sam_One"
    assert rows[3].geolocation == '{"lat":1.5}'
    assert rows[4].screenname is None and rows[4].createddate == "d5"
    for bad in (5, 8, 9):
        assert all(v is None for k, v in rows[bad].asDict().items() if k != "line_id")
    assert rows[10].screenname == "b"
    by_author = archive.tweets_by_author(archive.decode_archive(lines_df(spark, LINES)),
                                         "Sam_One").collect()
    assert sorted(r.createddate for r in by_author) == ["d1", "d2", "d3"]


def test_decode_exact_keys_and_wide_ids(spark):
    exact = {r.line_id: r for r in
             archive.decode_archive(lines_df(spark, LINES), fold_keys=False).collect()}
    assert exact[1].screenname is None and exact[1].createddate is None
    assert exact[10].screenname == "a"
    wide = {r.line_id: r for r in
            archive.decode_archive(lines_df(spark, LINES), wide_ids=True).collect()}
    assert wide[2].user_id == 3000000000


def test_malformed_lines(spark):
    bad = {r.line_id for r in archive.malformed_lines(lines_df(spark, LINES)).collect()}
    assert bad == {5, 8, 9}


def _py_decode(line, fold=True, wide=False):
    """Plain-Python decoding of one archive line, used as the oracle."""
    if not line.strip():
        return "skip"
    try:
        json.loads(line)
    except ValueError:
        return (None,) * 8
    top = _members(line)

    def pick(members, name):
        hit = [v for k, v in members if (k.lower() if fold else k) == name]
        return hit[-1] if hit else (None, None)

    def text(member):
        value, written = member
        return value if value is None or isinstance(value, str) else written

    user = _members(pick(top, "user")[1]) if isinstance(pick(top, "user")[0], dict) else []
    flag, uid = pick(user, "geoenabled")[0], pick(user, "id")[0]
    limit = 2 ** 63 if wide else 2 ** 31
    ok_id = isinstance(uid, int) and not isinstance(uid, bool) and -limit <= uid < limit
    return (*[text(pick(top, f)) for f in ("createddate", "geolocation", "tweetmessage")],
            flag if isinstance(flag, bool) else None, uid if ok_id else None,
            *[text(pick(user, f)) for f in ("name", "screenname", "userlocation")])


def _members(text):
    """Key, value and value as written for each member of a valid JSON object, repeats included."""
    decoder, found, at = json.JSONDecoder(), [], text.find("{") + 1
    skip = lambda i: next((j for j in range(i, len(text)) if text[j] not in " \t\r\n,:"), len(text))
    if not text.strip().startswith("{"):
        return found
    while text[skip(at)] != "}":
        key, at = decoder.raw_decode(text, skip(at))
        start = skip(at)
        value, at = decoder.raw_decode(text, start)
        found.append((key, (value, text[start:at])))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_decode_matches_plain_python(spark, data_dir, folder):
    lines = spark.read.parquet(os.path.join(data_dir, folder, "tweet_archive.parquet"))
    got = {r[0]: tuple(r[1:]) for r in archive.decode_archive(lines).collect()}
    want = {}
    for r in lines.collect():
        d = _py_decode(r.line)
        if d != "skip":
            want[r.line_id] = d
    assert got == want


def test_decode_keeps_only_declared_columns(spark):
    df = decode_tweet_lines(lines_df(spark, LINES[:1]), keep=())
    assert df.columns == ["createddate", "geolocation", "tweetmessage", "geoenabled",
                          "user_id", "name", "screenname", "userlocation"]


def test_daily_counts_parse_created_at(spark):
    lines = ['{"createddate":"Sun Oct 16 23:59:59 -0100 2016"}',
             '{"createddate":"Sun Oct 16 09:12:44 +0000 2016"}',
             '{"createddate":"not a date"}', '{"tweetmessage":"x"}']
    got = {(str(r.day), r.tweets) for r in
           archive.daily_tweet_counts(archive.decode_archive(lines_df(spark, lines))).collect()}
    assert got == {("2016-10-17", 1), ("2016-10-16", 1), ("None", 2)}


def test_duplicate_lines(spark):
    df = lines_df(spark, ["a", "b", "a", " ", " ", "a"])
    got = [(r.first_line_id, r.line, r.copies) for r in archive.duplicate_lines(df).collect()]
    assert got == [(0, "a", 3)]


def _py_day(text):
    import datetime as dt
    if not isinstance(text, str):
        return None
    try:
        return dt.datetime.strptime(text, "%a %b %d %H:%M:%S %z %Y").astimezone(
            dt.timezone.utc).date()
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_counts_and_malformed_match_python(spark, data_dir, folder):
    import collections

    lines = spark.read.parquet(os.path.join(data_dir, folder, "tweet_archive.parquet"))
    want_days = collections.Counter()
    want_bad = set()
    for r in lines.collect():
        d = _py_decode(r.line)
        if d == "skip":
            continue
        want_days[_py_day(d[0])] += 1
        try:
            ok = isinstance(json.loads(r.line), dict)
        except ValueError:
            ok = False
        if not ok:
            want_bad.add(r.line_id)
    got_days = {r.day: r.tweets for r in
                archive.daily_tweet_counts(archive.decode_archive(lines)).collect()}
    assert got_days == dict(want_days)
    assert {r.line_id for r in archive.malformed_lines(lines).collect()} == want_bad


def test_author_queries_match_python(spark, data_dir):
    import collections

    lines = spark.read.parquet(os.path.join(data_dir, "sf0.01", "tweet_archive.parquet"))
    decoded = [d for d in (_py_decode(r.line) for r in lines.collect()) if d != "skip"]
    per_author = collections.Counter(d[6] for d in decoded if d[6] is not None)
    got = {r.screenname: r.tweets for r in
           archive.tweets_per_author(archive.decode_archive(lines)).collect()}
    assert got == dict(per_author)
    wren = sorted((d for d in decoded if d[6] == "Wren_Halloway"), key=str)
    got_wren = sorted(map(tuple, archive.tweets_by_author(archive.decode_archive(lines),
                                                          "Wren_Halloway").collect()), key=str)
    assert got_wren == wren and len(wren) > 0


def test_author_prefilter_is_exact(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.01", "tweet_archive.parquet"))
    # Made-up lines: the name spelled with escapes, and a name needing escapes.
    extra = lines_df(spark, ['{"user":{"screenname":"\\u0057ren_Halloway"}}',
                             '{"user":{"screenname":"a\\"b"}}'])
    lines = lines.unionByName(extra.select(*[c for c in lines.columns]))
    for name in ("Wren_Halloway", 'a"b', "nobody"):
        full = archive.tweets_by_author(archive.decode_archive(lines), name)
        fast = archive.tweets_by_author(
            archive.decode_archive(archive.lines_possibly_by(lines, name)), name)
        assert sorted(map(tuple, fast.collect()), key=str) == \
            sorted(map(tuple, full.collect()), key=str)
    assert archive.tweets_by_author(archive.decode_archive(extra), 'a"b').count() == 1
    assert archive.tweets_by_author(archive.decode_archive(extra), "Wren_Halloway").count() == 1


def test_only_strict_json_counts_as_an_object(spark):
    # Made-up damaged lines: a bracket before trailing text, single quotes, NaN.
    bad = ['{"createddate":"x"}] garbage', "{'createddate':'single'}", '{"createddate":NaN}',
           '{"createddate":"x"},{"mark":"1"}', '{"createddate":"x"}]']
    lines = lines_df(spark, bad + ['{"createddate":"fine ] , {"}'])
    got = {r.line_id: r.createddate for r in decode_tweet_lines(lines).collect()}
    assert got == {**dict.fromkeys(range(len(bad))), len(bad): "fine ] , {"}
    assert archive.malformed_lines(lines).count() == len(bad)


def test_values_keep_their_text_and_users_are_found(spark):
    lines = ['{"geolocation": {"lat": 1.50, "lon" : 2e1}, "user": {"id": 5, "name": [1.0, "é"], "screenname":"s"}}',
             '{"extra":{"user":"{x"},"user":{"id":5,"screenname":"s"}}', '{"user":"{\\"id\\":5}","User":{"ID":6}}',
             '{"user":{"id":6},"user":"{\\"id\\":5}"}', '{"user":{"id":6},"us\\u0065r":"\\u007b\\"id\\":5}"}',
             '{"createdDate": -1.0E+2 ,"tweetmessage":true,"geolocation":[ ],"user":[{"id":1}]}',
             '{"createddate":{"a":1}} x', '{"geoloc\\u0061tion":1.10,"user":7}', '{"tweetmessage":null,"user":{"name":null}}']
    got = {r.line_id: tuple(r)[1:] for r in decode_tweet_lines(lines_df(spark, lines)).collect()}
    assert got == {i: _py_decode(line) for i, line in enumerate(lines)}
    assert got[0][1] == '{"lat": 1.50, "lon" : 2e1}' and got[1][4] == 5


def test_an_unknown_weekday_gives_no_day(spark):
    lines = lines_df(spark, ['{"createddate":"%s Oct 16 09:12:44 +0000 2016"}' % d for d in ("Sun", "Foo")])
    got = archive.daily_tweet_counts(decode_tweet_lines(lines)).collect()
    assert {str(r.day): r.tweets for r in got} == {"2016-10-16": 1, "None": 1}


def test_strings_are_neither_ids_nor_flags_nor_users(spark):
    lines = lines_df(spark, ['{"user":{"id":"12","geoenabled":"true","name":"n"}}',
                             '{"user":{"id":12,"name":"12","geoEnabled":true,"screenname":"true"}}',
                             '{"user":"{\\"id\\":5}"}', '{"user":{"Id":"5","id":5,"name":"\\"x"}}'])
    got = [(r.user_id, r.geoenabled, r.name) for r in decode_tweet_lines(lines).orderBy("line_id").collect()]
    assert got == [(None, None, "n"), (12, True, "12"), (None, None, None), (5, None, '"x')]


def test_strict_loading_refuses_whole_files(spark):
    # Made-up files: one with a truncated line, one blank, one sound.
    lines = spark.createDataFrame(
        [(1, "a", '{"createddate":"x"}'), (2, "a", '{"createddate":'), (3, "a", "42"), (4, "b", " "),
         (5, "c", '{"createddate":"y"}'), (6, "c", '{"createddate":"y"}'), (7, "c", "")],
        "line_id bigint, file_name string, line string")
    files = archive.first_bad_lines(lines)
    assert {r.file_name: r.first_bad_line_id for r in files.collect()} == {"a": 2, "b": None, "c": None}
    rows = archive.load_strictly(lines, files).collect()
    assert sorted((r.file_name, r.line_id, r.createddate) for r in rows) == [("c", 5, "y"), ("c", 6, "y")]
    with pytest.raises(Exception, match="malformed archive line"):
        decode_tweet_lines(lines, strict=True).collect()
