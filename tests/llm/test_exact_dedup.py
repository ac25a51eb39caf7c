import hashlib
import random
from collections import defaultdict

from tallyloom.llm import exact_dedup


def check(rows, got):
    groups = defaultdict(list)
    for key, text in rows:
        groups[text or ""].append(key)
    best = {t: max(keys, key=lambda k: (k is not None, k or 0)) for t, keys in groups.items()}
    sha = {hashlib.sha256(t.encode()).hexdigest(): t for t in groups}
    assert sorted(map(str, (r.doc_id for r in got))) == sorted(map(str, (k for k, _ in rows)))
    kept = defaultdict(int)
    for r in got:
        text = sha[r.text_sha256]
        assert (r.keep_id, r.group_size) == (best[text], len(groups[text]))
        kept[text] += r.kept
        assert not r.kept or r.doc_id == r.keep_id
    assert set(kept.values()) <= {1}


def test_matches_grouping_in_plain_python(spark):
    draw = random.Random(3)
    rows = [(i, draw.choice(["hot"] * 5 + [None, "", " ", "é"] + [f"t{n}" for n in range(60)])) for i in range(600)]
    rows += [(7, "hot"), (599, rows[599][1]), (None, "only"), (None, "t1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for counters in (3, 1000):
        check(rows, exact_dedup.duplicate_groups(docs, counters=counters).collect())


def test_few_digests_are_called_frequent_and_none_is_missed(spark):
    draw = random.Random(4)
    values = [b"hot"] * 400 + [b"warm"] * 300 + [b"%d" % draw.randrange(500) for _ in range(900)]
    draw.shuffle(values)
    rows = spark.createDataFrame([(bytearray(v),) for v in values], "digest binary").repartition(6)
    got = {bytes(r.digest) for r in exact_dedup.frequent_digests(rows, "digest", counters=9).collect()}
    assert {b"hot"} <= got and len(got) <= 10


def test_the_filter_keeps_columns_and_one_of_repeated_rows(spark):
    rows = [(1, "a", "x"), (2, "a", "y"), (2, "a", "y"), (2, "a", "b"), (3, None, None), (4, "", "z"), (5, "c", "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = sorted(tuple(r) for r in exact_dedup.drop_duplicates(docs).collect())
    assert got == [(2, "a", "b"), (4, "", "z"), (5, "c", "q")]
    assert exact_dedup.drop_duplicates(docs).columns == docs.columns
    assert exact_dedup.drop_duplicates(docs.limit(0)).count() == 0
