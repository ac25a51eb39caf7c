import re

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import fingerprints as fp


def runs(text):
    words = [w for w in re.split("[ \t\n\r\f\x0b]+", (text or "").lower()) if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def numbers(first, last):
    return " ".join(f"w{i}" for i in range(first, last))


TEXTS = [None, "", " \n", "one", "ONE", "one two three four", "a b c d e", "A\tb  c\nd e ", "a b c d e f", "é É ß ñ ж 漢",
         numbers(0, 90), numbers(0, 60), numbers(30, 90), numbers(0, 90) + " " + numbers(0, 90), numbers(0, 4000),
         numbers(1000, 5000), numbers(0, 60000)]


def test_estimates_against_whole_sets(spark):
    rows = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in TEXTS for b in TEXTS)]
    docs = spark.createDataFrame(rows, "id long, a string, b string")
    own = docs.select("id", fp.fingerprint("a").alias("x"), fp.fingerprint("b").alias("y"))
    a, b = F.col("x"), F.col("y")
    got = own.select("id", "x", fp.from_text(fp.to_text(a)).alias("again"), fp.resemblance(a, b).alias("alike"),
                     fp.containment(a, b).alias("inside"), fp.distinct_shingles(a).alias("count")).collect()
    for r in got:
        one, other = (runs(t) for t in rows[r.id][1:])
        alike = len(one & other) / len(one | other) if one | other else 1
        inside = len(one & other) / len(one) if one else 1
        small = len(one | other) <= fp.SIZE
        assert r.again == r.x == sorted(set(r.x)) and len(r.x) == min(len(one), fp.SIZE)
        assert r.alike == pytest.approx(alike, abs=1e-9 if small else 0.15)
        compared = min(len(one), fp.SIZE) if len(other) < fp.SIZE else min(fp.SIZE, len(one) * fp.SIZE / len(other))
        if small or compared > 20:
            assert r.inside == pytest.approx(inside, abs=1e-9 if small else 0.3)
        assert r["count"] == pytest.approx(len(one), rel=1e-9 if len(one) < fp.SIZE else 0.3)


def test_parts_merge_into_the_whole(spark):
    pieces = [(g, numbers(i, i + 300)) for g, last in (("x", 3000), ("y", 296)) for i in range(0, last, 296)] + [("z", None), (None, "a")]
    parts = spark.createDataFrame(pieces, "g string, text string").select("g", fp.fingerprint("text").alias("fingerprint"))
    got = {r.g: r.fingerprint for r in fp.merge_groups(parts.repartition(5), "g").collect()}
    last = 296 * 10 + 300
    whole = spark.createDataFrame([("x", numbers(0, last)), ("y", numbers(0, 300)), (None, "a")], "g string, text string")
    assert got == {r.g: r.f for r in whole.select("g", fp.fingerprint("text").alias("f")).collect()}
    two = parts.where("g = 'x'").limit(0)
    assert fp.merge_groups(two, "g").count() == 0
