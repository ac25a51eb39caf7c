import random
import re

from tallyloom.llm import decontamination as dc

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    own, hit, names = plain(text), set(), set()
    for item, body in items:
        want = plain(body)
        for i in range(max(1, len(want) - 9) if want else 0):
            part = want[i:i + 10]
            for at in range(len(own) - len(part) + 1):
                if own[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    names.add(str(item) if item is not None else "")
    return len(own), len(hit), sorted(names)


def test_matches_a_search_of_every_window(spark):
    draw = random.Random(9)
    vocabulary = ["a", "B", "été", "x1", "ÀB", "c", "12"]
    text = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "\n", " - "]) for _ in range(n))
    items = [(i, text(draw.choice([1, 3, 9, 10, 11, 25]))) for i in range(3, 14)]
    items += [(99, None), (98, "?!"), (97, items[0][1]), (96, items[4][1]), (None, text(12)), (3, items[0][1])]
    docs = [(i, text(draw.randrange(40)) + (draw.choice(items)[1] or "") * (i % 3) + text(3)) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "..."), (200, None), (203, "b " * 5000 + items[7][1].upper())]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id int, text string")
    for most_bytes in (10**6, 150):  # one automaton, and several
        got = dc.find_passages(table, bench, most_bytes=most_bytes).collect()
        assert len(got) == len(docs)
        by_id = dict(docs)
        for row in got:
            assert (row.n_words, row.n_hit, row["items"]) == brute(by_id[row.doc_id], items)
            assert row.contaminated == (row.n_hit > 0)
            inside = [w for s in row.spans for w in plain(by_id[row.doc_id][s.start:s.end])]
            assert len(inside) == row.n_hit
        clean = dc.drop_contaminated(table, bench, most_bytes=most_bytes)
        assert clean.columns == table.columns
        assert sorted(r.doc_id for r in clean.collect()) == sorted(r.doc_id for r in got if not r.contaminated)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:4] for r in dc.find_passages(docs, none).collect()] == [(1, 2, 0, [])]
    assert dc.find_passages(docs.limit(0), none).count() == 0
