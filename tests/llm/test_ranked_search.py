import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tallyloom.llm import ranked_search
from tallyloom.llm.batches import word_hashes


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute(docs, items, most):
    own = [(key, terms(text)) for key, text in docs]
    n_docs, length = sum(bool(t) for _, t in own), sum(len(t) for _, t in own)
    having = Counter(t for _, found in own for t in set(found))
    out = []
    for item, text in items:
        scored = []
        for key, found in own:
            counts, m = Counter(found), 75 + 25 * len(found) * n_docs // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text) if counts[t])
            if score > 0:
                scored.append((-score, key is None, key or 0, key))
        out += [(item, i + 1, key, -score) for i, (score, _, _, key) in enumerate(sorted(scored)[:most])]
    return sorted(out, key=str)


def corpus():
    draw = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "A", "a", "x_y", "b-c", "漢字", "7", "\x7f"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(draw.choices(words, weights, k=draw.choice([1, 5, 40, 300]))) for _ in range(300)]
    docs = [(i * 3 - 50, t) for i, t in enumerate(texts)] + [(2000, texts[3]), (1999, texts[3]), (None, texts[3]), (5000, None),
                                                             (5001, ""), (5002, "- !"), (5003, "w1 " * 30000)]
    items = [(i, " ".join(draw.choices(words, weights, k=draw.choice([1, 3, 30, 80])))) for i in range(40)]
    return docs, items + [(100, None), (101, ""), (102, "nowhere"), (103, items[0][1]), (104, "w1 w1 w1 W1 nowhere")]


def test_matches_scores_counted_one_by_one(spark):
    docs, items = corpus()
    rows = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, score string").repartition(6)
    asked = spark.createDataFrame([*items, items[5]], "item_id long, text string")
    want = brute(docs, items, 7)
    for block_bytes in (10**6, 1500):
        got = ranked_search.rank_documents(rows, asked, 7, block_bytes=block_bytes)
        assert sorted((tuple(r) for r in got.collect()), key=str) == want


def test_shared_sets_add_up_to_the_queries():
    draw = np.random.default_rng(2)
    common = draw.integers(0, 50, 20)
    queries = [np.append(common[: draw.integers(0, 21)], draw.integers(0, 50, draw.integers(1, 30))) for _ in range(60)]
    graph = ranked_search.shared_sets(queries, 50)
    scores = draw.integers(0, 10**12, (50, 9))
    assert (graph.totals(scores) == np.array([scores[q].sum(axis=0) for q in queries])).all()
    assert graph.size - 50 + len(graph.nodes) < 0.8 * sum(map(len, queries))


def test_words_of_texts():
    texts = ["Ab c", None, "ab", "", "c", " ab", "AB-c ", "abc"]
    hashes, sizes = word_hashes(pa.array(texts).slice(1), ranked_search._LETTERS)
    assert sizes.tolist() == [0, 1, 0, 1, 1, 2, 1]
    ab, c, abc = hashes[0], hashes[1], hashes[5]
    assert hashes.tolist() == [ab, c, ab, ab, c, abc] and len({ab, c, abc}) == 3
    assert word_hashes(pa.array([], pa.string()), ranked_search._LETTERS)[0].tolist() == []


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0
