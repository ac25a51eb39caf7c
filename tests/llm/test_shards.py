import random
import zlib
from collections import defaultdict

from tallyloom.llm import shards


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    draw = random.Random(8)
    texts = ["".join(draw.choices("abc é漢", k=draw.randrange(1, 400))) for _ in range(3000)]
    texts += [t for t in texts[:200] for _ in range(2)] + ["hot copy " * 20] * 1500 + [None, "", None]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(None, "x", 1), (5, texts[5], 1)], "doc_id long, text string, slot int")
    got = shards.assign_shards(docs.repartition(5), 7).collect()
    assert len(got) == len(rows) + 2
    sizes, slots, where = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        if r.doc_id is not None:
            body = (texts[r.doc_id] or "").encode()
            assert (r.size, r.text_crc32) == (len(body) + 16, zlib.crc32(body))
            where[body].add(r.shard)
    assert set(sizes) == set(range(7))
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for s in where.values()) <= 6  # at most one text for each cut


def test_few_rows_and_none(spark):
    few = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert len({(r.shard, r.slot) for r in shards.assign_shards(few, 40).collect()}) == 2
    assert shards.assign_shards(few.limit(0), 40).count() == 0
