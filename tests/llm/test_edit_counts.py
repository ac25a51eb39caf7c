import random

from tallyloom.llm import bpe, edit_counts


def test_counts_after_edits_equal_a_full_count(spark):
    draw = random.Random(12)
    signs = ["the", "ing ", " ", "  ", "\n", " \n", "été", " word", "1", ".", "'s", "漢", " some", " text", "\t "]
    rows, olds = [], []
    for i in range(400):
        old = "".join(draw.choices(signs, k=draw.choice([0, 1, 30, 400, 1500])))
        cuts = sorted(draw.sample(range(len(old) + 1), min(len(old) + 1, 2 * draw.randrange(4)) // 2 * 2))
        new, edits, at = "", [], 0
        for start, end in zip(cuts[::2], cuts[1::2]):
            if draw.random() < 0.5:
                end = min(end, start + 5)
            put = "".join(draw.choices(signs, k=draw.choice([0, 1, 3, 300])))
            new += old[at:start] + put
            edits.append((start, end, len(put)))
            at = end
        olds.append((i, old or None))
        rows.append((i, new + old[at:], edits or None))
    path = bpe.default_ranks()
    before = edit_counts.with_counts(spark.createDataFrame(olds, "doc_id long, text string"), path).drop("text")
    after = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: int, end: int, length: int>>")
    got = edit_counts.with_edits_counted(after.join(before, "doc_id"), path).collect()
    encoder = bpe.load_bpe(path)
    want = encoder.encode([text for _, text, _ in rows])[1]
    assert len(got) == 400
    for r in got:
        assert r.n_tokens == want[r.doc_id]
        assert r.token_tree[2] == len(r.text)
    long = [r for r in got if len(r.text) > 4000 and r.edits and sum(e.length + e.end - e.start for e in r.edits) < 20]
    assert all(r.n_encoded_chars < len(r.text) for r in long)
