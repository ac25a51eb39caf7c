import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyloom.llm import ans, id_files


def test_blocks_of_every_size_come_back():
    draw = np.random.default_rng(1)
    counts = draw.zipf(1.3, 300).clip(0, 10**6)
    coder = ans.IdCoder(ans.scaled(np.append(counts, 0)))
    for size in (0, 1, 63, 64, 65, 8191, 8192, 8193, 20000, 70001):
        ids = draw.choice(301, size, p=np.append(counts, 1) / (counts.sum() + 1)).astype(np.uint32)
        assert np.array_equal(coder.decode(coder.encode(ids)), ids)
    spoilt = bytearray(coder.encode(ids))
    spoilt[len(spoilt) // 2] ^= 1
    with pytest.raises(ValueError):
        coder.decode(bytes(spoilt))


def test_files_hold_the_ids_of_the_public_tokenizer(spark, scratch, monkeypatch):
    monkeypatch.setattr(id_files, "FILE_IDS", 2000)
    monkeypatch.setattr(id_files, "BLOCK_IDS", 500)
    texts = [None, "", "  ", "Hello, World's  END\n\n x1 23", "été ÉTÉ Σας ΟΔΟΣ", "<|endoftext|> a", "日本語 é",
             "word " * 4000] + [f"Some text no {i}, It's {i * i}%" * (i % 7) for i in range(300)]
    keys = [None, -5, 7, 7, *range(20, 20 + len(texts) - 4)]
    docs = spark.createDataFrame([(k, t, 0) for k, t in zip(keys, texts)], "doc_id long, text string, start int")
    path = id_files.default_tokenizer()
    id_files.write_id_files(docs.repartition(7), scratch + "/ids", path)
    got = sorted(id_files.read_id_files(spark, scratch + "/ids").collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    assert sorted(map(str, (r.key for r in got))) == sorted(map(str, keys))
    assert [r.key for r in got if r.key is not None] == sorted(k for k in keys if k is not None)
    assert sorted(r.ids for r in got) == sorted(want)
    by_key = {k: ids for k, ids in zip(keys, want) if k != 7}
    total = 0
    for r in got:
        assert r.key == 7 or r.ids == by_key[r.key]
        assert (r.start, r.n_tokens) == (total, len(r.ids))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        total += r.n_tokens


def test_an_empty_table(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    id_files.write_id_files(empty, scratch + "/none", id_files.default_tokenizer())
    assert id_files.read_id_files(spark, scratch + "/none").count() == 0
