import hashlib
import random

import numpy as np
import pytest
import tiktoken

from tallyloom.llm import bpe


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks=bpe.read_ranks(bpe.default_ranks()))


#: Deliberately odd texts, made up for the test.
ODD = [None, "", " ", "  ", "\n", " a", "a ", "a  ", "  a", "a\n b", "a \n b", "a\n \nb", "a \t\n  b  \n",
       "it's they'LL we've 's", "naïve café ÇA été", "日本語のテキスト 12345 ½", "x" * 3000,
       "ab" * 700, "<|endoftext|> hi", "👩‍👩‍👧 ok  　x", "a\x1c b \x1f \x1c", "é " * 5, "\r\n\r\n  \r\n z"]


def test_odd_texts_match_the_public_library(spark, reference):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in bpe.encode_documents(rows, bpe.default_ranks()).collect()}
    assert len(got) == len(ODD)
    for i, text in enumerate(ODD):
        want = reference.encode_ordinary(text or "")
        assert got[i].ids == want, text
        assert got[i].n_tokens == len(want)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_random_texts_match_the_public_library(reference):
    draw, encoder = random.Random(5), bpe.ByteBpe(bpe.read_ranks(bpe.default_ranks()))
    signs = ["the", "ing", " ", "  ", "\n", "\t", "é", "ß", "1", "23", ".", "'s", "A", "zz", " ", "漢", "-"]
    texts = ["".join(draw.choices(signs, k=draw.randrange(60))) for _ in range(3000)]
    ids, counts = encoder.encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [reference.encode_ordinary(t) for t in texts]


def test_an_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_documents(empty, bpe.default_ranks()).count() == 0
