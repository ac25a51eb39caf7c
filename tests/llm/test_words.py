import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyloom.llm import id_files, words


def test_a_word_is_one_chunk_in_any_case_and_between_any_marks():
    chunks, counts = words.cut_texts(pa.array(["Word, (WORD)\nword.", None, "", " wORD;Été 21 été", "don't"]))
    assert [x.decode() for x in chunks.to_pylist()] == [
        "word", ",", "(", "word", ")", "word", ".", "word", ";", "été", "2", "1", "été", "don", "'t"]
    assert len(chunks.dictionary) == 11
    assert counts.tolist() == [7, 0, 0, 6, 2]


def test_ids_are_those_of_the_whole_texts():
    tokenizer = Tokenizer.from_file(id_files.default_tokenizer())
    tokenizer.encode_special_tokens = True
    assert words.is_word_tokenizer(tokenizer)
    # Made-up texts of letters, marks and white space that combine or change case in unusual ways.
    odd = [*map(chr, range(128)), *"aJTHWYsStdmlrve''''  \n",
           *map(chr, [0x301, 0x30C, 0x338, 0x308, 0xC9, 0xE9, 0xD7, 0xF7, 0xDF, 0x1E9E, 0x130, 0x131, 0x3A3, 0x3C2, 0x201C, 0x2019,
                      0xBD, 0x663, 0x4E2D, 0x1112, 0x1161, 0x11AB, 0xA0, 0x85, 0x3000, 0x200B, 0x1C5, 0x1F600, 0x212A, 0xAA, 0xB5])]
    draw = random.Random(3)
    texts = ["", *("".join(draw.choices(odd, k=draw.randrange(12))) for _ in range(20_000)), "<|endoftext|>", ""]
    ids, counts = words.WordEncoder(tokenizer).encode(pa.array(texts))
    want = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want
