"""Encode whole texts with word tokenizers, which lower-case texts and drop white space.

Such a tokenizer gives a word, a digit or a run of marks the same ids wherever it stands.
The texts of a batch are cut into these chunks together, as bytes, and the tokenizer sees
each distinct chunk once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tallyloom.llm.batches import joined_bytes, spans
from tallyloom.llm.chunks import ChunkEncoder

_SPACE, _LETTER, _DIGIT, _MARK, _QUOTE, _OTHER = range(6)
#: Words that the tokenizer gets as one text.
_JOINED = 200


def _kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER, np.uint8)  # control characters and bytes of longer characters
    for i in range(33, 127):
        kinds[i] = _LETTER if chr(i).isalpha() else _DIGIT if chr(i).isdigit() else _MARK
    kinds[ord("'")] = _QUOTE
    kinds[list(b" \t\n\v\f\r")] = _SPACE
    return kinds


def _cuts() -> np.ndarray:
    """By the kinds of two neighbouring bytes, 8 * first + second: whether a chunk begins between them."""
    cuts = np.zeros((8, 8), bool)
    cuts[_SPACE, _LETTER:] = True
    cuts[_LETTER, [_DIGIT, _MARK, _QUOTE]] = True
    cuts[_DIGIT, [_LETTER, _DIGIT, _MARK, _QUOTE]] = True
    cuts[_MARK, [_LETTER, _DIGIT]] = True
    cuts[_QUOTE, _DIGIT] = True  # a letter may belong to the quote before it, as in 's
    return cuts.reshape(-1)


_KINDS, _CUTS = _kinds(), _cuts()
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def cut_texts(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The chunks of all texts in order, as bytes, and the number of chunks of each text."""
    data, offsets = joined_bytes(column)
    kinds = _KINDS[data]
    # The letters from U+00C0 to U+00FF: byte C3 and one more, which is no multiplication or division sign.
    accented = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    kinds[:-1][accented] = _LETTER
    kinds[1:][accented] = _LETTER
    begins = np.ones(len(data), bool)
    begins[1:] = _CUTS[(kinds[:-1] << 3) | kinds[1:]]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    solid = kinds != _SPACE
    begins &= solid
    counts = np.diff(np.searchsorted(np.flatnonzero(begins), offsets))
    # A letter before any other character keeps its case, as the two may make up one character.
    alone = np.ones(len(data), bool)
    alone[:-1] = (data[1:] < 128) | (data[1:] == 0xC3)
    lower = _LOWER[data]
    lower[1:][accented & (data[1:] < 0x9F)] += 32
    data = np.where(alone, lower, data)[solid]
    starts = np.append(np.flatnonzero(begins[solid]), len(data))
    chunks = pa.Array.from_buffers(
        pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)]
    )
    return chunks.dictionary_encode(), counts


def is_word_tokenizer(tokenizer: Tokenizer) -> bool:
    """Whether words, digits and runs of marks have ids of their own, in any case and with any white space.

    Letters beyond ASCII must stand for their bytes.
    """
    if not getattr(tokenizer.model, "end_of_word_suffix", None) or not tokenizer.pre_tokenizer:
        return False
    if tokenizer.pre_tokenizer.pre_tokenize_str("\u00e9")[0][0] != "\u00c3\u00a9":
        return False
    parts = ["it", "'s", "2", "7", "old", "-", "style", "(", "b", "4", ")", "words", ",", "and", "...", "more"]
    ids = [i for part in parts for i in tokenizer.encode(part, add_special_tokens=False).ids]
    return tokenizer.encode("It's 27 OLD-style\t(B4)  words,\nand...more ", add_special_tokens=False).ids == ids


def _group(chunk: str) -> int:
    """0: lower-case words of a to z, 1: of letters up to U+00FF, 2: other words, 3: what is no word."""
    if not chunk.isalpha():
        return 3
    if not chunk.islower():
        return 2
    return 0 if chunk.isascii() else 1 if max(chunk) < "\u0100" else 2


class WordEncoder:
    """Encodes columns of texts with a tokenizer for which ``is_word_tokenizer`` holds."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        # Words that are in lower case and have no characters to compose need no further preparation.
        self._plain = Tokenizer(tokenizer.model)
        self._plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._accented = Tokenizer(tokenizer.model)
        self._accented.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        suffix = tokenizer.model.end_of_word_suffix
        self._ends = np.zeros(tokenizer.get_vocab_size(), bool)
        self._ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self._table = ChunkEncoder(self._encode_chunks)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each text; null counts as empty."""
        chunks, counts = cut_texts(column)
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        return self._table.encode_cut(distinct, counts, chunks.indices.to_numpy())

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        groups: tuple[list[int], ...] = ([], [], [], [])
        for i, chunk in enumerate(chunks):
            groups[_group(chunk)].append(i)
        plain, accented, words, rest = ([chunks[i] for i in group] for group in groups)
        found = [
            self._encode_words(self._plain, plain),
            self._encode_words(self._accented, accented),
            self._encode_words(self._tokenizer, words),
            encoded(self._tokenizer, rest),
        ]
        ids, lengths = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(np.concatenate([np.array(group, np.int64) for group in groups]))
        return ids[spans((np.cumsum(lengths) - lengths)[order], lengths[order])], lengths[order]

    def _encode_words(self, tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words of letters, many in one text: each has exactly one id that ends a word."""
        ids, _ = encoded(tokenizer, [" ".join(words[i : i + _JOINED]) for i in range(0, len(words), _JOINED)])
        lengths = np.diff(np.flatnonzero(self._ends[ids]), prepend=-1)
        return (ids, lengths) if len(lengths) == len(words) else encoded(self._tokenizer, words)


def encoded(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and the number of ids of each text."""
    found = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return np.array([i for ids in found for i in ids], np.uint32), np.fromiter(map(len, found), np.int64, len(found))
