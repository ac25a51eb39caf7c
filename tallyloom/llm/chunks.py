"""Tokenise whole texts by encoding each distinct chunk of text once.

A text is cut at spaces. A chunk is a word with the space before it, and the
same chunks return all the time, so a worker keeps the ids of the chunks it has
met and looks most of a text up. This gives the ids of the uncut text for every
tokenizer whose pieces never reach past a space that has a non-space character
on either side; spaces within longer runs of white space are not cut.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

from tallyloom.llm.batches import spans

#: Takes chunks, returns all their ids in one array and the number of ids of each.
EncodeChunks = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

#: A space with white space on both sides, or before it and the end of the text behind it.
_INSIDE_SPACE = re.compile(r" (?<=\s )(?:\s|\Z)")


#: Memory that a chunk takes in the table beside its characters and ids.
_CHUNK_BYTES = 180


class ChunkEncoder:
    """Encodes texts through a table of chunks that takes about ``most_bytes``.

    A full table keeps the chunks that came up more than once since it was last full.
    """

    def __init__(self, encode_chunks: EncodeChunks, most_bytes: int = 48_000_000) -> None:
        self._encode_chunks = encode_chunks
        self._most_bytes = most_bytes
        self._clear()

    def _clear(self) -> None:
        self._index: dict[str | bytes, int] = {}
        self._ids = np.zeros(1 << 16, np.uint32)
        self._starts = np.zeros(1 << 14, np.int64)
        self._lengths = np.zeros(1 << 14, np.int64)
        self._seen = np.zeros(1 << 14, np.int64)
        self._used = self._chars = 0

    def _bytes(self) -> int:
        return self._chars + 4 * self._used + _CHUNK_BYTES * len(self._index)

    def _shrink(self) -> None:
        keys, seen, starts, lengths, ids = list(self._index), self._seen, self._starts, self._lengths, self._ids
        self._clear()
        kept = np.flatnonzero(seen[: len(keys)] > 1)
        if len(kept) <= len(keys) // 2:
            self._add([keys[i] for i in kept.tolist()], ids[spans(starts[kept], lengths[kept])], lengths[kept])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each text."""
        keys: list[str | bytes] = []
        counts = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            words = _cut(text)
            counts[i] = len(words)
            keys += words
        return self.encode_cut(keys, counts)

    def encode_cut(
        self, keys: list[str | bytes], counts: np.ndarray, places: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts that are cut already, ``counts`` chunks each.

        A chunk given as a string has a space before it. With ``places``, ``keys`` are the
        distinct chunks, and ``places`` says which of them follow one another in the texts.
        """
        if self._bytes() > self._most_bytes:
            self._shrink()
        if new := set(keys).difference(self._index):
            self._learn(list(new))
        at = np.fromiter(map(self._index.__getitem__, keys), np.int64, len(keys))
        if places is not None:
            at = at[places]
        self._seen[: len(self._index)] += np.bincount(at, minlength=len(self._index))
        lengths = self._lengths[at]
        ids = self._ids[spans(self._starts[at], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(counts)]
        return ids, np.diff(ends, prepend=0)

    def _learn(self, keys: list[str | bytes]) -> None:
        self._add(keys, *self._encode_chunks([k.decode() if isinstance(k, bytes) else " " + k for k in keys]))

    def _add(self, keys: list[str | bytes], ids: np.ndarray, lengths: np.ndarray) -> None:
        first, last = len(self._index), len(self._index) + len(keys)
        self._ids = _room(self._ids, self._used + len(ids))
        self._starts, self._lengths, self._seen = (_room(x, last) for x in (self._starts, self._lengths, self._seen))
        self._ids[self._used : self._used + len(ids)] = ids
        self._starts[first:last] = self._used + np.cumsum(lengths) - lengths
        self._lengths[first:last] = lengths
        self._used += len(ids)
        self._chars += sum(map(len, keys))
        self._index.update(zip(keys, range(first, last)))


def _cut(text: str) -> list[str | bytes]:
    """Chunks without their leading space; the first one, which has none, as bytes."""
    words: list[str | bytes] = text.split(" ")
    if _INSIDE_SPACE.search(text):
        safe = [0]
        for i in range(1, len(words)):
            before, after = words[i - 1], words[i]
            if (before[-1:].isspace() or (not before and i > 1)) and (not after or after[0].isspace()):
                continue
            safe.append(i)
        if len(safe) < len(words):
            words = [" ".join(words[a:b]) for a, b in zip(safe, [*safe[1:], len(words)])]
    words[0] = words[0].encode()
    return words


def _room(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    return np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)])
