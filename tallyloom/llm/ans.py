"""A static range asymmetric numeral system for token ids.

One frequency table serves all blocks, so any block can be read by itself. A block
deals its ids in turn to ``LANES`` coders whose words are interleaved in one stream.
The coders begin anew every ``SEGMENT`` steps. For each of these segments a block notes
their states, the place in the stream and a checksum, so that all segments are encoded
and decoded at once.
"""

from __future__ import annotations

import zlib

import numpy as np

TABLE_BITS = 20
LANES = 64
SEGMENT = 128
_LOW = np.uint64(1 << 31)
_BITS = np.uint64(TABLE_BITS)
_WORD = np.uint64(32)


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to 2 ** TABLE_BITS, 1 at least for every id that can occur."""
    total = 1 << TABLE_BITS
    spare = total - len(counts)
    if spare < 0:
        raise ValueError(f"the table has room for {total} ids, not {len(counts)}")
    share = counts.astype(np.float64) / max(1, counts.sum())
    frequencies = 1 + np.floor(share * spare).astype(np.int64)
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class IdCoder:
    """Encodes and decodes blocks of ids below ``len(frequencies)``."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequency = frequencies.astype(np.uint64)
        self._start = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
        self._id = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)
        self._filler = int(frequencies.argmax())

    def encode(self, ids: np.ndarray) -> bytes:
        steps = -(-len(ids) // LANES)
        parts = -(-steps // SEGMENT)
        padded = np.full(parts * SEGMENT * LANES, self._filler, np.int64)
        padded[: len(ids)] = ids
        padded = padded.reshape(parts, SEGMENT, LANES)
        states = np.full((parts, LANES), _LOW, np.uint64)
        words = np.zeros(padded.shape, np.uint32)
        put_out = np.zeros(padded.shape, bool)
        for step in range(min(SEGMENT, steps) - 1, -1, -1):
            own = parts - (step >= steps - (parts - 1) * SEGMENT)  # the last segment may be shorter
            state, slot = states[:own], padded[:own, step]
            frequency = self._frequency[slot]
            full = state >= frequency << np.uint64(31 - TABLE_BITS + 32)
            words[:own, step] = state  # the low 32 bits
            put_out[:own, step] = full
            state = np.where(full, state >> _WORD, state)
            quotient = state // frequency
            states[:own] = (quotient << _BITS) + (state - quotient * frequency) + self._start[slot]
        places = np.cumsum(np.append(0, put_out.sum(axis=(1, 2))))[:parts].astype("<u4")
        sums = np.array([zlib.crc32(x.astype("<u4")) for x in _segments(ids)], "<u4")
        stream = words[put_out].astype("<u4")
        head = np.array([len(ids), len(stream)], "<u4")
        return b"".join(x.tobytes() for x in (head, places, sums, states.astype("<u8"), stream))

    def decode(self, block: bytes) -> np.ndarray:
        """The ids of a block; raises ValueError if a segment's checksum is wrong."""
        count, size = np.frombuffer(block, "<u4", 2).tolist()
        steps = -(-count // LANES)
        parts = -(-steps // SEGMENT)
        place = np.frombuffer(block, "<u4", parts, 8).astype(np.int64)
        sums = np.frombuffer(block, "<u4", parts, 8 + 4 * parts)
        state = np.frombuffer(block, "<u8", parts * LANES, 8 + 8 * parts).reshape(parts, LANES).copy()
        stream = np.frombuffer(block, "<u4", size, 8 + 8 * parts + 8 * parts * LANES)
        stream = np.append(stream, np.uint32(0)).astype(np.uint64)
        ids = np.zeros((parts, SEGMENT, LANES), np.uint32)
        mask = np.uint64((1 << TABLE_BITS) - 1)
        for step in range(min(SEGMENT, steps)):
            if step and step == steps - (parts - 1) * SEGMENT:  # the last segment is shorter
                parts -= 1
                state, place = state[:parts], place[:parts]
            slot = state & mask
            found = self._id[slot]
            ids[:parts, step] = found
            state = self._frequency[found] * (state >> _BITS) + slot - self._start[found]
            low = state < _LOW
            taken = low.cumsum(axis=1)
            word = stream[np.where(low, place[:, None] + taken - 1, size)]
            state = np.where(low, (state << _WORD) | word, state)
            place = place + taken[:, -1]
        ids = ids.reshape(-1)[:count]
        if [zlib.crc32(x.astype("<u4")) for x in _segments(ids)] != sums.tolist():
            raise ValueError("damaged block of token ids: a checksum does not match")
        return ids


def _segments(ids: np.ndarray) -> list[np.ndarray]:
    return [ids[i : i + SEGMENT * LANES] for i in range(0, len(ids), SEGMENT * LANES)]
