"""Byte-level BPE: encode whole texts to token ids and decode them again.

Distinct pieces of text are encoded together. They are grouped by length into
padded matrices of token ids, one piece a row. In each round every row merges
its leftmost pair of minimum rank; ranks come from a hash table of pairs, the
merged column is closed up, and rows without a pair left leave the matrix. Very
long pieces, whose rows would take as many rounds as they have bytes, merge the
same pairs in the same order from a heap instead.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tallyloom.llm.batches import spans, text_slices
from tallyloom.llm.chunks import ChunkEncoder

#: How the tokenizers of the rank files cut a text into pieces.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)
ROWS_AT_ONCE = 1 << 15
_NO_RANK = np.int32(2**31 - 1)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairRanks:
    """Hash table from a pair of token ids to the id, which is also the rank, of their union."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = {
            (ranks[token[:i]] << 32) | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self._pairs = pairs
        bits = max(4, len(pairs).bit_length() + 2)
        self._shift = np.uint64(64 - bits)
        self._keys = np.full((1 << bits) + 1, 2**64 - 1, np.uint64)
        self._ranks = np.full((1 << bits) + 1, _NO_RANK, np.int32)
        keys = np.fromiter(pairs, np.uint64, len(pairs))
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots, self._probes = self._slot(keys), 0
        while len(keys):  # place what fits, move the rest one slot on
            self._probes += 1
            order = np.flatnonzero(self._ranks[slots] == _NO_RANK)
            _, first = np.unique(slots[order], return_index=True)
            placed = order[first]
            self._keys[slots[placed]], self._ranks[slots[placed]] = keys[placed], values[placed]
            left = np.ones(len(keys), bool)
            left[placed] = False
            keys, values, slots = keys[left], values[left], (slots[left] + 1) % (1 << bits)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of every pair; the largest 32-bit number where the pair is none."""
        keys = ((left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)).ravel()
        slots = self._slot(keys)
        found = np.where(self._keys[slots] == keys, self._ranks[slots], _NO_RANK)
        open_ = np.flatnonzero((found == _NO_RANK) & (self._ranks[slots] != _NO_RANK))
        for _ in range(self._probes - 1):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) % (len(self._keys) - 1)
            at = slots[open_]
            hit = self._keys[at] == keys[open_]
            found[open_[hit]] = self._ranks[at[hit]]
            open_ = open_[~hit & (self._ranks[at] != _NO_RANK)]
        return found.reshape(left.shape)

    def one(self, left: int, right: int) -> int | None:
        return self._pairs.get((left << 32) | right)


class ByteBpe:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN) -> None:
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._pairs = PairRanks(ranks)
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._split = regex.compile(split_pattern)
        self._chunks = ChunkEncoder(self.encode_chunks)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each text."""
        return self._chunks.encode(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids.tolist()))

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = [self._split.findall(chunk) for chunk in chunks]
        distinct = list(dict.fromkeys(piece for found in pieces for piece in found))
        ids, lengths = self.encode_pieces([piece.encode() for piece in distinct])
        starts = np.cumsum(lengths) - lengths
        index = dict(zip(distinct, range(len(distinct))))
        at = np.fromiter((index[piece] for found in pieces for piece in found), np.int64)
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.concatenate([[0], np.cumsum(lengths[at])])[np.cumsum(counts)]
        return ids[spans(starts[at], lengths[at])], np.diff(ends, prepend=0)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge each piece by itself; ids in one array and the number of ids of each."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        whole = [self._ranks.get(piece) for piece in pieces]
        merged = np.array([rank is None for rank in whole], bool)
        lengths = np.ones(len(pieces), np.int64)
        low, parts, owners = 0, [], []
        single = np.flatnonzero(~merged)
        parts.append(np.array([whole[i] for i in single], np.int32))
        owners.append(single)
        for width in WIDTHS:
            rows = np.flatnonzero(merged & (sizes > low) & (sizes <= width))
            low = width
            for i in range(0, len(rows), ROWS_AT_ONCE):
                part = rows[i : i + ROWS_AT_ONCE]
                for row, ids in self._merge_matrix([pieces[r] for r in part], width):
                    count = (ids >= 0).sum(axis=1)
                    lengths[part[row]] = count
                    parts.append(ids[ids >= 0])
                    owners.append(np.repeat(part[row], count))
        for i in np.flatnonzero(merged & (sizes > low)):
            ids = self._merge_long(pieces[i])
            lengths[i] = len(ids)
            parts.append(ids)
            owners.append(np.full(len(ids), i))
        order = np.argsort(np.concatenate(owners), kind="stable")
        return np.concatenate(parts)[order].astype(np.uint32), lengths

    def _merge_matrix(self, pieces: list[bytes], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Finished rows as (row numbers, their ids padded with -1), round by round."""
        raw = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = np.where(np.arange(width) < sizes[:, None], self._bytes[raw.reshape(-1, width)], -1)
        ids = ids.astype(np.int32)
        rows = np.arange(len(pieces))
        ranks = self._pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            done = best == _NO_RANK
            if done.any():
                yield rows[done], ids[done]
                rows, ids, ranks, at, best = (x[~done] for x in (rows, ids, ranks, at, best))
                if not len(rows):
                    return
            line, columns = np.arange(len(rows)), np.arange(ids.shape[1])
            ids[line, at] = best
            ids = ids[columns != at[:, None] + 1].reshape(len(rows), -1)
            ranks = ranks[columns[:-1] != at[:, None]].reshape(len(rows), -1)
            if not ranks.shape[1]:
                yield rows, ids
                return
            # Only the pairs on either side of the merged token are new.
            before = np.flatnonzero(at > 0)
            ranks[before, at[before] - 1] = self._pair_ranks(ids[before, at[before] - 1], best[before])
            after = np.flatnonzero(at < ranks.shape[1])
            ranks[after, at[after]] = self._pair_ranks(best[after], ids[after, at[after] + 1])

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where((left >= 0) & (right >= 0), self._pairs.find(left, right), _NO_RANK)

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece: a heap of pairs over a linked list of tokens."""
        ids = self._bytes[np.frombuffer(piece, np.uint8)].tolist()
        following = [*range(1, len(ids)), -1]
        previous = [-1, *range(len(ids) - 1)]
        heap = [
            (rank, i, ids[i], ids[i + 1])
            for i in range(len(ids) - 1)
            if (rank := self._pairs.one(ids[i], ids[i + 1])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = following[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j] = rank, -1
            following[i] = k = following[j]
            if k >= 0:
                previous[k] = i
            for a, b in ((previous[i], i), (i, k)):
                if a >= 0 and b >= 0 and (new := self._pairs.one(ids[a], ids[b])) is not None:
                    heapq.heappush(heap, (new, a, ids[a], ids[b]))
        return np.array([i for i in ids if i >= 0], np.int32)


@lru_cache(maxsize=2)
def load_bpe(path: str) -> ByteBpe:
    """The encoder for a rank file, built once in each Python worker."""
    return ByteBpe(read_ranks(path))


def encode_documents(
    docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text", with_ids: bool = True
) -> DataFrame:
    """Encode every whole text, decode it again and return both with their digests.

    Returns ``key``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers), ``decoded_sha256`` and, if wanted, ``ids``. One row
    for each input row, repeated keys and texts included. A null text counts as
    empty and has no tokens. Other columns of ``docs`` are left out, so their names
    never clash. ``ranks_path`` must exist on every worker.
    """
    kind = docs.schema[key].dataType.simpleString()
    more = ", ids array<int>" if with_ids else ""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(ranks_path)
        for batch in text_slices(batches, "text"):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            ids, counts = bpe.encode(texts)
            ends = np.cumsum(counts)
            digests, decoded = [], []
            for end, count in zip(ends.tolist(), counts.tolist()):
                own = ids[end - count : end]
                digests.append(hashlib.sha256(own.astype("<u4", copy=False)).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(own)).hexdigest())
            columns = {
                "key": batch.column("key"),
                "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": pa.array(digests, pa.string()),
                "decoded_sha256": pa.array(decoded, pa.string()),
            }
            if with_ids:
                offsets = np.concatenate([[0], ends]).astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(
        encode, f"key {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string{more}"
    )
    return rows.withColumnRenamed("key", key)


def default_ranks(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
