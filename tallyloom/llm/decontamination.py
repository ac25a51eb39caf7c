"""Find passages of benchmark questions and answers inside documents.

Texts are compared as words in lower case. Every run of ``WINDOW`` words of a
benchmark item is a pattern of one Aho-Corasick automaton, whose letters are whole
words, so a document is read once however many items there are. Hits are mapped
back to character offsets in the original text.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import text_slices

#: Consecutive words of an item that make a hit; a shorter item counts as a whole.
WINDOW = 10
#: Benchmark text in one automaton. Larger benchmarks are searched in several passes.
MOST_BENCHMARK_BYTES = 2_000_000

_LOWER = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_UNKNOWN = "\0"


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other non-ASCII characters, A-Z lowered."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()


class PassageFinder:
    """The automaton over the items, given as (id, text)."""

    def __init__(self, items: Iterable[tuple[str, str | None]]) -> None:
        self._letters: dict[bytes, str] = {}
        windows: dict[str, set[str]] = {}
        for item, text in items:
            coded = "".join(map(self._letter, words(text)))
            for i in range(max(1, len(coded) - WINDOW + 1) if coded else 0):
                windows.setdefault(coded[i : i + WINDOW], set()).add(item)
        self._automaton = ahocorasick.Automaton()
        for window, owners in windows.items():
            self._automaton.add_word(window, (len(window), frozenset(owners)))
        if windows:
            self._automaton.make_automaton()
        self._empty = not windows

    def _letter(self, word: bytes) -> str:
        number = len(self._letters) + 1
        return self._letters.setdefault(word, chr(number if number < 0xD800 else number + 0x800))

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, the runs of words hit as (first, behind the last), and the items."""
        own = words(text)
        runs: list[tuple[int, int]] = []
        items: set[str] = set()
        if not self._empty:
            coded = "".join(map(self._letters.get, own, repeat(_UNKNOWN)))
            for last, (length, owners) in self._automaton.iter(coded):
                runs.append((last + 1 - length, last + 1))
                items |= owners
        return len(own), merged(runs), items


def merged(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as runs that neither touch nor overlap."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


_built: dict[str, PassageFinder] = {}


def _finder(name: str, items: Broadcast) -> PassageFinder:
    """The automaton of a broadcast, kept by its worker until another one is asked for."""
    if name not in _built:
        _built.clear()
        _built[name] = PassageFinder(items.value)
    return _built[name]


def _blocks(benchmark: DataFrame, item: str, text: str, most_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The items in parts of about ``most_bytes``, so what is broadcast has a fixed size."""
    items = benchmark.select(
        F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, -(-size // most_bytes))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        yield [(row.item, row.text) for row in rows]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    most_bytes: int = MOST_BENCHMARK_BYTES,
) -> DataFrame:
    """Which words of each document lie in a benchmark passage, and whose passages they are.

    Returns ``key``, ``n_words``, ``n_hit``, ``items`` (ids as strings, sorted), ``spans``
    (start and end offsets of the hit passages in characters of the original text) and
    ``contaminated``, one row for each input row. A null or wordless text has no words
    and no hit. Items without words match nothing; items with equal passages are all
    named; a null item id is named as an empty string.
    """
    rows = docs.select(
        docs[key].alias("key"), docs[text].alias("text"), F.array().cast("array<struct<start: int, end: int>>").alias("runs"),
        F.array().cast("array<string>").alias("items"), F.lit(0).cast("bigint").alias("n_words"),
    )
    state = rows.schema

    def scanner(name: str, items: Broadcast):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = _finder(name, items)
            for batch in text_slices(batches, "text"):
                found = [finder.find(x) for x in batch.column("text").to_pylist()]
                before = zip(batch.column("runs").to_pylist(), batch.column("items").to_pylist())
                runs, names = [], []
                for (_, hits, owners), (old, known) in zip(found, before):
                    both = merged([*hits, *((r["start"], r["end"]) for r in old)])
                    runs.append([{"start": a, "end": b} for a, b in both])
                    names.append(sorted(owners.union(known)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), batch.column("text"), pa.array(runs, batch.schema.field("runs").type),
                     pa.array(names, pa.list_(pa.string())), pa.array([n for n, _, _ in found], pa.int64())],
                    names=batch.schema.names,
                )

        return scan

    for block in _blocks(benchmark, item, item_text, most_bytes):
        rows = rows.mapInArrow(scanner(uuid.uuid4().hex, docs.sparkSession.sparkContext.broadcast(block)), state)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for text_, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                at = [m.span() for m in _WORD.finditer(text_)] if runs else []
                spans.append([{"start": at[r["start"]][0], "end": at[r["end"] - 1][1]} for r in runs])
            hit = [sum(r["end"] - r["start"] for r in runs) for runs in batch.column("runs").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("n_words"), pa.array(hit, pa.int64()), batch.column("items"),
                 pa.array(spans, batch.schema.field("runs").type), pa.array([n > 0 for n in hit])],
                names=["key", "n_words", "n_hit", "items", "spans", "contaminated"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(
        locate,
        f"key {kind}, n_words bigint, n_hit bigint, items array<string>, "
        "spans array<struct<start: int, end: int>>, contaminated boolean",
    ).withColumnRenamed("key", key)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
    item_text: str = "text", most_bytes: int = MOST_BENCHMARK_BYTES,
) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text holds no benchmark passage."""

    def keeper(name: str, items: Broadcast):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = _finder(name, items)
            for batch in batches:
                yield batch.filter(pa.array([not finder.find(x)[1] for x in batch.column(text).to_pylist()], pa.bool_()))

        return keep

    schema = docs.schema
    for block in _blocks(benchmark, item, item_text, most_bytes):
        docs = docs.mapInArrow(keeper(uuid.uuid4().hex, docs.sparkSession.sparkContext.broadcast(block)), schema)
    return docs
