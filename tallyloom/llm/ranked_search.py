"""Rank all documents for each of many queries at once, sharing work between the queries.

A document scores, for each occurrence of a term in a query, the term's weight times a share
that grows with the term's occurrences in the document and falls with the document's length.
Queries have terms in common, so sets of terms that several queries share are mined first.
They form a graph in which every set is the union of two smaller ones or of two terms. For a
batch of documents the partial score of each set is added up once and used by every larger
set and query above it.

All scores are integers, so they do not depend on how documents are dealt to tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.batches import text_slices, word_hashes
from tallyloom.llm.tables import written

#: Text of the queries that are answered in one pass over the documents.
BLOCK_BYTES = 8_000_000
#: Partial scores that a task holds at a time.
_CELLS = 4_000_000
_HELD = 200_000
_BUCKETS = 32
#: Terms are runs of ASCII letters, digits and all bytes beyond ASCII; A-Z count as a-z.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint64)


@dataclass(frozen=True)
class QueryGraph:
    """Shared sets of terms. Nodes 0 to ``terms`` - 1 are terms, each later one joins two earlier nodes.

    ``levels`` holds the two parts of the nodes of each level. Query i is the sum of the nodes
    ``nodes[begins[i]:begins[i + 1]]``.
    """

    terms: int
    levels: list[tuple[np.ndarray, np.ndarray]]
    nodes: np.ndarray
    begins: np.ndarray

    @property
    def size(self) -> int:
        return self.terms + sum(len(left) for left, _ in self.levels)

    def totals(self, scores: np.ndarray) -> np.ndarray:
        """Scores of all queries (rows) from the scores of all terms, one column a document."""
        own = np.zeros((self.size, scores.shape[1]), np.int64)
        own[: self.terms] = scores
        at = self.terms
        for left, right in self.levels:
            np.add(own[left], own[right], out=own[at : at + len(left)])
            at += len(left)
        return np.add.reduceat(own[self.nodes], self.begins[:-1], axis=0)


def shared_sets(queries: list[np.ndarray], terms: int) -> QueryGraph:
    """Mine the sets of terms that queries share; every query has one term at least.

    Terms stand in falling order of the queries that use them, which brings common ones
    together. In each round the most frequent pairs of neighbours become nodes.
    """
    sizes = np.fromiter(map(len, queries), np.int64, len(queries))
    owners, nodes = np.repeat(np.arange(len(queries)), sizes), np.concatenate(queries)
    used = np.bincount(nodes, minlength=terms)
    order = np.lexsort((nodes, -used[nodes], owners))
    nodes, levels, made = nodes[order].astype(np.int64), [], terms
    while len(nodes) > 1:
        pairs = np.where(owners[1:] == owners[:-1], nodes[:-1] * made + nodes[1:], -1)
        distinct, places, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        counts[distinct < 0] = 0
        # A place for each distinct pair by frequency; a pair that occurs once is not worth a node.
        rank = np.empty(len(distinct), np.int64)
        rank[np.argsort(counts, kind="stable")] = np.arange(1, len(distinct) + 1)
        value = np.pad(np.where(counts > 1, rank, 0)[places], 1)
        chosen = np.flatnonzero((value[1:-1] > value[:-2]) & (value[1:-1] >= value[2:]))
        if not len(chosen):
            break
        new, at = np.unique(pairs[chosen], return_inverse=True)
        levels.append((new // made, new % made))
        nodes[chosen] = made + at
        made += len(new)
        nodes, owners = np.delete(nodes, chosen + 1), np.delete(owners, chosen + 1)
    return QueryGraph(terms, levels, nodes, np.searchsorted(owners, np.arange(len(queries) + 1)))


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``key``, ``n`` (terms of the text, repeats included), and which terms of a vocabulary it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in text_slices(batches, "text", 2_000_000):
            hashes, sizes = word_hashes(batch.column("text"), _LETTERS)
            at = np.searchsorted(known, hashes).clip(max=len(known) - 1)
            hit = known[at] == hashes
            cells, counts = np.unique(np.repeat(np.arange(len(sizes)), sizes)[hit] * len(known) + at[hit], return_counts=True)
            offsets = np.searchsorted(cells, np.arange(len(sizes) + 1) * len(known)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"), "n": sizes.astype(np.int64),
                "terms": pa.ListArray.from_arrays(offsets, pa.array((cells % len(known)).astype(np.int32))),
                "counts": pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64)))})

    return docs.mapInArrow(count, "key bigint, n bigint, terms array<int>, counts array<bigint>")


def term_weights(counted: DataFrame, terms: int) -> tuple[np.ndarray, int, int]:
    """The weight of each term, the number of documents with a term, and the number of all their terms."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(terms, np.int64)
        for batch in batches:
            found += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=terms)
        yield pa.RecordBatch.from_pydict({"term": np.arange(terms), "n": found})

    documents, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    having = np.zeros(terms, np.int64)
    for row in counted.select("terms").mapInArrow(add, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        having[row.term] = row.n  # one row for each term of the queries
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in having.tolist()]
    return np.array(weights, np.int64), documents, total


class _Best:
    """The highest-scoring documents of each query among those seen; null keys come last in ties."""

    def __init__(self, queries: int, most: int) -> None:
        self._most = most
        self._least = np.ones(queries, np.int64)  # no score below it can be among the best
        self._parts: list[np.ndarray] = []
        self._held = 0

    def add(self, totals: np.ndarray, keys: np.ndarray, missing: np.ndarray) -> None:
        query, column = np.nonzero(totals >= self._least[:, None])
        self._parts.append(np.stack([query, totals[query, column], keys[column], missing[column]]))
        self._held += len(query)
        if self._held > _HELD:
            self.kept()

    def kept(self) -> np.ndarray:
        """Rows of query, score, key and whether the key is null, as columns."""
        own = np.concatenate([np.zeros((4, 0), np.int64), *self._parts], axis=1)
        own = own[:, np.lexsort((own[2], own[3], -own[1], own[0]))]
        place = np.arange(own.shape[1]) - np.searchsorted(own[0], own[0])
        last = own[:, place == self._most - 1]
        self._least[last[0]] = last[1]
        own = own[:, place < self._most]
        self._parts, self._held = [own], 0
        return own


def _ranked_block(docs: DataFrame, queries: dict, kind: str, most: int) -> DataFrame:
    """The best documents of each task for queries given as name and term hashes."""
    vocabulary = np.unique(np.concatenate(list(queries.values())))
    graph = shared_sets([np.searchsorted(vocabulary, own) for own in queries.values()], len(vocabulary))
    counted = written(term_counts(docs, vocabulary), "term-counts")
    weights, documents, total = term_weights(counted, len(vocabulary))
    shared = docs.sparkSession.sparkContext.broadcast((graph, weights, list(queries)))
    at_once = max(1, _CELLS // (graph.size + len(graph.nodes)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, weights, names = shared.value
        best = _Best(len(names), most)
        for whole in batches:
            for start in range(0, whole.num_rows, at_once):
                batch = whole.slice(start, at_once)
                sizes = batch.column("terms").value_lengths().to_numpy()
                column, term = np.repeat(np.arange(len(sizes)), sizes), batch.column("terms").flatten().to_numpy()
                often = batch.column("counts").flatten().to_numpy()
                length = 100 - 25 + 25 * batch.column("n").to_numpy() * documents // max(1, total)
                scores = np.zeros((len(weights), len(sizes)), np.int64)
                scores[term, column] = weights[term] * (1_000_000_000 * often // (1000 * often + 12 * length[column]))
                keys = batch.column("key")
                best.add(graph.totals(scores), keys.fill_null(0).to_numpy(), keys.is_null().to_numpy(zero_copy_only=False))
        query, score, key, missing = best.kept()
        yield pa.RecordBatch.from_pydict({
            "item": pa.array([names[i] for i in query.tolist()]), "score": score, "key": pa.array(key, mask=missing.astype(bool))})

    return counted.mapInArrow(score, f"item {kind}, score bigint, key bigint")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 20, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each item its ``most`` best documents: ``item``, ``rank`` from 1, ``key`` and ``score``.

    Only documents with a score above 0 count; equal scores rank by ascending key, null keys
    last. Texts that share an item id are one query; a repeated row of ``items`` counts once.
    Items without a term, and null texts, give no row. Keys are integers. All items are answered
    in one pass over the documents unless their text exceeds ``block_bytes``.
    """
    kind = items.schema[item].dataType.simpleString()
    rows = docs.select(docs[key].cast("bigint").alias("key"), docs[text].alias("text"))
    asked = items.select(items[item].alias("item"), items[item_text].alias("text")).where("text IS NOT NULL").distinct()
    size = asked.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = []
    for block in range(blocks):
        queries: dict = {}
        own = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()  # bounded by the block
        hashes, sizes = word_hashes(pa.array([r.text for r in own], pa.string()), _LETTERS)
        for r, count, end in zip(own, sizes.tolist(), np.cumsum(sizes).tolist()):
            if count:
                queries[r["item"]] = np.append(queries.get(r["item"], hashes[:0]), hashes[end - count : end])
        if queries:
            found.append(_ranked_block(rows, queries, kind, most))
    if not found:
        found = [docs.sparkSession.createDataFrame([], f"item {kind}, score bigint, key bigint")]
    best = reduce(DataFrame.union, found).withColumn("bucket", F.pmod(F.xxhash64("key", "score"), F.lit(_BUCKETS)))
    # Each task has passed on its own best; buckets keep the rest of the choice spread over tasks.
    order = [F.desc("score"), F.asc_nulls_last("key")]
    for groups in (["item", "bucket"], ["item"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= most)
    return best.select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")
