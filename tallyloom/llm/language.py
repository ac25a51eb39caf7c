"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed byte trigrams, weighted by TF-IDF and scaled to
length one. The texts of each language are clustered into a few centroids, which
lets one language hold unlike kinds of text. A text gets the language of the
centroid with the largest cosine and is rejected where even that one is further
away than texts of its length lie from their centroids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import text_slices
from tallyloom.llm.samples import balanced_sample

FEATURES = 4096
CENTROIDS = 4
#: Most labelled texts of each language that the model is fitted on.
SAMPLE_PER_LANGUAGE = 1000
UNDETERMINED = "und"
#: Share of labelled pieces that may lie further off, and the part of their cosine that is asked for.
ORDINARY = 0.01
NEAREST_SHARE = 0.5
#: Texts are held to the distances of texts of their length, in classes that double. The last
#: class begins at 128 trigrams; beyond that a longer text does not come much nearer.
LENGTH_CLASSES = 8
_ROWS_AT_ONCE = 512
_ASCII_LETTER = re.compile("[A-Za-z]")
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigram_codes(text: str) -> np.ndarray:
    """Hashes of the trigrams of the words of a text in their order; none without a letter.

    ASCII digits, marks and layout count as one space between words, so they say
    nothing about the language.
    """
    words = text.lower().encode("utf-8", "ignore").translate(_LETTERS).split()
    data = np.frombuffer(b" %b " % b" ".join(words), np.uint8).astype(np.uint32)
    if len(data) < 3 or not (_ASCII_LETTER.search(text) or any(map(str.isalpha, text))):
        return np.zeros(0, np.uint32)
    return (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(32 - 12)


def counted(codes: list[np.ndarray]) -> np.ndarray:
    """How often each hash occurs, one row for each array of hashes."""
    out = np.zeros((len(codes), FEATURES), np.float32)
    for row, own in enumerate(codes):
        out[row] = np.bincount(own, minlength=FEATURES)
    return out


def trigram_counts(texts: list[str]) -> np.ndarray:
    """Counts of the hashed trigrams of each text."""
    return counted([trigram_codes(x) for x in texts])


def pieces(codes: np.ndarray) -> list[np.ndarray]:
    """From the middle of a text, one piece for each length class that it can fill."""
    sizes = [max(1, 3 << c >> 1) for c in range(LENGTH_CLASSES)]
    return [codes[(len(codes) - n) // 2 :][:n] for n in sizes if n <= len(codes)]


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with their languages, term weights, and the least cosine by length."""

    languages: list[str]
    centroids: np.ndarray
    owners: np.ndarray
    weights: np.ndarray
    least: np.ndarray

    def cosines(self, counts: np.ndarray) -> np.ndarray:
        """Of each row of trigram counts with each centroid."""
        return scaled(counts * self.weights) @ self.centroids.T

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine from 0 to 1, and whether the text is rejected."""
        languages: list[str] = []
        scores, rejected = np.zeros(len(texts)), np.ones(len(texts), bool)
        for i in range(0, len(texts), _ROWS_AT_ONCE):
            part = [x or "" for x in texts[i : i + _ROWS_AT_ONCE]]
            counts = trigram_counts(part)
            sizes = counts.sum(axis=1)
            known = (sizes > 0) & bool(len(self.languages))
            if not len(self.languages):
                languages += [UNDETERMINED] * len(part)
                continue
            cosines = self.cosines(counts)
            best = cosines.argmax(axis=1)
            top = cosines[np.arange(len(part)), best].clip(0, 1)
            languages += [self.languages[self.owners[b]] if k else UNDETERMINED for b, k in zip(best, known)]
            scores[i : i + len(part)] = np.where(known, top, 0)
            rejected[i : i + len(part)] = ~known | (top <= self.least[length_class(sizes)])
        return languages, scores, rejected


def scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def length_class(sizes: np.ndarray) -> np.ndarray:
    """0 for up to one trigram, then one class for each doubling; the last has no end."""
    return np.log2(np.maximum(sizes, 1)).astype(np.int64).clip(0, LENGTH_CLASSES - 1)


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
        sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``sample_per_language`` labelled texts of each language.

    Rows without a label, a text or a letter teach nothing. Only hashed counts reach
    the driver, so its memory does not depend on how long the texts are.
    """
    labelled = docs.where(docs[label].isNotNull() & docs[text].isNotNull())
    chosen = balanced_sample(labelled.select(docs[key].alias("k"), docs[label].alias("label")), "label", "k", sample_per_language)
    chosen = chosen.select("k", "label").distinct()
    rows = labelled.select(docs[key].alias("k"), docs[label].alias("label"), docs[text].alias("text")).join(
        F.broadcast(chosen), ["k", "label"], "left_semi"
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1_000_000):
            counts = trigram_counts(batch.column("text").to_pylist())
            shares = scaled(counts).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(counts.sum(axis=1).astype(np.int64)), pa.array([x.tobytes() for x in shares], pa.binary())],
                names=["label", "size", "counts"],
            )

    found = rows.mapInArrow(count, "label string, size bigint, counts binary").where("size > 0").collect()
    found.sort(key=lambda r: (r.label, r["size"], bytes(r.counts)))
    languages = sorted({r.label for r in found})
    vectors = np.array([np.frombuffer(r.counts, np.float16) for r in found], np.float32).reshape(len(found), FEATURES)
    labels = np.array([languages.index(r.label) for r in found], np.int64)
    weights = np.log((1 + len(found)) / (1 + (vectors > 0).sum(axis=0))).astype(np.float32) + np.float32(0.1)
    vectors = scaled(vectors * weights)
    centroids, owners = [], []
    for language in range(len(languages)):
        own = cluster(vectors[labels == language], CENTROIDS)
        centroids.append(own)
        owners += [language] * len(own)
    stacked = np.concatenate(centroids) if centroids else np.zeros((0, FEATURES), np.float32)
    model = LanguageModel(languages, stacked, np.array(owners, np.int64), weights, np.zeros(LENGTH_CLASSES))
    return replace(model, least=least_cosines(rows, model)) if len(found) else model


def least_cosines(rows: DataFrame, model: LanguageModel) -> np.ndarray:
    """For each length class the cosine that a text must exceed to count as a known language.

    It is a share of what nearly all pieces of that length reach, cut from the labelled
    texts. Classes longer than every labelled text take over the last value.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1_000_000):
            for text in batch.column("text").to_pylist():
                cut = pieces(trigram_codes(text))
                near = shared.value.cosines(counted(cut)).max(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(cut)), pa.int32()), pa.array(near.astype(np.float64))], names=["class", "cosine"])

    reached = rows.mapInArrow(measure, "class int, cosine double").groupBy("class").agg(
        F.percentile_approx("cosine", ORDINARY, 10000).alias("cosine"))
    least = np.zeros(LENGTH_CLASSES)
    for r in reached.orderBy("class").collect():
        least[r["class"] :] = r.cosine * NEAREST_SHARE
    return least


def cluster(vectors: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means; starts from the mean and then the texts furthest from what there is."""
    centroids = scaled(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(count, len(vectors)):
        furthest = (vectors @ centroids.T).max(axis=1).argmin()
        centroids = np.concatenate([centroids, vectors[furthest : furthest + 1]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = scaled(np.array([
            vectors[nearest == c].mean(axis=0) if (nearest == c).any() else centroids[c] for c in range(len(centroids))
        ]))
    return centroids


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` and ``rejected`` for every row, from its whole text.

    A text that is null or has no letter is ``und``, scores 0 and is rejected. Any
    other text gets the nearest language, even where it is rejected for its distance.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            languages, scores, rejected = shared.value.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(languages, pa.string()), pa.array(scores), pa.array(rejected)],
                names=["key", "lang_pred", "score", "rejected"],
            )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(predict, f"key {kind}, lang_pred string, score double, rejected boolean").withColumnRenamed("key", key)


def drop_rejected(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that are near to a known language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            yield batch.filter(pa.array(~shared.value.predict(batch.column(text).to_pylist())[2]))

    return docs.mapInArrow(keep, docs.schema)
