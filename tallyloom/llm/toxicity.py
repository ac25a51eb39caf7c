"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled texts, one of what sets toxic text
apart and one of ordinary text. A window, which is one word, is compressed with both:
the more shorter the toxic dictionary makes it, the more toxic the window. How far the
windows of a text lean that way is turned into a probability that is calibrated on
labelled texts the dictionaries have not seen.

A word has few bytes for a compressor to save, so every byte is first written as
three; a word found in a dictionary then stands out from one pieced together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import text_slices
from tallyloom.llm.samples import balanced_sample, fold

#: Most labelled texts of each class that the dictionaries and the calibration use.
SAMPLE_PER_CLASS = 6000
DICTIONARY_BYTES = 1 << 16
#: Standard errors by which a word's share of toxic texts must exceed that of ordinary ones.
LEAST_CONTRAST = 8.0
THRESHOLD = 0.3
_MARKS = b".,;:!?*%$&#|()\"'[]{}<>-_"
_WIDE = [bytes(x) for x in np.random.default_rng(0).integers(0, 256, (256, 3), dtype=np.uint8)]
_MOST_WORDS = 500_000


def windows(text: str | None) -> set[bytes]:
    """The distinct words of a text in lower case, without marks around them, between spaces."""
    found = {word.strip(_MARKS) for word in (text or "").lower().encode("utf-8", "ignore").split()}
    return {b" %b " % word for word in found if len(word) > 2}


def widened(window: bytes) -> bytes:
    return b"".join(map(_WIDE.__getitem__, window))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, min_match=4, write_content_size=False, write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS
    )
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


class CompressionDistance:
    """Bytes that the toxic dictionary saves on a window over the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        # zstandard wants eight bytes of raw dictionary content at least.
        self._toxic, self._ordinary = (_compressor(x.ljust(8, b"\0")) for x in (toxic, ordinary))
        self._known: dict[bytes, int] = {}

    def features(self, text: str | None) -> np.ndarray:
        """The three largest savings, the sum of notable ones by the root of the length, and 1."""
        if len(self._known) > _MOST_WORDS:
            self._known.clear()
        own, known = windows(text), self._known
        for window in own.difference(known):
            wide = widened(window)
            known[window] = len(self._ordinary.compress(wide)) - len(self._toxic.compress(wide))
        saved = np.sort(np.fromiter((known[w] for w in own), np.float64, len(own)))[::-1].clip(0)
        top = np.zeros(3)
        top[: min(3, len(saved))] = saved[:3]
        return np.array([*top / 10, np.maximum(saved - 5, 0).sum() / 10 / max(1, len(saved)) ** 0.5, 1.0])


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    calibration: np.ndarray


def _word_shares(texts: DataFrame) -> DataFrame:
    """In how many toxic and ordinary texts each word stands; equal texts count once."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2_000_000):
            words, toxic = [], []
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                own = windows(text)
                words += own
                toxic += [label] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(toxic, pa.int64())], names=["word", "toxic"])

    pairs = texts.select("text", "toxic").mapInArrow(split, "word binary, toxic bigint")
    return pairs.groupBy("word").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on at most ``sample_per_class`` texts labelled 1 and as many labelled 0.

    Two thirds of them make the dictionaries, one third the calibration. Rows without
    a key, label or text teach nothing.
    """
    marked = labels.where(labels[label].isin(0, 1) & labels[key].isNotNull())
    marked = marked.groupBy(marked[key].alias("k")).agg(F.max(marked[label]).cast("bigint").alias("toxic"))
    candidates = docs.where(docs[text].isNotNull()).select(docs[key].alias("k")).distinct().join(marked, "k")
    chosen = F.broadcast(balanced_sample(candidates, "toxic", "k", sample_per_class))
    rows = docs.where(docs[text].isNotNull()).select(docs[key].alias("k"), docs[text].alias("text")).join(chosen, "k")
    rows = rows.groupBy(F.xxhash64("text").alias("same"), "toxic").agg(F.min(F.struct("k", "text")).alias("first"))
    rows = rows.select("first.*", "toxic").withColumn("part", fold("k", 3)).persist()
    sizes = {r.toxic: r["count"] for r in rows.where("part > 0").groupBy("toxic").count().collect()}
    na, nb = max(1, sizes.get(1, 0)), max(1, sizes.get(0, 0))
    words = _word_shares(rows.where("part > 0")).persist()
    share = (F.col("a") + F.col("b")) / F.lit(na + nb)
    error = F.sqrt(share * (1 - share) * F.lit(1 / na + 1 / nb) + 1e-12)
    contrast = (F.col("a") / na - F.col("b") / nb) / error
    most = DICTIONARY_BYTES // 9
    toxic = words.where("a >= 3").withColumn("z", contrast).where(F.col("z") > LEAST_CONTRAST).orderBy(F.desc("z"), "word").limit(most).collect()
    if not toxic:  # too few labelled texts for such contrast: what is most typical then
        toxic = words.where("b = 0").orderBy(F.desc("a"), "word").limit(20).collect()
    ordinary = words.where("b > 0").orderBy(F.desc("b"), "word").limit(most).collect()
    # The best words come last, where a match costs least.
    contents = [b"".join(widened(bytes(r.word)) for r in reversed(x))[-DICTIONARY_BYTES:] for x in (toxic, ordinary)]
    model = ToxicityModel(*contents, np.zeros(5))
    seen = score_features(rows.where("part = 0").select("k", "text", "toxic"), model).collect()
    words.unpersist()
    rows.unpersist()
    features = np.array([r.features for r in seen]).reshape(len(seen), 5)
    return ToxicityModel(*contents, calibrate(features, np.array([r.toxic for r in seen], np.float64), na, nb))


def score_features(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance = CompressionDistance(shared.value.toxic, shared.value.ordinary)
        for batch in text_slices(batches, "text"):
            found = [distance.features(x).tolist() for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.float64()))], names=["toxic", "features"])

    return rows.mapInArrow(measure, "toxic bigint, features array<double>")


def calibrate(features: np.ndarray, toxic: np.ndarray, na: int, nb: int) -> np.ndarray:
    """Logistic regression by Newton steps, slightly damped; the base rate if there is one class."""
    weights = np.zeros(5)
    if len(set(toxic.tolist())) < 2:
        weights[-1] = np.log(na / nb)
        return weights
    damping = np.diag([0.1, 0.1, 0.1, 0.1, 1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-(features @ weights).clip(-30, 30)))
        slope = features.T @ (toxic - p) - damping @ weights
        weights += np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + damping, slope)
    return weights


def score(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``key``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for every row.

    Whole texts are scored. A null or empty text gets the score of a text without any
    toxic window.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance = CompressionDistance(shared.value.toxic, shared.value.ordinary)
        for batch in text_slices(batches, "text"):
            features = np.array([distance.features(x) for x in batch.column("text").to_pylist()])
            scores = 1 / (1 + np.exp(-(features @ shared.value.calibration).clip(-30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                names=["key", "score", "predicted"],
            )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(rate, f"key {kind}, score double, predicted int").withColumnRenamed("key", key)
