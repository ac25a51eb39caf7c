"""Whiten embeddings: project them on their main components, each scaled to variance one.

Entries are rounded down to steps of 1 / 64, so that the scatter of all distinct vectors is
a matrix of integers and known exactly, however many tasks add to it and in whatever order.
Its eigenvalues come from its characteristic polynomial (see ``exact_spectrum``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.exact_spectrum import largest_components
from tallyloom.llm.tables import written

STEPS = 64
_LARGEST = 2.0**62  # entries beyond it count as this large
_DIGIT = 16
_ROWS_AT_ONCE = 1 << 16


def whole_steps(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors of a column, and their entries in steps, one row a vector.

    A vector that is null, empty, or holds a null, infinite or undefined entry is not usable.
    """
    sizes = np.array(column.value_lengths().fill_null(0), np.int64)
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    usable = sizes > 0
    usable[owners[~np.isfinite(entries)]] = False
    lengths = np.unique(sizes[usable])
    if len(lengths) > 1:
        raise ValueError(f"vectors of different lengths: {lengths.tolist()}")
    own = entries[usable[owners]].reshape(int(usable.sum()), -1)
    return np.flatnonzero(usable), np.floor(own * STEPS).clip(-_LARGEST, _LARGEST).astype(np.int64)


def _packed(rows: np.ndarray) -> list[bytes]:
    """Each row in 2 or 8 bytes an entry, the same bytes for the same entries."""
    narrow = (np.abs(rows) < 1 << 15).all(axis=1)
    return [(row.astype("<i2") if small else row).tobytes() for row, small in zip(rows, narrow)]


def _unpacked(column: pa.Array, size: int) -> np.ndarray:
    values = column.to_pylist()
    return np.array([np.frombuffer(x, "<i2" if len(x) == 2 * size else "<i8") for x in values], np.int64).reshape(len(values), size)


def products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of the products of every two columns, as Python integers.

    Entries are cut into digits of 16 bits, whose products add up exactly in floating point.
    """
    digits, rest = [], rows
    while True:
        last = rest if (np.abs(rest) < 1 << _DIGIT).all() else rest & ((1 << _DIGIT) - 1)
        digits.append(last.astype(np.float64))
        if last is rest:
            break
        rest = rest >> _DIGIT
    total = np.zeros((rows.shape[1],) * 2, object)
    for i, a in enumerate(digits):
        for j, b in enumerate(digits):
            total += (a.T @ b).astype(np.int64).astype(object) << _DIGIT * (i + j)
    return total


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: number of distinct vectors, their sums in steps, and the components."""

    count: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: list[Fraction]
    trace: Fraction

    def apply(self, rows: np.ndarray) -> tuple[np.ndarray, list[int | None]]:
        """Whitened entries, and the sum of squares of ``count`` times each entry less its sum, if 64 bits hold it."""
        largest = self.count * int(np.abs(rows).max(initial=0)) + max(map(abs, self.sums.tolist()), default=0)
        kind = np.int64 if largest**2 * rows.shape[1] < 2**63 else object
        apart = rows.astype(kind) * self.count - self.sums.astype(kind)
        squares = [x if x < 2**63 else None for x in (apart * apart).sum(axis=1).tolist()]
        scale = np.sqrt([float(v) for v in self.variances])
        return (apart.astype(np.float64) / self.count) @ (self.vectors / scale), squares


def fit(vectors: DataFrame, vector: str = "embedding", most: int = 16) -> tuple[Whitening, DataFrame]:
    """The whitening for the distinct vectors of a table, and these vectors, packed.

    There are as many components as positive variances, ``most`` at most. Vectors that are not
    usable (see :func:`whole_steps`) are left out; all others must have one length.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, rows = whole_steps(batch.column("vector"))
            yield pa.RecordBatch.from_pydict({
                "size": pa.array(np.full(len(rows), rows.shape[1]), pa.int32()), "steps": pa.array(_packed(rows), pa.binary())})

    steps = vectors.select(F.col(vector).alias("vector")).mapInArrow(pack, "size int, steps binary")
    distinct = written(steps.distinct(), "distinct-vectors")
    lengths = [r["size"] for r in distinct.select("size").distinct().limit(2).collect()]
    if len(lengths) > 1:
        raise ValueError(f"vectors of different lengths: {sorted(lengths)}")
    size = lengths[0] if lengths else 0

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A column of ones makes the products hold the number of vectors and their sums too.
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            for i in range(0, batch.num_rows, _ROWS_AT_ONCE):
                rows = _unpacked(batch.column("steps").slice(i, _ROWS_AT_ONCE), size)
                total += products(np.insert(rows, 0, 1, axis=1))
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": pa.array([str(x) for x in total.ravel()])})

    parts = distinct.select("steps").mapInArrow(add, "place bigint, value string")
    sums = parts.groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    total = np.zeros((size + 1, size + 1), object)
    for row in sums:  # one row for each two dimensions
        total[divmod(row.place, size + 1)] = int(row.value)
    count, own = int(total[0, 0]), total[0, 1:]
    scatter = total[1:, 1:] * count - np.outer(own, own)
    values, found = largest_components(vectors.sparkSession, scatter, most)
    square = max(1, count) ** 2
    return Whitening(count, own, found, [v / square for v in values], Fraction(int(np.trace(scatter)), square)), distinct


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened distinct vectors and the identity."""
    size, width = len(model.sums), len(model.variances) + 1
    shared = distinct.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            own = np.insert(shared.value.apply(_unpacked(batch.column("steps"), size))[0], 0, 1, axis=1)
            total += own.T @ own
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    rows = distinct.select("steps").mapInArrow(add, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    total = np.array([r.value for r in sorted(rows, key=lambda r: r.place)]).reshape(width, width) / model.count
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(width - 1)).max())


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", most: int = 16) -> DataFrame:
    """One row for each usable vector and component, from the largest variance down.

    Returns ``key``, ``component`` (from 1), ``n`` (distinct vectors), ``deviation`` (n times each
    entry less the sum of that entry, squared and added up over the dimensions; NULL beyond 64
    bits), ``whitened``, ``explained`` (share of the component in the whole variance) and
    ``identity_error``. Repeated vectors are fitted once but each returned. A table whose
    vectors are all equal has no component and gives no row.
    """
    model, distinct = fit(vectors, vector, most)
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"key {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if not model.variances:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    error = identity_error(distinct, model)
    explained = np.array([float(v / model.trace) for v in model.variances])
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, rows = whole_steps(batch.column("vector"))
            if not len(places):
                continue
            whitened, squares = shared.value.apply(rows)
            each, width = np.repeat(np.arange(len(rows)), whitened.shape[1]), whitened.shape[1]
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key").take(pa.array(places[each])),
                "component": pa.array(np.tile(np.arange(1, width + 1), len(rows)), pa.int32()),
                "n": np.full(len(each), shared.value.count),
                "deviation": pa.array(squares, pa.int64()).take(pa.array(each)),
                "whitened": whitened.ravel(),
                "explained": np.tile(explained, len(rows)),
                "identity_error": np.full(len(each), error),
            })

    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    return rows.mapInArrow(project, schema).withColumnRenamed("key", key)
