"""Split a corpus into shards of nearly equal size with a k-d tree.

The tree works on metadata of each text: its length and its bytes per character,
which tells scripts and languages apart. A part that is to hold several shards is
cut along the dimension in which it is widest, at the value that leaves each side
its share of the bytes. All parts of one depth are cut together, by histograms
that tasks sum up and that are refined around the cut, so the driver sees a fixed
number of sums and never a document.

Rows of equal texts lie in the same place, so a cut goes around them, unless they
weigh more than the allowed difference between shards; then it goes through them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.tables import written

ROW_BYTES = 16
#: A place is five digits of ten bits: the dimension, two of the text, two of the row.
_DIGIT, _DIGITS = 10, 5
#: Parts of a shard's bytes by which a cut may miss its aim.
TOLERANCE = 0.01
_SLOT_PARTS = 256


@dataclass(frozen=True)
class Cut:
    """Rows of the part that begins with shard ``first`` go on to ``middle`` from ``place`` on."""

    first: int
    middle: int
    dimension: int
    place: int


def assigned(places: np.ndarray, cuts: list[Cut]) -> np.ndarray:
    """First shard of the part in which each row lies."""
    shards = np.zeros(len(places), np.int64)
    for cut in cuts:
        shards[(shards == cut.first) & (places[:, cut.dimension] >= cut.place)] = cut.middle
    return shards


def _places(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(name).to_numpy() for name in ("place0", "place1")], axis=1)


def _histogram(rows: DataFrame, cuts: list[Cut], wanted: dict[int, list[tuple[int, int, int]]]) -> dict[tuple[int, int], np.ndarray]:
    """Bytes by next digit, for (dimension, leading digits, their number) of each wanted part."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {(first, d): np.zeros(1 << _DIGIT) for first, asked in wanted.items() for d, _, _ in asked}
        for batch in batches:
            places, sizes = _places(batch), batch.column("size").to_numpy()
            shards = assigned(places, cuts)
            for first, asked in wanted.items():
                own = shards == first
                for d, lead, known in asked:
                    digits = places[own, d] >> (_DIGIT * (_DIGITS - 1 - known))
                    here = digits >> _DIGIT == lead
                    sums[first, d] += np.bincount(digits[here] & ((1 << _DIGIT) - 1), sizes[own][here], 1 << _DIGIT)
        keys = [(first, d, digit, total[digit]) for (first, d), total in sums.items() for digit in np.flatnonzero(total).tolist()]
        columns = list(zip(*keys)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.float64())], names=["first", "d", "digit", "n"]
        )

    found = {(first, d): np.zeros(1 << _DIGIT) for first, asked in wanted.items() for d, _, _ in asked}
    parts = rows.mapInArrow(count, "first bigint, d bigint, digit bigint, n double")
    for r in parts.groupBy("first", "d", "digit").agg(F.sum("n").alias("n")).collect():
        found[r["first"], r.d][r.digit] = r.n
    return found


def grow_tree(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[Cut]:
    """The cuts that divide ``rows`` (size, place0, place1) into ``shards`` parts."""
    cuts: list[Cut] = []
    parts = {0: shards}  # first shard of each part and the one behind its last
    while parts := {first: end for first, end in parts.items() if end - first > 1}:
        sums = _histogram(rows, cuts, {first: [(0, 0, 0), (1, 0, 0)] for first in parts})
        search = {}
        for first, end in parts.items():
            widths = [np.ptp(np.flatnonzero(sums[first, d])) if sums[first, d].any() else 0 for d in (0, 1)]
            d = int(np.argmax(widths))
            total = sums[first, d].sum()
            search[first] = {"d": d, "aim": total * ((end - first) // 2) / (end - first), "lead": 0, "known": 0,
                             "slack": tolerance * total / (end - first), "sums": sums[first, d]}
        new: dict[int, tuple[int, int]] = {}
        while search:
            for first, s in list(search.items()):
                below = np.concatenate([[0], np.cumsum(s["sums"])])
                digit = int(np.abs(below - s["aim"]).argmin())  # the cut between two digits nearest the aim
                last = s["known"] == _DIGITS - 1
                if abs(below[digit] - s["aim"]) <= s["slack"] or last:
                    place = ((s["lead"] << _DIGIT) + digit) << (_DIGIT * (_DIGITS - 1 - s["known"]))
                    new[first] = (s["d"], place)
                    search.pop(first)
                else:  # look into the digit in which the aim lies
                    digit = int(np.searchsorted(below, s["aim"], side="right")) - 1
                    digit = min(digit, (1 << _DIGIT) - 1)
                    s.update(aim=s["aim"] - below[digit], lead=(s["lead"] << _DIGIT) + digit, known=s["known"] + 1)
            if search:
                sums = _histogram(rows, cuts, {first: [(s["d"], s["lead"], s["known"])] for first, s in search.items()})
                for first, s in search.items():
                    s["sums"] = sums[first, s["d"]]
        following = {}
        for first, end in parts.items():
            middle = first + (end - first) // 2
            cuts.append(Cut(first, middle, *new[first]))
            following |= {first: middle, middle: end}
        parts = following
    return cuts


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row.

    ``size`` is the text's UTF-8 bytes and 16 for the row; a null text has no bytes and
    the checksum of an empty one. ``slot`` numbers the rows of a shard from 0 without
    gaps. Repeated rows each get a slot. With fewer rows than shards some stay empty.
    """
    body = F.coalesce(docs[text], F.lit("")).cast("binary")
    length = F.octet_length(body)
    letters = F.greatest(F.char_length(F.coalesce(docs[text], F.lit(""))), F.lit(1))
    top = (1 << _DIGIT) - 1
    by_length = F.least(F.lit(top), (F.log2(length + 1) * 32).cast("bigint"))
    by_script = F.least(F.lit(top), F.greatest(F.lit(0), ((length / letters - 1) * 341).cast("bigint")))
    same = F.shiftrightunsigned(F.xxhash64(body), 44)
    own = F.shiftrightunsigned(F.xxhash64(docs[key], F.monotonically_increasing_id()), 44)
    rest = F.shiftleft(same, 2 * _DIGIT) + own
    rows = written(
        docs.select(
            docs[key].alias("key"), (length + ROW_BYTES).cast("bigint").alias("size"), F.crc32(body).alias("text_crc32"),
            (F.shiftleft(by_length, 4 * _DIGIT) + rest).alias("place0"), (F.shiftleft(by_script, 4 * _DIGIT) + rest).alias("place1"),
        ),
        "shard-places",
    )
    cuts = grow_tree(rows.select("size", "place0", "place1"), shards)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in ("key", "size", "text_crc32")), pa.array(assigned(_places(batch), cuts).astype(np.int32)),
                 pa.array((batch.column("place0").to_numpy() % _SLOT_PARTS).astype(np.int32))],
                names=["key", "size", "text_crc32", "shard", "part"],
            )

    kind = docs.schema[key].dataType.simpleString()
    placed = rows.mapInArrow(place, f"key {kind}, size bigint, text_crc32 bigint, shard int, part int")
    # Rows are numbered within small parts of a shard, then moved behind the parts before.
    order = Window.partitionBy("shard", "part").orderBy("key")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "part").count()
    offsets = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    return (
        placed.withColumn("slot", F.row_number().over(order) - 1)
        .join(F.broadcast(offsets), ["shard", "part"])  # shards * 256 rows at most
        .select(F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("slot") + F.col("offset")).cast("bigint").alias("slot"))
    )
