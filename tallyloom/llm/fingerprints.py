"""Fingerprints of documents: the smallest hashes of their word shingles.

A fingerprint holds the ``SIZE`` smallest distinct hashes of the runs of five words of a
text. Two fingerprints tell how much two texts resemble each other, how much of one lies
in the other, and how many distinct runs a text has; fingerprints of parts merge into that
of the whole. All functions here build column expressions or join-free aggregates, so the
work stays in Spark's own operators.

Words stand between white space; case is ignored. A text of fewer than five words is one
run as a whole. Null, empty and wordless texts have an empty fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes in a fingerprint. Resemblance is estimated to about 0.5 / sqrt(SIZE).
SIZE = 128
WORDS = 5
_HASH_BITS = 48
_SPACES = "[ \t\n\r\f\x0b]+"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column | str, size: int = SIZE, words: int = WORDS) -> Column:
    """The ``size`` smallest shingle hashes of a text in ascending order, each below 2 ** 48."""
    text = F.col(text) if isinstance(text, str) else text
    pieces = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _SPACES), "")
    hashes = F.transform(pieces, lambda word: F.xxhash64(word))

    def runs(own: Column) -> Column:
        def run(_: Column, at: Column) -> Column:
            return F.xxhash64(*[F.get(own, at + i) for i in range(words)])  # nulls past the end add nothing

        complete = F.slice(F.transform(own, run), 1, F.greatest(F.size(own) - (words - 1), F.lit(1)))
        return F.transform(complete, lambda x: F.shiftrightunsigned(x, 64 - _HASH_BITS))

    return F.slice(F.sort_array(F.array_distinct(_with(hashes, runs))), 1, size)


def to_text(own: Column) -> Column:
    """A fingerprint as one string of 12 hexadecimal digits for each hash."""
    return F.array_join(F.transform(own, lambda x: F.lpad(F.lower(F.hex(x)), _HASH_BITS // 4, "0")), "")


def from_text(text: Column) -> Column:
    """The fingerprint that :func:`to_text` wrote."""
    digits = _HASH_BITS // 4
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)), F.lit(digits))
    hashes = F.transform(starts, lambda i: F.conv(F.substring(text, i, F.lit(digits)), 16, 10).cast("bigint"))
    return F.when(text == "", F.array().cast("array<bigint>")).otherwise(hashes)


def merge(one: Column, other: Column, size: int = SIZE) -> Column:
    """The fingerprint of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(one, other)), 1, size)


def resemblance(one: Column, other: Column, size: int = SIZE) -> Column:
    """Estimated share of the runs of both texts together that stand in each; 1 for two empty texts."""
    def share(both: Column) -> Column:
        common = F.filter(F.array_intersect(one, other), lambda x: x <= F.array_max(both))
        return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(F.size(common) / F.size(both))

    return _with(merge(one, other, size), share)


def distinct_shingles(own: Column, size: int = SIZE) -> Column:
    """Number of distinct runs of a text: exact below ``size``, else estimated to about 1 / sqrt(size)."""
    estimate = F.lit(float(size - 1) * 2.0**_HASH_BITS) / F.greatest(F.array_max(own), F.lit(1))
    return F.when(F.size(own) < size, F.size(own).cast("double")).otherwise(estimate)


def containment(one: Column, other: Column, size: int = SIZE) -> Column:
    """Estimated share of the runs of ``one`` that ``other`` has too; 1 if ``one`` has none.

    A full fingerprint of ``other`` speaks for hashes up to its largest only. NULL where ``one``
    has no hash that small, as happens with a short text and a far longer one.
    """
    known = F.filter(one, lambda x: (F.size(other) < size) | (x <= F.array_max(other)))
    share = _with(known, lambda own: F.try_divide(F.size(F.array_intersect(own, other)), F.size(own)))
    return F.when(F.size(one) == 0, F.lit(1.0)).otherwise(share)


def merge_groups(parts: DataFrame, by: str, own: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """``by`` and ``fingerprint`` of all parts of each group, whatever the size of a group.

    Each task passes on ``size`` hashes of a group at most. Groups whose fingerprints are all
    null or empty are left out.
    """
    hashes = parts.select(F.col(by).alias("group"), F.explode(own).alias("hash")).distinct()
    smallest = Window.partitionBy("group").orderBy("hash")
    kept = hashes.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= size)
    return kept.groupBy("group").agg(F.sort_array(F.collect_list("hash")).alias("fingerprint")).withColumnRenamed("group", by)
