"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def balanced_sample(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """At most ``most`` rows of each label: those whose keys come first by hash.

    The choice depends on the keys alone, so it is the same however the table is
    split. Spark cuts each task's rows to ``most`` a label before it shuffles them.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64(F.col(key).cast("string"), F.lit(7)), key)
    return rows.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= most).drop("_place")


def fold(key: str, folds: int):
    """CRC-32 of the key's text modulo ``folds``; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds
