"""Bounded-memory estimates: distinct counts and heavy hitters.

Both are aggregates whose per-task state has a fixed size (a HyperLogLog
sketch, a frequent-items sketch). Keys are first split into disjoint hash
buckets and each bucket is sketched on its own, so sketches are merged by many
tasks in parallel instead of all in one final task. Buckets share no key:
distinct counts add up across buckets, and a heavy hitter of the whole input
is a heavy hitter of its bucket measured against the whole total.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 64


def key_bucket(col: str, buckets: int = BUCKETS) -> Column:
    """Hash bucket of a key, the same for every occurrence of the key."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets))


def tracked_items(error: float) -> int:
    """Frequent-items map size keeping the estimate error (3.5 / size of the
    total) at half of ``error``."""
    return 2 ** math.ceil(math.log2(2 * 3.5 / error))


def approx_distinct(df: DataFrame, col: str, name: str, rsd: float = 0.01,
                    buckets: int = BUCKETS) -> DataFrame:
    """One row: the HyperLogLog++ estimate of distinct non-null values of ``col``.

    ``rsd`` is the relative standard deviation of each bucket's estimate; the
    sum over independent buckets is at least as accurate, far inside a 5%
    tolerance at 0.01.
    """
    per_bucket = (df.where(F.col(col).isNotNull()).groupBy(key_bucket(col, buckets))
                  .agg(F.approx_count_distinct(col, rsd).alias("d")))
    return per_bucket.agg(F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias(name))


def heavy_hitters(df: DataFrame, col: str, support: float = 0.001,
                  error: float = 0.0005, name: str = "est_count",
                  buckets: int = BUCKETS) -> DataFrame:
    """Values whose share of the rows is at least ``support``, with estimates.

    Uses ``approx_top_k``, a mergeable frequent-items sketch, per key bucket.
    Estimates err by at most half of ``error`` of the bucket total, hence of
    the whole total. Values are reported when their estimate reaches
    ``support - error / 2`` of the whole total: every value at ``support`` or
    above is reported, none below ``support - error`` is, and each estimate is
    within ``error`` of the truth.
    """
    tracked = tracked_items(error)
    k = min(tracked, math.ceil(2 / support))
    per_bucket = (df.where(F.col(col).isNotNull()).groupBy(key_bucket(col, buckets))
                  .agg(F.expr(f"approx_top_k(`{col}`, {k}, {tracked})").alias("top"),
                       F.count(F.lit(1)).alias("n")))
    with_total = per_bucket.withColumn("total", F.sum("n").over(Window.partitionBy()))
    return (with_total.select("total", F.explode("top").alias("t"))
            .where(F.col("t.count") >= F.col("total") * F.lit(support - error / 2))
            .select(F.col("t.item").alias(col), F.col("t.count").cast("bigint").alias(name)))
