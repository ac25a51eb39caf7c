"""Bounded-memory estimates over a running stream: heavy hitters and distinct keys.

Each micro-batch is summarised by one row per key bucket: a frequent-items
sketch, a HyperLogLog sketch and the number of occurrences. The stream keeps
no state store -- the sketches are the state, each of fixed size -- and
estimates come from merging, bucket by bucket, the rows of all batches so far.
Both sketch kinds merge without losing their error bounds, so the answer does
not depend on how the stream was cut into batches.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.sketches import BUCKETS, key_bucket, tracked_items as _tracked


class SketchWriter:
    """``foreachBatch`` sink storing one sketch row per batch under ``path``."""

    def __init__(self, path: str, key: str, error: float = 0.0005, hll_lg_k: int = 14,
                 buckets: int = BUCKETS):
        self.path = path.rstrip("/")
        self.key = key
        self.tracked = _tracked(error)
        self.hll_lg_k = hll_lg_k
        self.buckets = buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        key = F.col(self.key)
        (batch.where(key.isNotNull())
         .groupBy(key_bucket(self.key, self.buckets).alias("bucket"))
         .agg(F.expr(f"approx_top_k_accumulate(`{self.key}`, {self.tracked})").alias("top"),
              F.expr(f"hll_sketch_agg(`{self.key}`, {self.hll_lg_k})").alias("hll"),
              F.count(F.lit(1)).alias("n"))
         .where(F.col("n") > 0)
         .write.mode("overwrite").parquet(f"{self.path}/sketches/batch={batch_id}"))


def start_sketches(events: DataFrame, key: str, output: str, checkpoint: str,
                   error: float = 0.0005, available_now: bool = True,
                   processing_time: str | None = None) -> StreamingQuery:
    """Start summarising ``key`` of a stream into per-batch sketches."""
    writer = (events.writeStream.foreachBatch(SketchWriter(output, key, error))
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    return writer.start()


def read_heavy_hitters(spark: SparkSession, output: str, key: str, support: float = 0.001,
                       error: float = 0.0005) -> DataFrame:
    """Keys with a share of at least ``support`` of all occurrences so far.

    Same guarantees as the batch version: every key at ``support`` or above is
    reported, none below ``support - error``, estimates within ``error`` of the
    total.
    """
    tracked = _tracked(error)
    k = min(tracked, math.ceil(2 / support))
    merged = (spark.read.parquet(f"{output.rstrip('/')}/sketches").groupBy("bucket")
              .agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(top, {tracked}), {k})")
                   .alias("top"), F.sum("n").alias("n")))
    with_total = merged.withColumn("n", F.sum("n").over(Window.partitionBy()))
    return (with_total.select("n", F.explode("top").alias("t"))
            .where(F.col("t.count") >= F.col("n") * F.lit(support - error / 2))
            .select(F.col("t.item").alias(key), F.col("t.count").cast("bigint")
                    .alias("est_count")))


def read_distinct(spark: SparkSession, output: str, name: str) -> DataFrame:
    """One row: estimated number of distinct keys seen so far."""
    per_bucket = (spark.read.parquet(f"{output.rstrip('/')}/sketches").groupBy("bucket")
                  .agg(F.expr("hll_sketch_estimate(hll_union_agg(hll))").alias("d")))
    return per_bucket.agg(F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias(name))
