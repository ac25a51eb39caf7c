"""Forecasts of rising hashtags that follow a running stream.

The stream counts hashtags by landing hour. After each batch the counts it has written so
far give a new forecast for the hour after the latest one (see ``operators.trends``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.hashtags import hashtag_occurrences
from tallyloom.operators.trends import rising_hashtags
from tallyloom.session import shuffle_partitions
from tallyloom.streaming.batches import finished_batches

_COUNTS = "hour_start TIMESTAMP, hashtag STRING, count BIGINT"


def start_trend_forecasts(spark: SparkSession, feed: DataFrame, output: str, checkpoint: str, history: int = 6,
                          delay: str = "1 hour", state_partitions: int | None = None, available_now: bool = True
                          ) -> StreamingQuery:
    """Write a forecast from the last ``history`` hours after each batch.

    Hours that lie ``delay`` behind the latest landing time leave the state; rows that land out
    of order by more than that are not counted.
    """
    landed = hashtag_occurrences(feed, "arrived_at").withWatermark("arrived_at", delay)
    hourly = landed.groupBy(F.window("arrived_at", "1 hour"), "hashtag").agg(F.count(F.lit(1)).alias("count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(F.col("window.start").alias("hour_start"), "hashtag", "count")
        updates.write.mode("overwrite").parquet(f"{output}/counts/batch={batch_id}")
        stored = batch.sparkSession.read.schema(_COUNTS).parquet(f"{output}/counts")
        first, latest = stored.agg(F.min("hour_start"), F.max("hour_start")).first()
        # A running count never falls, so the largest is the latest. The filter on hours skips old files.
        recent = stored.where(F.col("hour_start") > F.lit(latest) - F.expr(f"INTERVAL {history} HOURS"))
        counts = recent.groupBy("hour_start", "hashtag").agg(F.max("count").alias("count"))
        rising_hashtags(counts, first, latest, history).write.mode("overwrite").parquet(f"{output}/forecasts/batch={batch_id}")

    with shuffle_partitions(spark, state_partitions):
        writer = hourly.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_trend_forecast(spark: SparkSession, output: str) -> DataFrame:
    """The forecast that followed the latest batch."""
    batches = finished_batches(spark, f"{output}/forecasts")
    if not batches:
        raise FileNotFoundError(f"no forecast in {output}")
    return spark.read.parquet(f"{output}/forecasts/batch={batches[-1]}")
