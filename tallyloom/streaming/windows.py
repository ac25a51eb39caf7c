"""Event-time hashtag counts per hour, with a watermark for late statuses.

Counts are kept per tumbling hour of ``created_at``. The watermark trails the
latest creation time seen by ``delay`` and advances between micro-batches.
Hours behind the watermark leave the state, so state stays bounded however
long the stream runs, and a status created before the watermark is dropped.
As Spark does for every stateful operator, rows are judged late against the
watermark of the previous batch, one batch behind the one that evicts state.
Updates are written as a Parquet changelog; its latest row per (hour, hashtag)
is the final count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.dates import utc_hour
from tallyloom.operators.hashtags import hashtag_occurrences
from tallyloom.session import shuffle_partitions


def hourly_counts_watermarked(statuses: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Streaming counts per (creation hour, hashtag) behind a watermark."""
    events = hashtag_occurrences(statuses, "created_at", "arrived_at").withWatermark(
        "created_at", delay)
    return (events.groupBy(F.window("created_at", "1 hour"), "hashtag")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.max(utc_hour("arrived_at")).alias("batch_start"))
            .select(F.col("window.start").alias("window_start"), "hashtag", "count",
                    "batch_start"))


def start_hourly_counts(spark: SparkSession, statuses: DataFrame, output: str,
                        checkpoint: str, delay: str = "1 hour",
                        state_partitions: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the watermarked hourly count; each batch's updates go to its own folder.

    ``available_now`` processes what has landed and stops; otherwise the query goes on.
    """
    counts = hourly_counts_watermarked(statuses, delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/hourly-counts/batch={batch_id}")

    with shuffle_partitions(spark, state_partitions):
        writer = (counts.writeStream.outputMode("update").foreachBatch(write)
                  .option("checkpointLocation", checkpoint))
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """Final count per (hour, hashtag): the update of the latest batch."""
    rows = spark.read.schema(
        "window_start TIMESTAMP, hashtag STRING, count BIGINT, batch_start TIMESTAMP, "
        "batch BIGINT").parquet(f"{output}/hourly-counts")
    return (rows.groupBy("window_start", "hashtag")
            .agg(F.max_by("count", "batch").alias("count")))
