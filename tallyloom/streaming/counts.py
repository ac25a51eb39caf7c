"""Running counts over landed feeds, emitted as a changelog of updated keys.

A running count is a streaming ``groupBy(key).count()`` whose state lives in
the checkpoint, so counts continue across restarts. In update mode each
micro-batch emits only the keys it touched, with their new totals -- a
changelog. Each key also carries the latest landing hour it was seen in;
because batches consume landing hours in order, that is the hour of the batch
that touched it, which names the batch in the output.

A feed with many landing hours to catch up on would need a batch for each of them.
``start_hourly_changelog`` takes in several at once and still gives every hour its own
updates, as if each had been a batch.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyloom.functions.dates import utc_hour
from tallyloom.functions.text import split_on_spaces
from tallyloom.operators.hashtags import hashtag_occurrences
from tallyloom.operators.words import words
from tallyloom.session import rocksdb_state, shuffle_partitions
from tallyloom.streaming.batches import finished_batches
from tallyloom.streaming.changelog import ChangelogWriter

#: Changelog lines of a batch that one task sorts, at most, whatever hours they belong to.
SLICE_LINES = 2_000_000


def read_landed(spark: SparkSession, folder: str, schema: StructType | str,
                fmt: str = "parquet", max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Stream the files landing in ``folder``, oldest first, with a declared schema.

    ``max_files_per_trigger`` bounds the intake of one micro-batch (files, not
    rows). Parquet keeps texts with newlines intact.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def hashtag_events(statuses: DataFrame) -> DataFrame:
    """(hashtag, landing hour) per hashtag entity of each status; notices dropped."""
    return hashtag_occurrences(statuses, "arrived_at").select(
        "hashtag", utc_hour("arrived_at").alias("batch_start"))


def word_events(sentences: DataFrame) -> DataFrame:
    """(word, landing hour) per word occurrence of each sentence."""
    return words(sentences, "arrived_at").select("word", utc_hour("arrived_at")
                                                 .alias("batch_start"))


def running_counts(events: DataFrame, key: str) -> DataFrame:
    """Occurrences per key since the start, with the latest landing hour seen."""
    return events.groupBy(key).agg(F.count(F.lit(1)).alias("count"),
                                   F.max("batch_start").alias("batch_start"))


def start_changelog(spark: SparkSession, events: DataFrame, key: str, output: str,
                    checkpoint: str, prefix: str = "twitter-stream", fmt: str = "text",
                    max_file_bytes: int = 10 * 1024 * 1024,
                    state_partitions: int | None = None,
                    available_now: bool = True,
                    processing_time: str | None = None,
                    hour_folders: bool = True,
                    rocksdb: bool = False) -> StreamingQuery:
    """Start the running count of ``key`` writing its changelog below ``output``.

    ``checkpoint`` holds source offsets and count state: restarting with the
    same folder resumes where the last committed batch ended, and a batch
    that is replayed rewrites its own changelog folder with the same lines.
    ``state_partitions`` fixes the number of state partitions when the
    checkpoint is first created. ``available_now`` processes what has landed
    and stops; otherwise the query runs on ``processing_time`` triggers.
    ``hour_folders=False`` keeps only batch folders, for consumers that need
    current counts and not the landing hour of each update. ``rocksdb``
    creates a new checkpoint with RocksDB state (see
    :func:`tallyloom.session.rocksdb_state`) whatever the session default.
    """
    updates = running_counts(events, key)
    sink = ChangelogWriter(output, key, prefix=prefix, fmt=fmt,
                           max_file_bytes=max_file_bytes, hour_folders=hour_folders)
    writer = (updates.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint)
              .queryName(f"running_{key}_counts_{prefix}".replace("-", "_")))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    state = rocksdb_state(spark) if rocksdb else contextlib.nullcontext()
    with shuffle_partitions(spark, state_partitions), state:
        return writer.start()


def start_hourly_updates(events: DataFrame, key: str, sink: Callable[[DataFrame, int], None], totals: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Hand ``sink`` the updated counts of every landing hour, any number of hours in a batch.

    Each hour has one row per key it touched, with the running count through that hour. An
    hour should not be cut by the end of a batch, or it has updates from both.

    The counts of each batch are written to a folder of their own below ``totals``, from which
    the next one goes on. A batch that is replayed starts from the same earlier folder and
    replaces its own. Earlier folders stay until they are removed; only the newest is needed.
    """
    earlier_first = Window.partitionBy(key).orderBy("new", "batch_start")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.groupBy(key, "batch_start").agg(F.count(F.lit(1)).alias("count")).withColumn("new", F.lit(True))
        before = [i for i in finished_batches(spark, totals) if i < batch_id]
        if before:
            known = spark.read.schema(rows.schema).parquet(f"{totals}/batch={before[-1]}")
            known = known.groupBy(key).agg(F.max("batch_start").alias("batch_start"), F.max("count").alias("count"))
            rows = rows.unionByName(known.withColumn("new", F.lit(False)))
        running = F.sum("count").over(earlier_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        rows.withColumn("count", running).write.mode("overwrite").parquet(f"{totals}/batch={batch_id}")
        written = spark.read.schema(rows.schema).parquet(f"{totals}/batch={batch_id}")
        sink(written.where("new").select(key, "count", "batch_start"), batch_id)

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_hourly_changelog(events: DataFrame, key: str, output: str, totals: str, checkpoint: str,
                           prefix: str = "twitter-stream", max_file_bytes: int = 10 * 1024 * 1024,
                           available_now: bool = True) -> StreamingQuery:
    """The text changelog of :func:`start_changelog`, from batches of several landing hours."""
    def sink(updates: DataFrame, batch_id: int) -> None:
        slices = 1 + updates.count() // SLICE_LINES
        ChangelogWriter(output, key, prefix=prefix, max_file_bytes=max_file_bytes, slices=slices)(updates, batch_id)

    return start_hourly_updates(events, key, sink, totals, checkpoint, available_now)


def debug_folder(folder: str) -> Callable[[DataFrame, int], None]:
    """A sink that shows all updates of each batch as JSON lines in a folder of its own."""
    def show(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").json(f"{folder}/batch={batch_id}")

    return show


def start_debug_sink(updates: DataFrame, capture_as: str | None = None, folder: str | None = None,
                     checkpoint: str | None = None) -> StreamingQuery:
    """Show every updated count of each batch, none hidden or shortened.

    By default updates are printed to the console. With ``folder`` each batch writes
    them as JSON lines to a folder of its own (see :func:`read_debug_output`), so that
    nothing passes through one machine, however large the stream. With ``capture_as``
    they are kept in an in-memory table of that name -- only for small local runs.
    """
    writer = updates.writeStream.outputMode("update")
    if folder:
        return writer.foreachBatch(debug_folder(folder)).option("checkpointLocation", checkpoint).start()
    if capture_as:
        return writer.format("memory").queryName(capture_as).start()
    return (writer.format("console").option("numRows", str(2**31 - 1))
            .option("truncate", "false").start())


def read_debug_output(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """All updates that the debug sink has shown: landing hour, key and running count."""
    return spark.read.schema(f"`{key}` STRING, count BIGINT, batch_start TIMESTAMP").json(folder).select(
        "batch_start", key, "count")


def debug_report(sentences: DataFrame, shown: DataFrame) -> DataFrame:
    """Per landing hour: sentences and words that came in, updates shown and new words.

    ``shown`` is the debug output of a word count that took one landing hour per batch.
    """
    taken = sentences.groupBy(utc_hour("arrived_at").alias("batch_start")).agg(
        F.count(F.lit(1)).alias("sentences"),
        F.sum(F.coalesce(F.array_size(split_on_spaces("sentence")), F.lit(0))).alias("words"))
    updates = shown.groupBy("batch_start").agg(F.count(F.lit(1)).alias("updates"))
    new = (shown.groupBy("word").agg(F.min("batch_start").alias("batch_start"))
           .groupBy("batch_start").agg(F.count(F.lit(1)).alias("new_words")))
    return taken.join(updates, "batch_start", "left").join(new, "batch_start", "left").select(
        "batch_start", "sentences", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                      for c in ("words", "updates", "new_words")])
