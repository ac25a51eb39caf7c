"""Changelog files: per-batch folders of updated counts, and reading them back.

Layout below the output path::

    <prefix>/batch=<id>/batch_start=<yyyy-MM-ddTHHZ>/file=<name>/part-*.txt  ('key,count' lines)
    <prefix>/batch=<id>/batch_start=<yyyy-MM-ddTHHZ>/part-*.parquet  (key, count)

``batch`` is the micro-batch id and ``batch_start`` the landing hour in which
the key was last touched (the batch's own hour when a batch is one landing
hour). Text lines have no header or quoting. A batch is written with
overwrite mode into its own folder, so a retried batch replaces exactly its own
files. No text file exceeds ``max_file_bytes`` unless one line is larger: a running
sum of bytes assigns each line to a file before anything is written. Parquet suits
keys that may hold newlines (words).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import parse_record_line, record_line

# Landing hour as folder text, e.g. '2016-10-16T09Z' (UTC, no ':' for Hadoop paths).
_HOUR_TEXT = "yyyy-MM-dd'T'HH'Z'"


def hour_text(ts) -> F.Column:
    """UTC hour of a timestamp as folder text, whatever the session time zone."""
    local = F.col(ts).cast("timestamp_ntz") if isinstance(ts, str) else ts.cast("timestamp_ntz")
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), local)
    return F.date_format(utc, _HOUR_TEXT)


def cut_into_files(lines: DataFrame, groups: list[str], most: int, slices: int) -> DataFrame:
    """Add ``file``, such that no file of ``value`` lines has more than ``most`` bytes if it has two lines.

    Lines are dealt to ``slices`` by hash. Within a slice a file takes the lines that begin in
    the same half of ``most``, so the last one still fits; longer lines get files of their own.
    """
    size = F.octet_length("value") + 1  # with its line feed
    part = Window.partitionBy(*groups, "_slice").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    placed = (lines.withColumn("_slice", F.pmod(F.xxhash64("value"), F.lit(slices)))
              .withColumn("_before", F.coalesce(F.sum(size).over(part), F.lit(0))))
    half = max(1, most // 2)
    number = F.when(size > half, F.concat(F.lit("at"), "_before")).otherwise(F.floor(F.col("_before") / half).cast("string"))
    return placed.withColumn("file", F.concat_ws("-", "_slice", number)).drop("_slice", "_before")


class ChangelogWriter:
    """``foreachBatch`` sink writing one folder of updated counts per batch."""

    def __init__(self, path: str, key: str, prefix: str = "twitter-stream",
                 fmt: str = "text", max_file_bytes: int = 10 * 1024 * 1024,
                 hour_folders: bool = True, slices: int | None = None):
        self.path = path.rstrip("/")
        self.key = key
        self.prefix = prefix
        self.fmt = fmt
        self.max_file_bytes = max_file_bytes
        self.hour_folders = hour_folders
        self.slices = slices

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/{self.prefix}/batch={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        hour = [hour_text(F.col("batch_start")).alias("batch_start")] if self.hour_folders else []
        folders = ["batch_start"] if self.hour_folders else []
        if self.fmt == "text":
            # By default as many slices as the count has state partitions.
            slices = self.slices or int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            lines = batch.select(record_line(self.key, "count").alias("value"), *hour)
            rows, folders = cut_into_files(lines, folders, self.max_file_bytes, slices), [*folders, "file"]
        else:
            rows = batch.select(self.key, "count", *hour)
        out = rows.write.mode("overwrite")
        out = out.partitionBy(*folders) if folders else out
        if self.fmt == "text":
            out.text(self.folder(batch_id))
        else:
            out.option("maxRecordsPerFile", "1000000").parquet(self.folder(batch_id))


def _batch_start(folder_value):
    # '2016-10-16T09Z' -> the instant 2016-10-16 09:00 UTC, whatever the session zone.
    return F.concat(F.substring(folder_value, 1, 13), F.lit(":00:00Z")).cast("timestamp")


def read_changelog(spark: SparkSession, path: str, key: str,
                   prefix: str = "twitter-stream", fmt: str = "text",
                   hour_folders: bool = True) -> DataFrame:
    """Changelog rows back from the files: batch_start, key, count.

    Without hour folders ``batch_start`` is NULL; the batch id still orders
    the rows (see :func:`compact_changelog`).
    """
    root = f"{path.rstrip('/')}/{prefix}"
    hour = "batch_start STRING" if hour_folders else None
    if fmt == "text":
        raw = spark.read.schema(", ".join(filter(None, ["value STRING, batch INT", hour]))
                                ).text(root)
        k, c = parse_record_line("value")
        cols = [k.alias(key), c.alias("count")]
    else:
        raw = spark.read.schema(", ".join(filter(None, [
            f"`{key}` STRING, count BIGINT, batch INT", hour]))).parquet(root)
        cols = [F.col(key), F.col("count")]
    start = (_batch_start("batch_start") if hour_folders
             else F.lit(None).cast("timestamp")).alias("batch_start")
    return raw.select(start, *cols)


def compact_changelog(changelog: DataFrame, key: str) -> DataFrame:
    """Current count per key: the count on its latest line.

    Summing changelog rows overcounts. A running count never falls, so its
    latest value is also its largest: one partial ``max`` per key, whatever
    the batch order of the files.
    """
    return changelog.groupBy(key).agg(F.max("count").alias("count"))


def hourly_increments(changelog: DataFrame, key: str) -> DataFrame:
    """Occurrences per landing hour and key, recovered from a changelog.

    Each changelog row holds a running total, which never falls; the difference
    to the key's next smaller total is what that batch added, and an hour's
    batches are summed. The window holds one row per key and batch, so its size
    is bounded by the number of batches, not by data.
    """
    previous = F.lag("count", 1, 0).over(Window.partitionBy(key).orderBy("count"))
    added = changelog.select(F.col("batch_start").alias("hour_start"), key,
                             (F.col("count") - previous).alias("added"))
    return added.groupBy("hour_start", key).agg(F.sum("added").alias("count"))


def changelog_file_sizes(spark: SparkSession, path: str, prefix: str = "twitter-stream"
                         ) -> DataFrame:
    """One row per changelog text file: full name, size in bytes, line count."""
    root = f"{path.rstrip('/')}/{prefix}"
    lines = spark.read.schema("value STRING, batch INT, batch_start STRING").text(root)
    return (lines.groupBy(F.col("_metadata.file_path").alias("file_name"),
                          F.col("_metadata.file_size").alias("bytes"))
            .agg(F.count(F.lit(1)).alias("lines"))
            .select("file_name", F.col("bytes").cast("bigint").alias("bytes"), "lines"))
