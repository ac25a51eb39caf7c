"""Tweet archive jobs over a table of archive lines (line_id, file_name, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import archive
from tallyloom.session import new_work_dir
from tallyloom.sources.tables import read_table, stored

AUTHOR = "Wren_Halloway"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tweet_archive")


def decode_tweet_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank line decoded with case-folded keys, keyed by line id."""
    return archive.decode_archive(_lines(spark, folder))


def decode_tweet_archive_exact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Decoding that matches keys exactly (lower case), as Spark's JSON reader does."""
    return archive.decode_archive(_lines(spark, folder), fold_keys=False)


def decode_tweet_archive_wide_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Folded decoding with a 64-bit user id, so large ids survive."""
    return archive.decode_archive(_lines(spark, folder), wide_ids=True)


def tweets_by_author(spark: SparkSession, folder: str, screen_name: str = AUTHOR
                     ) -> DataFrame:
    candidates = archive.lines_possibly_by(_lines(spark, folder), screen_name)
    return archive.tweets_by_author(archive.decode_archive(candidates), screen_name)


def archive_tweets_per_author(spark: SparkSession, folder: str) -> DataFrame:
    return archive.tweets_per_author(archive.decode_archive(_lines(spark, folder)))


def archive_daily_tweet_counts(spark: SparkSession, folder: str) -> DataFrame:
    return archive.daily_tweet_counts(archive.decode_archive(_lines(spark, folder)))


def archive_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return archive.duplicate_lines(_lines(spark, folder))


def archive_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed lines, written to a quarantine folder and read back from it."""
    out = new_work_dir(spark, "archive-quarantine")
    archive.malformed_lines(_lines(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def archive_to_columnar(spark: SparkSession, folder: str, target: str | None = None
                        ) -> DataFrame:
    """Decode the archive once into a Parquet table; re-running overwrites it."""
    target = target or new_work_dir(spark, "archive-columnar")
    (archive.decode_archive(_lines(spark, folder))
     .write.mode("overwrite").parquet(target))
    return spark.read.parquet(target)


def load_archive_strict(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the archive files that have no malformed line; per file, what became of it.

    A file with a malformed line is refused whole. Re-running overwrites the stored rows.
    """
    lines = _lines(spark, folder)
    files = stored(archive.first_bad_lines(lines), "archive-files")
    target = target or new_work_dir(spark, "archive-strict")
    archive.load_strictly(lines, files).write.mode("overwrite").parquet(target)
    tweets = spark.read.parquet(target).groupBy("file_name").agg(F.count(F.lit(1)).alias("tweets"))
    return files.join(tweets, "file_name", "left").select(
        "file_name", F.col("first_bad_line_id").isNull().alias("loaded"),
        F.coalesce("tweets", F.lit(0)).cast("bigint").alias("tweets"), "first_bad_line_id")


# Equivalent SQL (DuckDB) over a view of the archive lines.

ARCHIVE_DUPLICATE_LINES_SQL = """
SELECT min(line_id) AS first_line_id, line, count(*) AS copies FROM tweet_archive
WHERE NOT regexp_full_match(line, '\\s*') GROUP BY line HAVING count(*) > 1"""
