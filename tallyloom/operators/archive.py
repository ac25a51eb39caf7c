"""Queries over the tweet archive: its raw lines and their decoded rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import utc_day
from tallyloom.functions.text import blank_text
from tallyloom.functions.tweet_json import DECODED_COLUMNS, decode_tweet_lines, is_json_object

# Twitter's created-at layout, e.g. 'Sun Oct 16 09:12:44 +0000 2016'. Spark
# parses no weekday names, so the weekday is checked by name and skipped.
_CREATED_SHAPE = (r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} "
                  r"[+-][0-9]{4} [0-9]{4})$")
_CREATED_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def decode_archive(lines: DataFrame, fold_keys: bool = True, wide_ids: bool = False
                   ) -> DataFrame:
    """Decoded archive rows keyed by ``line_id`` (see :func:`decode_tweet_lines`)."""
    return decode_tweet_lines(lines, keep=("line_id",), fold_keys=fold_keys,
                              wide_ids=wide_ids)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor exactly one JSON object."""
    line = F.col("line")
    return (lines.where(~blank_text(line) & ~is_json_object(line))
            .select("line_id", "file_name", "line"))


def first_bad_lines(lines: DataFrame) -> DataFrame:
    """Per archive file: the smallest id of its malformed lines, NULL if it has none."""
    bad = ~blank_text("line") & ~is_json_object("line")
    return lines.groupBy("file_name").agg(F.min(F.when(bad, F.col("line_id"))).alias("first_bad_line_id"))


def load_strictly(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Decoded rows, with their file, of the files that have no malformed line.

    ``files`` is the result of :func:`first_bad_lines`. Decoding is strict: should a
    malformed line turn up after all, the job fails rather than storing a row of NULLs.
    """
    refused = files.where(F.col("first_bad_line_id").isNotNull()).select("file_name")
    return decode_tweet_lines(lines.join(refused, "file_name", "left_anti"),
                              keep=("file_name", "line_id"), strict=True)


def lines_possibly_by(lines: DataFrame, screen_name: str) -> DataFrame:
    """Lines that can decode to ``screen_name``, found without parsing JSON.

    A decoded string equals the name only if the line holds the name as
    written, or holds an escape sequence that could spell part of it. Names
    with characters JSON must escape can only appear escaped. Skipping every
    other line is exact and keeps the JSON parser for the few that remain.
    """
    line = F.col("line")
    escaped = line.contains("\\")
    if any(c in screen_name for c in '"\\') or any(ord(c) < 0x20 for c in screen_name):
        return lines.where(escaped)
    return lines.where(line.contains(screen_name) | escaped)


def tweets_by_author(decoded: DataFrame, screen_name: str) -> DataFrame:
    """Decoded rows whose screen name equals ``screen_name`` exactly (no trim, case kept)."""
    return (decoded.where(F.col("screenname") == F.lit(screen_name))
            .select(*DECODED_COLUMNS))


def tweets_per_author(decoded: DataFrame) -> DataFrame:
    return (decoded.where(F.col("screenname").isNotNull()).groupBy("screenname")
            .agg(F.count(F.lit(1)).alias("tweets")))


def created_instant(created: str = "createddate"):
    """Parse the created-at text to a timestamp; NULL when it does not parse."""
    body = F.regexp_extract(F.col(created), _CREATED_SHAPE, 1)
    return F.when(body != "", F.try_to_timestamp(body, F.lit(_CREATED_FORMAT)))


def daily_tweet_counts(decoded: DataFrame) -> DataFrame:
    """Decoded rows per UTC day of creation; unparsable dates count under NULL."""
    return (decoded.groupBy(utc_day(created_instant()).alias("day"))
            .agg(F.count(F.lit(1)).alias("tweets")))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Non-blank line texts occurring more than once, with the first line id."""
    line = F.col("line")
    return (lines.where(~blank_text(line)).groupBy("line")
            .agg(F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("first_line_id", "line", "copies"))
