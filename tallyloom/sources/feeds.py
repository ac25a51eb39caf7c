"""Feed layouts: raw landed files to the layouts the stream jobs read.

Sentences may land as plain text, one message per line; they become rows with
a ``sentence`` and the file's landing time. (Messages that contain newlines
must land as Parquet instead, since a text line cannot hold them.)

A raw sample stream delivers statuses and notices as separate JSON objects: a
status has an ``id``; a notice is an object with a single ``delete``,
``limit``, ``scrub_geo`` or ``status_withheld`` member. The landed feed used by
the jobs carries the row kind explicitly, so raw objects are given a ``kind``
and the notice fields the jobs read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Schema of raw sample-stream objects, limited to the fields the jobs use.
RAW_STATUS_DDL = (
    "id BIGINT, created_at STRING, text STRING, lang STRING, "
    "user STRUCT<id: BIGINT, screen_name: STRING>, "
    "entities STRUCT<hashtags: ARRAY<STRUCT<text: STRING>>>, "
    "retweeted_status STRUCT<id: BIGINT>, "
    "`delete` STRUCT<status: STRUCT<id: BIGINT>>, "
    "`limit` STRUCT<track: BIGINT>, "
    "scrub_geo STRUCT<user_id: BIGINT>, "
    "status_withheld STRUCT<id: BIGINT>")


def normalize_raw_statuses(raw: DataFrame, arrived_at: str | None = None) -> DataFrame:
    """Give raw objects the landed feed's ``kind``, arrival time and notice columns.

    ``arrived_at`` names a column holding the landing time; by default it is
    the modification time of the file the object was read from. Objects that
    are neither a status nor a known notice get kind NULL and count as nothing
    downstream. Works on batch and streaming file DataFrames.
    """
    landed = (F.col(arrived_at) if arrived_at
              else F.col("_metadata.file_modification_time"))
    kind = (F.when(F.col("delete").isNotNull(), F.lit("delete"))
            .when(F.col("limit").isNotNull(), F.lit("limit"))
            .when(F.col("scrub_geo").isNotNull(), F.lit("scrub_geo"))
            .when(F.col("status_withheld").isNotNull(), F.lit("status_withheld"))
            .when(F.col("id").isNotNull(), F.lit("status")))
    return raw.select(
        landed.alias("arrived_at"),
        kind.alias("kind"),
        F.col("id").alias("status_id"),
        F.col("user.id").alias("author_id"),
        "lang", "text", "entities",
        F.col("retweeted_status.id").alias("retweet_of_id"),
        F.col("delete.status.id").alias("deleted_status_id"),
        F.col("limit.track").alias("limit_track"))


def sentences_from_text(lines: DataFrame, arrived_at: str | None = None) -> DataFrame:
    """Rows of a text file source as sentences with their landing time."""
    landed = (F.col(arrived_at) if arrived_at
              else F.col("_metadata.file_modification_time"))
    return lines.select(landed.alias("arrived_at"), F.col("value").alias("sentence"))
