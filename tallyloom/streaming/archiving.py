"""Write the live status feed as JSON lines in the layout of the tweet archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.dates import utc_day
from tallyloom.operators.hashtags import statuses


def created_text(ts: str) -> Column:
    """A timestamp in UTC like 'Sun Oct 16 09:12:44 +0000 2016', fractions of a second cut off."""
    day, second = utc_day(ts), F.pmod(F.unix_seconds(ts), F.lit(86400))
    clock = [F.lpad(F.floor(x).cast("string"), 2, "0") for x in (second / 3600, second % 3600 / 60, second % 60)]
    return F.concat_ws(" ", F.date_format(day, "EEE MMM dd"), F.concat_ws(":", *clock), F.lit("+0000"),
                       F.date_format(day, "yyyy"))


def archive_lines(feed: DataFrame) -> DataFrame:
    """One archive line per status row, redeliveries included; notices are left out."""
    user = F.struct(F.col("author.geo_enabled").alias("geoenabled"), "author.id", "author.name",
                    F.col("author.screen_name").alias("screenname"), F.col("author.location").alias("userlocation"))
    tweet = F.struct(F.when(F.col("created_at").isNotNull(), created_text("created_at")).alias("createddate"),
                     F.lit(None).cast("string").alias("geolocation"), F.col("text").alias("tweetmessage"),
                     F.when(F.col("author").isNotNull(), user).alias("user"))
    return statuses(feed).select(F.to_json(tweet, {"ignoreNullFields": "false"}).alias("value"))


def start_archiving(feed: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Append all that has landed to the archive folder, each line once, then stop.

    The folder logs committed files, so readers see no line of an unfinished batch.
    """
    return (archive_lines(feed).writeStream.format("text").option("path", folder)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
