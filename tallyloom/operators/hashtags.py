"""Hashtag and status analytics over the tweet stream's rows.

A row of the feed is a status (``kind = 'status'``) or a notice (``delete``,
``limit``, ``scrub_geo``, ``status_withheld``). Hashtags are the texts of a
status's ``entities.hashtags`` exactly as stored: case, accents and composed or
decomposed forms stay distinct, repeats within a status count each time, a
redelivered status counts again, and ``#words`` in the text are not hashtags.

Every count is a ``groupBy`` whose partial aggregate runs before the shuffle,
so a hashtag or author that dominates the feed is summed map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import utc_hour
from tallyloom.functions.text import split_on_spaces

STATUS = "status"


def statuses(feed: DataFrame) -> DataFrame:
    """Status rows only; notices are dropped."""
    return feed.where(F.col("kind") == F.lit(STATUS))


def statuses_only(feed: DataFrame) -> DataFrame:
    """Status rows (redeliveries kept) with their ids, time and author."""
    return statuses(feed).select("seq", "status_id", "created_at",
                                 F.col("author.id").alias("author_id"))


def hashtag_occurrences(feed: DataFrame, *carry: str) -> DataFrame:
    """One row per hashtag entity of each status: ``carry`` columns, position, hashtag.

    ``position`` is the 0-based index in the status's hashtag list. Statuses
    without entities give no row.
    """
    exploded = statuses(feed).select(
        *carry, F.posexplode("entities.hashtags").alias("position", "_entity"))
    return exploded.select(*carry, "position", F.col("_entity.text").alias("hashtag"))


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def hashtag_counts(feed: DataFrame) -> DataFrame:
    """Occurrences per hashtag."""
    return count_by(hashtag_occurrences(feed), "hashtag")


def unique_status_hashtag_counts(feed: DataFrame) -> DataFrame:
    """Occurrences per hashtag with each status id counted once.

    Deliveries of one status carry identical entities, so an occurrence is
    identified by (status id, position); deduplicating those small tuples is
    cheaper than deduplicating whole status rows.
    """
    occ = hashtag_occurrences(feed, "status_id").distinct()
    return count_by(occ, "hashtag")


def deletion_adjusted_hashtag_counts(feed: DataFrame) -> DataFrame:
    """Occurrences per hashtag after removing every status a delete notice names.

    The notice may arrive before or after the status; both are withdrawn.
    """
    deleted = (feed.where(F.col("kind") == "delete")
               .select(F.col("deleted_status_id").alias("status_id"))
               .where(F.col("status_id").isNotNull()).distinct())
    occ = hashtag_occurrences(feed, "status_id").join(deleted, "status_id", "left_anti")
    return count_by(occ, "hashtag")


def hashtag_counts_by_lang(feed: DataFrame) -> DataFrame:
    return count_by(hashtag_occurrences(feed, "lang"), "lang", "hashtag")


def author_hashtag_counts(feed: DataFrame) -> DataFrame:
    occ = hashtag_occurrences(feed, "author").select(
        F.col("author.id").alias("author_id"), "hashtag")
    return count_by(occ, "author_id", "hashtag")


def hourly_hashtag_counts(feed: DataFrame) -> DataFrame:
    """Occurrences per UTC hour of writing (``created_at``); late rows still count."""
    occ = hashtag_occurrences(feed, "created_at").select(
        utc_hour("created_at").alias("window_start"), "hashtag")
    return count_by(occ, "window_start", "hashtag")


def hashtag_pairs(feed: DataFrame) -> DataFrame:
    """Statuses holding both of two different hashtags, per pair (a < b).

    Pairs are built inside each row from the status's own sorted, distinct
    hashtag set (a handful of entities), then counted with a partial
    aggregate; no join is involved.
    """
    tags = F.array_sort(F.array_distinct(
        F.filter(F.col("entities.hashtags.text"), lambda t: t.isNotNull())))
    with_tags = statuses(feed).select(tags.alias("tags")).where(F.size("tags") > 1)
    pairs = F.flatten(F.transform(
        F.col("tags"),
        lambda a, i: F.transform(F.slice(F.col("tags"), i + 2, F.size("tags")),
                                 lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    exploded = with_tags.select(F.explode(pairs).alias("p")).select("p.tag_a", "p.tag_b")
    return count_by(exploded, "tag_a", "tag_b", name="statuses")


def author_status_counts(feed: DataFrame) -> DataFrame:
    """Per author: status rows, distinct status ids and hashtag entities."""
    return (statuses(feed).groupBy(F.col("author.id").alias("author_id"))
            .agg(F.count(F.lit(1)).alias("statuses"),
                 F.countDistinct("status_id").alias("distinct_statuses"),
                 F.sum(F.coalesce(F.array_size("entities.hashtags"), F.lit(0)))
                 .cast("bigint").alias("hashtags")))


def notice_counts(feed: DataFrame) -> DataFrame:
    """Rows per kind, and undelivered statuses summed over ``limit`` notices."""
    return feed.groupBy("kind").agg(F.count(F.lit(1)).alias("rows"),
                                    F.sum("limit_track").alias("undelivered"))


def retweet_counts(feed: DataFrame) -> DataFrame:
    """Distinct retweeting statuses per retweeted status."""
    return (statuses(feed).where(F.col("retweet_of_id").isNotNull())
            .groupBy("retweet_of_id")
            .agg(F.countDistinct("status_id").alias("retweets")))


def status_text_word_counts(feed: DataFrame) -> DataFrame:
    """Words of status texts (split on U+0020 only) and their occurrences."""
    words = statuses(feed).select(F.explode(split_on_spaces("text")).alias("word"))
    return count_by(words, "word")


def hashtag_case_variants(feed: DataFrame) -> DataFrame:
    """Hashtags spelled in more than one letter case, folded to lower case.

    Spellings are counted first, so the fold groups one row per spelling. Each
    character is folded by itself: a capital sigma never becomes a final one, and
    a dotted capital I becomes a plain i.
    """
    spellings = hashtag_counts(feed)
    return (spellings.groupBy(F.lower(F.translate("hashtag", "İΣ", "iσ")).alias("folded"))
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("count").alias("count"))
            .where(F.col("variants") > 1))


def late_statuses(feed: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Statuses that landed more than ``max_delay_seconds`` after being written."""
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("created_at")
    return (statuses(feed).where(delay_us > max_delay_seconds * 1_000_000)
            .select("seq", "status_id", "created_at", "arrived_at",
                    F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_seconds")))


def top_hashtags_per_hour(feed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most used hashtags of each UTC landing hour, ranked.

    The rank filter lets Spark keep only the best ``n`` rows per hour in each
    task before the shuffle (a window group limit), so an hour with many
    distinct hashtags never ships them all to one task.
    """
    hourly = count_by(hashtag_occurrences(feed, "arrived_at").select(
        utc_hour("arrived_at").alias("hour_start"), "hashtag"), "hour_start", "hashtag")
    order = Window.partitionBy("hour_start").orderBy(F.col("count").desc(), F.col("hashtag"))
    return (hourly.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n)
            .select("hour_start", "rank", "hashtag", "count"))


def hashtag_lifetimes(feed: DataFrame) -> DataFrame:
    """Per hashtag: first and last landing time and total occurrences."""
    return (hashtag_occurrences(feed, "arrived_at").groupBy("hashtag")
            .agg(F.min("arrived_at").alias("first_seen"), F.max("arrived_at").alias("last_seen"),
                 F.count(F.lit(1)).alias("count")))
