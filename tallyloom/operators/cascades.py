"""How far statuses spread: retweets of retweets, counted at the status where they began."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.hashtags import statuses
from tallyloom.sources.tables import stored


def retweet_links(feed: DataFrame) -> DataFrame:
    """``id`` and ``above``, the status it retweets; the smallest one if deliveries differ."""
    return (statuses(feed).where(F.col("status_id").isNotNull() & F.col("retweet_of_id").isNotNull())
            .groupBy(F.col("status_id").alias("id")).agg(F.min("retweet_of_id").alias("above")))


def chain_ends(links: DataFrame) -> DataFrame:
    """``id``, ``root`` and ``steps``: where the links from each id end, and after how many.

    Every pass doubles the distance that all ids look ahead, so a chain of n links takes
    about log2(n) passes. A pass that settles nobody leaves only ids whose links run in a
    circle or lead into one; they have no root and no row.
    """
    above = links.select(F.col("id").alias("known"))
    state = stored(links.join(above, F.col("above") == F.col("known"), "left")
                   .select("id", F.col("above").alias("root"), F.lit(1).cast("bigint").alias("steps"),
                           F.col("known").isNull().alias("settled")), "retweet-chains")
    pending, before = state.where("NOT settled").count(), None
    while pending and pending != before:
        ahead = state.select(F.col("id").alias("via"), F.col("root").alias("next"),
                             F.col("steps").alias("more"), F.col("settled").alias("ends"))
        moved = (state.where("NOT settled").join(ahead, F.col("root") == F.col("via"))
                 .select("id", F.col("next").alias("root"), (F.col("steps") + F.col("more")).alias("steps"),
                         F.col("ends").alias("settled")))
        state = stored(state.where("settled").unionByName(moved), "retweet-chains")
        pending, before = state.where("NOT settled").count(), pending
    return state.where("settled").select("id", "root", "steps")


def retweet_cascades(feed: DataFrame) -> DataFrame:
    """Per original status: direct retweets, retweets over any number of steps, and most steps."""
    return (chain_ends(retweet_links(feed)).groupBy(F.col("root").alias("root_status_id"))
            .agg(F.count_if(F.col("steps") == 1).alias("direct_retweets"),
                 F.count(F.lit(1)).alias("all_retweets"), F.max("steps").cast("int").alias("depth")))
