"""Word analytics over the sentence feed.

Words are the pieces of a sentence split on the space character U+0020 with
empty pieces dropped; case, punctuation, tabs, newlines and no-break spaces
stay inside words and nothing is normalised. NULL sentences give no words.
Every row counts, so a message delivered twice counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import blank_text, split_on_spaces


def sentence_words(feed: DataFrame, text: str = "sentence", id_col: str = "sentence_id"
                   ) -> DataFrame:
    """One row per word occurrence: id, 0-based position among kept words, word."""
    return feed.select(id_col, F.posexplode(split_on_spaces(text)).alias("position", "word"))


def words(feed: DataFrame, *carry: str, text: str = "sentence") -> DataFrame:
    return feed.select(*carry, F.explode(split_on_spaces(text)).alias("word"))


def word_counts(feed: DataFrame, *by: str, text: str = "sentence") -> DataFrame:
    """Occurrences per word (and per ``by`` columns), partially aggregated map-side."""
    return (words(feed, *by, text=text).groupBy(*by, "word")
            .agg(F.count(F.lit(1)).alias("count")))


def recurring_sentences(feed: DataFrame, text: str = "sentence",
                        id_col: str = "sentence_id") -> DataFrame:
    """Exact sentence texts seen in more than one row, with distinct message ids."""
    s = F.col(text)
    return (feed.where(s.isNotNull() & ~blank_text(s))
            .groupBy(s.alias("sentence"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(id_col).alias("messages"))
            .where(F.col("rows") > 1))
