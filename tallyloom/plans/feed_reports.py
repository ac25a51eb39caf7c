"""Batch reports over the landed status feed and sentence feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import cascades, hashtags, ranking, sketches, trends, words
from tallyloom.sources.tables import read_table


def _statuses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "status_feed")


def _sentences(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sentence_feed")


def extract_status_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.hashtag_occurrences(_statuses(spark, folder), "seq", "status_id")


def statuses_only(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.statuses_only(_statuses(spark, folder))


def hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.hashtag_counts(_statuses(spark, folder))


def unique_status_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.unique_status_hashtag_counts(_statuses(spark, folder))


def deletion_adjusted_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.deletion_adjusted_hashtag_counts(_statuses(spark, folder))


def hashtag_counts_by_lang(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.hashtag_counts_by_lang(_statuses(spark, folder))


def author_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.author_hashtag_counts(_statuses(spark, folder))


def top_hashtags(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    return ranking.top_n(hashtags.hashtag_counts(_statuses(spark, folder)), "hashtag", n)


def approx_distinct_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    occ = hashtags.hashtag_occurrences(_statuses(spark, folder))
    return sketches.approx_distinct(occ, "hashtag", "distinct_hashtags")


def approx_hashtag_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    occ = hashtags.hashtag_occurrences(_statuses(spark, folder))
    return sketches.heavy_hitters(occ, "hashtag")


def hourly_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.hourly_hashtag_counts(_statuses(spark, folder))


def hashtag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.hashtag_pairs(_statuses(spark, folder))


def author_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.author_status_counts(_statuses(spark, folder))


def notice_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.notice_counts(_statuses(spark, folder))


def retweet_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.retweet_counts(_statuses(spark, folder))


def retweet_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """How far each original status spread over retweets of retweets."""
    return cascades.retweet_cascades(_statuses(spark, folder))


def status_text_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.status_text_word_counts(_statuses(spark, folder))


def hashtag_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.hashtag_case_variants(_statuses(spark, folder))


def late_statuses(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.late_statuses(_statuses(spark, folder))


def top_hashtags_per_hour(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return hashtags.top_hashtags_per_hour(_statuses(spark, folder), n)


def hashtag_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    return hashtags.hashtag_lifetimes(_statuses(spark, folder))


def hashtag_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return trends.hashtag_trend_forecast(_statuses(spark, folder))


def split_sentence_words(spark: SparkSession, folder: str) -> DataFrame:
    return words.sentence_words(_sentences(spark, folder))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_counts(_sentences(spark, folder))


def word_counts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_counts(_sentences(spark, folder), "source")


def top_words(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return ranking.top_n(words.word_counts(_sentences(spark, folder)), "word", n)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct(words.words(_sentences(spark, folder)), "word",
                                    "distinct_words")


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitters(words.words(_sentences(spark, folder)), "word")


def recurring_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return words.recurring_sentences(_sentences(spark, folder))


# Equivalent SQL (DuckDB) stating what the reports above return, over views
# named after the tables. Used by the tests as independent oracles.

_OCCURRENCES = """(SELECT seq, status_id, lang, author.id AS author_id, arrived_at, created_at,
        unnest(range(len(entities.hashtags))) AS pos, unnest(entities.hashtags).text AS hashtag
 FROM status_feed WHERE kind = 'status')"""

HASHTAG_COUNTS_SQL = f"""
SELECT hashtag, count(*) AS count FROM {_OCCURRENCES} GROUP BY hashtag"""

EXTRACT_STATUS_HASHTAGS_SQL = f"""
SELECT seq, status_id, CAST(pos AS INTEGER) AS position, hashtag FROM {_OCCURRENCES}"""

STATUSES_ONLY_SQL = """
SELECT seq, status_id, created_at, author.id AS author_id FROM status_feed WHERE kind = 'status'"""

UNIQUE_STATUS_HASHTAG_COUNTS_SQL = f"""
SELECT hashtag, count(*) AS count
FROM (SELECT DISTINCT status_id, pos, hashtag FROM {_OCCURRENCES}) GROUP BY hashtag"""

DELETION_ADJUSTED_HASHTAG_COUNTS_SQL = f"""
SELECT hashtag, count(*) AS count FROM {_OCCURRENCES} o
WHERE NOT EXISTS (SELECT 1 FROM status_feed d
                  WHERE d.kind = 'delete' AND d.deleted_status_id = o.status_id)
GROUP BY hashtag"""

HASHTAG_COUNTS_BY_LANG_SQL = f"""
SELECT lang, hashtag, count(*) AS count FROM {_OCCURRENCES} GROUP BY lang, hashtag"""

AUTHOR_HASHTAG_COUNTS_SQL = f"""
SELECT author_id, hashtag, count(*) AS count FROM {_OCCURRENCES} GROUP BY author_id, hashtag"""

TOP_HASHTAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, hashtag) AS INTEGER) AS rank, hashtag, count
FROM ({HASHTAG_COUNTS_SQL}) QUALIFY rank <= 50"""

HOURLY_HASHTAG_COUNTS_SQL = f"""
SELECT to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS window_start, hashtag,
       count(*) AS count
FROM {_OCCURRENCES} GROUP BY 1, 2"""

HASHTAG_PAIRS_SQL = """
WITH s AS (SELECT seq, list_distinct(list_transform(entities.hashtags, lambda h: h.text)) AS tags
           FROM status_feed WHERE kind = 'status'),
     a AS (SELECT seq, unnest(tags) AS tag_a FROM s),
     b AS (SELECT seq, unnest(tags) AS tag_b FROM s)
SELECT tag_a, tag_b, count(*) AS statuses FROM a JOIN b USING (seq)
WHERE tag_a < tag_b GROUP BY tag_a, tag_b"""

AUTHOR_STATUS_COUNTS_SQL = """
SELECT author.id AS author_id, count(*) AS statuses, count(DISTINCT status_id) AS distinct_statuses,
       CAST(sum(coalesce(len(entities.hashtags), 0)) AS BIGINT) AS hashtags
FROM status_feed WHERE kind = 'status' GROUP BY author.id"""

NOTICE_COUNTS_SQL = """
SELECT kind, count(*) AS rows, CAST(sum(limit_track) AS BIGINT) AS undelivered
FROM status_feed GROUP BY kind"""

RETWEET_COUNTS_SQL = """
SELECT retweet_of_id, count(DISTINCT status_id) AS retweets FROM status_feed
WHERE kind = 'status' AND retweet_of_id IS NOT NULL GROUP BY retweet_of_id"""

STATUS_TEXT_WORD_COUNTS_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM status_feed WHERE kind = 'status')
WHERE word <> '' GROUP BY word"""

HASHTAG_CASE_VARIANTS_SQL = f"""
SELECT lower(hashtag) AS folded, count(*) AS variants, CAST(sum(count) AS BIGINT) AS count
FROM ({HASHTAG_COUNTS_SQL}) GROUP BY lower(hashtag) HAVING count(*) > 1"""

LATE_STATUSES_SQL = """
SELECT seq, status_id, created_at, arrived_at,
       CAST(floor((epoch_us(arrived_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM status_feed
WHERE kind = 'status' AND epoch_us(arrived_at) - epoch_us(created_at) > 3600000000"""

_WORDS = """(SELECT sentence_id, source, arrived_at,
        list_filter(string_split(sentence, ' '), lambda w: w <> '') AS words FROM sentence_feed)"""

SPLIT_SENTENCE_WORDS_SQL = f"""
SELECT sentence_id, CAST(pos AS INTEGER) AS position, word
FROM (SELECT sentence_id, unnest(range(len(words))) AS pos, unnest(words) AS word FROM {_WORDS})"""

WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest(words) AS word FROM {_WORDS}) GROUP BY word"""

WORD_COUNTS_BY_SOURCE_SQL = f"""
SELECT source, word, count(*) AS count
FROM (SELECT source, unnest(words) AS word FROM {_WORDS}) GROUP BY source, word"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNTS_SQL}) QUALIFY rank <= 100"""

RECURRING_SENTENCES_SQL = """
SELECT sentence, count(*) AS rows, count(DISTINCT sentence_id) AS messages FROM sentence_feed
WHERE sentence IS NOT NULL AND NOT regexp_full_match(sentence, '\\s*')
GROUP BY sentence HAVING count(*) > 1"""

TOP_HASHTAGS_PER_HOUR_SQL = f"""
SELECT hour_start, CAST(rank AS INTEGER) AS rank, hashtag, count FROM (
  SELECT hour_start, hashtag, count,
         row_number() OVER (PARTITION BY hour_start ORDER BY count DESC, hashtag) AS rank
  FROM (SELECT to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start, hashtag,
               count(*) AS count
        FROM {_OCCURRENCES} GROUP BY 1, 2))
WHERE rank <= 10"""

HASHTAG_LIFETIMES_SQL = f"""
SELECT hashtag, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen, count(*) AS count
FROM {_OCCURRENCES} GROUP BY hashtag"""
