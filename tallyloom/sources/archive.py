"""External tables over a folder of archived tweet JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.tweet_json import decode_tweet_lines

# Declared columns of the archived tweet table.
ARCHIVE_DDL = ("createddate STRING, geolocation STRING, tweetmessage STRING, "
               "`user` STRUCT<geoenabled: BOOLEAN, id: INT, name: STRING, "
               "screenname: STRING, userlocation: STRING>")


def register_archive(spark: SparkSession, folder: str, database: str,
                     name: str = "twitter_data") -> tuple[str, str]:
    """Register an archive folder as external tables; the files are never moved.

    Creates ``<name>`` as a JSON table with the declared schema (Spark's own
    case-sensitive reader, the fast path) and ``<name>_lines`` as a text table
    of the raw lines, decoded with folded keys by :func:`read_archive`. Both are
    dropped first if present, which keeps the files, so registering again gives
    the same rows. Files are found in every subfolder of ``folder``.
    """
    json_table = f"`{database}`.`{name}`"
    lines_table = f"`{database}`.`{name}_lines`"
    spark.sql(f"DROP TABLE IF EXISTS {json_table}")
    spark.sql(f"CREATE TABLE {json_table} ({ARCHIVE_DDL}) USING json "
              f"OPTIONS (recursiveFileLookup 'true') LOCATION '{folder}'")
    spark.sql(f"DROP TABLE IF EXISTS {lines_table}")
    spark.sql(f"CREATE TABLE {lines_table} (value STRING) USING text "
              f"OPTIONS (recursiveFileLookup 'true') LOCATION '{folder}'")
    return f"{database}.{name}", f"{database}.{name}_lines"


def read_archive(spark: SparkSession, lines_table: str, fold_keys: bool = True
                 ) -> DataFrame:
    """Decoded rows of a registered archive, one per non-blank line."""
    lines = spark.table(lines_table).select(F.col("value").alias("line"))
    return decode_tweet_lines(lines, keep=(), fold_keys=fold_keys)
