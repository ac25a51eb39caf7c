"""A current table of statuses, kept up to date while the feed arrives.

Every batch is reduced to one row per status (its first and latest delivery, and whether
it was deleted) and one per account (its latest location withdrawal), and merged with the
table as the batch before left it. The result is a new version of the table, complete in a
folder of its own; readers switch to it once it is whole. Only minimums and maximums are
kept, so the table does not depend on how the stream was cut, and a batch that is replayed
starts from the same earlier version and replaces its own. The stream needs no state store.

A version costs one pass over the table, so triggers should be as far apart as readers can
wait. Earlier versions stay until their folders are removed; only the newest is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.streaming.batches import finished_batches

_MERGED = {"first_seq": F.min, "latest": F.max, "deleted": F.max, "withdrawn_seq": F.max}


def _merge(rows: DataFrame) -> DataFrame:
    return rows.groupBy("status_id", "account_id").agg(*[f(c).alias(c) for c, f in _MERGED.items()])


def _changes(feed: DataFrame) -> DataFrame:
    """What each row of the feed says about a status or an account; other rows say nothing."""
    kind = F.col("kind")
    status, delete, scrub = kind == "status", kind == "delete", kind == "scrub_geo"
    delivery = F.struct("seq", "created_at", F.col("author.id").alias("author_id"), F.col("author.screen_name"),
                        F.col("author.location"), "text")
    return feed.select(
        F.when(status, F.col("status_id")).when(delete, F.col("deleted_status_id")).alias("status_id"),
        F.when(scrub, F.col("author.id")).alias("account_id"),
        F.when(status, F.col("seq")).alias("first_seq"), F.when(status, delivery).alias("latest"),
        delete.alias("deleted"), F.when(scrub, F.col("seq")).alias("withdrawn_seq"),
    ).where("status_id IS NOT NULL OR account_id IS NOT NULL")


def start_current_statuses(feed: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Bring the table at ``table`` up to date with all that has landed, then stop."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, rows = batch.sparkSession, _changes(batch)
        before = [i for i in finished_batches(spark, table) if i < batch_id]
        if before:
            rows = rows.union(spark.read.schema(rows.schema).parquet(f"{table}/batch={before[-1]}"))
        _merge(rows).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    return (feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_current_statuses(spark: SparkSession, table: str) -> DataFrame:
    """One row per status that is not deleted, as last delivered, from the newest version alone.

    The location is NULL if the account withdrew it after the status first arrived.
    """
    versions = finished_batches(spark, table)
    if not versions:
        raise FileNotFoundError(f"no version of the table of statuses in {table}")
    rows = spark.read.parquet(f"{table}/batch={versions[-1]}")
    accounts = rows.where("account_id IS NOT NULL").select("account_id", "withdrawn_seq")
    # Columns named alike in both are taken from the statuses alone.
    current = rows.where("latest IS NOT NULL AND NOT deleted").select("status_id", "first_seq", "latest.*")
    kept = F.when(F.col("withdrawn_seq").isNull() | (F.col("withdrawn_seq") <= F.col("first_seq")), F.col("location"))
    return (current.join(accounts, F.col("author_id") == F.col("account_id"), "left")
            .select("status_id", "created_at", "author_id", "screen_name", kept.alias("location"), "text"))
