"""Exact deduplication that keeps very frequent texts out of the shuffle.

A text copied onto a large share of all rows would send all these rows to one
task. A Misra-Gries pass over the digests finds every such text with a bounded
number of counters. Their winning rows are worked out exactly by a pre-summed
count and are few enough to broadcast, so copies of frequent texts are settled
where they lie; all other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.tables import written

#: Counters of each Misra-Gries summary. At most this many digests are broadcast.
COUNTERS = 1000


def frequent_digests(digests: DataFrame, column: str, counters: int = COUNTERS) -> DataFrame:
    """A superset of the values held by more than 2 / (counters + 1) of all rows.

    Each partition keeps at most ``counters`` counts. The summed counts of a value
    fall short of its frequency by rows / (counters + 1) at most, and they sum to no
    more than all rows, so at most ``counters`` + 1 values pass the threshold.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = {}, 0
        for batch in batches:
            rows += batch.num_rows
            for pair in batch.column(0).value_counts().to_pylist():
                counts[pair["values"]] = counts.get(pair["values"], 0) + pair["counts"]
            if len(counts) > counters:
                sizes = np.fromiter(counts.values(), np.int64)
                cut = np.partition(sizes, len(sizes) - counters - 1)[len(sizes) - counters - 1]
                counts = {value: n - cut for value, n in counts.items() if n > cut}
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *counts], pa.binary()), pa.array([rows, *counts.values()], pa.int64())],
            names=["value", "n"],
        )

    sums = (
        digests.where(F.col(column).isNotNull()).select(column)
        .mapInArrow(summarise, "value binary, n bigint")
        .groupBy("value").agg(F.sum("n").alias("n"))
    )
    summary = written(sums, "frequent-digests")
    rows = summary.where("value is null").agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    return summary.where(F.col("value").isNotNull() & (F.col("n") * (counters + 1) >= rows)).select(
        F.col("value").alias(column)
    )


def duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str | Column = "text", counters: int = COUNTERS
) -> DataFrame:
    """For every row the row that stays of its text: the one with the largest key.

    Returns ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, one row
    for each input row. A null text counts as empty. A null key loses against any
    other. Of repeated rows with the winning key exactly one is marked as kept.
    """
    text = F.col(text) if isinstance(text, str) else text
    digest = F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))
    rows = written(
        docs.select(F.col(key).alias("id"), digest.alias("digest"), F.monotonically_increasing_id().alias("row")),
        "digests",
    )
    frequent = F.broadcast(frequent_digests(rows, "digest", counters))
    winner = [F.max(F.struct("id", "row")).alias("best"), F.count("*").alias("group_size")]
    winners = rows.join(frequent, "digest", "left_semi").groupBy("digest").agg(*winner)
    winners = F.broadcast(written(winners, "frequent-winners"))
    settled = rows.join(winners, "digest")
    rest = rows.join(winners, "digest", "left_anti")
    settled = settled.unionByName(rest.join(rest.groupBy("digest").agg(*winner), "digest"))
    return settled.select(
        F.col("id").alias(key),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with the columns of ``docs``.

    Of equal texts the row with the largest key stays; of repeated rows with that
    same key and text, one stays, the first by the text form of its other columns.
    """
    groups = duplicate_groups(docs, key, text)
    lost = groups.where("not kept").select(
        F.col(key).alias("lost_key"), F.col("text_sha256").alias("lost_text"), F.col(key).eqNullSafe(F.col("keep_id")).alias("twin")
    )
    digest = F.sha2(F.coalesce(docs[text], F.lit("")).cast("binary"), 256)
    same = docs[key].eqNullSafe(lost["lost_key"]) & (digest == lost["lost_text"])
    stay = docs.join(lost, same, "left_anti")
    twins = docs.join(lost.where("twin"), same, "left_semi")
    named = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    one = twins.groupBy(F.col(f"`{key}`").alias("k"), F.sha2(F.coalesce(twins[text], F.lit("")).cast("binary"), 256).alias("d")).agg(
        F.min_by(named, F.to_json(named)).alias("row")
    )
    return stay.unionByName(one.select("row.*"))
