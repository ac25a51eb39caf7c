"""Land a feed into a columnar table exactly once, surviving restarts.

The file sink records every committed batch in its own metadata log next to
the data; readers of the table see only committed files, and a batch that is
replayed after a crash is recognised and skipped. Together with the source
offsets in the checkpoint this gives one stored row per landed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyloom.streaming.counts import read_landed


def start_landing(spark: SparkSession, landing: str, schema: StructType | str,
                  table_path: str, checkpoint: str, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Append every landed row, unchanged, to the Parquet table at ``table_path``."""
    stream = read_landed(spark, landing, schema, fmt, max_files_per_trigger)
    return append_stream(stream, table_path, checkpoint, available_now)


def append_stream(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
                  ) -> StreamingQuery:
    """Append the rows of any stream to the Parquet table at ``table_path``."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_landed_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Committed rows of a landed table (uncommitted files are never read)."""
    return spark.read.parquet(table_path)
