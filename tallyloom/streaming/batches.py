"""Folders that a stream writes, one for each micro-batch."""

from __future__ import annotations

from pyspark.sql import SparkSession


def finished_batches(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the batches below ``folder`` that were written to their end, ascending.

    A batch is a folder ``batch=<id>``; Spark marks it when its last file is in place, so
    one that a crash cut short does not count.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return sorted(int(name[6:]) for name in names if name.startswith("batch=") and fs.exists(path.suffix(f"/{name}/_SUCCESS")))
