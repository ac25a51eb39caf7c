"""Top-k reports over counted keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(counts: DataFrame, key: str, n: int, count: str = "count") -> DataFrame:
    """The ``n`` keys with the highest count, ties by key in code-point order.

    ``orderBy`` + ``limit`` plans as a per-partition top-n followed by one
    merge of at most ``n`` rows per partition, so only ``n`` rows per task
    travel; the rank is numbered over those ``n`` rows alone.
    """
    order = [F.col(count).desc(), F.col(key).asc()]
    best = counts.orderBy(*order).limit(n)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key, count)
