"""Short-term hashtag trend forecasts from hourly counts.

For every hashtag and landing hour the last ``history`` hours (hours without
the hashtag count as zero) are fitted with a least-squares line; its slope is
the trend and its value one hour ahead, floored at zero, the forecast. Hashtags
with a positive trend are rising. The fit needs only two range-window sums per
row -- sum(y) and sum(x*y) -- because the x positions of a fixed-width window
are always the same, so no per-hashtag series is ever gathered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.dates import utc_hour
from tallyloom.operators.hashtags import hashtag_occurrences


def hourly_landing_counts(feed: DataFrame) -> DataFrame:
    """Hashtag occurrences per UTC landing hour."""
    occ = hashtag_occurrences(feed, "arrived_at").select(
        utc_hour("arrived_at").alias("hour_start"), "hashtag")
    return occ.groupBy("hour_start", "hashtag").agg(F.count(F.lit(1)).alias("count"))


def linear_trend(hourly: DataFrame, key: str, history: int = 6) -> DataFrame:
    """Add ``trend`` (per hour) and ``forecast`` (next hour) to hourly counts.

    ``hourly`` has ``hour_start``, ``key`` and ``count``; one row per key and
    hour in which the key occurred.
    """
    n = history
    mean_x = -(n - 1) / 2.0
    sxx = n * (n * n - 1) / 12.0
    hour_no = (F.unix_seconds("hour_start") / 3600).cast("bigint")
    frame = (Window.partitionBy(key).orderBy("_h").rangeBetween(-(n - 1), 0))
    with_sums = (hourly.withColumn("_h", hour_no)
                 .withColumn("_s0", F.sum("count").over(frame))
                 .withColumn("_s1", F.sum(F.col("_h") * F.col("count")).over(frame)))
    sum_xy = F.col("_s1") - F.col("_h") * F.col("_s0")
    slope = (sum_xy - F.lit(mean_x) * F.col("_s0")) / F.lit(sxx)
    level = F.col("_s0") / F.lit(float(n))
    forecast = F.greatest(F.lit(0.0), level + slope * F.lit(1.0 - mean_x))
    return (with_sums.withColumn("trend", slope)
            .withColumn("forecast", forecast)
            .drop("_h", "_s0", "_s1"))


def hashtag_trend_forecast(feed: DataFrame, history: int = 6) -> DataFrame:
    """Hashtags on the rise in a feed; see :func:`rising_hashtags`."""
    first, latest = feed.agg(F.min(utc_hour("arrived_at")), F.max(utc_hour("arrived_at"))).first()
    return rising_hashtags(hourly_landing_counts(feed), first, latest, history)


def rising_hashtags(hourly: DataFrame, first: dt.datetime | None, latest: dt.datetime | None, history: int = 6) -> DataFrame:
    """Hashtags on the rise, with a forecast for the hour after the latest one.

    ``hourly`` has the occurrences by ``hour_start`` and ``hashtag``. The trend is fitted to
    the last ``history`` hours, or to as many as there are since ``first``; hours before it
    are unknown, not zero. In the result ``hour_start`` is the hour forecast and ``count`` the
    occurrences in the latest hour. Less than two hours have no trend and give no row.
    """
    hours = 0 if latest is None else int((latest - first).total_seconds()) // 3600 + 1
    n = min(history, hours)
    x = F.timestamp_diff("HOUR", F.lit(latest).cast("timestamp"), F.col("hour_start"))
    recent = hourly.withColumn("_x", x).where(F.col("_x") > -n if n > 1 else F.lit(False))
    mean_x = -(n - 1) / 2.0
    sxx = n * (n * n - 1) / 12.0 if n > 1 else 1.0
    total = F.sum("count")
    slope = (F.sum(F.col("_x") * F.col("count")) - F.lit(mean_x) * total) / F.lit(sxx)
    fitted = recent.groupBy("hashtag").agg(
        F.coalesce(F.sum(F.when(F.col("_x") == 0, F.col("count"))), F.lit(0)).alias("count"),
        slope.alias("trend"), (total / F.lit(float(max(1, n)))).alias("_level"))
    ahead = F.greatest(F.lit(0.0), F.col("_level") + F.col("trend") * F.lit(1.0 - mean_x))
    following = F.lit(latest).cast("timestamp") + F.expr("INTERVAL 1 HOUR")
    return (fitted.where(F.col("trend") > 0)
            .select(following.alias("hour_start"), "hashtag", "count", "trend", ahead.alias("forecast")))
