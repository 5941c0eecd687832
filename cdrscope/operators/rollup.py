"""Stored statistics condensed to hours, so that a long history stays small."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["time_millis", "bras", "dslam"]
HOUR_SECONDS = 3600


def hourly_stats(stats: DataFrame, bucket_seconds: int = 120, min_records: int = 10) -> DataFrame:
    """One row per element and hour with stored rows; ``time_millis`` is the hour's end.

    Repeated rows count once.  ``rate_change`` compares an hour's records with the element's
    latest earlier hour, if that had more than ``min_records``.  The ratios are means weighted
    by records; buckets with ``min_records`` or fewer hold placeholders, which are left out.
    ``peak_rate`` is the highest rate of a single bucket.
    """
    hour = HOUR_SECONDS * 1000
    rows = stats.dropDuplicates(KEY).select(
        (F.ceil(F.col("time_millis") / hour) * hour).alias("time_millis"), "bras", "dslam", "cdr_rate",
        F.floor(F.col("cdr_rate") * bucket_seconds + 0.5).alias("n"), "start_ratio", "short_stop_ratio")
    weight = F.when(F.col("n") > min_records, F.col("n"))
    hours = rows.groupBy(*KEY).agg(
        F.sum("n").alias("total"), F.max("cdr_rate").alias("peak_rate"),
        *[(F.sum(weight * F.col(name)) / F.sum(weight)).alias(name) for name in ("start_ratio", "short_stop_ratio")])
    before = F.lag("total").over(Window.partitionBy("bras", "dslam").orderBy("time_millis"))
    return hours.withColumn("before", before).select(
        *KEY, (F.col("total") / HOUR_SECONDS).alias("cdr_rate"), "peak_rate",
        F.when(F.col("before") > min_records, (F.col("total") - F.col("before")) / F.col("before")).otherwise(0.0)
        .alias("rate_change"),
        F.coalesce("start_ratio", F.lit(1.0)).alias("start_ratio"),
        F.coalesce("short_stop_ratio", F.lit(0.0)).alias("short_stop_ratio"))
