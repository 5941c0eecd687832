"""Record counters and rate statistics per network element and time bucket.

The statistics job answers, per element ``(bras, dslam)`` and bucket of
``bucket_seconds``: how many records per second arrived, how that changed
against the element's previous busy bucket, and what share of records were
session starts and very short sessions.

Plan shape: the raw records are reduced by one hash aggregation keyed on
``(time_millis, bras, dslam)``; Spark combines map-side, so a hot element
costs at most one partial row per bucket per task before the shuffle.  The
``lag`` for the rate change then runs over the small counters table,
partitioned by element and ordered by bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdrscope.functions import bucket_end_millis, ratio_or, record_kind, strip_control

ELEMENT = ["bras", "dslam"]
STATS_COLUMNS = ["time_millis", "bras", "dslam", "cdr_rate", "rate_change",
                 "start_ratio", "short_stop_ratio"]
COUNTER_COLUMNS = ["time_millis", "bras", "dslam", "total", "starts",
                   "short_stops", "long_stops"]


@dataclass(frozen=True)
class StatsParams:
    """Settings of the statistics job (defaults are the shipped settings)."""

    bucket_seconds: int = 120
    short_stop_seconds: int = 5
    min_records: int = 10


@dataclass(frozen=True)
class Thresholds:
    """Alert thresholds: a useful drop threshold is negative."""

    drop: float = -0.5
    rise: float = 0.5
    short_ratio: float = 0.15
    start_ratio: float = 0.45


def cdr_classify(records: DataFrame, short_stop_seconds: int = 5) -> DataFrame:
    """Label each record ``start``, ``short_stop``, ``long_stop`` or ``other``."""
    return records.withColumn("kind", record_kind("state", "duration", short_stop_seconds))


def cdr_counters(records: DataFrame, bucket_seconds: int = 120, short_stop_seconds: int = 5,
                 time_col: str = "last_update") -> DataFrame:
    """Records, starts, short stops and long stops per element and bucket.

    ``records`` must carry ``bras`` and ``dslam``.  ``time_col`` picks the
    clock: event time (``last_update``) or arrival (``arrived_at``).
    """
    state, duration = F.col("state"), F.col("duration")
    return (records
            .select(bucket_end_millis(time_col, bucket_seconds).alias("time_millis"),
                    "bras", "dslam", "state", "duration")
            .groupBy("time_millis", "bras", "dslam")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(state == "A").alias("starts"),
                 F.count_if((state == "C") & (duration < short_stop_seconds)).alias("short_stops"),
                 F.count_if((state == "C") & (duration >= short_stop_seconds)).alias("long_stops")))


def _stats_columns(previous_total: Column, bucket_seconds: int, min_records: int) -> list[Column]:
    total = F.col("total")
    enough = total > F.lit(min_records)
    return [
        "time_millis", "bras", "dslam",
        (total.cast("double") / F.lit(float(bucket_seconds))).alias("cdr_rate"),
        F.when(previous_total > F.lit(min_records),
               (total - previous_total).cast("double") / previous_total.cast("double"))
        .otherwise(F.lit(0.0)).alias("rate_change"),
        ratio_or("starts", "total", enough, 1.0).alias("start_ratio"),
        ratio_or("short_stops", "total", enough, 0.0).alias("short_stop_ratio"),
    ]


def stats_from_counters(counters: DataFrame, bucket_seconds: int = 120,
                        min_records: int = 10) -> DataFrame:
    """Rate, rate change and ratios from counters.

    The rate change compares a bucket with the element's latest earlier
    bucket that has records; it is 0 unless that bucket held more than
    ``min_records``.  Ratios fall back to 1 and 0 unless the bucket itself
    held more than ``min_records``.
    """
    by_element = Window.partitionBy(*ELEMENT).orderBy("time_millis")
    previous = F.lag("total").over(by_element)
    return counters.select(*_stats_columns(previous, bucket_seconds, min_records))


def stats_from_previous(counters: DataFrame, previous_total: Column,
                        params: StatsParams = StatsParams()) -> DataFrame:
    """Statistics of counters whose previous busy bucket's total is already known."""
    return counters.select(*_stats_columns(previous_total, params.bucket_seconds, params.min_records))


def cdr_stats(records: DataFrame, params: StatsParams = StatsParams(),
              time_col: str = "last_update") -> DataFrame:
    """The statistics rows for enriched records (see :mod:`cdrscope.operators.topology`)."""
    counters = cdr_counters(records, params.bucket_seconds, params.short_stop_seconds, time_col)
    return stats_from_counters(counters, params.bucket_seconds, params.min_records)


def fill_silent_buckets(counters: DataFrame, bucket_seconds: int = 120) -> DataFrame:
    """Counters with zero rows for each element's empty buckets.

    Each element gets every bucket from its first bucket with records up to
    the latest bucket of the whole input, so that silence becomes visible.
    Gaps are expanded from the counters (one row per element and bucket),
    never from raw records; the latest bucket is a scalar subquery.
    """
    step = bucket_seconds * 1000
    last = counters.agg(F.max("time_millis")).scalar()
    by_element = Window.partitionBy(*ELEMENT).orderBy("time_millis")
    next_time = F.lead("time_millis").over(by_element)
    spans = counters.select(
        "bras", "dslam", "time_millis", "total", "starts", "short_stops", "long_stops",
        F.coalesce(next_time - F.lit(step), last).alias("_fill_until"))
    fills = (spans
             .filter(F.col("_fill_until") > F.col("time_millis"))
             .select("bras", "dslam",
                     F.explode(F.sequence(F.col("time_millis") + F.lit(step),
                                          F.col("_fill_until"), F.lit(step).cast("bigint")))
                     .alias("time_millis"))
             .select("time_millis", "bras", "dslam",
                     *[F.lit(0).cast("bigint").alias(c)
                       for c in ("total", "starts", "short_stops", "long_stops")]))
    return counters.select(*COUNTER_COLUMNS).unionByName(fills)


def stats_with_gaps_filled(records: DataFrame, params: StatsParams = StatsParams()) -> DataFrame:
    """Statistics where an element's silent buckets appear with total 0.

    The rate change then compares with the immediately preceding bucket, so
    an element falling silent shows -1.
    """
    counters = cdr_counters(records, params.bucket_seconds, params.short_stop_seconds)
    filled = fill_silent_buckets(counters, params.bucket_seconds)
    return stats_from_counters(filled, params.bucket_seconds, params.min_records)


def silent_elements(records: DataFrame, bucket_seconds: int = 120,
                    min_records: int = 10) -> DataFrame:
    """Buckets in which an element that was busy in the bucket before sent nothing.

    One row per element and empty bucket ``b`` up to the latest bucket of
    the input, where the element had more than ``min_records`` records in
    bucket ``b - 1``; ``previous_total`` is that count.
    """
    step = bucket_seconds * 1000
    counters = cdr_counters(records, bucket_seconds)
    last = counters.agg(F.max("time_millis")).scalar()
    by_element = Window.partitionBy(*ELEMENT).orderBy("time_millis")
    following = F.lead("time_millis").over(by_element)
    return (counters
            .select("bras", "dslam", "time_millis", "total", following.alias("_next"))
            .filter((F.col("total") > F.lit(min_records))
                    & (F.col("time_millis") + F.lit(step) <= last)
                    & (F.col("_next").isNull()
                       | (F.col("_next") != F.col("time_millis") + F.lit(step))))
            .select((F.col("time_millis") + F.lit(step)).alias("time_millis"),
                    "bras", "dslam", F.col("total").alias("previous_total")))


def stop_cause_mix(records: DataFrame, params: StatsParams = StatsParams()) -> DataFrame:
    """Share of each termination cause among the stops of an element and bucket.

    ``short_stop_ratio`` is the statistics' value for the element and bucket.
    Records are counted per cause first (null for records that aren't stops), so
    the window over an element's bucket sees one row per cause.
    """
    stop = F.col("state") == "C"
    cause = F.coalesce(F.nullif(strip_control("termination_cause"), F.lit("")), F.lit("none"))
    counts = (records.groupBy(bucket_end_millis("last_update", params.bucket_seconds).alias("time_millis"),
                              *ELEMENT, F.when(stop, cause).alias("cause"))
              .agg(F.count("*").alias("n"),
                   F.count_if(stop & (F.col("duration") < params.short_stop_seconds)).alias("short")))
    bucket = Window.partitionBy("time_millis", *ELEMENT)
    totals = counts.select(
        "*", F.sum("n").over(bucket).alias("total"), F.sum("short").over(bucket).alias("short_stops"),
        F.sum(F.when(F.col("cause").isNotNull(), F.col("n"))).over(bucket).alias("all_stops"))
    return totals.where("cause is not null").select(
        "time_millis", *ELEMENT, "cause", F.col("n").alias("stops"),
        (F.col("n") / F.col("all_stops")).alias("share"),
        ratio_or("short_stops", "total", F.col("total") > params.min_records, 0.0).alias("short_stop_ratio"))


def threshold_alerts(stats: DataFrame, thresholds: Thresholds | None = Thresholds()) -> DataFrame:
    """Keep statistics rows that cross a threshold; boundaries count.

    ``thresholds=None`` switches the filter off and keeps every row.
    """
    if thresholds is None:
        return stats
    return stats.filter((F.col("rate_change") <= thresholds.drop)
                        | (F.col("rate_change") >= thresholds.rise)
                        | (F.col("short_stop_ratio") >= thresholds.short_ratio)
                        | (F.col("start_ratio") <= thresholds.start_ratio))
