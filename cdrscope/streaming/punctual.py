"""Live statistics that appear on time, and are corrected by the records that come late.

Waiting half a day for the last records would hold every statistic back.  Here a
record that arrives more than ``wait_seconds`` after its bucket's end doesn't count
at once but goes to a table of its own.  Buckets therefore close after that time, and
:func:`correct_history` adds the late records whenever it is run.

Records must be read in the order of their arrival.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdrscope.functions import bucket_end_millis
from cdrscope.operators import rates
from cdrscope.operators.topology import topology_enrich
from cdrscope.session import ship_package
from cdrscope.sources.sinks import read_stats_history, read_table, upsert_stats
from cdrscope.streaming.batches import HistoryWriter, read_batches, start_writer, write_batch
from cdrscope.streaming.counters import STATS_TABLE, StatsStep, stream_counters

COUNTER_TABLE = "counters"
LATE_TABLE = "late_records"
WAIT_SECONDS = 3600


def is_late(wait_seconds: int, bucket_seconds: int) -> Column:
    """Whether a record arrived ``wait_seconds`` or more after the end of its bucket."""
    due = bucket_end_millis("last_update", bucket_seconds) + wait_seconds * 1000
    return F.coalesce(F.unix_millis("arrived_at") >= due, F.lit(False))


class PunctualStep(StatsStep):
    """``foreachBatch`` step: statistics of closed buckets, with the counters that a correction needs."""

    def __init__(self, out_dir: str, params: rates.StatsParams):
        super().__init__(out_dir, params)
        self.counters = HistoryWriter(os.path.join(out_dir, COUNTER_TABLE))

    def _process(self, counters: DataFrame, batch_id: int) -> None:
        self.counters(counters, batch_id)
        super()._process(counters, batch_id)


class LateStep:
    """``foreachBatch`` step: keep late records; a repeated batch replaces its own."""

    def __init__(self, out_dir: str):
        self.path = os.path.join(out_dir, LATE_TABLE)

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        write_batch(records, self.path, batch_id)


def start_punctual_stats(records: DataFrame, out_dir: str, checkpoints: str, params: rates.StatsParams = rates.StatsParams(),
                         wait_seconds: int = WAIT_SECONDS, available_now: bool = True,
                         processing_seconds: int | None = None) -> list[StreamingQuery]:
    """Append punctual statistics to ``<out_dir>/stats`` and late records to ``<out_dir>/late_records``."""
    ship_package(records.sparkSession)
    late = is_late(wait_seconds, params.bucket_seconds)
    # No record is read before one that arrived earlier, so event time can't pass a punctual record by more than this.
    counters = stream_counters(records.filter(~late), params.bucket_seconds, params.short_stop_seconds,
                               f"{wait_seconds + params.bucket_seconds} seconds")
    steps = {"stats": (counters, PunctualStep(out_dir, params)), "late": (records.filter(late), LateStep(out_dir))}
    return [start_writer(rows.writeStream.outputMode("append").foreachBatch(step)
                         .option("checkpointLocation", os.path.join(checkpoints, name)), available_now, processing_seconds)
            for name, (rows, step) in steps.items()]


def late_counters(spark: SparkSession, out_dir: str, params: rates.StatsParams = rates.StatsParams()) -> DataFrame | None:
    """Counters of the late records so far, or ``None`` if there are none."""
    late = read_batches(spark, os.path.join(out_dir, LATE_TABLE))
    return late and rates.cdr_counters(topology_enrich(late), params.bucket_seconds, params.short_stop_seconds)


def correct_history(spark: SparkSession, out_dir: str, params: rates.StatsParams = rates.StatsParams()) -> None:
    """Merge corrected statistics of all elements with late records into ``<out_dir>/stats``.

    An element's rows are worked out anew from its counters and its late records, so
    the rate change of the bucket after a late record is right too, and running it
    again changes nothing.
    """
    late = late_counters(spark, out_dir, params)
    if late is None:
        return
    counters = read_table(spark, os.path.join(out_dir, COUNTER_TABLE))
    both = late if counters is None else late.unionByName(
        counters.select(*late.columns).join(late.select(*rates.ELEMENT).distinct(), rates.ELEMENT, "left_semi"))
    names = ["total", "starts", "short_stops", "long_stops"]
    summed = both.groupBy("time_millis", *rates.ELEMENT).agg(*(F.sum(name).alias(name) for name in names))
    upsert_stats(spark, rates.stats_from_counters(summed, params.bucket_seconds, params.min_records),
                 os.path.join(out_dir, STATS_TABLE))


def read_corrected(spark: SparkSession, out_dir: str, params: rates.StatsParams = rates.StatsParams()) -> DataFrame:
    """The statistics history, with the number of late records in each bucket."""
    stats = read_stats_history(spark, os.path.join(out_dir, STATS_TABLE))
    late = late_counters(spark, out_dir, params)
    if late is None:
        return stats.withColumn("late_records", F.lit(0).cast("long"))
    key = ["time_millis", *rates.ELEMENT]
    return (stats.join(late.select(*key, F.col("total").alias("late_records")), key, "left")
            .fillna(0, ["late_records"]))
