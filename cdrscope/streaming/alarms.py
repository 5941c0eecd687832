"""Live alarms for network elements that fall silent.

An element is silent in a bucket without its records when the bucket before held
more than ``min_records``.  Silence shows as soon as any other element's records
close the bucket, so an alarm doesn't wait for the element itself.  Raising and
closing an alarm are separate rows of one append-only table, which readers join:
an alarm without an end is still on.

Each element's latest bucket is carried from batch to batch; it holds all that the
next batch needs to know.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdrscope.session import ship_package
from cdrscope.sources.sinks import read_table
from cdrscope.streaming.batches import CarriedTable, start_writer, write_batch
from cdrscope.streaming.counters import DEFAULT_LATENESS, stream_counters

ELEMENT = ["bras", "dslam"]
ALARM_SCHEMA = "time_millis long, bras string, dslam string, previous_total long, back_millis long"
ALARM_TABLE = "outage_alarms"


def silences(buckets: DataFrame, last: int, step: int, min_records: int = 10) -> DataFrame:
    """Outages in ``buckets`` (time_millis, bras, dslam, total) that begin no later than the bucket ending at ``last``.

    Returns time_millis (end of the first silent bucket), the element,
    previous_total and back_millis (start of the bucket in which its records
    return, null while it is silent).
    """
    following = F.lead("time_millis").over(Window.partitionBy(*ELEMENT).orderBy("time_millis"))
    return (buckets.withColumn("following", following)
            .filter((F.col("total") > min_records) & (F.col("time_millis") + step <= last)
                    & F.coalesce(F.col("following") > F.col("time_millis") + step, F.lit(True)))
            .select((F.col("time_millis") + step).alias("time_millis"), *ELEMENT, F.col("total").alias("previous_total"),
                    (F.col("following") - step).alias("back_millis")))


class AlarmStep:
    """``foreachBatch`` step: closed counters to raised and closed alarms."""

    def __init__(self, out_dir: str, bucket_seconds: int = 120, min_records: int = 10):
        self.step = int(bucket_seconds) * 1000
        self.min_records = int(min_records)
        self.path = os.path.join(out_dir, ALARM_TABLE)
        self.latest = CarriedTable(os.path.join(out_dir, "latest_buckets"))

    def __call__(self, counters: DataFrame, batch_id: int) -> None:
        spark = counters.sparkSession
        new = counters.select("time_millis", *ELEMENT, "total")
        before = self.latest.read(spark, batch_id)
        buckets = (new if before is None else new.unionByName(before)).persist()
        try:
            last = buckets.agg(F.max("time_millis")).first()[0]
            if last is not None:
                since = before.agg(F.max("time_millis")).first()[0] if before is not None else None
                found = silences(buckets, last, self.step, self.min_records)
                # What had begun by the last batch was raised then; only its end can be new.
                write_batch(found.filter((F.col("time_millis") > F.lit(since or 0)) | F.col("back_millis").isNotNull()),
                            self.path, batch_id)
            newest = buckets.groupBy(*ELEMENT).agg(F.max(F.struct("time_millis", "total")).alias("r"))
            self.latest.write(newest.select("r.time_millis", *ELEMENT, "r.total"), batch_id)
        finally:
            buckets.unpersist()


def start_outage_alarms(records: DataFrame, out_dir: str, checkpoint: str, bucket_seconds: int = 120,
                        min_records: int = 10, allowed_lateness: str = DEFAULT_LATENESS, available_now: bool = True,
                        processing_seconds: int | None = None) -> StreamingQuery:
    """Raise and close alarms in ``<out_dir>/outage_alarms`` as buckets close."""
    ship_package(records.sparkSession)
    writer = (stream_counters(records, bucket_seconds, allowed_lateness=allowed_lateness).writeStream.outputMode("append")
              .foreachBatch(AlarmStep(out_dir, bucket_seconds, min_records)).option("checkpointLocation", checkpoint))
    return start_writer(writer, available_now, processing_seconds)


def read_alarms(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per outage; ``back_millis`` is null while the element is silent."""
    table = read_table(spark, os.path.join(out_dir, ALARM_TABLE))
    if table is None:
        return spark.createDataFrame([], ALARM_SCHEMA)
    return (table.groupBy("time_millis", *ELEMENT)
            .agg(F.max("previous_total").alias("previous_total"), F.max("back_millis").alias("back_millis")))
