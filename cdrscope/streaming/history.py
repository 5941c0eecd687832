"""Live history of open sessions: the count per element at the end of every closed bucket.

1. A bucket closes when the watermark passes its end.  Built-in aggregation
   then gives the deciding record of every session with records in it.
2. Each batch adds the sessions that were open at the end of the last closed bucket,
   so every change of place is known, and works out the counts like the batch job.
3. The rows of newly closed buckets are appended to the history, and the sessions
   that are open now are kept for the next batch.  Closed sessions need no memory:
   their records can only fall into later buckets.

A bucket is written once, together with the quiet ones before it.  Records later
than ``allowed_lateness`` don't count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdrscope.operators.sessions import count_changes, counts_over_time
from cdrscope.session import ship_package
from cdrscope.sources.sinks import read_table
from cdrscope.streaming.batches import CarriedTable, HistoryWriter, start_writer
from cdrscope.streaming.counters import DEFAULT_LATENESS, traffic

COLUMNS = ["time_millis", "bras", "dslam", "sessions"]
PLACE_SCHEMA = "session_id string, time_millis long, bras string, dslam string, is_open boolean"
HISTORY_TABLE = "session_history"


def stream_places(records: DataFrame, bucket_seconds: int = 120, allowed_lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Where each session with records in a closed bucket was at its end, and whether it was open."""
    deciding = F.struct("last_update", (F.col("state") != "A").alias("not_start"), "nas_port", "bras", "dslam", "state")
    return (traffic(records.filter(F.col("session_id").isNotNull() | F.col("bras").isNull()), allowed_lateness)
            .groupBy(F.window("last_update", f"{int(bucket_seconds)} seconds").alias("bucket"), "session_id")
            .agg(F.max(deciding).alias("r"))
            .select("session_id", F.unix_millis("bucket.end").alias("time_millis"), "r.bras", "r.dslam",
                    F.coalesce(F.col("r.state") == "A", F.lit(False)).alias("is_open")))


class SessionHistoryStep:
    """``foreachBatch`` step: the places of sessions in closed buckets to rows of the history."""

    def __init__(self, out_dir: str, bucket_seconds: int = 120):
        self.step = int(bucket_seconds) * 1000
        self.open = CarriedTable(os.path.join(out_dir, "open_sessions"))
        self.writer = HistoryWriter(os.path.join(out_dir, HISTORY_TABLE))

    def __call__(self, places: DataFrame, batch_id: int) -> None:
        # Used for the latest bucket, the history and the next batch; keep it rather than run its plan again.
        places = places.persist()
        try:
            self._process(places, batch_id)
        finally:
            places.unpersist()

    def _process(self, places: DataFrame, batch_id: int) -> None:
        spark = places.sparkSession
        # The sessions open at the end of the last closed bucket, and one row without a session that tells its time.
        before = self.open.read(spark, batch_id)
        if before is None:
            before = spark.createDataFrame([], PLACE_SCHEMA)
        since = before.agg(F.max("time_millis")).first()[0]
        last = places.agg(F.max("time_millis")).first()[0]
        if last is None:
            self.open.write(before, batch_id)
            return
        known = places.unionByName(before.filter(F.col("session_id").isNotNull()))
        counts = counts_over_time(count_changes(known), F.lit(last), self.step)
        self.writer(counts.filter(F.col("time_millis") > F.lit(since or 0)).select(*COLUMNS), batch_id)
        place = F.struct("bras", "dslam", "is_open")
        still_open = (known.groupBy("session_id").agg(F.max_by(place, "time_millis").alias("r")).filter("r.is_open")
                      .select("session_id", F.lit(last).cast("long").alias("time_millis"), "r.*"))
        mark = spark.range(1).select(F.lit(None).cast("string").alias("session_id"), F.lit(last).cast("long").alias("time_millis"),
                                     *(F.lit(None).cast("string").alias(c) for c in ("bras", "dslam")), F.lit(False).alias("is_open"))
        self.open.write(still_open.unionByName(mark), batch_id)


def start_session_history(records: DataFrame, out_dir: str, checkpoint: str, bucket_seconds: int = 120,
                          allowed_lateness: str = DEFAULT_LATENESS, available_now: bool = True,
                          processing_seconds: int | None = None) -> StreamingQuery:
    """Append the open-session counts of every closed bucket to ``<out_dir>/session_history``."""
    ship_package(records.sparkSession)
    writer = (stream_places(records, bucket_seconds, allowed_lateness).writeStream.outputMode("append").foreachBatch(SessionHistoryStep(out_dir, bucket_seconds))
              .option("checkpointLocation", checkpoint))
    return start_writer(writer, available_now, processing_seconds)


def read_session_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The history written by :func:`start_session_history`."""
    table = read_table(spark, os.path.join(out_dir, HISTORY_TABLE))
    if table is None:
        raise FileNotFoundError(out_dir)
    return table.select(*COLUMNS)
