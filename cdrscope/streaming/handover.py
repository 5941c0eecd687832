"""Live session tracking that starts from the sessions already known.

A live job that starts from nothing doesn't know the sessions opened before it.
Here the deciding records of all earlier sessions are stored once, by a batch job.
The live job reads them once, next to the new records, and keeps each session's
deciding record of both.  The
open sessions are listed from the state that the job keeps in its checkpoint, so
listing them reads neither records nor any table.

Closed sessions are part of the state: a record that arrives late must not reopen
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdrscope.operators.topology import topology_enrich
from cdrscope.session import rocksdb_state
from cdrscope.sources.lines import MAX_FILE_AGE
from cdrscope.sources.sinks import replace_table
from cdrscope.streaming.batches import start_writer

# A session's record with the greatest values, in this order, decides; null is smallest.
DECIDING = ["ts", "not_start", "nas_port", "bras", "phone", "user_ip", "last_server"]
KNOWN_SCHEMA = ("session_id string, ts long, not_start boolean, nas_port long, bras string, phone string, user_ip string, "
                "last_server string, dslam string")


def session_records(records: DataFrame) -> DataFrame:
    """``session_id`` and the columns that decide about a session, from accounting records."""
    enriched = topology_enrich(records.filter(F.col("session_id").isNotNull()))
    return enriched.select(
        "session_id", F.unix_micros("last_update").alias("ts"),
        F.coalesce(F.col("state") != "A", F.lit(True)).alias("not_start"), *DECIDING[2:], "dslam")


def store_known_sessions(records: DataFrame, path: str) -> None:
    """Write the deciding record of every session in ``records`` to ``path``, replacing the table."""
    latest = (session_records(records).groupBy("session_id")
              .agg(F.max(F.struct(*DECIDING, "dslam")).alias("r")).select("session_id", "r.*"))
    replace_table(latest, path)


def start_from_known_sessions(records: DataFrame, known_path: str, checkpoint: str, available_now: bool = True,
                              processing_seconds: int | None = None) -> StreamingQuery:
    """Track the sessions of a record stream, starting from those stored at ``known_path``.

    The stored sessions are taken over when ``checkpoint`` is new; a restart goes on
    from the checkpoint.  ``carried_over`` says that all of a session's records were stored there.
    """
    spark = records.sparkSession
    known = spark.readStream.schema(KNOWN_SCHEMA).option("maxFileAge", MAX_FILE_AGE).parquet(known_path)
    latest = (known.withColumn("carried_over", F.lit(True))
              .unionByName(session_records(records).withColumn("carried_over", F.lit(False)))
              .groupBy("session_id").agg(F.max(F.struct(*DECIDING, "dslam")), F.min("carried_over")))
    writer = latest.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    with rocksdb_state(spark):
        return start_writer(writer, available_now, processing_seconds)


def open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Every open session, from the state that the job last saved in ``checkpoint``."""
    # The state has a value for each aggregate, named after its function.
    state = (spark.read.format("statestore").load(checkpoint)
             .select("key.session_id", "value.max.*", F.col("value.min").alias("carried_over")))
    return state.filter(~F.col("not_start")).select(
        "session_id", "phone", "user_ip", "bras", "dslam", "last_server", "carried_over")
