"""Access-server reboots, told apart from ordinary drops in traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrscope.functions import bucket_end_millis, strip_control

# Termination cause of a session whose line went down.
LOST_CARRIER = "Lost-Carrier"


def bras_reboot_events(records: DataFrame, bucket_seconds: int = 120, reconnect_seconds: int = 300,
                       min_dropped: int = 10) -> DataFrame:
    """Buckets in which many sessions of a BRAS lost their carrier and came back.

    ``dropped`` counts the sessions that ended so in the bucket; ``restarted``
    those whose subscriber opened another session on the BRAS from the bucket's
    start until less than ``reconnect_seconds`` after its end.  Kept are buckets
    with more than ``min_dropped`` drops, at least half of them restarted.

    Each new session is listed under the few buckets that it can answer for, as
    the smallest and greatest session id per subscriber.  Those two tell whether
    there is another session, so the join adds no rows.
    """
    step = bucket_seconds * 1000
    lost = (records.where((F.col("state") == "C") & (strip_control("termination_cause") == LOST_CARRIER))
            .select(bucket_end_millis("last_update", bucket_seconds).alias("time_millis"),
                    "bras", "session_id", "phone").distinct())
    own = bucket_end_millis("start_time", bucket_seconds)
    earliest = own - F.lit(-(-reconnect_seconds // bucket_seconds) * step)
    opened = (records.where((F.col("state") == "A") & F.col("phone").isNotNull() & F.col("start_time").isNotNull())
              .select("bras", "phone", "session_id", F.unix_micros("start_time").alias("started"),
                      F.explode(F.sequence(earliest, own, F.lit(step).cast("bigint"))).alias("time_millis"))
              .where(F.col("started") < (F.col("time_millis") + reconnect_seconds * 1000) * 1000)
              .groupBy("time_millis", "bras", "phone")
              .agg(F.min("session_id").alias("first_id"), F.max("session_id").alias("last_id")))
    another = (F.col("first_id") != F.col("session_id")) | (F.col("last_id") != F.col("session_id"))
    return (lost.join(opened, ["time_millis", "bras", "phone"], "left")
            .groupBy("time_millis", "bras", "session_id")
            .agg(F.max(F.coalesce(another, F.lit(False))).alias("back"))
            .groupBy("time_millis", "bras")
            .agg(F.count("*").alias("dropped"), F.count_if("back").alias("restarted"))
            .where((F.col("dropped") > min_dropped) & (F.col("restarted") * 2 >= F.col("dropped"))))
