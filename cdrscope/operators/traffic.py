"""Traffic volumes from the octet counters of accounting records.

A record's counters hold the traffic since its session began, so the volume of
an hour is the growth of the counters within it, not their sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrscope.functions import bucket_end_millis

COUNTERS = ["bytes_down", "bytes_up"]


def traffic_volume_history(records: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Octets per element and bucket, from records with ``bras`` and ``dslam``.

    In time order a record adds what its counter exceeds the session's earlier
    ones by; repeated or smaller counters add nothing.  At equal times starts
    come first, then the smaller port, then the smaller BRAS.

    Records of the same session, time and element are reduced first.  The
    greatest earlier counter then comes from two windows, one over a session's
    buckets and one within a bucket, so no task needs all rows of a long session.
    """
    order = ["last_update", "not_start", "nas_port", "bras"]
    reduced = (records.withColumn("not_start", F.col("state") != "A")
               .groupBy("session_id", *order, "dslam")
               .agg(*[F.max(c).alias(c) for c in COUNTERS])
               .withColumn("time_millis", bucket_end_millis("last_update", bucket_seconds)))
    earlier_buckets = (Window.partitionBy("session_id").orderBy("time_millis")
                       .rowsBetween(Window.unboundedPreceding, -1))
    earlier_records = (Window.partitionBy("session_id", "time_millis").orderBy(*order)
                       .rowsBetween(Window.unboundedPreceding, -1))
    peaks = (reduced.groupBy("session_id", "time_millis").agg(*[F.max(c).alias(c) for c in COUNTERS])
             .select("session_id", "time_millis",
                     *[F.max(c).over(earlier_buckets).alias(f"{c}_before") for c in COUNTERS]))
    growth = reduced.join(peaks, ["session_id", "time_millis"]).select(
        "time_millis", "bras", "dslam",
        *[F.greatest(F.col(c) - F.greatest(F.lit(0), F.col(f"{c}_before"), F.max(c).over(earlier_records)),
                     F.lit(0)).alias(c) for c in COUNTERS])
    return growth.groupBy("time_millis", "bras", "dslam").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTERS])
