"""How late records arrive, to choose the lateness that live jobs allow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrscope.functions import bucket_end_millis

# Ten minutes, an hour, six hours and the live jobs' default of 13 hours.
LATENESS_SECONDS = (600, 3600, 21600, 46800)


def late_record_forecast(records: DataFrame, lateness_seconds: Sequence[int] = LATENESS_SECONDS,
                         bucket_seconds: int = 120) -> DataFrame:
    """Records per BRAS that a live job would drop at each allowed lateness.

    Records arrive in batches of ``bucket_seconds``.  One is dropped when its own
    time bucket ended at or before the latest time seen in earlier batches, less
    the allowed lateness.

    Records are counted per BRAS, batch and bucket before anything else; the
    window over all batches has one row per batch.
    """
    counts = (records.groupBy("bras", bucket_end_millis("arrived_at", bucket_seconds).alias("batch"),
                              bucket_end_millis("last_update", bucket_seconds).alias("bucket"))
              .agg(F.count("*").alias("n"), F.max(F.unix_micros("last_update")).alias("latest")))
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    horizons = (counts.groupBy("batch").agg(F.max("latest").alias("latest"))
                .select("batch", F.max("latest").over(earlier).alias("horizon")))
    late = F.col("bucket") * 1000 <= F.col("horizon") - F.col("lateness_seconds") * 1_000_000
    return (counts.join(horizons, "batch")
            .withColumn("lateness_seconds", F.explode(F.array(*[F.lit(s).cast("bigint") for s in lateness_seconds])))
            .groupBy("bras", "lateness_seconds")
            .agg(F.sum("n").alias("records"), F.sum(F.when(late, F.col("n")).otherwise(0)).alias("dropped")))
