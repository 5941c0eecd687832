"""The whole main job live: record files in, statistics and session counts out.

One query parses the files that land and writes each batch of records once.  Two
more read those records, each with a checkpoint of its own, for the statistics
history and the open-session counts.  A record written is a file that both find in
their own time, so any of the three can stop, fail and restart without the others
losing or repeating a record.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cdrscope.operators import rates
from cdrscope.streaming import counters, ingest, sessions
from cdrscope.streaming.counters import DEFAULT_LATENESS
from cdrscope.streaming.sources import RECORD_SCHEMA, record_stream

SESSIONS_TABLE = "session_counts"


def run_live_main_job(lines: DataFrame, out_dir: str, checkpoints: str, params: rates.StatsParams = rates.StatsParams(),
                      thresholds: rates.Thresholds | None = None, allowed_lateness: str = DEFAULT_LATENESS,
                      available_now: bool = True, processing_seconds: int | None = None,
                      max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the job on a stream of ``lines`` (file_name, line_no, line) and return its queries.

    Under ``out_dir``: ``records`` and ``quarantine`` (rejected lines with their
    reason), ``stats`` (appended as buckets close) and ``session_counts`` (replaced
    after every batch).  With ``available_now``, returns when all that has landed is
    in every table.
    """
    spark = lines.sparkSession
    records = os.path.join(out_dir, ingest.RECORDS)
    # The readers need the folder to exist before the first batch is in it.
    spark.createDataFrame([], RECORD_SCHEMA).write.mode("append").parquet(records)
    timing = {"available_now": available_now, "processing_seconds": processing_seconds}
    parsing = ingest.start_ingest(lines, out_dir, os.path.join(checkpoints, "ingest"), **timing)
    if available_now:
        parsing.awaitTermination()

    def landed() -> DataFrame:
        return record_stream(spark, os.path.join(records, "batch_id=*"), max_files_per_trigger)

    queries = [
        parsing,
        counters.start_stats(landed(), out_dir, os.path.join(checkpoints, "stats"), params, allowed_lateness,
                             thresholds=thresholds, **timing),
        sessions.start_session_counts(landed(), os.path.join(out_dir, SESSIONS_TABLE), os.path.join(checkpoints, "sessions"),
                                      bucket_seconds=params.bucket_seconds, **timing),
    ]
    if available_now:
        for query in queries:
            query.awaitTermination()
    return queries
