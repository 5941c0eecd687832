"""Live ingest of record files.

Each micro-batch validates the lines of the files that arrived, then writes
accepted records and rejected lines under its own batch id (see
:mod:`cdrscope.streaming.batches`).  The file source's progress and the
batch outputs are both keyed by batch id, so a query stopped at any point
and restarted from its checkpoint neither loses nor repeats a line.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cdrscope.session import ship_package
from cdrscope.sources import lines as line_source
from cdrscope.streaming.batches import has_batch, read_batches, start_writer, write_batch

RECORDS = "records"
QUARANTINE = "quarantine"


class IngestStep:
    """``foreachBatch`` step: split a batch of lines into records and rejects."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        validated = line_source.validate_lines(lines).persist()
        try:
            write_batch(line_source.rejected_lines(validated), os.path.join(self.out_dir, QUARANTINE), batch_id)
            records = os.path.join(self.out_dir, RECORDS)
            # Other streams may have read the records of a repeated batch; under new file names they'd read them again.
            if not has_batch(lines.sparkSession, records, batch_id):
                write_batch(line_source.accepted_records(validated), records, batch_id)
        finally:
            validated.unpersist()


def start_ingest(lines: DataFrame, out_dir: str, checkpoint: str,
                 available_now: bool = True,
                 processing_seconds: int | None = None) -> StreamingQuery:
    """Run the ingest over a stream of ``(file_name, line_no, line)`` rows."""
    ship_package(lines.sparkSession)
    writer = (lines.writeStream.foreachBatch(IngestStep(out_dir))
              .option("checkpointLocation", checkpoint))
    return start_writer(writer, available_now, processing_seconds)


def read_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every record the ingest stream has written."""
    table = read_batches(spark, os.path.join(out_dir, RECORDS))
    if table is None:
        raise FileNotFoundError(out_dir)
    return table.select(*line_source.RECORD_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Every rejected line the ingest stream has written."""
    return read_batches(spark, os.path.join(out_dir, QUARANTINE))
